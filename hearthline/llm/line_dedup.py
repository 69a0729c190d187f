"""Removal of repeated runs of lines across a corpus, in built-in functions only.

Every window of three consecutive lines is hashed, and an aggregate finds the first occurrence of each hash. A document
is told only which of its windows came first; all its others are repeats. So occurrences are never joined by hash, and
a window that a third of the corpus shares costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.frames import bind, document_key, index_array, unused_column_name

# The characters that are ignored at both ends of a line.
PADDING = " \t\r"


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(PADDING))


def _window_hashes(text: Column, width: int) -> Column:
    """Return a 128-bit hash for each window of ``width`` lines that are not blank."""

    def hash_at(lines: Column, start: Column) -> Column:
        window = [lines[start + step] for step in range(width)]
        return F.struct(
            F.xxhash64(*window).alias("high"),
            F.xxhash64(F.lit(1), *window).alias("low"),
        )

    filled = F.array_remove(F.transform(F.split(text, "\n"), _trim_line), "")
    return bind(
        filled,
        lambda lines: F.transform(
            index_array(F.size(lines) - width + 1), lambda at: hash_at(lines, at)
        ),
    )


def _merge_spans(repeats: Column, filled: Column, width: int) -> Column:
    """Merge the ascending windows ``repeats`` that overlap or touch into spans of line numbers, end exclusive."""
    opening = F.filter(
        repeats,
        lambda at, n: F.coalesce(at - F.get(repeats, n - 1) > width, F.lit(True)),
    )
    closing = F.filter(
        repeats,
        lambda at, n: F.coalesce(F.get(repeats, n + 1) - at > width, F.lit(True)),
    )
    return F.zip_with(
        opening,
        closing,
        lambda first, last: F.struct(
            filled[first].alias("start"), (filled[last + width - 1] + 1).alias("end")
        ),
    )


def _remove_repeated_spans(lines: Column, first_windows: Column, width: int) -> Column:
    """Return the remaining text and the removed spans, in time linear in the number of lines."""

    def spans_among(filled: Column) -> Column:
        repeats = F.array_except(index_array(F.size(filled) - width + 1), first_windows)
        return bind(repeats, lambda bound: _merge_spans(bound, filled, width))

    def cut_out(spans: Column) -> Column:
        covered = F.flatten(
            F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
        )
        kept = F.transform(
            F.array_except(index_array(F.size(lines)), covered),
            lambda number: lines[number],
        )
        return F.struct(F.array_join(kept, "\n").alias("text"), spans.alias("spans"))

    filled_lines = F.filter(
        index_array(F.size(lines)), lambda number: _trim_line(lines[number]) != ""
    )
    return bind(bind(filled_lines, spans_among), cut_out)


def remove_repeated_lines(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = 3,
    spans: str = "removed_spans",
) -> DataFrame:
    """Remove from ``text`` every line that a repeat of an earlier window of ``width`` lines covers.

    Earlier means in a document with a smaller key, or further up in the same document. Lines end at a line feed and
    compare without the spaces, tabs and carriage returns around them. Blank lines belong to no window, and go only if
    they lie inside a removed span. The column ``spans`` lists the removed line numbers (start, end), from 0 and end
    exclusive, and replaces a column of that name. All rows and all other columns stay.

    A null text stays null, a text of fewer than ``width`` lines is unchanged, and a text that is repeated throughout
    becomes empty. Null keys come last and equal keys are ordered by a hash of the text. Rows that are equal in key and
    text are one document and get the same result.
    """
    if width < 1:
        raise ValueError("a window needs at least one line")
    document, firsts, cleaned = (
        unused_column_name(documents, name)
        for name in ("document", "firsts", "cleaned")
    )
    windows = documents.select(
        document_key(key, text).alias("document"), F.col(text).alias("text")
    ).select(
        "document",
        F.posexplode(_window_hashes(F.col("text"), width)).alias("window", "hash"),
    )
    first_windows = (
        windows.groupBy("hash.high", "hash.low")
        .agg(F.min(F.struct("document", "window")).alias("first"))
        .groupBy(F.col("first.document").alias(document))
        .agg(F.collect_list("first.window").alias(firsts))
    )
    # Hashing the short lists of windows spares the texts a sort.
    named = documents.withColumn(document, document_key(key, text))
    joined = named.join(first_windows.hint("shuffle_hash"), document, "left")
    known_firsts = F.coalesce(firsts, F.array().cast("array<int>"))
    outcome = bind(
        F.split(text, "\n"),
        lambda lines: _remove_repeated_spans(lines, known_firsts, width),
    )
    return (
        joined.withColumn(cleaned, outcome)
        .withColumns(
            {
                text: F.when(F.isnotnull(text), F.col(cleaned)["text"]),
                spans: F.col(cleaned)["spans"],
            }
        )
        .drop(document, firsts, cleaned)
    )
