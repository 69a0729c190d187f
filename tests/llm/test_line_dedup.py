"""Test sliding-window line deduplication against sequential and SQL reference implementations."""

import random

import pytest

from hearthline.llm.line_dedup import remove_repeated_lines
from hearthline.llm.queries import deduplicated_lines
from hearthline.llm.queries_sql import LINE_DEDUP_SQL
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, run_sql, write_corpus
from tests.support import assert_same_rows

RNG = random.Random(2)
LINES = ["a", "b", "c", "d", "e", " a", "b\r", "", " \t"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("\n".join(RNG.choices(LINES, k=RNG.randrange(16))) for _ in range(80)),
]


def reference_line_dedup(texts, width):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed = set()
        for start in range(len(nonblank_indices) - width + 1):
            window = tuple(
                lines[i].strip(" \t\r") for i in nonblank_indices[start : start + width]
            )
            if window in seen:
                removed.update(nonblank_indices[start : start + width])
            seen.add(window)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if prev_index in removed and next_index in removed:
                removed.update(range(prev_index, next_index))
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


@pytest.mark.parametrize("width", [1, 3, 4])
def test_matches_sequential_reference(spark, width):
    result_df = remove_repeated_lines(
        spark.createDataFrame(list(enumerate(TEXTS))[::-1], DOCUMENTS_SCHEMA),
        width=width,
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == list(
        reference_line_dedup(TEXTS, width)
    )


def test_overlapping_windows_merge_into_one_span(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\na\nb")]
    actual = remove_repeated_lines(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).collect()
    assert sorted(actual) == [(1, "a\nb\nc\nd", []), (2, "x\ny\na\nb", [(1, 6)])]


def test_null_keys_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a\nb\nc\nz"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (7, "p\nq\nr\n1"),
        (7, "p\nq\nr\n2"),
        (None, None),
    ]
    extra_columns = [
        "1 AS document",
        "2 AS Firsts",
        "3 AS cleaned",
        "4 AS hash",
        "5 AS `a.b`",
        "6 AS removed_spans",
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    result_df = remove_repeated_lines(documents_df)
    actual = result_df.collect()
    assert result_df.columns == documents_df.columns
    assert {row[2:7] for row in actual} == {(1, 2, 3, 4, 5)}
    assert_same_rows(
        [row[:2] for row in actual if row.doc_id != 7],
        [(None, "z"), *rows[1:3], (None, None)],
    )
    assert sorted(len(row.text) for row in actual if row.doc_id == 7) == [1, 7]


def test_long_text_with_many_duplicate_spans(spark):
    text = "\n".join(f"a\nb\nc\nline {i}" for i in range(40_000))
    actual = remove_repeated_lines(
        spark.createDataFrame([(1, text)], DOCUMENTS_SCHEMA)
    ).first()
    assert actual.text == "a\nb\nc\n" + "\n".join(f"line {i}" for i in range(40_000))


def test_report_matches_sql_and_uses_no_python_udfs(
    spark, medium_source, tmp_path, capsys
):
    edge_case_source = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(TEXTS)],
    )
    for source in (medium_source, edge_case_source):
        report_df, (columns, rows) = deduplicated_lines(spark, source), run_sql(
            source, LINE_DEDUP_SQL
        )
        assert report_df.columns == columns
        assert_same_rows(report_df.collect(), rows)
    report_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
