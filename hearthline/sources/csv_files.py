"""Read and write CSV with a header, in the dialect used by spreadsheets and pandas (RFC 4180, UTF-8).

Files are read line by line so they stay splittable, and a line that matches the schema is parsed as a row regardless
of its neighbours. Only the remaining lines are shuffled, to check whether they form multiline records.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from hearthline.functions.names import to_safe_names
from hearthline.session import materialise
from hearthline.sources.schemas import SchemaError

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
INDEX_COLUMN = "row_no"
MALFORMED_LINE_COLUMN = "unfit_line"
QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
FIELD_PATTERN = f'(?:{QUOTED_PREFIX_PATTERN}"|(?!")[^,\\n]*+)'
# Match a line that ends inside a quoted value, and a record whose line breaks are all inside quoted values.
UNCLOSED_QUOTE_PATTERN = rf"\A(?:{FIELD_PATTERN},)*+{QUOTED_PREFIX_PATTERN}\z"
COMPLETE_RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}\r?\z"


@dataclass(frozen=True)
class CsvLoadResult:
    """The result of loading a CSV input.

    ``rows`` has the declared columns present in the file, and ``unfit`` has the raw text of malformed lines.
    ``header`` maps each column of ``rows`` to its name in the file, and ``width`` is the file's column count.
    """

    rows: DataFrame
    unfit: DataFrame
    header: Mapping[str, str]
    width: int


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, one per partition, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    first_line = (
        spark.read.options(**{**CSV_OPTIONS, "header": False}).csv(path).first()
    )
    return [name or "" for name in first_line or ()]


def _spellings(names: Collection[str]) -> list[str]:
    return [
        name.lower() for name in to_safe_names(name.replace("_", "") for name in names)
    ]


def _try_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, or null on failure. pandas writes integers as 3.0 in columns with nulls."""
    if isinstance(data_type, IntegralType):
        text = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(
            text
        )
    return text.try_cast(data_type)


def _parse_records(
    records: DataFrame,
    header: Sequence[str],
    matched_names: Sequence[str | None],
    schema: StructType,
) -> DataFrame:
    """Add an ``is_header`` flag and a ``row`` struct parsed from ``text``, null if it does not match the schema."""
    raw_schema = ", ".join(
        f"{name} string"
        for name in (*(f"c{position}" for position in range(len(header))), "corrupt")
    )
    options = {"escape": CSV_OPTIONS["escape"], "columnNameOfCorruptRecord": "corrupt"}
    parsed = records.withColumn(
        "cells", F.from_csv(F.rtrim("text", F.lit("\r")), raw_schema, options)
    )
    cells = [F.col(f"cells.c{position}") for position in range(len(header))]
    raw_values = {
        field: cells[matched_names.index(field.name)]
        for field in schema
        if field.name in matched_names
    }
    typed_values = [
        _try_cast(text, field.dataType).alias(field.name)
        for field, text in raw_values.items()
    ]
    has_cast_error = F.lit(True).isin(
        [
            text.isNotNull() & value.isNull()
            for text, value in zip(raw_values.values(), typed_values)
        ]
    )
    joined_cells = F.array_join(F.array(*cells), ",", "")
    is_header = F.lower(cells[-1]).eqNullSafe(header[-1].lower() or None) & (
        F.lower(joined_cells) == ",".join(header).lower()
    )
    is_valid = (
        F.isnull("cells.corrupt")
        & ~has_cast_error
        & ~is_header
        & F.col("text").rlike(r"\S")
    )
    return parsed.select(
        *records.columns,
        is_header.alias("is_header"),
        F.when(is_valid, F.struct(*typed_values)).alias("row"),
    )


def _has_odd_quotes() -> Column:
    return F.expr("""(octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1""")


def _get_unparsed_lines(lines: DataFrame, path: str) -> DataFrame | None:
    """Validate each file's header, and return the lines with non-null ``text`` along with their line ``number``."""
    split_stats = materialise(
        lines.groupBy("file", "split").agg(
            F.min("place").alias("first"),
            F.count("*").alias("lines"),
            F.count("text").alias("loose"),
            F.expr(
                r"min(place) FILTER (WHERE split = 0 AND (text IS NULL OR text RLIKE '\\S')) AS top"
            ),
            F.expr("min(place) FILTER (WHERE split = 0 AND is_header) AS header"),
        )
    )
    unparsed_count, header_mismatch_count = split_stats.selectExpr(
        "sum(loose) - count(header)", "count_if(NOT top <=> header)"
    ).first()
    if header_mismatch_count:
        raise SchemaError(
            f"{path}: in {header_mismatch_count} files the header does not conform to that of the first"
        )
    if not unparsed_count:
        return None
    line_offset = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("lines")
    lines_with_offsets = lines.where(F.isnotnull("text")).join(
        split_stats.withColumn("before", line_offset), ["file", "split"]
    )
    return lines_with_offsets.where("NOT place <=> header").selectExpr(
        "file", "before + place - first AS number", "text", "row"
    )


def _build_multiline_candidates(unparsed_lines: DataFrame) -> DataFrame:
    """Return (file, stretch, numbers, text) for each run of unparsed lines from one with unbalanced quotes to the next."""
    has_odd_quotes = _has_odd_quotes()
    with_running_count = unparsed_lines.withColumn(
        "seen",
        F.count_if(has_odd_quotes).over(Window.partitionBy("file").orderBy("number")),
    )
    # A line with unbalanced quotes may either end the previous candidate record or start a new one.
    candidate_ids = F.sequence(
        F.col("seen") - has_odd_quotes.cast("int"), F.col("seen")
    )
    candidate_window = Window.partitionBy("file", "stretch")
    is_contiguous = F.max("number").over(candidate_window) - F.min("number").over(
        candidate_window
    ) + 1 == F.count("*").over(candidate_window)
    candidate_lines = with_running_count.withColumn("stretch", F.explode(candidate_ids))
    closed_candidate_lines = candidate_lines.withColumn(
        "closed",
        is_contiguous & (F.count_if(has_odd_quotes).over(candidate_window) == 2),
    ).where("closed")
    grouped = closed_candidate_lines.groupBy("file", "stretch").agg(
        F.expr("sort_array(collect_list(struct(number, text))) AS lines")
    )
    candidates = grouped.selectExpr(
        "file",
        "stretch",
        "lines.number AS numbers",
        r"array_join(lines.text, '\n') AS text",
    )
    return candidates.where(F.col("text").rlike(COMPLETE_RECORD_PATTERN))


def _resolve_multiline_records(
    unparsed_lines: DataFrame, valid_candidates: DataFrame
) -> DataFrame:
    """Return (row, text) for non-overlapping ``valid_candidates`` and each non-blank unparsed line outside them."""
    # Consecutive candidates overlap by one line, so keep every other candidate in a chain, starting with the first.
    position_in_file = F.row_number().over(
        Window.partitionBy("file").orderBy("stretch")
    )
    position_in_chain = F.row_number().over(
        Window.partitionBy("file", "chain").orderBy("stretch")
    )
    records = (
        valid_candidates.withColumn("chain", F.col("stretch") - position_in_file)
        .withColumn("turn", position_in_chain)
        .where("turn % 2 = 1")
    )
    remaining_lines = unparsed_lines.join(
        records.select("file", F.explode("numbers").alias("number")),
        ["file", "number"],
        "left_anti",
    )
    text = F.col("text")
    single_line_records = remaining_lines.where(text.rlike(r"\S")).select(
        F.when(~text.rlike(UNCLOSED_QUOTE_PATTERN), F.col("row")), text
    )
    return records.select("row", "text").union(single_line_records)


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    optional: Collection[str] = (),
    aliases: Mapping[str, str] | None = None,
) -> CsvLoadResult:
    """Read external CSV data with a declared schema, quarantining malformed lines.

    Columns are matched by name, ignoring case, spaces and punctuation, or through ``aliases`` (header
    name to declared name). An unnamed first column is treated as the row index and named ``row_no``. Raises
    if a declared column is missing and not ``optional``, or if two names collide after normalisation.

    Line endings may be LF or CRLF. A quoted value may span multiple lines, unless one of those lines
    is a valid row on its own. An unmatched quote therefore invalidates only its own line.
    """
    raw_header = _read_header(spark, path)
    header = [
        INDEX_COLUMN if position == 0 and not name else name
        for position, name in enumerate(raw_header)
    ]
    name_mapping = {**{name: name for name in schema.names}, **(aliases or {})}
    by_normalised_name = dict(zip(_spellings(name_mapping), name_mapping.values()))
    matched_names = [
        by_normalised_name.get(normalised_name)
        for normalised_name in _spellings(header)
    ]
    missing = [
        name
        for name in schema.names
        if name not in matched_names and name not in optional
    ]
    if missing:
        raise SchemaError(f"{path}: missing columns {', '.join(missing)}")

    raw_lines = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )
    # Keep the raw text only for lines that did not parse as a row or have unbalanced quotes.
    unparsed_text = F.when(F.isnull("row") | _has_odd_quotes(), F.col("text"))
    lines = materialise(
        _parse_records(raw_lines, raw_header, matched_names, schema).withColumn(
            "text", unparsed_text
        )
    )
    resolved = lines.select("row", "text").limit(0)
    if unparsed_lines := _get_unparsed_lines(lines, path):
        valid_candidates = _parse_records(
            _build_multiline_candidates(unparsed_lines),
            raw_header,
            matched_names,
            schema,
        ).where(F.isnotnull("row"))
        resolved = materialise(
            _resolve_multiline_records(unparsed_lines, valid_candidates).hint(
                "rebalance"
            )
        )
    return CsvLoadResult(
        rows=lines.where(F.isnull("text"))
        .select("row.*")
        .union(resolved.where(F.isnotnull("row")).select("row.*")),
        unfit=resolved.where(F.isnull("row")).select(
            F.col("text").alias(MALFORMED_LINE_COLUMN)
        ),
        header={
            name: header[matched_names.index(name)]
            for name in schema.names
            if name in matched_names
        },
        width=len(header),
    )
