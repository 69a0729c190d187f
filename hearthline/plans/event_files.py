"""Ingest the two arrears event CSV files, one for monthly and one for weekly accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.dates import parse_iso_day
from hearthline.operators.columns import union_by_name
from hearthline.plans.events import EVENT_COLUMNS, prepare_events
from hearthline.session import map_concurrently
from hearthline.sources.csv_files import CsvLoadResult, load_csv
from hearthline.sources.outputs import Outputs
from hearthline.sources.schemas import SCHEMAS, without
from hearthline.sources.versions import resolve_current_path

EVENT_FILE_SCHEMAS = {
    "monthly": without(SCHEMAS["arrears_events"], "source_file", "consec_weeks"),
    "weekly": without(SCHEMAS["arrears_events"], "source_file"),
}
OPTIONAL_COLUMNS = ("row_no", "consec_weeks", "opening_balance")


def _compute_load_stats(file: CsvLoadResult) -> dict[str, int]:
    n_rows, n_valid_dates = file.rows.agg(
        F.count("*"), F.count(parse_iso_day("dates_arrears"))
    ).first()
    n_malformed = file.unfit.count()
    return {
        "rows": n_rows,
        "columns": file.width,
        "unreadable_dates": n_rows - n_valid_dates,
        "unfit_lines": n_malformed,
    }


def load_event_files(
    spark: SparkSession,
    monthly_path: str,
    weekly_path: str,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the monthly and weekly event CSVs, from ``arrears_streak_events`` or elsewhere, into one table.

    Stores the loaded rows as ``arrears_events`` and malformed lines that do not match their schema as ``unfit_lines``.
    Reports the size of each file and its number of unparseable dates, which become null.
    """
    paths = {"monthly": monthly_path, "weekly": weekly_path}

    def load_file(kind: str) -> CsvLoadResult:
        return load_csv(
            spark,
            resolve_current_path(spark, paths[kind]),
            EVENT_FILE_SCHEMAS[kind],
            optional=OPTIONAL_COLUMNS,
        )

    files = dict(zip(paths, map_concurrently(spark, load_file, paths)))
    raw_events = union_by_name(
        file.rows.withColumn("source_file", F.lit(kind)) for kind, file in files.items()
    )
    malformed_lines = union_by_name(
        file.unfit.withColumn("source_file", F.lit(kind))
        for kind, file in files.items()
    )
    writer = Outputs(spark, output_dir, "arrears_events_load")
    events = writer.table("arrears_events", raw_events.to(SCHEMAS["arrears_events"]))
    writer.table("unfit_lines", malformed_lines)
    writer.report(
        **dict(zip(files, map_concurrently(spark, _compute_load_stats, files.values())))
    )
    return prepare_events(events).select(*EVENT_COLUMNS)
