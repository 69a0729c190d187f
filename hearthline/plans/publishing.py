"""Publish the wide view and the household view as persistent catalog views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.plans.households import HOUSEHOLD_TABLES, clean_stays
from hearthline.plans.wide_view import WIDE_VIEW_TABLES, wide_view
from hearthline.session import map_concurrently, get_shuffle_partitions
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import read_tables

COVERAGE = """
SELECT tenancy_ref, coalesce(n_wide_rows, 0) AS n_wide_rows, coalesce(n_stays, 0) AS n_stays,
       coalesce(n_persons, 0) AS n_persons
FROM (SELECT tenancy_ref, count(*) AS n_wide_rows FROM IDENTIFIER(:wide_view) GROUP BY tenancy_ref)
FULL JOIN (
    SELECT tcy_refno AS tenancy_ref, count(*) AS n_stays, count(DISTINCT person_ref) AS n_persons
    FROM IDENTIFIER(:household_stays) WHERE tcy_refno IS NOT NULL GROUP BY tcy_refno
) USING (tenancy_ref)
"""


def analysis_views_publish(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    wide_view_name: str = "analysis_wide_view",
    household_view_name: str = "analysis_household_stays",
) -> DataFrame:
    """Publish the wide view and the household view to the catalog, and return their coverage per tenancy.

    The data is written to ``wide_view`` and ``household_stays`` before the views are repointed to it. ``coverage``
    is computed in a new session using only the view names, which verifies that other sessions can read the views.
    """
    tables = read_tables(
        spark, source_dir, *dict.fromkeys([*WIDE_VIEW_TABLES, *HOUSEHOLD_TABLES])
    )
    writer = Outputs(spark, output_dir, "analysis_views_publish")
    builders = {"wide_view": wide_view, "household_stays": clean_stays}
    map_concurrently(
        spark, lambda name: writer.table(name, builders[name](tables)), builders
    )
    view_names = dict(zip(builders, (wide_view_name, household_view_name)))
    for table, view in view_names.items():
        writer.view(table, view)
    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", get_shuffle_partitions(spark)
    )
    Outputs(reader_session, writer.folder).table(
        "coverage", reader_session.sql(COVERAGE, view_names)
    )
    return spark.read.parquet(writer.current("coverage"))
