"""Household stays (who lived in each tenancy and when): cleaning rules, cleaned records and rejected records."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.dates import clip_start, earlier_known, later_or_second
from hearthline.operators.keys import with_exists_flag, is_allowed_key
from hearthline.operators.skew import find_hot_keys
from hearthline.sources.database import read_database_table
from hearthline.sources.outputs import Outputs
from hearthline.sources.schemas import DATE, ID, TEXT, build_schema
from hearthline.sources.tables import Tables, read_tables

HOUSEHOLD_TABLES = ("household_persons", "parties")
# Persons whose household entry has a known data entry error.
EXCLUDED_PERSONS = (277418,)
PERSON_CODES = (
    "language",
    "gender",
    "nationality",
    "disabled",
    "oap",
    "marital_status",
    "ethnic_origin",
    "at_risk_ind",
    "sexual_orientation",
)
STAYS_SCHEMA = build_schema(
    tcy_refno=ID,
    hou_refno=ID,
    tin_main_tenant_ind=TEXT,
    move_in_date=DATE,
    move_out_date=DATE,
    person_ref=ID,
    date_of_birth=DATE,
    **dict.fromkeys(PERSON_CODES, TEXT),
)


class CleaningRule(NamedTuple):
    """A cleaning rule: its funnel stage, rejection reason and the SQL predicate that valid rows must satisfy."""

    stage: int
    reason: str
    holds: str


CLEANING_RULES = (
    CleaningRule(1, "no_start", "hop_start_date IS NOT NULL"),
    CleaningRule(
        1,
        "starts_after_end",
        "tcy_act_end_date IS NULL OR hop_start_date < tcy_act_end_date",
    ),
    CleaningRule(2, "excluded_person", "person_admitted"),
    CleaningRule(3, "unknown_person", "person_known"),
    CleaningRule(4, "tenancy_lacks_birth_date", "tenancy_lacks_birth_date = 0"),
    CleaningRule(5, "no_tenancy_start", "tcy_act_start_date IS NOT NULL"),
    CleaningRule(5, "born_after_move_out", "move_in_date IS NOT NULL"),
)
LAST_STAGE = CLEANING_RULES[-1].stage


def _build_stage_predicate(stage: int) -> str:
    return (
        " AND ".join(
            f"({rule.holds})" for rule in CLEANING_RULES if rule.stage <= stage
        )
        or "true"
    )


def _first_rejection_reason() -> Column:
    return F.coalesce(
        *[
            F.expr(f"if(({rule.holds}) IS TRUE, NULL, '{rule.reason}')")
            for rule in CLEANING_RULES
        ]
    )


def _join_rule_inputs(tables: Tables, excluded_persons: Collection[int]) -> DataFrame:
    """Enrich every household entry with person attributes, stay dates and the flags the cleaning rules need."""
    entries = tables["household_persons"]
    members = entries.withColumn(
        "person_admitted", is_allowed_key("person_ref", excluded_persons)
    ).join(
        tables["parties"].withColumn("person_known", F.lit(True)), "person_ref", "left"
    )
    # One missing birth date would invalidate all of the household's age metrics, so reject the whole tenancy.
    missing_dob = members.filter(_build_stage_predicate(3)).filter(
        F.isnull("date_of_birth")
    )
    flagged = with_exists_flag(
        members,
        missing_dob,
        "tcy_refno",
        "tenancy_lacks_birth_date",
        hot=find_hot_keys(entries, "tcy_refno"),
        nulls_match=True,
    )
    move_in = later_or_second(F.col("hop_start_date"), F.col("tcy_act_start_date"))
    move_out = earlier_known(F.col("hop_end_date"), F.col("tcy_act_end_date"))
    return flagged.withColumns(
        {
            "move_in_date": clip_start(move_in, move_out, F.col("date_of_birth")),
            "move_out_date": move_out,
        }
    )


def clean_stays(
    tables: Tables, excluded_persons: Collection[int] = EXCLUDED_PERSONS
) -> DataFrame:
    """Return one stay per household entry that passes all cleaning rules, without deduplicating.

    A stay is the intersection of the person's and the tenancy's date ranges, starting no earlier than the birth date.
    """
    return (
        _join_rule_inputs(tables, excluded_persons)
        .filter(_build_stage_predicate(LAST_STAGE))
        .select(*STAYS_SCHEMA.names)
    )


def find_rejected_entries(
    tables: Tables, excluded_persons: Collection[int] = EXCLUDED_PERSONS
) -> DataFrame:
    """Return the rejected household entries, each with the first rule it fails."""
    validated = _join_rule_inputs(tables, excluded_persons).withColumn(
        "reason", _first_rejection_reason()
    )
    return validated.filter(F.isnotnull("reason")).select(
        "household_ref",
        "tcy_refno",
        "person_ref",
        "hop_start_date",
        "hop_end_date",
        "reason",
    )


def compute_cleaning_funnel(
    tables: Tables, excluded_persons: Collection[int] = EXCLUDED_PERSONS
) -> DataFrame:
    """Count the rows, tenancies and persons remaining after each cleaning stage."""
    stages = range(LAST_STAGE + 1)
    last_passed_stage = (
        "CASE "
        + " ".join(
            f"WHEN {_build_stage_predicate(stage)} THEN {stage}"
            for stage in reversed(stages)
        )
        + " END"
    )
    # A tenancy or person passes a stage if any of its rows does, so all distinct counts share one shuffle.
    counts_by_id = (
        _join_rule_inputs(tables, excluded_persons)
        .selectExpr(
            f"{last_passed_stage} AS reached",
            "stack(2, true, tcy_refno, false, person_ref) AS (is_tenancy, id)",
        )
        .groupBy("is_tenancy", "id")
        .agg(
            *[
                F.expr(f"count_if(reached >= {stage}) AS left_{stage}")
                for stage in stages
            ]
        )
    )
    stage_structs = [
        f"""struct(
            {stage} AS stage,
            coalesce(sum(if(is_tenancy, left_{stage}, 0)), 0) AS n_rows,
            count(if(is_tenancy AND left_{stage} > 0, id, NULL)) AS n_tenancies,
            count(if(NOT is_tenancy AND left_{stage} > 0, id, NULL)) AS n_persons)"""
        for stage in stages
    ]
    return counts_by_id.agg(
        F.expr(f"array({', '.join(stage_structs)}) AS lines")
    ).select(F.inline("lines"))


def read_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the household tables from ``source_dir`` and return the cleaned stays."""
    return clean_stays(read_tables(spark, source_dir, *HOUSEHOLD_TABLES))


def household_stays_view(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    excluded_persons: Collection[int] = EXCLUDED_PERSONS,
    view_name: str = "household_stays",
) -> DataFrame:
    """Link each tenancy to its household members, with cleaned move-in and move-out dates.

    Writes the stays to ``household_stays``, sorted by tenancy, and registers them as a temp view for SQL users.
    """
    stays = clean_stays(
        read_tables(spark, source_dir, *HOUSEHOLD_TABLES), excluded_persons
    )
    # Including the person in the sort key lets Spark split a very large tenancy across partitions.
    sorted_stays = stays.orderBy("tcy_refno", "person_ref", "move_in_date")
    exported = Outputs(spark, output_dir, "household_stays_view").table(
        "household_stays", sorted_stays
    )
    exported.createOrReplaceTempView(view_name)
    return exported


def household_rejected_rows(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    excluded_persons: Collection[int] = EXCLUDED_PERSONS,
) -> DataFrame:
    """Return the household entries rejected by the cleaning rules so they can be corrected at the source.

    Writes them to ``quarantine``, partitioned by reason.
    """
    rejected = find_rejected_entries(
        read_tables(spark, source_dir, *HOUSEHOLD_TABLES), excluded_persons
    )
    return Outputs(spark, output_dir, "household_rejected_rows").table(
        "quarantine", rejected, "reason"
    )


def household_cleaning_funnel(
    spark: SparkSession,
    source_dir: str,
    *,
    excluded_persons: Collection[int] = EXCLUDED_PERSONS,
) -> DataFrame:
    """Report how many rows, tenancies and persons remain after each cleaning stage."""
    return compute_cleaning_funnel(
        read_tables(spark, source_dir, *HOUSEHOLD_TABLES), excluded_persons
    )


def extract_household_stays(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    *,
    output_dir: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Extract the stays from an existing view in a housing database into ``household_stays``.

    The read is partitioned by person to avoid skew, since one tenancy can hold a large share of the rows.
    """
    stays = read_database_table(
        spark,
        connection,
        table,
        STAYS_SCHEMA,
        split_by="person_ref",
        connections=connections,
    )
    return Outputs(spark, output_dir, "household_database_extract").table(
        "household_stays", stays
    )
