"""Jobs on a stream of ledger entries. Each returns its stored table as it stands when the stream stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.categories import flag
from hearthline.operators.columns import union_by_name
from hearthline.operators.keys import latest_per_key
from hearthline.plans.ledger import (
    LONG_TERM_MONTHS,
    closing_balances,
    build_monthly_history,
    recency,
    get_affected_tenancies,
    usable_entries,
    weekly_entries,
)
from hearthline.plans.ledger_updates import ClosingBalancesTable
from hearthline.session import map_concurrently, materialise
from hearthline.sources.outputs import Outputs
from hearthline.sources.stored_tables import AppendTable, PartitionedTable
from hearthline.streaming.runner import for_each_batch

TOTALS_SCHEMA = "week_start date, n_accounts bigint, n_in_arrears bigint, total_arrears decimal(22,2)"
ALERTS_SCHEMA = "tenancy_ref bigint, streak_start date, alert_month date, alert_balance decimal(22,2)"


def _get_rejects_and_months(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return, from one pass over a batch, its distinct rows with a ``reason`` and the posting months of the others.

    The others are blanked but for their month, so they collapse to one row per month before anything is shuffled.
    """
    is_rejected = F.isnotnull("reason")
    month = F.date_trunc("month", "posted_at").cast(rows.schema["posted_at"].dataType)
    kept = {name: F.when(is_rejected, F.col(name)) for name in rows.columns}
    found = materialise(
        rows.withColumns(
            {**kept, "posted_at": kept["posted_at"].otherwise(month)}
        ).distinct()
    )
    return found.filter(is_rejected), found.filter(~is_rejected).select("posted_at")


def _append_new_entries(
    table: AppendTable, entries: DataFrame, months: DataFrame, batch: str
) -> None:
    """Append the distinct ``entries`` that are new. Copies share a posting time, so only their ``months`` are read."""
    if not table.has_batch(batch):
        if table.versions.latest():
            entries = entries.join(
                table.read(table.parts_of(months)), "entry_id", "left_anti"
            )
        table.write(entries, batch)


def ingest_ledger(
    stream: DataFrame, *, output_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Append arriving entries to ``entries``, dropping second deliveries however late they come.

    Entries without a tenancy or a balance go to ``quarantine`` with the reason.
    """
    outputs = Outputs(stream.sparkSession, output_dir, "stream_ledger_ingest")
    checked = stream.drop("note").withColumns(
        {
            "posting_lag_days": F.datediff(F.col("posted_at").cast("date"), "period"),
            "reason": F.when(F.isnull("tenancy_ref"), "no_tenancy_ref").when(
                F.isnull("balance"), "no_balance"
            ),
        }
    )
    entries = AppendTable(
        outputs.spark,
        outputs.path("entries"),
        checked.drop("reason").schema,
        by_month="posted_at",
    )
    quarantine = AppendTable(
        outputs.spark, outputs.path("quarantine"), checked.schema, by_month="posted_at"
    )

    def apply(rows: DataFrame, batch: str) -> None:
        rejected, months = _get_rejects_and_months(rows)
        accepted = rows.filter(F.isnull("reason")).drop("reason").distinct()
        parts = {entries: (accepted, months), quarantine: (rejected, rejected)}
        map_concurrently(
            outputs.spark,
            lambda table: _append_new_entries(table, *parts[table], batch),
            parts,
        )

    for_each_batch(checked, outputs, apply, interval)
    return entries.read()


def latest_entries(entries: DataFrame) -> DataFrame:
    """Keep each account's entry for its latest period, and of several the one posted last."""
    return latest_per_key(entries, ["account_number"], ["period", "entry_id"])


def track_latest_balances(
    stream: DataFrame, *, output_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Keep every account's current balance in ``latest_balances``, undisturbed by entries for earlier periods.

    A batch appends one row for each of its accounts and reads nothing; ``latest_entries`` picks those that stand.
    """
    outputs = Outputs(stream.sparkSession, output_dir, "stream_account_latest_balance")
    entries = stream.filter(F.isnotnull("balance")).select(
        "account_number",
        "tenancy_ref",
        "period",
        "entry_id",
        "balance",
        flag(F.col("balance") > 0).alias("in_arrears"),
    )
    balances = AppendTable(
        outputs.spark,
        outputs.path("latest_balances"),
        entries.schema,
        by_key="account_number",
    )

    def apply(rows: DataFrame, batch: str) -> None:
        if not balances.has_batch(batch):
            balances.write(rows, batch, latest_entries)

    for_each_batch(entries, outputs, apply, interval)
    return latest_entries(balances.read())


def update_weekly_totals(
    totals: DataFrame, earlier: DataFrame, arrived: DataFrame
) -> DataFrame:
    """Correct weekly totals by the difference that newly arrived ``weekly_entries`` make to the earlier ones."""
    entries = union_by_name([earlier.withColumn("is_earlier", F.lit(True)), arrived])
    standing = f"max_by(balance, {recency(entries, 'week_start')})"
    differences = (
        entries.groupBy("account_number", "week_start")
        .agg(
            F.expr(f"{standing} FILTER (WHERE is_earlier) AS before"),
            F.expr(f"{standing} AS after"),
        )
        .selectExpr(
            "week_start",
            "if(before IS NULL, 1, 0) AS n_accounts",
            "if(after > 0, 1, 0) - if(before > 0, 1, 0) AS n_in_arrears",
            "greatest(after, 0) - greatest(before, 0) AS total_arrears",
        )
    )
    weeks = totals.unionByName(differences).groupBy("week_start")
    return weeks.agg(
        F.sum("n_accounts").alias("n_accounts"),
        F.sum("n_in_arrears").alias("n_in_arrears"),
        F.sum("total_arrears").cast("decimal(22,2)").alias("total_arrears"),
    )


def track_weekly_totals(
    stream: DataFrame, *, output_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Keep the arrears of weekly accounts in ``weekly_totals``, correcting past weeks for late or restated entries.

    The entries are also appended to ``weekly_entries``, from which a later batch learns what to take back.
    """
    outputs = Outputs(stream.sparkSession, output_dir, "stream_weekly_arrears_totals")
    entries = weekly_entries(stream)
    counted = AppendTable(
        outputs.spark,
        outputs.path("weekly_entries"),
        entries.schema,
        by_month="week_start",
    )
    totals = PartitionedTable(
        outputs.spark, outputs.path("weekly_totals"), TOTALS_SCHEMA
    )

    def apply(rows: DataFrame, batch: str) -> None:
        # The totals go first, as they need the entries without this batch.
        if not totals.has_batch(batch):
            totals.write(
                update_weekly_totals(
                    totals.read(), counted.read(counted.parts_of(rows)), rows
                ),
                batch,
            )
        if not counted.has_batch(batch):
            counted.write(rows, batch)

    for_each_batch(entries, outputs, apply, interval)
    return totals.read()


def long_term_alerts(history: DataFrame, months: int = LONG_TERM_MONTHS) -> DataFrame:
    """Return the months of ``monthly_history`` in which a streak of arrears reaches the given length."""
    return history.filter(F.col("streak_length") == months).selectExpr(
        "tenancy_ref",
        "streak_start",
        "month AS alert_month",
        "balance AS alert_balance",
    )


def track_long_term_alerts(
    stream: DataFrame, *, output_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Keep in ``alerts`` one row per streak that has reached six months, withdrawing it if corrections undo that.

    After each batch the alerts of the tenancies that it touches are worked out again and replace their earlier ones.
    """
    outputs = Outputs(stream.sparkSession, output_dir, "stream_long_term_alerts")
    closing = ClosingBalancesTable(outputs)
    alerts = PartitionedTable(
        outputs.spark, outputs.path("alerts"), ALERTS_SCHEMA, by_key="tenancy_ref"
    )

    def apply(entries: DataFrame, batch: str) -> None:
        if not alerts.has_batch(batch):
            touched = materialise(get_affected_tenancies(entries))
            buckets = alerts.parts_of(touched)
            closing_buckets = (
                buckets
                if closing.table.buckets == alerts.buckets
                else closing.table.parts_of(touched)
            )
            order = closing.order_with(touched, closing_buckets)
            # The balances go first, so that the entries are reduced once and the alerts read only what is left of them.
            closing.merge(entries, batch, order)
            untouched = alerts.read(buckets).join(touched, "tenancy_ref", "left_anti")
            history = build_monthly_history(
                closing_balances(closing.held_for(touched, closing_buckets), order)
            )
            alerts.write(
                untouched.unionByName(long_term_alerts(history)), batch, buckets
            )

    for_each_batch(usable_entries(stream), outputs, apply, interval)
    return alerts.read()
