"""Incremental updates to stored balances and features, handling late, duplicate and restated ledger entries.

Each month's closing entry is selected by a max aggregate, so merges are idempotent and independent of
batch order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.skew import find_hot_keys, spread_join
from hearthline.plans.ledger import (
    arrears_features,
    closing_balances,
    build_monthly_history,
    recency,
    usable_entries,
)
from hearthline.session import materialise
from hearthline.sources.files import compute_fingerprint
from hearthline.sources.outputs import Outputs
from hearthline.sources.stored_tables import AppendTable, PartitionedTable
from hearthline.sources.tables import read_table, table_path

CLOSING_SCHEMA = """
    tenancy_ref bigint, account_number bigint, month date, period date, entry_id bigint,
    balance decimal(12,2), is_weekly boolean"""
FEATURES_SCHEMA = """
    tenancy_ref bigint, tenancy_type string, total_months int, percentage_in_arrears double,
    max_consec_months int, longterm_arrears_num int, current_arrears_length int, last_arrears_status int,
    change_kind string, previous_status int, batch string"""


class ClosingBalancesTable:
    """The stored ``closing_balances`` table, holding the latest entry per account and month.

    Each batch appends only its own closing entries, bucketed by tenancy, and readers deduplicate (merge-on-read).
    """

    def __init__(self, writer: Outputs) -> None:
        self.table = AppendTable(
            writer.spark,
            writer.path("closing_balances"),
            CLOSING_SCHEMA,
            by_key="tenancy_ref",
        )

    def order_with(self, incoming: DataFrame, buckets: set[str]) -> str:
        """Return a recency key that is valid for both the ``incoming`` entry ids and those stored in ``buckets``.

        The stored files are queried directly, as a salted join would prevent the use of their statistics.
        """
        return recency(
            self.table.read(buckets)
            .select("entry_id")
            .union(incoming.select("entry_id")),
            "month",
        )

    def merge(
        self, entries: DataFrame, batch: str, recency_key: str | None = None
    ) -> None:
        """Merge a batch of ``usable_entries``, skipping it if already committed.

        ``recency_key`` is an optional precomputed result of ``order_with``.
        """
        if not self.table.has_batch(batch):
            self.table.write(
                entries, batch, lambda df: closing_balances(df, recency_key)
            )

    def read(self) -> DataFrame:
        """Return all closing balances. A single batch is returned as is, since it was deduplicated on write."""
        stored = self.table.read()
        return stored if self.table.versions.count() == 1 else closing_balances(stored)

    def unmerged(self, entries: DataFrame) -> DataFrame:
        """Return the closing balances of ``usable_entries`` that are missing from the table."""
        return closing_balances(entries).join(self.read(), entries.columns, "left_anti")

    def held_for(
        self, tenancies: DataFrame, buckets: set[str] | None = None
    ) -> DataFrame:
        """Return the stored entries from all batches for the given tenancies, reading only their ``buckets``."""
        stored = self.table.read(
            self.table.parts_of(tenancies) if buckets is None else buckets
        )
        return spread_join(
            stored,
            tenancies,
            "tenancy_ref",
            "left_semi",
            hot_left=find_hot_keys(stored, "tenancy_ref"),
        )

    def history_with(self, entries: DataFrame) -> DataFrame:
        """Return the monthly history of the tenancies in ``usable_entries``, as if those entries were merged.

        Only the affected buckets are read, and other tenancies are filtered out before aggregation.
        """
        buckets = self.table.parts_of(entries)
        stored = self.held_for(entries.select("tenancy_ref").distinct(), buckets)
        return build_monthly_history(
            closing_balances(
                stored.unionByName(entries), self.order_with(entries, buckets)
            )
        )


def upsert_features(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the stored arrears features, recording each tenancy's change kind and previous status."""
    feature_struct = F.struct(*updates.drop("tenancy_ref").columns)
    before, after = F.col("before"), F.col("after")
    joined = stored.select("tenancy_ref", feature_struct.alias("before")).join(
        updates.select("tenancy_ref", feature_struct.alias("after")),
        "tenancy_ref",
        "full",
    )
    change_kind = (
        F.when(before.isNull(), "inserted")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    return joined.withColumn("current", F.coalesce(after, before)).select(
        "tenancy_ref",
        "current.*",
        change_kind.alias("change_kind"),
        before["last_arrears_status"].alias("previous_status"),
    )


def refresh_features(writer: Outputs, entries: DataFrame, batch: str) -> DataFrame:
    """Update the stored ``arrears_features`` from ``usable_entries`` and return them with change-tracking columns.

    Only the affected tenancies are recomputed, and only their buckets are rewritten.
    """
    features = PartitionedTable(
        writer.spark,
        writer.path("arrears_features"),
        FEATURES_SCHEMA,
        by_key="tenancy_ref",
    )
    balances = ClosingBalancesTable(writer)
    if not features.has_batch(batch):
        if features.versions.latest() is None and set(
            balances.table.versions.batches()
        ) <= {batch}:
            # On the initial load the batch is the full history, so deduplicate it once for both tables.
            balances.merge(entries, batch)
            stored = features.read()
            history = build_monthly_history(balances.read())
        else:
            # Commit the features first so they never lag behind the closing balances, even if the run is interrupted.
            stored = features.read(features.parts_of(entries))
            history = balances.history_with(entries)
        features.write(
            upsert_features(stored, arrears_features(history)).withColumn(
                "batch", F.lit(batch)
            ),
            batch,
        )
    balances.merge(entries, batch)
    is_current_batch = F.col("batch") == batch
    change_columns = {
        "change_kind": F.when(is_current_batch, F.col("change_kind")).otherwise(
            "unchanged"
        ),
        "previous_status": F.when(is_current_batch, F.col("previous_status")).otherwise(
            F.col("last_arrears_status")
        ),
    }
    return features.read().withColumns(change_columns).drop("batch")


def _timestamp_literal(value: datetime) -> Column:
    """Return a posting time as a ``timestamp_ntz`` literal to avoid time zone conversion."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def split_by_posting_time(ledger: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a ledger into ``num_batches`` equal-width ``posted_at`` ranges, in chronological order."""
    min_ts, max_ts = ledger.agg(F.min("posted_at"), F.max("posted_at")).first()
    batches = []
    for step in range(1, num_batches if min_ts else 1):
        is_before_cutoff = F.col("posted_at") < _timestamp_literal(
            min_ts + (max_ts - min_ts) * step / num_batches
        )
        batches.append(ledger.filter(is_before_cutoff))
        ledger = ledger.filter(~is_before_cutoff)
    return [*batches, ledger]


def closing_balance_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the ledger in batches into the stored table of month-end balances per account.

    The table tracks committed batches, so an interrupted run resumes from the first uncommitted one.
    """
    balances = ClosingBalancesTable(
        Outputs(spark, output_dir, "closing_balance_upsert")
    )
    fingerprint = compute_fingerprint(spark, [table_path(source_dir, "rent_ledger")])
    for batch_num, batch_df in enumerate(
        split_by_posting_time(read_table(spark, source_dir, "rent_ledger"), batches), 1
    ):
        balances.merge(
            usable_entries(batch_df), f"{fingerprint}-{batch_num}-of-{batches}"
        )
    return balances.read().drop("is_weekly")


def arrears_features_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    posted_from: datetime = datetime(2018, 1, 1),
) -> DataFrame:
    """Update the stored arrears features with all unmerged entries, and report what changed.

    If nothing is stored yet, an initial load is run on the entries posted before ``posted_from``. After that, new
    entries are detected by an anti-join against the merged balances, so late-arriving data is always picked up.
    """
    ledger = read_table(spark, source_dir, "rent_ledger")
    writer = Outputs(spark, output_dir, "arrears_features_refresh")
    if writer.versions("arrears_features").latest() is None:
        is_resumed = writer.versions("closing_balances").has_batch("opening")
        refresh_features(
            writer,
            usable_entries(
                ledger.filter(F.col("posted_at") < _timestamp_literal(posted_from))
            ),
            "opening",
        )
        # Skip the entries just loaded, unless resuming: the interrupted run may have merged a different extract.
        if not is_resumed:
            ledger = ledger.filter(
                F.isnull("posted_at")
                | (F.col("posted_at") >= _timestamp_literal(posted_from))
            )
    unmerged = materialise(
        ClosingBalancesTable(writer).unmerged(usable_entries(ledger))
    )
    return refresh_features(
        writer,
        unmerged,
        compute_fingerprint(
            spark, [table_path(source_dir, "rent_ledger")], posted_from
        ),
    )
