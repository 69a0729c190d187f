"""Tests that incrementally updated tables match a full recompute, regardless of arrival order or job failures."""

from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthline.plans import ledger_updates
from hearthline.plans.events_sql import EVENT_HOUSEHOLDS
from hearthline.plans.households import read_stays
from hearthline.plans.ledger import build_ledger_history, recency, usable_entries
from hearthline.plans.ledger_sql import (
    ARREARS_FEATURES,
    CLOSING_BALANCES,
    WEEKLY_BALANCES,
)
from hearthline.plans.ledger_updates_sql import REFRESHED_FEATURES
from hearthline.sources import stored_tables, versions
from hearthline.sources.outputs import Outputs
from hearthline.sources.stored_tables import AppendTable
from hearthline.sources.tables import read_table
from hearthline.streaming import ledger as streams
from hearthline.streaming.events import describe_event_households
from hearthline.streaming.runner import read_stream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    settings,
    with_read_counter,
    write_tables,
)


@contextmanager
def stopping_at(monkeypatch, table, version):
    """Inject a failure after a table version's data files are written but before its commit marker is."""
    original_write_json = versions.write_json

    def write_or_fail(spark, path, content):
        if f"/{table}/_log/" in path and content["version"] == version:
            raise InterruptedError("stopped by the test")
        original_write_json(spark, path, content)

    with monkeypatch.context() as patch:
        patch.setattr(versions, "write_json", write_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


@pytest.fixture
def interrupted(spark, awkward_source, tmp_path, monkeypatch):
    """Stream a randomly ordered edge-case table in three batches, failing in the second and then restarting."""

    def run(job, source_table, target_table, *args):
        arrow_table = pq.read_table(f"{awkward_source}/{source_table}.parquet")
        (tmp_path / "in").mkdir()
        for batch_id in range(3):
            pq.write_table(
                arrow_table[batch_id::3], f"{tmp_path}/in/{batch_id}.parquet"
            )
        stream = read_stream(spark, f"{tmp_path}/in", source_table, files_per_batch=1)
        with stopping_at(monkeypatch, target_table, 2):
            job(stream, *args, output_dir=f"{tmp_path}/out")
        result_df = job(stream, *args, output_dir=f"{tmp_path}/out")
        assert Outputs(spark, f"{tmp_path}/out").versions(target_table).batches() == [
            "batch-0",
            "batch-1",
            "batch-2",
        ]
        return result_df

    return run


@pytest.fixture(scope="module")
def ledger(spark, awkward_source):
    return read_table(spark, awkward_source, "rent_ledger")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a file of ledger entries to a landing directory and returns a stream over it."""
    (landing := tmp_path / "in").mkdir()

    def add_batch(entries):
        pq.write_table(
            make_arrow_table("rent_ledger", entries),
            landing / f"{len(list(landing.iterdir()))}.parquet",
        )
        return read_stream(spark, str(landing), "rent_ledger")

    return add_batch


def test_ingest_stores_each_entry_exactly_once(spark, interrupted, ledger, tmp_path):
    stored_df = interrupted(streams.ingest_ledger, "rent_ledger", "entries")
    entries = set(ledger.drop("note").collect())
    valid = {
        row
        for row in entries
        if row.tenancy_ref is not None and row.balance is not None
    }
    assert_same_rows(
        stored_df.collect(),
        [(*row, (row.posted_at.date() - row.period).days) for row in valid],
    )
    quarantine = AppendTable(
        spark,
        f"{tmp_path}/out/quarantine",
        "entry_id bigint, reason string",
        "posted_at",
    )
    expected_reasons = [
        (row.entry_id, "no_tenancy_ref" if row.tenancy_ref is None else "no_balance")
        for row in entries - valid
    ]
    assert_same_rows(quarantine.read().collect(), expected_reasons)


def test_ingest_scans_each_batch_twice(deliver, ledger, tmp_path):
    entries = [row.asDict() for row in ledger.collect()]
    for batch in (entries[::2], entries):
        stream, read_counter = with_read_counter(deliver(batch))
        streams.ingest_ledger(stream, output_dir=f"{tmp_path}/out")
        assert read_counter.value == 2 * len(batch)


def test_ingest_handles_nulls_duplicate_ids_and_empty_batches(spark, deliver, tmp_path):
    may = datetime(2017, 5, 31, 23, 59, 59)
    june = datetime(2017, 6, 1)
    owed = Decimal(10)
    accepted = [
        (1, 1, owed, may),
        (1, 2, owed, may),
        (2, 1, owed, None),
        (None, 1, owed, june),
    ]
    rejected = [(3, None, owed, may), (4, 1, None, june), (5, None, None, None)]
    last_batch = [(1, 3, owed, may), rejected[0], (4, 1, owed, june)]
    columns = ("entry_id", "tenancy_ref", "balance", "posted_at")
    for batch in ((accepted + rejected) * 2, [], last_batch):
        stream = deliver(dict(zip(columns, entry)) for entry in batch)
        stored_df = streams.ingest_ledger(stream, output_dir=f"{tmp_path}/out").select(
            *columns
        )
    assert_same_rows(stored_df.collect(), [*accepted, last_batch[-1]])
    quarantine = AppendTable(
        spark, f"{tmp_path}/out/quarantine", stored_df.schema, "posted_at"
    )
    assert_same_rows(quarantine.read().collect(), rejected)


def test_latest_balances(interrupted, ledger):
    entries = sorted(
        ledger.filter("balance IS NOT NULL").collect(),
        key=lambda row: (row.period, row.entry_id),
    )
    latest = {row.account_number: row for row in entries}.values()
    expected = [
        (
            r.account_number,
            r.tenancy_ref,
            r.period,
            r.entry_id,
            r.balance,
            int(r.balance > 0),
        )
        for r in latest
    ]
    assert_same_rows(
        interrupted(
            streams.track_latest_balances, "rent_ledger", "latest_balances"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("stopped_table", ["weekly_totals", "weekly_entries"])
def test_weekly_totals(interrupted, awkward_source, stopped_table):
    expected = f"""
        SELECT week_start, count(*) AS n_accounts, count(*) FILTER (balance > 0) AS n_in_arrears,
               sum(greatest(balance, 0)) AS total_arrears
        FROM ({WEEKLY_BALANCES}) GROUP BY week_start"""
    assert_matches_sql(
        interrupted(streams.track_weekly_totals, "rent_ledger", stopped_table),
        awkward_source,
        expected,
    )


def test_long_term_alerts(interrupted, ledger):
    expected = streams.long_term_alerts(build_ledger_history(ledger)).collect()
    assert expected
    assert_same_rows(
        interrupted(streams.track_long_term_alerts, "rent_ledger", "alerts").collect(),
        expected,
    )


def test_alerts_aggregate_each_entry_once_and_recover_from_failed_balance_commit(
    interrupted, ledger, monkeypatch
):
    sources = set()
    original_write = stored_tables.PartitionedTable.write

    def write_spy(table, df, *args):
        sources.update(
            file.split("/out/")[-1].split("/")[0] for file in df.inputFiles()
        )
        assert "closing_balances" in sources
        original_write(table, df, *args)

    monkeypatch.setattr(stored_tables.PartitionedTable, "write", write_spy)
    alerts_df = interrupted(
        streams.track_long_term_alerts, "rent_ledger", "closing_balances"
    )
    assert_same_rows(
        alerts_df.collect(),
        streams.long_term_alerts(build_ledger_history(ledger)).collect(),
    )
    assert sources <= {"closing_balances", "alerts"}


def test_alerts_scan_batch_twice_and_build_recency_key_once(
    deliver, ledger, as_if_huge, monkeypatch
):
    plans = []

    def recency_key_spy(entries, start):
        plans.append(entries._jdf.queryExecution().analyzed().toString())
        return recency(entries, start)

    expected = streams.long_term_alerts(build_ledger_history(ledger)).collect()
    for module in ("ledger", "ledger_updates"):
        monkeypatch.setattr(
            f"hearthline.plans.{module}.recency", recency_key_spy, raising=False
        )
    stream, read_counter = with_read_counter(
        deliver(row.asDict() for row in ledger.collect())
    )
    assert_same_rows(streams.track_long_term_alerts(stream).collect(), expected)
    assert read_counter.value == 2 * ledger.count()
    assert len(plans) == 1 and "Join" not in plans[0]


@pytest.mark.parametrize("entry_id", [-(2**63), 2**63 - 1])
def test_alerts_handle_extreme_ids_nulls_duplicates_and_empty_batches(
    deliver, tmp_path, monkeypatch, entry_id
):
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_GENERATION", 2)

    def process_batch(*entries):
        stream = deliver(
            dict(zip(("entry_id", "tenancy_ref", "period", "balance"), entry))
            for entry in entries * 2
        )
        return [
            tuple(row)
            for row in streams.track_long_term_alerts(
                stream, output_dir=f"{tmp_path}/out"
            ).collect()
        ]

    streak = (1, date(2016, 1, 1), date(2016, 6, 1))
    arrears_entries = [
        (month, 1, date(2016, month, 1), Decimal(10)) for month in range(1, 7)
    ]
    assert process_batch(
        *arrears_entries, (entry_id, 1, date(2016, 6, 10), Decimal(20))
    ) == [(*streak, 20)]
    assert process_batch(
        (7, 1, date(2016, 6, 20), Decimal(30)), (8, 1, None, Decimal(40))
    ) == [(*streak, 30)]
    assert process_batch(
        (9, None, date(2016, 6, 30), Decimal(0)), (10, 1, date(2016, 6, 30), None)
    ) == [(*streak, 30)]


def test_event_households(spark, awkward_source, interrupted):
    stays = read_stays(spark, awkward_source)
    enriched_df = interrupted(
        describe_event_households, "arrears_events", "event_households", stays
    )
    expected = f"""
        SELECT tenancy_ref, event_date, long_term_indicator, coalesce(num_children + num_adults, 0) AS num_people,
               num_children, num_adults, num_oaps
        FROM ({EVENT_HOUSEHOLDS})"""
    assert_matches_sql(
        enriched_df.drop("source_file", "row_no"), awkward_source, expected
    )


def test_alert_is_raised_updated_and_retracted(spark, tmp_path):
    (tmp_path / "in").mkdir()

    def process_batch(batch_id, balances):
        defaults = {
            "tenancy_ref": 1,
            "account_number": 1,
            "posted_at": datetime(2017, batch_id, 1),
        }
        entries = [
            {
                **defaults,
                "entry_id": 100 * batch_id + month,
                "period": date(2016, month, 1),
                "balance": Decimal(owed),
            }
            for month, owed in balances.items()
        ]
        pq.write_table(
            make_arrow_table("rent_ledger", entries),
            f"{tmp_path}/in/{batch_id}.parquet",
        )
        stream = read_stream(spark, f"{tmp_path}/in", "rent_ledger")
        alerts = streams.track_long_term_alerts(
            stream, output_dir=f"{tmp_path}/out"
        ).collect()
        return [
            (alert.streak_start.month, alert.alert_month.month, alert.alert_balance)
            for alert in alerts
        ]

    assert process_batch(1, {month: 10 * month for month in range(2, 8)}) == [
        (2, 7, 70)
    ]
    assert process_batch(2, {1: 5}) == [(1, 6, 60)]
    assert process_batch(3, {4: 0}) == []


def test_resume_fails_when_checkpoint_is_missing(spark, tmp_path):
    AppendTable(spark, f"{tmp_path}/out/entries", "id bigint").write(
        spark.range(1), "batch-0"
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streams.ingest_ledger(
            read_stream(spark, str(tmp_path), "rent_ledger"),
            output_dir=f"{tmp_path}/out",
        )


def test_closing_balance_upsert_resumes_and_is_idempotent(
    spark, awkward_source, ledger, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "closing_balances", 2):
        ledger_updates.closing_balance_upsert(
            spark, awkward_source, output_dir=str(tmp_path)
        )
    result_df = ledger_updates.closing_balance_upsert(
        spark, awkward_source, output_dir=str(tmp_path)
    )
    assert_matches_sql(result_df, awkward_source, CLOSING_BALANCES)

    table = ledger_updates.ClosingBalancesTable(Outputs(spark, str(tmp_path)))
    assert len(table.table.versions.batches()) == 3
    table.merge(
        usable_entries(ledger_updates.split_by_posting_time(ledger, 2)[0]), "once-more"
    )
    assert_matches_sql(table.read().drop("is_weekly"), awkward_source, CLOSING_BALANCES)


def test_failed_refresh_preserves_previous_features_and_can_be_retried(
    spark, awkward_source, ledger, tmp_path, monkeypatch
):
    writer = Outputs(spark, str(tmp_path))
    with stopping_at(monkeypatch, "arrears_features", 2):
        ledger_updates.arrears_features_refresh(
            spark, awkward_source, output_dir=writer.folder
        )
    previous_df = spark.read.parquet(writer.current("arrears_features")).select(
        "tenancy_ref", "last_arrears_status"
    )
    _, expected = run_sql(
        awkward_source,
        f"SELECT tenancy_ref, previous_status FROM ({REFRESHED_FEATURES}) WHERE change_kind <> 'inserted'",
    )
    assert_same_rows(previous_df.collect(), expected)

    refreshed_df = ledger_updates.arrears_features_refresh(
        spark, awkward_source, output_dir=writer.folder
    )
    assert_matches_sql(refreshed_df, awkward_source, REFRESHED_FEATURES)
    replayed_df = ledger_updates.refresh_features(
        writer, usable_entries(ledger), "once-more"
    )
    assert {row.change_kind for row in replayed_df.collect()} == {"unchanged"}
    assert_matches_sql(
        replayed_df.drop("change_kind", "previous_status"),
        awkward_source,
        ARREARS_FEATURES,
    )


def test_refresh_failure_between_table_commits_loses_no_data(
    spark, awkward_source, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "closing_balances", 1):
        ledger_updates.arrears_features_refresh(
            spark, awkward_source, output_dir=str(tmp_path)
        )
    refreshed_df = ledger_updates.arrears_features_refresh(
        spark, awkward_source, output_dir=str(tmp_path)
    )
    assert_matches_sql(refreshed_df, awkward_source, REFRESHED_FEATURES)


def test_initial_refresh_aggregates_each_entry_once(
    spark, awkward_source, ledger, monkeypatch
):
    counters = []

    def usable_entries_spy(df):
        entries, read_counter = with_read_counter(usable_entries(df))
        counters.append(read_counter)
        return entries

    monkeypatch.setattr(ledger_updates, "usable_entries", usable_entries_spy)
    refreshed_df = ledger_updates.arrears_features_refresh(spark, awkward_source)
    assert_matches_sql(refreshed_df, awkward_source, REFRESHED_FEATURES)
    # The counting UDF prevents the use of Parquet statistics, so finding the ID range takes a second scan here.
    assert (
        sum(read_counter.value for read_counter in counters)
        == 2 * usable_entries(ledger).count()
    )


def test_refresh_handles_nulls_and_duplicates(spark, tmp_path):
    columns = (
        "entry_id",
        "tenancy_ref",
        "account_number",
        "account_kind",
        "period",
        "balance",
        "posted_at",
    )
    early = datetime(2017, 6, 1)
    late = datetime(2018, 1, 1)
    owed = Decimal(10)
    paid = Decimal(0)
    entries = [
        (1, 1, 1, "monthly", date(2017, 5, 1), owed, early),
        (2, 1, 1, "monthly", date(2017, 5, 1), paid, None),
        (3, 2, None, None, date(2017, 5, 29), owed, early),
        (4, 2, None, "weekly", date(2017, 5, 1), paid, late),
        (5, 3, 3, "weekly", date(2017, 5, 29), owed, early),
        (6, 3, 3, "weekly", date(2017, 5, 1), paid, late),
        (7, 4, 4, "monthly", None, owed, late),
        (8, None, 5, "monthly", date(2017, 5, 1), owed, early),
        (9, 5, 5, "monthly", date(2017, 5, 1), None, late),
    ]
    source = write_tables(
        tmp_path, rent_ledger=[dict(zip(columns, entry)) for entry in entries * 2]
    )
    expected = [
        (1, "monthly", 1, 0.0, 0, 0, 0, 0, "updated", 1),
        (2, "weekly", 1, 100.0, 1, 0, 1, 1, "updated", 1),
        (3, "weekly", 1, 100.0, 1, 0, 1, 1, "unchanged", 1),
        (4, "monthly", 1, 0.0, 0, 0, None, 0, "inserted", None),
    ]
    assert_same_rows(
        ledger_updates.arrears_features_refresh(spark, source).collect(), expected
    )


def test_refresh_resumes_on_larger_extract_after_first_features_commit_fails(
    spark, awkward_source, tmp_path, monkeypatch
):
    entries = pq.read_table(f"{awkward_source}/rent_ledger.parquet").to_pylist()
    partial_source = write_tables(tmp_path / "in", rent_ledger=entries[::2])
    with stopping_at(monkeypatch, "arrears_features", 1):
        ledger_updates.arrears_features_refresh(
            spark, partial_source, output_dir=f"{tmp_path}/out"
        )
    refreshed_df = ledger_updates.arrears_features_refresh(
        spark, awkward_source, output_dir=f"{tmp_path}/out"
    )
    assert_matches_sql(
        refreshed_df.drop("change_kind", "previous_status"),
        awkward_source,
        ARREARS_FEATURES,
    )


@pytest.mark.parametrize("posted_from", [datetime(2018, 1, 1), datetime(2018, 3, 1)])
def test_second_refresh_includes_late_arriving_entries(
    spark, small_source, tmp_path, posted_from
):
    entries = pq.read_table(f"{small_source}/rent_ledger.parquet").to_pylist()
    late_entries = [
        row
        for row in entries
        if (row["tenancy_ref"] or 0) % 2 and row["posted_at"].month in (12, 2)
    ]
    withheld_ids = {row["entry_id"] for row in late_entries}
    withheld_ids |= {
        row["entry_id"]
        for row in entries
        if row["tenancy_ref"] == late_entries[0]["tenancy_ref"]
    }
    on_time_entries = [row for row in entries if row["entry_id"] not in withheld_ids]
    partial_source = write_tables(tmp_path / "in", rent_ledger=on_time_entries)
    ledger_updates.arrears_features_refresh(
        spark, partial_source, output_dir=f"{tmp_path}/out"
    )
    refreshed_df = ledger_updates.arrears_features_refresh(
        spark, small_source, output_dir=f"{tmp_path}/out", posted_from=posted_from
    )
    previous_by_tenancy = {
        row[0]: row for row in run_sql(partial_source, ARREARS_FEATURES)[1]
    }
    expected = []
    for row in run_sql(small_source, ARREARS_FEATURES)[1]:
        old = previous_by_tenancy.get(row[0])
        expected.append(
            (*row, "unchanged" if row == old else "updated", old[-1])
            if old
            else (*row, "inserted", None)
        )
    assert {row[-2] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_same_rows(refreshed_df.collect(), expected)


def test_single_tenancy_batch_reads_and_writes_small_fraction_of_state(
    spark, medium_source, tmp_path
):
    writer = Outputs(spark, str(tmp_path))
    entries = usable_entries(read_table(spark, medium_source, "rent_ledger"))
    tenancy_count = ledger_updates.refresh_features(writer, entries, "all").count()
    batch_df = entries.orderBy("tenancy_ref", "entry_id").limit(1)
    table = ledger_updates.ClosingBalancesTable(writer)
    scanned_files = set(table.history_with(batch_df).inputFiles()) & set(
        table.read().inputFiles()
    )
    assert 0 < len(scanned_files) < len(table.read().inputFiles()) / 10
    with settings(spark, {stored_tables.BUCKETS_SETTING: "5"}):
        assert (
            ledger_updates.refresh_features(writer, batch_df, "one").count()
            == tenancy_count
        )
    assert spark.read.parquet(writer.current("closing_balances")).count() == 1
    assert (
        spark.read.parquet(writer.current("arrears_features")).count()
        < tenancy_count / 10
    )


def test_append_table_compacts_directories_and_bounds_listing_size(
    spark, tmp_path, monkeypatch
):
    listings, original_glob = [], versions.glob
    for module in (versions, stored_tables):
        monkeypatch.setattr(
            module,
            "glob",
            lambda *args: listings.append(original_glob(*args)) or listings[-1],
        )
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_GENERATION", 3)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(13):
        assert not table.has_batch(f"batch-{batch_id}")
        table.write(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert sorted(row.id for row in table.read().collect()) == list(range(13))
    assert (len(table.read().inputFiles()), len(table.superseded())) == (3, 10)
    assert table.has_batch("batch-0") and max(map(len, listings)) == 1


def test_large_batch_uses_more_partitions_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    entries = [
        {
            "entry_id": i,
            "account_number": i % 7,
            "period": date(2017, 1, 1),
            "balance": Decimal(i),
        }
        for i in range(20_000)
    ]
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table("rent_ledger", entries),
        file := tmp_path / "in/0.parquet",
        row_group_size=500,
    )
    sizes = []
    original_latest_entries = streams.latest_entries

    def latest_entries_spy(df):
        sizes.extend(
            count
            for _, count in df.selectExpr("spark_partition_id() p")
            .groupBy("p")
            .count()
            .collect()
        )
        return original_latest_entries(df)

    monkeypatch.setattr(streams, "latest_entries", latest_entries_spy)
    monkeypatch.setattr(
        "hearthline.streaming.runner.MOST_BYTES_PER_TASK", file.stat().st_size // 10
    )
    original_conf = spark.conf.getAll
    balances_df = streams.track_latest_balances(
        read_stream(spark, f"{tmp_path}/in", "rent_ledger")
    )
    assert sorted(row.entry_id for row in balances_df.collect()) == list(
        range(19_993, 20_000)
    )
    assert max(sizes) <= 3_000 and spark.conf.getAll == original_conf
