"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from hearthline.operators import skew
from hearthline.operators.keys import with_exists_flag, is_allowed_key, latest_per_key
from hearthline.operators.skew import find_hot_keys, spread_join
from hearthline.plans import modelling_file, wide_view
from tests.support import (
    as_hot_keys,
    assert_same_rows,
    settings,
    with_read_counter,
    write_tables,
)

RNG = random.Random(3)
LEFT = [
    (RNG.choice([1, 1, 1, 2, 3, 4, None, None]), RNG.randrange(5)) for _ in range(120)
]
RIGHT = [(RNG.choice([1, 2, 2, 2, 5, None]), RNG.randrange(3)) for _ in range(30)]


def reference_join(how, nulls_match):
    for key, a in LEFT:
        matches = [
            b
            for right_key, b in RIGHT
            if right_key == key and (nulls_match or key is not None)
        ]
        if how in ("inner", "left"):
            yield from ((key, a, b) for b in matches or [None] * (how == "left"))
        elif bool(matches) == (how == "left_semi"):
            yield key, a


@pytest.fixture(scope="module")
def sides(spark):
    return spark.createDataFrame(LEFT, "key bigint, a int"), spark.createDataFrame(
        RIGHT, "key bigint, b int"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_reference_join(spark, sides, how, nulls_match):
    hot_right = (
        as_hot_keys(spark, {2: 50, 1: 2, 5: 1, None: 3})
        if how in ("inner", "left")
        else None
    )
    hot_left = as_hot_keys(spark, {1: 7, 4: 3, None: 5})
    joined_df = spread_join(
        *sides,
        "key",
        how,
        hot_left=hot_left,
        hot_right=hot_right,
        nulls_match=nulls_match,
    )
    assert_same_rows(joined_df.collect(), reference_join(how, nulls_match))


def test_salted_join_rejects_unsupported_joins(spark, sides):
    with pytest.raises(ValueError, match="full"):
        spread_join(*sides, "key", "full")
    with pytest.raises(ValueError, match="right side"):
        spread_join(*sides, "key", "left_anti", hot_right=as_hot_keys(spark, {2: 2}))


def test_hot_key_with_duplicate_rows_is_detected_and_salted(spark):
    df = spark.range(0, 90_000, 1, 32).selectExpr("if(id % 3 = 0, -1, id) AS key")
    with settings(
        spark,
        {
            "spark.hearthline.rowsPerSlice": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        hot_keys = find_hot_keys(df, "key")
        flagged_df = with_exists_flag(
            df, df.filter("key < 0"), "key", "marked", hot=hot_keys
        )
        partition_counts = (
            flagged_df.groupBy(F.spark_partition_id())
            .agg(F.sum("marked").alias("copies"))
            .collect()
        )
    assert [row.key for row in hot_keys.table.collect()] == [-1]
    assert sum(partition.copies for partition in partition_counts) == 30_000
    assert max(partition.copies for partition in partition_counts) < 12_000


@pytest.mark.parametrize("most_broadcast_keys", [10_000, 10])
def test_many_hot_keys_are_each_salted_across_partitions(
    spark, monkeypatch, most_broadcast_keys
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_KEYS", most_broadcast_keys)
    df = spark.range(300_000).selectExpr("id % 1500 AS key", "id")
    lookup_df = spark.range(1_500).selectExpr("id AS key")
    with settings(
        spark,
        {
            "spark.hearthline.rowsPerSlice": "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = spread_join(df, lookup_df, "key", hot_left=find_hot_keys(df, "key"))
        partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
        key_stats = (
            partition_id_df.groupBy("key")
            .agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks"))
            .collect()
        )
    assert [row.n for row in key_stats] == [200] * 1_500
    assert min(row.tasks for row in key_stats) > 3


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (wide_view, wide_view.tenancy_wide_view),
        (modelling_file, modelling_file.modelling_table_build),
    ],
)
def test_household_ref_shared_by_many_tenancies_is_salted(
    spark, tmp_path, monkeypatch, module, job
):
    joins = {}

    def record_join(left, right, on, *args, **kwargs):
        joins[on] = spread_join(left, right, on, *args, **kwargs)
        return joins[on]

    # Later shuffles may coalesce partitions this small, so measure the fan-out join in isolation.
    monkeypatch.setattr(module, "spread_join", record_join)
    source = write_tables(
        tmp_path,
        tenancy_instances=[
            {"tenancy_ref": n, "household_ref": 1, "main_tenant_ind": "Y"}
            for n in range(200)
        ],
        household_persons=[{"household_ref": 1, "person_ref": n} for n in range(200)],
        parties=[{"person_ref": n, "language": str(n)} for n in range(200)],
        revenue_accounts=[
            {"account_number": n, "tenancy_ref": n, "account_type": "REN"}
            for n in range(200)
        ],
    )
    with settings(spark, {"spark.hearthline.rowsPerSlice": "2000"}):
        job(spark, source)
    partition_counts = [
        count
        for _, count in joins["household_ref"]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_counts) == 40_000
    assert max(partition_counts) < 12_000


def test_exclusion_drops_null_keys_even_if_the_list_is_empty(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "key bigint")
    assert_same_rows(df.filter(is_allowed_key("key", [5])).collect(), [(1,)])
    assert_same_rows(df.filter(is_allowed_key("key", [])).collect(), [(1,), (5,)])


def test_latest_per_key_deduplicates_and_preserves_null_values(spark):
    rows = [("x", 1, 1), (None, 1, 2), ("z", 2, 1), ("z", 2, 1)]
    df = spark.createDataFrame(rows, "value string, key int, time int")
    assert_same_rows(
        latest_per_key(df, ["key"], ["time"]).collect(), [(None, 1, 2), ("z", 2, 1)]
    )


def test_find_hot_keys_scans_input_once(spark):
    df, read_counter = with_read_counter(
        spark.range(300).selectExpr("id % 3 AS key", "10000 AS weight")
    )
    assert find_hot_keys(df, "key", weight="weight").table.count() == 3
    assert read_counter.value == 300
