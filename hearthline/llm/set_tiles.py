"""Partition the Jaccard similarity join into tiles of bounded size, regardless of bucket skew.

The input has one row per set: ``set_key``, ``size``, its number of ``copies``, its shared ``shingles`` (rarest
first), and ``homes``, the buckets of its prefix shingles. A hot bucket is split into a grid of tiles. Sets close to
its centre are first grouped into a clique, whose links are derived from counts without pairwise comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.batches import flatten_lists, concat_ranges
from hearthline.llm.frames import hash_uniform, index_array, materialise
from hearthline.llm.set_skipping import Tile
from hearthline.operators.skew import find_hot_keys, spread_join
from hearthline.session import get_shuffle_partitions

# Each set counts as at least this many shingles, which bounds the number of sets per tile side.
MIN_WEIGHT = 200
# Tiles are not split below this many sets per side just to increase parallelism.
MIN_SETS = 128
CENTRE_SAMPLE_SIZE = 32
TILE_RESULT_SCHEMA = pa.schema(
    {"set_key": pa.int64(), "leader": pa.int64(), "links": pa.int64()}
)


def _explode_homes(sets: DataFrame) -> DataFrame:
    return sets.withColumn("home", F.explode(F.array_distinct("homes")))


def _find_cliques(sets: DataFrame, hot_buckets: DataFrame, percent: int) -> DataFrame:
    """Return (set_key, copies, clique) for sets within half the distance threshold of a hot bucket's centre.

    Jaccard distance satisfies the triangle inequality, so all pairs in a clique match. This holds for any centre; a
    majority vote over the shingles of a small sample gives a good one.
    """
    sample = (
        _explode_homes(sets)
        .join(hot_buckets, "home")
        .filter(hash_uniform("set_key") * F.col("crowd") < CENTRE_SAMPLE_SIZE)
    )
    votes = sample.select(
        "home", "crowd", F.explode("shingles").alias("shingle")
    ).groupBy("home", "crowd", "shingle")
    max_count = F.max("count").over(Window.partitionBy("home"))
    majority = votes.count().withColumn("most", max_count).filter("2 * count > most")
    centres = materialise(
        majority.groupBy("home", "crowd").agg(
            F.collect_list("shingle").alias("centre")
        ),
        "centres",
    )
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("bigint")
    is_near_centre = (300 + percent) * overlap >= (100 + percent) * (
        F.col("size") + F.size("centre")
    )
    members = (
        _explode_homes(sets)
        .join(centres, "home")
        .filter(is_near_centre)
        .groupBy("set_key", "copies")
    )
    return members.agg(F.max_by("home", F.struct("crowd", "home")).alias("clique"))


def _clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("set_key").alias("leader"), F.sum("copies").alias("total")
    )
    joined = spread_join(
        cliques, totals, "clique", hot_left=find_hot_keys(cliques, "clique")
    )
    return joined.selectExpr("set_key", "leader", "total - copies AS links").filter(
        "links > 0"
    )


def _plan_tile_grids(
    bucketed_sets: DataFrame, tile_shingles: int, min_weight: int
) -> DataFrame:
    """Return the main clique and grid dimensions of each bucket that has a clique or needs multiple tiles.

    Sets outside the main clique occupy the first ``outer_rows`` rows and ``outer_columns`` columns.
    """
    weight = F.least(
        F.greatest(F.size("shingles"), F.lit(min_weight)), F.lit(tile_shingles)
    )
    loads = bucketed_sets.groupBy("home", "clique").agg(
        F.sum(weight).alias("rows"),
        F.sum(F.when(F.col("indexed"), weight).otherwise(0)).alias("columns"),
    )
    main_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("rows", "columns", "clique"))
    ).alias("main")
    buckets = loads.groupBy("home").agg(
        F.sum("rows").alias("rows"), F.sum("columns").alias("columns"), main_clique
    )
    dimensions = []
    for axis in ("rows", "columns"):
        clique_load = F.coalesce(F.col("main")[axis], F.lit(0))
        outer_tiles = F.ceil((F.col(axis) - clique_load) / tile_shingles)
        dimensions += [
            outer_tiles.alias(f"outer_{axis}"),
            (outer_tiles + F.ceil(clique_load / tile_shingles)).alias(axis),
        ]
    return buckets.select(
        "home", F.col("main.clique").alias("main"), *dimensions
    ).filter("rows > 1 OR main IS NOT NULL")


def _tiles(
    sets: DataFrame, percent: int, tile_shingles: int, min_weight: int
) -> DataFrame:
    """Replicate each set to one row of tiles (probe side) and one column (index side) in each of its buckets.

    The smaller set of a pair is indexed, and must have the common shingle within a shorter prefix. A passage that is
    only a large part of many sets therefore puts them in one bucket without creating a quadratic number of tiles.
    Tiles that would join the main clique with itself are skipped.
    """
    equal_size_overlap = F.ceil(2 * percent * F.col("size") / (100 + percent))
    is_indexed = (
        F.array_position("homes", F.col("home"))
        <= F.size("shingles") - equal_size_overlap + 1
    )
    bucketed_sets = _explode_homes(sets).withColumn("indexed", is_indexed)
    grids = materialise(
        _plan_tile_grids(bucketed_sets, tile_shingles, min_weight), "tile-grids"
    )
    with_grids = bucketed_sets.join(grids, "home", "left").fillna(
        1, ["outer_rows", "rows", "outer_columns", "columns"]
    )
    position, targets = {}, {}
    for axis in ("rows", "columns"):
        clique_position = (
            f"outer_{axis} + pmod(set_key, greatest({axis} - outer_{axis}, 1))"
        )
        position[axis] = F.expr(
            f"if(clique = main, {clique_position}, pmod(set_key, greatest(outer_{axis}, 1)))"
        )
        targets[axis] = index_array(
            F.expr(f"int(if(clique = main, outer_{axis}, {axis}))")
        )
    width = F.col("columns")
    probe_tiles = F.transform(
        targets["columns"], lambda column: position["rows"] * width + column
    )
    index_tiles = F.transform(
        targets["rows"], lambda row: row * width + position["columns"]
    )
    tiles = F.when(F.col("indexed"), F.array_union(probe_tiles, index_tiles)).otherwise(
        probe_tiles
    )
    return with_grids.withColumn("tile", F.explode(tiles)).select(
        "home",
        "tile",
        *sets.columns,
        (F.expr("tile div columns") == position["rows"]).alias("probing"),
        (F.col("indexed") & (F.col("tile") % width == position["columns"])).alias(
            "indexed"
        ),
    )


def _join_tile(table: pa.Table, percent: int) -> pa.Table:
    if len(table) < 2:
        return TILE_RESULT_SCHEMA.empty_table()
    table = table.sort_by([("size", "ascending"), ("set_key", "ascending")])
    keys, sizes, copies, probe_mask, index_mask = (
        table[name].to_numpy()
        for name in ("set_key", "size", "copies", "probing", "indexed")
    )
    cliques = np.asarray(
        table["clique"].combine_chunks().dictionary_encode().indices.fill_null(-1)
    )
    (shingles, offsets), (buckets, bucket_offsets) = flatten_lists(
        table["shingles"]
    ), flatten_lists(table["homes"])
    owned = np.zeros(len(shingles), bool)
    owned[concat_ranges(offsets[:-1], np.diff(bucket_offsets))] = (
        buckets == table["home"][0].as_py()
    )
    links = np.zeros(len(table), np.int64)
    leaders = keys.copy()
    for set_id, matches in Tile(sizes, shingles, offsets, owned, percent).links(
        probe_mask, index_mask
    ):
        if cliques[set_id] >= 0:
            matches = matches[cliques[matches] != cliques[set_id]]
        links[set_id] += copies[matches].sum()
        links[matches] += copies[set_id]
        if (leaders[matches] != leaders[set_id]).any():
            leaders_to_merge = np.append(leaders[matches], leaders[set_id])
            leaders[np.isin(leaders, leaders_to_merge)] = leaders_to_merge.min()
    return pa.table([keys, leaders, links], schema=TILE_RESULT_SCHEMA).filter(links > 0)


def set_links(sets: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """Return (set_key, leader, links), with one row per tile or clique in which a set has a match.

    A set's ``links`` sum to the total copies of all other similar sets. The set-to-leader edges have the same
    connected components as the full similarity graph.
    """
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    bucket_sizes = _explode_homes(sets).groupBy("home").agg(F.count("*").alias("crowd"))
    num_pairs, max_bucket_size = bucket_sizes.selectExpr(
        "coalesce(sum(pow(crowd, 2)), 0)", "coalesce(max(crowd), 0)"
    ).first()
    max_sets_per_side = max(1, tile_shingles // MIN_WEIGHT)
    # Limit each tile to roughly one task's share of the pairs.
    sets_per_side = min(
        max_sets_per_side, max(MIN_SETS, math.sqrt(num_pairs / num_partitions))
    )
    cliques = None
    if max_bucket_size > max_sets_per_side:
        hot_buckets = materialise(
            bucket_sizes.filter(F.col("crowd") > max_sets_per_side), "crowds"
        )
        cliques = materialise(_find_cliques(sets, hot_buckets, percent), "cliques")
        sets = sets.join(cliques.drop("copies"), "set_key", "left")
    else:
        sets = sets.withColumn("clique", F.lit(None).cast("bigint"))

    # Assign a bucket's tiles to consecutive partitions.
    partition_id = F.pmod(F.hash("home") + F.col("tile"), F.lit(num_partitions)).cast(
        "int"
    )
    tiles = _tiles(
        sets, percent, tile_shingles, math.ceil(tile_shingles / sets_per_side)
    ).withColumn("task", partition_id)
    tile_links = (
        tiles.repartitionById(num_partitions, "task")
        .groupBy("task", "home", "tile")
        .applyInArrow(
            lambda table: _join_tile(table, percent),
            "set_key bigint, leader bigint, links bigint",
        )
    )
    return tile_links.union(_clique_links(cliques)) if cliques else tile_links
