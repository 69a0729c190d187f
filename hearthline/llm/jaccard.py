"""Exact n-gram Jaccard self-join of a corpus, reported as clusters of similar documents.

Texts are never shuffled. One pass finds documents with identical shingle sets; a second shuffles the shingle hashes,
packed into arrays, to count them. Then:

1. Only shingles shared by multiple sets are kept, since the others affect only a set's size. Sets with too few shared
   shingles cannot match and are pruned. The remaining sets sort their shingles by ascending frequency.
2. Prefix filtering: similar sets share a shingle in their short prefixes. Each shingle has a bucket (``home``), the
   minimum key of the sets containing it (``holder``), and each set is replicated to the buckets of its prefix.
   Shingles that occur in the same sets share a bucket, which keeps replication low.
3. ``set_tiles`` splits the buckets into tiles of bounded size. Each tile is joined by ``set_skipping``, and returns a
   link count and one edge per set instead of all matching pairs.

Hot shingles, which occur in too many sets for one task, are detected by sampling and treated as frequent without an
exact count. Counts only order the shingles, so the sample affects partitioning and never the result. Groups of exact
duplicates and close near-duplicates take linear time. Groups of texts that barely meet the similarity threshold are
compared tile by tile, which takes quadratic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.batches import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    iter_text_blocks,
    iter_text_slices,
)
from hearthline.llm.frames import (
    hash_uniform,
    document_key,
    materialise,
    unused_column_name,
    sanitise_text,
)
from hearthline.llm.set_skipping import min_candidate_size
from hearthline.llm.set_tiles import set_links
from hearthline.llm.shingles import hash_sets, shingle_sets
from hearthline.operators.components import connected_components
from hearthline.operators.skew import find_hot_keys, spread_join
from hearthline.session import get_shuffle_partitions

TEXT_BLOCK_BYTES = 4 << 20
SHINGLES_PER_TASK = 2_500_000
# A shingle is hot if it would fill this fraction of a task. The sample is sized to contain it about this many times.
HOT_SHARE = 1 / 8
HOT_SAMPLE_OCCURRENCES = 32
MAX_HOT_SHINGLES = 1_000_000
POSTINGS_SCHEMA = "part int, holder array<bigint>, shingle array<bigint>"
SHARED_POSTINGS_SCHEMA = (
    f"{POSTINGS_SCHEMA}, commonness array<tinyint>, home array<bigint>"
)


def _pack_by_partition(partition_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack the columns into one row of arrays per partition, preserving order within each partition."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts = np.flatnonzero(mark_run_starts(partition_ids[order]))
    lists = {
        name: list_array(values[order], np.append(starts, len(partition_ids)))
        for name, values in columns.items()
    }
    return pa.table({"part": partition_ids[order[starts]].astype(np.int32), **lists})


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, values)
    found = np.append(sorted_keys, 0)[positions] == values
    found &= positions < len(sorted_keys)
    return found, positions[found]


def _summarise_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingles, offsets = shingle_sets(texts, width)
            yield pa.StructArray.from_arrays(
                [hash_sets(shingles, offsets), np.diff(offsets)], ["set_key", "size"]
            )

    summary = F.arrow_udf(summarise, "set_key bigint, size bigint")("text")
    return documents.select("document", summary.alias("summary")).select(
        "document", "summary.*"
    )


def _build_postings(
    documents: DataFrame,
    width: int,
    num_partitions: int,
    hot_shingles: Broadcast | None = None,
) -> DataFrame:
    """Build (set key, shingle) postings, assigned to partitions by shingle, or by set key for hot shingles.

    Identical sets are deduplicated within each block.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(
            (batch["text"] for batch in batches), TEXT_BLOCK_BYTES
        ):
            shingles, offsets = shingle_sets(pa.concat_arrays(block), width)
            unique_keys, first_indices = np.unique(
                hash_sets(shingles, offsets), return_index=True
            )
            sizes = np.diff(offsets)[first_indices]
            set_keys = np.repeat(unique_keys, sizes)
            shingles = shingles[concat_ranges(offsets[first_indices], sizes)]
            partition_keys = (
                np.where(
                    _lookup_sorted(hot_shingles.value[0], shingles)[0],
                    set_keys,
                    shingles,
                )
                if hot_shingles
                else shingles
            )
            yield from _pack_by_partition(
                partition_keys % num_partitions, holder=set_keys, shingle=shingles
            ).to_batches()

    return documents.select("text").mapInArrow(emit_postings, POSTINGS_SCHEMA)


def _find_hot_shingles(
    documents: DataFrame, width: int, num_partitions: int, hot_threshold: float
) -> Broadcast:
    """Use a sample to find shingles that occur in roughly ``hot_threshold`` or more sets.

    Return a broadcast of the sorted shingles, their estimated counts and their buckets.
    """
    sample_rate = HOT_SAMPLE_OCCURRENCES / hot_threshold
    sampled_postings = _build_postings(
        documents.filter(hash_uniform("document") < sample_rate), width, num_partitions
    )
    by_shingle = sampled_postings.select(
        F.inline(F.arrays_zip("holder", "shingle"))
    ).groupBy("shingle")
    frequencies = by_shingle.agg(
        (F.count("*") / sample_rate).alias("count"), F.min("holder").alias("home")
    )
    # Shingles beyond the limit fall back to exact counting.
    ranked = frequencies.filter(F.col("count") >= hot_threshold / 2).orderBy(
        F.desc("count"), "shingle"
    )
    hot_table = ranked.limit(MAX_HOT_SHINGLES).toArrow().sort_by("shingle")
    return documents.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in hot_table.columns]
    )


def _find_shared_postings(
    postings: DataFrame, num_partitions: int, hot_shingles: Broadcast | None
) -> DataFrame:
    """Return the postings of shingles that occur in multiple sets, assigned to partitions by set key."""

    def count_shingles(table: pa.Table) -> pa.Table:
        (set_keys, _), (shingles, _) = flatten_lists(table["holder"]), flatten_lists(
            table["shingle"]
        )
        order = np.argsort(shingles)
        set_keys = set_keys[order]
        shingles = shingles[order]
        is_run_start = mark_run_starts(shingles)
        is_repeated = ~(is_run_start & np.append(is_run_start[1:], True))
        if hot_shingles:
            is_repeated |= _lookup_sorted(hot_shingles.value[0], shingles)[0]
        set_keys = set_keys[is_repeated]
        shingles = shingles[is_repeated]
        # Deduplicate postings so that identical sets from different blocks count once.
        order = np.lexsort((set_keys, shingles))
        order = order[mark_run_starts(shingles[order], set_keys[order])]
        set_keys = set_keys[order]
        shingles = shingles[order]
        starts = np.flatnonzero(mark_run_starts(shingles))
        lengths = np.diff(starts, append=len(shingles))
        counts = np.repeat(lengths, lengths)
        buckets = np.repeat(set_keys[starts], lengths)
        if hot_shingles:
            is_hot, positions = _lookup_sorted(hot_shingles.value[0], shingles)
            counts[is_hot], buckets[is_hot] = (
                hot_shingles.value[1][positions],
                hot_shingles.value[2][positions],
            )
        shared_indices = np.flatnonzero(counts > 1)
        shared_indices = shared_indices[np.argsort(set_keys[shared_indices])]
        log_counts = np.frexp(counts[shared_indices] - 1)[1].astype(np.int8)
        set_keys = set_keys[shared_indices]
        shingles = shingles[shared_indices]
        buckets = buckets[shared_indices]
        return _pack_by_partition(
            set_keys % num_partitions,
            holder=set_keys,
            shingle=shingles,
            commonness=log_counts,
            home=buckets,
        )

    return (
        postings.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(count_shingles, SHARED_POSTINGS_SCHEMA)
    )


def _build_candidate_sets(
    sets: DataFrame, shared_postings: DataFrame, num_partitions: int, percent: int
) -> DataFrame:
    """Return the sets that may have a match, with their shared shingles (rarest first) and prefix buckets."""

    def build_candidates(set_table: pa.Table, postings: pa.Table) -> pa.Table:
        set_table = set_table.sort_by("set_key")
        set_keys, shingles, log_counts, buckets = (
            flatten_lists(postings[name])[0]
            for name in ("holder", "shingle", "commonness", "home")
        )
        rows = np.searchsorted(set_table["set_key"].to_numpy(), set_keys)
        shared_counts = np.bincount(rows, minlength=len(set_table))
        prefix_lengths = (
            shared_counts
            - min_candidate_size(set_table["size"].to_numpy(), percent)
            + 1
        )
        is_candidate = prefix_lengths > 0
        indices = np.flatnonzero(is_candidate[rows])
        indices = indices[
            np.lexsort(
                (
                    shingles[indices],
                    buckets[indices],
                    log_counts[indices],
                    rows[indices],
                )
            )
        ]
        offsets = lengths_to_offsets(shared_counts[is_candidate])
        prefix_lengths = prefix_lengths[is_candidate]
        return (
            set_table.select(["set_key", "size", "copies"])
            .filter(is_candidate)
            .append_column("shingles", list_array(shingles[indices], offsets))
            .append_column(
                "homes",
                list_array(
                    buckets[indices[concat_ranges(offsets[:-1], prefix_lengths)]],
                    lengths_to_offsets(prefix_lengths),
                ),
            )
        )

    partitioned_sets = sets.select(
        F.pmod("set_key", F.lit(num_partitions)).cast("int").alias("part"),
        "set_key",
        "size",
        "copies",
    )
    partitioned_sets, partitioned_postings = (
        df.repartitionById(num_partitions, "part").groupBy("part")
        for df in (partitioned_sets, shared_postings)
    )
    schema = "set_key bigint, size bigint, copies bigint, shingles array<bigint>, homes array<bigint>"
    return partitioned_sets.cogroup(partitioned_postings).applyInArrow(
        build_candidates, schema
    )


def _cluster_documents(
    documents: DataFrame,
    key: str,
    text: str,
    width: int,
    percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Return (document, n_shingles, first, n_links) per row, where ``first`` is its cluster's minimum document key."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be from 1 to 100 percent"
        )
    shuffle_partitions = get_shuffle_partitions(documents.sparkSession)
    documents = documents.select(
        document_key(key, text).alias("document"), sanitise_text(text).alias("text")
    )
    document_sets = materialise(
        _summarise_shingle_sets(documents, width), "set-members"
    )
    by_set = document_sets.filter("size > 0").groupBy("set_key")
    sets = by_set.agg(
        F.max("size").alias("size"),
        F.count("*").alias("copies"),
        F.min("document").alias("first"),
    )
    sets = materialise(sets, "sets")

    num_documents, total_shingles = document_sets.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    num_partitions = max(
        shuffle_partitions, math.ceil(total_shingles / SHINGLES_PER_TASK)
    )
    hot_threshold = max(
        HOT_SHARE * total_shingles / num_partitions, 4 * HOT_SAMPLE_OCCURRENCES
    )
    hot_shingles = (
        _find_hot_shingles(documents, width, num_partitions, hot_threshold)
        if num_documents > hot_threshold
        else None
    )
    shared_postings = _find_shared_postings(
        _build_postings(documents, width, num_partitions, hot_shingles),
        num_partitions,
        hot_shingles,
    )
    candidate_sets = materialise(
        _build_candidate_sets(sets, shared_postings, num_partitions, percent),
        "ordered-sets",
    )
    edges = materialise(set_links(candidate_sets, percent, tile_shingles), "set-links")

    components = connected_components(
        edges.filter("set_key != leader").selectExpr("set_key AS a", "leader AS b")
    )
    link_counts = edges.groupBy("set_key").agg(F.sum("links").alias("links"))
    linked_sets = materialise(
        components.toDF("set_key", "class")
        .join(link_counts, "set_key")
        .join(sets, "set_key"),
        "linked-sets",
    )
    representatives = linked_sets.groupBy("class").agg(
        F.min("first").alias("class_first")
    )
    linked_sets = spread_join(
        linked_sets,
        representatives,
        "class",
        hot_left=find_hot_keys(linked_sets, "class"),
    )
    set_clusters = sets.join(
        linked_sets.select("set_key", "links", "class_first"), "set_key", "left"
    ).select(
        "set_key",
        F.coalesce("class_first", "first").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    # Both sides are materialised, so adaptive query execution splits partitions skewed by large duplicate groups.
    return document_sets.join(
        materialise(set_clusters, "set-classes"), "set_key", "left"
    ).select(
        "document",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "document").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def find_similarity_clusters(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return (key, n_shingles, component_id, n_links) for every row.

    Two rows are linked if the Jaccard similarity of their sets of ``width``-word shingles, taken from the full texts,
    is at least ``percent`` / 100. Shingles and sets are identified by 64-bit hashes. ``component_id`` is the minimum
    key in the row's connected component, including its own, and ``n_links`` counts the other rows directly linked to
    it. ``tile_shingles`` sets the tile size and does not change the result.

    A null or blank text has no shingles and no links. Duplicate rows are linked like any other identical texts. A null
    key is the minimum only if all keys in the cluster are null. Other columns are ignored.
    """
    clusters = _cluster_documents(documents, key, text, width, percent, tile_shingles)
    return clusters.select(
        F.col("document.id").alias(key),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Keep the row with the minimum key in each cluster from ``find_similarity_clusters``, with all its columns.

    Ties on the key are broken by a hash of the text. Among rows with identical key and text, an arbitrary one is kept.
    Texts without words have no links, so they are kept.
    """
    document_col = unused_column_name(documents, "document")
    clusters = _cluster_documents(documents, key, text, width, percent, tile_shingles)
    dedup_status = clusters.groupBy(F.col("document").alias(document_col)).agg(
        F.count("*").alias("rows"),
        F.bool_or(F.col("document") == F.col("first")).alias("stays"),
    )
    # Most documents meet neither condition. While this table is small, Spark joins it without shuffling the texts.
    duplicates = materialise(
        dedup_status.filter("rows > 1 OR NOT stays"), "near-duplicates"
    )
    keyed_documents = documents.withColumn(document_col, document_key(key, text))
    deduplicated = keyed_documents.join(duplicates, document_col, "left_anti")
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_documents.join(
                duplicates.filter("stays"), document_col, "left_semi"
            ).dropDuplicates([document_col])
        )
    return deduplicated.drop(document_col)
