"""Approximate maximum inner product search using multi-index hashing.

Every vector gets a binary code from a rotation learned on a sample. The index is hash-partitioned into shards and the
queries into blocks, both of bounded size. Each task searches one shard for one block: it retrieves every code within
each query's Hamming radius and reranks those candidates by exact inner product. ``calibrate`` tunes the radius by
measuring the recall of sampled queries against a brute-force search of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.batches import flatten_lists, list_array, concat_ranges
from hearthline.llm.frames import bounded_sample, materialise
from hearthline.llm.hamming import BinaryQuantizer, MultiIndex, hamming_distances
from hearthline.session import get_shuffle_partitions

SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "reach": pa.int64(),
    }
)
# A query that finds too few candidates in a shard is retried with its radius increased by this many bits.
WIDENING_BITS = 4


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Keep finite, non-zero vectors and deduplicate to one (id, vector) row per id."""
    df = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return the vectors as a float64 matrix, zero-padded or truncated to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, offsets = flatten_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dim)
    if len(values) == lengths.sum() == dim * len(lengths):
        return values.astype(float).reshape(-1, dim)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _search_tile(
    query_block: pa.Table,
    shard: pa.Table,
    quantizer: BinaryQuantizer,
    sample_codes: np.ndarray,
    k: int,
    reach: int | None,
) -> pa.Table:
    """Return each query's top ``k`` rows in one shard. If ``reach`` is None, every row is a candidate."""
    if not len(query_block) or not len(shard):
        return SEARCH_RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    dim = len(quantizer.centre) - 1
    ids = shard["id"].to_numpy()
    vectors = _to_padded_matrix(shard["vector"], dim)
    queries = _to_padded_matrix(query_block["vector"], dim)
    codes = flatten_lists(shard["code"])[0].view(np.uint64).reshape(len(shard), -1)
    index = MultiIndex(codes)
    bits = 64 * codes.shape[1]
    results = []
    for query_id, query, code in zip(
        query_block["id"].to_pylist(), queries, quantizer.encode(queries, queries=True)
    ):
        reach_by_radius = np.cumsum(
            np.bincount(hamming_distances(sample_codes, code) + 1, minlength=bits + 1)
        )[: bits + 1]
        if reach is None:
            candidates = np.arange(len(ids))
        else:
            radius = int(np.searchsorted(reach_by_radius, reach, "right")) - 1
            while len(candidates := index.within(code, radius)) <= k and radius < bits:
                radius = bits if len(ids) <= k + 1 else radius + WIDENING_BITS
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
        scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
        kth_score = np.partition(scores, -k)[-k] if len(candidates) > k else -np.inf
        top_k = np.flatnonzero(scores >= kth_score)
        top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
        required_reach = reach_by_radius[
            hamming_distances(codes[candidates[top_k]], code)
        ]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                required_reach,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        schema=SEARCH_RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class VectorIndex:
    """The indexed (id, vector, code) rows, their count, the quantizer, and the codes of its training sample.

    The ``reach`` of a search is the maximum number of sample codes strictly inside a query's radius. This adapts
    the radius to the local density of the index around each query.
    """

    rows: DataFrame
    size: int
    coder: BinaryQuantizer
    sample_codes: np.ndarray
    rows_per_shard: int
    key: str
    vector: str

    def _nearest(self, queries: DataFrame, k: int, reach: int | None) -> DataFrame:
        queries = materialise(queries, "queries")
        num_queries = queries.count()
        shuffle_partitions = get_shuffle_partitions(queries.sparkSession)
        num_shards = max(1, math.ceil(self.size / self.rows_per_shard))
        # Replicate a small index a few more times than memory limits require, to keep all cores busy.
        target_replicas = math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / num_shards
        )
        num_blocks = max(
            1,
            math.ceil(num_queries / self.rows_per_shard),
            min(target_replicas, num_queries // 100),
        )

        def group_by_tile(
            df: DataFrame,
            num_buckets: int,
            bucket_stride: int,
            num_replicas: int,
            replica_stride: int,
        ):
            first_tile = (
                F.pmod(F.xxhash64("id", F.lit(bucket_stride)), F.lit(num_buckets))
                * bucket_stride
            )
            tile = F.explode(
                F.sequence(
                    first_tile,
                    first_tile + (num_replicas - 1) * replica_stride,
                    F.lit(replica_stride),
                ).cast("array<int>")
            )
            return (
                df.withColumn("tile", tile)
                .repartitionById(
                    min(num_shards * num_blocks, shuffle_partitions), "tile"
                )
                .groupBy("tile")
            )

        quantizer = self.coder
        sample_codes = self.sample_codes
        shard_results = (
            group_by_tile(queries, num_blocks, num_shards, num_shards, 1)
            .cogroup(group_by_tile(self.rows, num_shards, 1, num_blocks, num_shards))
            .applyInArrow(
                lambda query_block, shard: _search_tile(
                    query_block, shard, quantizer, sample_codes, k, reach
                ),
                "query_id bigint, vec_id bigint, score double, reach bigint",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "reach"
        ).filter(F.col("rank") <= k)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        trial_queries: int = 256,
    ) -> tuple[int, float]:
        """Return the minimum reach that meets the target ``recall`` on sampled queries, and the recall achieved.

        The ground truth comes from a brute-force search of all rows for at most ``trial_queries`` queries.
        """
        sampled_queries = bounded_sample(
            _filter_valid_vectors(queries, self.key, self.vector), trial_queries, "id"
        )
        required_reach = (
            self._nearest(sampled_queries, k, None)
            .select("reach")
            .toArrow()["reach"]
            .to_numpy()
        )
        if not len(required_reach):
            return 0, 1.0
        reach = int(np.quantile(required_reach, recall, method="higher"))
        return reach, float((required_reach <= reach).mean())

    def search(self, queries: DataFrame, k: int, reach: int | None) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for the ``k`` nearest rows found, or all rows if there are fewer.

        The score is the inner product in double precision, and ties go to the smaller id. A row with the query's own
        id is excluded. Queries are filtered and deduplicated like indexed rows. A ``reach`` of None uses brute force.
        """
        return self._nearest(
            _filter_valid_vectors(queries, self.key, self.vector), k, reach
        ).drop("reach")


def build_index(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    bits: int = 128,
    sample_rows: int = 10_000,
    shard_components: int = 1 << 22,
) -> VectorIndex:
    """Index every valid row, with a rotation learned from at most ``sample_rows`` rows.

    Rows with a null key, and vectors that are null, zero, or contain a null or non-finite component, are dropped. For
    duplicate keys, the lexicographically smallest vector is kept. Shorter vectors are zero-padded, and other columns
    are ignored. An empty index returns no results. A shard holds about ``shard_components`` vector components.
    """
    if bits < 64 or bits % 64:
        raise ValueError("a code is a whole number of 64-bit words")
    valid_vectors = materialise(_filter_valid_vectors(vectors, key, vector), "vectors")
    norm = (
        F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
        ** 0.5
    )
    num_vectors, dim, max_norm = valid_vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    dim = dim or 1
    sample = _to_padded_matrix(
        bounded_sample(valid_vectors, sample_rows, "id", num_vectors)
        .toArrow()
        .sort_by("id")["vector"],
        dim,
    )
    quantizer = BinaryQuantizer.fit(sample, max_norm or 1.0, bits)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes = quantizer.encode(_to_padded_matrix(batch, dim))
            yield list_array(
                codes.view(np.int64).ravel(), np.arange(len(batch) + 1) * codes.shape[1]
            )

    encoded_vectors = valid_vectors.withColumn(
        "code", F.arrow_udf(encode_batches, "array<bigint>")("vector")
    )
    return VectorIndex(
        encoded_vectors,
        num_vectors,
        quantizer,
        quantizer.encode(sample),
        max(1, shard_components // dim),
        key,
        vector,
    )
