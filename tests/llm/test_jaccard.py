"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hearthline.llm import set_tiles
from hearthline.llm.batches import lengths_to_offsets
from hearthline.llm.jaccard import drop_near_duplicates, find_similarity_clusters
from hearthline.llm.queries import near_duplicate_classes
from hearthline.llm.queries_sql import NEAR_DUPLICATE_CLUSTERS_SQL
from hearthline.llm.set_skipping import PositionIndex, Tile, min_candidate_size
from hearthline.llm.shingles import shingle_sets
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose, run_sql
from tests.support import assert_same_rows


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def find_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    }


def reference_clusters(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    component_ids = np.arange(len(sets))
    degrees = np.zeros(len(sets), int)
    for pair in map(list, find_similar_pairs(sets, percent)):
        component_ids[component_ids == component_ids[pair].max()] = component_ids[
            pair
        ].min()
        degrees[pair] += 1
    return [
        (doc_id, len(shingle_set), component_ids[doc_id], degrees[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = rng.choices(
            ["x", "y", "z"], k=rng.randrange(2)
        )
    return " ".join(words)


def make_duplicate_heavy_corpus():
    """Build a corpus in which about a third of the texts are near-duplicates of one text.

    It also contains exact duplicates, a chain of incremental edits and texts that share a passage.
    """
    rng, edit_chain = random.Random(4), [prose(2, 80)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, prose(1, 120), rng.randrange(6)) for _ in range(300)),
        *[prose(3, 30)] * 200,
        *edit_chain,
        *(f"{prose(5, 80)} {prose(100 + n, rng.randrange(5, 40))}" for n in range(200)),
        *(prose(n, rng.randrange(1, 9), "a") for n in range(100)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def test_shingle_set_sizes_and_overlaps_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b\x0bc\x0cd e F",
        "a b c d e f",
        "É",
        "é",
        "a a a a a a a",
        "a a",
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(shingles(a) & shingles(b)) for a in texts for b in texts
    ]


def test_index_filters_candidates_by_size_and_position():
    sizes = np.array([20, 20, 20, 14, 15, 15])
    positions = np.array([2, 3, 0, 0, 0, 1])
    index = PositionIndex(np.zeros(6, np.int64), sizes, positions, np.arange(6))
    assert index.probe(np.array([0, 1]), np.array([20, 20]), 20, 75).tolist() == [
        0,
        2,
        4,
    ]


@pytest.mark.parametrize("percent", [1, 50, 75, 90, 100])
def test_tiles_partitioned_by_shingle_emit_each_pair_once(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(4)]
    variants = {
        frozenset(rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randrange(6))))
        for _ in range(500)
    }
    sets = sorted(filter(None, variants), key=len)
    sizes = np.array([len(s) for s in sets])
    flat_shingles = np.concatenate([sorted(s) for s in sets])
    in_prefix = np.concatenate(
        [np.arange(size) <= size - min_candidate_size(size, percent) for size in sizes]
    )
    all_sets_mask = np.ones(len(sets), bool)
    pairs = []
    for partition in range(3):
        tile = Tile(
            sizes,
            flat_shingles,
            lengths_to_offsets(sizes),
            in_prefix & (flat_shingles % 3 == partition),
            percent,
        )
        pairs += [
            (match_id, probe_id)
            for probe_id, match_ids in tile.links(all_sets_mask, all_sets_mask)
            for match_id in match_ids.tolist()
        ]
    assert sorted(pairs) == sorted(find_similar_pairs(sets, percent))


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"),
    [(5, 75, 250_000), (5, 75, 12_000), (2, 50, 30_000)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, percent, tile_shingles
):
    texts = make_duplicate_heavy_corpus()
    documents_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    clusters_df = find_similarity_clusters(
        documents_df, width=width, percent=percent, tile_shingles=tile_shingles
    )
    assert sorted(clusters_df.collect()) == reference_clusters(texts, width, percent)


def test_large_near_duplicate_cluster_is_counted_without_tiles(spark, monkeypatch):
    captured, original_tiles = [], set_tiles._tiles
    monkeypatch.setattr(
        set_tiles,
        "_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[-1],
    )
    words = prose(1, 100).split()
    rows = [
        (
            doc_id,
            " ".join(
                [*words[: doc_id % 100], f"own{doc_id}", *words[doc_id % 100 + 1 :]]
            ),
        )
        for doc_id in range(20_000)
    ]
    clusters_df = find_similarity_clusters(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    assert clusters_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 19_999, 20_000)
    ]
    assert captured[0].count() == 0


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, as_if_huge):
    words = [f"w{i}" for i in range(200_004)]
    texts = [" ".join(words[:count]) for count in (200_004, 150_004, 112_503, 8, 7, 6)]
    clusters_df = find_similarity_clusters(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    )
    assert [row.component_id for row in sorted(clusters_df.collect())] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_null_keys_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (4, "A  b"),
        (4, "A  b"),
        (9, "a b"),
        (None, "c"),
        (None, "c"),
        (5, None),
        (6, None),
    ]
    extra_columns = [
        "1 AS document",
        "2 AS size",
        "3 AS first",
        "4 AS rows",
        "5 AS stays",
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    expected_clusters = [
        *((doc_id, 1, 4, 3) for doc_id in (None, 4, 4, 9)),
        *[(None, 1, None, 1)] * 2,
        (5, 0, 5, 0),
        (6, 0, 6, 0),
    ]
    assert_same_rows(
        find_similarity_clusters(documents_df).collect(), expected_clusters
    )
    expected_rows = [(4, "A  b"), (None, "c"), (5, None), (6, None)]
    assert_same_rows(
        drop_near_duplicates(documents_df).collect(),
        [(*row, 1, 2, 3, 4, 5) for row in expected_rows],
    )


def test_report_matches_sql(spark, medium_source):
    report_df = near_duplicate_classes(spark, medium_source)
    columns, rows = run_sql(medium_source, NEAR_DUPLICATE_CLUSTERS_SQL)
    assert report_df.columns == columns
    assert_same_rows(report_df.collect(), rows)
