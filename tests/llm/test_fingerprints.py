"""Test scaled sketches: exactness at scale 1, lossless merging and containment between texts of different sizes."""

import pytest
from pyspark.sql import functions as F

from hearthline.llm.fingerprints import (
    MAX_HASH,
    SIGN_BIT,
    sketch_to_hex,
    estimate_containment,
    merge,
    estimate_jaccard,
    sketch,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_column_function, prose


def shingles(text):
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def compute_similarities(spark, pairs, scale):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        sketch("a", scale=scale).alias("a"), sketch("b", scale=scale).alias("b")
    )
    return sketches_df.select(
        estimate_containment("a", "b"), estimate_jaccard("a", "b")
    ).collect()


def test_similarities_are_exact_at_scale_one(spark):
    pairs = [
        (prose(seed, 60, "ab"), prose(seed, 20 * seed, "ab").upper())
        for seed in range(1, 6)
    ]
    pairs += [(text, "a") for text in EDGE_CASE_TEXTS[4:]]
    sets = [(shingles(a), shingles(b)) for a, b in pairs]
    assert compute_similarities(spark, pairs, 1) == [
        (len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in sets
    ]


def test_sketch_retains_all_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 150_000), prose(1, 150_000)]
    all_hashes, sampled = (
        apply_column_function(spark, lambda text: sketch(text, scale=scale), texts)
        for scale in (1, 8)
    )
    assert list(map(len, all_hashes)) == [len(shingles(text)) for text in texts]
    below_threshold = [
        [value for value in hashes if value <= MAX_HASH // 8] for hashes in all_hashes
    ]
    assert sampled == [
        retained or [min_hash | SIGN_BIT for min_hash in hashes[:1]]
        for retained, hashes in zip(below_threshold, all_hashes)
    ]
    assert sampled[-1] == sampled[-2] == sorted(sampled[-1])
    assert len(sampled[-1]) == pytest.approx(150_000 / 8, rel=0.03)


def test_containment_with_very_different_text_sizes(spark):
    passage = prose(1, 1_500)
    unrelated = prose(2, 1_500)
    book = prose(3, 100_000)
    contained, half_contained, disjoint = compute_similarities(
        spark,
        [
            (a, f"{book} {passage}")
            for a in (passage, f"{passage} {unrelated}", unrelated)
        ],
        8,
    )
    assert (contained[0], disjoint[0]) == (1, 0)
    assert contained[1] < 0.02
    assert half_contained[0] == pytest.approx(0.5, abs=0.08)


def test_merged_sketches_match_full_text_sketch(spark):
    words = prose(4, 2_000).split()
    df = spark.createDataFrame(
        [(" ".join(words[:1_004]), " ".join(words[1_000:]), " ".join(words))],
        ["a", "b", "c"],
    )
    null_sketch = F.lit(None).cast("array<bigint>")
    merged, expected = df.select(
        sketch_to_hex(merge(sketch("a"), null_sketch, sketch("b"))),
        sketch_to_hex(sketch("c")),
    ).first()
    assert merged == expected != ""


def test_empty_and_null_sketches(spark):
    df = spark.createDataFrame(
        [([], []), ([], [1]), ([1], []), (None, [1])],
        "a array<bigint>, b array<bigint>",
    )
    actual = df.select(
        estimate_containment("a", "b"), estimate_jaccard("a", "b")
    ).collect()
    assert actual == [(None, 1), (None, 0), (0, 0), (None, None)]
    assert apply_column_function(spark, sketch, []) == []


def test_short_text_estimates_have_no_false_matches_or_bias(spark):
    def make_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    starts = range(0, 200_000, 100)
    unrelated = compute_similarities(
        spark, [(make_text(start, 6), make_text(start + 50, 6)) for start in starts], 8
    )
    assert {jaccard for _, jaccard in unrelated} == {0}
    # The texts in each pair have three shingles each and share two, so the true Jaccard similarity is 0.5.
    overlapping = compute_similarities(
        spark, [(make_text(start, 7), make_text(start + 1, 7)) for start in starts], 8
    )
    assert sum(jaccard for _, jaccard in overlapping) / len(
        overlapping
    ) == pytest.approx(0.5, abs=0.04)
    contained = compute_similarities(
        spark, [(make_text(start, 6), make_text(start, 90)) for start in starts], 8
    )
    assert {containment for containment, _ in contained} == {None, 1}


def test_fallback_hashes_merge_losslessly(spark):
    word_lists = [prose(seed, 12).split() for seed in range(200)]
    rows = [
        (" ".join(words[:8]), " ".join(words[4:]), " ".join(words))
        for words in word_lists
    ]
    sketches = (
        spark.createDataFrame(rows, ["a", "b", "c"])
        .select(merge(sketch("a"), sketch("b")), sketch("c"))
        .collect()
    )
    assert all(merged == expected for merged, expected in sketches)
    assert {expected[0] < 0 for _, expected in sketches} == {True, False}
