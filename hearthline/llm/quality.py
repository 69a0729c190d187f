"""Text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. A text's margin is the number of bytes the good
dictionary saves over the bad one, per input byte. Isotonic regression on a held-out labelled set calibrates the margin
to a probability (Zadrozny and Elkan, "Transforming Classifier Scores into Accurate Multiclass Probability Estimates",
2002). Scoring is map-only and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.batches import iter_text_slices
from hearthline.llm.frames import (
    bind,
    bounded_sample,
    hash_uniform,
    materialise,
    sanitise_text,
    limit_to_budget,
)

CALIBRATION_FRACTION = 0.3
TILT = 0.001
# Weight, in bytes, of the prior that shrinks each margin towards the mean so that noise does not dominate short texts.
PRIOR_BYTES = 100
# Compress in blocks of this size, because back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 2 << 10

Curve = tuple[tuple[float, float], ...]


def _build_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level, dict_data, write_content_size=False, write_dict_id=False
    )


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality model: two dictionaries, compression level, mean margin and (margin, probability) calibration curve."""

    good: bytes
    bad: bytes
    level: int
    typical_margin: float = 0.0
    curve: Curve = ((0.0, 0.5),)

    def saving(self, text: Column | str) -> Column:
        """Return the bytes saved by compressing the full text with the good dictionary instead of the bad one."""
        dictionaries = (self.good, self.bad)
        level = self.level

        def compute_savings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_good, compress_bad = (
                _build_compressor(dictionary, level).compress
                for dictionary in dictionaries
            )

            def count_bytes_saved(data: bytes) -> int:
                blocks = (
                    data[start : start + BLOCK_BYTES]
                    for start in range(0, len(data), BLOCK_BYTES)
                )
                return sum(
                    len(compress_bad(block)) - len(compress_good(block))
                    for block in blocks
                )

            for texts in iter_text_slices(batches):
                yield pa.array(
                    map(count_bytes_saved, texts.cast(pa.large_binary()).to_pylist()),
                    pa.int64(),
                )

        return F.arrow_udf(compute_savings, "bigint")(sanitise_text(text))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is good. Scores are deterministic, and null or empty text scores 0."""

        def interpolate(margin: Column) -> Column:
            probability = F.when(margin <= self.curve[0][0], self.curve[0][1])
            for (x0, y0), (x1, y1) in pairwise(self.curve):
                probability = probability.when(
                    margin < x1, y0 + (margin - x0) * ((y1 - y0) / (x1 - x0))
                )
            return probability.otherwise(self.curve[-1][1])

        size = F.octet_length(text)
        margin = (self.saving(text) + self.typical_margin * PRIOR_BYTES) / (
            size + PRIOR_BYTES
        )
        return F.when(size > 0, bind(margin, interpolate)).otherwise(0.0)


def remove_common_lines(*classes: list[str]) -> list[list[bytes]]:
    """Drop lines shared by all classes and encode the texts, so boilerplate cannot end up in only one dictionary."""
    common = set.intersection(
        *(
            {line for text in texts for line in text.split("\n") if line}
            for texts in classes
        )
    )
    return [
        [
            "\n".join(line for line in text.split("\n") if line not in common).encode()
            for text in texts
        ]
        for texts in classes
    ]


def _train_dictionary(texts: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, texts, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"\n".join(texts)[-size:]


def fit_isotonic_curve(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> Curve:
    """Pool adjacent violators (PAVA) until the mean targets strictly increase, and return each pool's endpoints."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    sums = [
        np.ones(len(unique_margins)),
        np.bincount(inverse, weights),
        np.bincount(inverse, weights * targets),
    ]
    pools: list[np.ndarray] = []
    for pool in np.column_stack(sums):
        while pools and pools[-1][2] / pools[-1][1] >= pool[2] / pool[1] - 1e-12:
            pool = pool + pools.pop()
        pools.append(pool)
    points, start = {}, 0
    for size, weight, target_sum in pools:
        points |= dict.fromkeys(
            unique_margins[[start, start + int(size) - 1]].tolist(),
            float(target_sum / weight),
        )
        start += int(size)
    return tuple(points.items())


def _calibrate(
    classifier: CompressionClassifier, holdout: DataFrame, positive_rate: float
) -> CompressionClassifier:
    rows = holdout.select(
        classifier.saving("text"), F.octet_length("text"), "label"
    ).collect()
    savings, sizes, labels = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    counts = np.bincount(labels, minlength=2)
    if not counts.all():
        return replace(classifier, curve=((0.0, positive_rate),))
    # Reweight the sample to match the class distribution of the full label set.
    weights = (np.array([1 - positive_rate, positive_rate]) / counts)[labels]
    # Smooth the targets, since a finite sample never justifies a probability of 0 or 1.
    targets = np.array([1 / (counts[0] + 2), (counts[1] + 1) / (counts[1] + 2)])[labels]
    mean_margin = float(weights @ (savings / np.maximum(sizes, 1)))
    curve = fit_isotonic_curve(
        (savings + mean_margin * PRIOR_BYTES) / (sizes + PRIOR_BYTES), targets, weights
    )
    # Add a small slope to break ties, so texts in the same pool are still ranked by margin.
    curve = tuple(
        (margin, (1 - TILT) * p + TILT * (i + 0.5) / len(curve))
        for i, (margin, p) in enumerate(curve)
    )
    return replace(classifier, typical_margin=mean_margin, curve=curve)


def fit_compression_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows_per_class: int = 4_000,
    text_bytes_per_class: int = 8 << 20,
    dictionary_bytes: int = 512 << 10,
    level: int = 3,
) -> CompressionClassifier:
    """Fit a classifier on the documents that ``labels`` marks as good (1) or bad (0).

    Samples up to ``rows_per_class`` labels per class by key hash, and trains each dictionary on untruncated texts
    totalling at most ``text_bytes_per_class`` bytes. Null keys, other label values and labels with no matching document
    are ignored, and texts are deduplicated. If either class has no examples, every non-empty text scores the smoothed
    fraction of good labels, which is 0.5 if there are no labels.
    """
    labelled = labels.filter(F.isnotnull(key) & F.col(label).isin(0, 1))
    labelled = labelled.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    counts = {0: 0, 1: 0} | dict(labelled.groupBy("label").count().collect())
    bad, good = (
        bounded_sample(
            labelled.filter(F.col("label") == n), rows_per_class, "key", counts[n]
        )
        for n in (0, 1)
    )
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    joined = texts.join(F.broadcast(bad.union(good)), "key").select(
        "label", sanitise_text("text").alias("text")
    )
    sample = materialise(joined.distinct(), "quality-sample")

    is_holdout = hash_uniform("text") < CALIBRATION_FRACTION
    size = F.octet_length("text")
    training = limit_to_budget(
        sample.filter(~is_holdout),
        size,
        text_bytes_per_class,
        hash_uniform("text"),
        ["label"],
    )
    examples = sorted(training.select(hash_uniform("text"), "label", "text").collect())
    texts_by_class = remove_common_lines(
        *([row.text for row in examples if row.label == n] for n in (1, 0))
    )
    dictionaries = (
        _train_dictionary(class_texts, dictionary_bytes, level)
        for class_texts in texts_by_class
    )
    positive_rate = (counts[1] + 1) / (counts[0] + counts[1] + 2)
    return _calibrate(
        CompressionClassifier(*dictionaries, level),
        sample.filter(is_holdout),
        positive_rate,
    )
