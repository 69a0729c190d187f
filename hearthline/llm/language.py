"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all training documents. The weights are learned by follow-the-regularised-leader with
L1 and L2 penalties (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013): each epoch trains on the
shards of a sample in parallel and averages their optimizer states. A single temperature, fitted on held-out texts,
then calibrates the probabilities (Guo et al., "On Calibration of Modern Neural Networks", 2017).
Prediction is map-only and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.batches import (
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    mark_run_starts,
    iter_text_slices,
)
from hearthline.llm.frames import bind, hash_uniform, materialise, sanitise_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# N-grams are hashed to this many bits. The remaining bits of a 32-bit key hold the text's index within its slice.
FEATURE_BITS = 20
SLICE_BYTES = 128 << 10
# The 32-bit golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
TEXTS_PER_BATCH = 8
CALIBRATION_FRACTION = 0.15
TEMPERATURES = np.geomspace(0.05, 20, 121)


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (row, feature, count) arrays for the n-grams of each lower-cased, space-padded text."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    chars = str(flatten_bytes(padded)[0], "utf-8")
    offsets = lengths_to_offsets(np.asarray(pc.utf8_length(padded)))
    row_keys = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    # Process very long texts in chunks.
    for start in range(0, len(chars), 2 * SLICE_BYTES):
        chunk = chars[start : start + 2 * SLICE_BYTES + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        rows = np.repeat(
            row_keys, np.diff(np.clip(offsets - start, 0, len(code_points)))
        )
        hashes = np.ones(len(code_points) + 1, np.uint32)
        ngram_keys = []
        for step in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[step:]
            ) * HASH_MULTIPLIER
            in_chunk = slice(min(len(hashes), 2 * SLICE_BYTES))
            ngram_keys.append(
                (rows[in_chunk] | hashes[in_chunk] >> 32 - FEATURE_BITS)[
                    rows[in_chunk] == rows[step:][in_chunk]
                ]
            )
        sorted_keys = np.sort(np.concatenate(ngram_keys))
        starts = np.flatnonzero(mark_run_starts(sorted_keys))
        keys = np.append(keys, sorted_keys[starts])
        counts = np.append(counts, np.diff(starts, append=len(sorted_keys)))
        if start:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
    return (
        (keys >> FEATURE_BITS).astype(np.intp),
        keys & (1 << FEATURE_BITS) - 1,
        counts,
    )


class Vectoriser:
    """Builds L2-normalised TF-IDF vectors with sublinear TF (1 + log count), over the features seen in training."""

    def __init__(self, features: np.ndarray, idf: np.ndarray):
        self._idf = idf
        self._column_of = np.full(1 << FEATURE_BITS, -1, np.int32)
        self._column_of[features] = np.arange(len(features))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero entries as (row, column, value) arrays, with one matrix row per text."""
        rows, features, counts = ngram_counts(texts)
        columns = self._column_of[features]
        in_vocabulary = columns >= 0
        rows = rows[in_vocabulary]
        columns = columns[in_vocabulary]
        values = (1 + np.log(counts[in_vocabulary].astype(np.float32))) * self._idf[
            columns
        ]
        return rows, columns, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _weighted_group_sums(
    groups: np.ndarray, values: np.ndarray, factors: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the per-group sums of ``values`` weighted by each column of ``factors``."""
    return np.column_stack(
        [np.bincount(groups, values * factor, num_groups) for factor in factors.T]
    ).astype(float)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer.

    The state holds, per feature and class, the adjusted sum of gradients (z) and the sum of squared gradients (n).
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss. The L1 penalty zeroes out small weights."""
        z, n = state
        thresholded = np.maximum(np.abs(z) - self.l1, 0)
        return (
            -np.sign(z)
            * thresholded
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, vectors: tuple[np.ndarray, ...], labels: np.ndarray
    ) -> None:
        """Update the state in place from one mini-batch, for only the features that occur in it."""
        rows, columns, values = vectors
        active_features, columns = np.unique(columns, return_inverse=True)
        weights = self.weights(state[:, active_features])
        errors = np.exp(
            _log_softmax(
                _weighted_group_sums(rows, values, weights[columns], len(labels))
            )
        )
        errors[np.arange(len(labels)), labels] -= 1
        gradient = _weighted_group_sums(
            columns, values, errors[rows], len(active_features)
        )
        old_n = state[1, active_features]
        state[1, active_features] = new_n = old_n + gradient**2
        state[0, active_features] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: languages, hashed n-gram features with their IDF and per-language weights, and a temperature."""

    languages: tuple[str, ...]
    features: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: Column | str) -> Column:
        """Return the uncalibrated logit for each language, computed from the full text."""
        features = self.features
        idf = self.idf
        weights = self.weights

        def language_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorise = Vectoriser(features, idf)
            for texts in iter_text_slices(batches, SLICE_BYTES):
                rows, columns, values = vectorise(texts)
                logits = _weighted_group_sums(
                    rows, values, weights.take(columns, axis=0), len(texts)
                )
                yield list_array(
                    logits.ravel(), np.arange(len(texts) + 1) * weights.shape[1]
                )

        return F.arrow_udf(language_logits, "array<double>")(sanitise_text(text))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``language`` and its ``probability``. Ties are broken alphabetically.

        The result is (und, 0) if the text is null or has no letters, or if the model has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("probability")
        )

        def predict_language(logits: Column) -> Column:
            def build_prediction(max_logit: Column) -> Column:
                normaliser = F.aggregate(
                    logits,
                    F.lit(0.0),
                    lambda acc, logit: acc
                    + F.exp((logit - max_logit) / self.temperature),
                )
                language = F.get(
                    F.lit(list(self.languages)),
                    F.array_position(logits, max_logit).cast("int") - 1,
                )
                return F.struct(
                    language.alias("language"), (1 / normaliser).alias("probability")
                )

            return bind(F.array_max(logits), build_prediction)

        if not self.languages:
            return undetermined
        return F.when(
            _has_letter(text), bind(self.logits(text), predict_language)
        ).otherwise(undetermined)


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _document_frequencies(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed features in ascending order, and the document frequency of each."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(1 << FEATURE_BITS, np.int64)
        for texts in iter_text_slices(
            (batch["text"] for batch in batches), SLICE_BYTES
        ):
            np.add.at(frequencies, ngram_counts(texts)[1], 1)
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(frequencies),
                "documents": frequencies[frequencies > 0],
            }
        )

    by_feature = (
        examples.select("text")
        .mapInArrow(count_documents, "feature bigint, documents bigint")
        .groupBy("feature")
    )
    table = (
        by_feature.agg(F.sum("documents").alias("documents"))
        .toArrow()
        .sort_by("feature")
    )
    return table["feature"].to_numpy(), table["documents"].to_numpy()


def _train_epoch(
    shards: DataFrame,
    num_shards: int,
    model: LanguageIdentifier,
    leader: FtrlOptimizer,
    state: np.ndarray,
) -> np.ndarray:
    """Train on each shard from the same initial optimizer state, and return the average of the resulting states."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(
        (model.features, model.idf, state)
    )

    def train_shard(table: pa.Table) -> pa.Table:
        features, idf, initial_state = broadcast_state.value
        vectorise = Vectoriser(features, idf)
        local_state = initial_state.copy()
        for batch in table.sort_by(
            [("turn", "ascending"), ("label", "ascending")]
        ).to_batches(TEXTS_PER_BATCH):
            leader.learn(
                local_state, vectorise(batch["text"]), batch["label"].to_numpy()
            )
        delta_z, delta_n = (local_state - initial_state).reshape(2, -1).astype(float)
        indices = np.flatnonzero(delta_n)
        return pa.table(
            {"cell": indices, "pull": delta_z[indices], "squares": delta_n[indices]}
        )

    by_shard = shards.repartitionById(num_shards, "shard").groupBy("shard")
    deltas = by_shard.applyInArrow(
        train_shard, "cell bigint, pull double, squares double"
    ).groupBy("cell")
    indices, *delta_sums = (
        column.to_numpy() for column in deltas.sum("pull", "squares").toArrow().columns
    )
    broadcast_state.destroy()
    averaged_state = state.copy()
    averaged_state.reshape(2, -1)[:, indices] += np.array(delta_sums) / num_shards
    return averaged_state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    Label smoothing keeps the temperature from collapsing towards zero when every prediction is correct.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    return float(
        max(
            TEMPERATURES,
            key=lambda temperature: (
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def fit_language_identifier(
    documents: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    rows_per_language: int = 4_000,
    rows_per_shard: int = 2_000,
    epochs: int = 3,
    leader: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageIdentifier:
    """Fit a model on the labelled rows whose text contains a letter. Empty input gives a model with no languages.

    The weights and the temperature are learned from at most ``rows_per_language`` distinct full texts per language,
    sampled by hash. The model has one weight per language for each of at most 2**20 features.
    """
    labelled = documents.filter(F.isnotnull(language) & _has_letter(text))
    examples = labelled.select(
        F.col(language).cast("string").alias("language"),
        sanitise_text(text).alias("text"),
    )
    language_stats = sorted(
        examples.groupBy("language")
        .agg(F.count("*"), F.approx_count_distinct("text"))
        .collect()
    )
    if not language_stats:
        return LanguageIdentifier(
            (), np.empty(0, np.int64), np.empty(0), np.empty((0, 0))
        )
    languages, counts, distinct_counts = zip(*language_stats)
    features, frequencies = _document_frequencies(examples)
    idf = (1 + np.log((1 + sum(counts)) / (1 + frequencies))).astype(np.float32)
    state = np.zeros((2, len(features), len(languages)), np.float32)
    model = LanguageIdentifier(languages, features, idf, leader.weights(state))

    # Downsample each language to slightly above its limit, so the window partitions are bounded too.
    label = F.array_position(F.lit(list(languages)), F.col("language")).cast("int") - 1
    downsampled = examples.filter(
        hash_uniform("text") * F.get(F.lit(list(distinct_counts)), label)
        < 1.2 * rows_per_language
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_uniform("text"))
    )
    sample = (
        downsampled.select(label.alias("label"), "text")
        .distinct()
        .withColumn("place", row_number)
    )
    sample = materialise(
        sample.filter(F.col("place") <= rows_per_language), "language-sample"
    )
    # The first texts of each language always go to the training split.
    is_holdout = F.col("place") % round(1 / CALIBRATION_FRACTION) == 0
    training = sample.filter(~is_holdout)
    num_shards = -(-training.count() // rows_per_shard) or 1
    for epoch in range(epochs):
        shuffle_key = F.xxhash64("text", F.lit(epoch))
        shards = training.withColumns(
            {
                "turn": shuffle_key,
                "shard": F.pmod(shuffle_key, F.lit(num_shards)).cast("int"),
            }
        )
        state = _train_epoch(shards, num_shards, model, leader, state)

    model = replace(model, weights=leader.weights(state))
    holdout = (
        sample.filter(is_holdout)
        .select(model.logits("text").alias("logits"), "label")
        .toArrow()
    )
    logits = flatten_lists(holdout["logits"])[0].reshape(-1, len(languages))
    return replace(
        model, temperature=fit_temperature(logits, holdout["label"].to_numpy())
    )
