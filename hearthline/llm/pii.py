"""PII detection and redaction with a skip-chain conditional random field (CRF).

Regex patterns detect well-formed addresses and numbers, which the CRF treats as evidence. It labels the remaining
candidate tokens using their shape, their neighbours, and similar tokens anywhere in the document. This catches a phone
number repeated without its country code, or an email local part without its domain, while ignoring similar-looking
numbers unrelated to any PII in the text. Plain words are never treated as PII and get no graph node.

Training is weakly supervised and needs no annotations: the CRF learns from pattern matches in a sample, augmented with
abbreviated mentions of those matches and hard negatives. Detection and redaction are map-only and need no shuffle.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.batches import iter_text_slices
from hearthline.llm.frames import (
    bounded_sample,
    hash_uniform,
    sanitise_text,
    limit_to_budget,
)
from hearthline.llm.pii_patterns import KINDS, Span, extract_digits, find_patterns
from hearthline.llm.skip_chain import FREE, Graph, SkipChainCRF

# Matches a run of identifier characters containing a digit, an at sign, an underscore or an interior dot.
TOKEN_PATTERN = re.compile(
    r"(?<![\w.%+@()-])(?=[a-zA-Z.%+()-]*?(?:[0-9@_]|\w\.\w))[\w.%+@()-]+", re.ASCII
)
# Every PII pattern requires one of these characters, so texts without them are skipped.
PREFILTER_PATTERN = "[0-9@]"
NUM_FEATURES = 1 << 13
FEATURES_PER_TOKEN = 6
# Label 0 is non-PII; the remaining labels follow the order of KINDS.
NUM_LABELS = 1 + len(KINDS)
NEIGHBOUR, REPEATED, SIMILAR = EDGE_TYPES = range(3)
# Numbers match on their last MATCH_KEY_DIGITS digits; names need at least MATCH_KEY_CHARS characters to match.
MATCH_KEY_DIGITS = 7
MATCH_KEY_CHARS = 4
# Templates for common non-PII number formats; their digits are randomised during training.
NON_PII_NUMBERS = (
    "7",
    "42",
    "365",
    "1999",
    "3.14",
    "12.50",
    "2.7.1",
    "2020-01-31",
    "31.01.2020",
    "10-15",
    "250000",
)
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def _token_shape(token: str) -> str:
    """Return the token's shape, replacing each run of letters with "a" and each run of digits with its length."""
    return re.sub(
        "[0-9]+",
        lambda match: f"<{min(len(match[0]), 20)}>",
        re.sub("[A-Za-z]+", "a", token),
    )


def _match_key(token: str, trailing_digits: str) -> str | None:
    """Return a normalised key shared by tokens that may refer to the same entity, or None if it is too short."""
    if re.search("[A-Za-z]", token):
        name = re.sub("[^a-z0-9]", "", token.partition("@")[0].lower())
        return name if len(name) >= MATCH_KEY_CHARS else None
    return trailing_digits if len(trailing_digits) == MATCH_KEY_DIGITS else None


def _label_tokens(
    offsets: np.ndarray, spans: Sequence[Span], default_label: int
) -> np.ndarray:
    """Assign each token the label of the first span that overlaps it, or ``default_label`` if none does."""
    labels = np.full(len(offsets), default_label)
    starts, ends = offsets.T.copy()
    for span in reversed(spans):
        labels[
            np.searchsorted(ends, span.start, "right") : np.searchsorted(
                starts, span.end
            )
        ] = (span.kind + 1)
    return labels


def build_token_graph(text: str, evidence: Sequence[Span]) -> tuple[np.ndarray, Graph]:
    """Return the (start, end) offsets of the candidate tokens and their CRF graph.

    Skip edges link each token to the previous token with the same match key and to one anchor per key, preferring an
    anchor with evidence. This keeps the edge count linear in the tokens and every mention within one hop of evidence.
    """
    offsets = []
    features = []
    edges = []
    mentions_by_key = {}
    trailing_digits = prev_shape = ""
    for match in TOKEN_PATTERN.finditer(text):
        token = match[0].strip(".-")
        start = match.start() + match[0].index(token)
        token_index = len(offsets)
        if offsets and start == offsets[-1][1] + 1 and text[start - 1] == " ":
            edges.append((token_index - 1, token_index, NEIGHBOUR))
        else:
            trailing_digits = prev_shape = ""
        offsets.append((start, start + len(token)))
        shape = _token_shape(token)
        token_digits = extract_digits(token)
        prev_word = "".join(text[max(0, start - 20) : start].lower().split()[-1:])
        raw_features = (
            "",
            shape,
            re.sub("<[0-9]+>", "0", shape),
            min(len(token_digits), 20),
            prev_shape,
            prev_word,
        )
        features.append(
            [
                zlib.crc32(f"{i}:{value}".encode()) % NUM_FEATURES
                for i, value in enumerate(raw_features)
            ]
        )
        trailing_digits = (trailing_digits + token_digits)[-MATCH_KEY_DIGITS:]
        prev_shape = shape
        if match_key := _match_key(token, trailing_digits):
            mentions_by_key.setdefault(match_key, []).append((token_index, token))

    offsets = np.array(offsets, np.int64).reshape(-1, 2)
    observed_labels = _label_tokens(offsets, evidence, FREE)
    for mentions in mentions_by_key.values():
        anchor = next(
            (mention for mention in mentions if observed_labels[mention[0]] != FREE),
            mentions[0],
        )
        pairs = set(zip(mentions, mentions[1:]))
        pairs.update(
            (min(anchor, other), max(anchor, other))
            for other in mentions
            if other != anchor
        )
        edges.extend(
            (a, b, REPEATED if first == second else SIMILAR)
            for (a, first), (b, second) in sorted(pairs)
        )
    features = np.array(features, np.int64).reshape(-1, FEATURES_PER_TOKEN)
    return offsets, Graph(
        features, observed_labels, np.array(edges, np.int64).reshape(-1, 3)
    )


def _predicted_spans(
    text: str, offsets: np.ndarray, evidence: np.ndarray, marginals: np.ndarray
) -> list[Span]:
    """Return spans of consecutive unlabelled tokens whose PII probability exceeds 0.5."""
    spans: list[Span] = []
    for token_index in np.flatnonzero((evidence == FREE) & (marginals[:, 0] < 0.5)):
        (start, end), kind = offsets[token_index].tolist(), int(
            marginals[token_index, 1:].argmax()
        )
        if spans and spans[-1][1:] == (kind, start - 1) and text[start - 1] == " ":
            start = spans.pop().start
        spans.append(Span(start, kind, end))
    return spans


def find_spans(
    texts: Sequence[str], crf: SkipChainCRF
) -> list[list[tuple[Span, bool]]]:
    """Return the sorted PII spans of each text, each paired with a flag that is True for pattern matches."""
    detections: list[list[tuple[Span, bool]]] = [[] for _ in texts]
    token_graphs = {}
    for i, text in enumerate(texts):
        if text:
            pattern_spans = find_patterns(text)[0]
            detections[i], token_graphs[i] = [
                (span, True) for span in pattern_spans
            ], build_token_graph(text, pattern_spans)
    if token_graphs:
        marginals = crf.marginals(
            Graph.union([graph for _, graph in token_graphs.values()])
        )
        cursor = 0
        for i, (offsets, graph) in token_graphs.items():
            crf_spans = _predicted_spans(
                texts[i],
                offsets,
                graph.evidence,
                marginals[cursor : cursor + len(offsets)],
            )
            detections[i] = sorted(
                [*detections[i], *((span, False) for span in crf_spans)]
            )
            cursor += len(offsets)
    return detections


def _redact(text: str, spans: Sequence[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for span, _ in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _prefilter_text(text: Column | str) -> Column:
    return F.when(F.regexp_like(text, F.lit(PREFILTER_PATTERN)), sanitise_text(text))


@dataclass(frozen=True)
class PiiTagger:
    """Column functions that detect and redact PII with a fitted CRF. Each result depends only on its input text."""

    field: SkipChainCRF

    def spans(self, text: Column | str) -> Column:
        """Return (kind, start, end, base) for every PII span in the full text, sorted by start and then kind.

        Offsets are in code points and the end is exclusive. ``base`` marks pattern matches, which are always kept;
        CRF predictions never overlap them. Null or empty text has no spans.
        """
        crf = self.field

        def detect_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                results = find_spans(texts.to_pylist(), crf)
                rows = [
                    [
                        (KINDS[span.kind], span.start, span.end, base)
                        for span, base in spans
                    ]
                    for spans in results
                ]
                yield pa.array(rows, SPANS_TYPE)

        return F.arrow_udf(detect_pii, SPANS_SCHEMA)(_prefilter_text(text))

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder such as [EMAIL]. Overlapping spans are merged into the first.

        Nulls and texts without PII are returned unchanged.
        """
        crf = self.field

        def redact_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in iter_text_slices(batches):
                texts = batch.to_pylist()
                results = zip(texts, find_spans(texts, crf))
                yield pa.array(
                    [
                        _redact(text, spans) if spans else None
                        for text, spans in results
                    ],
                    pa.string(),
                )

        return F.coalesce(
            F.arrow_udf(redact_pii, "string")(_prefilter_text(text)), text
        )


def _abbreviate_mention(kind: str, mention: str) -> list[str]:
    """Return common abbreviated or reformatted variants of an identifier that the patterns do not match."""
    digits = extract_digits(mention)
    if kind == "email":
        return [mention.partition("@")[0]]
    if kind == "ip":
        return [mention.replace(".", "-")]
    if kind == "card":
        return [digits[-8:], f"{digits[-8:-4]}-{digits[-4:]}"]
    area_code = digits[-10:-7]
    local_number = f"{digits[-7:-4]}-{digits[-4:]}"
    return [
        local_number,
        digits[-10:],
        f"{area_code}-{local_number}",
        f"({area_code}) {local_number}",
    ]


def _scramble_mention(mention: str, rng: random.Random) -> str:
    """Return a random token with the same shape as ``mention``."""
    mention = re.sub("[0-9]", lambda _: rng.choice(string.digits), mention)
    return re.sub("[A-Za-z]", lambda _: rng.choice(string.ascii_lowercase), mention)


def build_training_example(text: str) -> tuple[Graph, np.ndarray]:
    """Augment a text with synthetic mentions and hard negatives, and return its graph and token labels.

    Negatives outnumber mentions, so shape alone predicts non-PII and a positive prediction needs a skip edge. Half of
    the pattern matches are withheld from the evidence so that their shapes are learned too. Ambiguous numbers are left
    unlabelled.
    """
    rng = random.Random(zlib.crc32(text.encode()))
    pattern_spans, ambiguous_spans = find_patterns(text)
    augmentations = [
        (_scramble_mention(rng.choice(NON_PII_NUMBERS), rng), None) for _ in range(2)
    ]
    for span in pattern_spans:
        mention = rng.choice(
            _abbreviate_mention(KINDS[span.kind], text[span.start : span.end])
        )
        augmentations += [
            (mention, span.kind),
            *((_scramble_mention(mention, rng), None) for _ in range(2)),
        ]
    augmentations += rng.sample(augmentations, len(augmentations) // 3)
    rng.shuffle(augmentations)

    words = re.findall("[A-Za-z]+", text) or ["see"]
    parts = [text]
    spans = list(pattern_spans)
    end = len(text)
    for mention, kind in augmentations:
        parts.append(f"\n{rng.choice(words)} {mention}")
        end += len(parts[-1])
        if kind is not None:
            spans.append(Span(end - len(mention), kind, end))
    offsets, graph = build_token_graph(
        "".join(parts), [span for span in pattern_spans if rng.random() < 0.5]
    )
    labels = _label_tokens(offsets, spans, 0)
    labels[(labels == 0) & (_label_tokens(offsets, ambiguous_spans, 0) > 0)] = FREE
    return graph, np.where(graph.evidence == FREE, labels, graph.evidence)


def untrained_crf() -> SkipChainCRF:
    """Return an initial CRF that predicts no PII beyond the pattern matches."""
    unary = np.zeros((NUM_FEATURES, NUM_LABELS))
    unary[:, 0] = 0.5
    return SkipChainCRF(unary, np.zeros((len(EDGE_TYPES), NUM_LABELS, NUM_LABELS)))


def fit_pii_tagger(
    documents: DataFrame,
    *,
    text: str = "text",
    sample_rows: int = 1_500,
    sample_tokens: int = 12_000,
    steps: int = 60,
) -> PiiTagger:
    """Fit a PII tagger on up to ``sample_rows`` untruncated texts, totalling at most ``sample_tokens`` tokens.

    Texts containing a digit or an at sign are sampled by hash and deduplicated. If the sample is empty, the tagger
    returns only pattern matches.
    """
    texts = documents.select(_prefilter_text(text).alias("text")).dropna()
    num_distinct = texts.agg(F.approx_count_distinct("text")).first()[0]
    candidates = texts.filter(
        hash_uniform("text") * num_distinct < 2 * sample_rows
    ).distinct()

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                build_training_example(text) for text in batch["text"].to_pylist()
            ]
            records = [
                (graph.features, graph.evidence, graph.edges, labels)
                for graph, labels in examples
            ]
            arrays = [
                pa.array([value.ravel() for value in column], pa.list_(pa.int64()))
                for column in zip(*records)
            ]
            yield pa.record_batch(
                [batch["lot"], *arrays],
                ["lot", "features", "evidence", "edges", "labels"],
            )

    schema = "lot double, features array<bigint>, evidence array<bigint>, edges array<bigint>, labels array<bigint>"
    sample = bounded_sample(candidates, sample_rows, "text", num_distinct).withColumn(
        "lot", hash_uniform("text")
    )
    examples = limit_to_budget(
        sample.mapInArrow(build_examples, schema),
        F.size("labels"),
        sample_tokens,
        F.col("lot"),
    )
    rows = sorted(examples.collect())
    if not rows:
        return PiiTagger(untrained_crf())
    graphs = [
        Graph(
            np.array(row.features, np.int64).reshape(-1, FEATURES_PER_TOKEN),
            np.array(row.evidence, np.int64),
            np.array(row.edges, np.int64).reshape(-1, 3),
        )
        for row in rows
    ]
    labels = np.concatenate([row.labels for row in rows]).astype(np.int64)
    return PiiTagger(
        untrained_crf().fitted(
            Graph.union(graphs), labels, steps, rate=0.3, penalty=0.5
        )
    )
