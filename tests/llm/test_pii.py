"""Test PII regex patterns, belief propagation and skip-edge detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from hearthline.llm.pii import (
    NEIGHBOUR,
    PiiTagger,
    find_spans,
    fit_pii_tagger,
    build_token_graph,
)
from hearthline.llm.pii_patterns import KINDS, find_patterns
from hearthline.llm.queries import personal_data_spans
from hearthline.llm.skip_chain import FREE, Graph, SkipChainCRF
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_column_function, prose, read_rows

REFERENCE_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plainly_found(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        passes_luhn = (
            sum(
                sum(divmod(digit * (1 + pos % 2), 10))
                for pos, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )
        if kind == 1:
            return all(int(octet) <= 255 for octet in match.split("."))
        return {
            0: True,
            2: 12 <= len(digits) <= 19 and passes_luhn,
            3: 9 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, match in matches
        if is_valid(kind, match[0])
    )


def fill_random_digits(rng, template):
    return re.sub("#", lambda _: str(rng.randrange(10)), template)


def find_added_spans(text, crf):
    return [
        (KINDS[span.kind], text[span.start : span.end])
        for span, is_base in find_spans([text], crf)[0]
        if not is_base
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    templates = [
        "+1 (###) ###-####",
        "{}.##@mail.example.com",
        "1#.##.1##.#",
        "room ##",
    ]
    mentions = [
        fill_random_digits(rng, rng.choice(templates)).format(prose(n, 1))
        for n in range(400)
    ]
    texts = [
        f"{prose(n, 9)} {mention} {prose(-n, 9)}" for n, mention in enumerate(mentions)
    ]
    rows = [(text, 1) for text in (*texts, *[texts[0]] * 200, *EDGE_CASE_TEXTS)]
    return fit_pii_tagger(spark.createDataFrame(rows, "text string, lot int"))


def test_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"..@@ -+(_aé٣",
        "b.c",
        "1",
        "25",
        "0",
        "256",
        "1.2.",
        "4111 1111",
        "1111 1111",
        "+44 20 ",
        "7946",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(6_000)]
    expected = list(map(plainly_found, texts))
    assert [find_patterns(text)[0] for text in texts] == expected
    assert {kind for spans in expected for _, kind, _ in spans} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([], 1e-3), ([(0, 4, 1), (1, 3, 1)], 0.03)]
)
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(3)
    crf = SkipChainCRF(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)) / 2)
    edges = [*((token, token + 1, 0) for token in range(4)), *skips]
    exact = np.zeros((5, 3))
    for labels in product([2], *[range(3)] * 4):
        log_potential = crf.unary[range(5), labels].sum() + sum(
            crf.pairwise[edge_type, labels[a], labels[b]] for a, b, edge_type in edges
        )
        exact[range(5), labels] += np.exp(log_potential)
    graph = Graph(np.arange(5)[:, None], np.array([2, *[FREE] * 4]), np.array(edges))
    assert crf.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_held_out_mentions_are_detected_only_with_skip_edges(tagger):
    rng = random.Random(2)
    linear_chain_crf = replace(
        tagger.field,
        pairwise=tagger.field.pairwise * (np.arange(3) == NEIGHBOUR)[:, None, None],
    )
    for seed in range(30):
        local_number, part_number, username = (
            fill_random_digits(rng, "###-####"),
            fill_random_digits(rng, "###-####"),
            fill_random_digits(rng, "robin.##"),
        )
        text = (
            f"call +1 (202) {local_number} or write to {username}@example.org {prose(seed, 500)} "
            f"part {part_number} by sam.77 is not {local_number} of {username}, nor is {part_number} or 2019"
        )
        assert find_added_spans(text, tagger.field) == [
            ("phone", local_number),
            ("email", username),
        ]
        assert find_added_spans(text, linear_chain_crf) == []


def test_clean_and_edge_case_texts_are_unchanged(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "Version 3.1.4 of 2021-06-30 costs 12.50, i.e. 7 more than 999.1.1.1 did in 1999 and 1999.",
    ]
    assert apply_column_function(spark, tagger.redact, texts) == texts
    assert apply_column_function(spark, tagger.spans, texts) == [[]] * len(texts)


def test_offsets_use_code_points_and_overlaps_are_redacted_once(spark, tagger):
    text = "😀é a@10.0.0.1 x 4111-1111-1111-1111."
    spans = [("email", 3, 13, True), ("ip", 5, 13, True), ("card", 16, 35, True)]
    assert apply_column_function(spark, tagger.spans, [text, text]) == [spans, spans]
    assert apply_column_function(spark, tagger.redact, [text]) == [
        "😀é [EMAIL] x [CARD]."
    ]


def test_scales_linearly_on_long_runs_and_repeated_mentions(spark, tagger):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000 + ".1.1.1",
        "1 " * 20_000,
        "x 555-0100 " * 20_000 + "+1 202 555-0100",
    ]
    base_flags = apply_column_function(
        spark, lambda text: tagger.spans(text)["base"], texts
    )
    assert [sum(flags) for flags in base_flags] == [0, 0, 0, 1]
    assert len(base_flags[3]) > 19_990
    assert len(build_token_graph(texts[3], [])[1].edges) < 3 * 20_000


def test_falls_back_to_patterns_without_training_data(spark):
    untrained = fit_pii_tagger(
        spark.createDataFrame([("no digit",), (None,)], "text string")
    )
    assert isinstance(untrained, PiiTagger)
    assert apply_column_function(
        spark, untrained.redact, ["+1 202 555-0100 or 555-0100"]
    ) == ["[PHONE] or 555-0100"]


def test_report_includes_all_base_spans(spark, medium_source):
    actual = sorted(personal_data_spans(spark, medium_source).collect())
    for row, document in zip(actual, read_rows(medium_source), strict=True):
        base_spans = plainly_found(document["text"] or "")
        formatted_spans = [
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in base_spans
        ]
        assert row[:5] == (
            document["doc_id"],
            *np.bincount([kind for _, kind, _ in base_spans], minlength=4),
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
