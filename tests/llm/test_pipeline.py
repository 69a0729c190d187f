"""Test the pipeline stages on injected cases, and every corpus report on empty and edge-case tables."""

import numpy as np
import pytest

import corpus_pipeline
from hearthline.llm import queries
from hearthline.llm.frames import materialise
from hearthline.llm.records import read_records
from hearthline.llm.tokenizing import TOKEN_TYPE
from hearthline.sources.outputs import Outputs
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, prose, write_corpus

PER_DOCUMENT_QUERIES = [
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.packed_pieces,
    queries.personal_data_spans,
    queries.predicted_languages,
    queries.token_records,
    queries.near_duplicate_classes,
]
EDGE_CASE_DOCUMENTS = [
    *(
        {"doc_id": n, "text": text, "lang": ["aa", "bb", None][n % 3]}
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    *[{"doc_id": 50, "text": "twice over"}, {"text": "without an id", "lang": "aa"}, {}]
    * 2,
]


def make_paragraphs(seed, count):
    return "\n".join(prose(1_000 * seed + i, 40) for i in range(count))


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[{"doc_id": 5}, {"quality": 1}],
    )


@pytest.mark.parametrize(
    "report", [*PER_DOCUMENT_QUERIES, queries.nearest_neighbours, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("report", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_document(spark, odd_corpus, report):
    doc_ids = [row.doc_id for row in report(spark, odd_corpus).collect()]
    assert sorted(doc_ids, key=str) == sorted(
        (row.get("doc_id") for row in EDGE_CASE_DOCUMENTS), key=str
    )


@pytest.mark.parametrize(
    ("stage", "count"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (22, 28, 18, 28, 28))),
)
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, odd_corpus, stage, count
):
    extra_columns = [
        f"1 AS {name}"
        for name in ("score", "removed", "removed_spans", "document", "label", "tokens")
    ]
    documents_df = queries.read_corpus_table(spark, odd_corpus).selectExpr(
        "*", *extra_columns
    )
    result_df = stage(spark, documents_df, odd_corpus)
    assert len(result_df.collect()) == count
    assert (
        result_df.columns == documents_df.columns
        or stage is corpus_pipeline.pack_sequences
    )


def test_stages_clean_injected_cases_and_preserve_other_documents(spark, tmp_path):
    clean = {doc_id: make_paragraphs(doc_id, 4) for doc_id in range(100)}
    # The spam and PII are synthetic test data.
    spam = {
        doc_id: prose(doc_id, 150, ("$$$", "WIN", "###", "!!"))
        for doc_id in range(100, 140)
    }
    injected = {
        200: clean[1],
        201: f"{make_paragraphs(201, 2)}\n{make_paragraphs(2, 3)}",
        202: clean[3].replace("\n", " ") + " sul",
        203: f"{prose(-1, 90)} kim.7@mail.example.com {prose(-2, 90)}",
    }
    texts = clean | spam | injected
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean)} for doc_id in range(20, 130)
    ]
    source = write_corpus(tmp_path, documents=documents, labels=labels)

    deduplicated = clean | {201: make_paragraphs(201, 2), 203: injected[203]}
    redacted = deduplicated | {
        203: injected[203].replace("kim.7@mail.example.com", "[EMAIL]")
    }
    documents_df = queries.read_corpus_table(spark, source)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean | injected, deduplicated | {202: injected[202]}, deduplicated, redacted],
    ):
        documents_df = materialise(stage(spark, documents_df, source), name)
        assert sorted(documents_df.collect()) == [
            (doc_id, text, None, None, len(text))
            for doc_id, text in sorted(expected.items())
        ]

    lengths = [
        len(ids) + 1
        for ids in reference_token_ids(queries.BYTE_VOCABULARY, redacted.values())
    ]
    token_counts_df = corpus_pipeline.run(spark, source).groupBy("doc_id").sum("length")
    assert dict(token_counts_df.collect()) == dict(zip(redacted, lengths))


def test_interrupted_export_resumes_and_writes_cleaned_records(
    spark, tmp_path, monkeypatch
):
    cleaned = {doc_id: make_paragraphs(doc_id, 3) for doc_id in range(12)} | {
        20: make_paragraphs(20, 60),
        21: "write to [EMAIL] soon",
    }
    # The email address is synthetic test data.
    texts = cleaned | {
        21: "write to kim.7@mail.example.com soon",
        30: cleaned[1],
        31: None,
    }
    source = write_corpus(
        tmp_path / "in",
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
    )
    writer = Outputs(spark, f"{tmp_path}/out")

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "write_records", raise_interrupted)
        corpus_pipeline.export(spark, source, writer.folder)
    report = corpus_pipeline.export(spark, source, writer.folder)
    assert [
        writer.versions(name).count()
        for name in ("quality", "personal_data", "sequences", "records")
    ] == [1] * 4
    assert list(report["documents"].values()) == [16, 15, 14, 14, 14]

    records = {
        row.doc_id: row.tokens
        for row in read_records(spark, report["records"]).collect()
    }
    actual = []
    for row in spark.read.parquet(writer.current("sequences")).collect():
        chunks = np.split(
            np.frombuffer(records[row.sequence_id], TOKEN_TYPE), row.offsets[1:]
        )
        actual += zip(row.doc_ids, map(list, chunks))
    expected, sequence_length = [], queries.SEQUENCE_TOKENS
    for doc_id, ids in zip(
        cleaned, reference_token_ids(queries.BYTE_VOCABULARY, cleaned.values())
    ):
        expected += [
            (doc_id, [*ids, 0][max(0, end - sequence_length) : end])
            for end in range(len(ids) + 1, 0, -sequence_length)
        ]
    assert sorted(actual) == sorted(expected)
    assert (report["sequences"], report["tokens"]) == (
        len(records),
        sum(len(ids) for _, ids in expected),
    )


def test_empty_corpus_exports_empty_outputs(spark, tmp_path):
    report = corpus_pipeline.export(
        spark, write_corpus(tmp_path / "in"), f"{tmp_path}/out"
    )
    assert (
        report["sequences"],
        report["tokens"],
        set(report["documents"].values()),
    ) == (0, 0, {0})
