"""From raw documents to packed training sequences: filter, deduplicate, redact, pack.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns, recomputing ``n_chars`` when they modify the text.

``run`` returns the sequence placement of every document chunk, and ``export`` writes the tokens for training::

    spark-submit corpus_pipeline.py SOURCE OUT
"""

from __future__ import annotations

import argparse
import json
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline import __version__
from hearthline.llm.frames import materialise, unused_column_name
from hearthline.llm.jaccard import drop_near_duplicates
from hearthline.llm.line_dedup import remove_repeated_lines
from hearthline.llm.packing import pack_chunks, assemble_sequences
from hearthline.llm.pii import fit_pii_tagger
from hearthline.llm.quality import fit_compression_classifier
from hearthline.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    read_corpus_table,
    compute_chunk_placements,
    tokenize_and_chunk,
)
from hearthline.llm.records import read_index, write_records
from hearthline.session import build_session
from hearthline.sources.files import compute_fingerprint
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import table_path


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the ``labels`` table. Null and empty texts are dropped."""
    classifier = fit_compression_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score("text") >= MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, and drop documents that become blank as a result."""
    spans_col = unused_column_name(docs, "removed")
    deduplicated = remove_repeated_lines(docs, spans=spans_col)
    became_blank = (F.size(spans_col) > 0) & ~F.col("text").rlike(r"\S")
    return _refresh_char_count(
        deduplicated.filter(~became_blank.eqNullSafe(True)).drop(spans_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (personal addresses and numbers) with its entity type. No documents are dropped."""
    return _refresh_char_count(
        docs.withColumn("text", fit_pii_tagger(docs).redact("text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    return compute_chunk_placements(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, Any]:
    """Export a corpus as training data and return a report of per-stage document counts and total tokens.

    Publishes the output of each cleaning stage under its name, the packed ``sequences`` with the documents they
    contain, and the same sequences as binary ``records``. A rerun with the same ``output_dir`` resumes from the
    first output that is incomplete for the current source files. An empty corpus produces empty outputs.
    """
    writer = Outputs(spark, output_dir, "corpus_pipeline")
    source_paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    fingerprint = compute_fingerprint(
        spark, source_paths, MIN_QUALITY, SEQUENCE_TOKENS, __version__
    )
    docs = read_corpus_table(spark, sf_dir)
    doc_counts = {"source": docs.count()}
    for name, stage in STAGES[:-1]:
        docs = writer.table_once(name, fingerprint, partial(stage, spark, docs, sf_dir))
        doc_counts[name] = docs.count()

    def build_sequences() -> DataFrame:
        return assemble_sequences(
            pack_chunks(tokenize_and_chunk(docs), SEQUENCE_TOKENS)
        )

    sequences = writer.table_once("sequences", fingerprint, build_sequences)
    records_path = writer.once(
        "records", fingerprint, partial(write_records, sequences, key="sequence_id")
    )
    sequence_count, token_count = (
        read_index(spark, records_path).agg(F.count("*"), F.sum("n_tokens")).first()
    )
    writer.report(
        documents=doc_counts,
        sequences=sequence_count,
        tokens=token_count or 0,
        records=records_path,
    )
    return writer.read_report()


def main() -> None:
    """Export the corpus given on the command line and print the report."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a folder that all executors share; give it again to resume"
    )
    args = parser.parse_args()
    print(json.dumps(export(build_session(), args.source, args.output), indent=2))


if __name__ == "__main__":
    main()
