"""Queries that run the corpus operators on a source directory's ``documents``, ``labels`` and ``embeddings`` tables.

Each query returns a compact report of its operator's output, with long values replaced by hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.bpe import BytePairCodec
from hearthline.llm.jaccard import find_similarity_clusters
from hearthline.llm.language import fit_language_identifier
from hearthline.llm.line_dedup import remove_repeated_lines
from hearthline.llm.neighbours import build_index
from hearthline.llm.packing import split_into_chunks, pack_chunks
from hearthline.llm.pii import fit_pii_tagger
from hearthline.llm.pii_patterns import KINDS
from hearthline.llm.quality import fit_compression_classifier
from hearthline.llm.records import read_records, write_records
from hearthline.llm.tokenizing import TOKEN_TYPE, token_bytes
from hearthline.session import new_run_folder
from hearthline.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2_048
NUM_NEIGHBOURS = 20
# Keep batches small: each Python operator in each running task holds several copies across the JVM and Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def read_corpus_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table. Also sets an Arrow batch size suited to text, unless the session already configures one."""
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
    )
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the document id string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    encoded = read_corpus_table(spark, source_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality classifier with one fifth of the labels held out, then score every document."""
    documents = read_corpus_table(spark, source_dir)
    is_holdout = _in_fold(5, 0)
    classifier = fit_compression_classifier(
        documents, read_corpus_table(spark, source_dir, "labels").filter(~is_holdout)
    )
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and return each document's cleaned text and removed line ranges."""
    deduped = remove_repeated_lines(
        read_corpus_table(spark, source_dir).select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    spans = F.array_join(
        F.transform(
            "removed_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
        ),
        ",",
    )
    return deduped.select(
        "doc_id",
        "text",
        n_removed.alias("n_lines_removed"),
        spans.alias("removed_spans"),
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector id divisible by 20, and report measured recall."""
    embeddings = read_corpus_table(spark, source_dir, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    search_breadth, recall = index.calibrate(queries, NUM_NEIGHBOURS)
    return index.search(queries, NUM_NEIGHBOURS, search_breadth).withColumn(
        "trial_recall", F.lit(recall)
    )


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents, append EOS token id 0, and split any that exceed the sequence length into chunks."""
    tokens = token_bytes(
        documents.sparkSession,
        "text",
        tokenizer_file(BYTE_VOCABULARY, tokenizer_dir),
        end_id=0,
    )
    return split_into_chunks(
        documents.select("doc_id", tokens.alias("tokens")), SEQUENCE_TOKENS
    )


def compute_chunk_placements(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return each chunk's sequence id and offset, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(documents, tokenizer_dir)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
        SEQUENCE_TOKENS,
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return compute_chunk_placements(read_corpus_table(spark, source_dir), tokenizer_dir)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts and a hash of each document's PII pattern matches, plus all spans including CRF predictions."""
    documents = read_corpus_table(spark, source_dir)
    tagged = documents.select(
        "doc_id", fit_pii_tagger(documents).spans("text").alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span["base"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return tagged.select(
        "doc_id",
        *map(count_matches, KINDS),
        digest,
        format_spans(F.col("found")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language identifier with one third of the documents held out, then predict every document's language."""
    documents = read_corpus_table(spark, source_dir)
    is_holdout = _in_fold(3, 1)
    prediction = fit_language_identifier(documents.filter(~is_holdout)).identify("text")
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("found")
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "found.language AS lang_pred",
        "found.probability AS score",
    )


def token_records(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids and EOS token id 1 as binary records, then read them back and summarise them."""
    records_dir = output_dir or new_run_folder(spark, "token-records")
    tokens = token_bytes(
        spark, "text", tokenizer_file(WORD_VOCABULARY, tokenizer_dir), end_id=1
    )
    write_records(
        read_corpus_table(spark, source_dir).select("doc_id", tokens.alias("tokens")),
        records_dir,
    )
    n_tokens = (
        (F.octet_length("tokens") / TOKEN_TYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens")
    )
    return read_records(spark, records_dir).select(
        "doc_id", "start", n_tokens, F.crc32("tokens").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity >= 0.75 and return each one's cluster id and degree."""
    return find_similarity_clusters(read_corpus_table(spark, source_dir))
