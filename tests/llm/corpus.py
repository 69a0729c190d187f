"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from hearthline.llm.queries import tokenizer_file

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "It's  what   they'll say:\n\n 'DON'T' 12345 3.14, (really)! ",
    "naïve café, é, é. İstanbul ΟΔΟΣ straße ǅ",
    "a  b  　 c\u0085 d \n e\x1c f\x00 g",
    "日本語のテキスト、한국어 그리고 😀👩‍👩‍👧 emoji",
    "one <|endoftext|> two  <|endoftext|><|startoftext|>three.<|ENDOFTEXT|>",
    "aaaaaaaaaaaaa ........... !!!!!!! 0000000000",
]
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}


def prose(
    seed,
    words,
    syllables=("ta", "ren", "mi", "ko", "sul", "e", "dar", "pho", "lin", "u"),
):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def reference_token_ids(tokenizer_name, texts):
    """Return the token IDs produced by encoding each full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write_corpus(output_dir, **rows_by_table):
    """Write a source directory of Parquet tables from lists of dicts. Omitted tables are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def read_rows(source_dir, table_name="documents"):
    """Read a table as a list of dicts, sorted by its ID column."""
    return (
        pq.read_table(f"{source_dir}/{table_name}.parquet")
        .sort_by(SCHEMAS[table_name].names[0])
        .to_pylist()
    )


def run_sql(source_dir, query):
    """Run a DuckDB query on the documents table in `source_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to `values` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(2)
    return [
        result for _, result in sorted(df.select("place", function("value")).collect())
    ]
