"""Helpers for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from funnelhouse import plain_sql
from funnelhouse.llm.tokenizer import Tokenizer

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    """key _key id row node words _words _hashes _size _body _repeats shard count
    position draw start digest component buckets""".split()
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def colliding_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def min_component_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each row's connected component. Edges pair row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    if tokenizer.path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(tokenizer.path).encode(
            [t or "" for t in texts]
        )
    model = tokenizers.Tokenizer.from_file(tokenizer.path)
    return [model.encode(text or "", add_special_tokens=False).ids for text in texts]


def sql_rows(data_dir: str, query_name: str) -> list[tuple]:
    """Run a plain SQL query in DuckDB over the documents in `data_dir` and return sorted rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return sorted(connection.sql(plain_sql.statement(query_name)).fetchall())
