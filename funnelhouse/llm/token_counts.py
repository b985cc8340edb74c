"""Count tokens, caching the results by digest so that no text is encoded twice.

The cache is an append-only Parquet table of `tokenizer` (a digest of the vocabulary and library
version), `digest` (SHA-256 of the text) and `n_tokens`. Only digests are joined to it. Texts are
re-read only if there are cache misses, in which case one row per missing digest is encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, unhex

from funnelhouse.llm import arrays, frames
from funnelhouse.llm.tokenizer import BATCH_BYTES, Tokenizer
from funnelhouse.session import add_package_to_worker_path
from funnelhouse.sources import files

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens` to every row and append newly computed counts to the cache.

    Null text is treated as empty and has zero tokens. No other normalisation is applied, as it
    could change a count. Texts are never truncated. Duplicate rows are preserved, and empty input
    gives empty output. An existing `n_tokens` column is replaced; all other columns are kept.
    """
    spark = docs.sparkSession
    version = tokenizer.version()
    digest = _digest(frames.text_or_empty(text_col))
    digest_counts = frames.materialize(docs.groupBy(digest.alias("digest")).count())
    cached = _read_cache(spark, cache_path, version)
    cache_misses = frames.materialize(
        digest_counts.select("digest").join(cached, "digest", "anti")
    )
    if not cache_misses.isEmpty():
        texts = docs.select(
            digest.alias("digest"), frames.text_or_empty(text_col).alias("text")
        )
        uncached = texts.dropDuplicates(["digest"]).join(cache_misses, "digest", "semi")
        new_entries = _compute_token_counts(uncached, tokenizer).withColumn(
            "tokenizer", lit(version)
        )
        new_entries.write.partitionBy("tokenizer").parquet(cache_path, mode="append")

    # Deduplicate by digest, since concurrent runs may have appended the same entry.
    entries = _read_cache(spark, cache_path, version).join(digest_counts, "digest")
    token_counts = (
        entries.groupBy("digest")
        .max("n_tokens", "count")
        .toDF("key", "n_tokens", "copies")
    )
    return frames.join_skewed_results(docs, digest, frames.materialize(token_counts))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _read_cache(spark: SparkSession, path: str, version: str) -> DataFrame:
    paths = [path] if files.exists(spark, path) else []
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(*paths)
        .filter(col("tokenizer") == version)
    )


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(batch["text"], BATCH_BYTES):
                counts = np.diff(tokenizer.encode(batch["text"][chunk])[1])
                yield pa.record_batch(
                    {"digest": batch["digest"][chunk], "n_tokens": counts}
                )

    add_package_to_worker_path(texts.sparkSession)
    return texts.mapInArrow(count_partition_tokens, "digest binary, n_tokens long")
