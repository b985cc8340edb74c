"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet in
shared storage, so losing an executor only requires recomputing the current stage.

Every stage processes texts without truncation and returns an empty result for empty input. All
stages except the last preserve their input columns, regardless of column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from funnelhouse.llm import frames, queries
from funnelhouse.llm.jaccard_join import JaccardJoin
from funnelhouse.llm.packing import pack_pieces, with_training_order
from funnelhouse.llm.suffix_dedup import remove_repeats


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules or do not resemble those labelled as good.

    Null or empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    scoring_input = docs.select("doc_id", "text", struct("*").alias("row"))
    scored_docs = queries.score_documents(
        scoring_input, queries.read_table(spark, sf_dir, "labels")
    )
    return scored_docs.filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Duplicate rows are reduced to one. Null or empty texts never match other documents, and null
    ids sort last.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, dropping documents that become empty.

    Null, empty and short texts are unchanged. Occurrences in duplicate rows count as repeats.
    """
    return _update_char_count(remove_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows.

    Null is treated as its own source, null or empty texts are never sampled, and duplicate rows
    count as separate documents.
    """
    return _update_char_count(queries.plan_source_mix(docs).texts())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a training sequence.

    A null or empty text yields only the end token, and duplicate rows are packed separately. Extra
    columns are ignored. Sort by `training_order` when reading the sequences.
    """
    return with_training_order(
        pack_pieces(queries.build_token_pieces(docs), queries.SEQUENCE_TOKENS)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frames.materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
