"""Corpus operators with production settings, run on the Parquet tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from funnelhouse.llm import frames, mixing, packing, quality, suffix_dedup
from funnelhouse.llm.character_models import CharacterModels, build_labelled_samples
from funnelhouse.llm.chat import format_chats
from funnelhouse.llm.collocations import top_phrases_per_language, mine_collocations
from funnelhouse.llm.embedding_dedup import cluster_near_duplicate_vectors
from funnelhouse.llm.jaccard_join import JaccardJoin
from funnelhouse.llm.license_templates import NAMES
from funnelhouse.llm.licenses import scan_licenses
from funnelhouse.llm.main_text import extract_main_text
from funnelhouse.llm.secret_scan import RANDOM_STRING_RULE, RULES, find_secrets
from funnelhouse.llm.token_counts import count_tokens
from funnelhouse.llm.tokenizer import Tokenizer
from funnelhouse.session import new_run_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024

PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_RATIO = 1.5
MIX_MAX_EPOCHS = 2

PHRASES_PER_LANGUAGE = 2_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score `docs`, using those labelled high-quality and not toxic as the reference set."""
    reference = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return quality.score_quality(docs, quality.fit_likelihood_ratio(docs, reference))


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with round-robin weights 5, 2, 1, a 1.5x corpus budget and at most two epochs."""
    weight = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weight, MIX_BUDGET_RATIO, MIX_MAX_EPOCHS)


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, with a CRC of their `ids`."""
    tokenizer = Tokenizer.named(PACKING_VOCABULARY, word_local=True)
    pieces = packing.tokenize_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document.

    The `base` columns, `first_word` and `last_word` cover only bare licence names. `labels` and
    `score` (the highest match score) also cover the standard notices.
    """

    def join_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_template_names = [template.name for template in NAMES]
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(base_template_names)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(matches).alias("labels"),
        ifnull(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it is suitable for training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_documents(docs.select("doc_id", "text"), labels).drop("text")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.9."""
    clustered = cluster_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what deduplicating 200-byte substrings removes and keeps in each document."""
    marked = suffix_dedup.find_repeats(read_table(spark, data_dir, "documents"))
    text = frames.text_or_empty("text")
    deduped = marked.withColumn(
        "rest", suffix_dedup.remaining_bytes(text, col("repeats"))
    )
    return deduped.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        (octet_length(text) - length("rest")).cast("long").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("rest", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into as few 4,096-token sequences as possible and return placements."""
    pieces = build_token_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, using a new cache if `cache_path` is unset."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn(
        "n_bytes", octet_length(frames.text_or_empty("text")).cast("long")
    )
    tokenizer = Tokenizer.named(COUNTING_VOCABULARY, word_local=True)
    counted = count_tokens(
        sized, tokenizer, cache_path or new_run_path(spark, "token-counts")
    )
    return counted.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    clustered = JaccardJoin().group(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    allocations = plan_source_mix(read_table(spark, data_dir, "documents")).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, repairing its role order with minimum-cost edits."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document as `spans` of the form kind:start:end.

    A span covers the full match, so an assignment's span starts at its name. The counts and
    `base_sha256` include only rule matches, not the random strings detected by the character
    models.
    """

    def format_span(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["match_start"], secret["end"])

    def join_spans(secrets: Column) -> Column:
        return array_join(transform(secrets, format_span), ",")

    def count_secrets(kind: str) -> Column:
        matching = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(matching).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents")
    rule_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != RANDOM_STRING_RULE.kind
    )
    return find_secrets(docs, CharacterModels.fit(build_labelled_samples(docs))).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        sha2(join_spans(rule_matches), 256).alias("base_sha256"),
        join_spans(col("secrets")).alias("spans"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring two- or three-word collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is
    the total word count.
    """
    scored = mine_collocations(read_table(spark, data_dir, "documents"))
    return top_phrases_per_language(scored, PHRASES_PER_LANGUAGE).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )
