"""Mine collocations (phrases of strongly associated words) per language.

Phrase tables always use shuffle joins. Spark would choose a broadcast join based on compressed
file size, but the hash table built on the driver can be fifty times as large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    expr,
    ifnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from funnelhouse.functions.columns import explode_distinct, named
from funnelhouse.llm import frames, prefix_free
from funnelhouse.operators.ranking import top_k
from funnelhouse.operators.skew import salted_join

UNKNOWN_LANGUAGE = "und"
FULL_SCORE = 1_000_000

# Number of partial top-k lists that one task merges.
LISTS_PER_MERGE = 256


@frames.materialized
def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Score phrases of 2 to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `phrase`, its `count`, `left_count`, `right_count`, the language's `n_words` and
    the `score`. Each two-way split of a phrase scores count^2 / (left_count * right_count), in
    millionths and rounded down exactly. The lowest-scoring split is used, with ties going to the
    earliest. A phrase is dropped if a longer phrase contains it and has at least `nested_percent`
    of its count.

    Only A to Z are lowercased. Words are delimited by spaces and tabs, and phrases never span a line
    break or any of `.,;:!?`. Overlapping occurrences and duplicate rows all count. Text is never
    truncated, and null or empty text has no words. A null language becomes 'und'. Other columns are
    ignored regardless of name. Empty input produces empty output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    language = ifnull(col(lang).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(*named(lang=language, text=frames.text_or_empty(text)))
    counts = frames.materialize(
        prefix_free.find_frequent_ngrams(texts, max_words, min_count)
    )
    candidates = frames.materialize(
        _drop_nested_phrases(counts, max_words, nested_percent)
    )
    return score_phrases(candidates, counts)


def score_phrases(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split. Both inputs use the `find_frequent_ngrams` format."""
    words = split("phrase", " ")
    split_pos = col("cut")
    sides = (F.slice(words, 1, split_pos), F.slice(words, split_pos + 1, F.size(words)))
    subphrases = [*(array_join(side, " ") for side in sides), lit("")]
    lookups = candidates.withColumn(
        "cut", explode(sequence(lit(1), F.size(words) - 1))
    ).select("*", posexplode(array(*map(_key, subphrases))).alias("part", "key"))
    counts_by_key = counts.select(*named(key=_key(col("phrase")), found="count"))
    # The join key is skewed: many phrases look up common words, and all look up the empty phrase.
    joined = salted_join(
        lookups, counts_by_key, "key", spread_by="phrase", always_shuffle=True
    )

    count_columns = ("left_count", "right_count", "n_words")
    group_keys = ("lang", "phrase", "count")
    splits = (
        joined.repartition("lang", "phrase")
        .groupBy(*group_keys, "cut")
        .agg(
            *(
                expr(f"max(IF(part = {n}, found, NULL)) {name}")
                for n, name in enumerate(count_columns)
            )
        )
    )
    count, left, right = (
        col(name).cast("decimal(19,0)") for name in ("count", *count_columns[:2])
    )
    score = call_function("div", count * count * FULL_SCORE, left * right).alias(
        "score"
    )
    min_splits = splits.groupBy(*group_keys).agg(
        F.min(struct(score, "cut", *count_columns)).alias("weakest")
    )
    return min_splits.select(
        *group_keys, *(f"weakest.{name}" for name in (*count_columns, "score"))
    )


def top_phrases_per_language(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` phrases per language by score, count and UTF-8 bytes, with a 1-based `rank`."""
    rows = collocations
    order = [desc("score"), desc("count"), col("phrase")]
    # The data may be skewed towards one language, so take the top k per hash bucket, then merge.
    n_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while n_buckets > 1:
        bucketed = rows.withColumn("list", pmod(xxhash64("phrase"), lit(n_buckets)))
        rows = top_k(bucketed, limit, order, per=["lang", "list"]).drop("list", "rank")
        n_buckets = math.ceil(n_buckets / LISTS_PER_MERGE)
    return top_k(rows, limit, order, per=["lang"])


def _drop_nested_phrases(
    counts: DataFrame, max_words: int, nested_percent: int
) -> DataFrame:
    """Keep multi-word phrases unless a containing phrase has at least `nested_percent` of their count."""
    words = split("phrase", " ")
    phrases = counts.filter(F.size(words) > 1)
    if max_words == 2:
        return phrases

    def get_subphrase(size: int, offset: int) -> Column:
        is_proper_subphrase = F.size(words) >= size + max(offset, 1)
        return when(
            is_proper_subphrase, array_join(F.slice(words, offset + 1, size), " ")
        )

    sizes = range(2, max_words)
    subphrases = [
        get_subphrase(size, offset)
        for size in sizes
        for offset in range(max_words - size + 1)
    ]
    nested = phrases.select(
        "lang", explode_distinct(*subphrases).alias("phrase"), "count"
    )
    parent_counts = nested.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    is_standalone = isnull("longer") | (
        100 * col("longer") < nested_percent * col("count")
    )
    joined = phrases.join(parent_counts.hint("merge"), ["lang", "phrase"], "left")
    return joined.filter(is_standalone).drop("longer")


def _key(phrase: Column) -> Column:
    return struct("lang", phrase.alias("phrase"))
