"""Score document quality with heuristic rules and similarity to trusted text, using only Spark SQL.

Similarity is the importance weight of Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). Token unigrams and bigrams are hashed into a fixed number of buckets,
where a token is a word or a run of symbols. One multinomial over the buckets is fitted to trusted
documents and another to the whole corpus. A document's score is its log-likelihood ratio per
n-gram. Fitting shuffles only bucket counts, and scoring requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from funnelhouse.functions.columns import named
from funnelhouse.llm import frames

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Log-ratios are quantized to integer multiples of this step so that their sums are exact.
LOG_RATIO_QUANTIZATION_STEP = 1e-4


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log(p_trusted / p_corpus), in units of `LOG_RATIO_QUANTIZATION_STEP`."""

    steps: tuple[int, ...]

    def score(self, hashes: Column) -> Column:
        """Return the mean log-ratio of a text's n-grams, or 0 if it has none."""
        lookup_table = split(lit(",".join(map(str, self.steps))), ",").cast(
            "array<long>"
        )
        total = aggregate(
            _hash_ngrams(hashes),
            lit(0).cast("long"),
            lambda acc, ngram: acc
            + lookup_table[_bucket_index(ngram, len(self.steps))],
        )
        return (
            total * LOG_RATIO_QUANTIZATION_STEP / greatest(2 * size(hashes) - 1, lit(1))
        )


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 16,
    pseudo_count: float = 5.0,
    max_trusted: int = 1_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> LikelihoodRatio:
    """Fit the model in one pass by counting n-grams in all `docs` and in those listed in `trusted`.

    At most `max_trusted` ids are sampled by hash, which bounds the broadcast size. Null and
    unknown ids match nothing. Both multinomials are smoothed with the same proportion of the uniform
    distribution, equivalent to `pseudo_count` trusted n-grams per bucket, so a bucket with few
    observations has a log-ratio near 0. Without trusted text, every log-ratio is 0.
    """
    trusted_ids = trusted.select(col(doc_id).alias("id")).dropna().distinct()
    sample = (
        trusted_ids.orderBy(xxhash64("id"), "id")
        .limit(max_trusted)
        .withColumn("trusted", lit(1))
    )
    labeled = docs.select(
        col(doc_id).alias("id"), frames.text_or_empty(text).alias("text")
    ).join(broadcast(sample), "id", "left")
    counts = (
        _explode_ngrams(
            frames.with_non_inlined_column(labeled, "tokens", _tokenize(col("text")))
        )
        .groupBy(_bucket_index(col("ngram"), num_buckets))
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )

    trusted_fraction = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    quantized_log_ratios = [0] * num_buckets
    for bucket, trusted_count, corpus_count in counts:
        ratio = (trusted_count + pseudo_count) / (
            corpus_count * trusted_fraction + pseudo_count
        )
        quantized_log_ratios[bucket] = round(
            math.log(ratio) / LOG_RATIO_QUANTIZATION_STEP
        )
    return LikelihoodRatio(tuple(quantized_log_ratios))


def score_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = -0.4, text: str = "text"
) -> DataFrame:
    """Add quality metrics and filter results to each document.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`: the number of characters matching `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a five-word window that repeats in the text.
    - `base_failed`: true if the text has fewer than ten words or more than 20% are repeated.
    - `score`: the log-likelihood ratio of the trusted model to the corpus model, in nats per n-gram.
    - `kept`: true if `base_failed` is false and `score` is at least `min_score`. In a mostly clean
      corpus, good text scores about 0 and junk below -1; the default threshold lies in between.

    A null text is treated as empty: all its counts are 0 and it fails. Texts are not truncated, and
    identical texts get identical results. No rows are dropped, and empty input gives empty output.
    Existing columns with the names above are overwritten, and all others are preserved.
    """
    base_names = ("words", "hashes", "windows", "symbols", "measures")
    words_col, hashes_col, windows_col, symbols_col, metrics_col = temp_cols = [
        frames.unused_column_name(docs, n) for n in base_names
    ]
    text_expr = frames.text_or_empty(text)
    df = frames.with_non_inlined_column(
        docs, symbols_col, regexp_count(text_expr, lit(SYMBOLS))
    )
    df = frames.with_non_inlined_column(df, words_col, frames.split_words(text_expr))
    df = frames.with_non_inlined_column(df, hashes_col, _hash_words(col(words_col)))
    df = frames.with_non_inlined_column(
        df, windows_col, _hash_windows(col(hashes_col), REPEAT_WINDOW)
    )
    lines = F.filter(split(text_expr, "\n"), lambda line: line.rlike(frames.WORD))
    counts = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": col(symbols_col),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col(windows_col)),
    }
    fields = [count.cast("long").alias(name) for name, count in counts.items()]
    token_hashes = when(
        col(symbols_col) > 0, _hash_words(_tokenize(text_expr))
    ).otherwise(col(hashes_col))
    score = frames.bind(token_hashes, model.score).alias("score")
    df = frames.with_non_inlined_column(df, metrics_col, struct(*fields, score))

    metrics = col(metrics_col)
    too_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    failed = (metrics["n_words"] < MIN_WORDS) | too_repetitive
    filter_results = {
        "base_failed": failed,
        "kept": ~failed & (metrics["score"] >= min_score),
        "score": metrics["score"],
    }
    scored = df.withColumns({name: metrics[name] for name in counts} | filter_results)
    return scored.drop(*temp_cols)


def _tokenize(text: Column) -> Column:
    return frames.split_words(regexp_replace(text, f"{SYMBOLS}+", " $0 "))


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_windows(hashes: Column, width: int) -> Column:
    start_hashes = F.slice(hashes, 1, greatest(size(hashes) - (width - 1), lit(0)))
    return transform(
        start_hashes,
        lambda start_hash, i: xxhash64(
            start_hash, *(hashes[i + n] for n in range(1, width))
        ),
    )


def _hash_ngrams(hashes: Column) -> Column:
    return concat(hashes, _hash_windows(hashes, 2))


def _explode_ngrams(docs: DataFrame) -> DataFrame:
    """Explode `tokens` into one row per `ngram`, with the same hashes as `_hash_ngrams`.

    Unlike higher-order functions, these expressions support Spark code generation.
    """
    token_hash = xxhash64("token")
    prev_hash = xxhash64(get("tokens", col("at") - 1))
    return (
        docs.select("*", posexplode("tokens").alias("at", "token"))
        .withColumns({"token": token_hash, "before": prev_hash})
        .selectExpr(
            "*", "posexplode(array(token, xxhash64(before, token))) AS (reach, ngram)"
        )
        .filter("reach <= at")
    )


def _bucket_index(ngram_hash: Column, num_buckets: int) -> Column:
    return pmod(ngram_hash, lit(num_buckets))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(sorted_windows, i + offset)["hash"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda window, i: struct(*named(hash=window, start=i))
    )
    total = frames.bind(
        frames.bind(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), total).otherwise(0)
