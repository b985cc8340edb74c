from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from funnelhouse.llm import queries
from funnelhouse.llm.quality import LikelihoodRatio, fit_likelihood_ratio, score_quality
from tests.llm.support import (
    documents,
    colliding_columns_preserved,
    random_text,
    with_colliding_columns,
    split_words,
)

NEUTRAL_MODEL = LikelihoodRatio((0,))


def brute_force_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_quality_signals_match_brute_force(spark):
    rng = random.Random(2)
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = [
        None,
        "",
        " \n \n",
        "a " * 6,
        boundary_text,
        random_text(rng, 60_000, vocabulary=12),
    ]
    parts = ["a", "b", "#é", "😀|", " ", " ", " ", " ", "\n", "\r\n", "\x0b"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(200)]
    rows = (
        score_quality(documents(spark, enumerate(texts)), NEUTRAL_MODEL)
        .drop("text")
        .collect()
    )
    assert [row[1:7] for row in rows] == [
        brute_force_quality_signals(text) for text in texts
    ]
    assert all(row.kept != row.base_failed for row in rows)
    assert rows[4].kept


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def ngrams(text: str) -> list:
        words = text.split()
        return [*words, *zip(words, words[1:])]

    texts = ["a b a c", "a b b", "x y x y x", "c"]
    trusted, corpus = (
        Counter(g for t in subset for g in ngrams(t)) for subset in (texts[:2], texts)
    )
    trusted_fraction = trusted.total() / corpus.total()
    log_ratios = {
        gram: math.log((trusted[gram] + 1) / (corpus[gram] * trusted_fraction + 1))
        for gram in corpus
    }

    docs = documents(spark, enumerate(texts))
    trusted_docs = documents(spark, [(0, ""), (1, ""), (1, ""), (None, ""), (99, "")])
    model = fit_likelihood_ratio(docs, trusted_docs, pseudo_count=1)
    expected = [
        sum(map(log_ratios.get, ngrams(text))) / len(ngrams(text)) for text in texts
    ]
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scored_docs = queries.score_documents(docs, labels.filter(~is_held_out))
    rows = scored_docs.join(labels.filter(is_held_out), "doc_id").collect()
    clean_kept = [
        row.kept
        for row in rows
        if row.quality and not row.toxic and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if not row.quality]
    assert sum(clean_kept) >= 0.98 * len(clean_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)


def test_handles_nulls_column_collisions_and_empty_input(spark):
    text = random_text(random.Random(3), 30)
    docs = documents(spark, [(None, text), (None, text), (1, None)])
    docs = with_colliding_columns(docs, "kept", "score", "n_words")
    model = fit_likelihood_ratio(docs, docs.limit(0))
    result = score_quality(docs, model).collect()
    assert [(row.score, row.kept) for row in result] == [
        (0.0, True),
        (0.0, True),
        (0.0, False),
    ]
    assert colliding_columns_preserved(result)
    empty_df = docs.limit(0)
    assert score_quality(empty_df, fit_likelihood_ratio(empty_df, docs)).collect() == []
