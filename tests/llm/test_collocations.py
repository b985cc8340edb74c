from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from funnelhouse.llm import frames, prefix_free, queries, shards
from funnelhouse.llm.collocations import (
    top_phrases_per_language,
    mine_collocations,
    score_phrases,
)
from tests.llm.support import random_text, sql_rows, with_colliding_columns
from tests.support.compare import physical_plan, find_plan_subtrees

SCHEMA = "lang string, text string"
COUNTS_SCHEMA = "lang string, phrase string, count long"


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def brute_force_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts = count_ngrams(rows, max_words)
    collocations = []
    candidates = [
        (*key, count)
        for key, count in counts.items()
        if " " in key[1] and count >= min_count
    ]
    for lang, phrase, count in candidates:
        enclosing_counts = [
            n
            for other_lang, other, n in candidates
            if other_lang == lang and f" {phrase} " in f" {other} "
        ]
        if sum(2 * n >= count for n in enclosing_counts) > 1:
            continue
        split_positions = [match.start() for match in re.finditer(" ", phrase)]
        split_counts = [
            (counts[lang, phrase[:pos]], counts[lang, phrase[pos + 1 :]])
            for pos in split_positions
        ]
        scores = [
            10**6 * count * count // (left * right) for left, right in split_counts
        ]
        weakest_split = split_counts[scores.index(min(scores))]
        collocations.append(
            (lang, phrase, count, *weakest_split, counts[lang, ""], min(scores))
        )
    return sorted(collocations)


def edge_case_corpus() -> list[tuple]:
    rng = random.Random(12)
    words = ["a", "B", "b", "É", "é", "new", "York", "x y", "\x00", "😀", "'s"]
    separators = [" "] * 30 + ["  ", "\t", ". ", ",", "\r\n", "\x0b", " ! "]

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(num_words)
        )

    shared_passage = make_text(60)
    rows = [
        (rng.choice(["en", "", "und", None]), make_text(rng.randrange(80)))
        for _ in range(50)
    ]
    rows += [
        ("en", make_text(n) + shared_passage + make_text(5 - n)) for n in range(6)
    ] + [("de", "nur  zwei")] * 5
    return [*rows, ("en", None), ("fr", ""), ("fr", " .\n"), ("fr", "un"), (None, None)]


@pytest.mark.parametrize(
    "max_words, chunk_words", [(2, 1), (3, 1), (3, 4), (5, 3), (3, 1_000)]
)
def test_ngram_counts_are_independent_of_chunk_boundaries(
    spark, max_words, chunk_words
):
    rows = [(lang or "", text or "") for lang, text in edge_case_corpus()]
    docs_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    ngram_counts = prefix_free.find_frequent_ngrams(
        docs_df, max_words, 1, chunk_words
    ).collect()
    assert {row[:2]: row[2] for row in ngram_counts} == count_ngrams(rows, max_words)


def test_chunk_dictionary_deduplicates_shared_passage_regardless_of_prefix(spark):
    rng = random.Random(1)
    passage = random_text(rng, 2_000)
    docs_df = spark.createDataFrame(
        [("en", f"{random_text(rng, n)} {passage}") for n in range(20)], SCHEMA
    )
    chunks = prefix_free.build_chunk_dictionary(docs_df, window=2).rows.collect()
    assert sum(len(row.chunk) for row in chunks) < 2 * len(passage)
    assert sum(row.frequency == 20 for row in chunks) > 30


@pytest.mark.parametrize("max_words, min_count", [(2, 2), (3, 4), (4, 3)])
def test_collocations_match_brute_force(spark, max_words, min_count):
    docs_df = spark.createDataFrame(edge_case_corpus(), SCHEMA).coalesce(2)
    result_df = mine_collocations(
        with_colliding_columns(docs_df, "phrase", "chunk"), max_words, min_count
    )
    assert sorted(result_df.collect()) == brute_force_collocations(
        edge_case_corpus(), max_words, min_count
    )


def test_collocations_match_brute_force_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_OUT", 2)
    result_df = mine_collocations(
        spark.createDataFrame(edge_case_corpus(), SCHEMA).coalesce(2), 3, 4
    )
    assert sorted(result_df.collect()) == brute_force_collocations(
        edge_case_corpus(), 3, 4
    )


def test_phrase_tables_are_not_broadcast_even_when_small(spark, monkeypatch):
    plans = []
    original_cut_lineage = frames.cut_lineage

    def capture_plan(df):
        # AQE may switch to a broadcast join at runtime, so read the plan after execution.
        df.collect()
        plans.append(physical_plan(df))
        return original_cut_lineage(df)

    monkeypatch.setattr(frames, "cut_lineage", capture_plan)
    result_df = mine_collocations(
        spark.createDataFrame([("en", "new york city. " * 10)], SCHEMA)
    )
    assert result_df.collect() == [("en", "new york city", 10, 10, 10, 30, 1_000_000)]
    joins = re.findall(r"BroadcastHashJoin .*", "\n".join(plans))
    assert [join for join in joins if "phrase#" in join or "_salt#" in join] == []
    broadcasts = [
        tree for plan in plans for tree in find_plan_subtrees(plan, "BroadcastExchange")
    ]
    assert broadcasts and all("TakeOrderedAndProject" in tree for tree in broadcasts)


def test_counts_overlapping_ngrams_in_long_repeated_word_text(spark):
    docs_df = spark.createDataFrame([("en", "La " * 1_000_000), ("en", "")], SCHEMA)
    assert mine_collocations(docs_df, min_count=300).collect() == [
        ("en", "la la la", 999_998, 1_000_000, 999_999, 1_000_000, 999_997)
    ]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n = 9 * 10**14
    counts = {"": 9 * n, "x": n + 1, "y z": n, "x y": n + 2, "z": n, "x y z": n}
    counts_df = spark.createDataFrame(
        [("en", *entry) for entry in counts.items()], COUNTS_SCHEMA
    )
    scored_df = score_phrases(counts_df.filter("phrase = 'x y z'"), counts_df)
    assert scored_df.collect() == [("en", "x y z", n, n + 1, n, 9 * n, 999_999)]


def test_ranks_phrases_per_language_by_score_count_and_byte_order(spark):
    rows = [("en", phrase, 10, 5) for phrase in ("\uffff a", "😀 a", "z a")]
    rows += [
        ("en", "more often", 11, 5),
        ("en", "the best", 10, 6),
        ("de", "ganz allein", 10, 0),
    ]
    ranked_df = top_phrases_per_language(
        spark.createDataFrame(rows, f"{COUNTS_SCHEMA}, score long"), limit=4
    )
    assert sorted(ranked_df.select("lang", "rank", "phrase").collect()) == [
        ("de", 1, "ganz allein"),
        ("en", 1, "the best"),
        ("en", 2, "more often"),
        ("en", 3, "z a"),
        ("en", 4, "\uffff a"),
    ]


def test_empty_input_returns_no_phrases(spark):
    assert (
        top_phrases_per_language(
            mine_collocations(spark.createDataFrame([], SCHEMA)), 5
        ).count()
        == 0
    )


def test_sample_collocations_match_plain_sql(spark, sample_dir):
    result_df = queries.top_collocations(spark, sample_dir)
    assert sorted(result_df.collect()) == sql_rows(sample_dir, "top_collocations") != []
