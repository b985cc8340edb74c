from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from funnelhouse.llm import mixing, queries
from funnelhouse.llm.mixing import mix_sources, weights_by_name
from tests.llm.support import (
    colliding_columns_preserved,
    random_text,
    with_colliding_columns,
    split_words,
)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def skewed_corpus() -> list[tuple]:
    rng = random.Random(14)
    sources = rng.choices(
        ["B", "a", "b", "é", "", None], weights=[1, 9, 3, 20, 2, 4], k=400
    )
    rows = [
        (n, source, random_text(rng, rng.randrange(60)))
        for n, source in enumerate(sources)
    ]
    return (
        rows
        + [(None, "a", "same row")] * 20
        + [(1, "silent", None), (2, "b", random_text(rng, 5_000))]
    )


def redistribute_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped: dict = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if words_per_weight * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: words_per_weight * weight for name, weight in uncapped.items()
            }
        capped |= newly_capped


def test_mix_meets_source_targets_and_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BAND_ROWS", 25)
    rows = skewed_corpus()
    sizes = Counter()
    sampled_words = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_targets(sizes)

    result = queries.plan_source_mix(table(spark, rows)).taken().collect()
    assert Counter(row[:3] for row in result) == Counter(
        (*row[:2], len(split_words(row[2]))) for row in rows
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 8 for source, target in targets.items()
    )
    rerun_result = (
        queries.plan_source_mix(table(spark, rows[::-1]).repartition(5))
        .taken()
        .collect()
    )
    assert Counter(rerun_result) == Counter(result)


def test_sources_smaller_than_one_block_meet_targets_in_large_mix(spark):
    rng = random.Random(15)
    rare_sources = [None, *(f"rare{n}" for n in range(39))]
    rows = [(n, source, random_text(rng, 400)) for n, source in enumerate(rare_sources)]
    docs = table(spark, [*rows, (40, "large", random_text(rng, 100_000))])
    # Upsampling over many epochs yields 139,200,000 words, with a target of 695.9 per rare source.
    weight = weights_by_name({"large": 200_000}, default=1)
    mix = mix_sources(docs, weight, 1_200, max_epochs=1_500, block_size=2_048)
    sampled_words = {row.source: row.taken for row in mix.taken().collect()}
    assert sampled_words == dict.fromkeys(rare_sources, 696) | {"large": 139_172_166}
    texts = mix.texts().filter("doc_id < 40").collect()
    assert Counter(
        (row.source, len(split_words(row.text))) for row in texts
    ) == Counter((source, n_words) for source in rare_sources for n_words in (400, 296))


@pytest.mark.parametrize("block_size", [7, 2_048])
def test_source_is_split_into_full_blocks_and_remainder(spark, monkeypatch, block_size):
    monkeypatch.setattr(mixing, "BAND_ROWS", 25)
    sizes = {"a": 1, "b": 2_047, "c": 2_048, "d": 2_049, None: 7_000}
    docs = table(spark, [(size, source, "w " * size) for source, size in sizes.items()])
    mix = mix_sources(docs, weights_by_name({}, default=1), block_size=block_size)
    pieces = mix.schedule.sort("slot").collect()
    assert [piece.slot for piece in pieces] == list(range(len(pieces)))
    for source, size in sizes.items():
        assert [(p.first_word, p.words) for p in pieces if p.source == source] == [
            (start, min(block_size, size - start))
            for start in range(0, size, block_size)
        ]


def test_every_schedule_window_matches_source_weights(spark):
    weight = weights_by_name({"é": 3, None: 1})
    mix = mix_sources(
        table(spark, skewed_corpus()), weight, 0.25, max_epochs=2, block_size=10
    )
    words_by_slot, source_by_slot = Counter(), {}
    for piece in mix.schedule.sort("slot", "offset").collect():
        assert (piece.offset, piece.source) == (
            words_by_slot[piece.slot],
            source_by_slot.setdefault(piece.slot, piece.source),
        )
        words_by_slot[piece.slot] += piece.words
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    for source, target in mix.documents.select("source", "target").distinct().collect():
        assert [
            n_words
            for slot, n_words in words_by_slot.items()
            if source_by_slot[slot] == source
        ] == [min(10, remaining) for remaining in range(math.ceil(target), 0, -10)]
    source_order = list(source_by_slot.values())
    assert set(source_order) == {"é", None}
    assert all(
        abs(source_order[i : i + 40].count(None) - 10) <= 2
        for i in range(len(source_order) - 40)
    )


def test_mixed_texts_match_sampled_word_counts(spark):
    rows = skewed_corpus()
    docs = with_colliding_columns(table(spark, rows), "size", "target")
    mix = queries.plan_source_mix(docs)
    texts = mix.texts().collect()
    output_words = Counter()
    sampled_words = Counter()
    originals = {row[:2]: row[2] for row in rows}
    for row in texts:
        assert originals[row[:2]].startswith(row.text)
        output_words[row[:2]] += len(split_words(row.text))
    for row in mix.taken().collect():
        sampled_words[row[:2]] += row.taken
    assert output_words == sampled_words
    assert mix.texts().columns == docs.columns and colliding_columns_preserved(texts)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = queries.plan_source_mix(table(spark, rows))
    assert [(row.size, row.target, row.taken) for row in mix.taken().collect()] == [
        (0, 0, 0)
    ] * len(rows)
    assert mix.texts().collect() == []


def test_slots_match_reference_golden_ratio_schedule(spark):
    block_counts = {"a": 7, "b": 30, "c": 13}
    rows = [
        (None, source, "one two")
        for source in block_counts
        for _ in range(block_counts[source])
    ]
    mix = mix_sources(table(spark, rows), weights_by_name(block_counts), block_size=2)
    slot_order = sorted(range(50), key=lambda slot: slot * (math.sqrt(5) - 1) / 2 % 1)
    expected = sorted(zip(slot_order, (source for _, source, _ in rows)))
    assert sorted(mix.schedule.select("slot", "source").collect()) == expected
