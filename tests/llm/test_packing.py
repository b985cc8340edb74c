from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm import packing, queries
from funnelhouse.llm.tokenizer import Tokenizer
from tests.llm.support import (
    documents,
    reference_token_ids,
    random_text,
    with_colliding_columns,
)


def validate_and_count_sequences(rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=12), st.integers(0, 60))
def test_best_fit_combination_matches_brute_force(lengths, capacity):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {total + length for total in subset_sums}
    histogram = Counter(lengths)
    combination = packing.find_best_fit_combination(
        histogram, sorted(histogram), capacity
    )
    assert combination <= histogram
    assert sum(combination.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_minimum_slack_beats_first_fit_decreasing():
    # First-fit decreasing would pack 5 with 4 and need three sequences.
    plan = list(packing.plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10))
    assert plan == [({5: 1, 3: 1, 2: 1}, 1), ({4: 1, 3: 2}, 1)]


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(12)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 513)}
    plan = list(packing.plan_sequences(histogram, 512))
    packed_counts = Counter()
    for combination, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in combination.items()}
        )
    assert packed_counts == histogram
    assert len(plan) <= 4 * 512


def test_packed_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(13)
    tokenizer = Tokenizer.named(queries.PACKING_VOCABULARY, word_local=True)
    rows = [(n, random_text(rng, rng.randrange(20))) for n in range(100)] + [
        (None, "twice over")
    ] * 30
    rows += [
        (100, None),
        (101, "a " * 63),
        (102, "a " * 64),
        (103, random_text(rng, 2_000)),
    ]
    docs = with_colliding_columns(documents(spark, rows), "length", "ids")
    pieces = packing.tokenize_and_split(docs, tokenizer, capacity=64, end_id=1)
    packed = packing.pack_pieces(
        with_colliding_columns(pieces.drop("start"), "offset"), 64
    )

    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed.collect()
    )
    expected = Counter(
        (doc_id, start // 64, np.array([*ids, 1], "<u4")[start : start + 64].tobytes())
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(tokenizer, [text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, 64)
    )
    assert actual == expected
    assert validate_and_count_sequences(packed.collect(), 64) == len(sequences)


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    encoded = reference_token_ids(
        Tokenizer.named(queries.PACKING_VOCABULARY), [doc.text for doc in docs]
    )
    ids_by_doc = {
        doc.doc_id: np.array([*ids, 1], "<u4") for doc, ids in zip(docs, encoded)
    }
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids_by_doc[row.doc_id][row.start :][:4096])
        for row in rows
    )
    assert sum(row.length for row in rows) == sum(map(len, ids_by_doc.values()))
    assert (
        validate_and_count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_duplicate_documents_are_packed_into_distant_sequences(spark):
    rows = [(doc_id, 0, 5) for doc_id in range(205)] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = packing.pack_pieces(pieces, 10).sort("doc_id", "sequence_id").collect()
    assert validate_and_count_sequences(packed, 10) == 205
    assert (
        min(b.sequence_id - a.sequence_id for a, b in zip(packed[::2], packed[1::2]))
        > 10
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces = spark.createDataFrame([(1, 0, 11)], "doc_id long, piece int, length long")
    assert packing.pack_pieces(pieces.limit(0), 10).collect() == []
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(pieces, 10)


@pytest.mark.parametrize("count", [1, 1_000])
def test_every_training_order_window_samples_sequences_evenly(spark, count):
    ordered = packing.with_training_order(
        spark.range(count).toDF("sequence_id")
    ).collect()
    assert sorted(row.training_order for row in ordered) == list(range(count))
    bucket_counts = Counter(
        (row.training_order // 100, row.sequence_id // 100) for row in ordered
    )
    assert max(bucket_counts.values()) - min(bucket_counts.values()) <= 4
