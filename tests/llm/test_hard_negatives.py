from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from funnelhouse.llm import hard_negatives
from funnelhouse.llm.hard_negatives import NegativeMiner
from funnelhouse.llm.residues import PRIMES, ResidueMatrix, select_primes
from tests.llm.support import with_colliding_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def residue_inner_products(left: np.ndarray, right: np.ndarray) -> list:
    primes = select_primes(left, right)
    return (
        ResidueMatrix.of(left, primes)
        .inner_products(ResidueMatrix.of(right, primes))
        .tolist()
    )


def brute_force_hard_negatives(rows: list[tuple], every: int) -> list[tuple]:
    quantized = [
        (n, [math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    ]
    triplets = []
    for anchor, anchor_vector, anchor_label in (
        row for row in quantized if row[0] % every == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), n, label)
            for n, vector, label in quantized
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (n, score)
            for score, n, label in scored
            if label == anchor_label and n != anchor
        ]
        for positive, pos_score in positives[:5]:
            negatives = [
                (n, score) for score, n, label in scored if label != anchor_label
            ]
            in_window = [
                (n, pos_score, s)
                for n, s in negatives
                if 50 * pos_score <= 100 * s <= 95 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, *fields)
                for rank, fields in enumerate(in_window[:3], 1)
            ]
    return sorted(triplets)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 25),
    st.sampled_from([0, 1, 7, 64, 1_024, 2_500]),
    st.integers(0, 2**32),
)
def test_residue_inner_products_are_exact(bits, width, seed):
    left, right = np.random.default_rng(seed).integers(
        -(2**bits), 2**bits + 1, (2, 4, width)
    )
    assert (
        residue_inner_products(left, right)
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


@pytest.mark.parametrize(
    "value, width", [(125, 5_000), (3_037_000_000, 1), (11, 1), (12, 1)]
)
def test_inner_products_preserve_sign_at_boundary_values(value, width):
    rows = np.array([[value] * width, [-value] * width])
    max_product = value * value * width
    assert residue_inner_products(rows, rows) == [
        [max_product, -max_product],
        [-max_product, max_product],
    ]


def test_select_primes_returns_three_for_unit_vectors_and_raises_on_overflow():
    assert select_primes(np.array([[256]]), np.array([[256]])) == PRIMES[:3]
    with pytest.raises(OverflowError):
        select_primes(np.array([[2.0**32]]), np.array([[2.0**31]]))


@pytest.mark.parametrize(
    "block_values, size", [(1 << 20, 1 / 200), (64, 1 / 200), (256, 4e4)]
)
def test_triplets_match_brute_force_for_any_block_size(spark, block_values, size):
    rng = random.Random(13)
    labels = [0] * 6 + [1, 2, 3]
    rows = [
        (
            n - 20,
            [rng.uniform(-2, 2) * size for _ in range(rng.choice([3, 4]))],
            rng.choice(labels),
        )
        for n in range(200)
    ]
    rows += [(300, [], 1), (305, [0.0], 2), (310, [size], 9)]
    invalid_rows = [
        (400, None, 0),
        (405, [1.0, None], 0),
        (410, [math.nan], 0),
        (415, [-math.inf], 1),
    ]
    invalid_rows += [(420, [1.0], None), (None, [1.0], 0)]
    df = spark.createDataFrame(rows + rows[:30] + invalid_rows, SCHEMA)
    df = with_colliding_columns(df, "vector", "is_anchor", "rank", "rows")
    triplets = NegativeMiner(block_values=block_values).mine(df, col("vec_id") % 5 == 0)
    assert sorted(triplets.collect()) == brute_force_hard_negatives(rows, every=5)


def test_extra_anchors_add_passes_without_increasing_row_replication(
    spark, monkeypatch
):
    rng = random.Random(14)
    replication_factors = []
    original_in_tiles = hard_negatives._in_tiles

    def spy_in_tiles(anchors, rows, blocks, *args):
        replication_factors.append(blocks.anchors)
        return original_in_tiles(anchors, rows, blocks, *args)

    monkeypatch.setattr(hard_negatives, "_in_tiles", spy_in_tiles)
    rows = [(n, [rng.random(), rng.random()], n % 3) for n in range(40)]
    miner = NegativeMiner(block_values=20, blocks_per_pass=2)
    triplets = miner.mine(spark.createDataFrame(rows, SCHEMA), lit(True))
    assert sorted(triplets.collect()) == brute_force_hard_negatives(rows, every=1)
    # Each of the two passes searches once for positives and once for negatives.
    assert replication_factors == [2, 2, 2, 2]


def test_score_window_is_inclusive_and_ties_break_by_smaller_id(spark):
    scores = {"b": 96, "d": 95, "c": 95, "e": 50, "f": 49}
    rows = [
        ("anchor", [1.0], "cat"),
        ("same", [100.0], "cat"),
        ("opposite", [-100.0], "cat"),
    ]
    rows += [
        (vec_id, [float(score)], "dog")
        for vec_id, score in (scores | {"g": -70}).items()
    ]
    df = spark.createDataFrame(
        rows, "vec_id string, embedding array<float>, label string"
    )
    triplets = NegativeMiner(negatives=9, scale=1).mine(df, col("vec_id") == "anchor")
    assert sorted(triplets.collect()) == [
        ("anchor", "same", rank, vec_id, 100, scores[vec_id])
        for rank, vec_id in enumerate("cde", 1)
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_returns_no_triplets_without_rows_anchors_or_negatives(spark, rows):
    triplets = NegativeMiner().mine(
        spark.createDataFrame(rows, SCHEMA), col("vec_id") == 0
    )
    assert triplets.collect() == []
