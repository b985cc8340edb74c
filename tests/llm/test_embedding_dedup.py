from __future__ import annotations

import math

import numpy as np
import pytest

from funnelhouse.llm import embedding_dedup
from funnelhouse.llm.embedding_dedup import cluster_near_duplicate_vectors
from tests.llm.support import (
    colliding_columns_preserved,
    min_component_ids,
    with_colliding_columns,
)


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def near_duplicate_mask(matrix: np.ndarray) -> np.ndarray:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


@pytest.mark.parametrize("block_rows", [1_024, 25])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(4)
    cluster = rng.normal(size=16) + rng.normal(size=(80, 16)) * 0.3
    angles = np.arange(12) * 0.4
    chain = np.pad(np.c_[np.cos(angles), np.sin(angles)], ((0, 0), (0, 14)))
    matrix = rng.permutation(
        np.r_[cluster, cluster[:9], 3 * cluster[:4], chain, rng.normal(size=(60, 16))]
    )

    vectors_df = table(spark, enumerate(matrix.tolist()))
    rows = sorted(
        cluster_near_duplicate_vectors(
            vectors_df, recall=1 - 1e-7, block_rows=block_rows
        ).collect()
    )
    is_near_duplicate = near_duplicate_mask(matrix)
    assert [row.n_links for row in rows] == is_near_duplicate.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == min_component_ids(
        range(len(rows)), np.argwhere(is_near_duplicate)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_meets_recall_at_threshold_with_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 40)
    bases = np.linalg.qr(np.random.default_rng(5).normal(size=(600, 64, 2)))[0]
    cosines = np.where(np.arange(600) < 400, 0.9001, 0.8999)[:, None]
    neighbors = cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1]
    vectors_df = table(spark, enumerate(np.r_[bases[:, :, 0], neighbors].tolist()))
    link_counts = [
        row.n_links
        for row in sorted(cluster_near_duplicate_vectors(vectors_df).collect())
    ]
    assert sum(link_counts[:400]) >= 0.97 * 400
    assert sum(link_counts[400:600]) == 0


def test_unrelated_vectors_do_not_affect_links_with_fixed_hash_bits(spark):
    rng = np.random.default_rng(6)
    originals = rng.normal(size=(60, 64))
    matrix = np.r_[
        originals,
        originals + rng.normal(size=(60, 64)) * 0.3,
        rng.normal(size=(2_000, 64)),
    ]

    def count_links(num_rows: int) -> list[int]:
        vectors_df = table(spark, enumerate(matrix[:num_rows].tolist()))
        clustered_df = cluster_near_duplicate_vectors(
            vectors_df, bits=10, tables=2
        ).filter("vec_id < 120")
        return [row.n_links for row in sorted(clustered_df.collect())]

    baseline = count_links(120)
    assert baseline == count_links(len(matrix)) and 0 < sum(baseline) < 120


def test_handles_edge_case_rows_and_colliding_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (20, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (21, [1.0] * 3),
    ]
    vectors_df = with_colliding_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_rows]), "kept", "n_links"
    )
    result = cluster_near_duplicate_vectors(vectors_df).collect()
    actual = sorted(
        ((r.vec_id, r.n_links, r.component_id, r.kept) for r in result), key=str
    )
    expected = [(n, 0, n, True) for n in [*range(12), 21]] + [(20, 2, 20, True)] * 2
    assert actual == sorted([*expected, (None, 2, 20, False)], key=str)
    assert colliding_columns_preserved(result)
    assert cluster_near_duplicate_vectors(vectors_df.limit(0)).collect() == []
