from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from funnelhouse.llm import arrays
from funnelhouse.llm import shards as shards_module
from funnelhouse.llm.shards import (
    FAN_OUT,
    MAX_TASKS,
    SHARD_BYTES,
    Shards,
    WeightedFingerprints,
    build_keyed_texts,
    plan_shuffle_hops,
    with_corpus_counts,
)
from tests.llm.support import documents


@pytest.mark.parametrize(
    "total_bytes, partitions, tasks",
    [
        (0, 8, 1),
        (1 << 30, 8, 64),
        (100 << 40, 8, MAX_TASKS),
        (100 << 40, 200_000, 200_000),
    ],
)
def test_shard_size_and_task_count_are_bounded(
    spark, configure, total_bytes, partitions, tasks
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    shards = Shards.deal(spark.range(1), total_bytes, "id")
    assert shards.count * SHARD_BYTES >= total_bytes
    assert shards.tasks == tasks


@pytest.mark.parametrize("shards", [1, 408, 513, 4_080, 40_800, 408_000, 50_000_000])
def test_shuffle_fan_out_per_shard_is_bounded(shards):
    hops = plan_shuffle_hops(shards)
    assert shards <= hops[0].ranges <= 1.1 * shards
    assert len(hops) <= 3 and all(hop.base <= FAN_OUT for hop in hops)


@pytest.mark.parametrize(
    "fan_out, sent_as", [(11, np.uint32), (4, np.uint64), (3, np.uint32)]
)
def test_corpus_counts_are_independent_of_hop_count(
    spark, monkeypatch, fan_out, sent_as
):
    monkeypatch.setattr(shards_module, "FAN_OUT", fan_out)
    rng = random.Random(3)
    rows = [
        (rng.randrange(11), int(rng.paretovariate(0.3)) % 999, n % 3 + 1)
        for n in range(900)
    ]
    totals = Counter(value for _, value, weight in rows for _ in range(weight))

    def compute_fingerprints(table):
        values = arrays.splitmix64(table["value"].to_numpy().astype(np.uint64))
        return WeightedFingerprints(values, table["weight"].to_numpy())

    def append_counts(table, lookup_counts):
        matches = lookup_counts(compute_fingerprints(table).values)
        table = table.select(["value"]).append_column(
            "total", [matches.counts.astype(np.int64)]
        )
        return table.append_column("is_first", [matches.is_first])

    shards = Shards(
        spark.createDataFrame(rows, "shard int, value long, weight long"), 11, 2
    )
    schema = "value long, total long, is_first boolean"
    result = with_corpus_counts(
        shards, compute_fingerprints, append_counts, schema, sent_as
    ).collect()
    assert len(result) == len(rows) and all(
        row.total == totals[row.value] for row in result
    )
    assert sorted(row.value for row in result if row.is_first) == sorted(totals)


@pytest.mark.parametrize(
    "dtype, as_gaps", [(np.uint64, True), (np.uint32, True), (bool, False)]
)
@pytest.mark.parametrize("lengths", [[], [0], [1, 0, 5, 2]])
def test_compression_round_trip_is_lossless(dtype, as_gaps, lengths):
    extremes = np.array([2**64 - 1, 0, 2**64 - 1, 7, 7, 1, 2**63, 0], np.uint64)
    values = extremes[: sum(lengths)].astype(dtype)
    offsets = arrays.lengths_to_offsets(lengths)
    decompressed = arrays.decompress(
        arrays.compress(values, offsets, as_gaps), dtype, as_gaps
    )
    assert [array.tolist() for array in decompressed] == [
        values.tolist(),
        offsets.tolist(),
    ]


def test_compression_more_than_halves_first_hop_payload_size():
    raw_hop, compressed_hop = (
        plan_shuffle_hops(513, np.uint32, np.uint8, compressed)[0]
        for compressed in (False, True)
    )
    hashes = arrays.splitmix64(np.arange(300_000, dtype=np.uint64))
    values = np.unique(
        shards_module._truncate_fingerprints(hashes, raw_hop.ranges, np.uint32)
    )
    payloads = compressed_hop.parcels(5, values, np.ones(len(values)))
    assert np.array_equal(compressed_hop.opened(payloads).values, values)
    assert 2 * payloads.nbytes < raw_hop.parcels(5, values, np.ones(len(values))).nbytes


def test_only_heavily_duplicated_rows_are_collapsed(spark):
    docs = documents(spark, [(1, "often")] * 17 + [(2, "rarely")] * 16 + [(3, None)])
    texts, total_bytes = build_keyed_texts(docs, "doc_id", "text")
    assert Counter(row.id for row in texts.collect()) == {1: 2, 2: 16, 3: 1}
    assert total_bytes == len("often") + len("rarely")
