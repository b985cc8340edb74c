"""Compute corpus-wide occurrence counts for each document's fingerprints.

Exploding a corpus into one row per fingerprint and joining the counts back would shuffle many times
its size. Instead, documents are hash-partitioned into small shards. Each shard sends its distinct
fingerprints and their counts, packed into arrays, to their range partitions. Each range sums the
counts it receives and responds in the same order. Even a hot fingerprint that occurs in a third of
all documents is therefore sent only once per shard.

There are as many ranges as shards, so one request per pair would grow quadratically with corpus
size. Requests are instead routed through a butterfly network: each hop sets one digit of the range
id and merges partial counts. No node sends or receives more than `FAN_OUT` requests per hop.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from funnelhouse.functions.columns import named
from funnelhouse.llm import arrays, frames
from funnelhouse.session import add_package_to_worker_path

SHARD_BYTES = 2 << 20
# Shards shrink, down to this size, if needed to give every shuffle partition a shard.
MIN_SHARD_BYTES = 128 << 10
SHARDS_PER_TASK = 8
# A shuffle has one block per pair of tasks, so beyond this limit each task gets more shards.
# A task still holds only one shard in memory at a time.
MAX_TASKS = 50_000
# Rows with more copies than this are reduced to two copies before sharding.
MAX_ROW_COPIES = 16
# Keeps each request at several kilobytes. Three hops are then enough for 250 TB of text.
FAN_OUT = 512

_MAX_COUNT = np.iinfo(np.uint32).max
_REQUEST_SCHEMA = "sender int, receiver int, values binary, counts binary"
_RESPONSE_SCHEMA = "sender int, receiver int, counts binary, is_first binary"


@dataclass(frozen=True)
class Shards:
    """`rows` with a `shard` id from 0 to `count - 1`, used to partition them across `tasks`."""

    rows: DataFrame
    count: int
    tasks: int

    @classmethod
    def deal(cls, rows: DataFrame, total_bytes: int, *key_cols: str) -> Shards:
        """Assign rows to shards by a hash of `key_cols`, so a retried task gets the same rows."""
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        min_shards = min(n_partitions, total_bytes // MIN_SHARD_BYTES + 1)
        n_shards = max(math.ceil(total_bytes / SHARD_BYTES), min_shards)
        shard = pmod(xxhash64(*key_cols), lit(n_shards)).cast("int")
        tasks = max(min(n_shards // SHARDS_PER_TASK, MAX_TASKS), min_shards)
        return cls(rows.withColumn("shard", shard), n_shards, tasks)


class WeightedFingerprints(NamedTuple):
    """Fingerprints weighted by the number of occurrences each represents."""

    values: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class FingerprintCounts:
    """The corpus-wide count and first-occurrence flag for each fingerprint in a shard."""

    counts: np.ndarray
    is_first: np.ndarray


@dataclass(frozen=True)
class ShuffleHop:
    """A routing step that sets the node id digit with place value `stride` to the range id's."""

    ranges: int
    base: int
    stride: int
    value_type: type
    count_type: type
    compressed: bool = False

    def parcels(self, node: int, values: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build a node's requests from its distinct `values`, which must be sorted ascending."""
        digits = (
            _range_partition_id(values, self.ranges) // self.stride % self.base
        ).astype(np.int32)
        starts = arrays.find_run_starts(digits)
        offsets = np.append(starts, len(values))
        return pa.table(
            {
                "sender": np.full(len(starts), node, np.int32),
                "receiver": node
                + (digits[starts] - node // self.stride % self.base) * self.stride,
                "values": self._pack(
                    values.astype(self.value_type), offsets, as_gaps=True
                ),
                "counts": self._pack(self.saturated(counts), offsets),
            }
        )

    def opened(self, requests: pa.Table) -> WeightedFingerprints:
        values, _ = self._unpack(requests["values"], self.value_type, as_gaps=True)
        return WeightedFingerprints(
            values, self._unpack(requests["counts"], self.count_type)[0]
        )

    def answers(
        self,
        requests: pa.Table,
        get_counts: Callable[[WeightedFingerprints], FingerprintCounts],
    ) -> pa.Table:
        """Build one response per request. The lowest sender id gets the first occurrence."""
        requests = requests.sort_by("sender")
        totals = get_counts(self.opened(requests))
        _, offsets = self._unpack(requests["counts"], self.count_type)
        return pa.table(
            {
                "sender": requests["sender"],
                "receiver": requests["receiver"],
                "counts": self._pack(totals.counts, offsets),
                "is_first": self._pack(totals.is_first, offsets),
            }
        )

    def tally(self, values: np.ndarray, answers: pa.Table) -> FingerprintCounts:
        """Map the responses to a node's requests back onto its original `values`."""
        sorted_responses = answers.sort_by("receiver")
        group_ids, is_first_local = _groups(values)
        counts, _ = self._unpack(sorted_responses["counts"], self.count_type)
        is_first_node, _ = self._unpack(sorted_responses["is_first"], np.bool_)
        return FingerprintCounts(
            counts[group_ids], is_first_node[group_ids] & is_first_local
        )

    def saturated(self, counts: np.ndarray) -> np.ndarray:
        return counts.clip(max=np.iinfo(self.count_type).max).astype(self.count_type)

    def _pack(
        self, values: np.ndarray, offsets: np.ndarray, as_gaps: bool = False
    ) -> pa.Array:
        if self.compressed:
            return arrays.compress(values, offsets, as_gaps)
        return arrays.pack_ragged(values, offsets)

    def _unpack(
        self, blobs: pa.ChunkedArray, dtype: type, as_gaps: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.compressed:
            return arrays.decompress(blobs, dtype, as_gaps)
        return arrays.unpack_ragged(blobs, dtype)


def plan_shuffle_hops(
    n_shards: int,
    wire_type: type = np.uint64,
    count_type: type = np.uint32,
    compressed: bool = False,
) -> list[ShuffleHop]:
    """Plan the fewest hops that route from every shard to at least `n_shards` ranges."""
    n_hops = next(count for count in itertools.count(1) if FAN_OUT**count >= n_shards)
    base = next(base for base in itertools.count(1) if base**n_hops >= n_shards)
    # Values stay 64-bit until the last hop because their high bits identify the range.
    return [
        ShuffleHop(
            base**n_hops,
            base,
            base**digit,
            np.uint64 if digit else wire_type,
            count_type,
            compressed,
        )
        for digit in reversed(range(n_hops))
    ]


def build_keyed_texts(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """Return the `key`, `id` and `text` of the documents, and their size in bytes.

    Rows with the same id and text hash to the same shard, causing skew. Two copies are enough to
    detect repeats, so heavily duplicated rows are reduced to two.
    """
    texts = docs.select(
        frames.row_key(doc_id, text).alias("key"),
        col(doc_id).alias("id"),
        frames.text_or_empty(text).alias("text"),
    )
    aggregates = named(copies=F.count("*"), size=F.max(octet_length("text")))
    key_stats = frames.materialize(texts.groupBy("key").agg(*aggregates))
    # Materializing gives Spark the table's size, so it can broadcast it if it is small.
    hot_keys = frames.materialize(
        key_stats.filter(col("copies") > MAX_ROW_COPIES).select("key")
    )
    capped = (
        texts.join(hot_keys, "key", "semi")
        .distinct()
        .selectExpr("*", "explode(array(1, 2))")
    )
    reduced = texts.join(hot_keys, "key", "anti").union(capped.select(texts.columns))
    return reduced, key_stats.agg(F.sum("size")).first()[0] or 0


def with_corpus_counts(
    shards: Shards,
    get_fingerprints: Callable[[pa.Table], np.ndarray | WeightedFingerprints],
    process_shard: Callable[
        [pa.Table, Callable[[np.ndarray], FingerprintCounts]], pa.Table
    ],
    schema: StructType | str,
    wire_type: type,
    max_count: int = _MAX_COUNT,
    compressed: bool = False,
) -> DataFrame:
    """Count 64-bit fingerprints across all shards, then apply `process_shard` to each shard.

    `process_shard` receives the shard's rows and a function that maps the same fingerprints, in any
    order, to their counts. With `wire_type=np.uint32`, only the range and low 32 bits of each
    fingerprint are sent, so collisions may inflate counts. Counts are never underestimated, but may
    saturate at `max_count`. Setting `compressed` gives the same counts with less disk and more CPU.
    """
    hops = plan_shuffle_hops(
        shards.count, wire_type, np.min_scalar_type(max_count).type, compressed
    )
    first_hop = hops[0]

    def build_requests(rows: pa.Table) -> pa.Table:
        fingerprints = get_fingerprints(rows)
        if isinstance(fingerprints, WeightedFingerprints):
            distinct = _sum_weights_by_value(
                _truncate_fingerprints(
                    fingerprints.values, first_hop.ranges, wire_type
                ),
                fingerprints.weights,
            )
        else:
            distinct = np.unique(
                _truncate_fingerprints(fingerprints, first_hop.ranges, wire_type),
                return_counts=True,
            )
        return first_hop.parcels(rows["shard"][0].as_py(), *distinct)

    def apply_responses(rows: pa.Table, answers: pa.Table) -> pa.Table:
        def get_counts(fingerprints: np.ndarray) -> FingerprintCounts:
            return first_hop.tally(
                _truncate_fingerprints(fingerprints, first_hop.ranges, wire_type),
                answers,
            )

        return process_shard(rows, get_counts)

    add_package_to_worker_path(shards.rows.sparkSession)
    # Both passes reuse this shuffle.
    by_shard = _repartition_and_group(shards.rows, "shard", shards.tasks)
    responses = _exchange_counts(
        by_shard.applyInArrow(build_requests, _REQUEST_SCHEMA), hops, shards.tasks
    )
    return by_shard.cogroup(responses).applyInArrow(apply_responses, schema)


def _exchange_counts(
    requests: DataFrame, hops: Sequence[ShuffleHop], tasks: int
) -> GroupedData:
    """Route first-hop requests through the remaining hops and group the responses by sender."""
    hop, *next_hops = hops

    def aggregate_requests(received: pa.Table) -> pa.Table:
        def sum_counts(fingerprints: WeightedFingerprints) -> FingerprintCounts:
            group_ids, is_first = _groups(fingerprints.values)
            return FingerprintCounts(
                hop.saturated(np.bincount(group_ids, fingerprints.weights))[group_ids],
                is_first,
            )

        return hop.answers(received, sum_counts)

    def forward_requests(received: pa.Table) -> pa.Table:
        return next_hops[0].parcels(
            received["receiver"][0].as_py(),
            *_sum_weights_by_value(*hop.opened(received)),
        )

    def relay_responses(received: pa.Table, answers: pa.Table) -> pa.Table:
        return hop.answers(
            received,
            lambda fingerprints: next_hops[0].tally(fingerprints.values, answers),
        )

    by_receiver = _repartition_and_group(requests, "receiver", tasks)
    if not next_hops:
        return _repartition_and_group(
            by_receiver.applyInArrow(aggregate_requests, _RESPONSE_SCHEMA),
            "sender",
            tasks,
        )
    responses = _exchange_counts(
        by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_hops, tasks
    )
    return _repartition_and_group(
        by_receiver.cogroup(responses).applyInArrow(relay_responses, _RESPONSE_SCHEMA),
        "sender",
        tasks,
    )


def _repartition_and_group(rows: DataFrame, node: str, tasks: int) -> GroupedData:
    return rows.repartition(tasks, node).groupBy(node)


def _range_partition_id(values: np.ndarray, n_ranges: int) -> np.ndarray:
    return (values >> 32) * np.uint64(n_ranges) >> 32


def _truncate_fingerprints(
    values: np.ndarray, n_ranges: int, wire_type: type
) -> np.ndarray:
    """Map fingerprints to the same value if they collide within a range as `wire_type`."""
    if wire_type is np.uint64:
        return values
    range_start = (
        (_range_partition_id(values, n_ranges) << 32) + (n_ranges - 1)
    ) // n_ranges
    return range_start << 32 | values.astype(wire_type)


def _sum_weights_by_value(
    values: np.ndarray, weights: np.ndarray
) -> WeightedFingerprints:
    distinct, group_ids = np.unique(values, return_inverse=True)
    return WeightedFingerprints(distinct, np.bincount(group_ids, weights))


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's zero-based dense rank and whether it is the first occurrence."""
    distinct, group_ids = np.unique(values, return_inverse=True)
    indices = np.arange(len(values))
    first_indices = np.full(len(distinct), len(values))
    np.minimum.at(first_indices, group_ids, indices)
    return group_ids, first_indices[group_ids] == indices
