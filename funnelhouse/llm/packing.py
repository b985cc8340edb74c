"""Pack tokenized documents into training sequences by minimum bin slack.

Follows Gupta and Ho (1999), as modified by Fleszar and Hindi (2002): each sequence starts with the
longest remaining piece, and a subset-sum search finds the lengths that leave the least slack.

Pieces of equal length are interchangeable, so the search needs only the length histogram, which
has at most `capacity` entries regardless of corpus size. Spark then numbers the pieces of each
length and joins them to a placement table, so packing is global rather than per partition.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from funnelhouse.llm import arrays, frames
from funnelhouse.llm.tokenizer import BATCH_BYTES, Tokenizer
from funnelhouse.session import add_package_to_worker_path

# Pieces of each length are assigned round-robin to this many buckets, which are consumed in order.
NUM_BUCKETS = 16


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text yields only the end id. Each row is a
    separate document, even if it is a duplicate or has a null id. Other columns are ignored.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_chunk_slices(batch["text"], BATCH_BYTES):
                ids, offsets = tokenizer.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    add_package_to_worker_path(docs.sparkSession)
    texts = docs.select(
        col(doc_id).alias("doc_id"), frames.text_or_empty(text).alias("text")
    )
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenize_partition, StructType([texts.schema["doc_id"], *piece_schema])
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = arrays.expand_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids": arrays.pack_ragged(ids, arrays.lengths_to_offsets(piece_lengths)),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, without gaps.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    `ValueError`. Other columns are preserved. Pieces of equal length are assigned in hash order, so
    the result is deterministic. Duplicates of a document are placed one bucket apart, so they do
    not share a sequence once a bucket holds more pieces than a sequence uses. Empty input gives
    empty output.
    """
    input_df = pieces.drop("sequence_id", "offset")
    sort_key = xxhash64("doc_id", "piece").alias("draw")
    materialized = frames.materialize(
        input_df.select("length", sort_key, struct("*").alias("piece"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens")

    # The square root keeps both the pieces per band and the bands per length small.
    num_bands = math.isqrt(max(histogram.values(), default=1))
    band = pmod("draw", lit(num_bands))
    numbered = frames.with_exclusive_prefix_sum(
        materialized, "length", band, ["draw"], lit(1), "number"
    )

    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(histogram, capacity)
    )
    bucket = col("number") % NUM_BUCKETS
    bucket_start = bucket * expr(f"stock DIV {NUM_BUCKETS}") + least(
        bucket, col("stock") % NUM_BUCKETS
    )
    relative_idx = (
        bucket_start + expr(f"number DIV {NUM_BUCKETS}") - col("first_number")
    )
    packed = numbered.join(broadcast(placements), "length").filter(
        (relative_idx >= 0) & (relative_idx < col("pieces"))
    )
    return packed.withColumn("nth", relative_idx).selectExpr(
        "piece.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def with_training_order(packed: DataFrame) -> DataFrame:
    """Add `training_order`, the zero-based step at which each piece's sequence is read.

    Sequence ids are ordered by piece length. Each step advances by a golden-ratio stride through
    the ids, so any range of steps samples them evenly and preserves the overall source proportions.
    """
    num_sequences = (packed.agg(F.max("sequence_id")).first()[0] or 0) + 1
    candidate_strides = itertools.count(round(num_sequences * (math.sqrt(5) - 1) / 2))
    stride = next(
        stride for stride in candidate_strides if math.gcd(stride, num_sequences) == 1
    )
    step = (
        col("sequence_id").cast("decimal(18,0)")
        * pow(stride, -1, num_sequences)
        % num_sequences
    )
    return packed.withColumn("training_order", step.cast("long"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `length` and the `offsets` of its pieces."""
    group_keys = [
        name for name in ("sequence_id", "training_order") if name in packed.columns
    ]
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy(group_keys).agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select(*group_keys, ids.alias("ids"), "length", offsets)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of piece lengths, each with the number of sequences that use it.

    A combination remains the best fit until too few pieces of one of its lengths are left, so all
    its repetitions are emitted at once. This at least halves the remaining count of that length and
    leaves it below `capacity / length`, bounding the number of combinations by about `4 * capacity`.
    """
    available = Counter(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        combination = find_best_fit_combination(available, lengths, capacity - longest)
        available[longest] += 1
        combination[longest] += 1
        num_sequences = min(
            available[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            available[length] -= copies * num_sequences
            if not available[length]:
                lengths.remove(length)
        yield combination, num_sequences


def find_best_fit_combination(
    available: Mapping[int, int], lengths: list[int], max_sum: int
) -> Counter:
    """Return the combination of available piece lengths with the largest sum up to `max_sum`.

    `available` maps each length to its piece count, and `lengths` holds its keys in ascending order.
    Bit `s` of `reachable` is set if some subset sums to `s`. Long pieces are tried first and the
    search stops at an exact fit, which saves short pieces for the sequences that need them.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        for _ in range(min(available[length], max_sum // length)):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> max_sum:
            break

    combination = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining_sum & 1:
            combination[length] += 1
            remaining_sum -= length
    return combination


def _build_placement_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map ranges of pieces to sequences and offsets, with one row per length per combination."""
    column_names = "length stock first_number pieces per_sequence first_sequence first_offset".split()
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for combination, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            total_pieces = histogram[length]
            num_pieces = copies * num_sequences
            rows.append(
                (
                    length,
                    total_pieces,
                    assigned_counts[length],
                    num_pieces,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += num_pieces
            offset += copies * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
