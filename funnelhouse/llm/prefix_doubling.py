"""Distributed prefix doubling (Manber and Myers, 1993), with discarding (Dementiev et al., 2008).

A position's rank identifies the first `h` bytes of its suffix. Spark sorts the pairs (rank at `p`,
rank at `p + h`), and each run of equal pairs gets one new rank, which identifies `2h` bytes. A
position with a unique pair cannot start a repeat and is discarded. Iteration stops when no
positions remain or the prefix length reaches the threshold.

The suffix array is sparse: it ranks only the given suffixes and the later positions they depend on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, shiftright, when

from funnelhouse.functions.columns import named
from funnelhouse.llm import arrays, frames
from funnelhouse.session import add_package_to_worker_path


@dataclass(frozen=True)
class PrefixLengthSchedule:
    """The prefix length ranked in each doubling round, such as 25, 50, 100 and 200."""

    lengths: tuple[int, ...]

    @classmethod
    def up_to(cls, threshold: int, longest_seed: int) -> PrefixLengthSchedule:
        """Halve `threshold`, rounding up, until the initial length is at most `longest_seed`."""
        lengths = [(threshold + 1) // 2, threshold]
        while lengths[0] > longest_seed:
            lengths.insert(0, (lengths[0] + 1) // 2)
        return cls(tuple(lengths))

    def seed_offsets(self) -> list[int]:
        """Return the offsets of a suffix's initial ranks. Adjacent entries are paired first."""
        offsets = [0]
        for shorter, longer in zip(self.lengths, self.lengths[1:]):
            offsets += [offset + longer - shorter for offset in offsets]
        return offsets


def find_repeated_suffixes(
    suffixes: DataFrame, schedule: PrefixLengthSchedule, tasks: int
) -> DataFrame:
    """Return the `position` of each suffix that shares its threshold-length prefix with another.

    `suffixes` must have a unique, non-negative `position` and `seeds`, an array with one initial
    rank per seed offset in `schedule`.
    """
    pairs = suffixes.withColumn(
        "part", explode(sequence(lit(0), lit(len(schedule.seed_offsets()) // 2 - 1)))
    ).selectExpr(
        "seeds[2 * part] AS rank", "seeds[2 * part + 1] AS next", "position", "part"
    )
    for _ in schedule.lengths[2:]:
        pairs = frames.materialize(_build_rank_pairs(_rerank(pairs, tasks), tasks))
        if pairs.isEmpty():
            return pairs.select("position")

    ranks = frames.materialize(_rerank(pairs, tasks).drop("part"))
    # Runs at batch boundaries were kept in case they spanned batches. Drop the singletons now.
    boundary_runs = ranks.filter("rank < 0").groupBy("rank")
    singletons = boundary_runs.agg(
        *named(position=F.min("position"), size=count("*"))
    ).filter("size = 1")
    return ranks.select("position").join(
        frames.materialize(singletons), "position", "anti"
    )


def _build_rank_pairs(ranks: DataFrame, tasks: int) -> DataFrame:
    """Pair each rank with the rank at the next offset. Incomplete pairs are unique, so drop them."""
    parity = col("part") % 2
    return (
        ranks.repartition(tasks, "position")
        .groupBy("position", shiftright("part", 1).alias("part"))
        .agg(
            F.max(when(parity == 0, col("rank"))).alias("rank"),
            F.max(when(parity == 1, col("rank"))).alias("next"),
        )
        .dropna()
    )


def _rerank(pairs: DataFrame, tasks: int) -> DataFrame:
    """Sort the pairs, assign equal pairs the same new `rank`, and discard unique pairs.

    The range partition key includes position to avoid skew: a pair shared by, say, a third of all
    suffixes is spread across many tasks.
    """
    partition_cols = ["rank", "next", "position", "part"]
    sorted_pairs = pairs.repartitionByRange(
        tasks, *partition_cols
    ).sortWithinPartitions("rank", "next")
    add_package_to_worker_path(pairs.sparkSession)
    return sorted_pairs.mapInArrow(
        _assign_run_ranks, "position long, part int, rank long"
    )


def _assign_run_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank the runs of equal pairs in a sorted partition, one batch at a time.

    A run's rank is its position in the sort order. The first and last runs of a batch may cross the
    batch boundary, so they are always kept, with a negative rank derived only from the pair.
    """
    row_offset = TaskContext.get().partitionId() << 36
    for batch in batches:
        rank, next_rank = (
            batch[name].to_numpy().view(np.uint64) for name in ("rank", "next")
        )
        run_starts = arrays.find_run_starts(rank, next_rank)
        run_lengths = np.diff(run_starts, append=len(batch))
        run_ranks = row_offset + run_starts
        boundary_starts = run_starts[[0, -1]]
        pair_hashes = arrays.splitmix64(
            arrays.splitmix64(rank[boundary_starts]) + next_rank[boundary_starts]
        )
        run_ranks[[0, -1]] = (pair_hashes | np.uint64(1 << 63)).view(np.int64)
        new_ranks = pa.array(run_ranks.repeat(run_lengths))
        ranked = batch.select(["position", "part"]).append_column("rank", new_ranks)
        yield ranked.filter(((run_lengths > 1) | (run_ranks < 0)).repeat(run_lengths))
        row_offset += len(batch)
