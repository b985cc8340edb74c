"""Select the suffixes that must be ranked to find every repeated window, with no false negatives.

A *window* is a substring of the threshold length. Its *core* is a slightly shorter substring,
selected from its content alone by mod-minimizers (Groot Koerkamp and Pibiri, 2024). Consecutive
windows with the same core form a *segment*. Equal windows have equal cores, which gives two exact
pruning rules:

1. A segment whose core occurs once contains no repeated window. With coarse segments, this reduces
   the corpus to the candidate *regions* that may contain repeats.
2. A segment that recurs with the same preceding and following byte lies inside a repeat, where
   overlapping windows are redundant. Ranking about one window in a hundred is enough, sampled by
   content so that all occurrences select the same windows. All other segments of the regions,
   where repeats may begin or end, are ranked at every byte, along with one occurrence of each
   segment that they might match.

Fingerprints are only used to select candidates; a window's rank determines whether it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelhouse.llm import arrays, frames
from funnelhouse.llm.prefix_doubling import PrefixLengthSchedule
from funnelhouse.llm.shards import Shards, FingerprintCounts, with_corpus_counts

# Maximum number of windows per segment for rules 1 and 2, respectively.
COARSE_STEP = 32
FINE_STEP = 6

NGRAM_BYTES = 8
# A position is the shard id shifted left by this many bits, plus the offset in the shard's regions.
SHARD_SHIFT = 32

_HASH_BASE = 0x9E3779B97F4A7C15


def find_candidate_regions(chunks: Shards, window: int) -> Shards:
    """Reduce `chunks` (`key`, `start`, `bytes`) to the regions that may contain repeated windows.

    Each region has the same columns, plus its `length` and the `position` of its first byte.
    """

    def hash_cores(table: pa.Table) -> np.ndarray:
        return _Segments.of(table, window, COARSE_STEP).cores()

    def extract_regions(
        table: pa.Table, get_counts: Callable[[np.ndarray], FingerprintCounts]
    ) -> pa.Table:
        segments = _Segments.of(table, window, COARSE_STEP)
        is_repeated = get_counts(segments.cores()).counts > 1
        segment_starts = segments.firsts[is_repeated]
        sizes = segments.sizes[is_repeated]
        run_starts = arrays.find_run_starts(
            segment_starts - arrays.lengths_to_offsets(sizes)[:-1]
        )
        starts = segment_starts[run_starts]
        lengths = np.add.reduceat(sizes, run_starts) + window - 1
        row_idx = np.searchsorted(segments.bounds, starts, side="right") - 1
        offsets = arrays.lengths_to_offsets(lengths)
        return pa.table(
            {
                "shard": table["shard"].take(row_idx),
                "key": table["key"].take(row_idx),
                "start": table["start"].to_numpy()[row_idx]
                + starts
                - segments.bounds[row_idx],
                "length": lengths,
                "position": (table["shard"][0].as_py() << SHARD_SHIFT) + offsets[:-1],
                "bytes": arrays.pack_ragged(
                    segments.data[arrays.expand_ranges(starts, lengths)], offsets
                ),
            }
        )

    schema = (
        "shard int, key binary, start long, length long, position long, bytes binary"
    )
    regions = with_corpus_counts(chunks, hash_cores, extract_regions, schema, np.uint32)
    return replace(chunks, rows=frames.materialize(regions))


def select_candidate_suffixes(
    regions: Shards, schedule: PrefixLengthSchedule
) -> DataFrame:
    """Return the `position` and `seeds` of the suffixes that remain after applying rule 2."""
    window = schedule.lengths[-1]
    seed_bytes = schedule.lengths[0]
    seed_offsets = schedule.seed_offsets()

    def hash_cores_and_contexts(table: pa.Table) -> np.ndarray:
        return _Segments.of(table, window, FINE_STEP).cores_and_contexts()

    def sample_suffixes(
        table: pa.Table, get_counts: Callable[[np.ndarray], FingerprintCounts]
    ) -> pa.Table:
        segments = _Segments.of(table, window, FINE_STEP)
        occurrences = get_counts(segments.cores_and_contexts())
        core_counts, context_counts = np.split(occurrences.counts, 2)
        is_dense = (core_counts > context_counts) & np.split(occurrences.is_first, 2)[1]
        is_interior = (context_counts > 1) & ~is_dense

        last_starts = segments.firsts + segments.sizes - 1
        is_region_end = np.isin(last_starts + window, segments.bounds)
        run_starts = segments.firsts[is_interior & segments.opens]
        sparse_starts = np.union1d(run_starts, last_starts[is_interior & is_region_end])
        dense_starts = arrays.expand_ranges(
            segments.firsts[is_dense], segments.sizes[is_dense]
        )
        starts = np.concatenate([sparse_starts, dense_starts])

        seed_starts = np.add.outer(starts, seed_offsets).ravel()
        seeds = segments.fingerprint(seed_starts, seed_starts + seed_bytes).view(
            np.int64
        )
        list_offsets = np.arange(len(starts) + 1) * len(seed_offsets)
        row_idx = np.searchsorted(segments.bounds, starts, side="right") - 1
        return pa.table(
            {
                "position": table["position"].to_numpy()[row_idx]
                + starts
                - segments.bounds[row_idx],
                "seeds": pa.ListArray.from_arrays(list_offsets, seeds),
            }
        )

    schema = "position long, seeds array<long>"
    return frames.materialize(
        with_corpus_counts(
            regions, hash_cores_and_contexts, sample_suffixes, schema, np.uint64
        )
    )


@dataclass(frozen=True)
class _Segments:
    """The segments of a shard's texts, which are concatenated in `data`.

    For each segment, `firsts` holds the start offset of its first window, `sizes` its window count,
    and `opens` whether it starts a new minimizer run. Run starts are less than one window apart.
    """

    data: np.ndarray
    bounds: np.ndarray
    fingerprint: Callable[[np.ndarray, np.ndarray], np.ndarray]
    window: int
    core_bytes: int
    firsts: np.ndarray
    sizes: np.ndarray
    core_starts: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int, step: int) -> _Segments:
        data, offsets = arrays.unpack_ragged(table["bytes"])
        step = min(step, window // 2)
        run_starts, run_ends, minimizers = _find_minimizer_runs(data, offsets, window)

        # Cores start a multiple of `step` before the minimizer; each window uses its leftmost core.
        counts = (
            (minimizers - run_starts) // step - (minimizers - run_ends + 1) // step + 1
        )
        idx_in_run = arrays.expand_ranges(np.zeros_like(counts), counts)
        core_starts = (run_starts + (minimizers - run_starts) % step).repeat(
            counts
        ) + idx_in_run * step
        starts = np.maximum(core_starts - step + 1, run_starts.repeat(counts))
        sizes = np.minimum(core_starts + 1, run_ends.repeat(counts)) - starts

        core_bytes = window - step + 1
        is_run_start = idx_in_run == 0
        fingerprint = _make_fingerprinter(data)
        return cls(
            data,
            offsets,
            fingerprint,
            window,
            core_bytes,
            starts,
            sizes,
            core_starts,
            is_run_start,
        )

    def cores(self) -> np.ndarray:
        return self.fingerprint(self.core_starts, self.core_starts + self.core_bytes)

    def cores_and_contexts(self) -> np.ndarray:
        """Return all core fingerprints, followed by all context fingerprints.

        A context is a segment plus the adjacent byte, or text boundary, on each side.
        """
        ends = self.firsts + self.sizes - 1 + self.window
        has_prev = ~np.isin(self.firsts, self.bounds)
        has_next = ~np.isin(ends, self.bounds)
        size_and_flags = (4 * self.sizes + 2 * has_prev + has_next).astype(np.uint64)
        contexts = (
            self.fingerprint(self.firsts - has_prev, ends + has_next) + size_and_flags
        )
        return np.concatenate([self.cores(), contexts])


def _find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and minimizer of each run of windows in a text that share a minimizer.

    A window's minimizer is the offset of its 8-byte n-gram with the lowest hash, leftmost on a tie.
    """
    if len(data) < window:
        return (np.zeros(0, np.int64),) * 3
    ngrams = np.ndarray(len(data) - NGRAM_BYTES + 1, "<u8", data, strides=1)
    minima = ngrams * np.uint64(_HASH_BASE)
    minima &= np.uint64(0xFFFFFFFF << 32)
    minima |= np.arange(len(ngrams), dtype=np.uint64)
    buffer = np.empty_like(minima)
    span = 1
    target_span = window - NGRAM_BYTES + 1
    while span < target_span:
        shift = min(span, target_span - span)
        minima, buffer = (
            np.minimum(minima[:-shift], minima[shift:], buffer[:-shift]),
            minima[:-shift],
        )
        span += shift

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([arrays.find_run_starts(minima), offsets, start_limits])
    )
    boundaries = boundaries[arrays.find_run_starts(boundaries)]
    starts, ends = boundaries[:-1], boundaries[1:]
    in_bounds = (
        starts < start_limits[np.searchsorted(offsets, starts, side="right") - 1]
    )
    return (
        starts[in_bounds],
        ends[in_bounds],
        minima[starts[in_bounds]].astype(np.uint32).astype(np.int64),
    )


def _make_fingerprinter(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes Karp-Rabin fingerprints of byte ranges in `data`."""
    powers = np.full(len(data), _HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, powers, out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    inv_power = np.uint64(pow(_HASH_BASE, -len(data), 1 << 64))

    def fingerprint(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return arrays.splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * powers[-1 - starts] * inv_power
        )

    return fingerprint
