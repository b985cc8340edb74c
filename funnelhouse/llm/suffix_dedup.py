"""Remove duplicate passages using a suffix array built by prefix doubling.

This is the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes Language
Models Better" (2022). `suffix_sampling` selects candidate suffixes, `prefix_doubling` ranks them,
and the windows of suffixes with equal rank are merged into the spans to remove.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    collect_list,
    concat_ws,
    count_if,
    ifnull,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from funnelhouse.functions.columns import case_when, named
from funnelhouse.llm import arrays, frames, suffix_sampling
from funnelhouse.llm.prefix_doubling import PrefixLengthSchedule, find_repeated_suffixes
from funnelhouse.llm.shards import Shards, build_keyed_texts

# Long texts are sharded in overlapping chunks of this many windows.
CHUNK_WINDOWS = 1 << 18
# Initial ranks are 64-bit fingerprints of at most this many bytes.
SEED_BYTES = 32


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `repeats`: the maximal spans (`start`, `end`) of duplicated UTF-8 bytes.

    A byte is duplicated if it lies in a substring of `min_bytes` that also occurs elsewhere,
    including in the same document, where occurrences may overlap. Matches never cross document
    boundaries. All occurrences are marked, including the first, so duplicate rows of at least that
    length are marked in full.

    Null, empty and short texts have no spans; long texts are searched in full. Ids may be null or
    duplicated. All rows are preserved, and empty input yields empty output. An existing `repeats`
    column is replaced; all other columns are kept.
    """
    if min_bytes < suffix_sampling.NGRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {suffix_sampling.NGRAM_BYTES}")
    spans = _find_repeated_spans(docs, min_bytes, doc_id, text)
    marked = frames.join_results(docs, frames.row_key(doc_id, text), spans)
    return marked.withColumn("repeats", ifnull("repeats", array()))


def remaining_bytes(text: Column, repeats: Column) -> Column:
    """Concatenate the UTF-8 bytes of a non-null `text` that lie outside its `repeats`."""
    return _slice_outside_spans(text, repeats, lambda data, at, step: at).cast("binary")


def remaining_text(text: Column, repeats: Column) -> Column:
    """Like `remaining_bytes`, but drop any character that a span partially covers."""
    return _slice_outside_spans(text, repeats, _snap_to_char_boundary)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the spans found by `find_repeats`, and drop rows whose text becomes empty.

    Characters partially covered by a span are removed entirely. Rows without repeats are unchanged.
    """
    wrapped = docs.select(*named(row=struct("*"), doc_id=doc_id, text=text))
    repeats_col = frames.unused_column_name(docs, "repeats")
    marked = find_repeats(wrapped, min_bytes).select(
        "row.*", col("repeats").alias(repeats_col)
    )
    no_repeats = size(repeats_col) == 0
    remaining = remaining_text(col(text), col(repeats_col))
    deduped = frames.with_non_inlined_column(
        marked, text, when(no_repeats, col(text)).otherwise(remaining)
    )
    return deduped.filter(no_repeats | (col(text) != "")).drop(repeats_col)


@frames.materialized
def _find_repeated_spans(
    docs: DataFrame, window: int, doc_id: str, text: str
) -> DataFrame:
    """Return `repeats` for each `key` with at least one duplicated span."""
    texts, total_bytes = build_keyed_texts(docs, doc_id, text)
    chunks = Shards.deal(_split_into_chunks(texts, window), total_bytes, "key", "start")
    regions = suffix_sampling.find_candidate_regions(chunks, window)
    schedule = PrefixLengthSchedule.up_to(window, SEED_BYTES)
    suffixes = suffix_sampling.select_candidate_suffixes(regions, schedule)
    repeated_suffixes = find_repeated_suffixes(suffixes, schedule, regions.tasks)
    return _merge_spans(_find_spans_in_regions(regions, repeated_suffixes, window))


def _slice_outside_spans(
    text: Column, repeats: Column, snap_offset: Callable[[Column, Column, int], Column]
) -> Column:
    """Concatenate the segments outside the spans, moving their ends inward with `snap_offset`."""
    starts = array_prepend(repeats["end"], 0)
    ends = array_append(repeats["start"], octet_length(text).cast("long"))

    def concat_segments(data: Column) -> Column:
        def slice_segment(start: Column, end: Column) -> Column:
            offset = snap_offset(data, start, 1)
            return substring(
                data, offset + 1, snap_offset(data, end, -1) - offset
            ).cast("string")

        return concat_ws("", zip_with(starts, ends, slice_segment))

    return frames.bind(text.cast("binary"), concat_segments)


def _snap_to_char_boundary(data: Column, at: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary at or beyond `at` in the direction of `step`."""

    def is_continuation_byte(offset: Column) -> Column:
        return substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

    offsets = [at + step * distance for distance in range(4)]
    return case_when(
        [(~is_continuation_byte(offset), offset) for offset in offsets], at
    )


def _split_into_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into (`key`, `start`, `bytes`) chunks, with each window in exactly one chunk."""
    starts = sequence(lit(0), octet_length("text") - window, lit(CHUNK_WINDOWS))

    def build_chunks(data: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_bytes = substring(data, start + 1, CHUNK_WINDOWS + window - 1)
            return struct(*named(start=start.cast("long"), bytes=chunk_bytes))

        return transform(starts, build_chunk)

    eligible = texts.filter(octet_length("text") >= window)
    return eligible.select(
        "key", inline(frames.bind(col("text").cast("binary"), build_chunks))
    )


def _find_spans_in_regions(
    regions: Shards, repeated_suffixes: DataFrame, window: int
) -> DataFrame:
    """Return the spans (`key`, `start`, `end`) covered by repeated windows in each region."""

    def merge_windows(region_rows: pa.Table, windows: pa.Table) -> pa.Table:
        region_rows = region_rows.sort_by("position")
        region_starts = region_rows["position"].to_numpy()
        starts = np.sort(windows["position"].to_numpy())
        region_ids = np.searchsorted(region_starts, starts, side="right") - 1
        run_starts = arrays.find_run_starts(
            region_ids, np.cumsum(np.diff(starts, prepend=0) > window)
        )
        shift = (region_rows["start"].to_numpy() - region_starts)[
            region_ids[run_starts]
        ]
        return pa.table(
            {
                "key": region_rows["key"].take(region_ids[run_starts]),
                "start": starts[run_starts] + shift,
                "end": np.maximum.reduceat(starts, run_starts) + shift + window,
            }
        )

    shard = shiftright("position", suffix_sampling.SHARD_SHIFT).cast("int")
    regions_by_shard = regions.rows.select("shard", "key", "start", "position").groupBy(
        "shard"
    )
    windows_by_shard = repeated_suffixes.withColumn("shard", shard).groupBy("shard")
    return regions_by_shard.cogroup(windows_by_shard).applyInArrow(
        merge_windows, "key binary, start long, end long"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into each document's `repeats`."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn("follows_gap", col("start") > prev_max_end)
    runs = gaps.withColumn("run", count_if("follows_gap").over(window_spec))
    merged = runs.groupBy("key", "run").agg(
        *named(start=F.min("start"), end=F.max("end"))
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy("key").agg(sorted_spans.alias("repeats"))
