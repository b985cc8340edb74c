"""Mix sources to target weights along a low-discrepancy schedule, using only Spark SQL.

Each source's documents are shuffled once per epoch, concatenated up to the source's target and
split into fixed-size blocks (the last may be shorter). The mix is a sequence of slots, one per
block. Slot `n` maps to a point: the fractional part of `n` times the golden ratio. Slots are ranked
by point, each source is assigned a contiguous range of ranks with one slot per block, and its k-th
slot holds its k-th block. Any range of consecutive slots, however short, therefore approximates
each source's share of the blocks.

Only ids and sizes are shuffled, and a large source is distributed across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    ifnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from funnelhouse.llm import frames

GOLDEN_FRACTION = Decimal("0.618033988749894848")
# Ranked slots are binned into cells of this size, making the slot-to-source lookup an equi-join.
CELL_SLOTS = 1_024
# Approximate rows per band when computing prefix sums and row numbers over documents and slots.
BAND_ROWS = 10_000


@dataclass(frozen=True)
class MixPlan:
    """The documents and schedule of a source mix. Sizes are word counts.

    - `documents`: `row` (a unique id for the input row), `key`, `doc_id`, `source`, `size`, and the
      source's `source_size` and `target`.
    - `schedule`: maps words `first_word` to `first_word + words` of `row` in `epoch` to an
      `offset` in a `slot`. Sorting by slot and offset gives the training order.
    """

    documents: DataFrame
    schedule: DataFrame
    inputs: DataFrame
    input_key: Column
    text: str

    def taken(self) -> DataFrame:
        """Return every document with `taken`, its sampled word count summed over all epochs."""
        word_counts = self.schedule.groupBy("row").agg(F.sum("words").alias("taken"))
        return (
            self.documents.join(word_counts, "row", "left")
            .fillna({"taken": 0})
            .drop("row", "key")
        )

    def texts(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled.

        The text at the end of a source's last block is truncated after the last sampled word. Rows
        with the same id, source and text are treated as interchangeable.
        """
        key_col, words_col, size_col = (
            frames.unused_column_name(self.inputs, n) for n in ("key", "words", "size")
        )
        samples = self.schedule.groupBy("row", "epoch").agg(
            F.sum("words").alias(words_col)
        )
        samples = samples.join(self.documents, "row").select(
            col("key").alias(key_col), words_col, col("size").alias(size_col)
        )
        df = (
            self.inputs.withColumn(key_col, self.input_key)
            .dropDuplicates([key_col])
            .join(samples, key_col)
        )
        word_pattern = lit(f"(?:{frames.WHITE_SPACE})?+{frames.WORD}")
        leading_words = F.slice(
            regexp_extract_all(self.text, word_pattern, 0), 1, col(words_col)
        )
        truncated = when(col(words_col) < col(size_col), concat_ws("", leading_words))
        return df.withColumn(self.text, truncated.otherwise(col(self.text))).drop(
            key_col, words_col, size_col
        )


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to `default`. None matches a null source."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return coalesce(*cases, lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` to sources round-robin, in `source_number` order."""
    return lit(list(weights))[col("source_number") % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    block_size: int = 2_048,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Plan a mix with a budget of `budget_ratio` times the corpus word count.

    `weight` is an expression over `source`, `source_size` and `source_number` (zero-based, in code
    point order, nulls last). The budget is allocated by weight, with each source capped at
    `max_epochs` times its size; the excess is redistributed to the others by weight. A null or
    non-positive weight excludes the source. Every source contributes its target, however small,
    rounded up to a whole word; `block_size` only controls how finely sources are interleaved.

    A null source is treated like any other source. A null or empty text has size 0 and is never
    sampled; a long text spans several blocks. Each row is a separate document, even if it is a
    duplicate or has a null id. The result is deterministic for a given `seed`, and empty input
    gives an empty mix. `MixPlan.texts` preserves all other columns, regardless of their names.
    """
    key = frames.row_key(doc_id, source, text)
    doc_sizes = frames.materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            key.alias("key"),
            col(doc_id).alias("doc_id"),
            col(source).alias("source"),
            regexp_count(frames.text_or_empty(text), lit(frames.WORD))
            .cast("long")
            .alias("size"),
        )
    )
    sources = frames.materialize(
        _allocate_targets(doc_sizes, weight, budget_ratio, max_epochs)
    )

    join_condition = col("source").eqNullSafe(col("name"))
    documents = doc_sizes.join(
        sources.withColumnRenamed("source", "name"), join_condition
    )
    slots = _assign_slots(sources, block_size)
    blocks = _blocks(documents, block_size, max_epochs, seed)
    schedule = blocks.join(slots, ["source_number", "block"]).select(
        "slot", "offset", "row", "doc_id", "source", "epoch", "first_word", "words"
    )
    return MixPlan(
        documents.select(*doc_sizes.columns, "source_size", "target"),
        schedule,
        docs,
        key,
        text,
    )


def _allocate_targets(
    doc_sizes: DataFrame, weight: Column, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its `target` word count, allocated by water-filling.

    Sources saturate in order of their cap-to-weight ratio. For each source, assuming all preceding
    ones are saturated gives a candidate level (words per unit weight) for the remaining sources.
    The highest candidate is the actual water level.
    """
    name_window = Window.orderBy(asc_nulls_last("source"))
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("source_number", row_number().over(name_window) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    cap = col("source_size") * max_epochs
    saturation_window = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source_number"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = saturation_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    global_window = Window.partitionBy()

    budget = budget_ratio * F.sum("source_size").over(global_window)
    remaining_budget = budget - ifnull(F.sum(cap).over(preceding_window), lit(0))
    with_levels = sources.withColumn(
        "level", try_divide(remaining_budget, F.sum("weight").over(remaining_window))
    )
    level = ifnull(F.max("level").over(global_window), lit(0.0))
    return with_levels.withColumn("target", least(cap, level * col("weight"))).drop(
        "level"
    )


def _assign_slots(sources: DataFrame, block_size: int) -> DataFrame:
    """Return each `slot` with its `source_number` and `block`, its index within that source."""
    num_blocks = expr(f"(ceil(target) + {block_size - 1}) DIV {block_size}")
    num_slots = sources.agg(F.sum(num_blocks)).first()[0] or 0
    upper = F.sum(num_blocks).over(Window.orderBy("source_number"))
    rank_ranges = sources.filter(col("target") > 0).select(
        "source_number", (upper - num_blocks).alias("lower"), upper.alias("upper")
    )
    cell_ids = expr(f"sequence(lower DIV {CELL_SLOTS}, (upper - 1) DIV {CELL_SLOTS})")
    cells = rank_ranges.withColumn("cell", explode(cell_ids))

    band_rows = max(BAND_ROWS, math.isqrt(num_slots))
    assigned = (
        _rank_slots(sources.sparkSession, num_slots, math.ceil(num_slots / band_rows))
        .withColumn("cell", expr(f"rank DIV {CELL_SLOTS}"))
        .join(cells, "cell")
        .filter("lower <= rank AND rank < upper")
    )
    band = floor(col("slot") / band_rows)
    slots = assigned.select("slot", "source_number")
    return frames.with_exclusive_prefix_sum(
        slots, "source_number", band, ["slot"], lit(1), "block"
    )


def _rank_slots(spark: SparkSession, count: int, bands: int) -> DataFrame:
    """Return each `slot` below `count` with the zero-based `rank` of its golden-ratio point."""
    point = (col("id").cast("decimal(18, 0)") * GOLDEN_FRACTION) % 1
    points = spark.range(count).select(
        lit(0).alias("mix"),
        col("id").alias("slot"),
        point.cast("double").alias("point"),
    )
    band = floor(col("point") * bands)
    ranked = frames.with_exclusive_prefix_sum(
        points, "mix", band, ["point", "slot"], lit(1), "rank"
    )
    return ranked.select("slot", "rank")


def _blocks(
    documents: DataFrame, block_size: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return the document segments that make up each `block` of each source's shuffled stream."""
    doc_epochs = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    num_bands = ceil(col("source_rows") / BAND_ROWS)
    band = col("epoch") * num_bands + pmod("draw", num_bands)
    with_offsets = frames.with_exclusive_prefix_sum(
        doc_epochs, "source_number", band, ["draw", "key", "row"], col("size"), "start"
    )
    stop = least(col("start") + col("size"), ceil("target"))
    sampled = with_offsets.withColumn("stop", stop).filter("start < stop")

    block_ids = expr(f"sequence(start DIV {block_size}, (stop - 1) DIV {block_size})")
    block_start = col("block") * block_size
    segment_start = greatest("start", block_start)
    segment_end = least("stop", block_start + block_size)
    return sampled.withColumn("block", explode(block_ids)).withColumns(
        {
            "offset": segment_start - block_start,
            "first_word": segment_start - col("start"),
            "words": segment_end - segment_start,
        }
    )
