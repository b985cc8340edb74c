"""Mine hard negatives for contrastive training from labelled embeddings.

A hard negative scores slightly below a positive for the same anchor. Candidates that score as high
as the positive are likely false negatives and are excluded (Moreira et al., "NV-Retriever", 2024).
Scores are exact integers, so results are reproducible across machines.

Anchors and candidate rows are hash-partitioned into blocks of bounded size. Each task multiplies an
anchor block by a row block and emits only the top k per anchor, which Spark then merges. The rows
are replicated for every anchor block, so each pass handles only a few blocks and materializes its
result before the next begins. This keeps the copies on disk at a fixed multiple of the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from funnelhouse.functions.columns import null_as_false, named
from funnelhouse.llm import arrays, frames
from funnelhouse.llm.residues import ResidueMatrix, select_primes
from funnelhouse.operators.latest import first_per_key
from funnelhouse.operators.ranking import top_k
from funnelhouse.operators.totals import stack
from funnelhouse.session import add_package_to_worker_path

# Approximate number of scores a task computes at a time, sized to fit in the CPU cache.
SCORES_PER_CHUNK = 1 << 18

_MASKED_SCORE = np.iinfo(np.int64).min


class _Blocks(NamedTuple):
    anchors: int
    rows: int


@dataclass(frozen=True)
class NegativeMiner:
    """Select the top `positives` for each anchor and the top `negatives` for each anchor-positive pair.

    Each vector component x is quantised to floor(`scale` * x), and a score is the inner product with
    the anchor. Candidates are ranked by descending score, then ascending id. Positives are other
    rows with the anchor's label. Negatives have a different label and score between `low_percent`
    and `high_percent` of their positive's score, so a positive scoring below zero has no negatives.
    `block_values` limits task memory, measured in vector components, and `blocks_per_pass` limits
    the anchors searched per pass. Neither affects the results.

    Rows with a null id, label or vector, or any null or non-finite component, are excluded. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the one with the smallest label
    and vector. Other columns are ignored regardless of name. Empty input produces empty output.
    Vectors large enough that a score could overflow 64 bits raise an error.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    block_values: int = 1 << 20
    blocks_per_pass: int = 4
    vec_id: str = "vec_id"
    vector: str = "embedding"
    label: str = "label"

    def __post_init__(self) -> None:
        for name in (
            "positives",
            "negatives",
            "scale",
            "block_values",
            "blocks_per_pass",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if not 0 <= self.low_percent < self.high_percent <= 100:
            raise ValueError(
                "low_percent must be below high_percent, and both from 0 to 100"
            )

    @frames.materialized
    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets, using the rows that match `is_anchor` as anchors.

        Returns one row per triplet with `anchor_id`, `positive_id`, the negative's 1-based `rank`,
        `negative_id`, `positive_score` and `negative_score`.
        """
        add_package_to_worker_path(embeddings.sparkSession)
        rows = frames.materialize(self._usable(embeddings, is_anchor))
        blocks = self._blocks(rows)
        n_passes = math.ceil(blocks.anchors / self.blocks_per_pass)
        pass_blocks = blocks._replace(anchors=math.ceil(blocks.anchors / n_passes))
        # Use a different hash function from block assignment, so each pass fills all of its blocks.
        pass_id = when(col("is_anchor"), pmod(F.hash("id"), lit(n_passes)))
        results = [
            self._one_pass(rows.filter(pass_id == n), rows, pass_blocks)
            for n in range(n_passes)
        ]
        return stack(*results)

    @frames.materialized
    def _one_pass(
        self, anchors: DataFrame, rows: DataFrame, blocks: _Blocks
    ) -> DataFrame:
        pairs = frames.materialize(self._positive_pairs(anchors, rows, blocks))
        return self._triplets(anchors, rows, pairs, blocks)

    def _usable(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        rows = embeddings.select(
            *named(
                id=self.vec_id,
                label=self.label,
                vector=self.vector,
                is_anchor=null_as_false(is_anchor),
            )
        )
        is_finite = forall(
            "vector", lambda x: null_as_false(F.abs(x.cast("double")) < math.inf)
        )
        valid_rows = rows.filter(isnotnull("id") & isnotnull("label") & is_finite)
        return first_per_key(valid_rows, ["id"], "label", "vector", "is_anchor DESC")

    def _blocks(self, rows: DataFrame) -> _Blocks:
        stats = rows.agg(count_if("is_anchor"), F.count("*"), F.max(size("vector")))
        *counts, max_dim = stats.first()
        rows_per_block = max(self.block_values // (max_dim or 1), 1)
        return _Blocks(*(max(math.ceil(count / rows_per_block), 1) for count in counts))

    def _positive_pairs(
        self, anchors: DataFrame, rows: DataFrame, blocks: _Blocks
    ) -> DataFrame:
        def find_positives(
            anchor_block: pa.Table, row_block: pa.Table
        ) -> Iterator[list]:
            tile = _Tile(
                anchor_block.sort_by("label"),
                _sort_ascending(row_block, "label", "id"),
                self.scale,
            )
            for chunk in tile.strips():
                row_slice = tile.rows_labelled_like(chunk)
                is_positive = tile.agree("label", chunk, row_slice) & ~tile.agree(
                    "id", chunk, row_slice
                )
                scores = np.where(
                    is_positive, tile.scores(chunk, row_slice), _MASKED_SCORE
                )
                anchor_idx, row_idx, top_scores = _top_k_per_row(scores, self.positives)
                anchor_ids = tile.anchors["id"][chunk]
                row_ids = tile.rows["id"][row_slice]
                yield [anchor_ids.take(anchor_idx), row_ids.take(row_idx), top_scores]

        schema = rows.selectExpr(
            "id AS anchor_id", "id AS positive_id", "0L positive_score"
        ).schema
        candidates = _in_tiles(anchors, rows, blocks, find_positives, schema)
        order = [desc("positive_score"), col("positive_id")]
        return top_k(candidates, self.positives, order, per=["anchor_id"])

    def _triplets(
        self, anchors: DataFrame, rows: DataFrame, pairs: DataFrame, blocks: _Blocks
    ) -> DataFrame:
        def find_negatives(
            anchor_block: pa.Table, row_block: pa.Table
        ) -> Iterator[list]:
            tile = _Tile(anchor_block, _sort_ascending(row_block, "id"), self.scale)
            for chunk in tile.strips():
                scores = np.where(
                    tile.agree("label", chunk), _MASKED_SCORE, tile.scores(chunk)
                )
                for anchor_idx, ranges in _iter_entries_by_position(
                    tile.anchors["windows"][chunk]
                ):
                    anchor_scores = scores[anchor_idx]
                    low, high = (
                        ranges.field(bound).to_numpy()[:, None]
                        for bound in ("low", "high")
                    )
                    anchor_scores[(anchor_scores < low) | (anchor_scores > high)] = (
                        _MASKED_SCORE
                    )
                    range_idx, row_idx, top_scores = _top_k_per_row(
                        anchor_scores, self.negatives
                    )
                    yield [
                        tile.anchors["id"][chunk].take(anchor_idx[range_idx]),
                        ranges.field("positive_id").take(range_idx),
                        tile.rows["id"].take(row_idx),
                        ranges.field("positive_score").take(range_idx),
                        top_scores,
                    ]

        score_sql = "CAST(positive_score AS decimal(19,0))"
        score_range = struct(
            "positive_id",
            "positive_score",
            expr(f"({score_sql} * {self.low_percent} + 99) div 100 AS low"),
            expr(f"({score_sql} * {self.high_percent}) div 100 AS high"),
        )
        pairs_by_anchor = pairs.filter("positive_score >= 0").groupBy(
            col("anchor_id").alias("id")
        )
        score_ranges = pairs_by_anchor.agg(collect_list(score_range).alias("windows"))
        schema = pairs.selectExpr(
            "anchor_id",
            "positive_id",
            "positive_id AS negative_id",
            "positive_score",
            "positive_score AS negative_score",
        ).schema
        candidates = _in_tiles(
            anchors.join(score_ranges, "id"), rows, blocks, find_negatives, schema
        )
        pair_keys = ["anchor_id", "positive_id"]
        order = [desc("negative_score"), col("negative_id")]
        return top_k(candidates, self.negatives, order, per=pair_keys).select(
            *pair_keys, "rank", "negative_id", "positive_score", "negative_score"
        )


class _Tile:
    """An anchor block paired with a block of candidate rows for scoring."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, scale: int) -> None:
        self.anchors, self.rows = anchors, rows
        shared_columns = ["id", "label", "vector"]
        combined = pa.concat_tables(
            [anchors.select(shared_columns), rows.select(shared_columns)],
            promote_options="default",
        )
        matrices = np.split(_quantise(combined["vector"], scale), [len(anchors)])
        primes = select_primes(*matrices)
        self._left, self._right = (
            ResidueMatrix.of(matrix, primes) for matrix in matrices
        )
        self._codes = {
            name: np.split(_codes(combined[name]), [len(anchors)])
            for name in shared_columns[:2]
        }

    def strips(self) -> Iterator[slice]:
        chunk_size = max(SCORES_PER_CHUNK // len(self.rows), 1)
        return (
            slice(start, start + chunk_size)
            for start in range(0, len(self.anchors), chunk_size)
        )

    def scores(self, anchor_slice: slice, row_slice: slice = slice(None)) -> np.ndarray:
        return self._left[anchor_slice].inner_products(self._right[row_slice])

    def agree(
        self, column: str, anchor_slice: slice, row_slice: slice = slice(None)
    ) -> np.ndarray:
        anchor_codes, row_codes = self._codes[column]
        return anchor_codes[anchor_slice, None] == row_codes[row_slice]

    def rows_labelled_like(self, anchor_slice: slice) -> slice:
        """Return the smallest slice covering all rows that share a label with an anchor in `anchor_slice`."""
        anchor_codes, row_codes = self._codes["label"]
        indices = np.flatnonzero(np.isin(row_codes, anchor_codes[anchor_slice]))
        return slice(indices[0], indices[-1] + 1) if len(indices) else slice(0, 1)


def _in_tiles(
    anchors: DataFrame,
    rows: DataFrame,
    blocks: _Blocks,
    search: Callable[[pa.Table, pa.Table], Iterator[list]],
    schema: StructType,
) -> DataFrame:
    """Apply `search` to every (anchor block, row block) pair and return the combined results."""

    def partition_into_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = pmod(xxhash64("id"), lit(getattr(blocks, side))).cast("int")
        other_block_id = explode(sequence(lit(0), lit(getattr(blocks, other_side) - 1)))
        # Re-alias every column, since columns shared by both sides of a cogroup are ambiguous to Spark.
        columns = named(
            **{name: name for name in df.columns},
            **{side: block_id, other_side: other_block_id},
        )
        return df.select(*columns).repartition(n_partitions, *_Blocks._fields)

    def search_tile(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        if not (anchor_block and row_block):
            return pa.table({})
        batches = search(anchor_block, row_block)
        return pa.concat_tables(pa.table(columns, schema.names) for columns in batches)

    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(shuffle_partitions, blocks.anchors * blocks.rows)
    left = partition_into_tiles(anchors, "anchors", "rows")
    right = partition_into_tiles(rows, "rows", "anchors")
    tiles = left.groupBy(*_Blocks._fields).cogroup(right.groupBy(*_Blocks._fields))
    return tiles.applyInArrow(search_tile, schema.toNullable())


def _top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Return the row indices, column indices and values of each row's top `count` scores.

    Ties go to the lowest column index. Modifies `scores` in place.
    """
    row_idx, results = np.arange(len(scores)), []
    for _ in range(count):
        col_idx = scores.argmax(axis=1)
        max_scores = scores[row_idx, col_idx]
        results.append(
            [
                values[max_scores != _MASKED_SCORE]
                for values in (row_idx, col_idx, max_scores)
            ]
        )
        scores[row_idx, col_idx] = _MASKED_SCORE
    return tuple(map(np.concatenate, zip(*results)))


def _iter_entries_by_position(
    lists: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """For each position n, yield the indices of the lists that have an n-th entry, and those entries."""
    lengths = pc.list_value_length(lists).to_numpy()
    entries = lists.combine_chunks().flatten()
    offsets = arrays.lengths_to_offsets(lengths)
    for n in range(lengths.max()):
        list_idx = np.flatnonzero(lengths > n)
        yield list_idx, entries.take(offsets[list_idx] + n)


def _quantise(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Scale and floor the vectors into a zero-padded matrix of integer-valued doubles."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.floor(matrix * scale)


def _codes(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().dictionary_encode().indices.to_numpy()


def _sort_ascending(rows: pa.Table, *columns: str) -> pa.Table:
    return rows.sort_by([(column, "ascending") for column in columns])
