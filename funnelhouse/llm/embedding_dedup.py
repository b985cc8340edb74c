"""Cluster near-duplicate embeddings using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets a vector by the signs of its projections onto a few random directions.
Vectors in the same bucket are compared by exact cosine similarity, and a pair is counted only in
the first table where it collides. Identical vectors are hashed once, and large buckets are split
into tiles. A tile returns link counts and a spanning forest instead of individual pairs. Tables are
processed in batches, so the vectors on disk stay a small multiple of the input for any table count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    exists,
    first,
    forall,
    ifnull,
    lit,
    lpad,
    pmod,
    posexplode,
    size,
    unhex,
    when,
    xxhash64,
)

from funnelhouse.functions.columns import named
from funnelhouse.llm import frames
from funnelhouse.llm.tiles import replicate_to_tiles
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.skew import salted_join
from funnelhouse.operators.totals import stack
from funnelhouse.session import add_package_to_worker_path

# Target mean bucket size, used to choose the default number of hyperplanes per table.
BUCKET_ROWS = 256
TABLES_PER_BATCH = 2


@dataclass(frozen=True)
class _Hyperplanes:
    bits: int
    seed: int

    def buckets(self, matrix: np.ndarray, table: int) -> np.ndarray:
        """Return each row's bucket id (its bit-packed projection signs) in the given hash table."""
        rng = np.random.default_rng([self.seed, table])
        signs = matrix @ rng.standard_normal((matrix.shape[1], self.bits)) > 0
        return signs @ (1 << np.arange(self.bits))


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    block_rows: int = 1_024,
    seed: int = 0,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    bits: int | None = None,
    tables: int | None = None,
) -> DataFrame:
    """Add `n_links`, `component_id` (the smallest id in the connected component) and `kept` to each row.

    A pair at exactly `min_cosine` is found with probability `recall`, and more similar pairs with
    higher probability. Pairs below the threshold are never linked. Cosine similarity is computed in
    double precision.

    `bits` is the number of hyperplanes per table. By default it grows with the number of vectors,
    so the input size affects which borderline pairs are missed. Set it to make each pair's result
    independent of other rows. `tables` overrides the table count derived from `recall`.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked;
    nor are vectors of different lengths. Duplicate rows link to each other. `kept` is true when
    the row's id equals its `component_id`. A null id is never the smallest, and is kept only if all
    ids in its component are null. Empty input produces empty output. Existing columns with the same
    names as the added ones are replaced; all others are preserved.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    if bits not in (None, *range(1, 63)) or tables is not None and tables < 1:
        raise ValueError("bits must be from 1 to 62, and tables at least 1")
    vector = col(embedding)
    is_finite = forall(vector, lambda x: ifnull(F.abs(x) < math.inf, lit(False)))
    is_usable = is_finite & exists(vector, lambda x: x != 0)
    hash_parts = [lpad(F.hex(xxhash64(lit(salt), vector)), 16, "0") for salt in (0, 1)]
    node = when(is_usable, unhex(concat(*hash_parts)))

    usable = vectors.select(
        node.alias("node"), vector.alias("vector"), col(vec_id).alias("id")
    )
    search_params = (min_cosine, recall, block_rows, seed, bits, tables)
    clusters = _cluster_vectors(usable.dropna(subset="node"), *search_params)

    # Rows without a usable vector never match, so key them by id to avoid null-key skew.
    join_key = ifnull(node, frames.row_key(vec_id))
    clustered = frames.join_skewed_results(vectors, join_key, clusters).withColumns(
        {
            "n_links": ifnull("n_links", lit(0)),
            "component_id": ifnull("component_id", vec_id),
        }
    )
    return clustered.withColumn("kept", col(vec_id).eqNullSafe(col("component_id")))


def required_lsh_tables(min_cosine: float, recall: float, bits: int) -> int:
    """Return the number of tables needed for a pair at `min_cosine` to collide with probability `recall`."""
    miss_probability = 1 - (1 - math.acos(min_cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall, miss_probability)) if miss_probability else 1


@frames.materialized
def _cluster_vectors(
    usable: DataFrame,
    min_cosine: float,
    recall: float,
    block_rows: int,
    seed: int,
    bits: int | None,
    tables: int | None,
) -> DataFrame:
    aggregations = named(vector=first("vector"), copies=count("*"), id=F.min("id"))
    distinct_vectors = frames.materialize(usable.groupBy("node").agg(*aggregations))
    bits = bits or max(
        1, math.ceil(math.log2(max(distinct_vectors.count(), 1) / BUCKET_ROWS))
    )
    planes, batch_links = _Hyperplanes(bits, seed), []
    table_ids = range(tables or required_lsh_tables(min_cosine, recall, bits))
    for start in table_ids[::TABLES_PER_BATCH]:
        bucketed = _assign_buckets(
            distinct_vectors.drop("id"),
            planes,
            table_ids[start : start + TABLES_PER_BATCH],
        )
        batch_links.append(
            frames.materialize(
                _verify_candidates(bucketed, planes, min_cosine, block_rows)
            )
        )
    return _summarise_components(distinct_vectors, stack(*batch_links))


def _scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to avoid overflow when squared."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _assign_buckets(
    vectors: DataFrame, planes: _Hyperplanes, tables: range
) -> DataFrame:
    """Return one row per vector and hash `table`, with the vector's `bucket` and `length`."""

    @arrow_udf("array<long>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(batch).to_numpy()
        bucket_ids = np.empty((len(batch), len(tables)), np.int64)
        for length in np.unique(lengths):
            matrix = _scaled_matrix(batch.filter(lengths == length))
            bucket_ids[lengths == length] = np.transpose(
                [planes.buckets(matrix, t) for t in tables]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(tables), bucket_ids.ravel()
        )

    add_package_to_worker_path(vectors.sparkSession)
    bucketed = vectors.select(
        "*", posexplode(hash_vectors("vector")).alias("table", "bucket")
    )
    return bucketed.withColumns(
        {"table": col("table") + tables.start, "length": size("vector")}
    )


def _verify_candidates(
    bucketed: DataFrame, planes: _Hyperplanes, min_cosine: float, block_rows: int
) -> DataFrame:
    """For each tile, return every linked `node` with its `links` count and a `neighbour` in its component."""

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, table, _, low, high = (part.as_py() for part in key)
        left, right = _find_similar_pairs(tile, planes, table, low, high, min_cosine)
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(
            np.r_[left, right], copies[np.r_[right, left]], len(tile)
        )
        linked_idx = np.flatnonzero(link_counts)
        return pa.table(
            {
                "node": tile["node"].take(linked_idx),
                "neighbour": tile["node"].take(
                    _find_component_roots(len(tile), left, right)[linked_idx]
                ),
                "links": link_counts[linked_idx].astype(np.int64),
            }
        )

    bucket_keys = ["length", "table", "bucket"]
    block_counts = bucketed.groupBy(bucket_keys).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    joined = bucketed.join(
        frames.materialize(block_counts.filter("blocks > 1")), bucket_keys, "left"
    )
    n_blocks = ifnull("blocks", lit(1))
    tiles = replicate_to_tiles(joined, pmod(xxhash64("node"), n_blocks), n_blocks)
    return tiles.groupBy(*bucket_keys, "low", "high").applyInArrow(
        verify_tile, "node binary, neighbour binary, links long"
    )


def _find_similar_pairs(
    tile: pa.Table,
    planes: _Hyperplanes,
    table: int,
    low: int,
    high: int,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of similar pairs across two blocks, skipping pairs seen in an earlier table."""
    matrix = _scaled_matrix(tile["vector"])
    blocks = tile["block"].to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_similar = (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    left_matches, right_matches = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    left = left[left_matches]
    right = right[right_matches]
    for earlier_table in range(table):
        if not len(left):
            break
        buckets = planes.buckets(matrix, earlier_table)
        is_new = buckets[left] != buckets[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _find_component_roots(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row of a tile, return the smallest row index in its connected component."""
    roots = np.arange(rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _summarise_components(distinct_vectors: DataFrame, found: DataFrame) -> DataFrame:
    """Return `key`, `n_links`, `component_id` and `copies` for each distinct vector."""
    link_counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found).select("node", "component")
    nodes = frames.materialize(
        distinct_vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "node AS key",
            "id",
            "copies",
            "copies - 1 + ifnull(links, 0) AS n_links",
            "ifnull(component, node) AS component",
        )
    )
    component_ids = frames.materialize(
        nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    labelled_nodes = salted_join(nodes, component_ids, "component", spread_by="key")
    return labelled_nodes.select("key", "n_links", "component_id", "copies")
