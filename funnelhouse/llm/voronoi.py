"""Set similarity join on Jaccard distance, using recursive Voronoi partitioning.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008). A few pivots are selected per
region, and each member is assigned to the cell of its nearest pivot. If a member is within `r` of
one in an earlier cell, then by the triangle inequality that cell's pivot is at most `2r` farther
from it than its own, so it is replicated to every earlier cell within that window. Each cell then
becomes a new region.

Spark splits regions until they fit in a task, where the recursion continues locally. Only enough
links are kept to preserve the connected components, so regions already connected are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_min,
    array_position,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from funnelhouse.llm import arrays, frames
from funnelhouse.llm.tiles import replicate_to_tiles
from funnelhouse.operators.skew import broadcast_or_salted_join
from funnelhouse.operators.totals import sum_by_key, stack
from funnelhouse.session import add_package_to_worker_path

NUM_PIVOTS = 8
# A split must leave at most this fraction of a region's pairs to justify the replication cost.
MAX_SPLIT_RATIO = 0.75
# Added to every distance window to absorb floating-point rounding error.
TOLERANCE = 1e-9
# Besides the shingle limit, target this many members per block, up to SMALL_REGION_BLOCKS blocks.
MEMBERS_PER_BLOCK = 128
SMALL_REGION_BLOCKS = 16

_MEMBER_COLUMNS = ("node", "oddness", "shingles")


def link_regions(members: DataFrame, percent: int, task_load: int) -> DataFrame:
    """Return links (`node`, `neighbour`) that connect all similar members within each region.

    `members` has the columns `region`, `node`, `oddness` and `shingles`, and `percent` is the
    Jaccard similarity threshold. Each task receives at most about `2 * task_load` shingles.
    """
    add_package_to_worker_path(members.sparkSession)
    tiles, pivot_links, level = [], [], 0
    while True:
        large = frames.materialize(_find_large_regions(members, task_load, level))
        with_blocks = join_region_metadata(
            members, large.select("region", "blocks"), "left"
        )
        small = with_blocks.filter("blocks IS NULL")
        tiles.append(
            replicate_to_tiles(
                small.withColumn("is_settled", lit(False)), lit(0), lit(1)
            )
        )
        if large.isEmpty():
            break
        assigned = frames.materialize(
            _place(with_blocks.dropna(subset="blocks"), large, percent)
        )
        pivot_links.append(
            assigned.select("node", explode("linked_pivots").alias("neighbour"))
        )
        with_stats = join_region_metadata(
            assigned, frames.materialize(_evaluate_splits(assigned, task_load))
        )
        tiles.append(
            _tile_regions(with_stats.filter("open_blocks > 0 AND NOT is_useful"))
        )
        cells = with_stats.filter("open_blocks > 0 AND is_useful").withColumn(
            "cell", explode("cells")
        )
        members = cells.select(
            xxhash64("region", "cell").alias("region"), *_MEMBER_COLUMNS
        )
        level += 1

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("oddness", "ascending"), ("node", "ascending")])
        pairs = np.array(
            list(_LocalSimilarityJoin(tile, percent).links()), np.int64
        ).reshape(-1, 2)
        return pa.table(
            [tile["node"].take(indices) for indices in pairs.T], ["node", "neighbour"]
        )

    tile_key = ["region", "low", "high"]
    all_tiles = stack(
        *(df.select(*tile_key, *_MEMBER_COLUMNS, "is_settled") for df in tiles)
    )
    tile_links = all_tiles.groupBy(tile_key).applyInArrow(
        find_tile_links, "node binary, neighbour binary"
    )
    return stack(tile_links, *pivot_links)


def count_links(members: DataFrame, percent: int, task_load: int) -> DataFrame:
    """Return each `node` with `links`, the total `copies` of the other members similar to it.

    Arguments are as for `link_regions`, except that `members` also has `copies` and each member
    belongs to exactly one region. By the triangle inequality, members within half the distance
    threshold of the region's pivot all match each other, so they are summed without comparison.
    The rest are compared with the whole region in tiles, which return counts rather than pairs.
    """

    def count_tile_links(key: tuple, tile: pa.Table) -> pa.Table:
        _, low, high = (part.as_py() for part in key)
        blocks, copies = (tile[name].to_numpy() for name in ("block", "copies"))
        join_sides = (np.flatnonzero(blocks == block) for block in (low, high))
        link_counts = _LocalSimilarityJoin(tile, percent).count(*join_sides, copies)
        return pa.table({"node": tile["node"], "links": link_counts})

    add_package_to_worker_path(members.sparkSession)
    flagged = frames.materialize(_flag_near_pivot(members, percent))
    region_stats = flagged.groupBy("region").agg(
        F.sum(when(col("is_settled"), col("copies"))).alias("settled_copies"),
        *_block_count_columns(task_load),
    )
    with_stats = join_region_metadata(flagged, frames.materialize(region_stats))
    clique_counts = with_stats.filter("is_settled").selectExpr(
        "node", "settled_copies - copies AS links"
    )
    tiles = _tile_regions(with_stats).groupBy("region", "low", "high")
    tile_counts = tiles.applyInArrow(count_tile_links, "node binary, links long")
    return sum_by_key(["node"], clique_counts, tile_counts)


def join_region_metadata(
    members: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialized `metadata`, one row per `region`, without shuffling a region to one task."""
    return broadcast_or_salted_join(members, metadata, "region", "node", how)


def _flag_near_pivot(members: DataFrame, percent: int) -> DataFrame:
    """Add `is_settled`, true for members within half the distance threshold of the region's pivot.

    The pivot is the member with the lowest `oddness`.
    """
    pivot_ids = members.groupBy("region").agg(
        F.min(struct("oddness", "node"))["node"].alias("node")
    )
    pivots = members.join(pivot_ids, ["region", "node"]).selectExpr(
        "region", "shingles AS pivot"
    )
    overlap = size(array_intersect("shingles", "pivot")).cast("long")
    with_overlap = join_region_metadata(members, frames.materialize(pivots)).withColumn(
        "shared", overlap
    )
    union_size = size("shingles") - col("shared") + size("pivot")
    is_near_pivot = 200 * col("shared") >= (100 + percent) * union_size
    return with_overlap.withColumn("is_settled", is_near_pivot).drop("pivot", "shared")


def _distance_window(percent: int) -> float:
    return 2 * (1 - percent / 100) + TOLERANCE


def _blocks(task_load: int, condition: Column) -> Column:
    """Return the number of blocks needed for the members of a region that satisfy `condition`."""
    num_members = count_if(condition)
    num_shingles = F.sum(when(condition, size("shingles")))
    min_blocks = least(ceil(num_members / MEMBERS_PER_BLOCK), lit(SMALL_REGION_BLOCKS))
    return least(greatest(ceil(num_shingles / task_load), min_blocks), num_members)


def _find_large_regions(members: DataFrame, task_load: int, level: int) -> DataFrame:
    """Return the regions too large for one task, with `blocks` and `pivots` (sorted by `oddness`).

    Members are hashed into buckets. The member with the lowest `oddness` in each bucket becomes a
    pivot, since it is the most likely to match many others.
    """
    bucket = pmod(xxhash64(lit(level), "node"), lit(NUM_PIVOTS))
    pivots = [
        F.min(when(bucket == i, struct("oddness", "node"))) for i in range(NUM_PIVOTS)
    ]
    regions = members.groupBy("region").agg(
        _blocks(task_load, lit(True)).alias("blocks"),
        sort_array(array_compact(array(*pivots)))["node"].alias("pivots"),
    )
    return regions.filter("blocks > 2")


def _place(members: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Assign the members of large regions to Voronoi cells by their distance to each pivot.

    `members` must have a `blocks` column. Adds `linked_pivots`, `is_settled` (linked to the first
    pivot, directly or through another pivot) and `cells`: the member's own cell, plus the earlier
    cells within the distance window.
    """
    pivot_ids = large.select("region", posexplode("pivots").alias("cell", "node"))
    first_pivot_distances = _pivot_distances(expr("pivots[0].shingles"), percent)
    pivots = (
        members.join(pivot_ids, ["region", "node"])
        .groupBy("region", "blocks")
        .agg(
            sort_array(collect_list(struct("cell", "node", "shingles"))).alias("pivots")
        )
        .withColumn("core", array_compact(first_pivot_distances["link"]))
        .selectExpr(
            "region", "pivots", "core", "explode(sequence(0, blocks - 1)) AS salt"
        )
    )
    salted = members.withColumn("salt", pmod(xxhash64("node"), col("blocks")))
    with_distances = frames.with_non_inlined_column(
        salted.join(pivots, ["region", "salt"]),
        "to",
        _pivot_distances(col("shingles"), percent),
    )
    distances = col("to.distance")
    min_distance = array_min(distances)
    candidates = sequence(lit(0), array_position(distances, min_distance) - 1)
    cells = F.filter(
        candidates,
        lambda cell: distances[cell] <= min_distance + _distance_window(percent),
    )
    return with_distances.select(
        "region",
        *_MEMBER_COLUMNS,
        array_compact("to.link").alias("linked_pivots"),
        arrays_overlap(array_compact("to.link"), "core").alias("is_settled"),
        cells.alias("cells"),
    )


def _pivot_distances(shingles: Column, percent: int) -> Column:
    """Return each pivot's Jaccard `distance` to `shingles` and, if they match, its node as `link`."""

    def compare_to_pivot(pivot: Column, intersection: Column) -> Column:
        overlap = size(intersection).cast("long")
        union_size = size(shingles) - overlap + size(pivot["shingles"])
        link = when(100 * overlap >= percent * union_size, pivot["node"])
        return struct((1 - overlap / union_size).alias("distance"), link.alias("link"))

    intersections = transform(
        "pivots", lambda pivot: array_intersect(shingles, pivot["shingles"])
    )
    return zip_with("pivots", intersections, compare_to_pivot)


def _evaluate_splits(assigned: DataFrame, task_load: int) -> DataFrame:
    """Return, per region, whether splitting prunes enough pairs, and block counts for tiling if not."""
    num_pairs = sum(
        count_if(array_contains("cells", cell)) ** 2 for cell in range(NUM_PIVOTS)
    )
    return assigned.groupBy("region").agg(
        (num_pairs <= MAX_SPLIT_RATIO * F.count("*") ** 2).alias("is_useful"),
        *_block_count_columns(task_load),
    )


def _block_count_columns(task_load: int) -> tuple[Column, Column]:
    return (
        _blocks(task_load, ~col("is_settled")).alias("open_blocks"),
        _blocks(task_load, col("is_settled")).alias("settled_blocks"),
    )


def _tile_regions(members: DataFrame) -> DataFrame:
    """Tile the regions that pivots cannot split, skipping pairs of two `is_settled` members."""
    node_hash = xxhash64("node")
    open_blocks = col("open_blocks")
    settled_block = open_blocks + pmod(node_hash, col("settled_blocks"))
    block = when(col("is_settled"), settled_block).otherwise(
        pmod(node_hash, open_blocks)
    )
    num_partners = open_blocks + when(col("is_settled"), 0).otherwise(
        col("settled_blocks")
    )
    return replicate_to_tiles(members, block, num_partners)


class _LocalSimilarityJoin:
    """In-memory similarity join that continues the recursive partitioning over one tile's rows."""

    def __init__(self, tile: pa.Table, percent: int):
        shingle_sets = tile["shingles"].combine_chunks()
        distinct, self.shingles = np.unique(
            shingle_sets.flatten().to_numpy(), return_inverse=True
        )
        self.sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        self.bounds = arrays.lengths_to_offsets(self.sizes)
        self.in_pivot = np.zeros(len(distinct), bool)
        self.component = np.where(
            tile["is_settled"].to_numpy(), len(tile), np.arange(len(tile))
        )
        self.percent = percent

    def links(self) -> Iterator[tuple[int, int]]:
        regions = [np.arange(len(self.sizes))]
        while regions:
            region = regions.pop()
            pivots, distances = [], []
            shingles = self._shingles_of(region)
            while len(pivots) < NUM_PIVOTS and len(
                candidates := self._open_members(region, pivots)
            ):
                pivots.append(candidates[len(pivots) * len(candidates) // NUM_PIVOTS])
                overlap, union_size = self._overlaps(pivots[-1], region, shingles)
                distances.append(1 - overlap / union_size)
                yield from self._connect(
                    pivots[-1], region[100 * overlap >= self.percent * union_size]
                )
            if len(self._open_members(region, pivots)):
                # Pivots have been compared with every member, so exclude them from the cells.
                is_non_pivot = ~np.isin(region, pivots)
                regions += self._split(
                    region[is_non_pivot], np.array(distances)[:, is_non_pivot]
                )

    def count(
        self, left: np.ndarray, right: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        """Sum the `copies` of each member's matches on the other side. Supports self-joins."""
        link_counts = np.zeros(len(copies), np.int64)
        shingles = self._shingles_of(right)
        is_self_join = np.array_equal(left, right)
        for member in left:
            overlap, union_size = self._overlaps(member, right, shingles)
            matches = right[100 * overlap >= self.percent * union_size]
            matches = matches[matches > member] if is_self_join else matches
            link_counts[member] += copies[matches].sum()
            link_counts[matches] += copies[member]
        return link_counts

    def _shingles_of(self, members: np.ndarray) -> np.ndarray:
        return self.shingles[
            arrays.expand_ranges(self.bounds[members], self.sizes[members])
        ]

    def _open_members(self, region: np.ndarray, pivots: list[int]) -> np.ndarray:
        """Return the non-pivot members outside the largest connected component.

        Every missing link has at least one endpoint among them.
        """
        non_pivots = np.setdiff1d(region, pivots, assume_unique=True)
        components = self.component[non_pivots]
        return non_pivots[components != np.bincount(components, minlength=1).argmax()]

    def _overlaps(
        self, pivot: int, region: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pivot_shingles = self.shingles[self.bounds[pivot] : self.bounds[pivot + 1]]
        starts = arrays.lengths_to_offsets(self.sizes[region])[:-1]
        self.in_pivot[pivot_shingles] = True
        overlap = np.add.reduceat(self.in_pivot[shingles], starts, dtype=np.int64)
        self.in_pivot[pivot_shingles] = False
        return overlap, self.sizes[region] + len(pivot_shingles) - overlap

    def _connect(self, pivot: int, matches: np.ndarray) -> Iterator[tuple[int, int]]:
        unconnected = matches[self.component[matches] != self.component[pivot]]
        if len(unconnected):
            components_to_merge, first_idx = np.unique(
                self.component[unconnected], return_index=True
            )
            self.component[np.isin(self.component, components_to_merge)] = (
                self.component[pivot]
            )
            yield from ((member, pivot) for member in unconnected[first_idx])

    def _split(self, region: np.ndarray, distances: np.ndarray) -> list[np.ndarray]:
        """Split `region` into overlapping cells, or keep it whole if replication is too costly."""
        is_candidate = np.arange(len(distances))[:, None] <= distances.argmin(axis=0)
        in_cell = is_candidate & (
            distances <= distances.min(axis=0) + _distance_window(self.percent)
        )
        sizes = in_cell.sum(axis=1)
        if (
            sizes.sum() > len(region)
            and (sizes**2).sum() > MAX_SPLIT_RATIO * len(region) ** 2
        ):
            return [region]
        return [region[mask] for mask in in_cell if mask.sum() > 1]
