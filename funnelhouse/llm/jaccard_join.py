"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

This uses the metric-space join in `voronoi`. Starting with the whole corpus as one region does not
work: unrelated documents are all at distance 1 from every pivot, so each iteration would split off
only a few. Root regions are therefore built by blocking on the rare shingles from `shingles`. Each
shingle's pivot is the document with the lowest `oddness` that contains it, and a document joins the
neighbourhood of every pivot whose shingle it probes. Linked documents always share a neighbourhood.
A root region is one large neighbourhood or several small ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from funnelhouse.functions.columns import named
from funnelhouse.llm import frames, voronoi
from funnelhouse.llm.shards import Shards, build_keyed_texts
from funnelhouse.llm.shingles import build_document_profiles
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.skew import find_hot_keys, salted_join
from funnelhouse.operators.totals import sum_by_key

# Small neighbourhoods are batched into root regions of about this size to share one Python call.
REGION_MEMBERS = 32


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose `width`-word shingle sets have at least `percent`% Jaccard similarity.

    `task_load` is the size, in shingles, at which a region is split across multiple tasks. It does
    not affect the results.

    Texts are tokenized on ASCII whitespace without truncation, and only A-Z are lowercased. A text
    with fewer than `width` words is a single shingle. Null or blank texts have no shingles and are
    never linked. Duplicate rows are linked like any other copies, and null ids sort last. Empty
    input produces empty output. Output columns overwrite existing columns of the same name; all
    other columns are preserved.
    """

    width: int = 5
    percent: int = 80
    task_load: int = 500_000
    doc_id: str = "doc_id"
    text: str = "text"

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def group(self, docs_df: DataFrame, count_links: bool = False) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest id in the row's connected component.

        `count_links` also adds `n_links`, the number of other rows linked directly. Grouping needs
        only enough links to connect each component, whereas exact counts take quadratic time in a
        large, loosely connected one.
        """
        groups_df = self._groups(docs_df, count_links).drop("is_first")
        return frames.join_results(
            docs_df, frames.row_key(self.doc_id, self.text), groups_df
        )

    def drop_near_duplicates(self, docs_df: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, also dropping exact duplicate rows."""
        key_col = frames.unused_column_name(docs_df, "key")
        groups_df = self._groups(docs_df, count_links=False)
        canonical_df = groups_df.filter("is_first").select(col("key").alias(key_col))
        keyed_df = docs_df.withColumn(key_col, frames.row_key(self.doc_id, self.text))
        return (
            keyed_df.dropDuplicates([key_col])
            .join(canonical_df, key_col, "semi")
            .drop(key_col)
        )

    @frames.materialized
    def _groups(self, docs_df: DataFrame, count_links: bool) -> DataFrame:
        """Return the `group` columns per row `key`, with `is_first` flagging canonical rows."""
        shards = Shards.deal(*build_keyed_texts(docs_df, self.doc_id, self.text), "key")
        profiles_df = frames.materialize(
            build_document_profiles(shards, self.width, self.percent)
        )
        # From here on, documents with identical shingle sets are treated as a single node.
        neighbours_df = _build_neighbourhoods(
            profiles_df.dropna(subset="node"), self.percent
        )
        regions_df = _assign_root_regions(
            frames.materialize(neighbours_df), self.task_load
        )
        members_df = frames.materialize(
            regions_df.join(_deduplicate_shingle_sets(profiles_df), "node")
        )
        links_df = frames.materialize(
            voronoi.link_regions(members_df, self.percent, self.task_load)
        )
        components_df = frames.materialize(
            connected_components(links_df).select("node", "component")
        )

        doc_nodes_df = profiles_df.selectExpr(
            "key", "id", "n_shingles", "ifnull(node, key) AS node"
        )
        doc_components_df = frames.materialize(
            doc_nodes_df.distinct()
            .join(components_df, "node", "left")
            .selectExpr(
                "key", "id", "n_shingles", "ifnull(component, node) AS component"
            )
        )
        canonical_doc = F.min(
            struct(isnull("id").alias("has_no_id"), "id", "key")
        ).alias("first")
        canonical_df = frames.materialize(
            doc_components_df.groupBy("component").agg(canonical_doc)
        )
        groups_df = salted_join(
            doc_components_df, canonical_df, "component", spread_by="key"
        ).selectExpr(
            "key",
            "n_shingles",
            "first.id AS component_id",
            "first.key = key AS is_first",
        )
        if not count_links:
            return groups_df
        link_counts_df = self._link_counts(docs_df, profiles_df, components_df)
        return groups_df.join(link_counts_df, "key", "left").fillna({"n_links": 0})

    def _link_counts(
        self, docs_df: DataFrame, profiles_df: DataFrame, components_df: DataFrame
    ) -> DataFrame:
        """Compute `n_links` within each component for every row `key` that has shingles."""
        key_counts_df = docs_df.groupBy(
            frames.row_key(self.doc_id, self.text).alias("key")
        ).count()
        nodes_df = profiles_df.filter("n_shingles > 0").selectExpr(
            "key", "ifnull(node, key) AS node"
        )
        doc_nodes_df = frames.materialize(
            nodes_df.distinct().join(key_counts_df, "key")
        )
        copies_df = frames.materialize(
            doc_nodes_df.groupBy("node").agg(F.sum("count").alias("copies"))
        )

        regions_df = copies_df.join(
            components_df.withColumnRenamed("component", "region"), "node"
        )
        members_df = frames.materialize(
            regions_df.join(_deduplicate_shingle_sets(profiles_df), "node")
        )
        link_counts_df = voronoi.count_links(members_df, self.percent, self.task_load)
        totals_df = sum_by_key(
            ["node"],
            link_counts_df,
            copies_df.selectExpr("node", "copies - 1 AS links"),
        )
        return doc_nodes_df.join(frames.materialize(totals_df), "node").selectExpr(
            "key", "links AS n_links"
        )


def _deduplicate_shingle_sets(profiles_df: DataFrame) -> DataFrame:
    candidates_df = profiles_df.dropna(subset="node")
    return candidates_df.select("node", "oddness", "shingles").dropDuplicates(["node"])


def _assign_root_regions(neighbours_df: DataFrame, task_load: int) -> DataFrame:
    """Return (`region`, `node`) rows, bucketing whole small neighbourhoods into shared regions."""
    is_large = (count("*") > REGION_MEMBERS) | (
        F.sum("n_shingles") > task_load / REGION_MEMBERS
    )
    large_df = (
        neighbours_df.groupBy("region")
        .agg(is_large.alias("is_large"))
        .filter("is_large")
    )
    flagged_df = voronoi.join_region_metadata(
        neighbours_df, frames.materialize(large_df), "left"
    )
    # Bucket ids are negative so they cannot collide with neighbourhood ids.
    bucket_id = -1 - pmod(
        xxhash64("region"), lit(neighbours_df.count() // REGION_MEMBERS + 1)
    )
    region = when(col("is_large"), col("region")).otherwise(bucket_id)
    return flagged_df.select(region.alias("region"), "node").distinct()


def _build_neighbourhoods(candidates_df: DataFrame, percent: int) -> DataFrame:
    """Return (`region`, `node`, `n_shingles`) rows in which any two linked nodes share a region."""
    nodes_df = candidates_df.select(
        "node", "n_shingles", "oddness", "probes"
    ).dropDuplicates(["node"])
    # Pack oddness and a hash tie-breaker into one sort key, which doubles as the pivot's region id.
    oddness_bits = shiftleft(floor(col("oddness") * 1_000), 52)
    sort_key = oddness_bits + shiftrightunsigned(xxhash64("node"), 12)
    size = col("n_shingles")
    # Length filter: a larger set misses the threshold even if every non-unique shingle matches.
    max_match_size = (
        F.round(size * (1 - col("oddness"))) * (100 + percent) / percent - size
    )
    probes_df = nodes_df.select(
        "node",
        size,
        *named(merit=sort_key, largest=max_match_size, probe=explode("probes")),
    )
    pivots_df = probes_df.groupBy("probe").agg(
        *named(region=F.min("merit"), smallest=F.min(size), holders=count("*"))
    )
    shared_probes_df = frames.materialize(pivots_df.filter("holders > 1"))
    hot_keys = find_hot_keys(shared_probes_df, "probe", F.sum("holders"))
    joined_df = salted_join(
        probes_df, shared_probes_df, "probe", spread_by="node", hot=hot_keys
    )
    return (
        joined_df.filter("smallest <= ceil(largest)")
        .select("region", "node", size)
        .distinct()
    )
