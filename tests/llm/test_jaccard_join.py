from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.compute as pc
import pytest

from funnelhouse.llm import queries, voronoi
from funnelhouse.llm.jaccard_join import JaccardJoin
from funnelhouse.sources import files
from tests.llm.support import (
    documents,
    apply_random_edits,
    colliding_columns_preserved,
    random_text,
    min_component_ids,
    sql_rows,
    with_colliding_columns,
    split_words,
)


def shingles(text: str | None) -> set:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(
    sets: list[set], threshold_pct: int = 80
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def edge_case_corpus() -> list[str | None]:
    """Build texts with clusters around the similarity threshold, a long chain and a shared passage."""
    rng = random.Random(9)
    texts = [
        None,
        "",
        " ",
        "A b",
        "a\tB\n",
        "É b",
        "é b",
        "a b c d e",
        "a b c d e f",
        "x " * 9,
        "x " * 5,
    ]
    for n_words, n_edits, n_copies in [
        (100, 1, 60),
        (100, 2, 40),
        (60, 1, 20),
        (3_000, 30, 3),
    ]:
        base = random_text(rng, n_words)
        texts += [
            base,
            base.upper(),
            *(apply_random_edits(rng, base, n_edits) for _ in range(n_copies)),
        ]
    chain_words = random_text(rng, 400).split()
    passage = random_text(rng, 70)
    texts += [
        " ".join(chain_words[i : i + 94])
        for i in [*range(0, 200, 10), *range(201, 300, 10)]
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("task_load", [500_000, 800])
def test_groups_match_brute_force(spark, task_load):
    texts = edge_case_corpus()
    sets = [shingles(text) for text in texts]
    docs = documents(spark, enumerate(texts))
    rows = JaccardJoin(task_load=task_load).group(docs).sort("doc_id").collect()
    assert [row.n_shingles for row in rows] == [
        len(shingle_set) for shingle_set in sets
    ]
    assert [row.component_id for row in rows] == min_component_ids(
        range(len(sets)), brute_force_similar_pairs(sets)
    )


@pytest.mark.parametrize("task_load", [500_000, 2_000])
def test_link_counts_match_brute_force(spark, task_load):
    rows = list(enumerate(edge_case_corpus()))
    rows += rows[:20] + [(None, "one row, many times")] * 30 + [(-1, None)] * 3
    degrees = Counter(
        node
        for link in brute_force_similar_pairs([shingles(text) for _, text in rows])
        for node in link
    )
    docs = with_colliding_columns(documents(spark, rows), "n_links")
    result = JaccardJoin(task_load=task_load).group(docs, count_links=True).collect()
    actual = Counter((row.doc_id, row.n_links) for row in result)
    assert actual == Counter((doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows))
    assert colliding_columns_preserved(result)


def test_salting_regions_preserves_groups_and_link_counts(
    spark, monkeypatch, eager_salting
):
    monkeypatch.setattr(files, "fits_broadcast", lambda df: False)
    texts = edge_case_corpus()
    links = brute_force_similar_pairs([shingles(text) for text in texts])
    docs = documents(spark, enumerate(texts))
    rows = (
        JaccardJoin(task_load=2_000)
        .group(docs, count_links=True)
        .sort("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == min_component_ids(
        range(len(texts)), links
    )
    assert [row.n_links for row in rows] == list(
        np.bincount(np.ravel(links), minlength=len(texts))
    )


def test_production_settings_exercise_cells_windows_and_recursion(
    spark, tmp_path, monkeypatch
):
    original_link_regions = voronoi.link_regions
    original_split = voronoi._LocalSimilarityJoin._split
    root_regions = []
    splits = []

    def spy_link_regions(members, *args):
        root_regions.append(members.selectExpr("*", "false AS is_settled").toArrow())
        return original_link_regions(members, *args)

    def spy_split(join, region, distances):
        splits.append(original_split(join, region, distances))
        return splits[-1]

    # Heavily overlapping excerpts place documents on Voronoi cell boundaries.
    chain_words = random_text(random.Random(12), 500).split()
    texts = edge_case_corpus() + [
        " ".join(chain_words[i : i + 94]) for i in range(0, 400, 5)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(voronoi, "link_regions", spy_link_regions)
    rows = queries.near_duplicate_groups(spark, str(tmp_path)).sort("doc_id").collect()
    links = brute_force_similar_pairs([shingles(text) for text in texts])
    assert [row.component_id for row in rows] == min_component_ids(
        range(len(texts)), links
    )

    # The spy cannot observe calls on workers, so rerun the join on the same regions on the driver.
    monkeypatch.setattr(voronoi._LocalSimilarityJoin, "_split", spy_split)
    members = root_regions[0].sort_by([("oddness", "ascending"), ("node", "ascending")])
    links_after_split = 0
    for region in members["region"].unique():
        join = voronoi._LocalSimilarityJoin(
            members.filter(pc.field("region") == region), 80
        )
        splits_before = len(splits)
        links_after_split += sum(len(splits) > splits_before for _ in join.links())
    split_members = [np.concatenate(cells) for cells in splits if len(cells) > 1]
    assert links_after_split and any(
        len(indices) > len(set(indices)) for indices in split_members
    )


def test_long_texts_are_compared_without_truncation(spark):
    words = [f"w{n}" for n in range(300_000)]
    # Only the suffixes differ: replacing a tenth meets the threshold, replacing an eighth does not.
    texts = [
        words,
        [*words[:270_000], *words[:30_000][::-1]],
        [*words[:262_500], *words[::-8]],
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    rows = JaccardJoin().group(docs).drop("text").sort("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == [
        (299_996, n) for n in (0, 0, 2)
    ]


def test_links_sets_at_half_radius_from_pivot(spark):
    # Sets 1 and 2 are at Jaccard distance 0.1 from set 0 and 0.2 from each other.
    # Set 3 is just outside the radius of set 1.
    sets = [range(100), range(10, 100), range(90), range(89)]
    rows = [
        (0, bytes([n]), float(n), list(shingle_set), 10**n)
        for n, shingle_set in enumerate(sets)
    ]
    members = spark.createDataFrame(
        rows,
        "region long, node binary, oddness double, shingles array<long>, copies long",
    )
    link_counts = voronoi.count_links(members, 80, 500_000).sort("node").collect()
    assert [row.links for row in link_counts] == [1_110, 101, 1_011, 101]


@pytest.mark.parametrize("task_load", [500_000, 2_400])
def test_splitting_wide_region_preserves_connected_components(spark, task_load):
    rng = random.Random(10)
    starts = [1_000 * rng.randrange(6) + rng.randrange(120) for _ in range(260)]
    sets = [set(range(start, start + 100)) for start in starts]
    rows = [
        (0, bytes(divmod(n, 256)), rng.random(), sorted(shingle_set))
        for n, shingle_set in enumerate(sets)
    ]
    members = spark.createDataFrame(
        rows, "region long, node binary, oddness double, shingles array<long>"
    )
    result = voronoi.link_regions(members, 92, task_load).collect()
    links = [tuple(map(int.from_bytes, link)) for link in result]
    expected_links = brute_force_similar_pairs(sets, 92)
    assert {tuple(sorted(link)) for link in links if link[0] != link[1]} <= set(
        expected_links
    )
    assert min_component_ids(range(260), links) == min_component_ids(
        range(260), expected_links
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(11)
    first = random_text(rng, 200)
    second = random_text(rng, 200)
    rows = [
        (7, first),
        (3, apply_random_edits(rng, first, 1)),
        (None, first),
        (1, None),
        (2, None),
        (3, "own"),
    ]
    docs = with_colliding_columns(
        documents(spark, rows + [(None, second)] * 30), "component_id"
    )
    result = JaccardJoin().drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [rows[1], *rows[3:], (None, second)]
    )
    assert colliding_columns_preserved(result)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "A B"), (5, "c"), (None, None)]
    docs = with_colliding_columns(documents(spark, rows), "component_id", "n_shingles")
    result = JaccardJoin().group(docs).collect()
    actual = Counter((row.doc_id, row.n_shingles, row.component_id) for row in result)
    assert actual == {(5, 1, 5): 3, (None, 1, 5): 1, (None, 0, None): 1}
    assert colliding_columns_preserved(result)
    assert JaccardJoin().group(docs.limit(0)).collect() == []
    assert JaccardJoin().group(docs.limit(0), count_links=True).collect() == []


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, "near_duplicate_groups")
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )
