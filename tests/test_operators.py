"""Tests for the generic operators against brute-force references on small, skewed datasets."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_distinct,
    spark_partition_id,
)

from funnelhouse.operators import components, ranking, skew
from funnelhouse.operators.compare import (
    Metric,
    as_double,
    compare_periods,
    exceeds_threshold,
)
from funnelhouse.operators.latest import (
    get_current_records,
    earliest_per_key,
    latest_per_key,
)
from funnelhouse.operators.temporal import asof_join, nearest_join
from funnelhouse.operators.totals import sum_by_key, crosstab, with_totals
from funnelhouse.session import cut_lineage
from tests.support.compare import get_shuffle_row_counts, collect_sorted_tuples

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


def random_skewed_key(chance: random.Random) -> str | None:
    return chance.choice(
        ["hot", "hot", "hot", None, *(f"k{chance.randrange(30)}",) * 4]
    )


def random_nullable_date(chance: random.Random) -> date | None:
    return (
        None
        if chance.random() < 0.1
        else date(2026, 7, 1) + timedelta(chance.randrange(25))
    )


def test_get_current_records_returns_entire_latest_version(spark):
    versions = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        ("", 1, "x"),
        (None, 9, "y"),
    ]
    df = spark.createDataFrame(versions, "id string, seq int, value string")
    assert collect_sorted_tuples(get_current_records(df, "id")) == [
        ("", 1, "x"),
        ("a", 2, None),
    ]


def test_latest_and_earliest_per_key_order_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", 1), ("a", 2), ("b", None)], "k string, t int"
    )
    assert collect_sorted_tuples(latest_per_key(df, ["k"], "t")) == [
        ("a", 2),
        ("b", None),
    ]
    assert collect_sorted_tuples(earliest_per_key(df, ["k"], "t")) == [
        ("a", 1),
        ("b", None),
    ]


def test_sum_by_key_matches_zero_filled_full_outer_join(spark):
    flags = spark.createDataFrame(
        [("a", True), ("a", False), ("a", None)], "k string, n boolean"
    )
    amounts = spark.createDataFrame(
        [("b", 2), ("b", 3), (None, 1)], "k string, total int"
    )
    keys = spark.createDataFrame([("c",)], "k string")
    expected = [("a", 1, 0), ("b", 0, 5), ("c", 0, 0), (None, 0, 1)]
    assert collect_sorted_tuples(sum_by_key(["k"], flags, amounts, keys)) == expected


def test_with_totals_computes_ratios_per_level_and_separates_keys_named_total(spark):
    data = [
        ("a", "Total", 10, 1),
        ("a", None, 30, 3),
        ("a", "x", 20, 0),
        ("Total", "x", 6, 2),
    ]
    df = spark.createDataFrame(
        data, "account string, campaign string, spend int, leads int"
    )
    totals = with_totals(
        df, ["account", "campaign"], "Total", ratios={"cpl": ("spend", "leads")}
    )
    assert collect_sorted_tuples(
        totals, "level", "account", "campaign", "spend", "cpl"
    ) == [
        (0, "Total", "x", 6, 3),
        (0, "a", "Total", 10, 10),
        (0, "a", "x", 20, None),
        (0, "a", None, 30, 10),
        (1, "Total", "Total", 6, 3),
        (1, "a", "Total", 60, 15),
        (2, "Total", "Total", 66, 11),
    ]


def test_crosstab_margins_count_distinct_contacts(spark):
    data = [("ada", "won", 1), ("ada", "won", 1), ("ada", "lost", 1), ("bo", "won", 1)]
    data += [
        ("bo", "won", 2),
        (None, "lost", 3),
        ("bo", "unlisted", 4),
        ("bo", None, 5),
    ]
    df = spark.createDataFrame(data, "owner string, status string, contact int")
    owners = spark.createDataFrame([("ada",), ("idle",)], "owner string")
    contact_count = count_distinct("contact")
    assert collect_sorted_tuples(
        crosstab(df, owners, col("status"), ["won", "lost", "open"], contact_count)
    ) == [
        ("ada", False, 1, 1, 0, 1),
        ("bo", False, 2, 0, 0, 2),
        ("idle", False, 0, 0, 0, 0),
        (None, False, 0, 1, 0, 1),
        (None, True, 2, 2, 0, 3),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [skew.salted_join, skew.replicated_join])
def test_salting_preserves_join_result_and_distributes_hot_key(
    spark, chance, configure, eager_salting, join, how
):
    configure(SHUFFLE_JOIN_CONF)
    df = spark.createDataFrame(
        [(random_skewed_key(chance), n) for n in range(600)], "k string, id int"
    )
    lookup = spark.createDataFrame(
        [("hot", 1), ("k1", 2), ("unused", 3), (None, 4)], "k string, v int"
    )
    joined = join(df, lookup, "k", spread_by="id", how=how)

    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(lookup, "k", how)
    )
    rows_per_partition = Counter(
        collect_sorted_tuples(joined.filter("k = 'hot'").select(spark_partition_id()))
    )
    assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()


def test_salted_join_handles_keys_beyond_hot_key_limit(
    spark, chance, eager_salting, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.createDataFrame(
        [(random_skewed_key(chance), n) for n in range(600)], "k string, id int"
    )
    lookup = df.select("k").distinct()
    assert skew.find_hot_keys(df, "k").count() == 2
    assert collect_sorted_tuples(
        skew.salted_join(df, lookup, "k", "id")
    ) == collect_sorted_tuples(df.join(lookup, "k"))


@pytest.mark.parametrize("guess", [None, [], ["k1", "unused", "unknown"]])
def test_heavy_hitter_join_matches_left_join_for_any_hot_keys(
    spark, chance, configure, eager_salting, guess
):
    configure(SHUFFLE_JOIN_CONF)
    df = spark.createDataFrame(
        [(random_skewed_key(chance), n) for n in range(600)], "k string, id int"
    )
    lookup = spark.createDataFrame(
        [("hot", 1), ("k1", 2), ("unused", 3), (None, 4)], ["k", "v"]
    )
    hot_keys = None if guess is None else spark.createDataFrame(zip(guess), "k string")
    joined = skew.heavy_hitter_join(df, lookup, "k", hot_keys)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(lookup, "k", "left")
    )


def test_heavy_hitter_join_does_not_shuffle_hot_or_null_keys(
    spark, configure, eager_salting
):
    configure(SHUFFLE_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"})
    keys = ["hot"] * 300 + ["hot, but unknown"] * 200 + [None] * 100 + ["rare", "stray"]
    df = spark.createDataFrame(enumerate(keys), "id int, k string")
    lookup = spark.createDataFrame([("hot", 1), ("rare", 2)], ["k", "v"])
    joined = skew.heavy_hitter_join(df, lookup, "k")
    assert len(joined.collect()) == len(keys)
    assert get_shuffle_row_counts(joined, "k", carrying="id") == [2]


def test_row_numbers_are_consecutive_across_hot_key_partitions(
    spark, chance, configure
):
    configure(SHUFFLE_JOIN_CONF)
    data = [
        (random_skewed_key(chance) or "z", chance.choice([1, 1, 1, 2, None]), n)
        for n in range(900)
    ]
    df = spark.createDataFrame(data, "k string, t int, id int")
    numbered = ranking.number_rows(df, "k", [asc_nulls_last("t"), asc("id")], "n")

    key_counts, expected = Counter(), []
    for key, _, row_id in sorted(
        data, key=lambda row: (row[1] is None, row[1], row[2])
    ):
        key_counts[key] += 1
        expected.append((row_id, key_counts[key]))
    assert collect_sorted_tuples(numbered, "id", "n") == sorted(expected)


def test_keep_top_labels_relabels_remainder_and_breaks_ties_by_name(spark):
    df = spark.createDataFrame(
        [("c", 5), ("b", 1), ("b", 1), ("a", 2)], "label string, n int"
    )
    relabeled = ranking.keep_top_labels(df, "label", "n", keep=2, rest="rest")
    assert collect_sorted_tuples(relabeled) == [
        ("a", 2),
        ("c", 5),
        ("rest", 1),
        ("rest", 1),
    ]


@pytest.fixture
def dated_sides(spark, chance):
    left = [
        (random_skewed_key(chance), random_nullable_date(chance), n) for n in range(300)
    ]
    key_date_pairs = dict.fromkeys(
        (random_skewed_key(chance), random_nullable_date(chance)) for _ in range(40)
    )
    right = [(key, day, n) for n, (key, day) in enumerate(key_date_pairs)]
    dfs = (
        spark.createDataFrame(left, "k string, day date, id int"),
        spark.createDataFrame(right, "k string, day date, match int"),
    )
    return left, right, dfs


def test_asof_join_matches_brute_force(dated_sides):
    left, right, dfs = dated_sides
    expected = []
    for key, day, row_id in left:
        candidates = [
            (d, m) for k, d, m in right if key and k == key and day and d and d <= day
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))
    assert collect_sorted_tuples(asof_join(*dfs, "k", "day"), "id", "match") == expected


def test_nearest_join_matches_brute_force(dated_sides):
    left, right, dfs = dated_sides
    expected = []
    for key, day, row_id in (row for row in left if row[1]):
        candidates = [
            (d is None, d and abs(d - day), d, m)
            for k, d, m in right
            if key and k == key
        ]
        expected.append((row_id, min(candidates)[-1] if candidates else None))
    assert (
        collect_sorted_tuples(nearest_join(*dfs, "k", "day"), "id", "match") == expected
    )


def brute_force_components(edges: list[tuple[str, str]]) -> list[tuple]:
    component_by_node: dict[str, set[str]] = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def test_connected_components_handles_hub_self_loops_and_duplicate_edges(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 40)
    edges = [
        (f"n{chance.randrange(300)}", f"n{chance.randrange(300)}") for _ in range(130)
    ]
    edges += [("hub", f"leaf{n}") for n in range(200)] + [
        ("alone", "alone"),
        *edges[:20],
    ]
    result = components.connected_components(
        spark.createDataFrame(edges, ["node", "neighbour"])
    )
    assert collect_sorted_tuples(
        result, "node", "component", "size"
    ) == brute_force_components(edges)


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        components, "cut_lineage", lambda df: writes.append(1) or cut_lineage(df)
    )
    chain = spark.range(50_000).selectExpr(
        "string(id) AS node", "string(id + 1) AS neighbour"
    )
    result = components.connected_components(chain)
    assert Counter(collect_sorted_tuples(result, "component", "size")) == {
        ("0", 50_001): 50_001
    }
    # Each iteration writes at most three tables and should shrink the chain to about a third.
    assert len(writes) <= 3 * math.log(50_000, 3)


def test_change_equal_to_threshold_does_not_exceed_it(spark):
    # In double precision, 100 * (0.07 - 0.06) is slightly greater than 1.
    totals = spark.createDataFrame(
        [("current", 7, 100), ("prior", 6, 100)], ["tag", "won", "n"]
    )
    metrics = {
        "rate": Metric("won", per="n"),
        "undefined": Metric("won", per="n - 100"),
    }
    result = compare_periods(totals, [], metrics).select(
        "metric",
        as_double("in_points").alias("points"),
        exceeds_threshold("in_points", 1).alias("beyond"),
        exceeds_threshold("in_points", 1, inclusive=True).alias("from"),
    )
    assert collect_sorted_tuples(result) == [
        ("rate", 1.0, False, True),
        ("undefined", None, None, None),
    ]
