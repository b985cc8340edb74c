from __future__ import annotations

import dataclasses
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from funnelhouse.jobs.loading.increments import Increment, refresh_incrementally
from funnelhouse.sources import store as store_module
from funnelhouse.sources.layout import TableSpec
from tests.support.compare import physical_plan, collect_sorted_tuples
from tests.support.landing import JULY, JUNE

RECORDS_SPEC = TableSpec(
    name="records", key=("id",), columns="id string, value string, seq bigint"
)
LINKS_SPEC = TableSpec(
    name="links", key=("id",), content="value", columns=RECORDS_SPEC.columns
)
UNORDERED_SPEC = TableSpec(
    name="unordered", key=("id",), columns="id string, value string"
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), RECORDS_SPEC.columns)


@pytest.fixture
def large_table(spark, store):
    """Return a table that is much larger than the test batches and has one null key."""
    table = store.table(RECORDS_SPEC)
    ids_df = spark.range(0, 5000, 1, 1)
    table.replace(
        ids_df.selectExpr("string(nullif(id, 0)) id", "md5(string(id)) value", "5L seq")
    )
    return table


def test_unwritten_table_is_empty(store):
    table = store.table(RECORDS_SPEC)
    assert table.batches == []
    assert table.read().columns == ["id", "value", "seq"]
    assert table.read().count() == 0


def test_upsert_keeps_entire_row_with_highest_seq_regardless_of_arrival_order(
    store, rows
):
    table = store.table(RECORDS_SPEC)
    table.upsert(rows(("a", "first", 1), ("b", "newer", 9), ("c", "untouched", 1)))
    table.upsert(rows(("a", None, 2), ("b", "late and older", 3), ("d", "new", 4)))
    expected = [
        ("a", None, 2),
        ("b", "newer", 9),
        ("c", "untouched", 1),
        ("d", "new", 4),
    ]
    assert collect_sorted_tuples(table.read()) == expected


def test_last_write_wins_without_seq(store, rows):
    table = store.table(UNORDERED_SPEC)
    table.upsert(rows(("a", "first", 9)))
    snapshot_df = table.read()
    table.upsert(rows(("a", "second", 1)))
    assert collect_sorted_tuples(table.read()) == [("a", "second")]
    assert collect_sorted_tuples(snapshot_df) == [("a", "first")]


def test_empty_and_duplicate_batches_leave_rows_unchanged(store, rows):
    table = store.table(LINKS_SPEC)
    batch_df = rows(("a", "x", 1), ("a", "y", 1))
    for df in (batch_df, rows(), batch_df):
        table.upsert(df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(batch_df)


def test_upsert_conforms_batch_to_table_schema(spark, store):
    table = store.table(RECORDS_SPEC)
    table.upsert(
        spark.createDataFrame(
            [(7, "dropped", "a")], "seq int, unknown string, id string"
        )
    )
    assert collect_sorted_tuples(table.read()) == [("a", None, 7)]


def test_upsert_replaces_all_links_per_parent_and_tombstones_survive_compaction(
    store, rows
):
    table = store.table(LINKS_SPEC)
    initial_df = rows(("a", "x", 1), ("a", "y", 1), ("b", "x", 1), ("c", "x", 1))
    table.upsert(initial_df)
    table.upsert(rows(("a", "z", 2), ("b", None, 2)))
    table.compact()
    table.upsert(initial_df)
    assert collect_sorted_tuples(table.read()) == [("a", "z", 2), ("c", "x", 1)]


@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_failed_write_preserves_data_and_can_be_retried(store, rows, write):
    table = store.table(RECORDS_SPEC)
    batch_df = rows(("a", "new", 2), ("b", "new", 2))
    table.upsert(rows(("a", "stored", 1)))
    failing_df = batch_df.withColumn(
        "value", expr("IF(id = 'b', raise_error('stopped'), value)")
    )
    with pytest.raises(Exception, match="stopped"):
        getattr(table, write)(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", "stored", 1)]

    getattr(table, write)(batch_df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(batch_df)


def test_read_ignores_uncommitted_files(store, rows):
    table = store.table(RECORDS_SPEC)
    table.upsert(rows(("a", "stored", 1)))
    rows(("a", "half", 2)).write.parquet(f"{table.folder}/batch=2")
    assert collect_sorted_tuples(table.read()) == [("a", "stored", 1)]
    table.upsert(rows(("b", "later", 3)))
    assert collect_sorted_tuples(table.read()) == [
        ("a", "stored", 1),
        ("b", "later", 3),
    ]


def test_batches_are_readable_as_plain_parquet_partitions(spark, store, rows):
    table = store.table(RECORDS_SPEC)
    for seq in (1, 2):
        table.upsert(rows(("a", "v", seq)), mark=(seq,))
    assert collect_sorted_tuples(spark.read.parquet(table.folder), "batch", "seq") == [
        (1, 1),
        (2, 2),
    ]
    load_log_df = spark.read.parquet(f"{store.folder}/{store_module.LOAD_LOG}")
    assert collect_sorted_tuples(
        load_log_df, "table_name", "batch", "is_full", "mark"
    ) == [("records", 1, True, [1]), ("records", 2, False, [2])]


def test_compaction_preserves_rows_and_watermark_and_avoids_shuffle_on_read(
    store, rows
):
    table = store.table(RECORDS_SPEC)
    for seq in range(3):
        table.upsert(rows(("a", "v", seq), (f"k{seq}", "v", seq)), mark=(seq, 7))
    rows_before = collect_sorted_tuples(table.read())
    assert table.superseded_folders() == []

    for _ in range(2):
        table.compact()
    assert (collect_sorted_tuples(table.read()), table.batches, table.mark) == (
        rows_before,
        [4],
        (2, 7),
    )
    assert "Exchange" not in physical_plan(table.read())
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True
    ] * 6


def test_replace_writes_rows_in_declared_sort_order(store, rows):
    table = store.table(dataclasses.replace(RECORDS_SPEC, sorted_by="value"))
    table.replace(rows(("a", "z", 1), ("b", "x", 1), ("c", "y", 1)).coalesce(1))
    assert [row.value for row in table.read().collect()] == ["x", "y", "z"]


def test_upsert_key_matching_is_null_safe(large_table, rows):
    large_table.upsert(
        rows(("1", "new", 6), ("2", "older", 4), (None, "new", 6)).coalesce(1)
    )
    assert large_table.read().count() == 5000
    assert collect_sorted_tuples(large_table.read().filter("seq != 5")) == [
        ("1", "new", 6),
        (None, "new", 6),
    ]


def test_increment_lists_removed_and_added_rows(large_table, rows):
    large_table.upsert(
        rows(("1", "new", 6), ("2", "older", 4), ("x", "new", 1)).coalesce(1)
    )
    large_table.upsert(rows(("1", "newest", 7)).coalesce(1))
    changes = collect_sorted_tuples(
        Increment(large_table, seen=1).moves(), "id", "seq", "sign"
    )
    assert changes == [("1", 5, -1), ("1", 7, 1), ("x", 1, 1)]
    assert Increment(large_table, seen=3).moves().count() == 0


def test_derived_table_is_rebuilt_only_after_source_is_replaced(
    store, large_table, rows
):
    target = store.table(UNORDERED_SPEC)

    def refresh_target() -> bool:
        return refresh_incrementally(
            target, [large_table], (), large_table.read, Increment.rows
        )

    assert refresh_target() and not refresh_target()
    large_table.upsert(rows(("1", "new", 6)).coalesce(1))
    assert refresh_target() and target.batches == [1, 2]
    large_table.replace(large_table.read().filter("id != '2'"))
    assert refresh_target() and target.batches == [3]
    assert collect_sorted_tuples(target.read()) == collect_sorted_tuples(
        large_table.read().drop("seq")
    )


def test_source_compaction_forces_rebuild_only_if_target_is_stale(store, rows):
    source = store.table(RECORDS_SPEC)
    target = store.table(UNORDERED_SPEC)

    def refresh_and_get_batches() -> list[int]:
        refresh_incrementally(target, [source], (), source.read, Increment.rows)
        assert collect_sorted_tuples(target.read()) == collect_sorted_tuples(
            source.read().drop("seq")
        )
        return target.batches

    for seq in (1, 2, 3):
        source.upsert(rows(("a", f"v{seq}", seq), (f"k{seq}", "v", seq)))
        assert refresh_and_get_batches() == list(range(1, seq + 1))
        source.compact()
    assert refresh_and_get_batches() == [1, 2, 3]
    assert collect_sorted_tuples(target.last_write()) == [("a", "v3"), ("k3", "v")]

    source.upsert(rows(("a", "unseen", 4)))
    source.compact()
    assert refresh_and_get_batches() == [4]


def test_upsert_triggers_compaction_at_max_batches(spark, large_table, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_BATCHES", 5)
    for n in range(6):
        large_table.upsert(
            spark.range(n, n + n % 2, 1, 1).selectExpr("string(id) id", "6L seq")
        )
    assert large_table.batches == [6, 7, 8]
    assert collect_sorted_tuples(large_table.read().groupBy("seq").count()) == [
        (5, 4997),
        (6, 3),
    ]


def test_record_moved_between_month_partitions_is_not_duplicated(spark, store):
    spec = TableSpec(
        name="dated", key=("id",), columns="id int, day date, seq int", dated_by="day"
    )
    table = store.table(spec)
    may = date(2026, 5, 1)
    july = JULY.until
    table.replace(
        spark.createDataFrame([(1, may, 1), (2, may, 9), (3, None, 1)], spec.columns)
    )
    table.upsert(spark.createDataFrame([(1, july, 2), (2, july, 2)], spec.columns))
    for _ in range(2):
        assert collect_sorted_tuples(table.read()) == [
            (1, july, 2),
            (2, may, 9),
            (3, None, 1),
        ]
        assert collect_sorted_tuples(
            table.read(JULY).filter(JULY.has_day("day")), "id"
        ) == [(1,)]
        assert collect_sorted_tuples(
            table.read(JUNE).filter(col("day") == may), "id"
        ) == [(2,)]
        assert re.search(
            r"PartitionFilters: \[[^]]*month", physical_plan(table.read(JULY))
        )
        table.compact()


def test_read_prunes_tombstone_partition(store, rows):
    table = store.table(LINKS_SPEC)
    table.replace(rows(("a", "x", 1), ("b", None, 1)))
    assert re.search(r"PartitionFilters: \[[^]]*withdrawn", physical_plan(table.read()))
