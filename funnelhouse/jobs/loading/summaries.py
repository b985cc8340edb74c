"""Load summary metrics, computed from the tables written to the store."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from funnelhouse.functions.dates import start_of_day
from funnelhouse.model import tables
from funnelhouse.model.tables import RECORD_TABLES
from funnelhouse.operators.observe import RuleResult
from funnelhouse.operators.totals import (
    sum_by_key,
    explode_labels,
    single_row_df,
    stack,
)
from funnelhouse.sources.feeds import Feeds
from funnelhouse.sources.layout import TableSpec
from funnelhouse.sources.store import Store, Table


def count_table_rows(store: Store, specs: Sequence[TableSpec]) -> DataFrame:
    """Return `table_name` and `row_count` per table, with 0 for empty or unwritten tables."""
    names_df = single_row_df(store.spark).select(
        explode_labels(s.name for s in specs).alias("table_name")
    )
    table_dfs = [
        store.table(spec)
        .read()
        .selectExpr(f"'{spec.name}' AS table_name", "true AS row_count")
        for spec in specs
    ]
    return sum_by_key(["table_name"], names_df, *table_dfs)


def get_stored_metrics(store: Store) -> list[DataFrame]:
    """Return DataFrames that sum to the main tables' current row counts and the rollup totals."""
    specs_by_metric = {
        "contacts": tables.CONTACTS,
        "opportunities": tables.OPPORTUNITIES,
        "messages": tables.MESSAGES,
        "stage_observations": tables.TIMELINE,
        "bridge_links": tables.BRIDGE,
    }
    count_dfs = [
        store.table(s).read().selectExpr(f"true AS {name}")
        for name, s in specs_by_metric.items()
    ]
    kpi_cols = (
        "total_leads",
        "bookings",
        "shows",
        "won_value",
        "ad_spend",
        "web_sessions",
    )
    return [*count_dfs, store.table(tables.DAILY_KPIS).read().select(*kpi_cols)]


def assign_first_seen_run(
    landing: Feeds, feed_names: Iterable[str], cutoffs: Sequence[date]
) -> DataFrame:
    """Assign each deduplicated landed row the first `run_no` whose cutoff follows its pull time."""
    cutoff_flags = (
        (col("pulled_at") >= start_of_day(cutoff)).cast("int") for cutoff in cutoffs
    )
    run_no = sum(cutoff_flags, lit(1)).alias("run_no")
    feed_dfs = (
        landing.read(f).select(lit(f).alias("feed"), "seq", run_no) for f in feed_names
    )
    return stack(*feed_dfs).groupBy("feed", "seq").agg(F.min("run_no").alias("run_no"))


def get_latest_batches(store: Store, specs: Iterable[TableSpec]) -> dict[str, int]:
    """Return each table's latest batch number, as a baseline for detecting later writes."""
    return {spec.name: store.table(spec).last_batch for spec in specs}


def get_latest_findings(store: Store, specs: Iterable[TableSpec]) -> DataFrame:
    """Return data quality results from each table's last load, per `subject` (feed or table)."""
    batch_keys = [
        f"{name}/{batch}" for name, batch in get_latest_batches(store, specs).items()
    ]
    is_latest = concat_ws("/", "table_name", "batch").isin(batch_keys)
    return store.findings().filter(is_latest).select(*RuleResult._fields)


def count_merge_outcomes(
    stored_df: DataFrame, loaded_df: DataFrame, feed_names: Sequence[str]
) -> DataFrame:
    """Count rows inserted, replaced and kept per feed when merging `loaded_df` into `stored_df`."""
    join_keys = ["feed", "record_id"]
    batch_df = loaded_df.withColumnRenamed("seq", "new_seq")
    totals_df = sum_by_key(
        ["feed"],
        single_row_df(stored_df.sparkSession).select(
            explode_labels(feed_names).alias("feed")
        ),
        stored_df.selectExpr("feed", "true AS rows_before"),
        batch_df.selectExpr("feed", "true AS offered"),
        stored_df.join(batch_df, join_keys).selectExpr(
            "feed", "true AS known", "new_seq > seq AS replaced"
        ),
    )
    return totals_df.selectExpr(
        "feed",
        "rows_before",
        "offered - known AS inserted",
        "replaced",
        "rows_before - replaced AS kept",
        "rows_before + offered - known AS rows_after",
    )


def snapshot_stored_records(store: Store, feed_names: Sequence[str]) -> DataFrame:
    """Snapshot `feed`, `record_id` and `seq` of the stored records, unaffected by later loads."""
    return _union_feed_records(store, feed_names, Table.read)


def get_loaded_records(
    store: Store, feed_names: Sequence[str], previous_batches: Mapping[str, int]
) -> DataFrame:
    """Return `feed`, `record_id` and `seq` written by the single load since `previous_batches`."""

    def read_new_records(table: Table) -> DataFrame:
        df = table.spec.without_withdrawals(table.last_write())
        return (
            df if table.last_batch > previous_batches[table.spec.name] else df.limit(0)
        )

    return _union_feed_records(store, feed_names, read_new_records)


def _union_feed_records(
    store: Store, feed_names: Sequence[str], read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    record_dfs = [
        read_table(store.table(spec)).selectExpr(
            f"'{feed}' feed", f"{spec.key[0]} record_id", "seq"
        )
        for feed in feed_names
        for spec in RECORD_TABLES[feed]
    ]
    return stack(*record_dfs)
