"""Load landed feeds into the stored warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, current_timestamp, inline, lit, struct

from funnelhouse.jobs.loading import derived
from funnelhouse.jobs.loading.scopes import Batch, LoadScope
from funnelhouse.model import tables
from funnelhouse.model.catalog import Catalog
from funnelhouse.model.tables import FeedTable
from funnelhouse.model.warehouse import StoredWarehouse
from funnelhouse.operators.observe import QualityObserver
from funnelhouse.operators.totals import single_row_df
from funnelhouse.periods import Period
from funnelhouse.session import run_concurrently
from funnelhouse.sources import feeds
from funnelhouse.sources.feeds import Feeds
from funnelhouse.sources.layout import TableSpec
from funnelhouse.sources.store import Store

build_audited_rows = logging.getLogger(__name__)

# The steps that failed in the last refresh.
LOAD_FAILURES = TableSpec(
    name="log_load_failures",
    key=("table_name",),
    columns="table_name string, error string, failed_at timestamp",
)


def refresh(
    landing: Feeds,
    store: Store,
    scope: LoadScope,
    rollup_period: Period | None = None,
    specs: Sequence[FeedTable] = tables.FEED_TABLES,
) -> dict[str, Exception]:
    """Run a full, incremental or date-range load according to `scope`, and return any failures.

    Feed tables load concurrently, followed by the timeline and the bridge, and finally the daily
    rollup over `rollup_period` (the full history by default). A failed step leaves its table
    unchanged, is recorded in `LOAD_FAILURES` and does not block other steps, although nothing is
    derived from a table that has never been loaded. It is safe to rerun after any interruption.
    """
    load_table = partial(
        _load_table, landing, store, scope, _make_batch_cache(landing, scope)
    )
    stages = [
        {spec.name: partial(load_table, spec) for spec in specs},
        {
            tables.TIMELINE.name: partial(derived.refresh_timeline, store),
            tables.BRIDGE.name: partial(derived.refresh_bridge, store),
        },
        {
            tables.DAILY_KPIS.name: partial(
                derived.refresh_daily_kpis, store, rollup_period
            )
        },
    ]
    failures: dict[str, Exception] = {}
    for steps in stages:
        failures |= _run_steps(store.spark, steps)
    _log_failures(store, failures)
    return failures


def load(
    landing: Feeds,
    store: Store,
    specs: Sequence[FeedTable],
    scope: LoadScope | None = None,
) -> StoredWarehouse:
    """Load only the given tables, concurrently, and raise if any of them fails."""
    scope = scope or LoadScope()
    load_table = partial(
        _load_table, landing, store, scope, _make_batch_cache(landing, scope)
    )
    run_concurrently(store.spark, load_table, specs)
    return StoredWarehouse(store)


def watched_rows(
    spec: FeedTable, raw_df: DataFrame, open_catalog: Callable[[], Catalog]
) -> tuple[DataFrame, list[QualityObserver]]:
    """Build a table's rows for a batch, with a raw data quality observer for a feed's main table."""
    if spec not in tables.RECORD_TABLES.get(spec.feed, ())[:1]:
        return spec.build(raw_df, open_catalog), []
    observer = QualityObserver(spec.feed, raw_df, [feeds.id_rule(spec.feed)])
    return spec.build(observer.rows, open_catalog), [observer]


def _make_batch_cache(landing: Feeds, scope: LoadScope) -> Callable[..., Batch]:
    """Return a thread-safe function that computes each batch once per feed and watermark."""
    locks = {feed: Lock() for feed in feeds.SCHEMAS}
    get_cached_batch = cache(
        lambda feed, watermark: scope.batch(feed, landing.read(feed), watermark)
    )

    def get_batch(feed: str, watermark: tuple[int, ...]) -> Batch:
        with locks[feed]:
            return get_cached_batch(feed, watermark)

    return get_batch


def _load_table(
    landing: Feeds,
    store: Store,
    scope: LoadScope,
    batch_of: Callable[..., Batch],
    spec: FeedTable,
) -> None:
    table = store.table(spec)
    should_overwrite = scope.replaces_tables or not table.batches
    raw_df, watermark = batch_of(spec.feed, table.mark)
    if should_overwrite or not raw_df.isEmpty():
        # The catalog always arrives as a full snapshot.
        write = (
            table.replace
            if should_overwrite or spec.feed == feeds.CATALOG
            else table.upsert
        )
        rows, observers = watched_rows(
            spec, raw_df, lambda: Catalog(landing.read(feeds.CATALOG))
        )
        write(rows, watermark, *observers)


def _run_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], object]]
) -> dict[str, Exception]:
    def try_run_step(name: str) -> Exception | None:
        try:
            steps[name]()
        except Exception as error:
            build_audited_rows.exception("Could not refresh %s", name)
            return error
        return None

    errors = run_concurrently(spark, try_run_step, steps)
    return {name: error for name, error in zip(steps, errors) if error is not None}


def _log_failures(store: Store, failures: Mapping[str, Exception]) -> None:
    table = store.table(LOAD_FAILURES)
    if not failures and table.mark == (0,):
        return
    entries = [struct(lit(name), lit(str(error))) for name, error in failures.items()]
    failure_array = array(*entries).cast(
        "array<struct<table_name string, error string>>"
    )
    rows = single_row_df(store.spark).select(
        inline(failure_array), current_timestamp().alias("failed_at")
    )
    table.replace(rows, mark=(len(failures),))
