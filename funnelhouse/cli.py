"""Command-line interface for loading and maintaining the warehouse and exporting reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from funnelhouse import defaults
from funnelhouse.functions.classes import REGIONS
from funnelhouse.functions.dates import GRAINS, UTC
from funnelhouse.jobs.exchange import uploads
from funnelhouse.jobs.exchange.requests import ReportRequest, export_reports
from funnelhouse.jobs.loading import derived, intake, scopes
from funnelhouse.jobs.loading.refresh import load, refresh
from funnelhouse.jobs.upkeep import audit, refetch, writeback
from funnelhouse.model import tables
from funnelhouse.model.regional import RegionalWarehouse
from funnelhouse.model.warehouse import (
    StoredWarehouse,
    Warehouse,
    open_feeds,
    open_store,
)
from funnelhouse.operators.periods import PeriodTable
from funnelhouse.periods import PRESETS, Period
from funnelhouse.plans.registry import REPORTS
from funnelhouse.session import build_session, run_concurrently
from funnelhouse.sources import feeds
from funnelhouse.sources.deliveries import KNOWN_FEEDS
from funnelhouse.sources.exports import export
from funnelhouse.sources.feeds import Feeds
from funnelhouse.sources.sheets import read_sheets
from funnelhouse.sources.store import Store, Table
from funnelhouse.streaming.ingest import StreamingIngest


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelhouse").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.run(options)


def _run_refresh(options: argparse.Namespace) -> int:
    """Load feeds from the landing zone into the store, incrementally by default."""
    if options.full:
        scope = scopes.FullRefreshScope()
    else:
        scope = (
            scopes.DateRangeScope(options.range)
            if options.range
            else scopes.CatchUpScope()
        )
    return 1 if refresh(*_open_feeds_and_store(options), scope) else 0


def _run_stream(options: argparse.Namespace) -> int:
    """Upsert files as they arrive and refresh the timeline, bridge and daily KPI tables."""
    landing, store = _open_feeds_and_store(options)
    load(landing, store, tables.get_tables_for_feeds(feeds.CATALOG))

    ingest = StreamingIngest(
        store,
        [spec for spec in tables.FEED_TABLES if spec.feed != feeds.CATALOG],
        scopes.NO_LOOKBACK if options.backfill else scopes.LookbackScope(),
        after_batch=[
            derived.refresh_timeline,
            derived.refresh_bridge,
            derived.refresh_daily_kpis,
        ],
    )
    streams = {
        feed: landing.stream(feed, options.files_per_batch) for feed in ingest.feeds
    }
    ingest.start(
        streams, f"{options.store}/work_stream", options.every
    ).awaitTermination()
    return 0


def _run_intake(options: argparse.Namespace) -> int:
    """Ingest JSON pages and CSV uploads from a file or folder, quarantining invalid ones."""
    ingest_log = intake.ingest_files(
        Store(build_session(), options.store), options.path, options.feed
    )
    for status, count in sorted(ingest_log.groupBy("status").count().collect()):
        print(f"{status:14}{count}")
    return 0


def _run_compact(options: argparse.Namespace) -> int:
    """Compact each table into a single batch so that reports can read it without a shuffle."""
    store = Store(build_session(), options.store)
    run_concurrently(
        store.spark, Table.compact, map(store.table, tables.UPSERTED_TABLES)
    )
    return 0


def _run_upkeep(options: argparse.Namespace) -> int:
    """Write CRM source updates, the refetch list and audit findings to the store after a load."""
    landing, store = _open_feeds_and_store(options)
    wh, today = StoredWarehouse(store), options.today
    writeback.sync_sources(wh, store, writeback.get_sync_period(store, today))
    if options.backfill:
        writeback.backfill_sources(wh, store)
    refetch.write_refetch_list(wh, store, today)
    store.table(audit.FINDINGS).replace(audit.audit(landing, wh))
    if options.feed_format == "json":
        intake.quarantine_malformed_lines(landing, store)
    return 0


def _run_report(options: argparse.Namespace) -> int:
    """Export reports by name, each to its own new folder under --out."""
    wh = _open_warehouse(options)
    if options.complete_attribution:
        wh = wh.with_complete_attribution()
    if options.region:
        wh = RegionalWarehouse(wh, options.region)
    presets = options.preset or ["custom" if options.range else "last_30_days"]
    request = ReportRequest(
        presets, options.today, options.range, options.exchange_rate
    )
    if options.calendar:
        periods = wh.spark.read.csv(options.calendar, header=True, escape='"')
        request = replace(request, calendar=PeriodTable.of(wh.spark, periods))
    elif options.each:
        buckets = Period.covering(request.periods().values()).split(options.each)
        request = replace(request, calendar=PeriodTable.of(wh.spark, buckets))
    return (
        1
        if export_reports(
            wh, options.names, request, options.out, options.format
        ).errors
        else 0
    )


def _run_reconcile(options: argparse.Namespace) -> int:
    """Reconcile the email lists in a CSV file or folder against the CRM."""
    wh = _open_warehouse(options)
    lines = read_sheets(wh.spark, options.path)
    if options.sources:
        uploads.export_list_sources(wh, lines, options.sources, options.out)
    else:
        uploads.export_reconciliation(wh, lines, options.out)
    return 0


def _run_compare(options: argparse.Namespace) -> int:
    """Unpivot the wide reports in a CSV file or folder into rows by metric and period."""
    export(
        uploads.unpivot_reports(read_sheets(build_session(), options.path)),
        options.out,
        "csv",
    )
    return 0


def _run_list(options: argparse.Namespace) -> int:
    """List the reports."""
    for name, report in REPORTS.items():
        print(f"{name:28} {report.__doc__.splitlines()[0]}")
    return 0


def _open_feeds_and_store(options: argparse.Namespace) -> tuple[Feeds, Store]:
    spark = build_session()
    return Feeds(spark, options.landing, options.feed_format), Store(
        spark, options.store
    )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    if options.store:
        return open_store(build_session(), options.store)
    return open_feeds(build_session(), options.landing, options.feed_format)


def _period(text: str) -> Period:
    since, _, until = text.partition("..")
    return Period(date.fromisoformat(since), date.fromisoformat(until))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    common_parser.add_argument(
        "--feed-format", choices=("parquet", "orc", "json"), default="parquet"
    )

    load_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    load_parser.add_argument("--landing", required=True, help="the folder of raw feeds")
    load_parser.add_argument(
        "--store", required=True, help="the folder of warehouse tables"
    )

    read_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    source_group = read_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="read loaded tables")
    source_group.add_argument("--landing", help="read the raw feeds")
    read_parser.add_argument("--out", required=True)

    command = subparsers.add_parser(
        "refresh", parents=[load_parser], help=_run_refresh.__doc__
    )
    command.set_defaults(run=_run_refresh)
    scope_group = command.add_mutually_exclusive_group()
    scope_group.add_argument("--full", action="store_true", help="rebuild every table")
    scope_group.add_argument(
        "--range", type=_period, metavar="SINCE..UNTIL", help="reload these days"
    )

    command = subparsers.add_parser(
        "stream", parents=[load_parser], help=_run_stream.__doc__
    )
    command.set_defaults(run=_run_stream)
    command.add_argument(
        "--every", help="such as '10 minutes'; without it, stop once caught up"
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--backfill", action="store_true", help="accept restatements of any age"
    )

    command = subparsers.add_parser("intake", help=_run_intake.__doc__)
    command.set_defaults(run=_run_intake)
    command.add_argument("path")
    command.add_argument(
        "--store", required=True, help="the folder of warehouse tables"
    )
    command.add_argument(
        "--feed", choices=KNOWN_FEEDS, help="without it, a subfolder per feed"
    )

    command = subparsers.add_parser("compact", help=_run_compact.__doc__)
    command.set_defaults(run=_run_compact)
    command.add_argument(
        "--store", required=True, help="the folder of warehouse tables"
    )

    command = subparsers.add_parser(
        "upkeep", parents=[load_parser], help=_run_upkeep.__doc__
    )
    command.set_defaults(run=_run_upkeep)
    command.add_argument(
        "--backfill", action="store_true", help="also correct older contacts"
    )

    command = subparsers.add_parser(
        "report", parents=[read_parser], help=_run_report.__doc__
    )
    command.set_defaults(run=_run_report)
    command.add_argument("names", nargs="+", metavar="NAME")
    command.add_argument("--format", choices=("json", "csv"), default="json")
    command.add_argument("--preset", action="append", choices=PRESETS)
    command.add_argument("--range", type=_period, metavar="SINCE..UNTIL")
    calendar_group = command.add_mutually_exclusive_group()
    calendar_group.add_argument(
        "--each", choices=GRAINS, help="cut the preset or range into such periods"
    )
    calendar_group.add_argument(
        "--calendar", metavar="CSV", help="periods with the header tag,since,until"
    )
    command.add_argument("--region", choices=REGIONS)
    command.add_argument(
        "--complete-attribution", action="store_true", help="use all evidence"
    )
    command.add_argument(
        "--exchange-rate", type=Decimal, default=defaults.EXCHANGE_RATE
    )

    command = subparsers.add_parser(
        "reconcile", parents=[read_parser], help=_run_reconcile.__doc__
    )
    command.set_defaults(run=_run_reconcile)
    command.add_argument("path")
    command.add_argument(
        "--sources",
        type=_period,
        metavar="SINCE..UNTIL",
        help="add lead sources instead",
    )

    command = subparsers.add_parser("compare", help=_run_compare.__doc__)
    command.set_defaults(run=_run_compare)
    command.add_argument("path")
    command.add_argument("--out", required=True)

    subparsers.add_parser("list", help=_run_list.__doc__).set_defaults(run=_run_list)
    return parser
