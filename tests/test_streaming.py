from __future__ import annotations

import os
import time
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from funnelhouse.jobs.loading import derived
from funnelhouse.jobs.loading.refresh import load
from funnelhouse.jobs.loading.scopes import NO_LOOKBACK, LookbackScope
from funnelhouse.model import tables
from funnelhouse.streaming.ingest import StreamingIngest
from funnelhouse.streaming.replay import NUM_BATCHES, replay
from tests.support.compare import collect_sorted_tuples
from tests.support.landing import JULY, LandingBuilder, at


@pytest.fixture
def catch_up(landing, tmp_path):
    """Return a helper that writes pending records and drains the stream from its checkpoint."""

    def run(ingest: StreamingIngest) -> None:
        source = landing.feeds()
        streams = {
            feed: source.stream(feed, files_per_batch=1) for feed in ingest.feeds
        }
        ingest.start(streams, str(tmp_path / "checkpoint")).awaitTermination()

    return run


def test_replay_splits_single_file_into_batches_and_resumes_after_failure(
    landing, store
):
    for n in range(60):
        landing.deal(f"c{n}")
    source = landing.feeds()
    table = store.table(tables.OPPORTUNITIES)

    def fail_on_second_batch(_) -> None:
        if table.last_batch == 2:
            raise InterruptedError

    ingest = StreamingIngest(store, [table.spec], after_batch=[fail_on_second_batch])
    with pytest.raises(StreamingQueryException):
        replay(source, ingest)
    replay(source, ingest)
    replay(source, ingest)
    # Only the failed batch was written twice.
    assert (table.last_batch, table.read().count()) == (NUM_BATCHES + 1, 60)


def test_micro_batch_skips_tables_without_new_data(landing, store, catch_up):
    ingest = StreamingIngest(store, [tables.OPPORTUNITIES, tables.PAYMENTS])
    for contact in ("c1", "c2", "c3"):
        landing.deal(contact)
        catch_up(ingest)
    assert [store.table(spec).last_batch for spec in ingest.specs] == [3, 1]


def test_failure_between_fact_write_and_rollup_does_not_double_count(
    landing, store, catch_up
):
    def fail(_) -> None:
        raise InterruptedError

    refresh_rollup = partial(derived.refresh_daily_crm, period=JULY)
    ingest = StreamingIngest(store, [tables.APPOINTMENTS], after_batch=[refresh_rollup])
    landing.appointment("c1", "2026-07-01", "2026-07-06", id="moved")
    catch_up(ingest)

    landing.appointment("c1", "2026-07-01", "2026-07-09", "showed", id="moved")
    for hooks in ([fail], [refresh_rollup, fail]):
        with pytest.raises(StreamingQueryException):
            catch_up(StreamingIngest(store, ingest.specs, after_batch=hooks))
    catch_up(ingest)

    daily_df = store.table(tables.DAILY_CRM).read().filter("bookings != 0")
    assert collect_sorted_tuples(daily_df, "kpi_date", "bookings", "shows") == [
        (date(2026, 7, 9), 1, 1)
    ]
    assert store.table(tables.APPOINTMENTS).read().count() == 1


def test_late_and_corrected_events_update_timeline(landing, store, catch_up):
    specs = [tables.OPPORTUNITIES, tables.STAGE_EVENTS]
    ingest = StreamingIngest(store, specs, after_batch=[derived.refresh_timeline])

    def ingest_and_read_timeline() -> list[tuple]:
        catch_up(ingest)
        rows = collect_sorted_tuples(store.table(tables.TIMELINE).read())
        return [(contact, day.day, stage) for contact, day, stage in rows]

    deal = landing.deal("c1", "Qualifier", created="2026-07-01")
    load(landing.feeds(), store, [tables.CATALOG])
    assert ingest_and_read_timeline() == [("c1", 1, "Qualifier")]

    event = landing.move(deal, "New Lead", "Qualifier", "2026-07-04", contact_id="c2")
    assert ingest_and_read_timeline() == [("c1", 1, "New Lead"), ("c2", 4, "Qualifier")]

    landing.move(deal, "New Lead", "", "2026-07-04", id=event["id"])
    assert ingest_and_read_timeline() == [("c1", 1, "Qualifier")]


@pytest.mark.parametrize(
    ("lookback", "spend"), [(LookbackScope(), "8.00"), (NO_LOOKBACK, "5.00")]
)
def test_restatements_apply_only_within_lookback_window(
    landing, store, catch_up, lookback, spend
):
    for amount, pulled_at in (
        ("9.00", "06-02"),
        ("8.00", "07-01T23:59:59"),
        ("5.00", "07-02"),
    ):
        landing.ad_day(
            "Spring", "2026-06-01", amount, pulled_at=at(f"2026-{pulled_at}")
        )
        landing.write()
    catch_up(StreamingIngest(store, [tables.AD_DAILY], lookback))
    assert collect_sorted_tuples(store.table(tables.AD_DAILY).read(), "spend") == [
        (Decimal(spend),)
    ]


def test_running_stream_ingests_late_file_regardless_of_age(landing, store, tmp_path):
    landing.deal("c1")
    source = landing.feeds()
    spec = tables.OPPORTUNITIES
    streams = {spec.feed: source.stream(spec.feed)}
    query = StreamingIngest(store, [spec]).start(
        streams, str(tmp_path / "checkpoint"), "1 second"
    )
    try:
        query.processAllAvailable()
        archive = LandingBuilder(landing.spark, tmp_path / "archive")
        archive.deal("c2", id="restored")
        (old_file,) = Path(archive.feeds().path(spec.feed)).iterdir()
        last_year = time.time() - 365 * 86_400
        os.utime(old_file, (last_year, last_year))
        os.link(old_file, Path(source.path(spec.feed)) / "restored.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(store.table(spec).read(), "contact_id") == [
        ("c1",),
        ("c2",),
    ]
