"""Regional reports apply the region filter once, after aggregating facts per contact."""

from __future__ import annotations

from funnelhouse import open_feeds
from funnelhouse.jobs.exchange.requests import ReportRequest, run_report
from funnelhouse.model import regional
from funnelhouse.model.regional import RegionalWarehouse
from funnelhouse.session import run_concurrently
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.landing import JULY, TODAY

REPORTS = (
    "unified_leads",
    "milestone_flags",
    "history_funnel",
    "fresh_cohort_funnel",
    "revenue_by_payer",
    "aligned_social_leads",
    "calendar_results",
    "follower_activity",
)


class RowFilteredWarehouse(RegionalWarehouse):
    @property
    def whole(self) -> RegionalWarehouse:
        return self


def test_filtering_after_aggregation_matches_filtering_each_table(
    spark, messy_dir, monkeypatch
):
    def collect_reports(warehouse_cls: type[RegionalWarehouse]) -> list[list[dict]]:
        wh = warehouse_cls(open_feeds(spark, messy_dir), "Melbourne")
        request = ReportRequest(["custom"], TODAY, JULY)
        return run_concurrently(
            spark, lambda name: collect_dicts(run_report(wh, name, request)), REPORTS
        )

    expected = collect_reports(RowFilteredWarehouse)
    # Filtering a record-level table requires this join, so any attempt to do so now fails.
    monkeypatch.delattr(regional, "salted_join")
    for actual_rows, expected_rows in zip(collect_reports(RegionalWarehouse), expected):
        assert actual_rows
        assert_same_rows(actual_rows, expected_rows)
