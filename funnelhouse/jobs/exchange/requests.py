"""Run reports by name for period presets or a custom calendar, and export the results."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from funnelhouse.defaults import EXCHANGE_RATE
from funnelhouse.functions.numbers import to_money
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike, PeriodTable, build_period_rows
from funnelhouse.operators.totals import sum_by_key, stack
from funnelhouse.periods import Period, Periods
from funnelhouse.plans.registry import UnknownReportError, find_report
from funnelhouse.session import run_concurrently
from funnelhouse.sources.exports import export
from funnelhouse.vocabulary import ALL

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportRequest:
    """Parameters for a report run. `custom` is the date range for the 'custom' preset.

    If set, `calendar` overrides the presets with any number of periods, and its tags are used as
    the preset names.
    """

    presets: Sequence[str]
    today: date
    custom: Period | None = None
    exchange_rate: Decimal = EXCHANGE_RATE
    calendar: PeriodTable | None = None

    def periods(self) -> Periods:
        return {
            name: Period.from_preset(name, self.today, self.custom)
            for name in self.presets
        }

    def periods_with_prior(self) -> PeriodsLike:
        """Return the current and prior period for each preset, tagged 'preset/tag'."""
        if self.calendar:
            return self.calendar.with_prior()
        return {
            f"{preset}/{tag}": period
            for preset, current in self.periods().items()
            for tag, period in current.with_prior().items()
        }


@dataclass(frozen=True)
class ReportResponse:
    """Results read back from the exports and errors for skipped reports, keyed by report name."""

    results: dict[str, DataFrame]
    errors: dict[str, str]


def run_report(wh: Warehouse, name: str, request: ReportRequest) -> DataFrame:
    """Run a report by name. Period-based reports get a leading `preset` column."""
    report = find_report(name)
    parameters = inspect.signature(report).parameters
    available_kwargs = {"today": request.today, "exchange_rate": request.exchange_rate}
    kwargs = {
        key: value for key, value in available_kwargs.items() if key in parameters
    }

    if "periods" in parameters:
        return _split_tag(report(wh, request.periods_with_prior(), **kwargs))
    if "period" in parameters:
        if request.calendar:
            raise ValueError(f"{name} takes one period at a time, and so no calendar")
        preset_periods = request.periods().items()
        return stack(
            *(
                _prepend_preset(preset, report(wh, period, **kwargs))
                for preset, period in preset_periods
            )
        )
    return report(wh, **kwargs)


def export_reports(
    wh: Warehouse,
    names: Sequence[str],
    request: ReportRequest,
    out_dir: str,
    file_format: str = "json",
) -> ReportResponse:
    """Export each named report to `out_dir/<name>`.

    Reports that are unknown or do not support the requested period are recorded as errors and
    skipped; the rest are still exported.
    """
    report_dfs, errors = {}, {}
    for name in names:
        try:
            report_dfs[name] = run_report(wh, name, request)
        except (UnknownReportError, ValueError) as error:
            log.error("%s", error)
            errors[name] = str(error)

    def write_report(name: str) -> DataFrame:
        return export(report_dfs[name], f"{out_dir}/{name}", file_format)

    return ReportResponse(
        dict(zip(report_dfs, run_concurrently(wh.spark, write_report, report_dfs))),
        errors,
    )


def export_headline_metrics(
    wh: Warehouse, request: ReportRequest, out_dir: str
) -> DataFrame:
    """Export the ad, web and deal scorecards and return headline metrics per preset and tag."""
    names = ("ad_scorecard", "web_scorecard", "executive_cards_by_region")
    ads, web, cards = export_reports(wh, names, request, out_dir).results.values()
    keys = ["preset", "tag"]
    periods = _split_tag(build_period_rows(wh.spark, request.periods_with_prior()))
    metrics = sum_by_key(
        keys,
        periods.select(*keys),
        ads.filter(col("account_label") == ALL).selectExpr(
            *keys, "spend AS ad_spend", "leads AS ad_leads"
        ),
        web.select(*keys, "sessions", "search_clicks"),
        cards.filter(col("region") == ALL).select(*keys, "leads", "booked"),
    )
    return periods.join(metrics, keys).withColumn("ad_spend", to_money("ad_spend"))


def _prepend_preset(preset: str, df: DataFrame) -> DataFrame:
    return df.select(lit(preset).alias("preset"), "*")


def _split_tag(df: DataFrame) -> DataFrame:
    """Split 'preset/tag' on the last slash, since calendar tags may also contain slashes."""
    preset_expr = "regexp_replace(tag, '/[a-z]+$', '')"
    tag_expr = "split_part(tag, '/', -1)"
    return df.selectExpr(
        f"{preset_expr} AS preset", f"{tag_expr} AS tag", "* EXCEPT (tag)"
    )
