"""Validate sketches against exact results, and forecasts against OLS fits and holdout data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from funnelhouse import Period
from funnelhouse.operators.forecast import fill_gaps, forecast
from funnelhouse.plans.funnels.queries import stage_age_quantiles_approx
from funnelhouse.plans.reviews import forecasts
from funnelhouse.plans.reviews.queries import (
    forecast_campaign_weekly,
    forecast_daily_metrics,
    forecast_monthly_figures,
)
from funnelhouse.plans.staff.queries import staff_reach_approx
from funnelhouse.sources import feeds
from tests.support.compare import collect_dicts, sql_rows, collect_sorted_tuples
from tests.support.landing import at

TRAINING_DATES = [date(2025, 10, 1) + timedelta(n) for n in range(294)]
HOLDOUT_DATES = [date(2026, 7, 22) + timedelta(n) for n in range(14)]


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[dict], *key_cols: str) -> dict[tuple, dict]:
    return {tuple(row[name] for name in key_cols): row for row in rows}


def assert_forecast_within_bounds(row: dict) -> None:
    assert 0 <= row["lower_bound"] <= row["forecast"] <= row["upper_bound"] < math.inf


def test_stage_age_quantile_rank_error_is_within_one_percent(spark, data_dir):
    key_cols = ("pipeline_id", "stage_order", "stage_name")
    actual = index_by_key(
        collect_dicts(stage_age_quantiles_approx(spark, data_dir)), *key_cols
    )
    exact = index_by_key(sql_rows(data_dir, "stage_ages"), *key_cols)
    assert actual.keys() == exact.keys()
    for stage, row in actual.items():
        ages = np.array(exact[stage]["ages"])
        assert (row["opportunities"], row["mean_days"]) == (
            len(ages),
            pytest.approx(ages.mean()),
        )
        for quantile, age in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            assert age in ages
            assert (ages <= age).mean() >= quantile - 0.01
            assert (ages < age).mean() <= quantile + 0.01


def assert_reach_is_close(spark, data_dir: str) -> None:
    key_cols = ("user_id", "period", "first_day", "last_day")
    actual = index_by_key(collect_dicts(staff_reach_approx(spark, data_dir)), *key_cols)
    exact = index_by_key(sql_rows(data_dir, "staff_reach_exact"), *key_cols)
    assert actual.keys() == exact.keys()
    for group, row in actual.items():
        assert row["contacts"] == pytest.approx(
            exact[group]["contacts"], rel=0.05, abs=2
        )


def test_staff_reach_is_within_five_percent(spark, data_dir):
    assert_reach_is_close(spark, data_dir)


def test_staff_reach_is_within_tolerance_at_high_cardinality(spark, landing):
    for n in range(90_000):
        sent_at = at(f"2026-0{5 + n % 3}-10")
        landing.record(
            feeds.MESSAGES,
            user_id=f"u{n % 2}",
            contact_id=f"c{n // 2}",
            date_added=sent_at,
        )
    assert_reach_is_close(spark, landing.write())


def build_design_matrix(dates: list[date]) -> np.ndarray:
    return np.array(
        [
            [(d - TRAINING_DATES[0]).days, *(d.weekday() == w for w in range(7))]
            for d in dates
        ]
    )


def test_daily_forecasts_and_prediction_intervals_match_ols_fit(spark, data_dir):
    observed = sql_rows(data_dir, "daily_lead_counts")
    counts = Counter(
        {(row["segment"], row["metric"], row["day"]): row["value"] for row in observed}
    )
    actual = index_by_key(
        collect_dicts(forecast_daily_metrics(spark, data_dir)),
        "segment",
        "metric",
        "forecast_date",
    )
    series_keys = {
        (segment, metric)
        for segment, _, _ in counts
        for metric in ("leads", "bookings")
    }
    assert actual.keys() == {
        (*key, day) for key in series_keys for day in HOLDOUT_DATES
    }

    x_train = build_design_matrix(TRAINING_DATES)
    x_holdout = build_design_matrix(HOLDOUT_DATES)
    leverages = np.diag(x_holdout @ np.linalg.inv(x_train.T @ x_train) @ x_holdout.T)
    for key in series_keys:
        y_train = np.array([counts[(*key, day)] for day in TRAINING_DATES])
        coefficients = np.linalg.lstsq(x_train, y_train)[0]
        residual_variance = ((y_train - x_train @ coefficients) ** 2).sum() / (
            len(TRAINING_DATES) - 8
        )
        # 1.9683 is the 0.975 quantile of Student's t distribution with 286 degrees of freedom.
        upper_bounds = x_holdout @ coefficients + 1.9683 * np.sqrt(
            residual_variance * (1 + leverages)
        )
        for day, estimate, bound in zip(
            HOLDOUT_DATES, x_holdout @ coefficients, upper_bounds
        ):
            row = actual[(*key, day)]
            assert row["actual"] == counts[(*key, day)]
            assert row["forecast"] == pytest.approx(max(estimate, 0), abs=1e-5)
            assert row["upper_bound"] == pytest.approx(
                max(bound, 0), rel=1e-4, abs=1e-5
            )
            assert_forecast_within_bounds(row)


def test_daily_forecasts_outperform_training_mean_on_holdout(spark, sample_dir):
    training_totals = Counter()
    for row in sql_rows(sample_dir, "daily_lead_counts"):
        training_totals[row["segment"], row["metric"]] += row["value"] * (
            row["day"] in TRAINING_DATES
        )
    rows = collect_dicts(forecast_daily_metrics(spark, sample_dir))
    means = [
        training_totals[row["segment"], row["metric"]] / len(TRAINING_DATES)
        for row in rows
    ]
    squared_error = sum((row["forecast"] - row["actual"]) ** 2 for row in rows)
    assert squared_error < sum(
        (mean - row["actual"]) ** 2 for mean, row in zip(means, rows)
    )


def test_campaign_forecasts_extrapolate_per_campaign_trend(spark, data_dir):
    key_cols = ("campaign_id", "metric", "week_start", "points")
    actual = index_by_key(
        collect_dicts(forecast_campaign_weekly(spark, data_dir)), *key_cols
    )
    expected = index_by_key(sql_rows(data_dir, "campaign_trend_lines"), *key_cols)
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row["forecast"] == pytest.approx(expected[key]["forecast"], abs=1e-6)
        assert_forecast_within_bounds(row)


def test_monthly_forecasts_extrapolate_linear_trend(spark, messy_dir):
    months = sorted(
        sql_rows(messy_dir, "monthly_figures"), key=lambda month: month["since"]
    )
    rows = collect_dicts(forecast_monthly_figures(spark, messy_dir))
    assert Counter(row["period_start"].month for row in rows) == {8: 8, 9: 8, 10: 8}
    for row in rows:
        coefficients = np.polyfit(
            range(10), [float(month[row["metric"]]) for month in months], 1
        )
        expected = np.polyval(coefficients, row["period_start"].month + 2)
        assert row["forecast"] == pytest.approx(max(expected, 0), abs=1e-6)
        assert_forecast_within_bounds(row)


def test_linear_trend_with_weekly_seasonality_is_forecast_exactly(spark):
    def value_at(step: int) -> float:
        return 40 + 0.5 * step + (9, 0, 3, 3, 1, -20, -25)[step % 7]

    series_df = spark.createDataFrame(
        [("a", n, value_at(n)) for n in range(-10, 21)], ["k", "step", "value"]
    )
    for row in collect_dicts(forecast(series_df, ["k"], horizon=24, season=7)):
        forecast_with_bounds = [row["lower_bound"], row["forecast"], row["upper_bound"]]
        assert forecast_with_bounds == pytest.approx(
            [value_at(row["step"])] * 3, abs=1e-5
        )


def test_forecast_skips_series_with_insufficient_history(spark):
    points = [("three", 0, 1), ("three", 2, 1), ("four", 0, 0), ("four", 3, 10)]
    series_df = fill_gaps(
        spark.createDataFrame(points, "k string, step int, value int"), ["k"]
    )
    assert forecast(series_df, ["k"], horizon=1, season=7).count() == 0
    forecast_df = forecast(series_df, ["k"], horizon=1)
    assert collect_sorted_tuples(forecast_df, "k", "step", "points", "forecast") == [
        ("four", 4, 4, pytest.approx(10))
    ]


@pytest.mark.parametrize("horizon", [0, 25])
def test_forecast_rejects_out_of_range_horizon(spark, horizon):
    with pytest.raises(ValueError):
        forecast(spark.range(1), [], horizon)


@pytest.mark.parametrize("horizon", [1, 7, 24])
def test_forecast_start_date_is_independent_of_horizon(landing, horizon):
    landing.contact("c1")
    dates = collect_sorted_tuples(
        forecast_daily_metrics(landing.spark, landing.write(), horizon), "forecast_date"
    )
    assert (dates[0][0], len(set(dates))) == (date(2026, 7, 22), horizon)


def test_short_period_requires_disabling_weekly_seasonality(landing):
    landing.contact("c1")
    wh = landing.warehouse()
    week = Period.ending(date(2026, 7, 12), 7)
    with pytest.raises(ValueError, match="14 days"):
        forecasts.forecast_daily_metrics(wh, week)
    assert (
        forecasts.forecast_daily_metrics(wh, week, 1, weekly_pattern=False).count() == 4
    )
