"""Tests for piecewise linear trends and the planning projection that uses them."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest

from funnelhouse.operators.forecast import forecast, forecast_series
from funnelhouse.operators.trend import fit_trend
from funnelhouse.plans.reviews import forecasts
from funnelhouse.plans.reviews.queries import planning_projection
from tests.support.compare import sql_rows, collect_sorted_tuples
from tests.support.landing import TODAY

WEEKDAY_EFFECTS = np.array([9, 0, 3, 3, 1, -7, -9])


def build_piecewise_trend(
    steps: np.ndarray, *changepoints: tuple[int, float]
) -> np.ndarray:
    return (
        50
        + 2.0 * steps
        + sum(
            slope_change * np.maximum(steps - step, 0)
            for step, slope_change in changepoints
        )
    )


def find_changepoints(steps: np.ndarray, trend: np.ndarray) -> list[int]:
    slope_changes = np.abs(np.diff(np.diff(trend) / np.diff(steps)))
    return steps[1:-1][slope_changes > 1e-7 * max(np.abs(trend).max(), 1)].tolist()


@pytest.mark.parametrize("season", [1, 7])
@pytest.mark.parametrize("change", [-5, 0.01, 3])
def test_extrapolates_trend_with_midpoint_changepoint_at_any_length(season, change):
    for num_points in range(4, 40):
        for midpoint in {num_points // 2, (num_points - 1) // 2}:
            steps = np.arange(num_points + 24)
            values = build_piecewise_trend(steps, (midpoint, change))
            fit = fit_trend(
                steps[:num_points], values[:num_points], steps, season, max_bends=3
            )
            assert fit.estimate == pytest.approx(values, abs=1e-6)


def test_detects_two_changepoints_with_weekly_seasonality_and_gaps():
    steps = np.setdiff1d(np.arange(100), [3, 4, 40, 77])
    trend = build_piecewise_trend(steps, (25, -3), (60, 4))
    fit = fit_trend(
        steps[:85],
        (trend + WEEKDAY_EFFECTS[steps % 7])[:85],
        steps,
        season=7,
        max_bends=3,
    )
    assert find_changepoints(steps, fit.trend) == [25, 60]
    assert fit.trend == pytest.approx(trend)
    assert fit.estimate - fit.trend == pytest.approx(
        WEEKDAY_EFFECTS[steps % 7], abs=1e-6
    )


def test_does_not_fit_changepoint_near_end_of_series():
    steps = np.arange(20)
    assert (
        max(
            find_changepoints(
                steps,
                fit_trend(
                    steps, build_piecewise_trend(steps, (18, 40)), steps, 1, 3
                ).trend,
            )
        )
        <= 15
    )


def test_noise_rarely_adds_changepoints_and_prediction_interval_is_calibrated():
    rng = np.random.default_rng(5)
    steps = np.arange(30)
    series = build_piecewise_trend(steps) + rng.normal(0, 5, (400, 30))
    fits = [fit_trend(steps[:29], values[:29], steps, 7, 3) for values in series]
    assert np.mean([bool(find_changepoints(steps, fit.trend)) for fit in fits]) < 0.05
    standardized_errors = [
        abs(values[29] - fit.estimate[29]) / fit.error[29]
        for values, fit in zip(series, fits)
    ]
    # 2.08 is the 97.5th percentile of Student's t-distribution with 21 degrees of freedom.
    assert 0.92 < np.mean(np.array(standardized_errors) < 2.08) < 0.98


def test_forecasts_each_series_independently(spark):
    falling = [("falling", n, float(value)) for n, value in enumerate([1, 5, 9, 6, 3])]
    flat = [(None, n, 0.0) for n in (0, 2, 3, 9)]
    short = [("short", n, 1.0) for n in range(3)] + [("short", 3, None)]
    series = spark.createDataFrame(
        falling + flat + short, "k string, step int, value double"
    )
    future_df = forecast_series(series, ["k"], horizon=2).filter("actual IS NULL")
    assert collect_sorted_tuples(
        future_df.selectExpr("k", "step", "round(trend, 6)", "round(predicted, 6)")
    ) == [
        ("falling", 5, 0, 0),
        ("falling", 6, -3, 0),
        (None, 10, 0, 0),
        (None, 11, 0, 0),
    ]
    piecewise_df = forecast(series, ["k"], horizon=1, bends=1)
    assert piecewise_df.dtypes == forecast(series, ["k"], horizon=1).dtypes
    assert collect_sorted_tuples(
        piecewise_df.selectExpr("k", "points", "round(forecast, 6)")
    )[0] == ("falling", 5, 0)


def test_weekly_projection_matches_hand_computed_values(landing):
    # The first week and the last complete week have no leads; the final week is still in progress.
    for week, leads in enumerate([0, 1, 2, 3, 6, 9, 0, 50]):
        for n in range(leads):
            landing.contact(
                f"c{week}_{n}", str(date(2026, 6, 15) + timedelta(weeks=week))
            )
    projection_df = forecasts.planning_projection(
        landing.warehouse(), TODAY, Decimal(1), {"week": 7}, 2
    )
    leads = collect_sorted_tuples(
        projection_df.filter("metric = 'leads'"), "period_start", "actual", "predicted"
    )
    assert [
        (day.strftime("%m-%d"), actual, round(predicted, 6))
        for day, actual, predicted in leads
    ] == [
        ("06-22", 1, 1),
        ("06-29", 2, 2),
        ("07-06", 3, 3),
        ("07-13", 6, 6),
        ("07-20", 9, 9),
        ("07-27", None, 12),
        ("08-03", None, 15),
    ]


def test_sample_projection_includes_history_and_is_no_worse_than_linear_fit(
    spark, sample_dir
):
    rows = collect_sorted_tuples(planning_projection(spark, sample_dir))
    history = [row[:4] for row in rows if row[3] is not None]
    assert history == sorted(
        (grain, metric, period["since"], float(period[metric]))
        for grain in ("day", "week")
        for period in sql_rows(sample_dir, f"planning_{grain}_history")
        for metric in period.keys() - {"since", "until"}
    )

    assert len(rows) == len(history) + 2 * 8 * 3
    for _, series in groupby(rows, key=lambda row: row[:2]):
        _, _, days, actual, trend, predicted, lower, upper = map(np.array, zip(*series))
        steps, actual = np.array([(day - days[0]).days for day in days]), actual[
            :-3
        ].astype(float)
        linear_fit = np.polyval(np.polyfit(steps[:-3], actual, 1), steps[:-3])
        assert (
            np.sum((predicted[:-3] - actual) ** 2)
            <= np.sum((linear_fit - actual) ** 2) + 1e-6
        )
        assert all(
            changepoint <= 0.8 * steps[-4]
            for changepoint in find_changepoints(steps, trend)
        )
        assert all(
            (0 <= lower)
            & (lower <= predicted)
            & (predicted <= upper)
            & (upper < math.inf)
        )
