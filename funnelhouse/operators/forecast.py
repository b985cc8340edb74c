"""Least-squares forecasting for many time series in parallel.

The model is a trend plus one offset per seasonal phase. A linear trend has a closed-form solution,
so it is fitted with built-in aggregates. A piecewise linear trend needs a changepoint search, which
runs per series on the executors. A series has one row per step, so its date range bounds its size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    ifnull,
    isnull,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from funnelhouse.functions.columns import named
from funnelhouse.operators.trend import fit_trend
from funnelhouse.session import add_package_to_worker_path

MAX_HORIZON = 24
MIN_POINTS = 4
DEFAULT_MAX_CHANGEPOINTS = 3

# Smaller values are floating-point noise, or negative and so invalid for counts and amounts.
_ZERO_THRESHOLD = 1e-6

# Series expansion of the 97.5% quantile of Student's t in powers of 1 / degrees of freedom
# (Abramowitz and Stegun, formula 26.7.5).
_T_QUANTILE_COEFFICIENTS = (1.959964, 2.372271, 2.822499, 2.555850, 1.589534)


def fill_gaps(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row with `value` 0 for each missing integer `step` within a series' range."""
    next_step = lead("step").over(Window.partitionBy(*keys).orderBy("step"))
    return (
        series_df.withColumn("_gap_end", ifnull(next_step - 1, "step"))
        .select(
            *keys, "value", posexplode(sequence("step", "_gap_end")).alias("_n", "step")
        )
        .selectExpr(*keys, "step", "IF(_n = 0, value, 0) AS value")
    )


def forecast(
    series_df: DataFrame,
    keys: Sequence[str],
    horizon: int,
    season: int = 1,
    bends: int = 0,
) -> DataFrame:
    """Forecast each series (`keys`, integer `step`, `value`) for the next `horizon` steps.

    Returns the keys, `step`, the number of `points` fitted, the `forecast` and a 95% prediction
    interval (`lower_bound`, `upper_bound`). The forecast and bounds are clipped at 0. Series with
    fewer than `MIN_POINTS` points or two full seasons are omitted. `bends` is the maximum number
    of trend changepoints.
    """
    _validate_horizon(horizon)
    if bends:
        predictions_df = forecast_series(series_df, keys, horizon, season, bends)
        future_df = predictions_df.where(
            isnull("actual") & (col("points") >= 2 * season)
        )
        forecast_columns = ("predicted AS forecast", "lower_bound", "upper_bound")
        return future_df.selectExpr(*keys, "step", "points", *forecast_columns)

    future_steps = sequence(col("last_step") + 1, col("last_step") + horizon)
    horizon_df = (
        _fit_seasonal_trend(series_df, keys, season)
        .withColumn("step", explode(future_steps))
        .where(pmod("step", lit(season)) == col("phase"))
    )
    estimate = expr("mean_value + slope * (step - mean_step)")
    std_error = expr(
        "sqrt(noise * (1 + 1 / phase_points + pow(step - mean_step, 2) / step_spread))"
    )
    margin = _t_quantile(col("freedom")) * std_error
    return horizon_df.select(
        *keys,
        "step",
        *named(
            points=col("points").cast("int"),
            forecast=_clip_to_zero(estimate),
            lower_bound=_clip_to_zero(estimate - margin),
            upper_bound=_clip_to_zero(estimate + margin),
        ),
    )


def forecast_series(
    series_df: DataFrame,
    keys: Sequence[str],
    horizon: int,
    season: int | Column = 1,
    bends: int = DEFAULT_MAX_CHANGEPOINTS,
) -> DataFrame:
    """Fit and forecast each series (`keys`, integer `step`, `value`) with a piecewise linear trend.

    Returns the history plus `horizon` future steps: the keys, `step`, the number of `points`
    fitted, the `actual` value if any, the `trend`, and the `predicted` value with a 95% prediction
    interval (`lower_bound`, `upper_bound`). The prediction and bounds are clipped at 0.

    Steps may have gaps, and null values are treated as gaps. Series with fewer than `MIN_POINTS`
    points are omitted. `season` may vary by key.
    """
    _validate_horizon(horizon)

    def fit_and_predict(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < MIN_POINTS:
            return pd.DataFrame()
        steps, values = (
            pdf.sort_values("step")[name].to_numpy() for name in ("step", "value")
        )
        prediction_steps = np.append(steps, steps[-1] + np.arange(1, horizon + 1))
        fit = fit_trend(steps, values, prediction_steps, pdf["season"].iloc[0], bends)
        margin = _t_quantile(fit.freedom) * fit.error
        return pd.DataFrame(
            dict(zip(keys, key))
            | {
                "step": prediction_steps,
                "points": len(steps),
                "actual": pd.array([*values, *[None] * horizon], "Float64"),
                "trend": fit.trend,
                "predicted": fit.estimate.clip(min=0),
                "lower_bound": (fit.estimate - margin).clip(min=0),
                "upper_bound": (fit.estimate + margin).clip(min=0),
            }
        )

    add_package_to_worker_path(series_df.sparkSession)
    history_df = series_df.dropna(subset=["step", "value"]).select(
        *keys, "step", *named(value=col("value").cast("double"), season=lit(season))
    )
    forecast_fields = StructType.fromDDL(
        """points int, actual double, trend double, predicted double, lower_bound double,
        upper_bound double"""
    )
    schema = StructType([*history_df.select(*keys, "step").schema, *forecast_fields])
    return history_df.groupBy(*keys).applyInPandas(fit_and_predict, schema)


def _validate_horizon(horizon: int) -> None:
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"The horizon must be 1 to {MAX_HORIZON} steps, not {horizon}")


def _fit_seasonal_trend(
    series_df: DataFrame, keys: Sequence[str], season: int
) -> DataFrame:
    """Return the means per series and phase, with the series' slope and residual variance."""
    series_window = Window.partitionBy(*keys)
    phase_stats_df = (
        series_df.withColumn("points", count("*").over(series_window))
        .where(col("points") >= max(MIN_POINTS, 2 * season))
        .groupBy(*keys, "points", pmod("step", lit(season)).alias("phase"))
        .agg(
            expr("count(*) AS phase_points"),
            expr("max(step) AS last_step"),
            expr("regr_avgx(value, step) AS mean_step"),
            expr("regr_avgy(double(value), step) AS mean_value"),
            expr("regr_sxx(value, step) AS sxx"),
            expr("regr_sxy(value, step) AS sxy"),
            expr("regr_syy(value, step) AS syy"),
        )
    )
    sxx, sxy, syy = (F.sum(name).over(series_window) for name in ("sxx", "sxy", "syy"))
    dof = col("points") - season - 1
    return phase_stats_df.withColumns(
        {
            "last_step": F.max("last_step").over(series_window),
            "step_spread": sxx,
            "slope": sxy / sxx,
            "freedom": dof,
            "noise": greatest(syy - sxy * sxy / sxx, lit(0.0)) / dof,
        }
    )


def _t_quantile(dof: Column | int) -> Column | float:
    return sum(coef / dof**power for power, coef in enumerate(_T_QUANTILE_COEFFICIENTS))


def _clip_to_zero(value: Column) -> Column:
    return when(value < _ZERO_THRESHOLD, 0.0).otherwise(value)
