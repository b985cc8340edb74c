"""Fit a continuous piecewise linear trend with additive seasonality to a single time series.

The fit uses least squares with a penalty per changepoint, as in the Schwarz criterion (BIC).
Selected changepoints are not shrunk, so a clean slope change is extrapolated exactly, while noise
leaves the trend linear.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Limit changepoints to this leading fraction of the history so the final slope has enough points.
CHANGEPOINT_RANGE = 0.8

# Penalty per changepoint, as a multiple of log(number of points).
CHANGEPOINT_PENALTY = 3

# Residuals below this fraction of the largest value are rounding error and justify no changepoint.
_TOLERANCE = 1e-9


class TrendFit(NamedTuple):
    """The `trend`, the `estimate` including seasonality, and its standard `error` per forecast step."""

    trend: np.ndarray
    estimate: np.ndarray
    error: np.ndarray
    freedom: int


def fit_trend(
    steps: np.ndarray,
    values: np.ndarray,
    forecast_steps: np.ndarray,
    season: int,
    max_bends: int,
) -> TrendFit:
    """Fit three or more `values` at ascending `steps`. Seasonality needs more than two seasons of data."""
    phases = np.unique(steps % season) if len(steps) > 2 * season else []

    def hinge_features(t: np.ndarray, knots: np.ndarray) -> np.ndarray:
        return np.maximum(t[:, None] - knots, 0) / np.ptp(steps)

    def trend_features(t: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
        return np.c_[
            np.ones(len(t)), hinge_features(t, np.append(steps[0], changepoints))
        ]

    def seasonal_features(t: np.ndarray) -> np.ndarray:
        """Return effect-coded seasonal columns, whose effects sum to zero across phases."""
        in_phase = (t[:, None] % season == phases).astype(float)
        return in_phase[:, 1:] - in_phase[:, :1]

    early_steps = steps[1 : int(CHANGEPOINT_RANGE * len(steps))]
    candidates = early_steps[
        early_steps - steps[0] <= CHANGEPOINT_RANGE * np.ptp(steps)
    ]
    x_base = np.c_[trend_features(steps, candidates[:0]), seasonal_features(steps)]
    changepoints = candidates[
        _select_changepoints(
            x_base, hinge_features(steps, candidates), values, max_bends
        )
    ]

    x_train = np.c_[trend_features(steps, changepoints), seasonal_features(steps)]
    x_trend = trend_features(forecast_steps, changepoints)
    pseudoinverse = np.linalg.pinv(x_train)
    x_forecast = np.c_[x_trend, seasonal_features(forecast_steps)]
    coefs = pseudoinverse @ values
    dof = len(steps) - x_train.shape[1]
    residual_variance = np.sum((values - x_train @ coefs) ** 2) / dof
    std_error = np.sqrt(
        residual_variance * (1 + np.sum((x_forecast @ pseudoinverse) ** 2, axis=1))
    )
    return TrendFit(
        x_trend @ coefs[: x_trend.shape[1]], x_forecast @ coefs, std_error, dof
    )


def _select_changepoints(
    x_base: np.ndarray, x_candidates: np.ndarray, values: np.ndarray, max_bends: int
) -> list[int]:
    """Return the `x_candidates` column indices to add to `x_base`, by penalised forward selection."""
    n_points = len(values)
    dof = len(values) - x_base.shape[1]
    min_mse = max((_TOLERANCE * np.abs(values).max()) ** 2, np.finfo(float).tiny)

    def compute_residuals(selected: list[int], target: np.ndarray) -> np.ndarray:
        design = np.c_[x_base, x_candidates[:, selected]]
        return target - design @ np.linalg.lstsq(design, target)[0]

    def find_best_candidate(selected: list[int]) -> int:
        x_residuals = compute_residuals(selected, x_candidates)
        squared_norms = np.maximum(np.sum(x_residuals**2, axis=0), _TOLERANCE)
        return int(
            np.argmax(
                (compute_residuals(selected, values) @ x_residuals) ** 2 / squared_norms
            )
        )

    def compute_cost(selected: list[int]) -> float:
        mse = max(np.mean(compute_residuals(selected, values) ** 2), min_mse)
        # With fewer degrees of freedom, a changepoint is more likely to overfit noise.
        penalty = CHANGEPOINT_PENALTY * math.log(n_points) / (dof - len(selected))
        return math.log(mse) + penalty * len(selected)

    selections = [[]]
    for _ in range(min(max_bends, x_candidates.shape[1], dof - 1)):
        selected = [*selections[-1], find_best_candidate(selections[-1])]
        # The best single changepoint often lies between two true ones, so reselect each in turn.
        for _ in range(4 * len(selected)):
            selected = [*selected[1:], find_best_candidate(selected[1:])]
        selections.append(selected)
    return min(selections, key=compute_cost)
