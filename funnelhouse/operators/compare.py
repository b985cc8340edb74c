"""Period-over-period metric comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct, when

from funnelhouse.functions.columns import named
from funnelhouse.functions.numbers import decimal_literal, safe_divide
from funnelhouse.periods import CURRENT, PRIOR


class Metric(NamedTuple):
    """A total with an optional count denominator, both SQL expressions over a period's totals."""

    total: str
    per: str | None = None


def compare_periods(
    totals_df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Compare the current and prior periods, given one row per key and `tag` in `totals_df`.

    Returns one row per key and `metric`, with the values `now` and `before` and the changes
    `in_percent` and `in_points`. All four are exact fractions (numerator `top`, denominator
    `bottom`), so rounding cannot push a change of exactly 5% over a 5% threshold. Evaluate them
    with `as_double` and `exceeds_threshold`.
    """
    metric_structs = [
        expr(
            f"named_struct('metric', '{name}', 'value', named_struct("
            f"'top', CAST({metric.total} AS decimal(18,4)), "
            f"'bottom', CAST({metric.per or 1} AS decimal(14,0))))"
        )
        for name, metric in metrics.items()
    ]
    pivoted_df = (
        totals_df.select(*keys, "tag", inline(array(*metric_structs)))
        .groupBy(*keys, "metric")
        .agg(*named(now=_value_for_period(CURRENT), before=_value_for_period(PRIOR)))
    )
    change_numerator = expr(
        "IF(now.bottom != 0 AND before.bottom != 0,"
        " 100 * (now.top * before.bottom - before.top * now.bottom), NULL)"
    )
    return pivoted_df.withColumns(
        {
            "in_percent": _fraction(change_numerator, expr("before.top * now.bottom")),
            "in_points": _fraction(
                change_numerator, expr("before.bottom * now.bottom")
            ),
        }
    )


def _value_for_period(tag: str) -> Column:
    return F.max(when(col("tag") == tag, col("value")))


def _fraction(numerator: Column, denominator: Column) -> Column:
    return struct(numerator, denominator).cast(
        "struct<top decimal(38,4), bottom decimal(38,4)>"
    )


def as_double(fraction_column: str) -> Column:
    """Convert the fraction to a double, returning null if the denominator is zero."""
    return safe_divide(f"{fraction_column}.top", f"{fraction_column}.bottom")


def exceeds_threshold(
    fraction_column: str, threshold: float, inclusive: bool = False
) -> Column:
    """Check whether the fraction's absolute value exceeds the threshold (>= if `inclusive`)."""
    abs_numerator = F.abs(f"{fraction_column}.top")
    scaled_threshold = F.abs(f"{fraction_column}.bottom") * decimal_literal(threshold)
    return (
        abs_numerator >= scaled_threshold
        if inclusive
        else abs_numerator > scaled_threshold
    )
