"""As-of and nearest-date joins.

Both union the two sides and sort them per key instead of comparing every pair, so the cost scales
with the sum of the row counts rather than their product. Callers first aggregate to daily grain,
so each window partition is bounded by the date range, however many records the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    datediff,
    desc_nulls_first,
    isnotnull,
    isnull,
    last,
    struct,
    when,
)

from funnelhouse.functions.columns import null_as_false
from funnelhouse.operators.totals import stack


def asof_join(left: DataFrame, right: DataFrame, key: str, day: str) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its date.

    The right columns are null if there is no match. `right` must be unique on `key` and `day`.
    """
    union_df = _union_sides(left, right.filter(isnotnull(day)), key, day)
    return _select_matched_columns(
        union_df, _last_candidate(key, asc_nulls_first(day)), left, right
    )


def nearest_join(left: DataFrame, right: DataFrame, key: str, day: str) -> DataFrame:
    """Join each left row to the right row with the same key and the nearest date.

    Left rows with a null date are dropped. Ties resolve to the earlier right row, and a right row
    with a null date is used only as a fallback. The right columns are null if the key has no
    match. `right` must be unique on `key` and `day`.
    """
    union_df = (
        _union_sides(left.filter(isnotnull(day)), right, key, day)
        .withColumn("_before", _last_candidate(key, asc_nulls_last(day)))
        .withColumn("_after", _last_candidate(key, desc_nulls_first(day)))
    )
    before, after = col("_before"), col("_after")
    after_is_nearer = null_as_false(
        datediff(after[day], day) < datediff(day, before[day])
    )
    nearest = when(before.isNull() | after_is_nearer, after).otherwise(before)
    return _select_matched_columns(union_df, nearest, left, right)


def _union_sides(left: DataFrame, right: DataFrame, key: str, day: str) -> DataFrame:
    """Union both sides, packing each right row's values into a `_candidate` struct."""
    candidate = struct(*(name for name in right.columns if name != key))
    candidates_df = right.filter(isnotnull(key)).select(
        key, day, candidate.alias("_candidate")
    )
    return stack(left, candidates_df)


def _last_candidate(key: str, order_by: Column) -> Column:
    """Forward-fill `_candidate` per key in the given order, including same-day right rows."""
    window = Window.partitionBy(key).orderBy(order_by, isnull("_candidate"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last("_candidate", ignorenulls=True).over(running_window)


def _select_matched_columns(
    union_df: DataFrame, match: Column, left: DataFrame, right: DataFrame
) -> DataFrame:
    right_columns = [
        f"_match.{name}" for name in right.columns if name not in left.columns
    ]
    matched_df = union_df.withColumn("_match", match).filter(isnull("_candidate"))
    return matched_df.select(*left.columns, *right_columns)
