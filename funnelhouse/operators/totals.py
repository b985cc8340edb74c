"""Aggregation helpers: multi-source totals, subtotals, crosstabs and share of total."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    grouping,
    grouping_id,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, StructField

from funnelhouse.functions.columns import ColumnLike, named
from funnelhouse.functions.numbers import safe_divide


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum numeric columns and count true booleans per key across all inputs, defaulting to 0.

    Equivalent to a full outer join of each input's totals, but needs only one shuffle with partial
    aggregation. Pass a DataFrame with only key columns to guarantee a row for those keys.
    """
    union_df = stack(*dfs)
    return union_df.groupBy(*keys).agg(
        *(_total(f) for f in union_df.schema if f.name not in keys)
    )


def _total(field: StructField) -> Column:
    agg_func = "count_if" if isinstance(field.dataType, BooleanType) else "sum"
    return expr(f"coalesce({agg_func}(`{field.name}`), 0) AS `{field.name}`")


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for generating key rows in the JVM."""
    return spark.range(0, 1, 1, 1).select()


def explode_labels(labels: Iterable[str]) -> Column:
    """Return a generator column that emits one row per label."""
    return explode(lit(list(labels)))


def explode_with_total(label: ColumnLike, total_label: str) -> Column:
    """Return a generator column that emits each row twice: with `label` and with `total_label`.

    Use only for labels from a fixed list that excludes `total_label`. Otherwise use `with_totals`.
    """
    return explode(array(label, lit(total_label)))


def share_of_total(measure: ColumnLike) -> Column:
    """Return each row's share of the grand total. Intended for small, aggregated results."""
    return safe_divide(measure, F.sum(measure).over(Window.partitionBy()))


def with_totals(
    df: DataFrame,
    keys: Sequence[str],
    total_label: str,
    per: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
    ratios: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Roll up the string columns `keys` within each `per` group, with a subtotal per key prefix.

    `level` is the number of rolled-up keys in a row. Those keys are set to `total_label`; a real
    label with the same value remains a separate row. `measures` are aggregates recomputed at every
    level, so distinct counts stay correct. If omitted, all other columns are summed as in
    `sum_by_key`. `ratios` maps output names to (numerator, denominator) pairs of measures.
    """
    group_cols = [*per, *keys]
    sums = [_total(field) for field in df.schema if field.name not in group_cols]
    grouping_sets = [
        group_cols[: len(group_cols) - level] for level in range(len(keys) + 1)
    ]
    totals_df = df.groupingSets(grouping_sets, *group_cols).agg(
        bit_count(grouping_id()).alias("level"),
        *(named(**measures) if measures else sums),
    )
    labels = {
        key: when(col("level") > index, total_label).otherwise(col(key))
        for index, key in enumerate(reversed(keys))
    }
    return totals_df.withColumns(
        labels
        | {name: safe_divide(*operands) for name, operands in (ratios or {}).items()}
    )


def crosstab(
    df: DataFrame,
    row_keys_df: DataFrame,
    pivot_col: Column,
    pivot_values: Sequence[str],
    measure: Column,
) -> DataFrame:
    """Build a zero-filled pivot table of `measure`, with a column per pivot value plus `total`.

    The result has a row for each key in `row_keys_df` or `df`, and a total row with null keys
    flagged by `is_total`. Margins are aggregated from the input rows rather than the cells, so
    distinct counts stay correct. Rows whose `pivot_col` is not in `pivot_values` are excluded.
    """
    keys = row_keys_df.columns
    filtered_df = df.withColumn("_heading", pivot_col).filter(
        col("_heading").isin(*pivot_values)
    )
    grouping_sets = [[*keys, "_heading"], keys, ["_heading"], []]
    cells_df = filtered_df.groupingSets(grouping_sets, *keys, "_heading").agg(
        *named(is_total=grouping(keys[0]) == 1, _value=measure)
    )
    filled_df = stack(
        cells_df.fillna({"_heading": "total"}),
        row_keys_df.withColumn("is_total", lit(False)),
        single_row_df(df.sparkSession).withColumn("is_total", lit(True)),
    )
    columns = [*pivot_values, "total"]
    pivot_df = (
        filled_df.groupBy(*keys, "is_total").pivot("_heading", columns).sum("_value")
    )
    return pivot_df.withColumns(
        {name: zeroifnull(col(f"`{name}`")) for name in columns}
    )
