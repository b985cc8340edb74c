"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    concat_ws,
    desc,
    explode_outer,
    ifnull,
    lit,
    md5,
    split,
    transform,
    unhex,
)

from funnelhouse.operators import skew
from funnelhouse.session import cut_lineage, run_with_cleanup

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return ifnull(col(column).cast("string"), lit(""))


def split_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """Split `text` on the `separator` regex and drop empty tokens."""
    return array_remove(split(text, separator), "")


def row_key(*columns: str) -> Column:
    """Hash `columns` into a 128-bit key, to distinguish rows even when ids are null or duplicated."""
    parts = [ifnull(col(column).cast("string"), lit("\x01")) for column in columns]
    return unhex(md5(concat_ws("\x00", *parts)))


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_non_inlined_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that Catalyst will not inline into downstream filters and lambdas."""
    return rows.withColumn(name, explode_outer(array(value)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def join_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join `results` onto `rows`. `results` must have at most one row per `key`."""
    key_name = unused_column_name(rows, "key")
    keyed = rows.withColumn(key_name, key).drop(*results.drop("key").columns)
    return keyed.join(
        results.withColumnRenamed("key", key_name), key_name, "left"
    ).drop(key_name)


def join_skewed_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Like `join_results`, for materialized `results` with each key's row count in `copies`.

    Results for hot keys are broadcast, so their rows are not shuffled into a single task, even if
    they are identical in every column. This requires a second scan when hot keys exist.
    """
    skewed = results.filter(col("copies") > skew.ROWS_PER_SALT)
    if skewed.isEmpty():
        return join_results(rows, key, results.drop("copies"))
    hot_keys = skewed.orderBy(desc("copies"), "key").limit(skew.MAX_HOT_KEYS)
    key_name = unused_column_name(rows, "key")
    hot_results, all_results = (
        df.drop("copies").withColumnRenamed("key", key_name)
        for df in (hot_keys, results)
    )
    keyed = rows.withColumn(key_name, key).drop(*all_results.drop(key_name).columns)
    non_hot_rows = keyed.join(broadcast(hot_results), key_name, "anti").join(
        all_results, key_name, "left"
    )
    return (
        keyed.join(broadcast(hot_results), key_name).union(non_hot_rows).drop(key_name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return cut_lineage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        return run_with_cleanup(partial(step, *args, **kwargs), materialize)

    return wrapper


def with_exclusive_prefix_sum(
    rows: DataFrame,
    key: str,
    band: Column,
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows with the same non-null `key`.

    Rows are ordered by `band`, then by `order`. Each band is summed in its own window partition and
    offset by the totals of the preceding bands, so keys can be arbitrarily skewed. `rows` is scanned
    twice.
    """
    banded = rows.withColumns({"_band": band, "_value": value.cast("long")})
    band_totals = banded.groupBy(key, "_band").agg(F.sum("_value").alias("_value"))

    def sum_preceding(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_value").over(running_window) - col("_value")

    band_offset = sum_preceding(Window.partitionBy(key).orderBy("_band")).alias(
        "_shift"
    )
    sum_within_band = sum_preceding(Window.partitionBy(key, "_band").orderBy(*order))
    return (
        banded.join(band_totals.select(key, "_band", band_offset), [key, "_band"])
        .withColumn(name, col("_shift") + sum_within_band)
        .drop("_band", "_value", "_shift")
    )
