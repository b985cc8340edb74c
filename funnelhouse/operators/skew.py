"""Skew-resistant lookup joins that distribute hot keys across tasks.

Most reports aggregate each side to one row per key before joining and do not need these helpers.
They are for joins that keep every row of the large side. Adaptive query execution (AQE) cannot
split a skewed join whose other side comes directly from an aggregate or a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    ifnull,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from funnelhouse.sources import files

# Target row count per salt bucket. Each key gets at most MAX_SALTS buckets.
ROWS_PER_SALT = 50_000
MAX_SALTS = 8_192

# Caps the broadcast hot key list. Any key cut off has under 0.1% of the rows and is not salted.
MAX_HOT_KEYS = 1_000


def find_hot_keys(rows: DataFrame, key: str, size: Column | None = None) -> DataFrame:
    """Return the keys too large for one task, with their number of salt buckets in `salts`.

    Keys are measured by the aggregate `size`, which defaults to the row count.
    """
    size = count("*") if size is None else size
    counts_df = rows.filter(isnotnull(key)).groupBy(key).agg(size.alias("count"))
    hot_keys_df = counts_df.filter(col("count") > ROWS_PER_SALT).orderBy(
        desc("count"), key
    )
    salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    return hot_keys_df.limit(MAX_HOT_KEYS).select(key, salts.alias("salts"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    always_shuffle: bool = False,
) -> DataFrame:
    """Inner or left join to a `lookup` with one row per key, salting only the hot keys.

    `spread_by` is a column of `rows` that varies within a key, such as a row ID. Detecting hot
    keys takes an extra pass over the join key unless they are provided in `hot`. With
    `always_shuffle`, neither side is broadcast, regardless of Spark's size estimates.
    """
    hot = broadcast(find_hot_keys(rows, key) if hot is None else hot)
    salts = ifnull("salts", lit(1))
    salted_df = _with_salt(rows.join(hot, key, "left"), key, spread_by, salts)
    replicated_df = _explode_salts(lookup.join(hot, key, "left"), salts)
    if always_shuffle:
        replicated_df = replicated_df.hint("merge")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("salts", "_salt")


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a file-backed `lookup` if it is small enough; otherwise use a salted join."""
    if files.fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by, how)


def heavy_hitter_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame | None = None
) -> DataFrame:
    """Left join to a `lookup` with one row per key, shuffling only rows with non-hot keys.

    Lookup rows for the `hot` keys are broadcast. Rows with a hot key (matched or not) or a null
    key skip the shuffle. `hot` may be approximate: any key it misses falls back to the regular
    join. Both branches reuse the shuffles upstream of `rows`, which Spark writes once.
    """
    hot_keys_df = (find_hot_keys(rows, key) if hot is None else hot).select(
        key, lit(True).alias("_is_hot")
    )
    hot_lookup_df = (
        hot_keys_df.join(lookup, key, "left").orderBy(key).limit(MAX_HOT_KEYS)
    )
    flagged_df = rows.join(broadcast(hot_lookup_df), key, "left")
    is_hot_or_null = isnull(key) | isnotnull("_is_hot")
    long_tail_df = (
        flagged_df.filter(~is_hot_or_null)
        .select(rows.columns)
        .join(lookup, key, "left")
    )
    return flagged_df.filter(is_hot_or_null).drop("_is_hot").unionByName(long_tail_df)


def replicated_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str,
    salts: int = 16,
) -> DataFrame:
    """Like `salted_join`, but salt every key uniformly, so `rows` is computed only once.

    Use this when `rows` is expensive to compute and the lookup is much smaller. Both sides get a
    new shuffle, which lets AQE split any partitions that are still skewed.
    """
    salted_df = _with_salt(rows, key, spread_by, lit(salts))
    replicated_df = _explode_salts(lookup, lit(salts))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _with_salt(rows: DataFrame, key: str, spread_by: str, salts: Column) -> DataFrame:
    # Null join keys never match, so those rows can go to any partition.
    row_hash = F.hash(spread_by)
    return rows.withColumn(
        "_salt", when(isnull(key), row_hash).otherwise(pmod(row_hash, salts))
    )


def _explode_salts(lookup: DataFrame, salts: Column) -> DataFrame:
    return lookup.withColumn("_salt", explode(sequence(lit(0), salts - 1)))
