"""Top-k selection and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    row_number,
    spark_partition_id,
    when,
)

from funnelhouse.session import cut_lineage


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows sorted by `order_by` with a 1-based `rank`, overall or per group.

    Each task limits its output to `k` rows per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def keep_top_labels(
    df: DataFrame, label: str, weight: str, keep: int, rest: str
) -> DataFrame:
    """Retain the top `keep` labels by total weight and replace all others with `rest`."""
    totals_df = df.groupBy(label).agg(F.sum(weight).alias("_total"))
    top_df = totals_df.orderBy(desc("_total"), label).limit(keep)
    new_label = when(isnotnull("_total"), col(label)).otherwise(rest)
    return (
        df.join(broadcast(top_df), label, "left")
        .withColumn(label, new_label)
        .drop("_total")
    )


def number_rows(
    df: DataFrame, key: str, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Assign 1-based row numbers within each non-null `key`, sorted by `order_by`.

    A plain window sorts all rows of a key in one task. To handle skew, this range-partitions the
    rows evenly, numbers each partition independently, and offsets the numbers by the key's row
    count in preceding partitions.
    """
    # Range boundaries are sampled, so materialize the partitions before two branches read them.
    partitioned_df = cut_lineage(
        df.repartitionByRange(key, *order_by).withColumn("_slice", spark_partition_id())
    )
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("_slice"))
    offsets_df = (
        partitioned_df.groupBy(key, "_slice")
        .count()
        .select(key, "_slice", (running_count - col("count")).alias("_offset"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(key, "_slice").orderBy(*order_by)
    )
    return (
        partitioned_df.join(offsets_df, [key, "_slice"])
        .withColumn(output_column, col("_offset") + local_row_number)
        .drop("_slice", "_offset")
    )
