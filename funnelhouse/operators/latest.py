"""Deduplicate to one row per key.

Spark plans `row_number() = 1` as a window group limit before and after the shuffle, so a hot key
shuffles only one row per map task. Unused columns are pruned before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key. The SQL sort expressions `order_by` should break all ties."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the largest `order_by` values per key, sorting nulls last."""
    return first_per_key(
        df, keys, *(f"{column} DESC NULLS LAST" for column in order_by)
    )


def earliest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the smallest `order_by` values per key, sorting nulls last."""
    return first_per_key(df, keys, *(f"{column} ASC NULLS LAST" for column in order_by))


def get_current_records(versions_df: DataFrame, id_column: str) -> DataFrame:
    """Return the most recently ingested version of each record, dropping rows with a null ID."""
    return latest_per_key(
        versions_df.filter(f"{id_column} IS NOT NULL"), [id_column], "seq"
    )
