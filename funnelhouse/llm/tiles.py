"""Split the self-join of a large group into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence, when


def replicate_to_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its `block` with blocks 0 to `num_partners - 1`.

    Adds `block`, and the tile's two block ids as `low` and `high`. Rows with no partner blocks
    are dropped.
    """
    partner = explode(when(num_partners > 0, sequence(lit(0), num_partners - 1)))
    pairs = df.withColumn("block", block).withColumn("partner", partner)
    return pairs.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    ).drop("partner")
