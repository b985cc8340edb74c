"""Enable exchange reuse, so branches of a query plan share their common scan and shuffle.

Spark reuses a shuffle only between identical subplans, but predicate pushdown and column pruning
run first and make each branch different. Observing the columns acts as a barrier to both
optimizations, so the subplans below it stay identical. Unlike caching or writing a table, this
holds nothing in memory, triggers no extra job and needs no cleanup.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor


def shared(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an optimization barrier so branches that read only `columns` reuse upstream shuffles.

    A branch that reads other columns still gets correct results, but needs its own scan.
    """
    # A count would not work: Spark optimizes away its references to non-nullable columns.
    checksum = bit_xor(F.hash(*columns)).alias("checksum")
    return df.observe(f"shared_{uuid.uuid4().hex}", checksum)
