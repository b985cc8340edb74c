"""CSV and JSON exports that preserve column order, nulls and exact string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, lit, when, xxhash64

from funnelhouse.operators.totals import sum_by_key

_ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Shared by the writer and the reader. CSV quoting follows RFC 4180.
FORMAT_OPTIONS = {
    "csv": {
        **_ISO_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}


def export(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write `df` to a new folder, one file per partition, and return the data read back from it.

    NaN is written as null because JSON cannot represent it. Fails if `path` already exists.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(f"Cannot export as {file_format!r}; choose csv or json")
    options = FORMAT_OPTIONS[file_format]
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    cleaned_df = df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_columns}
    )
    cleaned_df.write.save(path, file_format, **options)
    return df.sparkSession.read.load(path, file_format, df.schema, **options)


def checksums_match(dfs: Sequence[DataFrame]) -> bool:
    """Return whether all DataFrames have the same row count and checksum.

    Each is scanned once, and no input rows are shuffled.
    """
    checksum = xxhash64("*").cast("decimal(20,0)")
    checksum_dfs = [
        df.select(lit(True).alias(f"rows_{n}"), checksum.alias(f"checksum_{n}"))
        for n, df in enumerate(dfs)
    ]
    totals = sum_by_key([], *checksum_dfs).first()
    return (
        len({(totals[f"rows_{n}"], totals[f"checksum_{n}"]) for n in range(len(dfs))})
        == 1
    )
