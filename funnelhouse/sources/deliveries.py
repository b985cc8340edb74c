"""Load JSON pages and CSV uploads from the landed files table or directly from a file system."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    lit,
    row_number,
    split,
    timestamp_millis,
    try_element_at,
)

from funnelhouse.functions.columns import named
from funnelhouse.functions.text import fill_null
from funnelhouse.operators.totals import single_row_df, stack
from funnelhouse.sources import files, pages, sheets

SHEET_FEEDS = (sheets.OUTSIDE_LIST, sheets.WIDE_REPORT)
KNOWN_FEEDS = (*pages.RECORD_SCHEMAS, *SHEET_FEEDS)

# A file's sequence number combines its modification time in milliseconds with a tie-breaker.
_FILES_PER_MILLISECOND = 1_000_000


@dataclass(frozen=True)
class Delivery:
    """Input `files` in the landed files schema, and the `lines` of each feed's latest sheets.

    Sheets are read only through `lines`, so their `body` may be empty.
    """

    files: DataFrame
    lines: Mapping[str, DataFrame]

    @classmethod
    def from_table(cls, landed_df: DataFrame) -> Delivery:
        return cls(
            landed_df,
            {
                feed: sheets.get_latest_sheet_lines(landed_df, feed)
                for feed in SHEET_FEEDS
            },
        )

    @classmethod
    def from_path(
        cls, spark: SparkSession, path: str, feed: str | None = None
    ) -> Delivery:
        """Load one `feed` from a file or folder or, if omitted, each feed from its own subfolder.

        Files are sequenced by modification time, with the later file name treated as newer on
        ties. Their sequence numbers exceed any that an incrementing counter would reach.
        """
        feed_folders = {name: f"{path}/{name}" for name in KNOWN_FEEDS}
        existing_folders = {
            name: folder
            for name, folder in feed_folders.items()
            if files.exists(spark, folder)
        }
        folders = {feed: path} if feed else existing_folders

        empty_df = (
            single_row_df(spark)
            .limit(0)
            .selectExpr("'' feed", "'' file_name", "'' body")
        )
        paginated_feeds = [name for name in pages.RECORD_SCHEMAS if name in folders]
        bodies_df = stack(
            empty_df,
            *(_read_pages(spark, folders[name], name) for name in paginated_feeds),
        )
        landed_df = _list_feed_files(spark, path, feed).join(
            bodies_df, ["feed", "file_name"], "left"
        )
        lines_by_feed = {
            name: sheets.split_sheet_lines(empty_df) for name in SHEET_FEEDS
        } | {
            name: sheets.read_sheets(spark, folders[name])
            for name in folders.keys() & SHEET_FEEDS
        }
        return cls(landed_df.withColumn("body", fill_null("body", "")), lines_by_feed)


def _read_pages(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read pages as raw text so they get the same validation as those in the landed files table."""
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_name = files.relative_path(spark, path, "_metadata.file_path")
    return raw_df.select(*named(feed=lit(feed), file_name=file_name, body="value"))


def _list_feed_files(spark: SparkSession, path: str, feed: str | None) -> DataFrame:
    """List each file's `seq`, `pulled_at`, `feed` and `file_name` without reading its contents."""
    relative_path = files.relative_path(spark, path, "uri")
    parts = array(lit(feed), relative_path) if feed else split(relative_path, "/", 2)
    tie_breaker = row_number().over(
        Window.partitionBy("changed").orderBy(relative_path)
    )
    return files.list_files(spark, path).select(
        *named(
            seq=col("changed") * _FILES_PER_MILLISECOND + tie_breaker,
            pulled_at=timestamp_millis("changed"),
            feed=fill_null(try_element_at(parts, lit(-2)), ""),
            file_name=element_at(parts, -1),
        )
    )
