"""The daily web and search reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from funnelhouse.functions.dates import parse_compact_date, parse_iso_date
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.vocabulary import NONE

REPORTS = ("sessions", "daily", "pages", "events", "search")

DIMENSION_COLUMNS = (
    "session_source",
    "session_medium",
    "country",
    "city",
    "page_path",
    "event_name",
    "dimension_name",
    "dimension_value",
)

METRIC_TYPES = {
    "sessions": "bigint",
    "engaged_sessions": "bigint",
    "total_users": "bigint",
    "active_users": "bigint",
    "new_users": "bigint",
    "page_views": "bigint",
    "key_events": "bigint",
    "event_count": "bigint",
    "click_count": "bigint",
    "impressions": "bigint",
    "bounce_rate": "decimal(8,4)",
    "avg_position": "decimal(8,2)",
}

# The date comes first, so output files are sorted by it and date filters skip most data pages.
KEY = ("report_date", "site", "report", *DIMENSION_COLUMNS)


def report_date() -> Column:
    """Parse the raw report date, returning null if invalid. The search report uses ISO dates."""
    return when(col("report") == "search", parse_iso_date("report_date")).otherwise(
        parse_compact_date("report_date")
    )


def get_latest_report_rows(raw_df: DataFrame) -> DataFrame:
    """Return the latest metrics per site, report, date and dimensions.

    Restated rows replace earlier versions rather than adding to them.
    """
    versions_df = raw_df.withColumn("report_date", report_date()).selectExpr(
        "site",
        "report",
        "report_date",
        *(
            f"IF({column} != '', {column}, '{NONE}') AS {column}"
            for column in DIMENSION_COLUMNS
        ),
        *(f"coalesce({metric}, 0) AS {metric}" for metric in METRIC_TYPES),
        "seq",
    )
    return latest_per_key(versions_df.filter("report_date IS NOT NULL"), KEY, "seq")
