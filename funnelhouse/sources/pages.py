"""Parse records from landed JSON pages of the form {"data": [records], "has_more": ...}."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    isnull,
    lit,
    md5,
    posexplode,
    when,
)

from funnelhouse.functions.columns import prevent_inlining, case_when, null_as_false
from funnelhouse.functions.dates import parse_iso_date

# The fields read from the records of each paginated feed.
RECORD_SCHEMAS = {
    "charges": """id string, status string, paid boolean, amount bigint, amount_refunded bigint,
        created bigint, description string, metadata struct<contactId string>""",
    "balance": """id string, type string, reporting_category string, amount bigint, fee bigint,
        net bigint, currency string, created bigint, description string, source string""",
    "search_ads": """segments struct<date string>, campaign struct<id string, name string>,
        metrics struct<cost_micros bigint, impressions bigint, clicks bigint, conversions double,
            conversions_value double>""",
    "ad_campaigns": "id string, name string, account_id string",
}

# A record's current version is its last occurrence on the most recently landed page.
VERSION_ORDER = ("seq", "position")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_page_entries(landed_files: DataFrame, feed: str) -> DataFrame:
    """Explode the pages of `feed` into rows with a raw `entry`, parsed `record` and `position`.

    A truncated or malformed page yields no entries, even if some are complete. An entry that is
    not an object, or has a field of the wrong type, does not affect the other entries.
    """
    pages_df = landed_files.filter(col("feed") == feed)
    entries_df = pages_df.select(
        "*", posexplode(_entries()).alias("position", "entry")
    ).drop("body")
    return entries_df.withColumn(
        "record", prevent_inlining(from_json("entry", RECORD_SCHEMAS[feed]))
    )


def parse_page_records(landed_files: DataFrame, feed: str) -> DataFrame:
    """Return all versions of the `feed` records that have a key, with `seq` and `position`."""
    valid_df = parse_page_entries(landed_files, feed).filter(
        missing_key_reason(feed).isNull()
    )
    return valid_df.select("record.*", *VERSION_ORDER)


def record_key(feed: str) -> dict[str, Column]:
    """Return the key columns of a `record` by field name. Missing or invalid values are null."""
    if feed != "search_ads":
        return {"id": col("record.id")}
    day = parse_iso_date("record.segments.date").cast("string")
    return {"campaign.id": col("record.campaign.id"), "segments.date": day}


def missing_key_reason(feed: str) -> Column:
    """Return the reason a `record` has no valid key, or null if it has one."""
    key_fields = record_key(feed).items()
    return case_when(
        [(value.isNull(), f"no readable {name}") for name, value in key_fields]
    )


def problem() -> Column:
    """Return the validation error for a page's `body`, or null if it contains a record list."""
    return case_when(
        [
            (isnull("body"), "no body"),
            (~_is_single_json_value(), "broken JSON"),
            (isnull(_parse_data_array()), "no record list"),
        ]
    )


def unreadable_pages(landed_files: DataFrame) -> DataFrame:
    """Return the pages without a valid record list, with the reason in the `problem` column."""
    pages_df = landed_files.filter(col("feed").isin(*RECORD_SCHEMAS))
    invalid_df = pages_df.withColumn("problem", prevent_inlining(problem())).dropna(
        subset="problem"
    )
    return invalid_df.select(
        "feed", "file_name", "seq", "pulled_at", "problem"
    ).distinct()


def _entries() -> Column:
    return when(_is_single_json_value(), _parse_data_array())


def _parse_data_array() -> Column:
    return from_json("body", "data array<string>", _STRICT_JSON_OPTIONS)["data"]


def _is_single_json_value() -> Column:
    """Check that `body` is exactly one JSON value with no trailing content.

    Spark's parsers stop after the first value, so the body is wrapped in an array to expose
    anything after it. The array must end with a sentinel: the body's own digest, which the body
    cannot contain.
    """
    digest = md5("body")
    json_array = concat(lit("["), "body", lit(', "'), digest, lit('"]'))
    return null_as_false(
        F.slice(from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS), 2, 2)
        == array(digest)
    )
