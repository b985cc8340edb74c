"""Ad delivery metrics from the social and search networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
)

from funnelhouse.functions.columns import named, sql_literal
from funnelhouse.functions.dates import parse_iso_date
from funnelhouse.functions.numbers import (
    from_minor_units,
    zero_if_null,
    parse_number_or_zero,
)
from funnelhouse.functions.text import fill_empty, fill_null
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.operators.totals import sum_by_key, stack
from funnelhouse.sources.pages import VERSION_ORDER, parse_page_records
from funnelhouse.vocabulary import NONE

# The social network's action types.
FORM_LEAD = "lead"
PIXEL_LEAD = "offsite_conversion.fb_pixel_lead"
PIXEL_CUSTOM = "offsite_conversion.fb_pixel_custom"
MESSENGER_LEAD = "onsite_conversion.messaging_conversation_started_7d"
CALL_LEAD = "offsite_lead_add_20_s_calls"
VIDEO_VIEW = "video_view"
OFFSITE_PREFIX = "offsite_conversion."
LEAD_ACTIONS = (FORM_LEAD, PIXEL_LEAD, PIXEL_CUSTOM)

# Each key starts with the date, so output files are sorted by it and date filters skip most pages.
DAILY_KEY = ("report_date", "account_id", "campaign_id", "country")
WINDOW_KEY = ("date_start", "date_stop", "account_id", "campaign_id")
SEARCH_KEY = ("report_date", "campaign_id")


def daily_delivery(raw: DataFrame) -> DataFrame:
    """Return delivery metrics per campaign, day and country, keeping the latest restatement."""
    result = col("result")
    versions = (
        _filter_by_grain(raw, "day")
        .withColumn("result", _primary_result())
        .select(
            *_delivery_columns(),
            *named(
                report_date="date_start",
                country=fill_empty("country", NONE),
                result_event=result["event"],
                result_count=zero_if_null(result["count"]),
                result_leads=zero_if_null(
                    when(result["event"].isin(*LEAD_ACTIONS), result["count"])
                ),
            ),
        )
    )
    return latest_per_key(versions, DAILY_KEY, "seq")


def window_delivery(raw: DataFrame) -> DataFrame:
    """Return totals per campaign and reporting window. Windows overlap, so never sum across them."""
    versions = _filter_by_grain(raw, "window").select(
        *_delivery_columns(),
        "date_start",
        "date_stop",
        *named(
            reach=parse_number_or_zero("reach"),
            form_leads=_sum_actions("actions", FORM_LEAD),
            pixel_leads=_sum_actions("actions", PIXEL_LEAD),
            pixel_custom=_sum_actions("actions", PIXEL_CUSTOM),
            messenger_leads=_sum_actions("actions", MESSENGER_LEAD),
            call_leads=_sum_actions("actions", CALL_LEAD),
            video_3s=expr(_last_action_value_sql(sql_literal(VIDEO_VIEW))),
            video_thruplay=_sum_actions("video_thruplay"),
            video_p50=_sum_actions("video_p50"),
            video_p95=_sum_actions("video_p95"),
        ),
    )
    return latest_per_key(versions, WINDOW_KEY, "seq")


def mark_latest_windows(windows: DataFrame) -> DataFrame:
    """Add `is_latest`, true for the most recent reporting window of each campaign.

    Partition size is bounded by the number of possible date ranges.
    """
    newest_first = Window.partitionBy("account_id", "campaign_id").orderBy(
        desc_nulls_last("date_stop"), desc("date_start")
    )
    return windows.withColumn("is_latest", row_number().over(newest_first) == 1)


def search_delivery(landed_files: DataFrame) -> DataFrame:
    """Return search ad delivery metrics per campaign and day."""
    versions = parse_page_records(landed_files, "search_ads").select(
        *VERSION_ORDER,
        *named(
            report_date=parse_iso_date("segments.date"),
            campaign_id="campaign.id",
            campaign_name="campaign.name",
            spend=from_minor_units("metrics.cost_micros", 6).try_cast("decimal(18,6)"),
            impressions=zero_if_null("metrics.impressions"),
            clicks=zero_if_null("metrics.clicks"),
            conversions=zero_if_null("metrics.conversions"),
            conversions_value=zero_if_null("metrics.conversions_value"),
        ),
    )
    return latest_per_key(versions, SEARCH_KEY, *VERSION_ORDER).drop("position")


def campaign_list(landed_files: DataFrame) -> DataFrame:
    """Return all social network campaigns, including those that never ran."""
    versions = parse_page_records(landed_files, "ad_campaigns")
    return latest_per_key(versions, ["id"], *VERSION_ORDER).selectExpr(
        "id AS campaign_id", "name AS campaign_name", "account_id", "seq"
    )


def spend_by_network(social: DataFrame, search: DataFrame) -> DataFrame:
    """Union the daily campaign metrics of both networks, leaving spend in its original currency."""
    columns = (*SEARCH_KEY, "spend", "impressions", "clicks")
    combined = stack(
        search.select(lit("search").alias("network"), *columns, "conversions"),
        sum_by_key(SEARCH_KEY, social.select(*columns)).withColumn(
            "network", lit("social")
        ),
    )
    return combined.withColumn("spend", col("spend").cast("decimal(18,6)"))


def _filter_by_grain(raw: DataFrame, grain: str) -> DataFrame:
    return raw.filter((col("grain") == grain) & isnotnull("date_start"))


def _delivery_columns() -> list[Column | str]:
    return [
        "account_id",
        "campaign_name",
        "objective",
        "seq",
        *named(
            campaign_id=fill_null("campaign_id", ""),
            spend=parse_number_or_zero("spend", "decimal(12,2)"),
            impressions=parse_number_or_zero("impressions"),
            clicks=parse_number_or_zero("click_count"),
            link_clicks=parse_number_or_zero("link_clicks"),
            total_leads=_sum_actions("actions", *LEAD_ACTIONS),
        ),
    ]


def _sum_actions(actions_col: str, *action_types: str) -> Column:
    """Sum the values in an action array, including duplicates, optionally filtered by type."""
    value_sql = "try_cast(action.value AS bigint)"
    if action_types:
        value_sql = f"IF(action.action_type IN ({', '.join(map(sql_literal, action_types))}), {value_sql}, 0)"
    return expr(
        f"nvl(aggregate({actions_col}, 0L, (total, action) -> total + nvl({value_sql}, 0)), 0)"
    )


def _last_action_value_sql(action_type: str) -> str:
    """Build SQL for the value of the last action whose type is the SQL expression `action_type`."""
    last_action = f"try_element_at(filter(actions, action -> action.action_type = {action_type}), -1)"
    return f"nvl(try_cast({last_action}.value AS bigint), 0)"


def _primary_result() -> Column:
    """Return the `event` and `count` that the network reports as the row's result, or null.

    Form leads take precedence, then pixel leads, then the most frequent off-site conversion.
    """
    events = f"""filter(array_distinct(actions.action_type),
        event -> event = '{FORM_LEAD}' OR startswith(event, '{OFFSITE_PREFIX}'))"""
    candidates = f"""transform({events}, (event, position) -> struct(
        event = '{FORM_LEAD}' AS is_form, event = '{PIXEL_LEAD}' AS is_pixel,
        {_last_action_value_sql("event")} AS count, -position AS listed_first, event AS event))"""
    return expr(f"array_max(filter({candidates}, candidate -> candidate.count > 0))")
