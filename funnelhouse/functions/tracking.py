"""Expressions for parsing URLs, tracking parameters and campaign names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    when,
)

from funnelhouse.functions.columns import ColumnLike, as_column, null_as_false
from funnelhouse.functions.text import (
    starts_with_any,
    fill_empty,
    first_non_empty,
    is_non_empty,
    is_one_of,
    contains_any,
    non_empty,
)

# Source labels have the format 'campaign -- ad'.
AD_SEPARATOR = " -- "

# URL escape sequences that ad links use in campaign names.
CAMPAIGN_ESCAPES = {"%7C": "|", "%2F": "/", "%2B": "+", "%20": " ", "+": " "}

# Campaign prefixes and mediums that identify an organic click on the business listing.
LISTING_PREFIXES = ("gmb", "gbp")
ORGANIC_MEDIUMS = ("organic", "gbp", "gmb")

# Matches URL-encoded '|', '/', '+', ' ' and '&', and any character other than a-z and 0-9.
_CAMPAIGN_KEY_STRIP_PATTERN = r"%(?:7c|2f|2b|20|26)|[^a-z0-9]"

_URL_PATH = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)"


def extract_url_parameter(url: ColumnLike, name: str) -> Column:
    """Extract a URL parameter's first non-empty value without decoding it, or '' if absent."""
    return regexp_extract(url, f"{name}=([^&]+)", 1)


def decoded(text: ColumnLike, escapes: Mapping[str, str]) -> Column:
    """Decode only the given escape sequences, applying the replacements in order."""
    text = as_column(text)
    for escape, character in escapes.items():
        text = replace(text, lit(escape), lit(character))
    return text


def page_path(url: ColumnLike) -> Column:
    """Extract the lowercase URL path without trailing slashes.

    Returns '/' for a host-only URL and null for an empty URL.
    """
    path = rtrim(lower(regexp_extract(url, _URL_PATH, 1)), lit("/"))
    return when(is_non_empty(url), fill_empty(path, "/"))


def campaign_key(name: ColumnLike) -> Column:
    """Normalize a campaign name into a join key shared by the ad network and the CRM."""
    return regexp_replace(lower(name), _CAMPAIGN_KEY_STRIP_PATTERN, "")


def campaign_letters(name: ColumnLike) -> Column:
    """Lowercase the name and keep only a-z and 0-9, including those in URL escape sequences."""
    return regexp_replace(lower(name), "[^a-z0-9]", "")


def extract_campaign(source_label: ColumnLike) -> Column:
    """Extract the campaign from a 'campaign -- ad' label."""
    return substring_index(source_label, AD_SEPARATOR, 1)


def build_campaign_ad_label() -> Column:
    """Build a submission's 'campaign -- ad' label, omitting the ad if it is missing."""
    return concat_ws(AD_SEPARATOR, "campaign", non_empty("utm_content"))


def submission_label() -> Column:
    """Return a submission's most specific source label, or null if it has none."""
    return when(is_non_empty("campaign"), build_campaign_ad_label()).otherwise(
        first_non_empty("form_name", "session_source", "event_source")
    )


def matches_traffic_source(referrers: Sequence[str], sources: Sequence[str]) -> Column:
    """Check whether the referrer contains any of `referrers` or the utm_source is in `sources`."""
    return contains_any("referrer", *referrers) | is_one_of("url_source", *sources)


def is_listing_campaign(campaign: ColumnLike) -> Column:
    return null_as_false(starts_with_any(campaign, *LISTING_PREFIXES))


def is_organic_medium(medium: ColumnLike) -> Column:
    return null_as_false(is_one_of(medium, *ORGANIC_MEDIUMS))
