"""Match keys for identity resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lower, regexp_replace, right, when

from funnelhouse.functions.columns import ColumnLike, null_as_false
from funnelhouse.functions.rules import Rule, classify
from funnelhouse.functions.text import is_non_empty, is_one_of, trimmed
from funnelhouse.vocabulary import AUTO_RESPONDERS

# Dialling prefixes; a leading zero with no country code indicates a domestic number.
PHONE_COUNTRIES = (
    Rule("Pakistan", starts=("+92", "0092")),
    Rule("India", starts=("+91", "0091")),
    Rule("Australia", starts=("+61", "0")),
)


def has_email(email: ColumnLike) -> Column:
    """Check whether the email address contains any non-whitespace characters."""
    return is_non_empty(trimmed(email))


def normalize_email(email: ColumnLike) -> Column:
    """Lowercase the email address. Blanks become null so that they never match each other."""
    return when(has_email(email), lower(email))


def phone_key(phone: ColumnLike) -> Column:
    """Return the last nine digits to omit any country code, or null with fewer than eight."""
    digits = right(regexp_replace(phone, "[^0-9]+", ""), lit(9))
    return when(length(digits) >= 8, digits)


def classify_phone_country(phone: str) -> Column:
    return classify(f"translate({phone}, ' -', '')", PHONE_COUNTRIES, "Other")


def is_auto_responder(contact_name: ColumnLike) -> Column:
    return null_as_false(is_one_of(trimmed(contact_name), *AUTO_RESPONDERS))
