"""String cleaning and matching helpers. In this module, 'empty' means null or ''."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, ifnull, lit, lower, nullif

from funnelhouse.functions.columns import ColumnLike, any_of, as_column, null_as_false

# The characters with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def non_empty(text: ColumnLike) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_non_empty(text: ColumnLike) -> Column:
    """Check whether the text is non-empty. Never returns null."""
    return null_as_false(as_column(text) != "")


def first_non_empty(*columns: ColumnLike) -> Column:
    """Return the first non-empty value, or null if all are empty."""
    return coalesce(*map(non_empty, columns))


def fill_empty(text: ColumnLike, placeholder: str) -> Column:
    """Replace empty values with `placeholder`."""
    return fill_null(non_empty(text), placeholder)


def fill_null(text: ColumnLike, placeholder: str) -> Column:
    """Replace nulls with `placeholder`."""
    return ifnull(text, lit(placeholder))


def contains_any(text: ColumnLike, *keywords: str) -> Column:
    """Check whether the text contains any of the keywords, ignoring case."""
    lowered = lower(text)
    return any_of(lowered.contains(keyword.lower()) for keyword in keywords)


def starts_with_any(text: ColumnLike, *prefixes: str) -> Column:
    """Check whether the text starts with any of the prefixes, ignoring case."""
    lowered = lower(text)
    return any_of(lowered.startswith(prefix.lower()) for prefix in prefixes)


def is_one_of(text: ColumnLike, *values: str) -> Column:
    """Check whether the text equals any of the values, ignoring case."""
    return lower(text).isin([value.lower() for value in values])
