"""Expressions for monetary amounts and ratios. Amounts are decimals; only ratios are doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_divide, zeroifnull

from funnelhouse.functions.columns import ColumnLike, as_column


def zero_if_null(number: ColumnLike) -> Column:
    return zeroifnull(number)


def parse_number_or_zero(column: str, data_type: str = "bigint") -> Column:
    """Cast a string column to a number, defaulting to 0 for null or malformed values."""
    return expr(f"coalesce(try_cast({column} AS {data_type}), CAST(0 AS {data_type}))")


def to_money(amount: ColumnLike) -> Column:
    """Cast an amount to decimal(18,2) for reporting, treating null as 0."""
    return zero_if_null(amount).cast("decimal(18,2)")


def from_minor_units(amount: ColumnLike, scale: int) -> Column:
    """Convert cents (scale 2) or micros (scale 6) to exact currency units, treating null as 0."""
    return zero_if_null(amount) * decimal_literal(Decimal(1).scaleb(-scale))


def converted(amount: ColumnLike, exchange_rate: Decimal | float) -> Column:
    """Convert to local currency, keeping four decimal places so that amounts sum to their total."""
    return (as_column(amount) * decimal_literal(exchange_rate)).cast("decimal(18,4)")


def decimal_literal(number: Decimal | float) -> Column:
    """Build a decimal literal from the number's string form to avoid floating-point error."""
    return lit(Decimal(str(number)))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)
