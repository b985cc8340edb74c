"""Null-safe logic and small helpers for building expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    explode,
    expr,
    lit,
    when,
)

ColumnLike = Column | str

# (condition, value) pairs in order of precedence.
CaseBranches = list[tuple[Column, object]]


def as_column(column: ColumnLike) -> Column:
    return col(column) if isinstance(column, str) else column


def sql_literal(value: str | int | None) -> str:
    """Format a value as a Spark SQL literal."""
    if isinstance(value, str):
        return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
    return "NULL" if value is None else str(value)


def named(**columns: ColumnLike) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def null_as_false(condition: ColumnLike) -> Column:
    """Treat a null condition as false so that it can be safely negated and reported."""
    return as_column(condition).eqNullSafe(True)


def any_row_matches(condition: ColumnLike) -> Column:
    """Aggregate to true if any row in the group meets the condition. Never returns null."""
    return bool_or(null_as_false(condition))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def map_values(text: ColumnLike, mapping: Mapping[str, str]) -> Column:
    """Look up the text in `mapping`, returning null if it is not found."""
    entries = ", ".join(
        sql_literal(item) for entry in mapping.items() for item in entry
    )
    return expr(f"map({entries})")[as_column(text)]


def branch_if_not_null(value: Column) -> tuple[Column, Column]:
    """Build a CASE branch that returns `value` when it is not null."""
    return value.isNotNull(), value


def case_when(branches: CaseBranches, default: object = None) -> Column:
    """Return the value of the first matching branch, treating null conditions as false."""
    (condition, value), *remaining = branches
    case_expr = when(condition, value)
    for condition, value in remaining:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def explode_matches(branches: CaseBranches) -> Column:
    """Explode the distinct non-null values of all matching branches into rows."""
    return explode_distinct(*(when(condition, value) for condition, value in branches))


def explode_distinct(*values: ColumnLike) -> Column:
    """Explode into one row per distinct non-null value."""
    # array_compact also drops nulls, but disables codegen for itself and all of its inputs.
    return explode(array_except(array(*values), array(lit(None))))


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` in a single-row generator to stop the optimizer from inlining it.

    Spark inlines a regular column's expression into every filter on that column. A long expression
    then makes the generated code too large for the JVM to compile. Generators are never inlined.
    """
    return explode(array(value))
