"""Helpers for comparing results with each other and with their reference SQL queries."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelhouse import plain_sql
from funnelhouse.functions.text import WHITE_SPACE
from funnelhouse.sources.feeds import SCHEMAS


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for feed in SCHEMAS:
        path = Path(data_dir) / f"{feed}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    return _get_connection(data_dir).sql(statement).to_arrow_table()


def sql_table(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, plain_sql.statement(query_name))


def sql_rows(data_dir: str, query_name: str) -> list[dict]:
    return sql_table(data_dir, query_name).to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, regardless of the session or system time zone."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = rows.select(*columns) if columns else rows
    values = [tuple(row.values()) for row in collect_dicts(selected_df)]
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def index_by_key(rows: list[dict], key: str = "contact_id") -> dict[str, dict]:
    return {row[key]: row for row in rows}


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal as multisets, comparing doubles to ten significant digits."""
    actual_counts = Counter(map(_normalize_row, actual))
    expected_counts = Counter(map(_normalize_row, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_sql(actual: pa.Table, data_dir: str, query_name: str) -> None:
    expected = sql_table(data_dir, query_name)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text, one operator per line."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue().replace(WHITE_SPACE, "<white space>")


def get_shuffle_row_counts(
    executed_df: DataFrame, key: str, carrying: str
) -> list[int]:
    """Return the row count of each shuffle on `key` that includes the column `carrying`.

    The DataFrame must already have been executed, with adaptive query execution disabled.
    """
    counts = []
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        is_shuffle_on_key = node.simpleString(5).startswith(
            f"Exchange hashpartitioning({key}#"
        )
        if is_shuffle_on_key and carrying in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += map(node.children().apply, range(node.children().size()))
    return counts


def find_plan_subtrees(plan: str, node_name: str) -> list[str]:
    """Return the text of every plan subtree whose root starts with `node_name`."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    subtrees = []
    for start, (depth, line) in enumerate(lines):
        if line[depth:].startswith(node_name):
            ends = (n for n in range(start + 1, len(lines)) if lines[n][0] <= depth)
            subtrees.append(
                "\n".join(text for _, text in lines[start : next(ends, len(lines))])
            )
    return subtrees


def _normalize_row(row: dict) -> tuple:
    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{round(value, 11):.10g}")
        return tuple(value) if isinstance(value, list) else value

    return tuple((name, normalize_value(value)) for name, value in sorted(row.items()))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(f.name, str(f.type).split(", tz=")[0]) for f in table.schema]
