"""Reference implementations of each query in plain DuckDB SQL.

The statements live in the `sql` folder next to each query's code. They favour clarity over
scalability, share no logic with the Spark code, and serve as an independent test oracle.

Each file contains one SELECT. A `-- uses: a, b=c` directive declares the files it depends on as
tables: here, `a` under its own name and `c` aliased as `b`. The first binding of a name takes
precedence, so a query can override the `periods` that its dependencies are evaluated for.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def exists(name: str) -> bool:
    return name in _files()


def statement(name: str) -> str:
    """Build a self-contained statement over the raw feeds, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    _include_table(name, name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _include_table(cte_name: str, file_stem: str, ctes: dict[str, str]) -> None:
    if cte_name in ctes:
        return
    sql = _files()[file_stem].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                alias, _, source = dependency.strip().partition("=")
                _include_table(alias, source or alias, ctes)
    ctes[cte_name] = sql


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
