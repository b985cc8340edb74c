"""Ordered keyword rules for classifying free text.

Each rule set compiles to a single SQL expression. Building it with the Column API would add
hundreds of Py4J round trips to the startup time of every report.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sql_literal

Label = str | int


@dataclass(frozen=True)
class Rule:
    """Assigns `label` to text that contains, equals or starts with a lowercase keyword."""

    label: Label
    contains: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()
    starts: tuple[str, ...] = ()

    def condition(self, expr: str) -> str:
        """Build a case-insensitive SQL predicate on the column name or SQL expression `expr`."""
        return " OR ".join(
            [
                f"contains(lower({expr}), {sql_literal(keyword)})"
                for keyword in self.contains
            ]
            + [f"lower({expr}) = {sql_literal(keyword)}" for keyword in self.equals]
            + [
                f"startswith(lower({expr}), {sql_literal(keyword)})"
                for keyword in self.starts
            ]
        )


def classify(expr: str, rules: Iterable[Rule], default: Label | None = None) -> Column:
    """Label a column or SQL expression with the first matching rule, falling back to `default`."""
    cases = " ".join(
        f"WHEN {r.condition(expr)} THEN {sql_literal(r.label)}" for r in rules
    )
    return F.expr(f"CASE {cases} ELSE {sql_literal(default)} END")
