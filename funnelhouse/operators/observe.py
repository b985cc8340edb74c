"""Evaluate data quality rules as part of an existing Spark job, without an extra scan."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, unix_micros, when


class QualityRule(NamedTuple):
    """A rule violated by rows matching the SQL predicate `broken_if`. `warning` describes them."""

    name: str
    broken_if: str
    warning: str | None = None


class RuleResult(NamedTuple):
    """The result of evaluating one rule. `last_pulled` is in microseconds since the epoch."""

    subject: str
    rule: str
    checked: int
    violations: int
    last_pulled: int | None


class QualityObserver:
    """Collect quality metrics during the first action that fully reads the `rows` attribute.

    The data is unchanged. Counts come from Spark's observed metrics, which may double-count if a
    stage is retried after an executor is lost. They are meant for monitoring, and no stored row
    depends on them.
    """

    def __init__(
        self, subject: str, rows: DataFrame, rules: Sequence[QualityRule]
    ) -> None:
        self._subject = subject
        self._rules = rules
        self._unwatched = rows
        pulled_at = (
            unix_micros("pulled_at") if "pulled_at" in rows.columns else lit(None)
        )
        self._totals = [
            count("*").alias("checked"),
            F.max(pulled_at.cast("long")).alias("last_pulled"),
            *(
                count(when(expr(rule.broken_if), True)).alias(rule.name)
                for rule in rules
            ),
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._totals) if rules else rows

    def findings(self) -> list[RuleResult]:
        """Return one result per rule. Call only after the action has finished."""
        if not self._rules:
            return []
        # Adaptive query execution eliminates empty stages along with their observed metrics.
        has_metrics = self._observation._jo.getRow().size()
        metrics = (
            self._observation.get
            if has_metrics
            else self._unwatched.agg(*self._totals).first()
        )
        return [
            RuleResult(
                self._subject,
                rule.name,
                metrics["checked"],
                metrics[rule.name],
                metrics["last_pulled"],
            )
            for rule in self._rules
        ]
