"""Physical plan checks for the corpus queries, including jobs that write intermediate tables."""

from __future__ import annotations

import re

import pytest

from funnelhouse.llm import frames, queries
from tests.support.compare import physical_plan


@pytest.fixture
def plans_of(spark, sample_dir, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_cut_lineage = frames.cut_lineage

    def spy_cut_lineage(df):
        plans.append(physical_plan(df))
        return original_cut_lineage(df)

    monkeypatch.setattr(frames, "cut_lineage", spy_cut_lineage)
    return lambda query: "\n".join([physical_plan(query(spark, sample_dir)), *plans])


@pytest.mark.parametrize(
    "query", [queries.license_scan, queries.quality_rules, queries.source_mix]
)
def test_plans_have_no_python_execution_or_cross_joins(plans_of, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans_of(query)
    )


@pytest.mark.parametrize(
    "query", [queries.page_texts, queries.license_scan, queries.quality_rules]
)
def test_per_document_queries_do_not_shuffle(plans_of, query):
    assert "Exchange" not in plans_of(query)
