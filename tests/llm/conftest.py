from __future__ import annotations

import pytest

from funnelhouse.llm import shards


@pytest.fixture(autouse=True)
def few_partitions(configure, monkeypatch):
    """Use enough partitions to test partition boundaries while limiting Python worker startup."""
    configure({"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(shards, "MIN_SHARD_BYTES", 1)
