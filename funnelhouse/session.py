"""Spark session setup, shared temporary storage and concurrent job submission."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from funnelhouse.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Tuning only: no result depends on these settings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Paths of the temporary tables written so far in the innermost active `run_with_cleanup` call.
_temp_tables: ContextVar[list[str]] = ContextVar("working_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("funnelhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH so they can import it without installing it."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelhouse-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder for output with no explicit destination."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to the shared folder as Parquet and reading them back.

    The data survives executor loss and, unlike a checkpoint, has accurate size statistics. A
    checkpoint inherits the planner's estimate, which grows across iterative joins until computing
    the estimate itself stalls the job.
    """
    spark = rows.sparkSession
    path = new_run_path(spark, "rows")
    rows.write.parquet(path)
    _temp_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_with_cleanup(
    build: Callable[[], DataFrame], write: Callable[[DataFrame], Result] = cut_lineage
) -> Result:
    """Run `write(build())`, then delete the temporary tables `cut_lineage` wrote during `build`."""
    temp_paths: list[str] = []
    token = _temp_tables.set(temp_paths)
    try:
        rows = build()
    finally:
        _temp_tables.reset(token)
    result = write(rows)
    for path in temp_paths:
        file_system, hadoop_path = files.resolve(rows.sparkSession, path)
        file_system.delete(hadoop_path, True)
    return result


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrapping per item gives each thread its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
