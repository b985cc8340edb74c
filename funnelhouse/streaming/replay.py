"""Replay previously landed feeds through the streaming load in a few micro-batches."""

from __future__ import annotations

from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame

from funnelhouse.session import run_concurrently
from funnelhouse.sources import files
from funnelhouse.sources.feeds import Feeds
from funnelhouse.streaming.ingest import StreamingIngest

NUM_BATCHES = 3
BYTES_PER_CHUNK = 32 << 20


def replay(landing: Feeds, ingest: StreamingIngest) -> None:
    """Stream every row of the ingest's feeds, blocking until the last micro-batch is written.

    A rerun with the same store and unchanged feeds resumes from the checkpoint.
    """
    spark = landing.spark
    work_dir = _get_work_folder(landing, ingest)

    def read_stream(feed: str) -> DataFrame:
        return _read_micro_batches(landing, Feeds(spark, work_dir), feed)

    streams = dict(
        zip(ingest.feeds, run_concurrently(spark, read_stream, ingest.feeds))
    )
    ingest.start(streams, f"{work_dir}/checkpoint").awaitTermination()


def _get_work_folder(landing: Feeds, ingest: StreamingIngest) -> str:
    """Return a working directory in the store, keyed by a hash of the inputs and settings."""
    signatures = [
        files.get_path_signature(landing.spark, landing.path(feed))
        for feed in ingest.feeds
    ]
    job_key = (signatures, [spec.name for spec in ingest.specs], ingest.lookback)
    return f"{ingest.store.folder}/work_replays/{sha256(repr(job_key).encode()).hexdigest()[:16]}"


def _read_micro_batches(landing: Feeds, staging: Feeds, feed: str) -> DataFrame:
    """Stream a feed. Micro-batches read whole files, so repartition first if there are too few."""
    spark = landing.spark
    df = landing.read(feed)
    source = landing
    if len(df.inputFiles()) < NUM_BATCHES:
        source = staging
        if not files.exists(spark, f"{staging.path(feed)}/_SUCCESS"):
            files_per_batch = (
                files.size(spark, landing.path(feed)) // (NUM_BATCHES * BYTES_PER_CHUNK)
                + 1
            )
            # Files left by an interrupted attempt only add duplicates, and the load is idempotent.
            df.repartition(NUM_BATCHES * files_per_batch).write.parquet(
                staging.path(feed), "append"
            )
    file_count = len(source.read(feed).inputFiles())
    return source.stream(feed, files_per_batch=ceil(file_count / NUM_BATCHES))
