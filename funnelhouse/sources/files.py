"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and cloud paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    least,
    lit,
    replace,
    split,
    url_decode,
)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `uri` and modification time (`changed`, in ms) of each file at or under `path`."""
    raw_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files_df = raw_df.selectExpr(
        "_metadata.file_path uri", "unix_millis(modificationTime) changed"
    )
    uris = raw_df.inputFiles()
    if files_df.count() == len(uris):
        return files_df
    # The scan skips zero-byte files, so add them explicitly.
    statuses = ((uri, _get_file_status(spark, uri)) for uri in uris)
    empty_files = [
        (uri, status.getModificationTime())
        for uri, status in statuses
        if not status.getLen()
    ]
    return files_df.union(spark.createDataFrame(empty_files, files_df.schema))


def relative_path(spark: SparkSession, path: str, uri: str) -> Column:
    """Return the `uri` column relative to `path`, or the file name if `path` is the file itself."""
    depth = len([part for part in qualified(spark, path).split("/") if part])
    parts = array_remove(split(uri, "/"), "")
    relative_parts = F.slice(parts, least(lit(depth + 1), F.size(parts)), F.size(parts))
    return url_decode(replace(array_join(relative_parts, "/"), lit("+"), lit("%2B")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_path_signature(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return the path, size in bytes and modification time, used to detect unchanged inputs."""
    file_system, hadoop_path = resolve(spark, path)
    return (
        path,
        size(spark, path),
        file_system.getFileStatus(hadoop_path).getModificationTime(),
    )


def is_input_within_size(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame has input files and their total size is at most `max_bytes`."""
    paths, total_bytes = rows.inputFiles(), 0
    for path in paths:
        total_bytes += _get_file_status(rows.sparkSession, path).getLen()
        if total_bytes > max_bytes:
            return False
    return bool(paths)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total input file size is within the session's broadcast join threshold."""
    return is_input_within_size(
        rows, rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def resolve(spark: SparkSession, path: str, is_uri: bool = False):
    """Return the Hadoop `FileSystem` and `Path` via the JVM, as PySpark has no equivalent API."""
    jvm = spark._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        jvm.java.net.URI(path) if is_uri else path
    )
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_file_status(spark: SparkSession, uri: str):
    file_system, hadoop_path = resolve(spark, uri, is_uri=True)
    return file_system.getFileStatus(hadoop_path)
