"""Helpers for any file system accessible through the cluster's Hadoop configuration."""

import json
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from cityclimate.errors import InvalidInput, MissingInput
from cityclimate.session import session_options


def _resolve(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one Py4J call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInput``, with ``description`` in the message, if the path does not exist."""
    if not exists(spark, path):
        raise MissingInput(f"{description} not found at {path}")


def require_directory_tree(spark: SparkSession, root: str, description: str) -> None:
    """Like ``require_path``, but also check that the JVM can list Chinese file names under ``root``.

    A JVM started in the plain C locale silently skips such names on the local file system.
    """
    require_path(spark, root, description)
    ascii_only = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") in (
        "ANSI_X3.4-1968",
        "US-ASCII",
    )
    if ascii_only and qualify_path(spark, root).startswith("file:"):
        raise InvalidInput(
            f"Chinese names below {root} cannot be listed; start Spark with LC_ALL=C.UTF-8"
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Parse a small marker file as JSON. Return None if it is missing or partially written."""
    try:
        return json.loads(read_marker(spark, path) or "")
    except json.JSONDecodeError:
        return None


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits file listing to one task per core instead of one per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_options(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def use_concurrent_writers(spark: SparkSession, folders: int) -> AbstractContextManager:
    """Return a context manager that lets a task write to ``folders`` partitions at once, avoiding a partition sort."""
    return session_options(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(folders + 1)}
    )


def read_parquet(
    spark: SparkSession, schema: str, paths: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Read Parquet files and folders with an explicit schema. Return an empty DataFrame if ``paths`` is empty."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", recursive)
    with limit_listing_parallelism(spark):
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)
