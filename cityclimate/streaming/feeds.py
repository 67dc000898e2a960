"""Streaming sources for observations and station files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, timestamp_micros

from cityclimate.operators.skew import join_lookup
from cityclimate.sources import trees
from cityclimate.sources.archive import SCHEMAS, read_table
from cityclimate.storage import files
from cityclimate.storage.scratch import materialize

# By default, Spark ignores new files whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder using the schema of an archive table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(folder)


def _read_staged(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return files.read_parquet(
        spark, schema, [folder] if files.exists(spark, folder) else []
    )


def read_station_file_stream(
    spark: SparkSession, root: str, staging_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream station files from a tree of city folders, as input for ``FileIngest``.

    Spark's file source skips empty files and names that start with ``.`` or ``_``. Each call copies
    any new such files to ``staging_dir``, which is unioned into the stream.
    """
    files.require_directory_tree(spark, root, "folder of cities")
    is_hidden = col("file_path").rlike(trees.HIDDEN_FROM_SPARK)
    skipped_df = trees.list_tree(spark, root).filter(is_hidden | (col("size") == 0))
    unstaged_df = join_lookup(
        skipped_df,
        _read_staged(spark, staging_dir, "file_path string"),
        "file_path",
        "left_anti",
    )
    trees.read_listed(unstaged_df, root).write.mode("append").parquet(staging_dir)

    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )
    relative_path_expr = f"substring(path, {len(files.qualify_path(spark, root).rstrip('/')) + 2}) AS file_path"
    source_df = reader.load(root, "binaryFile").selectExpr(
        relative_path_expr, "content AS file_bytes"
    )
    staged_df = read_parquet_stream(
        spark, staging_dir, "weather_files", files_per_batch
    ).select(*source_df.columns)
    return source_df.filter(~is_hidden & (length("file_bytes") > 0)).union(staged_df)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay an archive table in about ``num_batches`` micro-batches, for a backfill and later incremental runs.

    An archive can grow by adding or rewriting files, but a file stream only detects additions, so the
    stream reads a copy under ``staging_dir``. Each call scans the source files from the oldest new or
    modified one onwards, and appends the rows whose key (the first column) is not yet staged.
    """
    source_df = read_table(spark, data_dir, table)
    rows_dir = f"{staging_dir}/rows"
    manifest_dir = f"{staging_dir}/sources"
    key_col = source_df.columns[0]
    version_expr = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"
    mtime_col = "_metadata.file_modification_time"
    source_files_df = source_df.selectExpr(
        f"{version_expr} AS version", f"unix_micros({mtime_col}) AS modified"
    ).distinct()
    changed_files_df = materialize(
        source_files_df.join(
            _read_staged(spark, manifest_dir, "version string"), "version", "left_anti"
        )
    )
    # Filtering on modification time prunes older files without opening them.
    min_mtime = lit(changed_files_df.agg(F.min("modified")).first()[0]).cast("bigint")
    candidates_df = source_df.filter(col(mtime_col) >= timestamp_micros(min_mtime))
    row_count, min_key, max_key = candidates_df.agg(
        count("*"), F.min(key_col), F.max(key_col)
    ).first()
    staged_keys_df = (
        _read_staged(spark, rows_dir, SCHEMAS[table])
        .filter(col(key_col).between(min_key, max_key))
        .select(key_col)
    )
    new_rows_df = join_lookup(candidates_df, staged_keys_df, key_col, "left_anti")
    records_per_file = math.ceil(
        row_count / (num_batches * spark.sparkContext.defaultParallelism)
    )
    new_rows_df.write.mode("append").option(
        "maxRecordsPerFile", records_per_file
    ).parquet(rows_dir)
    changed_files_df.write.mode("append").parquet(manifest_dir)
    num_files = len(_read_staged(spark, rows_dir, SCHEMAS[table]).inputFiles())
    return read_parquet_stream(
        spark, rows_dir, table, max(1, math.ceil(num_files / num_batches))
    )
