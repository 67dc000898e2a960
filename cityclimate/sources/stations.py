"""Station file sources: a directory tree, or a Parquet table of files with an optional change log.

Both support a full read, or an incremental read that lists file versions and then fetches a subset.
A version is a string that changes whenever the file is written.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    when,
)

from cityclimate.errors import InvalidInput
from cityclimate.operators.ordering import top_k_per_group
from cityclimate.operators.skew import join_lookup, estimate_source_bytes
from cityclimate.sources import trees
from cityclimate.sources.byte_ranges import RANGE_BYTES, as_splits, read_file_splits
from cityclimate.sources.text_files import read_file_table
from cityclimate.sources.weather_files import STATION_FILE_PATTERN

# With fewer bytes per core than this, a table may have too few row groups to keep the cores busy.
_ROW_GROUP_BYTES = 32 << 20


def _is_before(cutoff: str | None) -> Column:
    return (
        lit(True)
        if cutoff is None
        else col("modified_at") < lit(cutoff).cast("timestamp_ntz")
    )


@dataclass(frozen=True)
class StationTree:
    """Station files under ``root``. Files larger than ``range_bytes`` are split across tasks."""

    spark: SparkSession
    root: str
    range_bytes: int = RANGE_BYTES

    def read(self) -> DataFrame:
        """Read all files in the format expected by ``weather_files``."""
        return self.fetch(trees.list_tree(self.spark, self.root))

    def versions(self, cutoff: str | None = None) -> DataFrame:
        """List each ``file_path`` with its ``version``, which is null if modified at or after ``cutoff``."""
        version = when(_is_before(cutoff), concat_ws(" ", "modified_at", "size"))
        return trees.list_tree(self.spark, self.root, levels=2).withColumn(
            "version", version
        )

    def fetch(self, listing_df: DataFrame) -> DataFrame:
        """Read the files in a materialized subset of ``versions``. Non-station files are listed but never opened."""
        is_station_file = col("file_path").rlike(STATION_FILE_PATTERN)
        ignored_df = as_splits(
            listing_df.filter(~is_station_file).withColumn("file_bytes", lit(b""))
        )
        return read_file_splits(
            listing_df.filter(is_station_file), self.root, self.range_bytes
        ).union(ignored_df)


@dataclass(frozen=True)
class StationTable:
    """A table of ``files`` with an optional ``changes`` log of upserts and deletes (rows with null bytes)."""

    files: DataFrame
    changes: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read all files in the format expected by ``weather_files``, without applying changes."""
        return self._among_cores(self.files)

    def versions(self, cutoff: str | None = None) -> DataFrame:
        """List each ``file_path`` with its latest ``version`` before ``cutoff``, excluding deleted files.

        Timestamp ties prefer a change over the base row, then the highest ``change_id``. Without a change
        log there is no history, so a file modified at or after ``cutoff`` is listed with a null version.
        """
        writes_df = self._writes().drop("file_bytes")
        if self.changes is None:
            return writes_df.withColumn(
                "version", when(_is_before(cutoff), col("version"))
            )
        order_by = [desc("modified_at"), desc_nulls_last("change_id")]
        return top_k_per_group(
            writes_df.filter(_is_before(cutoff)), ["file_path"], order_by, 1
        ).filter("NOT withdraws")

    def fetch(self, listing_df: DataFrame) -> DataFrame:
        """Read the files in a materialized subset of ``versions``."""
        # The lower bound is pushed down to the scan, which skips the row groups of older files.
        min_modified_at = lit(
            listing_df.selectExpr("string(min(modified_at))").first()[0]
        ).cast("timestamp_ntz")
        recent_df = self._writes().filter(
            (col("modified_at") >= min_modified_at) | isnull("modified_at")
        )
        keys_df = listing_df.select("file_path", "version")
        return self._among_cores(
            join_lookup(recent_df, keys_df, keys_df.columns, "left_semi")
        )

    def _writes(self) -> DataFrame:
        columns = "file_path", "file_bytes", "modified_at"
        writes_df = self.files.selectExpr(
            *columns, "bigint(NULL) AS change_id", "false AS withdraws"
        )
        if self.changes is not None:
            writes_df = writes_df.union(
                self.changes.selectExpr(*columns, "change_id", "file_bytes IS NULL")
            )
        return writes_df.withColumn(
            "version", concat_ws(" ", "modified_at", "change_id")
        )

    def _among_cores(self, df: DataFrame) -> DataFrame:
        files_df = df.select("file_path", "file_bytes")
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        is_small = estimate_source_bytes(self.files) < num_cores * _ROW_GROUP_BYTES
        return files_df.repartition(num_cores, "file_path") if is_small else files_df


def station_files(
    spark: SparkSession, location: str, changes_path: str | None = None
) -> StationTree | StationTable:
    """Return a ``StationTable`` if ``location`` ends in ``.parquet``, otherwise a ``StationTree``."""
    files_df = read_file_table(spark, location)
    changes_df = None if changes_path is None else read_file_table(spark, changes_path)
    if changes_path is not None and (files_df is None or changes_df is None):
        raise InvalidInput(
            "changes must be a Parquet table, beside a Parquet table of files"
        )
    return (
        StationTree(spark, location)
        if files_df is None
        else StationTable(files_df, changes_df)
    )
