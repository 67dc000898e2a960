"""Skew-aware partitioning by city: a single-city read scans one partition, and large cities span several tasks.

Cities are hashed into *buckets* of roughly equal size, each with one task and one partition directory. A *hot*
city would skew its bucket and slow down reads of the other cities in it. Its rows are therefore salted with a
``piece`` column before hashing, and it gets a dedicated partition, with one file from each task that holds its rows.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cityclimate.operators.skew import HOT_KEY_ROWS
from cityclimate.session import session_options
from cityclimate.storage import files
from cityclimate.storage.warehouse import Warehouse

BUCKET_KEYS = ["city", "piece"]
PARTITION_COLUMN = "city_part"

# Sized so that a task can sort its bucket without spilling, at roughly 250 bytes per row.
ROWS_PER_BUCKET = 1_000_000

# These tables are large and may be rewritten many times, so a higher compression ratio is worthwhile.
COMPRESSION = "zstd"

# Spark's own limit for a bucketed table.
MAX_BUCKETS = 100_000

# Any city outside the largest 10,000 holds less than 0.01% of the rows.
MAX_HOT_CITIES = 10_000

# A small table gets up to one bucket per core, provided it has this many rows per bucket.
_MIN_ROWS_PER_BUCKET = 2_000

# Force bucketed scans. Otherwise, unless a join needs the buckets, Spark packs files by size (~20M rows per task).
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}

_PIECES_PER_BUCKET = 8
_LAYOUT_MARKER = "_LAYOUT"


@dataclass(frozen=True)
class CityLayout:
    """Layout metadata stored with a table: the number of ``buckets`` and the salt count of each ``hot`` city."""

    buckets: int
    hot: dict[str, int]

    @classmethod
    def measure(cls, df: DataFrame, buckets: int | None = None) -> "CityLayout":
        """Compute a layout from the row count per ``city``, in a single pass."""
        observation = Observation()
        counts_df = (
            df.groupBy("city")
            .count()
            .observe(observation, expr("coalesce(sum(count), 0) AS rows"))
        )
        large_cities_df = counts_df.filter(f"count > {HOT_KEY_ROWS}")
        largest_cities = (
            large_cities_df.orderBy(desc("count"), "city")
            .limit(MAX_HOT_CITIES)
            .collect()
        )
        total_rows = observation.get["rows"]
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        default_buckets = max(
            total_rows // ROWS_PER_BUCKET + 1,
            min(num_cores, total_rows // _MIN_ROWS_PER_BUCKET),
        )
        buckets = min(buckets or default_buckets, MAX_BUCKETS)
        salt_counts = {
            city: _PIECES_PER_BUCKET * buckets * row_count // total_rows + 1
            for city, row_count in largest_cities
        }
        return cls(
            buckets,
            {
                city: count
                for city, count in salt_counts.items()
                if 2 * count > _PIECES_PER_BUCKET
            },
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "CityLayout | None":
        """Read the layout of the table in ``folder``, or return None if it has none."""
        metadata = files.read_json(spark, f"{folder}/{_LAYOUT_MARKER}")
        return metadata and cls(**metadata)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the layout to a marker file in the table's folder."""
        files.write_marker(
            spark,
            f"{folder}/{_LAYOUT_MARKER}",
            json.dumps(asdict(self), ensure_ascii=False),
        )

    def place(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Add the ``piece`` salt and ``PARTITION_COLUMN``. ``spread_by`` needs high cardinality within a hot city."""
        hot_city_data = {
            "city": pa.array(list(self.hot), pa.string()),
            "pieces": pa.array(list(self.hot.values()), pa.int32()),
            PARTITION_COLUMN: pa.array(
                range(self.buckets, self.buckets + len(self.hot)), pa.int32()
            ),
        }
        joined_df = df.join(
            broadcast(df.sparkSession.createDataFrame(pa.table(hot_city_data))),
            "city",
            "left",
        )
        salted_df = joined_df.withColumn(
            "piece", pmod(xxhash64(spread_by), coalesce("pieces", lit(1))).cast("int")
        )
        return salted_df.withColumn(
            PARTITION_COLUMN, coalesce(PARTITION_COLUMN, self._bucket())
        ).drop("pieces")

    def has_room_for(self, df: DataFrame, spread_by: str) -> bool:
        """Return whether appending ``df`` would add at most a quarter of ``ROWS_PER_BUCKET`` to each bucket."""
        counts_df = self.place(df, spread_by).groupBy(self._bucket()).count()
        return counts_df.filter(col("count") > ROWS_PER_BUCKET // 4).isEmpty()

    def deal(self, salted_df: DataFrame) -> DataFrame:
        """Repartition the output of ``place`` by bucket, using the same hash as Spark's bucketed tables."""
        return salted_df.repartition(self.buckets, *BUCKET_KEYS)

    def partitions_of(self, spark: SparkSession, cities: Collection[str]) -> list[int]:
        """Return the ids of the partitions that ``cities`` map to."""
        return self.partitions_holding(
            spark.createDataFrame(
                pa.table({"city": pa.array(list(cities), pa.string())})
            )
        )

    def partitions_holding(self, cities: DataFrame) -> list[int]:
        """Return the partition ids for a ``city`` column of any size. Only the bounded set of ids is collected."""
        return sorted(
            row[PARTITION_COLUMN]
            for row in self.place(cities, lit(0))
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*BUCKET_KEYS), self.buckets)


def _get_partition_dirs(partitions: Collection[int]) -> list[str]:
    return [f"{PARTITION_COLUMN}={partition_id}" for partition_id in partitions]


def write_by_city(
    warehouse: Warehouse,
    name: str,
    bucketed_df: DataFrame,
    layout: CityLayout,
    source_tables: Sequence[str] = (),
    replacing: Collection[int] = (),
) -> str:
    """Write bucketed rows to their partitions and return the path. Sorting lets readers skip other cities' pages.

    If ``source_tables`` includes the table itself, rows are appended and partitions in ``replacing`` are overwritten.

    Each task sorts one bucket by the bucket keys, so rows already ordered by a sort-merge join are not sorted again.
    """
    spark = warehouse.spark

    def save(path: str) -> None:
        sorted_df = bucketed_df.sortWithinPartitions(*BUCKET_KEYS).drop("piece")
        with session_options(spark, _BUCKETED_SCAN_CONF), files.use_concurrent_writers(
            spark, layout.buckets + len(layout.hot)
        ):
            sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(
                path, compression=COMPRESSION
            )
        layout.write(spark, path)

    return warehouse.publish(name, save, source_tables, _get_partition_dirs(replacing))


def get_replaced_partitions(warehouse: Warehouse, name: str) -> list[int]:
    """Return the partitions overwritten by the latest version of a table, if that version is incremental."""
    partition_dirs = warehouse.replaced_by(name, warehouse.finished_version(name))
    return [
        int(partition_dir.removeprefix(f"{PARTITION_COLUMN}="))
        for partition_dir in partition_dirs
    ]


def read_partitions(
    warehouse: Warehouse, name: str, partitions: Collection[int]
) -> DataFrame:
    """Read the given partitions of a stored table."""
    return warehouse.read_folders(
        name, warehouse.data_folders(name, _get_partition_dirs(partitions))
    )


def read_cities(warehouse: Warehouse, name: str, cities: Collection[str]) -> DataFrame:
    """Read a few cities from a stored table. If it has a layout, other partitions are pruned without being listed."""
    if layout := CityLayout.read(warehouse.spark, warehouse.location(name)):
        df = read_partitions(
            warehouse, name, layout.partitions_of(warehouse.spark, cities)
        )
    else:
        df = warehouse.read_table(name)
    return df.filter(col("city").isin(list(cities)))
