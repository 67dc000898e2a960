"""Streaming jobs that append cleaned observations to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, lit, trunc

from cityclimate.cleaning.observations import parse, parse_dated
from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions.comfort import count_comfortable
from cityclimate.operators.skew import fits_broadcast, join_lookup
from cityclimate.sources import weather_files
from cityclimate.storage.scratch import checkpoint, materialize
from cityclimate.storage.upserts import UpsertTable
from cityclimate.streaming.job import StreamingJob

_MONTH_EXPR = "trunc(date, 'month')"


class FileIngest(StreamingJob):
    """Parses incoming station files, splitting large ones across tasks and recording unreadable ones in ``rejects``."""

    schema = (
        "file_path string, city string, date date, weekday string, temp_high double, temp_low double, "
        "weather string, wind_dir string, wind_force int, aqi double, comfort string"
    )
    partition = _MONTH_EXPR

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, root, settings)
        self.rejects = UpsertTable(
            spark, f"{root}/rejects", "file_path string, reason string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_path", "file_bytes")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return parse(weather_files.extract_raw_rows(batch_df), self.settings)

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        inspected_df = weather_files.inspect_and_materialize(batch_df).files
        self.rejects.apply(weather_files.rejected_files(inspected_df), label)
        super().apply_batch(inspected_df, label)


def summarize_city_coverage(ingested_df: DataFrame) -> DataFrame:
    """Summarize the ``FileIngest`` table by city: counts of files, rows and comfortable rows, and the date range."""
    return ingested_df.groupBy("city").agg(
        count_distinct("file_path").alias("files"),
        count("*").alias("row_count"),
        count_comfortable().alias("comfort_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


class DistinctObservations(StreamingJob):
    """Appends deduplicated, dated observations with their province, however late a duplicate arrives.

    Each batch is deduplicated against the stored rows for the same cities and months. The table is
    partitioned by month and then by city, so a late row adds only one sub-partition to the scan.
    """

    schema = (
        "city string, province string, date date, temp_high double, temp_low double, "
        "wind_dir string, wind_force int, aqi double"
    )
    partition = _MONTH_EXPR
    split_by = "city"
    identity = (
        "city",
        "date",
        "temp_high",
        "temp_low",
        "wind_dir",
        "wind_force",
        "aqi",
    )

    def __init__(self, spark: SparkSession, root: str, provinces: DataFrame) -> None:
        super().__init__(spark, root)
        self.provinces = provinces

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_dated(stream_df).select(*self.identity)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        incoming_df = checkpoint(batch_df)
        existing_df = self._possible_repeats(incoming_df).select(*self.identity)
        combined_df = incoming_df.withColumn("known", lit(False)).unionByName(
            existing_df.withColumn("known", lit(True))
        )
        new_rows_df = (
            combined_df.groupBy(*self.identity)
            .agg(bool_or("known").alias("known"))
            .filter("NOT known")
        )
        return join_lookup(new_rows_df, self.provinces, "city", spread_by="date")

    def _possible_repeats(self, incoming_df: DataFrame) -> DataFrame:
        month = trunc("date", "month")
        city_months_df = materialize(
            incoming_df.select("city", month.alias("month")).distinct()
        )
        existing_df = self.table.read_around(
            city_months_df.withColumnRenamed("month", "date")
        ).withColumn("month", month)
        # Pre-filter only with a broadcast join; a shuffle join would cost as much as the deduplication it saves.
        return (
            join_lookup(existing_df, city_months_df, ["city", "month"], "left_semi")
            if fits_broadcast(city_months_df)
            else existing_df
        )
