"""Streaming jobs that monitor air quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr

from cityclimate.analytics.climate import AQI_BANDS
from cityclimate.cleaning.lookups import join_provinces
from cityclimate.cleaning.observations import parse_dated
from cityclimate.functions.dates import week_start
from cityclimate.operators.filters import filter_not_null
from cityclimate.storage.scratch import checkpoint
from cityclimate.storage.upserts import build_bucket_expr
from cityclimate.streaming.job import StreamingJob


class WeeklyAirQuality(StreamingJob):
    """Aggregates AQI readings by province and week (Monday to Sunday), using event time rather than arrival time."""

    schema = (
        "province string, week_start date, readings bigint, mean_aqi double, peak_aqi double, "
        "polluted_readings bigint, aqi_sum double"
    )
    keys = ("province", "week_start")
    partition = "year(week_start)"

    def __init__(self, spark: SparkSession, root: str, provinces: DataFrame) -> None:
        super().__init__(spark, root)
        self.provinces = provinces

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = filter_not_null(parse_dated(stream_df), "aqi").withColumn(
            "week_start", week_start()
        )
        return readings_df.selectExpr(
            "city",
            "week_start",
            "1L AS readings",
            "aqi AS peak_aqi",
            f"bigint(aqi > {AQI_BANDS['good']}) AS polluted_readings",
            "aqi AS aqi_sum",
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max("peak_aqi").alias("peak_aqi"),
            *(
                F.sum(name).alias(name)
                for name in ("readings", "polluted_readings", "aqi_sum")
            ),
        ]
        city_weekly_df = batch_df.groupBy("city", "week_start").agg(*agg_exprs)
        incoming_df = checkpoint(
            join_provinces(city_weekly_df, self.provinces)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
        )
        combined_df = (
            self.table.read(matching=incoming_df)
            .drop("mean_aqi")
            .unionByName(incoming_df)
        )
        return (
            combined_df.groupBy(*self.keys)
            .agg(*agg_exprs)
            .withColumn("mean_aqi", expr("aqi_sum / readings"))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("aqi_sum")


def merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each city's overlapping or adjacent date intervals, keeping the maximum ``peak_aqi``."""
    city_window = Window.partitionBy("city").orderBy("start_date", "end_date")
    prev_max_end = F.max("end_date").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "apart", datediff("start_date", prev_max_end) > 1
    )
    grouped = flagged_df.withColumn(
        "spell", count_if("apart").over(city_window)
    ).groupBy("city", "spell")
    merged_df = grouped.agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.max("peak_aqi").alias("peak_aqi"),
    )
    return merged_df.selectExpr(
        "city",
        "start_date",
        "end_date",
        "datediff(end_date, start_date) + 1 AS days",
        "peak_aqi",
    )


class PollutionAlerts(StreamingJob):
    """Tracks each city's intervals of at least ``min_days`` consecutive days with a reading above ``min_aqi``.

    Shorter intervals are also stored, since late data may extend one or merge two. A batch replaces
    all intervals of the affected cities, so no superseded interval remains.
    """

    schema = "city string, start_date date, end_date date, days int, peak_aqi double"
    keys = ("city",)
    partition = build_bucket_expr("city")

    def __init__(
        self, spark: SparkSession, root: str, min_aqi: float = 150, min_days: int = 2
    ) -> None:
        super().__init__(spark, root)
        self.min_aqi = min_aqi
        self.min_days = min_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_dated(stream_df)
            .filter(col("aqi") > self.min_aqi)
            .select("city", "date", "aqi")
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        daily_peaks_df = batch_df.groupBy("city", "date").agg(
            F.max("aqi").alias("peak_aqi")
        )
        incoming_df = checkpoint(
            daily_peaks_df.selectExpr(
                "city", "date AS start_date", "date AS end_date", "peak_aqi"
            )
        )
        return merge_intervals(
            self.table.read(matching=incoming_df).drop("days").unionByName(incoming_df)
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(col("days") >= self.min_days)
