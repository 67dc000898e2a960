"""Streaming jobs for the dashboard's leaderboard and current conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.observations import parse_dated
from cityclimate.config import DEFAULTS, Settings
from cityclimate.reports.rankings import top_cities_by_month
from cityclimate.rollups import monthly
from cityclimate.storage.scratch import checkpoint
from cityclimate.storage.upserts import UpsertTable, build_bucket_expr
from cityclimate.streaming.job import StreamingJob


class MonthlyLeaders(StreamingJob):
    """Counts comfortable days per city and month, and maintains each month's top cities in ``ranking``.

    Counts never decrease, so only a month's previous top cities and the cities updated by the
    batch need to be re-ranked.
    """

    schema = "city string, province string, year_month string, comfort_days bigint"
    keys = tuple(monthly.KEYS)
    partition = "year_month"
    split_by = "city"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookups: Lookups,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, root, settings)
        self.lookups = lookups
        ranking_schema = "year_month string, rank int, city string, province string, comfort_days bigint"
        self.ranking = UpsertTable(
            spark, f"{root}/ranking", ranking_schema, ["year_month"]
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        incoming_df = checkpoint(
            monthly.comfort_months(batch_df, self.lookups, self.settings)
        )
        combined_df = self.table.read(matching=incoming_df).unionByName(incoming_df)
        return combined_df.groupBy(*self.keys).agg(
            F.sum("comfort_days").alias("comfort_days")
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        super().apply_batch(batch_df, label)
        candidates_df = (
            self.ranking.read()
            .select(*self.table.columns)
            .unionByName(self.table.written_by(label))
        )
        latest_counts_df = candidates_df.groupBy(*self.keys).agg(
            F.max("comfort_days").alias("comfort_days")
        )
        self.ranking.apply(top_cities_by_month(latest_counts_df, self.settings), label)

    def read(self) -> DataFrame:
        return self.ranking.read()


class CurrentConditions(StreamingJob):
    """Maintains each city's latest observation by date, breaking ties by arrival time and then ``row_id``.

    The state is one row per city, managed by Spark's built-in streaming aggregation.
    """

    schema = "city string, date date, row_id bigint, temp_high double, temp_low double, aqi double, comfort string"
    keys = ("city",)
    partition = build_bucket_expr("city")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_record = F.max(
            struct(
                "date",
                "received_at",
                "row_id",
                "temp_high",
                "temp_low",
                "aqi",
                "comfort",
            )
        )
        return (
            parse_dated(stream_df, self.settings)
            .groupBy("city")
            .agg(latest_record.alias("newest"))
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select("city", "newest.*")
