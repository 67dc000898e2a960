"""Backfill each streaming table from an archive in several micro-batches, and return the table.

Each job stores its table and checkpoint under ``output_dir`` and resumes when rerun with the same directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cityclimate.cleaning.lookups import Lookups, read_provinces
from cityclimate.config import DEFAULTS, Settings
from cityclimate.storage.scratch import materialize
from cityclimate.storage.warehouse import Warehouse
from cityclimate.streaming.air_quality import PollutionAlerts, WeeklyAirQuality
from cityclimate.streaming.boards import CurrentConditions, MonthlyLeaders
from cityclimate.streaming.feeds import replay_table
from cityclimate.streaming.ingest import (
    DistinctObservations,
    FileIngest,
    summarize_city_coverage,
)
from cityclimate.streaming.job import StreamingJob
from cityclimate.streaming.resends import ResentFiles


def _backfill(
    job: StreamingJob, data_dir: str, table: str = "weather_rows"
) -> DataFrame:
    return job.catch_up(replay_table(job.spark, data_dir, table, f"{job.root}/staging"))


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest station files as they arrive, rejecting unreadable ones, and return each city's coverage."""
    job = FileIngest(
        spark, Warehouse(spark, output_dir).folder("file_ingest"), settings
    )
    return summarize_city_coverage(_backfill(job, data_dir, "weather_files"))


def stream_distinct_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream's dated observations and enrich them with their province."""
    root = Warehouse(spark, output_dir).folder("distinct_observations")
    return _backfill(
        DistinctObservations(spark, root, materialize(read_provinces(spark, data_dir))),
        data_dir,
    )


def stream_monthly_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each month's five most comfortable cities, updating the ranking as observations arrive."""
    root = Warehouse(spark, output_dir).folder("monthly_leaders")
    lookups = Lookups.from_archive(spark, data_dir).materialized()
    return _backfill(MonthlyLeaders(spark, root, lookups, settings), data_dir)


def stream_current_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the latest observation per city for a live dashboard."""
    root = Warehouse(spark, output_dir).folder("current_conditions")
    return _backfill(CurrentConditions(spark, root, settings), data_dir)


def stream_weekly_air_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate air quality by province and week, including arbitrarily late readings."""
    root = Warehouse(spark, output_dir).folder("weekly_air_quality")
    return _backfill(
        WeeklyAirQuality(spark, root, materialize(read_provinces(spark, data_dir))),
        data_dir,
    )


def stream_pollution_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each city's multi-day pollution intervals, handling out-of-order observations."""
    return _backfill(
        PollutionAlerts(spark, Warehouse(spark, output_dir).folder("pollution_alerts")),
        data_dir,
    )


def stream_resent_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the monthly table from each file's latest delivery, updating it as files are resent."""
    root = Warehouse(spark, output_dir).folder("resent_deliveries")
    return _backfill(
        ResentFiles(
            spark, root, Lookups.from_archive(spark, data_dir).materialized(), settings
        ),
        data_dir,
    )
