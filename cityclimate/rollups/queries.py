"""Queries over an archive's monthly city aggregates. The stored tables are built in ``cityclimate.plans``."""

from pyspark.sql import DataFrame, SparkSession

from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.queries import read_observations
from cityclimate.config import DEFAULTS, Settings
from cityclimate.rollups import monthly, yearly


def read_partial_aggs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read an archive's observations and pre-aggregate them by city and month."""
    lookups = Lookups.from_archive(spark, data_dir)
    return monthly.preaggregate_observations(
        read_observations(spark, data_dir), lookups, settings
    )


def read_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an archive's monthly rows, unmaterialized and without ids, so a query computes only what it uses."""
    return monthly.publish(read_partial_aggs(spark, data_dir, settings))


def read_comfort_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return comfortable days per city and month, the only measure that rankings and the province map need."""
    return monthly.comfort_months(
        read_observations(spark, data_dir),
        Lookups.from_archive(spark, data_dir),
        settings,
    )


def monthly_wind_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind frequency and mean force for each of the eight directions, per city and month."""
    return monthly.wind_by_direction(read_partial_aggs(spark, data_dir))


def calendar_year_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's yearly measures for every calendar year of a multi-year archive."""
    return yearly.aggregate_calendar_years(read_monthly(spark, data_dir, settings))


def year_over_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return year-over-year changes in comfortable days, temperature and air quality, per city and month."""
    return yearly.year_over_year_changes(read_monthly(spark, data_dir, settings))
