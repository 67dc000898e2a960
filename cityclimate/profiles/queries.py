"""Queries that build city profiles from an archive."""

from pyspark.sql import DataFrame, SparkSession

from cityclimate.cleaning.lookups import read_coordinates, read_provinces
from cityclimate.cleaning.observations import parse
from cityclimate.cleaning.queries import read_daily, read_observations
from cityclimate.config import DEFAULTS, Settings
from cityclimate.plans.queries import warehouse_with_daily
from cityclimate.profiles import charts, density, profile


def _read_observations_and_coordinates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return an archive's parsed observations and coordinates, for charts that aggregate before joining."""
    return parse(read_observations(spark, data_dir), settings), read_coordinates(
        spark, data_dir
    )


def temperature_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's daily highs and lows, with a flag for comfortable days."""
    return charts.temperature_band(read_daily(spark, data_dir, settings))


def comfort_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's comfort scores as a month-by-day calendar."""
    return charts.comfort_calendar(
        *_read_observations_and_coordinates(spark, data_dir, settings)
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's day count per wind direction, with its plot angle."""
    return charts.wind_rose(*_read_observations_and_coordinates(spark, data_dir))


def city_comfort_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's comfortable days per month, for its bar chart."""
    return charts.comfort_by_month(
        *_read_observations_and_coordinates(spark, data_dir, settings)
    )


def temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of each city's daily highs and daily lows."""
    return density.temperature_density(
        *_read_observations_and_coordinates(spark, data_dir)
    )


def province_temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature density estimates per province, as a baseline for the city curves."""
    histograms = density.temperature_histograms(
        *_read_observations_and_coordinates(spark, data_dir)
    )
    return density.province_density(histograms, read_provinces(spark, data_dir))


def aqi_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily air quality index as a number."""
    return charts.aqi_timeline(read_daily(spark, data_dir))


def city_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the daily table and every city's six datasets; return a summary per city."""
    return profile.store_profiles(
        warehouse_with_daily(spark, data_dir, output_dir, settings)
    )


def single_city_profile(
    spark: SparkSession,
    data_dir: str,
    city: str = "澜栖市",
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the daily table and return one city's chart points. ``city`` must match the stored name exactly."""
    return profile.profile_city(
        warehouse_with_daily(spark, data_dir, output_dir, settings), city
    )
