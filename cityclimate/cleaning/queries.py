"""Queries that clean and validate an archive's observations and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityclimate.cleaning import observations, quality
from cityclimate.cleaning.daily import build_daily_rows
from cityclimate.cleaning.lookups import Lookups, read_coordinates, read_provinces
from cityclimate.config import DEFAULTS, Settings
from cityclimate.operators.skew import configure_splits_for_sort
from cityclimate.sources.archive import read_table
from cityclimate.storage import files
from cityclimate.storage.warehouse import Warehouse


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations from an archive."""
    return read_table(spark, data_dir, "weather_rows")


def read_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an archive's daily rows without materialising them, so a query parses only the columns it uses."""
    return build_daily_rows(
        read_observations(spark, data_dir),
        Lookups.from_archive(spark, data_dir),
        settings,
    )


def parse_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each raw row into a normalised city, date, temperatures, wind, air quality and comfort label."""
    return observations.parse(read_observations(spark, data_dir), settings).select(
        "row_id",
        "city",
        "date",
        "weekday",
        "temp_high",
        "temp_low",
        "wind_dir",
        "wind_force",
        "aqi",
        "comfort",
    )


def latest_city_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    by_city: bool = False,
) -> DataFrame:
    """Return the latest observation per city and date, the input series for trends and forecasts."""
    raw = read_observations(spark, data_dir)
    configure_splits_for_sort(raw)
    return observations.get_latest_city_days(raw, settings, by_city)


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinate sheet rows that have a numeric longitude and latitude, with names trimmed."""
    return read_coordinates(spark, data_dir)


def city_province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-to-province lookup, keeping the last entry for each city."""
    return read_provinces(spark, data_dir)


def cities_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cities with observations that find no coordinates, and how many such rows they have."""
    folder_counts = read_observations(spark, data_dir).groupBy("city_raw").count()
    unmatched = folder_counts.join(
        read_coordinates(spark, data_dir), "city_raw", "left_anti"
    )
    return (
        observations.with_city(unmatched)
        .groupBy("city")
        .agg(F.sum("count").alias("missing_rows"))
    )


def strict_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the values that fail strict validation: non-numeric temperatures and invalid calendar dates.

    A single pass writes every row, unchanged, to ``validated/verdict=accepted`` or
    ``validated/verdict=quarantined``. With ``settings.strict``, any violation then fails the run.
    """
    validated = quality.with_validation_status(read_observations(spark, data_dir))
    with files.use_concurrent_writers(spark, folders=2):
        stored = Warehouse(spark, output_dir).write_table(
            "validated", validated, partition_by="verdict"
        )
    violations = quality.find_violations(stored.filter("verdict = 'quarantined'"))
    if settings.strict:
        quality.require_no_violations(violations)
    return violations


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per city, the rows added by duplicate coordinates and dropped for a missing province or date."""
    return quality.reconcile_row_counts(
        read_observations(spark, data_dir), Lookups.from_archive(spark, data_dir)
    )


def duplicate_city_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicate (city, date) keys and whether their values conflict."""
    return quality.find_duplicate_days(read_observations(spark, data_dir), settings)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's arrival delays, which indicate when its rankings become reliable."""
    return quality.compute_arrival_delays(read_observations(spark, data_dir))


def coordinate_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinate sheet rows that leave a city's observations unmatched, mislocated or duplicated."""
    return quality.validate_coordinate_sheet(read_table(spark, data_dir, "city_coords"))
