"""Jobs that store batch outputs and return the stored data.

Each job reads an archive from ``data_dir`` and writes under ``output_dir``, or to scratch space if that
is omitted. A job stores its upstream dependencies first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.queries import read_daily, read_observations
from cityclimate.config import DEFAULTS, Settings
from cityclimate.operators.reshape import union_by_name
from cityclimate.plans import stages
from cityclimate.reports import dashboard
from cityclimate.rollups.monthly import preaggregate_observations
from cityclimate.rollups.queries import read_monthly
from cityclimate.schemas import DAILY, TABLES
from cityclimate.sources.archive import check_tables, read_table, table_path
from cityclimate.storage.warehouse import Warehouse


def warehouse_with_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> Warehouse:
    """Validate an archive's four input tables, store its daily table and return the warehouse."""
    check_tables(
        spark, data_dir, "weather_rows", "city_codes", "province_codes", "city_coords"
    )
    warehouse = Warehouse(spark, output_dir)
    stages.store_daily(
        warehouse,
        read_observations(spark, data_dir),
        Lookups.from_archive(spark, data_dir),
        settings,
    )
    return warehouse


def warehouse_with_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> Warehouse:
    """Store an archive's monthly table without materializing the daily table, and return the warehouse."""
    warehouse = Warehouse(spark, output_dir)
    raw = read_observations(spark, data_dir)
    lookups = Lookups.from_archive(spark, data_dir)
    stages.validate_if_strict(raw, settings)
    stages.store_monthly_directly(
        warehouse, preaggregate_observations(raw, lookups, settings), settings
    )
    return warehouse


def daily_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all observations, cleaned and enriched with coordinates and province."""
    return (
        warehouse_with_daily(spark, data_dir, output_dir, settings)
        .read_table("daily")
        .select(*DAILY.names)
    )


def daily_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the daily row count and the counts of rows missing coordinates, province, date or low temperature.

    The metrics are collected during the write, so monitoring them across runs needs no extra scan.
    """
    return stages.read_counters(
        warehouse_with_daily(spark, data_dir, output_dir, settings)
    )


def monthly_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return temperature, wind, air quality and comfortable days per city and month."""
    warehouse = warehouse_with_daily(spark, data_dir, output_dir, settings)
    stages.store_monthly(warehouse)
    return warehouse.read_table("monthly")


def yearly_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each city's metrics aggregated over all of its months, labelled with the reporting year."""
    warehouse = warehouse_with_monthly(spark, data_dir, output_dir, settings)
    stages.store_yearly(warehouse, settings)
    return warehouse.read_table("yearly")


def province_month_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the city count and mean comfortable days per province and month."""
    warehouse = warehouse_with_monthly(spark, data_dir, output_dir, settings)
    stages.store_provinces(warehouse)
    return warehouse.read_table("province")
