"""Rankings and map layers computed directly from an archive. Stored reports are in ``cityclimate.plans``."""

from pyspark.sql import DataFrame, SparkSession

from cityclimate.config import DEFAULTS, Settings
from cityclimate.reports import rankings
from cityclimate.rollups.queries import read_comfort_months, read_monthly
from cityclimate.rollups.yearly import aggregate_yearly_comfort
from cityclimate.sources.archive import read_table


def monthly_top_cities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five cities with the most comfortable days in each month."""
    return rankings.top_cities_by_month(
        read_comfort_months(spark, data_dir, settings), settings
    )


def yearly_top_cities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten cities with the most comfortable days across all months."""
    return rankings.top_cities(
        aggregate_yearly_comfort(read_comfort_months(spark, data_dir, settings)),
        settings,
    )


def national_monthly_comfort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean comfortable days per city for each month, with chart labels."""
    return rankings.national_series(read_comfort_months(spark, data_dir, settings))


def summary_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the summary KPIs: the city count and the mean and maximum comfortable days across cities."""
    return rankings.headline_figures(
        aggregate_yearly_comfort(read_comfort_months(spark, data_dir, settings))
    )
