"""Spatial queries over the cities in an archive."""

from pyspark.sql import DataFrame, SparkSession

from cityclimate.cleaning.lookups import read_coordinates, read_provinces
from cityclimate.cleaning.observations import with_city
from cityclimate.cleaning.queries import latest_city_day, read_observations
from cityclimate.config import DEFAULTS, Settings
from cityclimate.rollups.queries import read_monthly
from cityclimate.spatial import neighbours, zones
from cityclimate.storage.scratch import checkpoint, materialize


def _read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(neighbours.get_city_positions(read_coordinates(spark, data_dir)))


def _materialize_edges(positions_df: DataFrame) -> DataFrame:
    return materialize(
        neighbours.build_neighbour_edges(neighbours.nearest_places(positions_df))
    )


def nearest_cities(
    spark: SparkSession, data_dir: str, k: int = neighbours.NUM_NEIGHBOURS
) -> DataFrame:
    """Return each city's nearest cities (three by default) by great-circle distance."""
    return neighbours.nearest_places(_read_places(spark, data_dir), k)


def neighbour_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 8.0
) -> DataFrame:
    """Find daily lows that deviate from those of the nearest cities, suggesting a faulty station."""
    neighbours_df = materialize(
        nearest_cities(spark, data_dir).select("city", "neighbour")
    )
    return neighbours.find_outlier_lows(
        latest_city_day(spark, data_dir), neighbours_df, threshold
    )


def infer_missing_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a province for each observed city that has none in the lookup table."""
    cities_df = with_city(read_observations(spark, data_dir)).select("city").distinct()
    return neighbours.suggest_provinces(
        cities_df, read_provinces(spark, data_dir), nearest_cities(spark, data_dir)
    )


def comfort_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's contiguous zones of comfortable cities."""
    positions_df = _read_places(spark, data_dir)
    return zones.comfort_zones(
        read_monthly(spark, data_dir, settings),
        positions_df,
        _materialize_edges(positions_df),
    )


def pollution_episodes(
    spark: SparkSession, data_dir: str, min_aqi: float = 150
) -> DataFrame:
    """Find regional pollution episodes spanning consecutive days and neighbouring cities."""
    city_edges_df = _materialize_edges(_read_places(spark, data_dir))
    return zones.pollution_episodes(
        latest_city_day(spark, data_dir), city_edges_df, min_aqi
    )
