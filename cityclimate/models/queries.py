"""Queries that fit models to a weather archive.

Forecast queries write their results under ``output_dir``, along with model and baseline error metrics.
"""

from pyspark.sql import DataFrame, SparkSession

from cityclimate.cleaning.lookups import read_coordinates, read_provinces
from cityclimate.cleaning.queries import latest_city_day
from cityclimate.config import DEFAULTS, Settings
from cityclimate.models import effects, forecasts, trends, unobserved, unusual, zones
from cityclimate.models.forecasts import TEST_START
from cityclimate.models.regression import store_results
from cityclimate.spatial.neighbours import get_city_positions
from cityclimate.storage.warehouse import Warehouse


def climate_zones(spark: SparkSession, data_dir: str, num_zones: int = 5) -> DataFrame:
    """Cluster cities into climate zones by their annual temperature profiles."""
    return zones.climate_zones(
        zones.annual_temperature_profiles(latest_city_day(spark, data_dir)), num_zones
    )


def approx_similar_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each city, find the ``k`` cities with the most similar annual temperature profiles."""
    return zones.similar_cities(
        zones.annual_temperature_profiles(latest_city_day(spark, data_dir)), k
    )


def seasonal_trend_model(
    spark: SparkSession, data_dir: str, forecast_date: str = "2025-01-15"
) -> DataFrame:
    """Fit each city's annual temperature cycle and trend, and extrapolate to ``forecast_date``."""
    return trends.seasonal_trends(latest_city_day(spark, data_dir), forecast_date)


def coverage_adjusted_comfort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Adjust comfort shares so that cities whose records cover different months are comparable."""
    return effects.adjust_for_coverage(latest_city_day(spark, data_dir, settings))


def regional_temperature_patterns(
    spark: SparkSession, data_dir: str, num_components: int = 3
) -> DataFrame:
    """Compute the principal components of provincial temperature anomalies."""
    return effects.temperature_patterns(
        latest_city_day(spark, data_dir),
        read_provinces(spark, data_dir),
        num_components,
    )


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores from temperature, wind, sky and air quality, relative to the city and season."""
    return unusual.score_days(latest_city_day(spark, data_dir, by_city=True))


def next_day_low_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: str = TEST_START,
) -> DataFrame:
    """Forecast each city's low one day ahead, with a train/test split at ``test_start``."""
    results_df = forecasts.forecast_lows(
        latest_city_day(spark, data_dir, by_city=True), test_start
    )
    return store_results(
        Warehouse(spark, output_dir), "low_forecast", results_df, "predicted"
    )


def aqi_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: str = TEST_START,
) -> DataFrame:
    """Forecast each city's AQI one day ahead, with a train/test split at ``test_start``."""
    results_df = forecasts.forecast_air_quality(
        latest_city_day(spark, data_dir, by_city=True), test_start
    )
    return store_results(
        Warehouse(spark, output_dir), "aqi_forecast", results_df, "predicted"
    )


def comfort_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: str = TEST_START,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast the probability of a comfortable day one week ahead, with a train/test split at ``test_start``."""
    results_df = forecasts.comfort_outlook(
        latest_city_day(spark, data_dir, settings, by_city=True), test_start, settings
    )
    return store_results(
        Warehouse(spark, output_dir),
        "comfort_outlook",
        results_df,
        "probability",
        squared=True,
    )


def aqi_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing AQI values, evaluating on three held-out days per month."""
    results_df = forecasts.impute_air_quality(
        latest_city_day(spark, data_dir, by_city=True)
    )
    return store_results(
        Warehouse(spark, output_dir), "aqi_imputation", results_df, "estimate"
    )


def unobserved_city_comfort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate monthly comfort shares for cities with too few observations, holding out every fifth city."""
    shares_df = effects.monthly_comfort_shares(
        latest_city_day(spark, data_dir, settings)
    )
    positions_df = get_city_positions(
        read_coordinates(spark, data_dir), "sheet_row"
    ).selectExpr("*", "sheet_row % 5 = 0 AS hidden")
    results_df = unobserved.estimate_shares(shares_df, positions_df)
    return store_results(
        Warehouse(spark, output_dir), "unobserved_comfort", results_df, "estimate"
    )
