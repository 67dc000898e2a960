"""Analytical queries over an archive."""

from pyspark.sql import DataFrame, SparkSession

from cityclimate.analytics import (
    climate,
    comparisons,
    estimates,
    faults,
    regions,
    series,
)
from cityclimate.cleaning.lookups import read_provinces
from cityclimate.cleaning.observations import parse_dated
from cityclimate.cleaning.queries import latest_city_day, read_daily, read_observations
from cityclimate.config import DEFAULTS, Settings


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each city's time series."""
    return series.find_date_gaps(latest_city_day(spark, data_dir, by_city=True))


def comfort_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's longest streak of consecutive comfortable days."""
    return series.find_longest_comfort_streaks(
        latest_city_day(spark, data_dir, settings, by_city=True)
    )


def heat_waves(
    spark: SparkSession, data_dir: str, min_high: float = 35.0, min_days: int = 3
) -> DataFrame:
    """Return each city's heat waves with their duration and peak temperature."""
    return series.find_heat_waves(
        latest_city_day(spark, data_dir, by_city=True), min_high, min_days
    )


def rolling_weather_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's temperature, air quality and comfort metrics over rolling 7- and 30-day windows."""
    return series.compute_moving_averages(
        latest_city_day(spark, data_dir, settings, by_city=True)
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily highs and lows that are outliers relative to the same city's surrounding weeks."""
    return series.detect_anomalies(latest_city_day(spark, data_dir, by_city=True))


def fill_short_gaps(spark: SparkSession, data_dir: str, max_gap: int = 3) -> DataFrame:
    """Return each city's lows as a continuous daily series, with short gaps interpolated."""
    return series.interpolate_lows(
        latest_city_day(spark, data_dir, by_city=True), max_gap
    )


def station_faults(
    spark: SparkSession, data_dir: str, stuck_days: int = 5
) -> DataFrame:
    """Return the periods in which a city's temperatures are implausible, swapped or stuck."""
    return faults.find_fault_periods(
        latest_city_day(spark, data_dir, by_city=True), stuck_days
    )


def temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's record high, record low and widest daily range, with their dates."""
    return climate.compute_temperature_extremes(latest_city_day(spark, data_dir))


def seasonal_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prevailing wind direction and wind force distribution per city and season."""
    return climate.summarize_wind_by_season(latest_city_day(spark, data_dir))


def pollution_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each air quality band per city and month."""
    return climate.count_days_per_aqi_band(latest_city_day(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of temperature, wind force and air quality for each city."""
    return climate.compute_correlations(latest_city_day(spark, data_dir))


def region_time_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return drill-down totals for the nation, provinces and cities, by month, year and all time."""
    return regions.rollup_by_region_and_time(
        latest_city_day(spark, data_dir, settings), read_provinces(spark, data_dir)
    )


def seasonal_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize temperature, comfort and air quality per province and season."""
    return regions.summarize_seasons(
        latest_city_day(spark, data_dir, settings), read_provinces(spark, data_dir)
    )


def weather_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each sky condition per province and month."""
    return regions.compute_condition_shares(
        latest_city_day(spark, data_dir), read_provinces(spark, data_dir)
    )


def comfort_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the percentages of comfortable days and clean-air days, per province and nationally."""
    return regions.compute_day_rates(
        latest_city_day(spark, data_dir, settings),
        read_provinces(spark, data_dir),
        settings,
    )


def date_range_comparison(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2024-04-15",
    last_date: str = "2024-10-15",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each city with the other cities in its province over a date range."""
    days = latest_city_day(spark, data_dir, settings)
    return comparisons.compare_with_province(
        days, read_provinces(spark, data_dir), first_date, last_date
    )


def comfort_bounds_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comfort totals and the top city for each pair of comfort temperature bounds."""
    return comparisons.sweep_comfort_bounds(latest_city_day(spark, data_dir))


def livable_days_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank cities nationally and within their province by comfortable days with clean air."""
    days = latest_city_day(spark, data_dir, settings)
    return comparisons.rank_by_livable_days(
        days, read_provinces(spark, data_dir), settings
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of daily highs and lows per province and month."""
    return estimates.estimate_temperature_quantiles(read_daily(spark, data_dir))


def approx_distinct_comfort_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct comfortable cities and city-days per province and month, ignoring duplicates."""
    observations = parse_dated(read_observations(spark, data_dir), settings)
    return estimates.distinct_comfort_days(
        observations, read_provinces(spark, data_dir)
    )


def approx_frequent_weather(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most common combinations of sky condition and wind in the whole archive."""
    return estimates.find_frequent_conditions(
        read_observations(spark, data_dir), min_share
    )


def stratified_row_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of observations per province and month, for manual review."""
    observations = parse_dated(read_observations(spark, data_dir))
    return estimates.sample_per_month(
        observations, read_provinces(spark, data_dir), size, seed
    )
