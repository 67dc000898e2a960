"""Province and national aggregates, computed from daily data rather than by averaging averages.

``days`` has one row per city and date, and ``provinces`` is the result of ``map_cities_to_provinces``.
Cities without a province are excluded. Days are pre-aggregated per city before joining that lookup,
which also reduces each distinct city count to a plain count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    trunc,
    when,
)

from cityclimate.analytics.climate import AQI_BANDS
from cityclimate.cleaning.lookups import join_provinces
from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions.comfort import count_comfortable, is_comfortable
from cityclimate.functions.dates import (
    in_reporting_period,
    season,
    season_year,
    year_month,
)
from cityclimate.functions.parsing import sky_conditions
from cityclimate.storage.scratch import checkpoint


def sum_and_count_aggs(*measures: str) -> list[Column]:
    """Return ``<measure>_sum`` and ``<measure>_count`` aggregates for computing pooled means."""
    return [
        expr(f"{func}({measure}) AS {measure}_{func}")
        for measure in measures
        for func in ("sum", "count")
    ]


def _pooled_mean(measure: str) -> Column:
    return expr(f"try_divide(sum({measure}_sum), sum({measure}_count))")


def rollup_by_region_and_time(days: DataFrame, provinces: DataFrame) -> DataFrame:
    """Roll up totals to city, province and national level, by month, year and all time."""
    city_months = days.groupBy("city", trunc("date", "month").alias("month")).agg(
        count("*").alias("city_days"),
        count_comfortable().alias("comfort_days"),
        F.max("temp_high").alias("temp_max"),
        F.min("temp_low").alias("temp_min"),
        *sum_and_count_aggs("aqi"),
    )
    rollup_aggs = [
        *(
            F.sum(name).alias(name)
            for name in ("city_days", "comfort_days", "aqi_sum", "aqi_count")
        ),
        F.max("temp_max").alias("temp_max"),
        F.min("temp_min").alias("temp_min"),
    ]
    period_labels = array(
        year_month("month"), year_month("month").substr(1, 4), lit("all")
    )
    city_periods = (
        city_months.withColumn("period", explode(period_labels))
        .groupBy("city", "period")
        .agg(*rollup_aggs)
    )
    grouping_sets = [["period", "province", "city"], ["period", "province"], ["period"]]
    by_region = join_provinces(city_periods, provinces).groupingSets(
        grouping_sets, *grouping_sets[0]
    )
    return by_region.agg(count("*").alias("cities"), *rollup_aggs).selectExpr(
        "CASE WHEN city IS NOT NULL THEN 'city' WHEN province IS NOT NULL THEN 'province' ELSE 'nation' END AS level",
        "coalesce(city, province, 'all') AS place",
        "period",
        "cities",
        "city_days",
        "comfort_days",
        "temp_max",
        "temp_min",
        "try_divide(aqi_sum, aqi_count) AS mean_aqi",
    )


def summarize_seasons(days: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return mean temperatures, mean AQI and the share of comfortable days per province and season."""
    city_seasons = days.groupBy(
        "city", season_year().alias("season_year"), season().alias("season")
    ).agg(
        count("*").alias("days"),
        count_comfortable().alias("comfort_days"),
        *sum_and_count_aggs("temp_high", "temp_low", "aqi"),
    )
    by_season = join_provinces(city_seasons, provinces).groupBy(
        "province", "season_year", "season"
    )
    return by_season.agg(
        count("*").alias("cities"),
        F.sum("days").alias("city_days"),
        _pooled_mean("temp_high").alias("mean_high"),
        _pooled_mean("temp_low").alias("mean_low"),
        _pooled_mean("aqi").alias("mean_aqi"),
        expr("try_divide(sum(comfort_days), sum(temp_low_count)) AS comfort_share"),
    )


def compute_condition_shares(days: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return each sky condition's day count and share of days with any condition, per province and month.

    Identical weather strings are counted before they are split. The denominator is computed in the
    same aggregation, using a null condition as its key.
    """
    by_weather = join_provinces(days, provinces).groupBy(
        "province", trunc("date", "month").alias("month"), "weather"
    )
    with_conditions = by_weather.count().withColumn(
        "conditions", sky_conditions("weather")
    )
    condition_keys_sql = (
        "if(size(conditions) > 0, array_append(conditions, NULL), NULL)"
    )
    exploded = with_conditions.selectExpr(
        "*", f"explode({condition_keys_sql}) AS condition"
    )
    counts = checkpoint(
        exploded.groupBy("province", "month", "condition").agg(
            F.sum("count").alias("city_days")
        )
    )
    totals = counts.filter("condition IS NULL").selectExpr(
        "province", "month", "city_days AS described"
    )
    with_totals = counts.filter("condition IS NOT NULL").join(
        totals, ["province", "month"]
    )
    return with_totals.select(
        "province",
        year_month("month").alias("year_month"),
        "condition",
        "city_days",
        expr("city_days / described AS share"),
    )


def compute_day_rates(
    days: DataFrame, provinces: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the percentages of comfortable days and clean-air days, per province and nationally.

    Each rate's denominator is the number of days in the reporting period where its measure is non-null.
    """
    flagged_days = days.filter(in_reporting_period(settings)).withColumns(
        {
            "comfortable": when(isnotnull("temp_low"), is_comfortable().cast("int")),
            "clean": (col("aqi") <= AQI_BANDS["good"]).cast("int"),
        }
    )
    city_totals = flagged_days.groupBy("city").agg(
        count("*").alias("days"), *sum_and_count_aggs("comfortable", "clean")
    )
    by_region = join_provinces(city_totals, provinces).rollup("province")
    rates = by_region.agg(
        F.sum("days").alias("city_days"),
        (100 * _pooled_mean("comfortable")).alias("temp_comfort_rate"),
        (100 * _pooled_mean("clean")).alias("air_quality_rate"),
    )
    level_sql = "if(province IS NULL, 'nation', 'province') AS level"
    return rates.selectExpr(
        level_sql, "coalesce(province, 'all') AS place", "* EXCEPT (province)"
    )
