"""Chart datasets from the daily table, keyed by city. Duplicate rows are included, and no province is required.

When ``coordinates`` is given, pass parsed observations as ``daily``; see ``aggregate_by_city``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    dayofmonth,
    desc,
    expr,
    month,
    row_number,
    trunc,
)

from cityclimate.cleaning.daily import aggregate_by_city
from cityclimate.functions.comfort import (
    comfort_score,
    count_comfortable,
    is_comfortable,
    mean_temperature,
)
from cityclimate.functions.dates import year_month
from cityclimate.functions.parsing import air_quality
from cityclimate.functions.rounding import round_exact, stable_mean
from cityclimate.operators.filters import filter_not_null

DAYS_OF_MONTH = range(1, 32)


def temperature_band(daily: DataFrame) -> DataFrame:
    """Return the daily high, low and midpoint temperatures, with a flag for comfortable days."""
    return filter_not_null(daily, "date").select(
        "city",
        "date",
        "temp_high",
        "temp_low",
        mean_temperature().alias("temp_mid"),
        is_comfortable().alias("is_comfort"),
    )


def aqi_timeline(daily: DataFrame) -> DataFrame:
    """Return the daily air quality index as a number, keeping missing values as nulls."""
    return filter_not_null(daily, "date").select(
        "city", "date", air_quality("aqi_raw").alias("aqi")
    )


def comfort_calendar(
    daily: DataFrame, coordinates: DataFrame | None = None
) -> DataFrame:
    """Return the mean comfort score per calendar day, pivoted to a row per month with columns ``d1`` to ``d31``.

    The pivot is aggregated map-side, so the shuffle carries monthly rows instead of daily rows.
    """
    days = filter_not_null(daily, "date").withColumns(
        {"month": month("date"), "day": dayofmonth("date"), "score": comfort_score()}
    )
    pivot_aggs = {
        f"{agg_func}{day}": expr(f"{agg_func}(score) FILTER (WHERE day = {day})")
        for day in DAYS_OF_MONTH
        for agg_func in ("sum", "count")
    }
    months = aggregate_by_city(
        filter_not_null(days, "score"), ["month"], pivot_aggs, coordinates
    )
    return months.selectExpr(
        "city",
        "month",
        *(f"try_divide(sum{n}, count{n}) AS d{n}" for n in DAYS_OF_MONTH),
    )


def wind_rose(daily: DataFrame, coordinates: DataFrame | None = None) -> DataFrame:
    """Count days per exact wind direction. Angles are evenly spaced by rank, not by compass bearing."""
    winds = filter_not_null(
        daily.withColumnRenamed("wind_dir", "direction"), "direction"
    )
    counts = aggregate_by_city(winds, ["direction"], {"days": count("*")}, coordinates)
    city_window = Window.partitionBy("city")
    ranked = counts.withColumn(
        "rank", row_number().over(city_window.orderBy(desc("days"), "direction"))
    )
    return ranked.withColumn(
        "angle", expr("2 * pi() * (rank - 1)") / count("*").over(city_window)
    )


def comfort_by_month(
    daily: DataFrame, coordinates: DataFrame | None = None
) -> DataFrame:
    """Count comfortable days per month, omitting months with none."""
    days = filter_not_null(daily, "date").withColumn("month", trunc("date", "month"))
    months = aggregate_by_city(
        days, ["month"], {"days": count_comfortable()}, coordinates
    )
    return months.filter("days > 0").select(
        "city", year_month("month").alias("year_month"), "days"
    )


def temperature_means(daily: DataFrame) -> DataFrame:
    """Return each city's row count and its mean high and low, rounded to one decimal place."""
    means = {
        f"mean_{measure}": stable_mean(f"sum(temp_{measure})", f"count(temp_{measure})")
        for measure in ("high", "low")
    }
    city_stats = daily.groupBy("city").agg(
        count("*").alias("records"), *(means[name].alias(name) for name in means)
    )
    return city_stats.withColumns({name: round_exact(name, 1) for name in means})
