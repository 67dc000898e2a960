"""Per-city climate statistics. ``days`` has one row per city and date."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline_outer, trunc

from cityclimate.functions.dates import season, year_month

# Inclusive upper AQI bound of each air quality band.
AQI_BANDS = {
    "excellent": 50,
    "good": 100,
    "light": 150,
    "moderate": 200,
    "heavy": 300,
    "severe": float("inf"),
}

CORRELATED_MEASURES = ("aqi", "temp_high", "temp_low", "wind_force")


def compute_temperature_extremes(days: DataFrame) -> DataFrame:
    """Return each city's record high, record low and widest daily range, with the earliest date of each."""

    def earliest_min_date_sql(value: str) -> str:
        return (
            f"min_by(date, struct({value}, date)) FILTER (WHERE ({value}) IS NOT NULL)"
        )

    return days.groupBy("city").agg(
        F.max("temp_high").alias("record_high"),
        expr(earliest_min_date_sql("-temp_high")).alias("high_date"),
        F.min("temp_low").alias("record_low"),
        expr(earliest_min_date_sql("temp_low")).alias("low_date"),
        expr("max(temp_high - temp_low)").alias("widest_range"),
        expr(earliest_min_date_sql("temp_low - temp_high")).alias("range_date"),
    )


def summarize_wind_by_season(days: DataFrame) -> DataFrame:
    """Return the prevailing wind direction and the median, p90 and maximum force per city and season."""
    with_wind = days.filter("wind_dir IS NOT NULL AND wind_force IS NOT NULL")
    histogram = with_wind.groupBy(
        "city", season().alias("season"), "wind_dir", "wind_force"
    ).agg(count("*").alias("n"))
    season_window = Window.partitionBy("city", "season")
    with_totals = histogram.withColumns(
        {
            "total": F.sum("n").over(season_window),
            "up_to_force": F.sum("n").over(season_window.orderBy("wind_force")),
            "from_direction": F.sum("n").over(
                Window.partitionBy("city", "season", "wind_dir")
            ),
        }
    )
    return with_totals.groupBy("city", "season").agg(
        F.sum("n").alias("days"),
        expr("min_by(wind_dir, struct(-from_direction, wind_dir)) AS prevailing"),
        expr("max(from_direction) / sum(n) AS prevailing_share"),
        expr(
            "min(wind_force) FILTER (WHERE 100 * up_to_force >= 50 * total) AS median_force"
        ),
        expr(
            "min(wind_force) FILTER (WHERE 100 * up_to_force >= 90 * total) AS p90_force"
        ),
        F.max("wind_force").alias("max_force"),
    )


def count_days_per_aqi_band(days: DataFrame) -> DataFrame:
    """Count days in each AQI band and days with a null AQI, per city and month, along with the peak AQI."""
    lower_bounds = [float("-inf"), *AQI_BANDS.values()]
    aqi = col("aqi")
    band_counts = (
        count_if((aqi > lower) & (aqi <= upper)).alias(band)
        for lower, (band, upper) in zip(lower_bounds, AQI_BANDS.items())
    )
    city_months = days.groupBy("city", trunc("date", "month").alias("year_month")).agg(
        *band_counts,
        count_if(aqi.isNull()).alias("unknown"),
        F.max(aqi).alias("peak_aqi"),
    )
    return city_months.withColumn("year_month", year_month("year_month"))


def compute_correlations(days: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations per city, over the days where both measures are non-null.

    The correlation is null if either measure is constant on those days. This is detected by
    comparing min and max, because the computed variance of a constant may not be exactly 0.
    """

    def correlation_sql(a: str, b: str) -> str:
        not_null = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
        both_vary = f"min({a}) {not_null} < max({a}) {not_null} AND min({b}) {not_null} < max({b}) {not_null}"
        pearson_r = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b})) * sqrt(regr_syy({a}, {b})))"
        return f"""struct(
            '{a}' AS measure_a, '{b}' AS measure_b, regr_count({a}, {b}) AS days,
            CASE WHEN {both_vary} THEN if(abs({pearson_r}) > 1, signum({pearson_r}), {pearson_r}) END AS correlation)"""

    pairs = ", ".join(
        correlation_sql(a, b) for a, b in combinations(CORRELATED_MEASURES, 2)
    )
    return (
        days.groupBy("city")
        .agg(expr(f"array({pairs}) AS pairs"))
        .select("city", inline_outer("pairs"))
    )
