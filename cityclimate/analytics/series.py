"""Per-city time series analysis: gaps, streaks, moving averages and anomalies.

``days`` must have one row per city and date, as returned by ``get_latest_city_days``. A city's
window partition is therefore bounded by its date range, regardless of how many stations report for it.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    last,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from cityclimate.functions.comfort import is_comfortable, mean_temperature

# Whole-degree readings often give a z-score exactly at the threshold, which must not count as exceeding it.
_FLOAT_TOLERANCE = 1e-10


def city_date_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by date."""
    return Window.partitionBy("city").orderBy("date")


def date_range_window_sql(start_offset: int | None, end_offset: int) -> str:
    """Build a per-city SQL range window between two calendar-day offsets from the current row.

    Negative offsets refer to earlier dates. A ``start_offset`` of None means unbounded preceding.
    """
    frame_start = (
        "UNBOUNDED PRECEDING" if start_offset is None else f"{start_offset} FOLLOWING"
    )
    return f"(PARTITION BY city ORDER BY date RANGE BETWEEN {frame_start} AND {end_offset} FOLLOWING)"


def rolling_aggregate_sql(aggregate: str, start_offset: int, end_offset: int) -> str:
    """Build SQL for a rolling ``sum`` or ``count`` as the difference of two running totals.

    The frame is that of ``date_range_window_sql(start_offset, end_offset)``. Spark recomputes a
    sliding frame for each row but updates a running total incrementally. The trade-off is that a very
    large value degrades the precision of all later sums, so use this for bounded values or rough estimates.
    """
    end_total, prior_total = (
        f"{aggregate} OVER {date_range_window_sql(None, offset)}"
        for offset in (end_offset, start_offset - 1)
    )
    return f"({end_total} - coalesce({prior_total}, 0))"


def streak_id(condition: Column) -> Column:
    """Return an ID shared by a city's consecutive dates where ``condition`` is true, and null elsewhere.

    Uses gaps and islands: within a streak, the date minus the running count of matches is constant.
    """
    running_count = count_if(condition).over(
        city_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return when(condition, unix_date("date") - running_count)


def date_span_aggs() -> list[Column]:
    """Return aggregates for a streak's ``start_date``, ``end_date`` and length in ``days``."""
    return [
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        expr("int(count(*)) AS days"),
    ]


def find_date_gaps(days: DataFrame) -> DataFrame:
    """Find the missing date ranges between each city's first and last date."""
    bounds = days.select(
        "city",
        date_add("date", 1).alias("gap_start"),
        date_sub(lead("date").over(city_date_window()), 1).alias("gap_end"),
    )
    return bounds.filter("gap_start <= gap_end").withColumn(
        "missing_days", datediff("gap_end", "gap_start") + 1
    )


def find_longest_comfort_streaks(days: DataFrame) -> DataFrame:
    """Return each city's comfort streak count and longest streak, breaking ties by earliest start."""
    streaks = (
        days.withColumn("run", streak_id(is_comfortable()))
        .groupBy("city", "run")
        .agg(*date_span_aggs())
    )
    longest_sql = "min_by(struct(days, start_date, end_date), struct(-days, start_date)) FILTER (WHERE run IS NOT NULL)"
    city_stats = streaks.groupBy("city").agg(
        count("run").alias("streaks"), expr(longest_sql).alias("longest")
    )
    return city_stats.selectExpr(
        "city",
        "streaks",
        "coalesce(longest.days, 0) AS longest_days",
        "longest.start_date",
        "longest.end_date",
    )


def find_heat_waves(
    days: DataFrame, min_high: float = 35.0, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` days with a high of ``min_high`` or more, and their peaks."""
    is_hot = col("temp_high") >= min_high
    by_streak = (
        days.filter(is_hot).withColumn("run", streak_id(is_hot)).groupBy("city", "run")
    )
    streaks = by_streak.agg(
        *date_span_aggs(),
        F.max("temp_high").alias("peak_high"),
        expr("min_by(date, struct(-temp_high, date)) AS peak_date"),
    )
    return streaks.filter(col("days") >= min_days).drop("run")


def compute_moving_averages(days: DataFrame) -> DataFrame:
    """Compute temperature, air quality and comfort metrics over trailing windows of 7 and 30 calendar days."""
    window_7d = date_range_window_sql(-6, 0)
    window_30d = date_range_window_sql(-29, 0)
    return days.withColumns(
        {"temp_mid": mean_temperature(), "comfortable": is_comfortable()}
    ).selectExpr(
        "city",
        "date",
        f"avg(temp_mid) OVER {window_7d} AS temp_7d",
        f"avg(temp_mid) OVER {window_30d} AS temp_30d",
        f"avg(aqi) OVER {window_7d} AS aqi_7d",
        f"count_if(comfortable) OVER {window_30d} AS comfort_30d",
    )


def _anomaly_prefilter_sql(column: str, radius_days: int, z_threshold: float) -> str:
    """Build a cheap prefilter with no false negatives: a z-score from running totals, with an error margin."""
    n = f"({rolling_aggregate_sql(f'count({column})', -radius_days, radius_days)} - 1)"
    total = f"({rolling_aggregate_sql(f'sum({column})', -radius_days, radius_days)} - {column})"
    sum_squares = f"({rolling_aggregate_sql(f'sum({column} * {column})', -radius_days, radius_days)} - {column} * {column})"
    tolerance = f"1e-9 * sum({column} * {column}) OVER {date_range_window_sql(None, radius_days)}"
    mean = f"try_divide({total}, {n})"
    is_inlier = f"pow({column} - {mean}, 2) * ({n} - 1) + {tolerance} < {z_threshold**2}D * ({sum_squares} - {total} * {mean})"
    return f"(NOT ({is_inlier}) OR {tolerance} = double('inf'))"


def detect_anomalies(
    days: DataFrame,
    radius_days: int = 15,
    min_samples: int = 10,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find highs and lows whose absolute z-score exceeds ``z_threshold``.

    The baseline is the city's other readings within ``radius_days`` days. A cheap prefilter rules
    out nearly all days, so only the remaining candidates have their baseline exploded and aggregated.
    """
    measures_sql = ", ".join(
        f"""struct('{measure}' AS measure, {column} AS value,
                   if({_anomaly_prefilter_sql(column, radius_days, z_threshold)},
                      collect_list({column}) OVER {date_range_window_sql(-radius_days, radius_days)}, NULL) AS nearby)"""
        for measure, column in (("high", "temp_high"), ("low", "temp_low"))
    )
    prefiltered = days.selectExpr("city", "date", f"array({measures_sql}) AS measures")
    exploded = prefiltered.selectExpr(
        "city", "date", "inline_outer(measures)"
    ).selectExpr("*", "posexplode(nearby) AS (index, other)")
    # The window includes the current day's value, so exclude one occurrence of it from the baseline.
    baseline = exploded.filter("index + 1 != array_position(nearby, value)")
    scored = baseline.groupBy("city", "date", "measure", "value").agg(
        avg("other").alias("expected"),
        expr("nanvl(try_divide(value - avg(other), stddev_samp(other)), NULL) AS z"),
        expr(f"count(*) >= {min_samples} AND min(other) < max(other) AS telling"),
    )
    return scored.filter(
        col("telling") & (F.abs("z") > z_threshold + _FLOAT_TOLERANCE)
    ).drop("telling")


def interpolate_lows(days: DataFrame, max_gap: int = 3) -> DataFrame:
    """Return the low temperature and its ``source`` for every date in each city's date range.

    The source is ``observed``, ``filled`` (linearly interpolated across a gap of at most ``max_gap``
    days) or ``missing``. Each row is exploded to cover the missing dates after it, which avoids
    joining a calendar table.
    """
    reading = when(col("temp_low").isNotNull(), struct("date", "temp_low"))
    with_neighbours = days.withColumn("reading", reading).select(
        "city",
        "date",
        coalesce(datediff(lead("date").over(city_date_window()), "date"), lit(1)).alias(
            "covers"
        ),
        last("reading", ignorenulls=True).over(city_date_window()).alias("before"),
        expr("lead(reading) IGNORE NULLS").over(city_date_window()).alias("after"),
    )
    all_dates = with_neighbours.selectExpr(
        "*", "explode(sequence(0, covers - 1)) AS offset"
    ).selectExpr(
        "city",
        "date_add(date, offset) AS date",
        "before",
        "after",
        "datediff(after.date, before.date) AS span",
    )
    with_source = all_dates.selectExpr(
        "*",
        f"""CASE WHEN date = before.date THEN 'observed'
                 WHEN span - 1 <= {max_gap} THEN 'filled' ELSE 'missing' END AS source""",
    )
    interpolation_sql = "before.temp_low + (after.temp_low - before.temp_low) * datediff(date, before.date) / span"
    low_sql = f"CASE source WHEN 'observed' THEN before.temp_low WHEN 'filled' THEN {interpolation_sql} END"
    return with_source.selectExpr("city", "date", f"{low_sql} AS temp_low", "source")
