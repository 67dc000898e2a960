"""Cross-city comparisons and rankings. ``days`` has one row per city and date."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, inline_outer

from cityclimate.analytics.regions import sum_and_count_aggs
from cityclimate.cleaning.lookups import join_provinces
from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions.comfort import count_comfortable, is_comfortable
from cityclimate.functions.dates import in_reporting_period
from cityclimate.operators.ordering import add_row_number, add_group_row_number
from cityclimate.operators.reshape import union_by_name
from cityclimate.operators.skew import join_lookup
from cityclimate.storage.scratch import checkpoint, materialize

# Sums this large come from corrupt values. They are accumulated separately, because subtracting one
# from a province total would lose the other cities' contributions to floating-point cancellation.
_LARGE_SUM_THRESHOLD = 10**9


def compare_with_province(
    days: DataFrame, provinces: DataFrame, first_date: str, last_date: str
) -> DataFrame:
    """Compare each city with the pooled data of the rest of its province over an inclusive date range.

    Province totals and ranks come from a histogram of cities by comfortable day count, whose size
    is bounded by the date range. This avoids a window over all the cities in a province.
    """
    in_range = days.filter(col("date").between(first_date, last_date))
    city_totals = in_range.groupBy("city").agg(
        F.count("*").alias("days"),
        count_comfortable().alias("comfort_days"),
        *sum_and_count_aggs("temp_low", "aqi"),
    )
    sums_by_magnitude = {
        f"{measure}_{magnitude}": expr(
            f"if(abs({measure}_sum) {op} {_LARGE_SUM_THRESHOLD}, {measure}_sum, 0D)"
        )
        for measure in ("temp_low", "aqi")
        for magnitude, op in (("usual", "<"), ("huge", ">="))
    }
    cities = checkpoint(
        join_provinces(city_totals, provinces).withColumns(sums_by_magnitude)
    )
    additive_cols = [*sums_by_magnitude, "temp_low_count", "aqi_count"]
    histogram = cities.groupBy("province", "comfort_days").agg(
        F.count("*").alias("tied"), *(F.sum(name).alias(name) for name in additive_cols)
    )
    province_window = Window.partitionBy("province")
    higher_ranked_count = F.sum("tied").over(
        province_window.orderBy(desc("comfort_days"))
    ) - col("tied")
    province_stats = histogram.select(
        "province",
        "comfort_days",
        (higher_ranked_count + 1).cast("int").alias("province_rank"),
        *(
            F.sum(name).over(province_window).alias(f"all_{name}")
            for name in additive_cols
        ),
    )

    def peer_mean_sql(measure: str) -> str:
        normal_sum, large_sum, count = (
            f"(all_{measure}_{suffix} - {measure}_{suffix})"
            for suffix in ("usual", "huge", "count")
        )
        return f"try_divide({normal_sum} + {large_sum}, {count})"

    ranked = join_lookup(
        cities,
        materialize(province_stats),
        ["province", "comfort_days"],
        spread_by="city",
    )
    return ranked.selectExpr(
        "city",
        "province",
        "days",
        "comfort_days",
        "try_divide(temp_low_sum, temp_low_count) AS mean_low",
        "try_divide(aqi_sum, aqi_count) AS mean_aqi",
        f"{peer_mean_sql('temp_low')} AS peer_mean_low",
        f"{peer_mean_sql('aqi')} AS peer_mean_aqi",
        "province_rank",
    )


def sweep_comfort_bounds(
    days: DataFrame,
    lower_bounds: Sequence[int] = range(16, 21),
    upper_bounds: Sequence[int] = range(23, 28),
) -> DataFrame:
    """For each pair of bounds, count comfortable days and cities with at least one, and find the top city.

    All pairs of bounds are evaluated in a single pass.
    """
    bounds = list(product(lower_bounds, upper_bounds))
    counts_sql = ", ".join(
        f"struct({lower} AS lower_bound, {upper} AS upper_bound, "
        f"count_if(temp_low >= {lower} AND temp_low <= {upper}) AS days)"
        for lower, upper in bounds
    )
    city_counts = (
        days.groupBy("city")
        .agg(expr(f"array({counts_sql}) AS rules"))
        .select("city", inline_outer("rules"))
    )
    values_sql = ", ".join(f"({lower}, {upper})" for lower, upper in bounds)
    zero_counts = days.sparkSession.sql(
        f"SELECT *, 0L AS days FROM VALUES {values_sql} AS rules(lower_bound, upper_bound)"
    )
    by_bounds = union_by_name([city_counts.filter("days > 0"), zero_counts]).groupBy(
        "lower_bound", "upper_bound"
    )
    return by_bounds.agg(
        F.sum("days").alias("comfort_days"),
        F.count("city").alias("cities"),
        expr("min_by(city, struct(-days, city)) AS top_city"),
        F.max("days").alias("top_days"),
    )


def rank_by_livable_days(
    days: DataFrame,
    provinces: DataFrame,
    settings: Settings = DEFAULTS,
    max_aqi: float = 100,
) -> DataFrame:
    """Rank cities by comfortable days with an AQI of at most ``max_aqi`` in the reporting period."""
    valid_days = days.filter(in_reporting_period(settings)).filter(
        "temp_low IS NOT NULL AND aqi IS NOT NULL"
    )
    city_counts = valid_days.groupBy("city").agg(
        F.count("*").alias("rated_days"),
        count_if(is_comfortable() & (col("aqi") <= max_aqi)).alias("livable_days"),
    )
    ranked = add_row_number(
        join_provinces(city_counts, provinces),
        [desc("livable_days"), "city"],
        "national_rank",
        1,
    )
    return add_group_row_number(
        ranked, "province", ["national_rank"], "province_rank"
    ).select(
        "city",
        "province",
        "rated_days",
        "livable_days",
        "national_rank",
        "province_rank",
    )
