"""Rankings, chart series and summary metrics. Ties are broken by name, in ascending code point order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_distinct,
    desc,
    expr,
    sort_array,
    struct,
)

from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions.dates import month_label
from cityclimate.functions.rounding import round_ratio, round_scaled
from cityclimate.operators.ordering import (
    rank_small_table,
    top_k_overall,
    top_k_per_group,
)


def _comfort_sort_order() -> list[Column | str]:
    return [desc("comfort_days"), "city", "province"]


def mean_comfort_days() -> Column:
    """Return an aggregate expression for the exact mean of ``comfort_days``, rounded to one decimal."""
    return round_ratio("sum(comfort_days)", "count(*)", 1)


def top_cities_by_month(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cities with the most comfortable days in each month."""
    ranked = top_k_per_group(
        monthly, ["year_month"], _comfort_sort_order(), settings.monthly_top_cities
    )
    return ranked.select("year_month", "rank", "city", "province", "comfort_days")


def top_cities(yearly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cities with the most comfortable days overall."""
    totals = yearly.select("city", "province", "comfort_days")
    return top_k_overall(totals, _comfort_sort_order(), settings.yearly_top_cities)


def top_provinces_by_month(
    province_months: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the provinces with the highest mean number of comfortable days in each month."""
    sort_order = [desc("avg_comfort_days"), "province"]
    ranked = top_k_per_group(
        province_months, ["year_month"], sort_order, settings.monthly_top_provinces
    )
    return ranked.select("year_month", "rank", "province", "avg_comfort_days")


def province_means(province_months: DataFrame) -> DataFrame:
    """Compute each province's mean comfortable days per month, rounded to one decimal.

    The monthly means are unrounded, so they are summed in month order to keep the floating-point
    result deterministic. The collected list holds only one value per calendar month.
    """
    sorted_months = sort_array(collect_list(struct("year_month", "avg_comfort_days")))
    series = province_months.groupBy("province").agg(
        sorted_months["avg_comfort_days"].alias("means")
    )
    mean_expr = "aggregate(means, 0D, (total, mean) -> total + mean) / size(means)"
    return series.select(
        "province", round_scaled(mean_expr, 1).alias("mean_comfort_days")
    )


def province_ranking(province_months: DataFrame) -> DataFrame:
    """Rank ``province_means`` in ascending order, adding the rank as ``position``."""
    return rank_small_table(
        province_means(province_months), ["mean_comfort_days", "province"], "position"
    )


def national_series(monthly: DataFrame) -> DataFrame:
    """Return the mean comfortable days per city in each month, with the month's chart labels."""
    monthly_means = monthly.groupBy("year_month").agg(
        mean_comfort_days().alias("mean_comfort_days")
    )
    return monthly_means.select(
        "year_month",
        month_label().alias("label"),
        expr("right(year_month, 2) AS month_number"),
        "mean_comfort_days",
    )


def headline_figures(yearly: DataFrame) -> DataFrame:
    """Return a single row with the distinct city count and the mean and maximum comfortable days."""
    return yearly.agg(
        count_distinct("city").alias("total_cities"),
        mean_comfort_days().alias("avg_comfort_days"),
        F.max("comfort_days").alias("max_comfort_days"),
    )
