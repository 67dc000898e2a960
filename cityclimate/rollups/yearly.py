"""Yearly rollups and year-over-year comparisons of the monthly data.

Yearly measures are computed from the published two-decimal monthly values, weighting months equally.
Values are summed as whole hundredths, so the result does not depend on row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit, min_by

from cityclimate.config import DEFAULTS, Settings
from cityclimate.functions.dates import month_number, year_number
from cityclimate.operators.ordering import add_row_number
from cityclimate.schemas import MEASURES, WIND_DIRECTIONS


def _month_index() -> Column:
    return year_number() * 12 + month_number()


def _to_hundredths(measure: str) -> str:
    return f"rint({measure} * 100)"


def _weighted_mean(measure: str, weight: str = "1") -> str:
    """Return SQL for the weighted mean of the non-null monthly values, rounded half-even to two decimals."""
    total_weight = f"sum(if({measure} IS NULL, 0, {weight}))"
    return f"rint(try_divide(sum({_to_hundredths(measure)} * {weight}), {total_weight})) / 100 + 0D"


def _measure_aggs() -> list[Column]:
    measures = {
        "lon": min_by("lon", _month_index()),
        "lat": min_by("lat", _month_index()),
        "comfort_days": F.sum("comfort_days"),
        "aqi": expr(_weighted_mean("aqi")),
        "temp_max": F.max("temp_max"),
        "temp_min": F.min("temp_min"),
        "temp_mean": expr(_weighted_mean("temp_mean")),
    }
    for suffix in WIND_DIRECTIONS:
        freq_col = f"wind_freq_{suffix}"
        force_col = f"wind_force_{suffix}"
        measures[freq_col] = expr(_weighted_mean(freq_col))
        measures[force_col] = expr(
            f"coalesce({_weighted_mean(force_col, _to_hundredths(freq_col))}, 0D)"
        )
    return [measures[name].alias(name) for name in MEASURES]


def aggregate_reporting_year(
    monthly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all months, regardless of year, into one row per city with the configured year label."""
    city_aggs = monthly.groupBy("city", "province").agg(*_measure_aggs())
    return city_aggs.select(
        "city", "province", lit(settings.year_label).alias("year"), *MEASURES
    )


def aggregate_yearly_comfort(monthly: DataFrame) -> DataFrame:
    """Compute only the ``city``, ``province`` and ``comfort_days`` columns of ``aggregate_reporting_year``."""
    return monthly.groupBy("city", "province").agg(
        F.sum("comfort_days").alias("comfort_days")
    )


def yearly_table(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``aggregate_reporting_year`` with ids ordered by city and province."""
    return add_row_number(
        aggregate_reporting_year(monthly, settings), ["city", "province"]
    )


def aggregate_calendar_years(monthly: DataFrame) -> DataFrame:
    """Aggregate by city and calendar year, with the number of contributing months in ``months``."""
    grouped = monthly.groupBy("city", "province", year_number().alias("year"))
    return grouped.agg(count("*").cast("int").alias("months"), *_measure_aggs())


def year_over_year_changes(monthly: DataFrame) -> DataFrame:
    """Compute each city's change from the same month a year earlier, or null if that month is missing."""
    prior_year_window = (
        Window.partitionBy("city").orderBy(_month_index()).rangeBetween(-12, -12)
    )

    def yoy_change(value: Column) -> Column:
        return value - first(value).over(prior_year_window)

    return monthly.select(
        "city",
        "province",
        "year_month",
        "comfort_days",
        yoy_change(col("comfort_days")).alias("comfort_change"),
        (yoy_change(expr(_to_hundredths("temp_mean"))) / 100).alias("temp_change"),
        (yoy_change(expr(_to_hundredths("aqi"))) / 100).alias("aqi_change"),
    )
