"""Store the six profile datasets for all cities, or return them as chart points for selected cities."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, lit

from cityclimate.config import DEFAULTS, Settings
from cityclimate.errors import InvalidInput
from cityclimate.operators.reshape import combine_columns, union_by_name
from cityclimate.profiles import charts, density
from cityclimate.reports.rankings import top_cities
from cityclimate.session import run_concurrently
from cityclimate.storage.layout import read_cities
from cityclimate.storage.warehouse import Warehouse

# Maps each dataset's table name to its builder function and its row count column in the summary.
DATASETS = {
    "temperature_band": (charts.temperature_band, "band_rows"),
    "comfort_calendar": (charts.comfort_calendar, "calendar_rows"),
    "wind_rose": (charts.wind_rose, "rose_rows"),
    "city_comfort_by_month": (charts.comfort_by_month, "comfort_month_rows"),
    "temperature_density": (density.temperature_density, "density_rows"),
    "aqi_timeline": (charts.aqi_timeline, "aqi_rows"),
}


def store_profiles(warehouse: Warehouse) -> DataFrame:
    """Store the six datasets and a ``summary`` under ``profiles``, and return the summary.

    The summary contains each city's record count, mean temperatures and row count in each dataset.
    """
    daily = warehouse.read_table("daily")

    def store_and_count(name: str) -> DataFrame:
        build, count_col = DATASETS[name]
        stored = warehouse.write_table(f"profiles/{name}", build(daily), ["daily"])
        return stored.groupBy("city").agg(count("*").alias(count_col))

    counts = run_concurrently(
        warehouse.spark, *(partial(store_and_count, name) for name in DATASETS)
    )
    summary_parts = [charts.temperature_means(daily), *counts]
    summary = combine_columns(summary_parts, "city").fillna(
        0, [count_col for _, count_col in DATASETS.values()]
    )
    return warehouse.write_table("profiles/summary", summary, ["daily"])


def chart_points(daily: DataFrame) -> DataFrame:
    """Return all chart points for the input cities as ``city``, ``series``, ``label``, ``x`` and ``value``."""
    stack_args = ", ".join(f"{day}, d{day}" for day in charts.DAYS_OF_MONTH)
    calendar = charts.comfort_calendar(daily).selectExpr(
        "city",
        "month",
        f"stack({len(charts.DAYS_OF_MONTH)}, {stack_args}) AS (day, value)",
    )
    series = [
        charts.temperature_band(daily).selectExpr(
            "city",
            "string(date) AS label",
            "stack(3, 'high', temp_high, 'low', temp_low, 'comfortable', double(is_comfort)) AS (series, value)",
        ),
        charts.aqi_timeline(daily).selectExpr(
            "city", "'aqi' AS series", "string(date) AS label", "aqi AS value"
        ),
        calendar.filter("value IS NOT NULL").selectExpr(
            "city",
            "'calendar' AS series",
            "format_string('%02d-%02d', month, day) AS label",
            "value",
        ),
        charts.wind_rose(daily).selectExpr(
            "city", "'wind' AS series", "direction AS label", "double(days) AS value"
        ),
        charts.comfort_by_month(daily).selectExpr(
            "city",
            "'comfort_days' AS series",
            "year_month AS label",
            "double(days) AS value",
        ),
        density.temperature_density(daily).selectExpr(
            "city",
            "'density_' || measure AS series",
            "string(point) AS label",
            "x",
            "density AS value",
        ),
        charts.temperature_means(daily).selectExpr(
            "city",
            "'mean' AS series",
            "stack(2, 'high', mean_high, 'low', mean_low) AS (label, value)",
        ),
    ]
    return union_by_name(series).select("city", "series", "label", "x", "value")


def profile_city(warehouse: Warehouse, city: str) -> DataFrame:
    """Return the ``chart_points`` of one city, reading only its partition of the stored daily table.

    Raises:
        InvalidInput: If the city has no rows.
    """
    rows = read_cities(warehouse, "daily", [city])
    if rows.isEmpty():
        raise InvalidInput(
            f"there are no observations of {city!r}; stored city names end in 市"
        )
    return chart_points(rows).drop("city")


def profile_leaders(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ``chart_points`` of the top cities in the stored yearly table, with their ``rank``."""
    ranked_cities = [
        row.city
        for row in sorted(
            top_cities(warehouse.read_table("yearly"), settings).collect()
        )
    ]
    rank = array_position(lit(ranked_cities).cast("array<string>"), col("city")).cast(
        "int"
    )
    return chart_points(read_cities(warehouse, "daily", ranked_cities)).select(
        rank.alias("rank"), "*"
    )
