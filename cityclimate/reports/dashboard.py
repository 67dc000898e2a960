"""The dashboard's four JSON payloads, built from the stored batch outputs."""

from functools import partial

from pyspark.sql import DataFrame

from cityclimate.analytics.climate import AQI_BANDS
from cityclimate.config import DEFAULTS, Settings
from cityclimate.operators.ordering import rank_small_table
from cityclimate.operators.reshape import combine_columns, union_by_name
from cityclimate.reports import maps, points, rankings, statistics
from cityclimate.reports.nesting import (
    as_entries,
    ordered_list,
    read_slot_document,
    write_slot_document,
)
from cityclimate.session import run_concurrently
from cityclimate.storage.warehouse import Warehouse

ENTRY_SCHEMA = "section string, slot int, position int, name string, province string, lon double, lat double, value double"

# Schemas of the payloads that are always small. The fourth, ``map_data``, is a slot document.
_SMALL_PAYLOADS = {
    "chart_data": (
        "months array<string>, comfort_days array<double>, "
        "provinces array<string>, province_comfort_days array<double>"
    ),
    "statistics": "total_cities bigint, avg_comfort_days double, max_comfort_days bigint",
    "top_comfort_cities": "cities array<string>, provinces array<string>, values array<bigint>",
}


def headline_rates(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the percentages of comfortable days and of city-months with good air quality in the reporting period.

    Both come from the monthly table, so observations are not rescanned. Comfortable days are capped at the
    length of the month, which duplicate rows could otherwise exceed. A rate is null if there are no measurements.
    """
    days_in_month = "day(last_day(make_date(int(left(year_month, 4)), int(right(year_month, 2)), 1)))"
    return maps.reporting_months(monthly, settings).selectExpr(
        f"bround(100 * sum(least(comfort_days, {days_in_month})) / sum({days_in_month}), 1) AS temp_comfort_rate",
        f"bround(100 * avg(int(aqi <= {AQI_BANDS['good']})), 1) AS air_quality_rate",
    )


def _write_map(warehouse: Warehouse, regions: DataFrame, settings: Settings) -> None:
    drawing_order = rank_small_table(
        regions.select("region_no"), ["region_no"], "position"
    )
    region_values = maps.region_values(
        warehouse.read_table("monthly"), regions, settings
    ).join(drawing_order, "region_no")
    layers = {
        "province_data": as_entries(region_values, "struct(name, value)"),
        "comfort_cities": read_slot_document(warehouse, "points"),
    }
    write_slot_document(warehouse, "dashboard/map_data", layers)


def write_payloads(
    warehouse: Warehouse, regions: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Write the payloads under ``dashboard``, replacing the previous versions. All inputs must exist."""
    warehouse.location("points")
    report = statistics.read_with_defaults(warehouse)
    rates = headline_rates(warehouse.read_table("monthly"), settings)
    payloads = {
        "chart_data": report.select(*statistics.CHART_KEYS),
        "statistics": combine_columns(
            [report.select(*statistics.HEADLINE_KEYS), rates]
        ),
        "top_comfort_cities": rankings.top_cities(
            warehouse.read_table("yearly"), settings
        ).agg(
            ordered_list("city", "rank").alias("cities"),
            ordered_list("province", "rank").alias("provinces"),
            ordered_list("comfort_days", "rank").alias("values"),
        ),
    }
    writes = (
        partial(warehouse.write_document, f"dashboard/{name}", payload)
        for name, payload in payloads.items()
    )
    run_concurrently(
        warehouse.spark, partial(_write_map, warehouse, regions, settings), *writes
    )


def payload_entries(warehouse: Warehouse) -> DataFrame:
    """Flatten the stored payloads into ``ENTRY_SCHEMA`` rows, excluding the rates. ``slot`` is 0 for non-map rows."""
    payloads = {
        name: warehouse.read_document(f"dashboard/{name}", schema)
        for name, schema in _SMALL_PAYLOADS.items()
    }
    layers = read_slot_document(warehouse, "dashboard/map_data")
    region_values = layers.filter("layer = 0").selectExpr(
        "*", "from_json(entry, 'name string, value double') AS shade"
    )
    top_cities = payloads["top_comfort_cities"].selectExpr(
        "posexplode(arrays_zip(cities, provinces, values))"
    )
    sections = [
        region_values.selectExpr(
            "'province_data' AS section", "slot", "position", "shade.*"
        ),
        points.point_rows(layers.filter("layer = 1")).selectExpr(
            "'comfort_cities' AS section", "*", "comfort_days AS value"
        ),
        top_cities.selectExpr(
            "'top_comfort_cities' AS section",
            "pos + 1 AS position",
            "col.cities AS name",
            "col.provinces AS province",
            "double(col.values) AS value",
        ),
        statistics.report_entries(payloads["chart_data"]),
        statistics.report_entries(payloads["statistics"]),
    ]
    return union_by_name(sections).selectExpr(
        "section",
        "coalesce(slot, 0) AS slot",
        "position",
        "name",
        "province",
        "lon",
        "lat",
        "value",
    )
