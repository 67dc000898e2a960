"""Test the monthly and yearly rollups against hand-calculated values."""

import pytest

from cityclimate import Settings
from cityclimate.cleaning.daily import build_daily_rows
from cityclimate.cleaning.lookups import (
    Lookups,
    map_cities_to_provinces,
    filter_valid_coordinates,
)
from cityclimate.rollups import monthly, yearly
from tests.support import assert_same_table, make_observation, table, to_sorted_tuples

METRIC_COLUMNS = ["temp_max", "temp_min", "temp_mean", "comfort_days", "aqi"]
WIND_COLUMNS = [
    f"wind_{metric}_{direction}"
    for direction in ("e", "n", "ne", "w")
    for metric in ("freq", "force")
]

DAYS = [
    make_observation(
        "甲", "2023-12-01", "-2°", high_raw="4°", wind_raw="东风1级", aqi_raw="-"
    ),
    make_observation(
        "甲", "2024-05-01", "18°", high_raw="26°", wind_raw="东北风3级", aqi_raw="40 优"
    ),
    make_observation(
        "甲", "2024-05-02", "25°", high_raw="31°", wind_raw="东风2级", aqi_raw="61 良"
    ),
    make_observation(
        "甲", "2024-05-03", "26°", high_raw="33°", wind_raw="微风", aqi_raw="-"
    ),
    make_observation(
        "甲", "2024-05-04", None, high_raw="22°", wind_raw="北风4级", aqi_raw="50 优"
    ),
]


def lookups(spark, city_longitudes=()) -> Lookups:
    cities_df = table(
        spark,
        "city_codes",
        ({"city_name": name, "province_code": "01"} for name in ("甲市", "乙市")),
    )
    provinces_df = table(
        spark, "province_codes", [{"province_code": "1", "province_name": "子省"}]
    )
    coordinates_df = table(
        spark,
        "city_coords",
        ({"city_raw": name, "lon": lon, "lat": "30"} for name, lon in city_longitudes),
    )
    return Lookups(
        filter_valid_coordinates(coordinates_df),
        map_cities_to_provinces(cities_df, provinces_df),
    )


def build_monthly_rollup(spark, rows, city_longitudes=()):
    return monthly.publish(
        monthly.preaggregate_observations(
            table(spark, "weather_rows", rows), lookups(spark, city_longitudes)
        )
    )


@pytest.fixture(scope="module")
def two_months(spark):
    return build_monthly_rollup(spark, DAYS)


def test_monthly_rollup_aggregates_two_months_for_one_city(two_months):
    assert to_sorted_tuples(
        two_months.select("year_month", *METRIC_COLUMNS, *WIND_COLUMNS)
    ) == [
        ("2023-12", 4, -2, 1.0, 0, None, 100, 1.0, 0, 0, 0, 0, 0, 0),
        ("2024-05", 33, 18, 25.5, 2, 50.33, 50, 2.5, 50, 3.5, 25, 3.0, 0, 0),
    ]


def test_yearly_rollup_weights_months_equally_and_wind_force_by_frequency(two_months):
    yearly_df = yearly.aggregate_reporting_year(
        two_months, Settings(year_label=1999)
    ).select("year", *METRIC_COLUMNS, *WIND_COLUMNS)
    assert to_sorted_tuples(yearly_df) == [
        (1999, 33, -2, 13.25, 2, 50.33, 75, 1.5, 25, 3.5, 12.5, 3.0, 0, 0)
    ]


def test_monthly_rollup_uses_first_row_coordinates_even_if_null(spark):
    city_dates = [
        ("甲县", "2024-05-09"),
        ("甲", "2024-05-01"),
        ("甲", "2024-06-09"),
        ("甲县", "2024-06-01"),
    ]
    rows = [make_observation(*city_date) for city_date in city_dates]
    city_longitudes = [("甲", "120"), ("甲", "110"), ("甲市", "100")]
    monthly_df = build_monthly_rollup(spark, rows, city_longitudes)
    assert to_sorted_tuples(monthly_df.select("year_month", "lon", "comfort_days")) == [
        ("2024-05", None, 3),
        ("2024-06", 120.0, 3),
    ]
    daily_df = build_daily_rows(
        table(spark, "weather_rows", rows), lookups(spark, city_longitudes)
    )
    assert_same_table(monthly.publish(monthly.preaggregate_daily(daily_df)), monthly_df)
