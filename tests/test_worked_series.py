"""Tests against hand-computed rankings and time series for synthetic observations with ties, gaps and nulls."""

from datetime import date

import pytest

from cityclimate.analytics import queries as analytics
from tests.support import (
    assert_rows_close,
    make_observation,
    to_sorted_tuples,
    write_archive,
)

# City -> (province, comfortable days in May). City x is not in the lookup table.
CITIES = {
    "a": ("P", 1),
    "b": ("P", 3),
    "c": ("Q", 3),
    "d": ("R", 2),
    "e": ("Q", 1),
    "f": ("S", 1),
    "g": ("S", 0),
}
RANKING_ROWS = [
    *(
        make_observation(city, f"2024-05-0{day + 1}")
        for city, (_, comfort_days) in CITIES.items()
        for day in range(comfort_days)
    ),
    *(make_observation("x", f"2024-05-0{day}") for day in (1, 2, 3)),
    make_observation("g", "2024-05-01", "26°"),
    make_observation("g", "2024-06-01"),
    make_observation("g", "2024-06-02"),
    make_observation("a", "2024-06-01", None),
    make_observation("f", None),
]

FEB_27, FEB_28, FEB_29 = (date(2024, 2, day) for day in (27, 28, 29))
MAR_1, MAR_2, MAR_3, MAR_4, MAR_5 = (date(2024, 3, day) for day in range(1, 6))

# (city folder, date, low, high, AQI, wind, weather). Cities a and b are in province P; x has no lookup entry.
DAYS = [
    ("b", FEB_27, "20", "28", "50", "东风1级", "晴"),
    ("b", FEB_28, "22", "30", "100", "东风2级", "晴转晴"),
    ("b", MAR_1, "22", "30", "101", "东风2级", "多云 ~ 晴"),
    ("b", MAR_2, "25", None, None, None, None),
    ("b", MAR_5, "16", "24", "301", None, "多云"),
    ("a", FEB_27, None, "28", "40", "东风2级", "雨"),
    ("a", FEB_28, "18", "28", "40", "东风2级", "晴"),
    ("a", MAR_1, "18", "28", "40", "东风2级", ""),
    ("x", MAR_1, None, None, None, None, None),
]

# Query -> (filter condition, expected rows).
SERIES_CASES = {
    analytics.coverage_gaps: (
        "true",
        [
            ("a市", FEB_29, FEB_29, 1),
            ("b市", FEB_29, FEB_29, 1),
            ("b市", MAR_3, MAR_4, 2),
        ],
    ),
    analytics.comfort_streaks: (
        "true",
        [
            ("a市", 2, 1, FEB_28, FEB_28),
            ("b市", 2, 2, FEB_27, FEB_28),
            ("x市", 0, 0, None, None),
        ],
    ),
    analytics.rolling_weather_trends: (
        "city != 'a市'",
        [
            ("b市", FEB_27, 24, 24, 50, 1),
            ("b市", FEB_28, 25, 25, 75, 2),
            ("b市", MAR_1, 76 / 3, 76 / 3, 251 / 3, 3),
            ("b市", MAR_2, 76 / 3, 76 / 3, 251 / 3, 4),
            ("b市", MAR_5, 24, 24, 502 / 3, 4),
            ("x市", MAR_1, None, None, None, 0),
        ],
    ),
    analytics.temperature_extremes: (
        "true",
        [
            ("a市", 28, FEB_27, 18, FEB_28, 10, FEB_28),
            ("b市", 30, FEB_28, 16, MAR_5, 8, FEB_27),
            ("x市", *[None] * 6),
        ],
    ),
    analytics.pollution_levels: (
        "city != 'a市'",
        [
            ("b市", "2024-02", 1, 1, 0, 0, 0, 0, 0, 100),
            ("b市", "2024-03", 0, 0, 1, 0, 0, 1, 1, 301),
            ("x市", "2024-03", 0, 0, 0, 0, 0, 0, 1, None),
        ],
    ),
    analytics.measure_correlations: (
        "measure_a = 'temp_high'",
        [
            ("a市", "temp_high", "temp_low", 2, None),
            ("a市", "temp_high", "wind_force", 3, None),
            ("b市", "temp_high", "temp_low", 4, 1.0),
            ("b市", "temp_high", "wind_force", 3, 1.0),
            ("x市", "temp_high", "temp_low", 0, None),
            ("x市", "temp_high", "wind_force", 0, None),
        ],
    ),
    analytics.seasonal_summary: (
        "true",
        [
            ("P", 2024, "spring", 2, 4, 82 / 3, 20.25, 442 / 3, 0.75),
            ("P", 2024, "winter", 2, 4, 28.5, 20, 57.5, 1),
        ],
    ),
    analytics.weather_condition_mix: (
        "true",
        [
            ("P", "2024-02", "晴", 3, 0.75),
            ("P", "2024-02", "雨", 1, 0.25),
            ("P", "2024-03", "多云", 2, 1),
            ("P", "2024-03", "晴", 1, 0.5),
        ],
    ),
    analytics.comfort_bounds_sweep: (
        "lower_bound IN (16, 19) AND upper_bound IN (24, 25)",
        [
            (16, 24, 6, 2, "b市", 4),
            (16, 25, 7, 2, "b市", 5),
            (19, 24, 3, 1, "b市", 3),
            (19, 25, 4, 1, "b市", 4),
        ],
    ),
    analytics.livable_days_ranking: (
        "true",
        [("a市", "P", 2, 2, 1, 1), ("b市", "P", 4, 2, 2, 2)],
    ),
}


def write_archive_with_lookups(archive_dir, rows: list[dict]) -> str:
    return write_archive(
        archive_dir,
        weather_rows=rows,
        city_codes=[
            {"city_name": f"{city}市", "province_code": province}
            for city, (province, _) in CITIES.items()
        ],
        province_codes=[
            {"province_code": name, "province_name": name} for name in "PQRS"
        ],
    )


@pytest.mark.parametrize("query", SERIES_CASES, ids=lambda query: query.__name__)
def test_series_query_returns_expected_rows(spark, tmp_path, query):
    columns = ("high_raw", "aqi_raw", "wind_raw", "weather")
    rows = [
        make_observation(city, str(day), low, **dict(zip(columns, values)))
        for city, day, low, *values in DAYS
    ]
    condition, expected = SERIES_CASES[query]
    assert_rows_close(
        to_sorted_tuples(
            query(spark, write_archive_with_lookups(tmp_path, rows)).filter(condition)
        ),
        expected,
    )


def test_comfort_bounds_sweep_breaks_tie_for_top_city(spark, tmp_path):
    sweep_df = analytics.comfort_bounds_sweep(
        spark, write_archive_with_lookups(tmp_path, RANKING_ROWS)
    )
    assert to_sorted_tuples(
        sweep_df.filter("lower_bound = 20 AND upper_bound = 26")
    ) == [(20, 26, 17, 8, "b市", 3)]
