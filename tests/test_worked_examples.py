"""Tests against hand-computed results for nine synthetic observations with ties, duplicates and nulls."""

import math
from datetime import date, datetime

import pytest
from cityclimate.cleaning import queries as cleaning
from cityclimate.profiles import queries as profiles
from tests.support import make_observation, to_sorted_tuples, write_archive

LAST_YEAR = date(2023, 5, 1)
FIRST = date(2024, 5, 1)
SECOND = date(2024, 5, 2)

# Rows default to a high of 28, an east wind of force 2 and an AQI of 40.
OBSERVATIONS = [
    make_observation("甲", "2023-05-01", "10°", wind_raw="北风4级", aqi_raw="120"),
    make_observation("甲", "2024-05-01", "20°", wind_raw="北风1级"),
    make_observation("甲", "2024-05-01", "22°", wind_raw="东北风3级", aqi_raw="12.7")
    | {"file_name": "copy.csv", "received_at": datetime(2024, 6, 11)},
    make_observation("甲", "2024-05-02", None, high_raw="30°", aqi_raw="-"),
    make_observation("甲", None, "26°"),
    make_observation("乙", "2024-05-01", "18°"),
    make_observation("乙", "2024-05-02", "25°", high_raw=None, wind_raw="微风"),
    make_observation("丙", "2024-05-01", "9°", wind_raw=None),
    make_observation("丁", "2024-05-02", "30°", wind_raw=None, aqi_raw=None),
]


def make_coordinate_rows(*rows: tuple) -> list[dict]:
    return [dict(zip(("city_raw", "lon", "lat"), row)) for row in rows]


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("worked"),
        weather_rows=OBSERVATIONS,
        city_codes=[
            {"city_name": f"{name}市", "province_code": code}
            for name, code in zip("甲乙丁", "112")
        ],
        province_codes=[
            {"province_code": code, "province_name": f"{name}省"}
            for code, name in zip("12", "子丑")
        ],
        city_coords=make_coordinate_rows(
            ("甲", "100.5", "30.5"),
            ("乙", "100.9", "30.1"),
            ("丙", "99", "30"),
            ("丁", "-0.5", "-0.5"),
        ),
        map_regions=[
            {"region_no": 2, "province": "子省"},
            {"region_no": 1, "province": "寅省"},
        ],
    )


def test_single_city_profile_returns_expected_chart_points(spark, archive):
    points = to_sorted_tuples(
        profiles.single_city_profile(spark, archive, "乙市").select(
            "series", "label", "value"
        )
    )
    assert [point for point in points if point[0] != "density_low"] == [
        ("aqi", "2024-05-01", 40),
        ("aqi", "2024-05-02", 40),
        ("calendar", "05-01", 5),
        ("calendar", "05-02", 5),
        ("comfort_days", "2024-05", 2),
        ("comfortable", "2024-05-01", 1),
        ("comfortable", "2024-05-02", 1),
        ("high", "2024-05-01", 28),
        ("high", "2024-05-02", None),
        ("low", "2024-05-01", 18),
        ("low", "2024-05-02", 25),
        ("mean", "high", 28),
        ("mean", "low", 21.5),
        ("wind", "东", 1),
    ]
    assert len(points) == 14 + 200


def test_coordinate_faults_reports_each_fault_type(spark, tmp_path):
    expected_faults = {
        ("甲", "100", "30"): None,
        (" 甲", "100.0", "30"): "repeated",
        ("甲", "101", "30"): "conflicting",
        ("乙", "116°24′", "30"): "unreadable",
        ("乙", "100", None): "unreadable",
        (None, "100", "30"): "unnamed",
        ("丙", "30", "100"): "swapped",
        ("丁", "181", "30"): "off_globe",
        ("戊", "0", "0"): "placeholder",
    }
    faults_df = cleaning.coordinate_faults(
        spark,
        write_archive(tmp_path, city_coords=make_coordinate_rows(*expected_faults)),
    )
    assert (
        to_sorted_tuples(faults_df.select("sheet_row", "fault"))
        == list(enumerate(expected_faults.values()))[1:]
    )
