"""Tests for column expressions, using hand-picked inputs and reference results computed in Python."""

import math
import random
from datetime import date
from fractions import Fraction

import numpy as np
import pytest

from cityclimate import Settings
from cityclimate.functions import comfort, dates, parsing, rounding
from cityclimate.functions.geo import great_circle_km
from tests.support import make_df

CASES = {
    parsing.city_name: {
        "甲": "甲市",
        "甲市": "甲市",
        "甲县": "甲市",
        "甲地区": "甲市",
        "甲县市": "甲市",
        "甲州": "甲州市",
        "甲县县": "甲县市",
    },
    parsing.observation_date: {
        "2024-02-29 周四": date(2024, 2, 29),
        " 2024-02-29\u3000周四": date(2024, 2, 29),
        "2024-02-29": None,
        "2023-02-29 周三": None,
        "2024-2-9 x 周五": None,
        "0000-01-01 周六": None,
    },
    parsing.weekday: {
        "2024-02-29 周四": "周四",
        "2023-02-29\t 星期三 ": "星期三 ",
        "2024-02-29": None,
    },
    parsing.temperature: {
        "-3°": -3.0,
        "18.5°": 18.5,
        " +1.8e1°\u3000": 18.0,
        "18℃": None,
        "NaN°": None,
        "1e999": None,
    },
    parsing.wind_direction: {
        "东北风3级": "东北",
        "北风10级转小": "北",
        "微风": None,
        "东风3-4级": None,
        "转东风3级": None,
    },
    parsing.wind_force: {
        "东北风3级": 3,
        "北风10级转小": 10,
        "北风99999999999级": None,
        "东风3-4级": None,
    },
    parsing.air_quality: {"52 良": 52.0, "12.7": 12.0, "AQI:52 PM2.5": 52.0, "-": None},
    parsing.number: {
        " 116.40\u00a0": 116.4,
        "116°24′": None,
        "116,4": None,
        "116.4E": None,
        "NaN": None,
        "1f": None,
    },
    parsing.strip: {"\u3000\t甲 乙\u00a0\n": "甲 乙", " ": ""},
    parsing.sky_conditions: {
        "多云~小雨": ["多云", "小雨"],
        " 晴 转\u3000晴": ["晴"],
        "~": [],
    },
    parsing.canonical_code: {
        "007": "7",
        "000": "0",
        "0A": "0A",
        "100": "100",
        "07\n": "07\n",
    },
    comfort.comfort_score: {"较冷": 2, "较热": 3, "舒适": 5, "Unknown": None},
    dates.month_label: {"2023-12": "2023年12月"},
    dates.season: {
        "2024-02-29": "winter",
        "2024-03-01": "spring",
        "2024-11-30": "autumn",
        "2024-12-01": "winter",
    },
    dates.season_year: {"2024-11-30": 2024, "2024-12-01": 2025},
    dates.week_start: {"2024-01-07": date(2024, 1, 1), "2024-01-08": date(2024, 1, 8)},
}


def apply(spark, column, values, data_type="double") -> list:
    return [
        row[0]
        for row in make_df(spark, zip(values), f"x {data_type}")
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    expected = CASES[function] | {None: None}
    assert (
        dict(zip(expected, apply(spark, function("x"), expected, "string"))) == expected
    )


def test_comfort_bounds_are_inclusive(spark):
    lows = [17.9, 18.0, 25.0, 25.1, None]
    assert apply(spark, comfort.comfort_label("x"), lows) == [
        "较冷",
        "舒适",
        "舒适",
        "较热",
        "Unknown",
    ]
    cooler_settings = Settings(comfort_low=10, comfort_high=18)
    assert apply(spark, comfort.comfort_label("x", cooler_settings), lows) == [
        "舒适",
        "舒适",
        "较热",
        "较热",
        "Unknown",
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_round_exact_matches_python_and_round_scaled_matches_numpy(spark, places):
    rng = random.Random(1)
    values = [n / 200 for n in range(-2000, 2000)] + [1e20, 1e300, 5e-324]
    values += [rng.randrange(-9999, 9999) / rng.randrange(1, 64) for _ in range(2000)]
    assert apply(spark, rounding.round_exact("x", places), values) == [
        round(value, places) for value in values
    ]
    assert (
        apply(spark, rounding.round_scaled("x", places), values)
        == np.round(values, places).tolist()
    )


def test_round_ratio_is_exact(spark):
    expected = [float(round(Fraction(total, 20), 1)) for total in range(2000)]
    assert (
        apply(spark, rounding.round_ratio("x", "20", 1), range(2000), "bigint")
        == expected
    )


def test_negative_zero_is_normalized(spark):
    assert (
        math.copysign(1, apply(spark, rounding.round_scaled("x", 2), [-0.001])[0]) == 1
    )
    formatted = apply(
        spark, rounding.format_two_decimals("x"), [-0.0, 3.1, -1234567.25, 1e20, None]
    )
    assert formatted == [
        "0.00",
        "3.10",
        "-1234567.25",
        "100000000000000000000.00",
        None,
    ]


def test_great_circle_distances_along_equator(spark):
    distances = apply(
        spark, great_circle_km("0", "0", "x", "0"), [0.0, 90.0, 180.0, -180.0]
    )
    assert distances == pytest.approx(
        [0, 6371 * math.pi / 2, 6371 * math.pi, 6371 * math.pi]
    )


def test_settings_derive_period_end_and_reject_invalid_values():
    assert (Settings().period_end, Settings(period_start="2024-01").period_end) == (
        "2024-11",
        "2024-12",
    )
    for invalid_kwargs in (
        {"comfort_low": 30},
        {"period_start": "2024-13"},
        {"yearly_top_cities": 0},
    ):
        with pytest.raises(ValueError):
            Settings(**invalid_kwargs)
