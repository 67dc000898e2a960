"""Tests for time series and comparison analytics on small inputs with hand-computed results."""

from datetime import date, timedelta

import pytest

from cityclimate.analytics import comparisons, faults, series
from tests.support import make_df, to_sorted_tuples

SCHEMA = "city string, date date, temp_high double, temp_low double, aqi double, comfort string"


def day(offset: int) -> date:
    return date(2023, 12, 29) + timedelta(days=offset)


def make_city_df(spark, lows: dict[int, float | None]):
    """Build one city's daily DataFrame from lows keyed by day offset, with highs ten degrees above them."""
    rows = [
        ("甲市", day(offset), low and low + 10, low, 50.0, "舒适")
        for offset, low in lows.items()
    ]
    return make_df(spark, rows, SCHEMA)


def test_heat_wave_spans_year_boundary_but_not_missing_day(spark):
    daily_df = make_city_df(spark, {1: 25, 2: 27, 3: 27, 5: 26, 6: 26, 7: None, 8: 26})
    assert to_sorted_tuples(series.find_heat_waves(daily_df)) == [
        ("甲市", day(1), day(3), 3, 37.0, day(2))
    ]


def test_interpolates_only_short_interior_gaps(spark):
    interpolated_df = series.interpolate_lows(
        make_city_df(spark, {0: None, 1: 10, 3: None, 5: 18, 10: 20})
    )
    assert [row[2] for row in to_sorted_tuples(interpolated_df)] == [
        None,
        10,
        12,
        14,
        16,
        18,
        None,
        None,
        None,
        None,
        20,
    ]


def test_extreme_outlier_does_not_mask_later_anomalies(spark):
    lows = {offset: 10.1 + offset % 2 for offset in range(80)} | {10: 1e15, 60: 14}
    anomalies_df = (
        series.detect_anomalies(make_city_df(spark, lows))
        .filter("measure = 'low'")
        .select("date", "expected")
    )
    assert to_sorted_tuples(anomalies_df) == [
        (day(10), pytest.approx(10.1 + 13 / 25)),
        (day(60), pytest.approx(10.1 + 16 / 30)),
    ]


def test_flags_stuck_sensor_after_five_identical_daily_readings(spark):
    daily_df = make_city_df(
        spark, dict(enumerate([7, 7, 7, 7, 8, 8, 8, 8, 8, 99, -99]))
    )
    assert to_sorted_tuples(faults.find_fault_periods(daily_df)) == [
        ("甲市", "implausible", day(9), day(10), 2),
        ("甲市", "stuck", day(4), day(8), 5),
    ]


def test_city_aqi_outlier_does_not_corrupt_its_peer_mean(spark):
    aqi_by_city = {"甲市": 1e30, "乙市": 40.0, "丙市": 61.0, "丁市": 7.0}
    daily_df = make_df(
        spark,
        [(city, day(0), 30.0, 20.0, aqi, "舒适") for city, aqi in aqi_by_city.items()],
        SCHEMA,
    )
    provinces_df = make_df(
        spark, zip(aqi_by_city, "子子子丑"), "city string, province string"
    )
    comparison_df = comparisons.compare_with_province(
        daily_df, provinces_df, "2023-12-01", "2023-12-31"
    )
    assert dict(to_sorted_tuples(comparison_df.select("city", "peer_mean_aqi"))) == {
        "甲市": 50.5,
        "乙市": 5e29,
        "丙市": 5e29,
        "丁市": None,
    }
