"""Tests for shuffle counts, partitioning and materialization in per-city time series queries."""

from datetime import date, datetime, timedelta

import pytest

from cityclimate.analytics.queries import rolling_weather_trends
from cityclimate.cleaning.queries import latest_city_day, read_observations
from cityclimate.models import forecasts
from cityclimate.models.queries import unusual_day_scores
from cityclimate.operators import skew
from cityclimate.session import session_options
from tests.support import (
    disable_broadcast_and_coalesce,
    assert_same_table,
    make_observation,
    plan,
    write_archive,
)

CITIES, DAYS = 50, 90


def day(offset: int) -> str:
    return str(date(2024, 1, 1) + timedelta(offset % DAYS))


# Synthetic observations, one per city and day.
ROWS = [
    make_observation(
        f"c{city}", day(n), f"{(city + n) % 31}°", aqi_raw=str(20 + city * n % 70)
    )
    for city in range(CITIES)
    for n in range(DAYS)
]


@pytest.fixture(scope="module")
def even(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("even"), weather_rows=ROWS)


def test_partitioning_by_city_preserves_results_with_skewed_and_null_keys(
    spark, tmp_path
):
    raw_city_names = ["甲", "甲县"] * 10_500 + [None, "c1市"] * 100
    skewed_rows = [
        make_observation(name, day(n), received_at=datetime(2024, 6, n % 7 + 1))
        for n, name in enumerate(raw_city_names)
    ]
    data_dir = write_archive(tmp_path, weather_rows=ROWS + skewed_rows)
    with disable_broadcast_and_coalesce(spark):
        assert_same_table(
            latest_city_day(spark, data_dir, by_city=True),
            latest_city_day(spark, data_dir),
        )


def test_imputation_materializes_only_imputed_rows(spark, even):
    imputed_df = forecasts.impute_air_quality(latest_city_day(spark, even))
    assert (
        spark.read.parquet(*imputed_df.inputFiles()).count()
        == imputed_df.count()
        == 9 * CITIES
    )


def test_dedup_and_moving_averages_share_one_shuffle_and_sort(spark, even):
    physical_plan = plan(rolling_weather_trends(spark, even))
    assert physical_plan.count("Exchange") == physical_plan.count("Sort [") == 1


def test_scan_partition_count_scales_to_bound_sort_task_size(spark, even, monkeypatch):
    def count_scan_partitions() -> int:
        assert latest_city_day(spark, even).count() == CITIES * DAYS
        return read_observations(spark, even).rdd.getNumPartitions()

    with session_options(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert count_scan_partitions() == 1
        monkeypatch.setattr(
            skew,
            "SORTED_SCAN_BYTES",
            skew.estimate_source_bytes(read_observations(spark, even)) // 12,
        )
        assert count_scan_partitions() >= 12


def test_unusual_day_scoring_uses_single_shuffle(spark, even):
    assert plan(unusual_day_scores(spark, even)).count("Exchange") == 1
