"""Tests for bucketing by city: files read by a profile and data shuffled by a rebuild from bucketed observations."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cityclimate import InvalidInput, MissingInput
from cityclimate.cleaning.daily import build_daily_rows
from cityclimate.cleaning.lookups import Lookups
from cityclimate.cli import main
from cityclimate.plans import stages
from cityclimate.profiles.profile import profile_city
from cityclimate.storage import layout
from cityclimate.storage.layout import CityLayout, read_cities
from cityclimate.storage.scratch import materialize
from cityclimate.storage.warehouse import Warehouse
from tests.support import (
    read_json_document,
    get_latest_version_path,
    plan,
    table,
    to_sorted_tuples,
    write_tree,
)

HOT_ROWS = 24_000
OTHER_CITIES = 200
ROWS_PER_CITY = 240


@pytest.fixture(scope="module")
def raw(spark):
    """Return skewed synthetic observations in which one city's two folders hold a third of the rows."""
    folder_expr = (
        f"if(id < {HOT_ROWS}, if(id % 7 = 0, '甲县', '甲'), 'c' || id % {OTHER_CITIES})"
    )
    return materialize(
        spark.range(HOT_ROWS + OTHER_CITIES * ROWS_PER_CITY).selectExpr(
            "id AS row_id",
            f"{folder_expr} AS city_raw",
            "format_string('2024-05-%02d 周一', id % 27 + 1) AS date_raw",
            "'28°' AS high_raw",
            "id % 31 || '°' AS low_raw",
            *(
                f"string(NULL) AS {column}"
                for column in ("weather", "wind_raw", "aqi_raw")
            ),
        )
    )


@pytest.fixture(scope="module")
def lookups(spark) -> Lookups:
    values_sql = "(1L, '甲', 1D, 2D), (2L, '甲县', 3D, 4D), (3L, 'c1', 5D, 6D), (4L, 'c1', 7D, 8D), (5L, 'c2市', 9D, 9D)"
    coordinates_df = spark.sql(
        f"VALUES {values_sql} AS sheet(sheet_row, city_raw, lon, lat)"
    )
    return Lookups(
        coordinates_df,
        spark.sql(
            "VALUES ('甲市', '子省'), ('c2市', '丑省') AS listed(city, province)"
        ),
    )


def list_daily_files(warehouse: Warehouse) -> list[Path]:
    return list(Path(warehouse.location("daily")).glob("*/*.parquet"))


def test_bucket_count_scales_with_table_size(raw, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_BUCKET", 700)
    assert CityLayout.measure(
        raw.selectExpr("replace(city_raw, '县') AS city")
    ) == CityLayout(103, {"甲": 275})


def test_buckets_are_small_enough_to_sort_in_memory_at_low_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    df = spark.range(3_500_000).selectExpr("id", "string(id % 5000) AS city")
    city_layout = CityLayout.measure(df)
    assert (
        max(
            count
            for _, count in city_layout.place(df, "id")
            .groupBy(layout.PARTITION_COLUMN)
            .count()
            .collect()
        )
        < 1_000_000
    )


def test_handles_empty_and_unbucketed_tables(spark, raw, lookups, caplog):
    warehouse = Warehouse(spark)
    with pytest.raises(MissingInput):
        stages.store_daily_from_buckets(warehouse, lookups)
    stages.store_daily(warehouse, raw.filter("row_id < 0"), lookups)
    assert (
        to_sorted_tuples(stages.read_counters(warehouse)) == [(0,) * 5]
        and "no coordinates" not in caplog.text
    )
    with pytest.raises(InvalidInput, match="no observations"):
        profile_city(warehouse, "甲市")
    warehouse.write_table("daily", build_daily_rows(raw, lookups))
    assert read_cities(warehouse, "daily", ["c7市"]).count() == ROWS_PER_CITY


def test_relocate_uses_stored_observations_without_source_files(spark, tmp_path):
    def write_lookup_files(dir_name: str, province: str, lon: str) -> str:
        coordinates_csv = f"题\n注\n城市（地区）,经度,纬度\n甲,{lon},2"
        lookup_files = {
            "city.txt": "1\t甲市\t1",
            "province.txt": f"1\t{province}\t",
            "coordinates.csv": coordinates_csv,
        }
        return write_tree(
            tmp_path / dir_name,
            {file_name: text.encode() for file_name, text in lookup_files.items()},
        )

    weather_csv = (
        "日期,最低温\n2024-05-01 周三,20°\n2024-05-02 周四,20°\n2024-05-03 周五,16°"
    )
    weather_dir = write_tree(tmp_path / "weather", {"甲/a.csv": weather_csv.encode()})
    output_args = ["--output", str(tmp_path / "out")]
    refresh_args = [
        "refresh",
        "--keep-observations",
        "--weather",
        weather_dir,
        "--lookups",
        write_lookup_files("old", "子省", "1"),
    ]
    assert main([*refresh_args, *output_args]) == 0
    write_tree(tmp_path / "weather", {"甲/a.csv": b""})
    assert (
        main(
            [
                "relocate",
                "--lookups",
                write_lookup_files("new", "丑省", "9"),
                "--comfort-low",
                "16",
                *output_args,
            ]
        )
        == 0
    )
    assert read_json_document(tmp_path / "out/points")["5"] == [
        {"name": "甲市", "value": [9, 2], "comfort_days": 3}
    ]
    assert read_json_document(tmp_path / "out/statistics")["provinces"] == ["丑省"]
    assert (
        get_latest_version_path(tmp_path / "out/bucketed_observations").name
        == "v000001"
    )

    append_dir = write_tree(
        tmp_path / "later", {"甲/b.csv": "日期,最低温\n2024-05-04 周六,21°".encode()}
    )
    for _ in range(2):
        assert main(["append", "--weather", append_dir, *output_args]) == 0
    assert (
        main(
            [
                "relocate",
                "--lookups",
                str(tmp_path / "new"),
                "--comfort-low",
                "16",
                *output_args,
            ]
        )
        == 0
    )
    assert read_json_document(tmp_path / "out/points")["5"] == [
        {"name": "甲市", "value": [9, 2], "comfort_days": 4}
    ]
    daily_df = Warehouse(spark, str(tmp_path / "out")).read_table("daily")
    assert to_sorted_tuples(daily_df.select("id", "temp_low")) == [
        (0, 20),
        (1, 20),
        (2, 16),
        (3, 21),
    ]
