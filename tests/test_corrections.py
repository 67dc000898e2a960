"""Tests for lookup corrections, re-sent files and nightly updates. All files and rows are synthetic."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cityclimate import InvalidInput, Settings
from cityclimate.cleaning.lookups import Lookups
from cityclimate.cli import main
from cityclimate.definitions import inline_dependencies
from cityclimate.incremental import queries
from cityclimate.incremental.backfill import LookupBackfill
from cityclimate.incremental.nightly import FileAggregateStore
from cityclimate.reports import dashboard
from cityclimate.rollups.monthly import publish, preaggregate_observations
from cityclimate.sources.archive import read_table, table_path
from cityclimate.storage.warehouse import Warehouse
from cityclimate.streaming.resends import ResentFiles
from tests import plain_files
from tests.support import (
    disable_broadcast_and_coalesce,
    assert_same_table,
    read_archive_files,
    read_json_document,
    make_df,
    make_observation,
    run_sql,
    table,
    to_sorted_tuples,
    write_archive,
    write_tree,
)

APRIL = datetime(2025, 4, 1)
MAY = datetime(2025, 5, 1)

LOOKUPS = {
    "city_codes": [
        {"city_name": f"{name}市", "province_code": "1"} for name in "甲乙丙戊"
    ],
    "province_codes": [
        {"province_code": code, "province_name": f"{name}省"}
        for code, name in zip("12", "子丑")
    ],
    "city_coords": [{"city_raw": name, "lon": "1", "lat": "2"} for name in "甲丙丙戊"],
}


def make_delivered_observation(
    city: str,
    day: str | None,
    low: str,
    received_month: int,
    row_id: int,
    file_name: str = "a.csv",
) -> dict:
    return make_observation(
        city,
        day,
        low,
        file_name=file_name,
        received_at=datetime(2024, received_month, 1),
        row_id=row_id,
    )


@pytest.fixture(scope="module")
def corrections(tmp_path_factory) -> str:
    code_changes = [
        ("甲市", "9", APRIL),
        ("甲市", "02", APRIL),
        ("乙市", None, MAY),
        ("丁市", "1", MAY),
        ("戊市", "01", MAY),
    ]
    coord_changes = [(" 丙", "1", APRIL), ("戊", "1.0", MAY), (None, "5", MAY)]
    return write_archive(
        tmp_path_factory.mktemp("corrections"),
        weather_rows=[make_observation(name, "2024-05-01") for name in "甲乙丙丁戊"],
        city_code_changes=[
            dict(zip(("city_name", "province_code", "changed_at"), row))
            for row in code_changes
        ],
        city_coord_changes=[
            dict(zip(("city_raw", "lon", "changed_at"), row), lat="2")
            for row in coord_changes
        ],
        **LOOKUPS,
    )


def test_backfill_reassigns_removes_adds_and_deduplicates_cities(
    spark, corrections, tmp_path
):
    for _ in range(2):
        monthly_df = queries.lookup_change_backfill(spark, corrections, str(tmp_path))
        assert to_sorted_tuples(
            monthly_df.select("city", "province", "last_round", "comfort_days")
        ) == [
            ("丁市", "子省", 2, 1),
            ("丙市", "子省", 1, 1),
            ("戊市", "子省", 0, 1),
            ("甲市", "丑省", 1, 1),
        ]


def test_backfill_reads_only_files_of_affected_cities(spark, corrections, tmp_path):
    backfill = LookupBackfill(spark, str(tmp_path))
    backfill.start(
        read_table(spark, corrections, "weather_rows"),
        Lookups.from_archive(spark, corrections),
        1,
    )
    observations_df = backfill.observations_of(
        make_df(spark, [("丙市",)], "city string")
    )
    assert to_sorted_tuples(observations_df.select("city_raw")) == [("丙",)]
    assert sum("/observations/" in path for path in observations_df.inputFiles()) == 1


def test_large_backfill_scans_files_in_bounded_batches(spark, corrections, monkeypatch):
    raw_df = read_table(spark, corrections, "weather_rows")
    backfill = LookupBackfill(spark, Warehouse(spark).root)
    backfill.start(raw_df, Lookups.from_archive(spark, corrections), 1)
    monkeypatch.setattr("cityclimate.incremental.backfill.FILES_PER_SCAN", 2)
    cities_df = (
        backfill.inputs.read_table("index").select("city").filter("city != '丙市'")
    )
    observations_df = backfill.observations_of(cities_df)
    assert not any("/observations/" in path for path in observations_df.inputFiles())
    assert to_sorted_tuples(
        observations_df.select(*raw_df.columns)
    ) == to_sorted_tuples(raw_df.filter("city_raw != '丙'"))


def test_restatements_report_differences_and_compare_runs_standalone(spark, tmp_path):
    rows = [
        make_delivered_observation(name, "2024-05-01", "20°", 6, row_id)
        for row_id, name in enumerate("甲乙戊")
    ]
    rows += [
        make_delivered_observation("甲", "2024-05-01", "10°", 12, 3),
        make_delivered_observation("乙", "2024-06-01", "20°", 12, 4),
    ]
    data_dir = write_archive(tmp_path / "archive", weather_rows=rows, **LOOKUPS)
    restatements_df = queries.monthly_restatements(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(restatements_df.drop("province")) == [
        ("乙市", "2024-05", "removed", None, 1, None),
        ("乙市", "2024-06", "added", None, None, 1),
        ("甲市", "2024-05", "changed", "comfort_days,temp_min,temp_mean", 1, 0),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        main(
            [
                "compare",
                *[warehouse.location("monthly_as_of_now")] * 2,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert warehouse.read_table("restatements").isEmpty()


def test_newer_delivery_retracts_older_delivery_across_batches(
    spark, corrections, tmp_path, monkeypatch
):
    job = ResentFiles(
        spark, str(tmp_path), Lookups.from_archive(spark, corrections).materialized()
    )

    def apply_and_collect(label: str, *rows: dict) -> list[tuple]:
        job.apply_batch(table(spark, "weather_rows", rows), label)
        return to_sorted_tuples(
            job.read().select("city", "year_month", "row_count", "temp_min")
        )

    initial_rows = [
        make_delivered_observation("甲", "2024-04-01", "1°", 7, 1),
        make_delivered_observation("甲", "2024-05-01", "2°", 7, 2),
    ]
    apply_and_collect(
        "first",
        *initial_rows,
        make_delivered_observation("甲", "2024-05-02", "9°", 7, 3, "b.csv"),
        make_delivered_observation("乙", "2024-05-01", "5°", 7, 4),
    )

    undated_row = make_delivered_observation("甲", None, "0°", 8, 5)
    for failing_table in (job.tallies, job.months):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(failing_table, "apply", lambda *_, **__: 1 / 0)
            apply_and_collect("second", undated_row)
    assert apply_and_collect("second", undated_row) == [
        ("乙市", "2024-05", 1, 5),
        ("甲市", "2024-05", 1, 9),
    ]
    assert to_sorted_tuples(job.months.written_by("second").select("city")) == [
        ("甲市",)
    ]

    stale_row = make_delivered_observation("甲", "2024-04-02", "0°", 7, 6)
    same_delivery_row = make_delivered_observation("甲", "2024-05-03", "7°", 8, 7)
    assert apply_and_collect("third", stale_row, same_delivery_row) == [
        ("乙市", "2024-05", 1, 5),
        ("甲市", "2024-05", 2, 7),
    ]


def test_single_month_batch_prunes_other_partitions_and_matches_full_rebuild(
    spark, tmp_path
):
    def make_deliveries(received_day: int):
        return spark.range(300 * 12).selectExpr(
            f"id + {received_day} * 10000 AS row_id",
            "'c' || id div 12 AS city_raw",
            "format_string('2024-%02d.csv', id % 12 + 1) AS file_name",
            "format_string('2024-%02d-01 周一', id % 12 + 1) AS date_raw",
            f"id % 23 + {received_day} || '°' AS low_raw",
            *(
                f"string(NULL) AS {column}"
                for column in ("high_raw", "weather", "wind_raw", "aqi_raw")
            ),
            f"timestamp_ntz'2025-01-0{received_day}' AS received_at",
        )

    coordinates_df = make_df(
        spark,
        [(1, "c1", 1.0, 2.0)],
        "sheet_row bigint, city_raw string, lon double, lat double",
    )
    lookups = Lookups(
        coordinates_df,
        spark.range(300).selectExpr("'c' || id || '市' AS city", "'子省' AS province"),
    )
    job = ResentFiles(spark, str(tmp_path), lookups)
    is_resent = "file_name = '2024-05.csv' AND length(city_raw) < 4"
    job.apply_batch(make_deliveries(1), "year")
    data_files = [
        path
        for name in ("tallies", "months")
        for path in (tmp_path / name).rglob("*.parquet")
    ]
    other_month_files = {
        path: path.read_bytes()
        for path in data_files
        if path.parent.name != "_part=2024-05"
    }
    assert len(other_month_files) >= 0.9 * len(data_files)
    # Deliberately corrupt the other month partitions so that any read of them fails.
    for path, original_bytes in other_month_files.items():
        path.write_bytes(bytes(len(original_bytes)))
    with disable_broadcast_and_coalesce(spark):
        job.apply_batch(make_deliveries(2).filter(is_resent), "may")
    for path, original_bytes in other_month_files.items():
        path.write_bytes(original_bytes)
    assert job.months.written_by("may").count() == 100
    latest_df = (
        make_deliveries(1)
        .filter(f"NOT ({is_resent})")
        .union(make_deliveries(2).filter(is_resent))
    )
    assert_same_table(
        job.read().drop("row_count"),
        publish(preaggregate_observations(latest_df, lookups)),
    )


def test_nightly_aggregates_are_correct_after_partition_splits(
    spark, corrections, tmp_path, monkeypatch
):
    monkeypatch.setattr("cityclimate.storage.upserts.BUCKET_BYTES", 4_000)
    csv_bytes = "日期,最低温\n2024-05-01 周三,20°".encode()
    weather_dir = write_tree(
        tmp_path / "weather", {f"{city}/a.csv": csv_bytes for city in "甲乙戊"}
    )
    store = FileAggregateStore(spark, str(tmp_path / "tallies"))
    store.take_in(weather_dir)
    write_tree(tmp_path / "weather", {"甲/b.csv": csv_bytes})
    (tmp_path / "weather/乙/a.csv").unlink()
    store.take_in(weather_dir, withdrawn=True)
    assert store.table.log.latest().splits > 1 and store.folders.log.latest().splits > 1
    assert to_sorted_tuples(store.statuses().select("file_path")) == [
        ("戊/a.csv",),
        ("甲/a.csv",),
        ("甲/b.csv",),
    ]
    monthly_df = publish(store.located(Lookups.from_archive(spark, corrections)))
    assert to_sorted_tuples(monthly_df.select("city", "comfort_days")) == [
        ("戊市", 1),
        ("甲市", 2),
    ]


def test_late_file_is_ordered_by_path_without_rereading_ingested_files(spark, tmp_path):
    csv_bytes = "日期,最低温,空气质量指数\n2024-05-01 周三,20°,30\n2024-05-02 周四,20°,30".encode()
    coordinates_csv = "题\n注\n城市（地区）,经度,纬度\n甲县,1,1\n甲,2,2"
    lookup_files = {
        "city.txt": "1\t甲市\t1",
        "province.txt": "1\t子省\t",
        "coordinates.csv": coordinates_csv,
    }
    lookups_dir = write_tree(
        tmp_path / "lookups",
        {name: text.encode() for name, text in lookup_files.items()},
    )
    weather_dir = write_tree(
        tmp_path / "weather", {"甲县/a.csv": csv_bytes, "甲/a.csv": csv_bytes}
    )
    output_dir = tmp_path / "out"
    os.utime(f"{weather_dir}/甲县/a.csv", (0, 0))
    command = [
        "update",
        "--weather",
        weather_dir,
        "--lookups",
        lookups_dir,
        "--output",
        str(output_dir),
    ]

    assert main([*command, "--before", "2000-01-01"]) == 0
    assert read_json_document(output_dir / "points")["5"] == [
        {"name": "甲市", "value": [1, 1], "comfort_days": 2}
    ]
    write_tree(tmp_path / "weather", {"甲县/a.csv": b"\xff"})
    assert main(command) == 0
    points = read_json_document(output_dir / "dashboard/map_data")["comfort_cities"][
        "5"
    ]
    assert points == [{"name": "甲市", "value": [2, 2], "comfort_days": 4}]
    stats = read_json_document(output_dir / "dashboard/statistics")
    assert (stats["temp_comfort_rate"], stats["air_quality_rate"]) == (12.9, 100)
    with pytest.raises(InvalidInput, match="other comfort bounds"):
        FileAggregateStore(
            spark, f"{output_dir}/file_tallies", Settings(comfort_low=1)
        ).take_in(weather_dir)


def test_rewritten_file_replaces_its_previous_aggregates(spark, corrections, tmp_path):
    store = FileAggregateStore(spark, str(tmp_path / "tallies"))
    lookups = Lookups.from_archive(spark, corrections)

    def ingest_files(*files: tuple[str, str, datetime]) -> None:
        rows = [
            {
                "file_path": path,
                "file_bytes": f"日期,最低温\n{line}".encode(),
                "modified_at": modified_at,
            }
            for path, line, modified_at in files
        ]
        store.take_in(
            table_path(write_archive(tmp_path, weather_files=rows), "weather_files"),
            rewritten=True,
        )

    def collect_monthly_rows() -> list[tuple]:
        return to_sorted_tuples(
            publish(store.located(lookups)).select("city", "year_month", "temp_min")
        )

    april_line = "2024-04-01 周一,1°"
    may_line = "2024-05-01 周三,9°"
    ingest_files(
        ("甲/a.csv", april_line, APRIL),
        ("乙/a.csv", april_line, APRIL),
        ("戊/a.csv", april_line, APRIL),
    )
    ingest_files(
        ("甲/a.csv", may_line, MAY),
        ("乙/a.csv", '"open quote', MAY),
        ("戊/a.csv", may_line, APRIL),
    )
    assert collect_monthly_rows() == [("戊市", "2024-04", 1), ("甲市", "2024-05", 9)]
    store.table.compact()
    assert to_sorted_tuples(
        store.table.read().select("file_path", "status", "lowest")
    ) == [
        ("乙/a.csv", "malformed", None),
        ("戊/a.csv", None, 1),
        ("戊/a.csv", "loaded", None),
        ("甲/a.csv", None, 9),
        ("甲/a.csv", "loaded", None),
    ]


COUNTED_MONTHS_SQL = """-- Uses: daily_table, monthly_table
SELECT city, province, year_month, row_count, monthly_table.* EXCLUDE (id, city, province, year_month)
FROM monthly_table
JOIN (SELECT city, strftime(date, '%Y-%m') AS year_month, count(*) AS row_count FROM daily_table GROUP BY ALL)
USING (city, year_month)
"""


def test_each_nightly_run_with_rewrites_and_deletes_matches_full_rebuild(
    spark, sample, tmp_path
):
    tables = (
        pq.read_table(table_path(sample, name))
        for name in ("weather_files", "weather_file_changes")
    )
    file_events = [row for arrow_table in tables for row in arrow_table.to_pylist()]
    file_events.sort(
        key=lambda row: (row["modified_at"], "change_id" in row, row.get("change_id"))
    )
    lookup_files = read_archive_files(sample, "lookup_files")
    lookup_names = {
        "city_codes": "city.txt",
        "province_codes": "province.txt",
        "city_coords": "coordinates.csv",
    }
    lookup_tables = {
        name: [
            row | {"line_no": line_no}
            for line_no, row in enumerate(
                plain_files.read_lookup_rows(lookup_files, file_name)
            )
        ]
        for name, file_name in lookup_names.items()
    }
    runs_df = queries.nightly_corrected_files(spark, sample)
    for run, cutoff in enumerate([datetime(2024, 12, 1), MAY, datetime.max], start=1):
        latest_files = {
            row["file_path"]: row["file_bytes"]
            for row in file_events
            if row["modified_at"] < cutoff
        }
        rows = plain_files.read_station_rows(
            {path: data for path, data in latest_files.items() if data is not None}
        )
        rebuilt_dir = write_archive(
            tmp_path / str(run), weather_rows=rows, **lookup_tables
        )
        assert_same_table(
            runs_df.filter(f"run = {run}").drop("run"),
            run_sql(rebuilt_dir, inline_dependencies(COUNTED_MONTHS_SQL)),
        )


def test_directory_corrections_prune_unaffected_months_and_recover_from_failure(
    spark, corrections, tmp_path, monkeypatch
):
    def make_csv(month: int, low: int) -> bytes:
        return f"日期,最低温\n2024-0{month}-01 周一,{low}°".encode()

    def ingest_and_collect(**options) -> list[tuple]:
        store.take_in(weather_dir, rewritten=True, **options)
        return to_sorted_tuples(
            publish(store.located(lookups)).select("city", "year_month", "temp_min")
        )

    store = FileAggregateStore(spark, str(tmp_path / "tallies"))
    lookups = Lookups.from_archive(spark, corrections)
    files = {
        "甲/3.csv": make_csv(3, 3),
        "甲/5.csv": make_csv(5, 1),
        "甲/copy.csv": make_csv(5, 7),
        "乙/5.csv": make_csv(5, 2),
    }
    weather_dir = write_tree(tmp_path / "weather", files)
    initial_rows = ingest_and_collect()
    (tmp_path / "weather/甲/5.csv").unlink()
    write_tree(tmp_path / "weather", {"乙/5.csv": make_csv(6, 2)})
    assert initial_rows == [
        ("乙市", "2024-05", 2),
        ("甲市", "2024-03", 3),
        ("甲市", "2024-05", 1),
    ]
    assert ingest_and_collect(cutoff="2000-01-01") == initial_rows

    march_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("tallies/*/updates/*/_part=2024-03/*.parquet")
    }
    for path, original_bytes in march_files.items():
        # Deliberately corrupt the March partition so that any read of it fails.
        path.write_bytes(bytes(len(original_bytes)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.folders, "apply", lambda *_, **__: 1 / 0)
        store.take_in(weather_dir, rewritten=True, withdrawn=True)
    store.take_in(weather_dir, rewritten=True, withdrawn=True)
    for path, original_bytes in march_files.items():
        path.write_bytes(original_bytes)
    assert ingest_and_collect(withdrawn=True) == [
        ("乙市", "2024-06", 2),
        ("甲市", "2024-03", 3),
        ("甲市", "2024-05", 7),
    ]
    assert len(march_files) == 2 and store.table.progress()["intake"] == 2
