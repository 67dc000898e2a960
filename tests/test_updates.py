"""Tests for incremental and streaming tables with duplicates, late data, failures and restarts."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cityclimate.cleaning.lookups import Lookups
from cityclimate.cleaning.observations import parse
from cityclimate.incremental.deliveries import DeliveryStore
from cityclimate.incremental.monthly import IncrementalMonthlyTable
from cityclimate.sources.archive import table_path
from cityclimate.sources.queries import load_weather_files
from cityclimate.storage import files
from cityclimate.storage.upserts import UpsertTable, build_bucket_expr
from cityclimate.streaming.air_quality import PollutionAlerts, WeeklyAirQuality
from cityclimate.streaming.boards import CurrentConditions, MonthlyLeaders
from cityclimate.streaming.feeds import read_parquet_stream, read_station_file_stream
from cityclimate.streaming.ingest import (
    DistinctObservations,
    FileIngest,
    summarize_city_coverage,
)
from cityclimate.streaming.queries import stream_file_ingest, stream_weekly_air_quality
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_df,
    make_observation,
    table,
    to_sorted_tuples,
    write_archive,
    write_tree,
)


@pytest.fixture(scope="module")
def lookups(spark, tmp_path_factory) -> Lookups:
    cities = [{"city_name": name, "province_code": "1"} for name in ("甲市", "乙市")]
    provinces = [{"province_code": "1", "province_name": "子省"}]
    data_dir = write_archive(
        tmp_path_factory.mktemp("lookups"), city_codes=cities, province_codes=provinces
    )
    return Lookups.from_archive(spark, data_dir).materialized()


def may_date(day: int) -> date:
    return date(2024, 5, day)


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    schema = "key string, value int"
    target = UpsertTable(spark, str(tmp_path), schema, ["key"])
    assert to_sorted_tuples(target.read()) == []
    target.apply(make_df(spark, [("a", 1), ("a", 2), ("b", 3)], schema), "first")
    with pytest.raises(Exception, match="lost"):
        target.apply(
            spark.range(8).selectExpr(
                "'a' AS key", "if(id = 7, raise_error('lost'), 0) AS value"
            ),
            "second",
        )
    assert to_sorted_tuples(target.read()) == [("a", 1), ("a", 2), ("b", 3)]

    target.apply(make_df(spark, [("a", 4)], schema), "second")
    for stale_dir in target.compact():
        for part_file in Path(stale_dir).glob("*.parquet"):
            part_file.unlink()
    reopened = UpsertTable(spark, str(tmp_path), schema, ["key"])
    reopened.apply(make_df(spark, [("b", 9)], schema), "first")
    assert to_sorted_tuples(reopened.read()) == [("a", 4), ("b", 3)]


def test_upsert_ignores_partial_commit_and_deletes_cleared_keys(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), "key int", ["key"], "key % 2")
    target.apply(spark.sql("SELECT explode(array(1, 2, 3)) AS key"))
    target.apply(spark.sql("SELECT 4 AS key"), "cut short")
    files.write_marker(spark, f"{tmp_path}/commits/2", '{"number": 2, "lab')
    target.apply(
        spark.sql("SELECT 3 AS key"),
        clearing=spark.sql("SELECT explode(array(2, 3, 9)) AS key"),
    )
    assert to_sorted_tuples(target.read()) == [(1,), (3,)] and not target.has(
        "cut short"
    )


def test_incremental_load_reads_and_rewrites_only_affected_data(
    spark, lookups, tmp_path
):
    monthly_table = IncrementalMonthlyTable(spark, str(tmp_path), lookups)
    initial_rows = [
        make_observation("甲", "2024-05-01"),
        make_observation("乙", "2024-05-01"),
        make_observation("乙", "2024-04-01"),
    ]
    monthly_table.add_load(1, table(spark, "weather_rows", initial_rows))
    (april_file,) = tmp_path.glob("updates/*/_part=2024-04/*.parquet")
    original_bytes = april_file.read_bytes()
    # Corrupt the April partition so that any attempt to read it fails.
    april_file.write_bytes(bytes(len(original_bytes)))
    late_df = table(
        spark, "weather_rows", [make_observation("甲县", "2024-05-02", "22°", row_id=9)]
    )
    monthly_table.add_load(2, late_df)
    monthly_table.add_load(2, late_df)
    april_file.write_bytes(original_bytes)
    assert pq.read_table(max(tmp_path.glob("updates/*/*/*.parquet")))[
        "city"
    ].to_pylist() == ["甲市"]
    monthly_df = monthly_table.read().select(
        "city", "last_load", "comfort_days", "temp_mean"
    )
    assert to_sorted_tuples(monthly_df) == [
        ("乙市", 1, 1, 24.0),
        ("乙市", 1, 1, 24.0),
        ("甲市", 2, 2, 24.5),
    ]


def test_reprocessed_load_adds_only_new_rows(spark, lookups, tmp_path):
    rows = [
        make_observation("甲", "2024-05-01", row_id=5),
        make_observation("甲", "2024-05-02", row_id=6),
    ]
    rows.append(
        make_observation("甲", "2024-05-03", row_id=1, received_at=datetime(2024, 7, 1))
    )
    for row_count in (1, 2, 3, 3):
        monthly_table = IncrementalMonthlyTable(spark, str(tmp_path), lookups)
        monthly_table.add_load(4, table(spark, "weather_rows", rows[:row_count]))
        assert to_sorted_tuples(
            monthly_table.read().select("last_load", "comfort_days")
        ) == [(4, row_count)]


def test_only_newer_delivery_replaces_file(spark, tmp_path, monkeypatch):
    def make_delivery(month: int, days: list[int]):
        rows = (
            make_observation(
                "甲",
                str(may_date(day)),
                row_id=day,
                received_at=datetime(2024, month, 1),
            )
            for day in days
        )
        return table(spark, "weather_rows", rows)

    store = DeliveryStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.manifest, "apply", lambda _: 1 / 0)
        store.merge(make_delivery(8, [2, 2]))
    for delivery_df in (
        make_delivery(6, [1, 2, 3]),
        make_delivery(8, [2, 2]),
        make_delivery(8, [2, 2]),
        make_delivery(7, [4]),
    ):
        store.merge(delivery_df)
    assert to_sorted_tuples(store.read().select("row_id")) == [(2,), (2,)]
    store.log.compact()
    assert store.log.read().count() == store.read().count() == 2


INITIAL_ROWS = [
    make_observation("甲", str(may_date(day)), aqi_raw="160", row_id=day)
    for day in (6, 7, 9, 10)
]
LATE_ROWS = [
    make_observation("甲", str(may_date(8)), aqi_raw="200", row_id=20),
    make_observation(
        "甲",
        str(may_date(10)),
        "+20°",
        aqi_raw="160",
        row_id=0,
        received_at=datetime(2024, 9, 1),
    ),
    make_observation("乙", str(may_date(12)), "3°", aqi_raw="0", row_id=21),
]

# Job name -> (job factory, columns to compare, expected rows after both batches).
JOBS = {
    "alerts": (
        lambda spark, root, _lookups: PollutionAlerts(spark, root),
        ["start_date", "end_date", "peak_aqi"],
        [(may_date(6), may_date(10), 200.0)],
    ),
    "conditions": (
        lambda spark, root, _lookups: CurrentConditions(spark, root),
        ["city", "date", "row_id"],
        [("乙市", may_date(12), 21), ("甲市", may_date(10), 0)],
    ),
    "distinct": (
        lambda spark, root, lookups: DistinctObservations(
            spark, root, lookups.provinces
        ),
        ["date", "province"],
        [(may_date(day), "子省") for day in (6, 7, 8, 9, 10, 12)],
    ),
    "leaders": (
        MonthlyLeaders,
        ["rank", "city", "comfort_days"],
        [(1, "甲市", 6), (2, "乙市", 0)],
    ),
    "weeks": (
        lambda spark, root, lookups: WeeklyAirQuality(spark, root, lookups.provinces),
        ["week_start", "readings", "mean_aqi", "polluted_readings"],
        [(may_date(6), 7, 1000 / 7, 6)],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_crash_after_batch_write_does_not_lose_or_duplicate_rows(
    spark, lookups, tmp_path, monkeypatch, name
):
    make_job, columns, expected = JOBS[name]
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "job")
    landing_dir.mkdir()
    stream_df = read_parquet_stream(spark, str(landing_dir), "weather_rows")

    failing_job = make_job(spark, root, lookups)
    original_apply = failing_job.table.apply

    def apply_and_crash(*args):
        original_apply(*args)
        raise RuntimeError("crash")

    monkeypatch.setattr(failing_job.table, "apply", apply_and_crash)
    pq.write_table(
        make_arrow_table("weather_rows", INITIAL_ROWS), landing_dir / "early.parquet"
    )
    with pytest.raises(StreamingQueryException, match="crash"):
        failing_job.catch_up(stream_df)

    pq.write_table(
        make_arrow_table("weather_rows", LATE_ROWS), landing_dir / "late.parquet"
    )
    assert (
        to_sorted_tuples(
            make_job(spark, root, lookups).catch_up(stream_df).select(*columns)
        )
        == expected
    )


def test_streaming_ingest_matches_batch_load_and_is_idempotent(spark, tmp_path):
    valid_csv = "日期,最低温\n2024-05-01 周三,20°\n,\n".encode()
    # The undecodable byte is synthetic test data.
    file_contents = {
        "甲/a.csv": valid_csv,
        "甲县/a.csv": valid_csv,
        "乙/a.csv": valid_csv,
        "乙/b.csv": b"\xff",
        "note.txt": valid_csv,
    }
    rows = [
        {"file_path": path, "file_bytes": data} for path, data in file_contents.items()
    ]
    data_dir = write_archive(tmp_path / "archive", weather_files=rows)
    output_dir = str(tmp_path / "output")
    expected_df = summarize_city_coverage(parse(load_weather_files(spark, data_dir)))
    for _ in range(2):
        assert_same_table(stream_file_ingest(spark, data_dir, output_dir), expected_df)
    assert to_sorted_tuples(
        FileIngest(spark, f"{output_dir}/file_ingest").rejects.read()
    ) == [("乙/b.csv", "undecodable")]


def test_directory_stream_ingests_new_files_regardless_of_name_or_mtime(
    spark, tmp_path
):
    job = FileIngest(spark, str(tmp_path / "job"))
    for month in (5, 6):
        csv_bytes = f"日期,最低温\n2024-0{month}-01 周三,20°".encode("gb18030")
        root = write_tree(
            tmp_path / "cities",
            {
                f"甲 县+/{month}.csv": csv_bytes,
                f"甲 县+/_{month}.csv": csv_bytes,
                "乙/e.csv": b"",
            },
        )
        if month == 6:
            os.utime(f"{root}/甲 县+/6.csv", (1e9, 1e9))
        ingested_df = job.catch_up(
            read_station_file_stream(spark, root, f"{job.root}/staging")
        )
    assert to_sorted_tuples(summarize_city_coverage(ingested_df)) == [
        ("甲 县+市", 4, 4, 4, may_date(1), date(2024, 6, 1))
    ]
    assert to_sorted_tuples(job.rejects.read()) == [("乙/e.csv", "empty")]


def test_rows_added_to_archive_between_runs_are_counted_exactly_once(spark, tmp_path):
    cities = [{"city_name": "甲市", "province_code": "1"}]
    provinces = [{"province_code": "1", "province_name": "子省"}]
    for name, lookup_rows in (("city_codes", cities), ("province_codes", provinces)):
        pq.write_table(
            make_arrow_table(name, lookup_rows), table_path(str(tmp_path), name)
        )
    weather_dir = Path(table_path(str(tmp_path), "weather_rows"))
    weather_dir.mkdir()
    # Run 1 adds two files. Run 2 rewrites one with an extra row and adds a third. Run 3 has no new data.
    for row_ids_by_file, expected_count in (
        ({"a": [0], "b": [1]}, 2),
        ({"a": [0, 2], "c +%": [3, 4]}, 5),
        ({}, 5),
    ):
        for name, row_ids in row_ids_by_file.items():
            rows = [
                make_observation("甲", "2024-05-01", row_id=row_id)
                for row_id in row_ids
            ]
            pq.write_table(
                make_arrow_table("weather_rows", rows), weather_dir / f"{name}.parquet"
            )
        weekly_df = stream_weekly_air_quality(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert to_sorted_tuples(weekly_df.select("readings")) == [(expected_count,)]


@pytest.mark.parametrize(("keys", "values"), [(["key"], [3, 9]), ([], [0, 1, 2, 3, 9])])
def test_frequently_updated_partition_is_auto_compacted(
    spark, tmp_path, monkeypatch, keys, values
):
    monkeypatch.setattr("cityclimate.storage.upserts.COMPACT_AFTER", 3)
    target = UpsertTable(spark, str(tmp_path), "key int, value int", keys, "key")
    target.apply(spark.sql("SELECT 1 AS key, 9 AS value"))
    (untouched_file,) = target.read().inputFiles()
    for value in range(4):
        target.apply(spark.sql(f"SELECT 0 AS key, {value} AS value"))
    assert [value for _, value in to_sorted_tuples(target.read())] == values
    assert (
        untouched_file in target.read().inputFiles()
        and len(target.read().inputFiles()) == 3
    )


def test_hash_partitioned_table_adds_buckets_to_improve_file_pruning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cityclimate.storage.upserts.BUCKET_BYTES", 8_000)
    target = UpsertTable(
        spark,
        str(tmp_path),
        "key bigint, value bigint",
        ["key"],
        build_bucket_expr("key"),
    )
    target.apply(spark.range(60_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    batch_df = spark.range(10).selectExpr("id AS key", "0L AS value")
    assert (
        len(target.read(matching=batch_df).inputFiles())
        > len(target.read().inputFiles()) / 2
    )
    target.apply(batch_df, "small")
    assert (
        len(target.read(matching=batch_df).inputFiles())
        < len(target.read().inputFiles()) / 6
    )
    assert (
        to_sorted_tuples(target.read(matching=batch_df))
        == to_sorted_tuples(target.written_by("small"))
        == to_sorted_tuples(batch_df)
    )
    expected_df = spark.range(60_000).selectExpr(
        "id AS key", "if(id < 10, 0L, xxhash64(id)) AS value"
    )
    assert_same_table(target.read(), expected_df)


def test_large_month_partitions_are_split_by_city_to_improve_file_pruning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cityclimate.storage.upserts.BUCKET_BYTES", 30_000)
    schema = "city bigint, month string, value bigint"
    target = UpsertTable(
        spark, str(tmp_path), schema, ["city", "month"], "month", split_by="city"
    )

    def make_monthly_df(row_count: int, value_expr: str):
        month_expr = "'2024-0' || (id % 2 + 4) AS month"
        return spark.range(row_count).selectExpr(
            "id div 2 AS city", month_expr, f"{value_expr} AS value"
        )

    target.apply(make_monthly_df(60_000, "xxhash64(id)"))
    batch_df = make_monthly_df(4, "0L").filter("month = '2024-05'")
    target.apply(batch_df, "small")
    scanned_files = target.read(matching=batch_df).inputFiles()
    may_df = target.read_partitions(["2024-05"])
    assert (
        all("_part=2024-05" in path for path in scanned_files)
        and len(scanned_files) < len(may_df.inputFiles()) / 3
    )
    assert may_df.count() == 30_000 and to_sorted_tuples(
        target.read(matching=batch_df)
    ) == to_sorted_tuples(batch_df)
    assert_same_table(
        target.read(), make_monthly_df(60_000, "if(id IN (1, 3), 0L, xxhash64(id))")
    )


def test_incremental_load_scans_input_once_and_ignores_null_dates(
    spark, lookups, tmp_path
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    load_df = table(
        spark,
        "weather_rows",
        [
            make_observation("甲", "2024-05-01", row_id=1),
            make_observation("甲", None, row_id=2),
        ],
    )
    monthly_table = IncrementalMonthlyTable(spark, str(tmp_path), lookups)
    monthly_table.add_load(1, load_df.mapInArrow(count_rows, load_df.schema))
    assert rows_scanned.value == 2
    monthly_table.add_load(1, load_df)
    assert (
        to_sorted_tuples(monthly_table.read().select("comfort_days")) == [(1,)]
        and monthly_table.table.log.latest().number == 1
    )
