"""Tests for how much data a nightly update writes and shuffles."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count

from cityclimate import InvalidInput
from cityclimate.cleaning.lookups import Lookups
from cityclimate.config import Settings
from cityclimate.incremental.nightly import FileAggregateStore
from cityclimate.incremental.queries import nightly_corrected_files
from cityclimate.sources.stations import StationTree
from cityclimate.sources.weather_files import inspect_and_aggregate
from tests.support import (
    disable_broadcast_and_coalesce,
    make_files_df,
    plan,
    to_sorted_tuples,
    write_tree,
)


def days(low: int, num_rows: int = 1) -> bytes:
    return ("日期,最低温\n" + f"2024-05-01 周三,{low}°\n" * num_rows).encode()


def test_ingest_writes_neither_raw_records_nor_markers_for_new_months(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_columns = set()

    def write_and_record_columns(writer, path):
        original_write(writer, path)
        written_columns.update(spark.read.parquet(path).columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_columns)
    store = FileAggregateStore(spark, str(tmp_path / "tallies"))
    store.take_in(
        write_tree(
            tmp_path / "weather",
            {"甲/a.csv": days(1), "乙/a.csv": days(2, 0), "丙/a.csv": b""},
        )
    )
    assert to_sorted_tuples(store.statuses().drop("version")) == [
        ("丙/a.csv", "empty", None),
        ("乙/a.csv", "loaded", None),
        ("甲/a.csv", "loaded", ["2024-05"]),
    ]
    assert "records" not in written_columns
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "tallies/folders").rglob("*.parquet")
        )
        == 1
    )


def test_corrected_aggregates_join_large_lookups_with_one_shuffle(spark, tmp_path):
    store = FileAggregateStore(spark, str(tmp_path / "tallies"))
    store.take_in(
        write_tree(
            tmp_path / "weather",
            {"甲/a.csv": days(1), "甲县/a.csv": days(2), "乙/a.csv": days(3)},
        )
    )
    store.take_in(
        write_tree(tmp_path / "weather", {"甲/a.csv": days(10)}), rewritten=True
    )
    lookups = Lookups(
        spark.sql(
            "VALUES (1L, '甲', 1D, 2D), (2L, '甲', 3D, 4D) AS sheet(sheet_row, city_raw, lon, lat)"
        ),
        spark.sql("SELECT '甲市' AS city, '子省' AS province"),
    ).materialized()
    with disable_broadcast_and_coalesce(spark):
        enriched_df = store.located(lookups)
        assert plan(enriched_df).split("FileScan")[0].count("Exchange") == 1
        assert to_sorted_tuples(enriched_df.selectExpr("lowest", "origin.lon")) == [
            (2, None),
            (10, 1),
            (10, 3),
        ]


def test_row_counts_are_read_from_monthly_table_without_reaggregation(spark, sample):
    query_plan = plan(nightly_corrected_files(spark, sample, cutoffs=()))
    assert query_plan.count("FileScan") == 1 and "Exchange" not in query_plan


@pytest.mark.parametrize("from_tree", [False, True])
def test_large_file_is_aggregated_only_if_all_chunks_load(spark, tmp_path, from_tree):
    # Two of the large files deliberately end in a corrupt record.
    files = {
        "a/large.csv": days(1, 200),
        "a/small.csv": days(1, 2),
        "a/undecodable.csv": days(1, 200) + b"\xff\n",
        "a/wide.csv": days(1, 200) + b"1,2,3\n",
    }
    files_df = (
        StationTree(spark, write_tree(tmp_path, files), 1000).read()
        if from_tree
        else make_files_df(spark, files)
    )
    totals_df = inspect_and_aggregate(
        files_df,
        lambda raw_df, *keys: raw_df.groupBy(*keys).agg(count("low_raw")),
        1000,
    )
    assert to_sorted_tuples(totals_df) == [
        ("a/large.csv", "loaded", 200),
        ("a/small.csv", "loaded", 2),
        ("a/undecodable.csv", "undecodable", 0),
        ("a/wide.csv", "malformed", 0),
    ]


def test_strict_ingest_fails_on_invalid_row(spark, tmp_path):
    store = FileAggregateStore(spark, str(tmp_path / "tallies"), Settings(strict=True))
    with pytest.raises(InvalidInput):
        store.take_in(
            write_tree(
                tmp_path / "weather",
                {"甲/a.csv": days(1) + "2024-05-02 周四,warm".encode()},
            )
        )
    assert store.statuses().isEmpty()
