"""Test listing directory trees and reading large files in splits. All files, including corrupt ones, are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cityclimate import InvalidInput
from cityclimate.cleaning.lookups import Lookups
from cityclimate.sources import byte_ranges, lookup_files, weather_files
from cityclimate.sources.stations import StationTree
from cityclimate.streaming.feeds import read_station_file_stream
from cityclimate.streaming.ingest import FileIngest
from tests import plain_files
from tests.plain_files import HEADER
from tests.support import make_files_df, jobs_run, plan, to_sorted_tuples, write_tree


def make_history_csv(days: int) -> str:
    conditions = ["晴", '"雨,\n""大""\n\U00020000"', '5"', '"多\r\n云"', ""]
    lines = (
        f"2024-05-01 周三,{day}°,18°,{random.Random(day).choice(conditions)},东风1级,52"
        for day in range(days)
    )
    return "\r\n".join([HEADER, *lines])


def split_byte_ranges(data: bytes, range_bytes: int, **dialect) -> list[tuple]:
    return list(
        byte_ranges._split_in_memory_files(
            byte_ranges.Dialect(**dialect), range_bytes, [("甲/a.csv", data)]
        )
    )


CSV_FRAGMENTS = st.sampled_from(
    ['"', '""', ",", "\n", "\n", "\r\n", "\r", "a", "晴", "\N{BOM}", "\U00020000"]
)
TEXTS = st.lists(CSV_FRAGMENTS, min_size=1)


@settings(deadline=None, max_examples=2250)
@given(
    TEXTS,
    TEXTS,
    st.sampled_from(["utf-8", "gb18030"]),
    st.integers(4, 9),
    st.sampled_from([1, 1, 3]),
)
def test_splits_preserve_records_for_any_range_boundaries(
    first, second, encoding, range_bytes, header_rows
):
    data = "".join(first + second).encode(encoding)
    detected_encoding, text = plain_files.decode(data)
    splits = split_byte_ranges(data, range_bytes, head=header_rows)
    assert {may_be_utf8 for *_, may_be_utf8 in splits} == {detected_encoding == "utf-8"}
    parsed_splits = [
        plain_files.split_csv(split.decode(detected_encoding).removeprefix("\N{BOM}"))
        for _, split, *_ in splits
    ]
    if (records := plain_files.split_csv(text)) is None:
        assert None in parsed_splits
    else:
        assert all(
            split_records[:header_rows] == records[:header_rows]
            for split_records in parsed_splits
        )
        assert [
            record
            for split_records in parsed_splits
            for record in split_records[header_rows:]
        ] == records[header_rows:]


@settings(deadline=None, max_examples=500)
@given(TEXTS, TEXTS, st.sampled_from(["utf-8", "gb18030"]), st.integers(4, 9))
def test_splits_preserve_lines_of_unquoted_headerless_file(
    first, second, encoding, range_bytes
):
    data = "".join(first + second).encode(encoding)
    detected_encoding, text = plain_files.decode(data)
    decoded_splits = [
        split.decode(detected_encoding)
        for _, split, *_ in split_byte_ranges(data, range_bytes, quoted=False, head=0)
    ]
    lines = [
        line
        for split_text in decoded_splits
        for line in re.split("\r?\n", split_text.removeprefix("\N{BOM}"))
        if line
    ]
    assert lines == [line for line in re.split("\r?\n", text) if line]


def test_split_size_stays_bounded_after_unclosed_quote():
    assert (
        max(
            len(split)
            for _, split, *_ in split_byte_ranges(b'a,b\n1,"2\n' + b"3,4\n" * 1000, 100)
        )
        < 210
    )


def make_large_files() -> dict[str, bytes]:
    text = make_history_csv(1500)
    return {
        "甲/gb.csv": f"\N{BOM}{text}".encode("gb18030"),
        "甲/small.csv": make_history_csv(2).encode(),
        "乙/utf8.csv": text.encode("utf-8-sig"),
        # Every split except the last is also valid UTF-8, but would decode to different characters.
        "乙/ambiguous.csv": ("\n".join(["a", *["一"] * 9000, "晴"])).encode("gb18030"),
        "丙/late_byte.csv": f"{text},".encode("gb18030") + b"\n" * 9000 + b"\xff",
        "丙/open.csv": f'{text}\n"{"雨\n" * 9000}'.encode(),
        "丙/wide.csv": f"{text},".encode(),
        "丙/wide_at_once.csv": f"\n{HEADER}\n,,,,,,\n{text}".encode(),
        "丙/large.zip": bytes(50_000),
    }


def test_splitting_large_files_across_tasks_preserves_rows_ids_and_statuses(
    spark, tmp_path, caplog
):
    files = make_large_files()
    files_df = StationTree(spark, write_tree(tmp_path, files), range_bytes=4001).read()
    splits_by_file = (
        files_df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .groupby("file_path")
    )
    assert (
        splits_by_file.task.nunique()["甲/gb.csv"] > 1
        and splits_by_file.size()["甲/gb.csv"] > 10
    )
    assert max(map(len, splits_by_file.obj.file_bytes)) < 2 * 4001 + 200

    load_result = weather_files.load_files(files_df)
    assert to_sorted_tuples(load_result.rows) == [
        (n, *row.values()) for n, row in enumerate(plain_files.read_station_rows(files))
    ]
    expected_audit = [
        plain_files.read_station_file(path, files[path])[0] for path in sorted(files)
    ]
    assert (
        to_sorted_tuples(
            weather_files.audit_files(
                weather_files.inspect_and_materialize(files_df).files
            )
        )
        == expected_audit
    )
    assert to_sorted_tuples(load_result.rejected) == [
        row[:2] for row in expected_audit if row[1] in ("malformed", "undecodable")
    ]
    assert "Skipped 4 unreadable weather files and loaded 4" in caplog.text


def test_large_files_from_table_source_are_split_across_tasks(spark, caplog):
    files = make_large_files()
    load_result = weather_files.load_files(
        make_files_df(spark, files), range_bytes=4001
    )
    assert to_sorted_tuples(load_result.rows) == [
        (n, *row.values()) for n, row in enumerate(plain_files.read_station_rows(files))
    ]
    assert "Skipped 4 unreadable weather files and loaded 4" in caplog.text
    inspected_df = weather_files.inspect_and_materialize(
        make_files_df(spark, files), range_bytes=4001
    ).files
    expected_audit = [
        plain_files.read_station_file(path, files[path])[0] for path in sorted(files)
    ]
    assert to_sorted_tuples(weather_files.audit_files(inspected_df)) == expected_audit
    assert (
        inspected_df.where("file_path = '甲/gb.csv'").agg(F.max("row_count")).first()[0]
        < 200
    )
    splits_df = byte_ranges.split_large_files(
        make_files_df(spark, {"甲/gb.csv": files["甲/gb.csv"]}), 0, range_bytes=4001
    )
    assert len(set(to_sorted_tuples(splits_df.select(spark_partition_id())))) > 1


def test_stream_ingests_large_files_atomically(spark, tmp_path):
    data = "\n".join(
        [HEADER, *['2024-05-01 周三,28°,18°,"雨,\n大",东风1级,52'] * 30_000]
    ).encode("gb18030")
    assert len(data) > byte_ranges.RANGE_BYTES
    files = {
        "甲/large.csv": data,
        "甲/wide.csv": data + b",",
        "乙/small.csv": make_history_csv(2).encode(),
    }
    job = FileIngest(spark, str(tmp_path / "live"))
    job.start(
        read_station_file_stream(
            spark, write_tree(tmp_path / "tree", files), str(tmp_path / "staging")
        )
    ).awaitTermination()
    assert dict(to_sorted_tuples(job.read().groupBy("file_path").count())) == {
        "甲/large.csv": 30_000,
        "乙/small.csv": 2,
    }
    assert to_sorted_tuples(job.rejects.read()) == [("甲/wide.csv", "malformed")]


def test_large_lookups_are_split_across_tasks_and_keep_last_entry_per_city(
    spark, tmp_path
):
    city_lines = "\r\n".join(
        f'"{line}\t城{line % 100}市\t{line // 100}' for line in range(1200)
    )
    coordinate_lines = "\n".join(
        f'{line},"注\n释",城{line},{line}.5' for line in range(600)
    )
    files = {
        "a/city.txt": city_lines.encode("gb18030"),
        "province.txt": "10\t子省\n11\t丑省".encode(),
        "a/coordinates.csv": f'"题\n目"\n\n注\n经度,注,城市（地区）,纬度\n{coordinate_lines}'.encode(
            "utf-8-sig"
        ),
    }
    files_df = lookup_files.read_lookup_files(
        spark, write_tree(tmp_path, files | {"a/old.zip": b"\xff"}), 1000
    )
    splits_pdf = files_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert (
        set(splits_pdf.file_path) == set(files)
        and max(map(len, splits_pdf.file_bytes)) < 2100
    )
    assert (splits_pdf.groupby("file_path").task.nunique() > 1).tolist() == [
        True,
        True,
        False,
    ]
    lookups = Lookups.from_files(files_df)
    assert dict(to_sorted_tuples(lookups.provinces)) == {
        f"城{city}市": "丑省" for city in range(100)
    }
    assert to_sorted_tuples(lookups.coordinates) == [
        (line, f"城{line}", line, line + 0.5) for line in range(600)
    ]

    write_tree(tmp_path, {"a/city.txt": files["a/city.txt"][:-1] + b"\xff"})
    with pytest.raises(InvalidInput, match="a/city.txt is neither"):
        lookup_files.read_city_lists(files_df)


def test_malformed_record_in_first_split_rejects_whole_file(spark, tmp_path):
    files = {"甲/a.csv": f"\n{HEADER}\n,,,,,,\n{make_history_csv(200)}".encode()}
    inspection = weather_files.inspect_and_materialize(
        StationTree(spark, write_tree(tmp_path, files), 1000).read()
    )
    assert to_sorted_tuples(inspection.files.select("status", "row_count")) == [
        ("malformed", 0)
    ]


def test_files_are_validated_and_counted_in_one_job(spark, caplog):
    files_df = make_files_df(
        spark,
        {
            "甲/a.csv": make_history_csv(1).encode(),
            "甲/b.csv": b"\xff",
            "note.txt": b"",
        },
    )
    with jobs_run(spark) as jobs:
        weather_files.inspect_and_materialize(files_df).require_loaded()
    assert (
        len(jobs) == 1
        and "Skipped 1 unreadable weather files and loaded 1" in caplog.text
    )
