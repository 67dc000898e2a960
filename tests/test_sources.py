"""Test the file readers. All corrupt files used here are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cityclimate import InvalidInput, MissingInput
from cityclimate.schemas import RAW_HEADERS
from cityclimate.sources import (
    archive,
    city_folders,
    lookup_files,
    queries,
    weather_files,
)
from cityclimate.sources.stations import station_files
from tests import plain_files
from tests.awkward import FOLDERS, WEATHER_CONDITIONS
from tests.plain_files import HEADER
from tests.support import (
    read_archive_files,
    make_files_df,
    make_observation,
    get_sample_archive_path,
    read_stored_table,
    table,
    to_sorted_tuples,
    write_tree,
)

VALID_LINE = "2024-05-01 周三,26°,18°,多云,东北风3级,52 良"
VALID_CSV = f"{HEADER}\n{VALID_LINE}\n"


def as_tuples(rows: list[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def assert_matches_reference_reader(spark, files):
    inspected_df = weather_files.inspect_files(make_files_df(spark, files))
    expected_audit = [
        plain_files.read_station_file(path, files[path])[0] for path in sorted(files)
    ]
    assert to_sorted_tuples(weather_files.audit_files(inspected_df)) == expected_audit
    expected_rows = plain_files.read_station_rows(files)
    assert to_sorted_tuples(
        weather_files.extract_raw_rows(inspected_df)
    ) == to_sorted_tuples(pa.Table.from_pylist(expected_rows))


def test_sample_files_load_with_sequential_ids(spark, tmp_path):
    data_dir = get_sample_archive_path("sf0.01")
    files = read_archive_files(data_dir, "weather_files")
    expected_rows = [
        (index, *row)
        for index, row in enumerate(as_tuples(plain_files.read_station_rows(files)))
    ]
    assert (
        to_sorted_tuples(queries.load_weather_files(spark, data_dir)) == expected_rows
    )

    expected_audit = [
        plain_files.read_station_file(path, files[path])[0] for path in sorted(files)
    ]
    assert (
        to_sorted_tuples(queries.weather_file_audit(spark, data_dir, str(tmp_path)))
        == expected_audit
    )
    expected_rejects = [
        row[:2] for row in expected_audit if row[1] not in ("loaded", "ignored")
    ]
    assert (
        expected_rejects
        and to_sorted_tuples(read_stored_table(spark, tmp_path, "rejected_files"))
        == expected_rejects
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.load_city_list, "city.txt"),
        (queries.load_province_list, "province.txt"),
        (queries.load_coordinate_sheet, "coordinates.csv"),
    ],
)
def test_sample_lookups_load_in_line_order(spark, query, name):
    data_dir = get_sample_archive_path("sf0.01")
    expected_rows = plain_files.read_lookup_rows(
        read_archive_files(data_dir, "lookup_files"), name
    )
    assert to_sorted_tuples(query(spark, data_dir)) == as_tuples(expected_rows)


def test_inspect_files_assigns_status_to_each_file(spark):
    cases = {
        "甲/bom.csv": ("loaded", VALID_CSV.encode("utf-8-sig")),
        "甲/gb.csv": ("loaded", f"\ufeff{VALID_CSV}\U00020000\ufffd".encode("gb18030")),
        "甲/header.csv": ("loaded", HEADER.encode()),
        "甲/long.csv": ("loaded", f'{HEADER}\n,,,"{"雨,""\n" * 100_000}"'.encode()),
        "甲/twice.csv": ("loaded", '日期,日期\n先,后\n\n""'.encode()),
        "甲/blank.csv": ("empty", b"\r\n\n"),
        "甲/nothing.csv": ("empty", b""),
        "甲/bytes.csv": ("undecodable", VALID_CSV.encode("gb18030") + b"\xff"),
        "甲/surrogate.csv": ("undecodable", b"\xed\xa0\x80"),
        "甲/open.csv": ("malformed", f'{VALID_CSV}"未完'.encode()),
        "甲/wide.csv": ("malformed", f"{VALID_CSV}{VALID_LINE},".encode()),
        **{
            path: ("ignored", VALID_CSV.encode())
            for path in ("loose.csv", "甲/深/a.csv", "甲/a.CSV", "甲/a.csv\n")
        },
    }
    files = {path: data for path, (_, data) in cases.items()}
    status_df = weather_files.inspect_files(make_files_df(spark, files)).select(
        "file_path", "status"
    )
    assert dict(to_sorted_tuples(status_df)) == {
        path: status for path, (status, _) in cases.items()
    }
    assert_matches_reference_reader(spark, files)
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "false"


BODIES = st.lists(
    st.sampled_from(['"', '""', ",", "\n", "\r\n", "\r", " ", "\\", "晴", "\0"]),
    max_size=14,
).map("".join)
FILES = st.builds(
    str.encode,
    BODIES.map(f"{HEADER}\n".__add__) | BODIES,
    st.sampled_from(["utf-8", "gb18030"]),
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(FILES, min_size=150, max_size=150))
def test_arbitrary_quotes_and_line_breaks_match_reference_reader(spark, contents):
    assert_matches_reference_reader(
        spark, {f"甲/{index}.csv": data for index, data in enumerate(contents)}
    )


def test_directory_load_handles_mixed_encodings_and_column_orders(spark, tmp_path):
    reversed_columns_csv = "\r\n".join(
        ",".join(reversed(line.split(","))) for line in (HEADER, VALID_LINE)
    )
    files = {
        "甲 +%20/a.csv": VALID_CSV.encode("utf-8-sig"),
        "乙/a.csv": reversed_columns_csv.encode("gb18030"),
        "乙/b.csv": b"\xff",
    }
    root = write_tree(
        tmp_path / "天气 files", files | {"loose.csv": VALID_CSV.encode()}
    )
    assert to_sorted_tuples(
        queries.load_weather_files(spark, root, str(tmp_path / "out"))
    ) == [
        (0, "乙/a.csv", "乙", *VALID_LINE.split(",")),
        (1, "甲 +%20/a.csv", "甲 +%20", *VALID_LINE.split(",")),
    ]
    assert to_sorted_tuples(
        read_stored_table(spark, tmp_path / "out", "rejected_files")
    ) == [("乙/b.csv", "undecodable")]


def test_directory_and_table_sources_agree_on_hidden_and_empty_files(spark, tmp_path):
    files = dict.fromkeys(
        ["甲/a.csv", "甲/_b.csv", "_乙/a.csv", "甲/.c.csv"], VALID_CSV.encode()
    ) | {"甲/e.csv": b""}
    directory_result = weather_files.load_files(
        station_files(spark, write_tree(tmp_path, files)).read()
    )
    table_result = weather_files.load_files(make_files_df(spark, files))
    assert (
        to_sorted_tuples(directory_result.rows) == to_sorted_tuples(table_result.rows)
        and directory_result.rows.count() == 4
    )
    assert (
        to_sorted_tuples(directory_result.rejected)
        == to_sorted_tuples(table_result.rejected)
        == [("甲/e.csv", "empty")]
    )
    scanned_df = city_folders.read_city_folders(spark, str(tmp_path))
    assert to_sorted_tuples(scanned_df) == to_sorted_tuples(
        directory_result.rows.drop("id", "file_path")
    )


@pytest.mark.parametrize(
    "files", [{}, {"甲/a.csv": b"\xff", "loose.csv": VALID_CSV.encode()}]
)
def test_load_files_raises_when_no_file_is_loadable(spark, files):
    with pytest.raises(InvalidInput, match="no weather file"):
        weather_files.load_files(make_files_df(spark, files))


@pytest.mark.parametrize(
    ("read", "files", "error", "message"),
    [
        (
            lookup_files.read_city_lists,
            {"a/old_city.txt": b"1"},
            MissingInput,
            "no city.txt",
        ),
        (
            lookup_files.read_province_lists,
            {"a/province.txt": b"1", "b/province.txt": b"\xff"},
            InvalidInput,
            "b/prov",
        ),
        (
            lookup_files.read_coordinate_sheets,
            {"a/coordinates.csv": "题\n题\n经度,纬度".encode()},
            InvalidInput,
            "城市",
        ),
        (
            lookup_files.read_coordinate_sheets,
            {"a/coordinates.csv": b""},
            InvalidInput,
            "lacks the header",
        ),
        (
            lookup_files.read_coordinate_sheets,
            {"a/coordinates.csv": b'"'},
            InvalidInput,
            "quote",
        ),
    ],
)
def test_missing_or_invalid_lookup_raises(spark, read, files, error, message):
    with pytest.raises(error, match=message):
        read(make_files_df(spark, files))


def test_city_folders_are_read_one_level_deep(spark, tmp_path):
    paths = ["甲 +%20/a.csv", "甲 +%20/b.csv", "loose.csv", "乙/深/a.csv", "乙/a.txt"]
    files = dict.fromkeys(paths, VALID_CSV.encode()) | {
        "乙/a.csv": VALID_CSV.replace("\n", "\r\n").encode("utf-8-sig")
    }
    actual_rows = to_sorted_tuples(
        city_folders.read_city_folders(spark, write_tree(tmp_path, files))
    )
    assert actual_rows == [
        (city, *VALID_LINE.split(",")) for city in ("乙", "甲 +%20", "甲 +%20")
    ]
    with pytest.raises(MissingInput):
        city_folders.read_city_folders(spark, str(tmp_path / "absent"))


def test_city_folders_round_trip_special_characters_in_names_and_values(
    spark, tmp_path
):
    names = [*FOLDERS, "a/b", "_x", ".y", "50%+5:*", "007"]
    rows = [
        make_observation(name, "2024-05-01", weather=condition)
        for name in names
        for condition in WEATHER_CONDITIONS
        if condition != ""
    ]
    raw_df = table(spark, "weather_rows", [*rows, {"city_raw": "空"}]).select(
        "city_raw", *RAW_HEADERS
    )
    city_folders.write_city_folders(raw_df, str(tmp_path / "tree"))
    assert to_sorted_tuples(
        city_folders.read_city_folders(spark, str(tmp_path / "tree"))
    ) == to_sorted_tuples(raw_df)


def test_write_city_folders_partitions_by_city_and_refuses_to_overwrite(
    spark, tmp_path
):
    rows = [
        make_observation(name, "2024-05-01", weather='a,"b"')
        for name in ("甲", "a/b", "", "甲")
    ]
    raw_df = table(spark, "weather_rows", rows)
    root = tmp_path / "tree"
    city_folders.write_city_folders(raw_df, str(root))
    with pytest.raises(FileExistsError):
        city_folders.write_city_folders(raw_df, str(root))
    header = ",".join(RAW_HEADERS.values()) + "\n"
    line = '2024-05-01 周一,28°,20°,"a,""b""",东风2级,40 优\n'
    assert sorted(
        (path.parent.name, path.read_bytes().decode())
        for path in root.rglob("*")
        if path.is_file()
    ) == [
        ("city_raw=__HIVE_DEFAULT_PARTITION__", header + line),
        ("city_raw=a%2Fb", header + line),
        ("city_raw=甲", header + 2 * line),
    ]


def test_missing_archive_table_or_column_raises(spark, tmp_path):
    with pytest.raises(MissingInput, match="city_codes"):
        archive.read_table(spark, str(tmp_path), "city_codes")
    pq.write_table(
        pa.table({"sheet_row": [1], "city_raw": ["甲"], "lon": ["1"]}),
        tmp_path / "city_coords.parquet",
    )
    with pytest.raises(InvalidInput, match="lacks the columns lat"):
        archive.check_tables(spark, str(tmp_path), "city_coords")
