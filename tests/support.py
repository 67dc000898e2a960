"""Shared test helpers for locating sample archives, building small tables and comparing results."""

import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cityclimate.session import session_options
from cityclimate.sources.archive import SCHEMAS, table_path
from cityclimate.storage.warehouse import Warehouse

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_archive_path(name: str) -> str:
    """Return the directory of a sample archive, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_observation(
    city: str, date: str | None, low: str | None = "20°", **overrides
) -> dict:
    """Build a raw observation row with valid defaults and optional column overrides."""
    return {
        "city_raw": city,
        "file_name": f"{(date or 'undated')[:7]}.csv",
        "date_raw": date and f"{date} 周一",
        "high_raw": "28°",
        "low_raw": low,
        "weather": "晴",
        "wind_raw": "东风2级",
        "aqi_raw": "40 优",
        "received_at": datetime(2024, 6, 1),
    } | overrides


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an archive table from partial rows, auto-incrementing missing numeric IDs past the highest given ID."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    rows, key_field = list(rows), schema[0]
    if key_field.type == pa.int64():
        next_id = 1 + max(
            (row[key_field.name] for row in rows if key_field.name in row), default=-1
        )
        rows = [
            {key_field.name: row_id, **row}
            for row_id, row in enumerate(rows, start=next_id)
        ]
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_archive(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write an archive and return its path. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of an archive."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def _as_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def to_sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, rounding doubles in the sort key to ignore floating-point noise."""

    def sort_key(row: tuple) -> list:
        rounded = (
            float(f"{value:.8g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(
        zip(*(column.to_pylist() for column in _as_arrow(rows).columns)), key=sort_key
    )


def assert_rows_close(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-12
) -> None:
    """Assert that rows match, allowing doubles a relative error of 1e-9 or an absolute error of ``tolerance``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row == expected_row:
            continue
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=tolerance)
            )
            assert (
                a == b or is_close
            ), f"{a!r} != {b!r}\nfound    {actual_row}\nexpected {expected_row}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert (
        actual_table.schema.names == expected_table.schema.names
    ), f"{actual_table.schema.names} != {expected_table.schema.names}"
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"{actual_table.schema.types} != {expected_table.schema.types}"
    assert_rows_close(to_sorted_tuples(actual_table), to_sorted_tuples(expected_table))


def read_archive_files(data_dir: str, name: str) -> dict[str, bytes]:
    """Read an archive's file table into a path-to-bytes mapping."""
    return dict(
        to_sorted_tuples(
            pq.read_table(
                table_path(data_dir, name), columns=["file_path", "file_bytes"]
            )
        )
    )


def make_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Build a DataFrame of files from a path-to-bytes mapping."""
    return table(
        spark,
        "lookup_files",
        ({"file_path": path, "file_bytes": data} for path, data in files.items()),
    )


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    """Write files to a directory tree under ``root`` and return its path."""
    for path, data in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(data)
    return str(root)


def read_stored_table(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    """Read a table that a job wrote to the warehouse at ``output_dir``."""
    return Warehouse(spark, str(output_dir)).read_table(name)


def get_latest_version_path(output_dir: Path) -> Path:
    """Return the path of an output's latest version."""
    return max(output_dir.iterdir())


def read_json_document(output_dir: Path) -> dict:
    """Read the latest version of a JSON document by concatenating its part files in name order."""
    text = "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(get_latest_version_path(output_dir).glob("part-*"))
    )
    assert "\\u" not in text
    return json.loads(text)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a small DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def disable_broadcast_and_coalesce(spark: SparkSession):
    """Temporarily disable auto-broadcast joins and AQE partition coalescing so small data is planned like large data."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_options(spark, options)


def plan(rows: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    with session_options(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
