"""Readers for the archive, a directory that stores each input as the Parquet table ``<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cityclimate.errors import InvalidInput
from cityclimate.session import run_concurrently
from cityclimate.storage import files

SCHEMAS = {
    "weather_rows": (
        "row_id bigint, city_raw string, file_name string, date_raw string, high_raw string, "
        "low_raw string, weather string, wind_raw string, aqi_raw string, received_at timestamp_ntz"
    ),
    "city_codes": "line_no bigint, city_code string, city_name string, province_code string",
    "province_codes": "line_no bigint, province_code string, province_name string, extra string",
    "city_coords": "sheet_row bigint, city_raw string, lon string, lat string",
    "city_code_changes": "change_id bigint, city_name string, province_code string, changed_at timestamp_ntz",
    "city_coord_changes": "change_id bigint, city_raw string, lon string, lat string, changed_at timestamp_ntz",
    "map_regions": "region_no bigint, province string",
    "weather_files": "file_path string, file_bytes binary, modified_at timestamp_ntz",
    "weather_file_changes": "change_id bigint, file_path string, file_bytes binary, modified_at timestamp_ntz",
    "lookup_files": "file_path string, file_bytes binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an archive table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def check_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise unless the tables exist with all declared columns; a missing column would be read as nulls."""

    def validate_columns(name: str) -> None:
        expected_cols = read_table(spark, data_dir, name).columns
        actual_cols = spark.read.parquet(table_path(data_dir, name)).columns
        missing_cols = [column for column in expected_cols if column not in actual_cols]
        if missing_cols:
            raise InvalidInput(
                f"table {name} lacks the columns {', '.join(missing_cols)}"
            )

    run_concurrently(spark, *(partial(validate_columns, name) for name in names))
