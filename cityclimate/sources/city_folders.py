"""Read and write station files laid out as ``<root>/<city>/*.csv``, all UTF-8 with the same column order.

No files are quarantined and no row ids are assigned, so rows stream from a single listing straight
to the consumer without intermediate materialization, regardless of file size.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index, when

from cityclimate.operators.filters import filter_not_null
from cityclimate.schemas import RAW_HEADERS
from cityclimate.session import register_pickle_by_value
from cityclimate.sources import trees
from cityclimate.sources.byte_ranges import RANGE_BYTES, read_file_splits
from cityclimate.sources.text_files import bind_columns
from cityclimate.sources.weather_files import STATION_FILE_PATTERN, inspect_files
from cityclimate.storage.csv_tables import csv_line, quoted

register_pickle_by_value(__name__)

# Spark's naming scheme for partition directories, including the placeholder for an empty string.
_ESCAPED_PREFIX = "city_raw="
_EMPTY_NAME = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _folder_name(city: str) -> str:
    return _ESCAPED_PREFIX + (
        _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", city)
        or _EMPTY_NAME
    )


def _unescape(expr: str) -> str:
    """Return SQL that decodes percent escapes while preserving plus signs."""
    return f"url_decode(replace({expr}, '+', '%2B'))"


def write_city_folders(observations: DataFrame, root: str) -> None:
    """Write raw observations to one folder per city; a large city spans several files.

    Folders are named ``city_raw=<escaped name>``, which is safe for any name on any file system.
    """
    line = csv_line(quoted(col(column)) for column in RAW_HEADERS)
    lines = observations.select(
        F.expr("coalesce(city_raw, '') AS city_raw"), line.alias("line")
    )
    by_city = lines.hint("rebalance", "city_raw").sortWithinPartitions("city_raw")
    trees.write_folders(
        by_city, root, "csv", ",".join(RAW_HEADERS.values()) + "\n", _folder_name
    )


def read_city_folders(
    spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the raw fields of the CSV files one level below ``root``, with the folder name as ``city_raw``.

    Folders may use the plain city name or the ``write_city_folders`` format. Files directly in the
    root or in deeper folders are ignored. The expected columns are declared in ``RAW_HEADERS``;
    an unreadable file or a header mismatch fails the scan.
    """
    listing = trees.list_tree(spark, root, levels=2).filter(
        col("file_path").rlike(STATION_FILE_PATTERN)
    )
    is_valid = (col("status") == "empty") | (
        col("header") == lit(list(RAW_HEADERS.values()))
    )
    records = when(is_valid, col("records")).otherwise(
        F.expr("raise_error(file_path || ' is not uniform')")
    )
    validated = inspect_files(read_file_splits(listing, root, range_bytes)).withColumn(
        "records", records
    )
    with_folder = filter_not_null(validated, "records").withColumn(
        "folder", substring_index("file_path", "/", 1)
    )
    city = F.expr(f"""CASE WHEN folder = '{_ESCAPED_PREFIX}{_EMPTY_NAME}' THEN ''
                 WHEN startswith(folder, '{_ESCAPED_PREFIX}')
                 THEN {_unescape(f"substring(folder, {len(_ESCAPED_PREFIX) + 1})")}
                 ELSE folder END""")
    with_city = filter_not_null(with_folder.withColumn("city_raw", city), "city_raw")
    return bind_columns(with_city, RAW_HEADERS, "city_raw").select(
        "city_raw", *RAW_HEADERS
    )


def folder_inventory(observations: DataFrame) -> DataFrame:
    """Profile each folder: row count, non-empty counts per raw column and total length of the ``weather`` text."""
    count_cols = {
        "dates": "date_raw",
        "highs": "high_raw",
        "lows": "low_raw",
        "winds": "wind_raw",
        "aqis": "aqi_raw",
    }
    return observations.groupBy("city_raw").agg(
        count("*").alias("row_count"),
        *(
            F.expr(f"count_if({column} != '')").alias(name)
            for name, column in count_cols.items()
        ),
        F.expr("coalesce(sum(length(weather)), 0)").alias("weather_chars"),
    )
