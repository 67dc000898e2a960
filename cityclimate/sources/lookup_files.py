"""Readers for the city lists, province lists and coordinate sheets included in a delivery.

Unlike a station file, an unreadable lookup fails the job: skipping it would silently
drop its cities from every rollup.

Lookups grow with the number of cities, so large ones in a directory tree are read in splits. ``line_no``
then still preserves line order, but is not contiguous across splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    count,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from cityclimate.errors import InvalidInput, MissingInput
from cityclimate.schemas import COORDINATE_HEADERS
from cityclimate.sources.byte_ranges import (
    RANGE_BYTES,
    Dialect,
    as_splits,
    read_file_splits,
)
from cityclimate.sources.text_files import (
    bind_columns,
    parse_csv_records,
    decode_files,
    read_file_table,
    parse_tsv_records,
)
from cityclimate.sources.trees import list_tree

CITY_LIST = "city.txt"
PROVINCE_LIST = "province.txt"
COORDINATE_SHEET = "coordinates.csv"

# Number of records that precede the header row of a coordinate sheet.
SHEET_HEADER_ROWS = 2

_LINE_NUMBER_EXPR = "shiftleft(bigint(piece), 32) + line_no AS line_no"


def _is_named(file_name: str) -> Column:
    return col("file_path").endswith(f"/{file_name}") | (col("file_path") == file_name)


def read_lookup_files(
    spark: SparkSession, location: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read lookup files from a file table or from anywhere in a directory tree, without opening its other files."""
    if (table := read_file_table(spark, location)) is not None:
        return table.select("file_path", "file_bytes")
    listing = list_tree(spark, location)
    list_files = listing.filter(_is_named(CITY_LIST) | _is_named(PROVINCE_LIST))
    sheet_files = listing.filter(_is_named(COORDINATE_SHEET))
    return read_file_splits(
        list_files, location, range_bytes, Dialect(quoted=False, head=0)
    ).union(
        read_file_splits(
            sheet_files, location, range_bytes, Dialect(head=SHEET_HEADER_ROWS + 1)
        )
    )


def _decode_named_files(delivered: DataFrame, file_name: str) -> DataFrame:
    return decode_files(
        as_splits(delivered).filter(_is_named(file_name)), "may_be_utf8"
    )


def _require_usable(
    decoded: DataFrame, file_name: str, extra_error: Column | None = None
) -> None:
    error = when(isnull("encoding"), "is neither UTF-8 nor GB18030").otherwise(
        extra_error
    )
    split_count, error_message = decoded.agg(
        count("*"), F.min(concat("file_path", lit(" "), error))
    ).first()
    if not split_count:
        raise MissingInput(f"there is no {file_name} among the lookup files")
    if error_message:
        raise InvalidInput(error_message)


def _read_list(delivered: DataFrame, file_name: str, columns: list[str]) -> DataFrame:
    decoded = _decode_named_files(delivered, file_name)
    _require_usable(decoded, file_name)
    lines = decoded.select(
        "file_path",
        "piece",
        posexplode(parse_tsv_records("text")).alias("line_no", "cells"),
    )
    return lines.selectExpr(
        "file_path",
        _LINE_NUMBER_EXPR,
        *(
            f"nullif(get(cells, {index}), '') AS {column}"
            for index, column in enumerate(columns)
        ),
    )


def read_city_lists(delivered: DataFrame) -> DataFrame:
    """Read the raw records of every ``city.txt``, with their position in the file."""
    return _read_list(delivered, CITY_LIST, ["city_code", "city_name", "province_code"])


def read_province_lists(delivered: DataFrame) -> DataFrame:
    """The lines of every ``province.txt``, as written and with their position in the file."""
    return _read_list(
        delivered, PROVINCE_LIST, ["province_code", "province_name", "extra"]
    )


def read_coordinate_sheets(delivered: DataFrame) -> DataFrame:
    """The name, longitude and latitude cells of every ``coordinates.csv``, still as text."""
    parsed = _decode_named_files(delivered, COORDINATE_SHEET).withColumn(
        "records", parse_csv_records("text")
    )
    sheets = parsed.selectExpr(
        "file_path",
        "piece",
        "encoding",
        f"coalesce(get(records, {SHEET_HEADER_ROWS}), array()) AS header",
        f"slice(records, {SHEET_HEADER_ROWS + 2}, array_size(records)) AS records",
    )
    missing_headers = array_except(lit(list(COORDINATE_HEADERS.values())), "header")
    error = when(isnull("records"), "leaves a quote open").when(
        size(missing_headers) > 0,
        concat(lit("lacks the header "), array_join(missing_headers, ", ")),
    )
    _require_usable(sheets, COORDINATE_SHEET, error)
    return bind_columns(sheets, COORDINATE_HEADERS, "piece").selectExpr(
        "file_path", _LINE_NUMBER_EXPR, *COORDINATE_HEADERS
    )
