"""Decode and parse delimited text files held as DataFrame rows.

Spark's CSV reader requires one encoding and one column order per scan, and cannot quarantine a
bad file. The input is many small files that vary in both, so each file, or split of a large
file, is loaded as one row and then decoded and parsed with built-in expressions.
"""

import threading
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, expr, posexplode, posexplode_outer

from cityclimate.session import session_options
from cityclimate.storage import files

# Let ``decode`` accept GB18030, and replace bad bytes instead of failing the job.
_LENIENT_CHARSETS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_CHARSET_LOCK = threading.Lock()

# CSV grammar. A quote opens a quoted section only at the start of a cell.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_BALANCED_QUOTES_PATTERN = rf"\A(?:{_CELL_PATTERN}(?:,|\r?\n))*+{_CELL_PATTERN}\z"
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'


def read_file_table(spark: SparkSession, location: str) -> DataFrame | None:
    """Read the table of files if ``location`` ends in ``.parquet``; otherwise return None (a directory tree)."""
    if not location.rstrip("/").endswith(".parquet"):
        return None
    files.require_path(spark, location, "table of files")
    return spark.read.parquet(location)


def decode_files(files_df: DataFrame, utf8_condition: str = "true") -> DataFrame:
    """Replace ``file_bytes`` with ``encoding`` and ``text``; both are null if decoding fails.

    Valid UTF-8 is accepted where ``utf8_condition`` holds. Anything else falls back to GB18030,
    which covers GBK and GB2312, and is accepted if the bytes survive a decode/encode round trip.
    A byte-order mark is stripped.
    """
    # Expressions capture these settings at analysis time, so the session config can be restored afterwards.
    with _CHARSET_LOCK, session_options(files_df.sparkSession, _LENIENT_CHARSETS):
        detected_df = files_df.selectExpr(
            "*",
            f"""CASE WHEN {utf8_condition} AND is_valid_utf8(string(file_bytes)) THEN 'utf-8'
                     WHEN encode(decode(file_bytes, 'GB18030'), 'GB18030') = file_bytes THEN 'gb18030'
                END AS encoding""",
        )
        decoded_df = detected_df.selectExpr(
            "* EXCEPT (file_bytes)",
            """CASE encoding WHEN 'utf-8' THEN string(file_bytes)
                             WHEN 'gb18030' THEN decode(file_bytes, 'GB18030') END AS text""",
        )
    return decoded_df.withColumn(
        "text", expr(r"if(startswith(text, '\ufeff'), substring(text, 2), text)")
    )


def _lines_expr(text_col: str) -> str:
    return rf"array_remove(split(replace({text_col}, '\r\n', '\n'), '\n'), '')"


def _csv_lines_expr(text_col: str) -> str:
    return f"""CASE WHEN NOT contains({text_col}, '"') THEN {_lines_expr(text_col)}
                    WHEN {text_col} RLIKE r'{_BALANCED_QUOTES_PATTERN}'
                    THEN array_remove(regexp_extract_all({text_col}, r'{_RECORD_PATTERN}', 1), '') END"""


def parse_tsv_records(text_col: str) -> Column:
    """Parse each non-empty line of unquoted, tab-separated text into an array of cells."""
    return expr(rf"transform({_lines_expr(text_col)}, line -> split(line, '\t'))")


def split_csv_lines(text_col: str) -> Column:
    """Split CSV text into non-empty, unparsed records; null if a quote is unclosed."""
    return expr(_csv_lines_expr(text_col))


def parse_csv_records(text_col: str) -> Column:
    """Parse each non-empty CSV record into an array of cells; the result is null if a quote is unclosed."""
    unquote_expr = f"""if(startswith(cell, '"'),
                      replace(regexp_extract(cell, r'{_QUOTED_CELL_PATTERN}', 1), '""', '"')
                          || regexp_extract(cell, r'{_QUOTED_CELL_PATTERN}', 2),
                      cell)"""
    cells_expr = f"""if(contains(line, '"'),
                   transform(regexp_extract_all(line || ',', r'({_CELL_PATTERN}),', 1), cell -> {unquote_expr}),
                   split(line, ','))"""
    return expr(f"transform({_csv_lines_expr(text_col)}, line -> {cells_expr})")


def bind_columns(
    parsed_df: DataFrame,
    headers: Mapping[str, str],
    *passthrough_cols: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode parsed files (``file_path``, ``header``, ``records``) into one row per record.

    ``headers`` maps each output column to its source header, which may appear at any position.
    Missing columns and missing or empty cells become null. ``line_no`` is the zero-based record index.
    A file's ``passthrough_cols`` are copied to each of its rows. With ``keep_empty``, a file without
    records produces one row of nulls.
    """
    indexed_df = parsed_df.select(
        "file_path",
        *passthrough_cols,
        "records",
        *(
            (array_position("header", header) - 1).cast("int").alias(name)
            for name, header in headers.items()
        ),
    )
    explode = posexplode_outer if keep_empty else posexplode
    exploded_df = indexed_df.select(
        "file_path",
        *passthrough_cols,
        *headers,
        explode("records").alias("line_no", "cells"),
    )
    return exploded_df.selectExpr(
        "file_path",
        *passthrough_cols,
        "bigint(line_no) AS line_no",
        *(f"nullif(get(cells, {name}), '') AS {name}" for name in headers),
    )
