"""Station files, delivered as ``<city>/<name>.csv`` in mixed encodings and column layouts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    when,
)

from cityclimate.errors import NoReadableFilesError
from cityclimate.operators.counters import materialize_with_counts
from cityclimate.operators.ordering import add_running_total
from cityclimate.operators.skew import join_lookup
from cityclimate.schemas import RAW_HEADERS
from cityclimate.sources.byte_ranges import (
    RANGE_BYTES,
    as_splits,
    split_large_files,
    is_already_split,
)
from cityclimate.sources.text_files import bind_columns, parse_csv_records, decode_files
from cityclimate.storage.scratch import materialize

logger = logging.getLogger(__name__)

STATION_FILE_PATTERN = r"\A[^/]+/[^/]+\.csv\z"
CITY_FOLDER_EXPR = "substring_index(file_path, '/', 1) AS city_raw"

_REJECTED_CONDITION = "status NOT IN ('loaded', 'ignored')"


def _with_contents_if_loaded(
    judged: DataFrame, row_count: str, header: str, records: str
) -> DataFrame:
    return judged.selectExpr(
        "file_path",
        "piece",
        "status",
        f"if(status = 'loaded', {row_count}, 0L) AS row_count",
        "if(status = 'loaded', encoding, NULL) AS encoding",
        f"if(status = 'loaded', {header}, NULL) AS header",
        f"if(status = 'loaded', {records}, NULL) AS records",
    )


def inspect_files(delivered: DataFrame) -> DataFrame:
    """Judge and split each file or piece. Works on a stream as well; a bad file never stops the others.

    Gives ``file_path``, ``piece``, ``status`` and ``row_count``, and for one that loads also its
    ``encoding``, ``header`` and data ``records``. The status is ``ignored`` (not a station file),
    ``undecodable``, ``empty``, ``malformed`` (an open quote, or a record wider than the header)
    or ``loaded``.
    """
    split = decode_files(as_splits(delivered), "may_be_utf8").withColumn(
        "records", parse_csv_records("text")
    )
    judged = split.selectExpr(
        "*",
        f"""CASE WHEN file_path NOT RLIKE r'{STATION_FILE_PATTERN}' THEN 'ignored'
                 WHEN encoding IS NULL THEN 'undecodable'
                 WHEN records IS NULL THEN 'malformed'
                 WHEN size(records) = 0 THEN 'empty'
                 WHEN array_max(transform(records, cells -> size(cells))) > size(records[0]) THEN 'malformed'
                 ELSE 'loaded' END AS status""",
    )
    return _with_contents_if_loaded(
        judged, "size(records) - 1L", "records[0]", "slice(records, 2, size(records))"
    )


def audit_files(inspected: DataFrame) -> DataFrame:
    """One row per file: its status, encoding, header, absent columns and number of records."""
    absent = array_except(lit(list(RAW_HEADERS.values())), "header")
    return inspected.groupBy(
        "file_path",
        "status",
        "encoding",
        array_join("header", ",").alias("header"),
        array_size(absent).alias("missing_columns"),
    ).agg(F.sum("row_count").alias("row_count"))


def rejected_files(inspected: DataFrame) -> DataFrame:
    """The station files that do not load, as ``file_path`` and ``reason``."""
    return inspected.filter(_REJECTED_CONDITION).selectExpr(
        "file_path", "status AS reason"
    )


def extract_raw_rows(
    inspected: DataFrame, *carried: str, keep_empty: bool = False
) -> DataFrame:
    """One row of raw cells per data record, with the folder name as ``city_raw``. See ``bind_columns``."""
    rows = bind_columns(inspected, RAW_HEADERS, *carried, keep_empty=keep_empty)
    return rows.selectExpr("file_path", *carried, CITY_FOLDER_EXPR, *RAW_HEADERS)


@dataclass(frozen=True)
class Inspection:
    """Stored ``files`` with their ``status``, and how many of them are ``loaded`` and ``rejected``."""

    files: DataFrame
    loaded: int
    rejected: int

    @classmethod
    def of(cls, files: DataFrame, once_each: str = "true") -> "Inspection":
        """Count the files by a job of its own, each by its row that meets the condition ``once_each``."""
        counts = files.filter(once_each).selectExpr(
            "count_if(status = 'loaded')", f"count_if({_REJECTED_CONDITION})"
        )
        return cls(files, *counts.first())

    def require_loaded(self) -> None:
        """Raise ``NothingToLoad`` unless some file loads, and warn of those that are skipped."""
        if not self.loaded:
            raise NoReadableFilesError(
                f"no weather file could be loaded ({self.rejected} rejected)"
            )
        if self.rejected:
            logger.warning(
                "Skipped %d unreadable weather files and loaded %d",
                self.rejected,
                self.loaded,
            )


def _materialize_inspected(delivered: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return materialize_with_counts(
        inspect_files(delivered),
        loaded="piece = 0 AND status = 'loaded'",
        rejected=f"piece = 0 AND {_REJECTED_CONDITION}",
        faults=_REJECTED_CONDITION,
        later_pieces="piece > 0",
    )


def _is_large(range_bytes: int) -> Column:
    return (coalesce(octet_length("file_bytes"), lit(0)) > range_bytes) & col(
        "file_path"
    ).rlike(STATION_FILE_PATTERN)


def _materialize_small_then_large(
    delivered: DataFrame, range_bytes: int
) -> tuple[DataFrame, dict[str, int]]:
    """The job for the small files notes the large ones that it passes over. Only if there are any does one follow."""
    size = octet_length("file_bytes")
    is_large = _is_large(range_bytes)
    passed_over = Observation()
    path = when(is_large, col("file_path"))
    notes = (
        F.sum(when(is_large, size)).alias("bytes"),
        F.min(path).alias("first"),
        F.max(path).alias("last"),
    )
    stored, counts = _materialize_inspected(
        delivered.observe(passed_over, *notes).filter(~is_large)
    )
    if not (noted := passed_over.get)["bytes"]:
        return stored, counts
    # The bounds let a scan skip the row groups of other paths.
    large = delivered.filter(
        is_large & col("file_path").between(noted["first"], noted["last"])
    )
    pieces, more = _materialize_inspected(
        split_large_files(large, noted["bytes"], range_bytes)
    )
    return stored.union(pieces), {
        name: count + more[name] for name, count in counts.items()
    }


def _find_file_errors(stored: DataFrame) -> DataFrame:
    # Of two faults, the one that takes precedence is also the later in the alphabet.
    return materialize(
        stored.filter(_REJECTED_CONDITION)
        .groupBy("file_path")
        .agg(F.max("status").alias("fault"))
    )


def inspect_and_materialize(
    delivered: DataFrame, range_bytes: int = RANGE_BYTES
) -> Inspection:
    """Store the rows of ``inspect_files``, counting them in the same job. Whole files beyond ``range_bytes`` are cut.

    A file in pieces loads only if all of them do. Otherwise just its piece 0 is left, with the file's status.
    """
    is_cut = is_already_split(delivered)
    stored, counts = (
        _materialize_inspected(delivered)
        if is_cut
        else _materialize_small_then_large(delivered, range_bytes)
    )
    if not (counts["faults"] and counts["later_pieces"]):
        return Inspection(stored, counts["loaded"], counts["rejected"])
    marked = join_lookup(
        stored, _find_file_errors(stored), "file_path", spread_by="piece"
    ).filter("fault IS NULL OR piece = 0")
    judged = marked.withColumn("status", coalesce("fault", "status"))
    return Inspection.of(
        _with_contents_if_loaded(judged, "row_count", "header", "records"), "piece = 0"
    )


def _materialize_aggregates(
    pieces: DataFrame, total: Callable[..., DataFrame]
) -> tuple[DataFrame, dict[str, int]]:
    """A null ``piece`` stands for a large file that is passed over for now."""
    inspected = inspect_files(pieces).withColumn("passed_over", isnull("piece"))
    rows = extract_raw_rows(inspected, "status", "passed_over", keep_empty=True)
    totals = total(rows, "file_path", "status", "passed_over")
    return materialize_with_counts(
        totals, faults=_REJECTED_CONDITION, passed_over="passed_over"
    )


def _aggregate_splits(pieces: DataFrame, total: Callable[..., DataFrame]) -> DataFrame:
    """Of a file that does not load whole, only the totals under its foremost fault are left."""
    stored, counts = _materialize_aggregates(pieces, total)
    if counts["faults"]:
        marked = join_lookup(stored, _find_file_errors(stored), "file_path")
        stored = marked.filter("fault IS NULL OR status = fault").select(
            *stored.columns
        )
    return stored.drop("passed_over")


def inspect_and_aggregate(
    delivered: DataFrame,
    total: Callable[..., DataFrame],
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Judge files as ``inspect_delivery`` does, but total their rows in the same tasks and store only the totals.

    ``total`` takes raw rows and some keys, and groups by at least those. The result has each file's ``file_path``
    and ``status``. So that none is missing, a file that gives no rows counts as one row of null cells.
    """
    if is_already_split(delivered):
        return _aggregate_splits(delivered, total)
    is_large = _is_large(range_bytes)
    blanked = {name: when(~is_large, col(name)) for name in ("file_bytes", "piece")}
    stored, counts = _materialize_aggregates(
        as_splits(delivered).withColumns(blanked), total
    )
    small = stored.filter("NOT passed_over").drop("passed_over")
    if not counts["passed_over"]:
        return small
    # The bounds let a scan skip the row groups of other paths.
    bounds = (
        stored.filter("passed_over")
        .selectExpr("min(file_path)", "max(file_path)")
        .first()
    )
    large = delivered.filter(is_large & col("file_path").between(*bounds))
    pieces = split_large_files(
        large, large.selectExpr("sum(octet_length(file_bytes))").first()[0], range_bytes
    )
    return small.unionByName(_aggregate_splits(pieces, total))


@dataclass(frozen=True)
class FileLoadResult:
    """What a set of station files yields: the raw rows, and the files that were set aside."""

    rows: DataFrame
    rejected: DataFrame


def load_files(delivered: DataFrame, range_bytes: int = RANGE_BYTES) -> FileLoadResult:
    """Read station files into raw rows whose ``id`` runs from 0 by path, then position.

    Files are split once, where their bytes lie. Only their paths and row counts are sorted, to give
    each file, or piece of one, its first id.

    Raises:
        NothingToLoad: If no file loads.
    """
    inspection = inspect_and_materialize(delivered, range_bytes)
    inspection.require_loaded()
    order = ["file_path", "piece"]
    counts = inspection.files.select(*order, "row_count").filter("row_count > 0")
    first_ids = materialize(
        add_running_total(counts, order, "row_count", "first_id").drop("row_count")
    )
    rows = bind_columns(
        join_lookup(inspection.files, first_ids, order, "inner"),
        RAW_HEADERS,
        "first_id",
    )
    numbered = rows.selectExpr(
        "first_id + line_no AS id", "file_path", CITY_FOLDER_EXPR, *RAW_HEADERS
    )
    return FileLoadResult(numbered, rejected_files(inspection.files))
