"""Parallel reads of large CSV files with unknown encoding and multiline fields.

A task that starts mid-file cannot tell whether a newline ends a record or is inside a quoted field.
Each byte range is therefore first scanned from every possible initial parser state. Propagating the
actual state across the ranges then needs only a few numbers per range, and gives the split offsets.

Quotes, commas and newlines never occur inside a multibyte character in UTF-8 or GB18030, so splitting at
a record boundary is safe. The file's header is prepended to each split, so it parses as a standalone file.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cityclimate.operators.records import map_records
from cityclimate.session import register_pickle_by_value
from cityclimate.sources.trees import Tree, open_tree, read_listed
from cityclimate.storage.scratch import materialize

register_pickle_by_value(__name__)

RANGE_BYTES = 1 << 20
_RANGES_PER_TASK = 16
_SPLIT_SCHEMA = "file_path string, file_bytes binary, piece int, may_be_utf8 boolean"

# The parser states between bytes, each with a prefix that produces it. A closing quote returns to
# ``_CELL_START``, because a quote right after it (an escaped quote) reopens the quoted section.
_CELL_START, _IN_CELL, _IN_QUOTES = range(3)
_STATE_PREFIXES = b"", b"x", b'"'

# Matches a complete quoted section at the start of a field, or a quote elsewhere, which is a literal.
_QUOTE_PATTERN = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_BALANCED_QUOTES_PATTERN = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTE_PATTERN)
_RECORD_PATTERN = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTE_PATTERN)
_HEADER_PATTERN = rb"(?:\r?\n)*+" + _RECORD_PATTERN.pattern

# The UTF-8 and GB18030 byte-order marks, and UTF-8 continuation bytes.
_BOM_PATTERN = re.compile(rb"(?:\xef\xbb\xbf|\x84\x31\x95\x33)?")
_UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xbf]{0,3}")


@dataclass(frozen=True)
class Dialect:
    """File format options: whether fields may be ``quoted``, and the number of non-empty header records (``head``)."""

    quoted: bool = True
    head: int = 1


def _state_after(text: bytes) -> int:
    if not _BALANCED_QUOTES_PATTERN.fullmatch(text):
        return _IN_QUOTES
    return _IN_CELL if _BALANCED_QUOTES_PATTERN.fullmatch(text + b'"') else _CELL_START


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _scan_ranges(
    tree: Tree, dialect: Dialect, range_bytes: int, ranges: Iterable[tuple]
) -> Iterator[tuple]:
    """Find each range's first record boundary and final parser state, for every possible initial state.

    Each range validates the UTF-8 characters that start within it.
    """
    for path, size, start in ranges:
        data = tree.read(path, start, min(start + range_bytes + 3, size))
        if not dialect.quoted:
            data = data.replace(b'"', b" ")
        first_char_offset = _UTF8_CONTINUATION_PATTERN.match(data).end() if start else 0
        is_utf8 = _is_utf8(
            data[
                first_char_offset : _UTF8_CONTINUATION_PATTERN.match(
                    data, range_bytes
                ).end()
            ]
        )
        bom_length = 0 if start else _BOM_PATTERN.match(data).end()
        texts, end = [
            prefix + data[bom_length:range_bytes] for prefix in _STATE_PREFIXES
        ], start + len(data[:range_bytes])
        record_ends = [
            (record := _RECORD_PATTERN.match(text)) and end - len(text) + record.end()
            for text in texts
        ]
        line_end = (
            start + line_length
            if (line_length := data.find(b"\n", 0, range_bytes) + 1)
            else None
        )
        yield path, size, start, is_utf8, line_end, record_ends, list(
            map(_state_after, texts)
        )


def _find_header_end(
    tree: Tree, dialect: Dialect, path: str, split_offsets: list[int]
) -> int:
    """Return the end offset of the file's header, or 0 if it does not end by the last split offset."""
    header_pattern = re.compile(rb"(?:%s){%d}" % (_HEADER_PATTERN, dialect.head))
    for offset in split_offsets:
        data = tree.read(path, 0, offset)
        bom_length = _BOM_PATTERN.match(data).end()
        if header := header_pattern.match(data[bom_length:]):
            return bom_length + header.end()
    return 0


def _plan_splits(
    tree: Tree, dialect: Dialect, scans: Iterable[tuple]
) -> Iterator[tuple]:
    """Propagate the parser state through each file's sorted ranges, and split at each range's first record boundary."""
    for (path, size), ranges in groupby(scans, itemgetter(0, 1)):
        state, may_be_utf8, split_offsets, quoted_line_ends = _CELL_START, True, [], []
        for *_, is_utf8, line_end, record_ends, states_after in ranges:
            if record_ends[state]:
                split_offsets.append(record_ends[state])
                quoted_line_ends.clear()
            elif line_end:
                quoted_line_ends.append(line_end)
            state = states_after[state]
            may_be_utf8 = may_be_utf8 and is_utf8
        header_end = _find_header_end(tree, dialect, path, split_offsets)
        split_offsets = [
            offset
            for offset in split_offsets
            if 0 < header_end <= offset or not dialect.head
        ]
        if state == _IN_QUOTES:
            # The first split of an unterminated record is enough to reject the file, so no task has to load all of it.
            split_offsets += quoted_line_ends
        for split_index, (start, end) in enumerate(
            pairwise(sorted({0, *split_offsets, size}))
        ):
            yield path, split_index, may_be_utf8, min(start, header_end), start, end


def _read_splits(tree: Tree, pieces: Iterable[tuple]) -> Iterator[tuple]:
    for path, split_index, may_be_utf8, header_end, start, end in pieces:
        # With no header, prepend a blank line so that a later split's first character is not mistaken for a BOM.
        header = (tree.read(path, 0, header_end) or b"\n") if split_index else b""
        yield path, header + tree.read(path, start, end), split_index, may_be_utf8


@dataclass(frozen=True)
class _InMemoryFile:
    """In-memory bytes with the same ``read`` interface as ``Tree``."""

    data: bytes

    def read(self, _path: str, start: int, end: int) -> bytes:
        return self.data[start:end]


def _split_in_memory_files(
    dialect: Dialect, range_bytes: int, files: Iterable[tuple]
) -> Iterator[tuple]:
    for path, data in files:
        reader = _InMemoryFile(data)
        ranges = (
            (path, len(data), start) for start in range(0, len(data), range_bytes)
        )
        yield from _read_splits(
            reader,
            _plan_splits(
                reader, dialect, _scan_ranges(reader, dialect, range_bytes, ranges)
            ),
        )


def _check_range(range_bytes: int) -> None:
    if range_bytes < 4:
        raise ValueError("a range must hold at least one character of four bytes")


def _compute_num_partitions(spark: SparkSession, total_bytes: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        total_bytes // (_RANGES_PER_TASK * RANGE_BYTES),
    )


def is_already_split(input_files: DataFrame) -> bool:
    """Return whether the large files in ``input_files`` have already been split."""
    return "may_be_utf8" in input_files.columns


def as_splits(input_files: DataFrame) -> DataFrame:
    """Convert files or splits to the schema of ``read_file_splits``. An unsplit file becomes split 0."""
    split_cols = (
        ("piece", "may_be_utf8")
        if is_already_split(input_files)
        else ("0 AS piece", "true AS may_be_utf8")
    )
    return input_files.selectExpr("file_path", "file_bytes", *split_cols)


def read_file_splits(
    listing: DataFrame,
    root: str,
    range_bytes: int = RANGE_BYTES,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read the files in a ``list_tree`` listing, dividing those over ``range_bytes`` into splits of about that size.

    Each split has ``file_path``, ``file_bytes``, a zero-based index ``piece``, and ``may_be_utf8``,
    which is false if any part of the file rules out UTF-8. A single record cannot be split.
    """
    _check_range(range_bytes)
    spark = listing.sparkSession
    large_files = listing.filter(col("size") > range_bytes)
    small_files = as_splits(
        read_listed(listing.filter(col("size") <= range_bytes), root)
    )
    if not (large_bytes := large_files.agg(F.sum("size")).first()[0]):
        return small_files
    tree = open_tree(spark, root)
    num_partitions = _compute_num_partitions(spark, large_bytes)
    # Explode in two steps so that no single row holds all the range offsets of a file.
    block_bytes = 1024 * range_bytes
    blocks = large_files.selectExpr(
        "file_path", "size", f"explode(sequence(0L, size - 1, {block_bytes}L)) AS start"
    )
    range_starts = expr(
        f"explode(sequence(start, least(start + {block_bytes}, size) - 1, {range_bytes}L))"
    )
    scans = map_records(
        blocks.withColumn("start", range_starts).repartition(
            num_partitions, "file_path", "start"
        ),
        partial(_scan_ranges, tree, dialect, range_bytes),
        "file_path string, size bigint, start bigint, is_utf8 boolean, line_end bigint, "
        "record_ends array<bigint>, states_after array<tinyint>",
    )
    splits = map_records(
        scans.repartition(num_partitions, "file_path").sortWithinPartitions(
            "file_path", "start"
        ),
        partial(_plan_splits, tree, dialect),
        "file_path string, piece int, may_be_utf8 boolean, header_end bigint, start bigint, end bigint",
    )
    repartitioned = materialize(splits).repartition(
        num_partitions, "file_path", "piece"
    )
    return small_files.union(
        map_records(repartitioned, partial(_read_splits, tree), _SPLIT_SCHEMA)
    )


def split_large_files(
    large_files: DataFrame, total_bytes: int, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split files that arrive as table or stream rows, as ``read_file_splits`` does, and repartition the splits.

    The task that holds a row only finds the split offsets. Parsed fields take many times the memory
    of the raw bytes, so downstream tasks parse them one split at a time.
    """
    _check_range(range_bytes)
    split_func = partial(_split_in_memory_files, Dialect(), range_bytes)
    splits = map_records(
        large_files.select("file_path", "file_bytes"), split_func, _SPLIT_SCHEMA
    )
    return splits.repartition(
        _compute_num_partitions(large_files.sparkSession, total_bytes),
        "file_path",
        "piece",
    )
