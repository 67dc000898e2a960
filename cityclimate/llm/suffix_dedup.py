"""Remove all duplicate substrings of a minimum length from a corpus, using a distributed sparse suffix array.

1. Every minimum-length window is represented by the suffix at its anchor (see ``windows``).
   Suffixes with unique leading tokens cannot match anything and are filtered out by hash.
2. The remaining suffixes are range-partitioned into buckets using sampled boundaries. Each carries
   only the tokens of its own windows, so no task needs the full corpus.
3. Each bucket is sorted with multikey quicksort, once by suffix and once by the preceding tokens. Two
   windows are equal if they match on both sides of the anchor, as determined from the common prefixes.
4. A window whose suffix matches the bucket's first or last suffix may have a duplicate in another
   bucket. These windows are compared across buckets by a 128-bit digest.

Boundaries can fall between equal suffixes, so a passage shared by a third of the corpus is spread
over a third of the buckets. Equal windows have equal leading tokens, so a corpus that needs very many
buckets is sorted in several passes, split by a hash of those tokens. This limits the boundaries per pass.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    isnotnull,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from cityclimate.llm.multikey import SortedStrings
from cityclimate.llm.repeats import ENTRIES_PER_SHARD, DuplicateKeyFinder
from cityclimate.llm.tasks import (
    with_arrow_columns,
    set_default_arrow_batch_size,
    materialize_to_storage,
    compute_num_partitions,
    text_or_empty,
)
from cityclimate.llm.windows import Windows
from cityclimate.operators.reshape import unique_column_name, union_by_name
from cityclimate.session import session_options

_SUFFIX_SCHEMA = (
    "suffix binary, before binary, id long, mark long, position long, echo_end long"
)
_SUFFIX_COLUMNS = [column.split()[0] for column in _SUFFIX_SCHEMA.split(", ")]
_ROWS_PER_BATCH = 10_000
_DIGESTS_PER_PACK = 200_000
_SAMPLES_PER_SPLITTER = 20

# Computing range boundaries for this many buckets takes a sample of about 150 MB.
BUCKETS_PER_PASS = 4_096
_FILES_PER_PASS = 512


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )


def _emit_anchors(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(blocks: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(np.concatenate, zip(*blocks))),
            ["lead", "id", "mark", "first", "count"],
        )

    blocks, num_rows = [], 0
    for doc_id, text_hash, text in _iter_rows(batches):
        for first_windows, window_counts, _, prefix_hashes in windows.anchors(
            windows.tokens(text)
        ):
            blocks.append(
                (
                    prefix_hashes,
                    np.full(len(prefix_hashes), doc_id),
                    np.full(len(prefix_hashes), text_hash),
                    first_windows,
                    window_counts,
                )
            )
            num_rows += len(prefix_hashes)
            if num_rows >= _ROWS_PER_BATCH:
                yield to_record_batch(blocks)
                blocks, num_rows = [], 0
    if blocks:
        yield to_record_batch(blocks)


def _find_unique_anchors(
    texts_df: DataFrame, windows: Windows
) -> tuple[DataFrame, int]:
    """Return each text's anchors with globally unique leading tokens, and the total number of other anchors.

    Finding unique anchors needs only partial aggregation, so frequent passages cause no skew.
    """
    anchors_df = texts_df.mapInArrow(
        partial(_emit_anchors, windows),
        "lead long, id long, mark long, first long, count long",
    )
    prefix_counts_df = anchors_df.groupBy("lead").agg(
        F.count("*").alias("uses"),
        *(first(name).alias(name) for name in ("id", "mark", "first", "count")),
    )
    per_text_df = materialize_to_storage(
        prefix_counts_df.groupBy("id", "mark").agg(
            expr("collect_list(first) FILTER (WHERE uses = 1) AS lone"),
            expr("sum(if(uses = 1, count, 0)) AS lone_windows"),
            expr("sum(if(uses = 1, 0, uses)) AS others"),
        )
    )
    return per_text_df.drop("others"), per_text_df.agg(F.sum("others")).first()[0] or 0


def _iter_text_suffixes(
    windows: Windows, doc_id: int, text_hash: int, text: bytes, unique_starts: set[int]
) -> Iterator[list]:
    """Yield a text's ``_SUFFIX_SCHEMA`` rows, skipping anchors whose first window is in ``unique_starts``.

    Periodic text would produce many consecutive rows with the same tokens. These are collapsed into
    one row, whose ``echo_end`` is the window at which the repetition ends.
    """
    tokens = windows.tokens(text)
    row = None
    row_end = 0
    for block in windows.anchors(tokens):
        for start, count, position in zip(
            block.first.tolist(), block.count.tolist(), block.position.tolist()
        ):
            if start in unique_starts:
                continue
            end = start + count
            context = [
                tokens[position : end + windows.length - 1].tobytes(),
                tokens[start:position][::-1].tobytes(),
            ]
            if row and row_end == start and row[:2] == context:
                row[-1] = end
            else:
                if row:
                    yield row
                row = [*context, doc_id, text_hash, position, 0]
            row_end = end
    if row:
        yield row


def _emit_suffixes(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for doc_id, text_hash, text, unique_starts, num_unique_windows in _iter_rows(
            batches
        )
        if num_unique_windows < windows.count(text)
        for row in _iter_text_suffixes(
            windows,
            int(doc_id),
            int(text_hash),
            text,
            set(unique_starts.tolist()) if num_unique_windows else set(),
        )
    )
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(pa.array, zip(*batch))), _SUFFIX_COLUMNS)


def _compare_bucket(
    windows: Windows, finder: DuplicateKeyFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed batches of the bucket's boundary windows and of the runs of windows duplicated within it."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    # Sort because shuffle order is nondeterministic and a retried task must produce the same batches.
    bucket = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in ("id", "mark", "position")]
    )
    batches.clear()
    suffixes, left_contexts, doc_ids, text_hashes, positions, periodic_ends = (
        column.to_numpy() for column in bucket.columns
    )
    token_bytes = windows.token_bytes
    sorted_suffixes = SortedStrings(suffixes)
    sorted_contexts = SortedStrings(left_contexts)
    min_offsets = windows.length - sorted_suffixes.lengths // token_bytes
    max_offsets = sorted_contexts.lengths // token_bytes

    # Row ``offset + 1`` flags duplicate windows that start ``offset`` tokens before the anchor.
    is_duplicate = np.zeros((windows.reach + 2, len(doc_ids)), bool)
    digests = []
    boundary_rows = []
    boundary_starts = []
    for offset in range(windows.reach):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        left_bytes, right_bytes = (
            offset * token_bytes,
            (windows.length - offset) * token_bytes,
        )
        suffix_classes, on_boundary = sorted_suffixes.classes(right_bytes, rows)
        window_keys = (
            suffix_classes * len(doc_ids) + sorted_contexts.classes(left_bytes, rows)[0]
        )
        _, first_indices, group_ids, group_sizes = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_duplicate[offset + 1, rows] = group_sizes[group_ids] > 1

        candidate_rows = rows[first_indices[on_boundary[first_indices]]]
        digests += [
            xxhash.xxh3_128_digest(
                left_contexts[row][:left_bytes] + suffixes[row][:right_bytes], offset
            )
            for row in candidate_rows.tolist()
        ]
        boundary_rows.append(candidate_rows)
        boundary_starts.append(positions[candidate_rows] - offset)
        if len(digests) >= _DIGESTS_PER_PACK or offset == windows.reach - 1:
            rows = np.concatenate(boundary_rows)
            starts = np.concatenate(boundary_starts)
            yield finder.pack(
                np.array(digests, finder.key_type),
                doc_ids[rows],
                text_hashes[rows],
                starts,
                starts + 1,
            )
            digests = []
            boundary_rows = []
            boundary_starts = []

    rows, transitions = np.nonzero((is_duplicate[1:] != is_duplicate[:-1]).T)
    rows = rows[::2]
    periodic_rows = np.flatnonzero(periodic_ends)
    starts = np.concatenate(
        [
            positions[rows] - transitions[1::2] + 1,
            positions[periodic_rows] - max_offsets[periodic_rows],
        ]
    )
    ends = np.concatenate(
        [positions[rows] - transitions[::2] + 1, periodic_ends[periodic_rows]]
    )
    rows = np.concatenate([rows, periodic_rows])
    yield finder.pack(
        np.zeros(len(rows), finder.key_type),
        doc_ids[rows],
        text_hashes[rows],
        starts,
        ends,
        known=True,
    )


def _sort_and_compare(
    suffixes_df: DataFrame, windows: Windows, suffixes_per_bucket: int
) -> DataFrame:
    """Return ``id``, ``mark``, ``start`` and ``end`` for each run of duplicate windows in the materialized suffixes."""
    spark = suffixes_df.sparkSession
    num_suffixes = suffixes_df.count()
    bucketed_df = suffixes_df.repartitionByRange(
        compute_num_partitions(spark, num_suffixes, suffixes_per_bucket),
        *_SUFFIX_COLUMNS,
    )
    # In the worst case every window is on a boundary. Each suffix represents ``reach / 2`` windows on average.
    num_shards = compute_num_partitions(
        spark, num_suffixes * windows.reach // 2, 2 * ENTRIES_PER_SHARD
    )
    finder = DuplicateKeyFinder("S16", ("id", "mark", "start", "end"), num_shards)
    runs_df = finder.repeated(
        bucketed_df.mapInArrow(
            partial(_compare_bucket, windows, finder), finder.pack_schema
        )
    )
    sampling_options = {
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": str(
            _SAMPLES_PER_SPLITTER
        )
    }
    with session_options(spark, sampling_options):
        return materialize_to_storage(runs_df.drop("key"))


def _split_into_passes(
    suffixes_df: DataFrame, windows: Windows, num_passes: int
) -> list[DataFrame]:
    """Materialize the suffixes partitioned by pass, and return one DataFrame per pass."""
    if num_passes == 1:
        return [materialize_to_storage(suffixes_df)]
    prefix = substring("suffix", 1, windows.token_bytes << windows.lead_doublings)
    with_pass_df = suffixes_df.withColumn(
        "pass", pmod(xxhash64(prefix), lit(num_passes))
    )
    stored_df = materialize_to_storage(
        with_pass_df.repartition(
            "pass", pmod(xxhash64("id", "mark"), lit(_FILES_PER_PASS))
        ),
        "pass",
    )
    return [
        stored_df.filter(col("pass") == pass_id).drop("pass")
        for pass_id in range(num_passes)
    ]


def _find_repeated_windows(
    texts_df: DataFrame, windows: Windows, suffixes_per_bucket: int
) -> DataFrame:
    """Return ``runs``, the start and end of each run of duplicate windows, for every text that has any."""
    unique_anchors_df, num_candidates = _find_unique_anchors(texts_df, windows)
    joined_df = texts_df.join(
        unique_anchors_df.hint("shuffle_hash"), ["id", "mark"], "left"
    ).fillna(0, "lone_windows")
    suffixes_df = joined_df.mapInArrow(partial(_emit_suffixes, windows), _SUFFIX_SCHEMA)
    pass_dfs = _split_into_passes(
        suffixes_df,
        windows,
        num_candidates // (suffixes_per_bucket * BUCKETS_PER_PASS) + 1,
    )
    runs_df = union_by_name(
        _sort_and_compare(pass_df, windows, suffixes_per_bucket) for pass_df in pass_dfs
    )
    return runs_df.groupBy("id", "mark").agg(
        collect_set(array("start", "end")).alias("runs")
    )


def _remove_spans(
    windows: Windows, texts: pa.Array, runs: pa.Array
) -> tuple[list, list]:
    """Return the removed spans and remaining bytes of each text. The bytes are None for texts without runs."""
    removed_spans = [[]] * len(texts)
    remaining_bytes = [None] * len(texts)
    for row in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)).tolist():
        text, bounds = texts[row].as_py(), runs[row].values.flatten().to_numpy()
        starts, ends = np.sort(bounds[::2]), np.sort(bounds[1::2]) + windows.length - 1
        has_gap = starts[1:] > ends[:-1]
        starts, ends = windows.byte_spans(
            text, starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
        )
        removed_spans[row] = list(zip(starts.tolist(), ends.tolist()))
        remaining_bytes[row] = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
    return removed_spans, remaining_bytes


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    unit: str = "bytes",
    id_col: str = "doc_id",
    text_col: str = "text",
    suffixes_per_bucket: int = 40_000,
    also: Mapping[str, Windows] | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes or words that occurs more than once.

    Adds ``removed``, the maximal spans as byte offsets ``start`` and ``end`` (exclusive), and
    ``kept``, the remaining bytes. All occurrences are removed, including overlapping ones and those
    within one text. Matches never span texts. With ``unit="words"``, whitespace between words is
    ignored and ``kept`` is valid UTF-8. With bytes, a span may split a multi-byte character.

    Each ``name: windows`` entry in ``also`` is an extra rule applied to the whole input, adding
    ``<name>_removed`` and ``<name>_kept``. The texts are shuffled once to join the results of all rules.

    Null texts are treated as empty. The integer id is only used to distribute rows and may be null or
    non-unique. Each row is a document, so identical rows count as duplicates. Existing columns with the
    output names are replaced. A task needs about 3 kB times ``suffixes_per_bucket`` of memory.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    rules = {"": Windows(min_length, unit)} | {
        f"{name}_": windows for name, windows in (also or {}).items()
    }
    text = text_or_empty(text_col).cast("binary")
    key_exprs = {
        "id": coalesce(col(id_col).cast("long"), lit(0)),
        "mark": xxhash64(text),
    }
    texts_df = docs.select(
        *(column.alias(name) for name, column in key_exprs.items()), text.alias("text")
    )

    join_keys = [unique_column_name(docs, name) for name in key_exprs]
    run_cols = [unique_column_name(docs, f"{prefix}runs") for prefix in rules]
    result_df = docs.withColumns(dict(zip(join_keys, key_exprs.values())))
    for windows, run_col in zip(rules.values(), run_cols):
        duplicates_df = _find_repeated_windows(texts_df, windows, suffixes_per_bucket)
        result_df = result_df.join(
            duplicates_df.toDF(*join_keys, run_col).hint("shuffle_hash"),
            join_keys,
            "left",
        )

    def apply_rules(texts: pa.Array, *runs_per_rule: pa.Array) -> list[list]:
        return [
            column
            for windows, runs in zip(rules.values(), runs_per_rule)
            for column in _remove_spans(windows, texts, runs)
        ]

    schema = ", ".join(
        f"{prefix}removed array<struct<start: long, end: long>>, {prefix}kept binary"
        for prefix in rules
    )
    result_df = with_arrow_columns(
        result_df,
        [when(isnotnull(coalesce(*run_cols)), text), *map(col, run_cols)],
        apply_rules,
        schema,
    )
    return result_df.drop(*join_keys, *run_cols).withColumns(
        {f"{prefix}kept": coalesce(f"{prefix}kept", text) for prefix in rules}
    )
