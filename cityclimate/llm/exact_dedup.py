"""Whitespace-insensitive exact deduplication that shuffles only candidate duplicates.

Two-pass Bloom filtering (see ``bloom``) lets rows known to be unique skip the shuffle. Candidates are
compared by the SHA-256 of their text, so Bloom filter false positives are kept. Each task aggregates
its own duplicates first, so even a text shared by a third of the corpus does not cause skew.

Each duplicate group keeps the row with the most code points, since it preserves the most formatting. Ties
go to the smallest id, nulls last, and only one of several identical rows is kept. Null text is treated as empty.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from cityclimate.llm.bloom import MAX_FILTER_BYTES, split_duplicate_candidates
from cityclimate.llm.tasks import materialize_to_storage, text_or_empty
from cityclimate.operators.skew import join_lookup

WHITE_SPACE = " \t\n\x0b\x0c\r"

DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) = 1 AS kept,
    text_sha256
FROM texts
"""


def _digest(text_col: str) -> Column:
    stripped_text = reduce(
        lambda text, char: replace(text, lit(char)),
        WHITE_SPACE,
        text_or_empty(text_col),
    )
    return unhex(sha2(stripped_text, 256))


def _dedup_sort_key(id_col: str, text_col: str) -> Column:
    """Build a struct sort key that orders the row to keep first."""
    negated_length = -length(text_or_empty(text_col))
    return struct(
        negated_length.alias("shortness"),
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
    )


def assign_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``keep_id`` is the id of the row kept for the group, and the digest covers the text with whitespace
    removed. Texts of any length are read once; both passes then run on the materialized digests. Other
    columns are ignored, and empty input returns no rows.
    """
    sort_key = _dedup_sort_key(id_col, text_col).withField(
        "row", monotonically_increasing_id()
    )
    digests = materialize_to_storage(
        docs.select(_digest(text_col).alias("digest"), sort_key.alias("own"))
    )
    unique, candidates = split_duplicate_candidates(
        digests, col("digest"), max_filter_bytes
    )
    groups = candidates.groupBy("digest").agg(
        F.min("own").alias("best"), count("*").alias("members")
    )
    candidates_with_groups = join_lookup(
        candidates,
        materialize_to_storage(groups.filter("members > 1")),
        "digest",
        spread_by="own",
    )
    return unique.unionByName(
        candidates_with_groups, allowMissingColumns=True
    ).selectExpr(
        "own.id AS doc_id",
        "coalesce(best, own).id AS keep_id",
        "coalesce(members, 1L) AS group_size",
        "coalesce(best.row = own.row, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the deduplicated rows with all columns unchanged, regardless of column names."""
    unique, candidates = split_duplicate_candidates(
        docs, _digest(text_col), max_filter_bytes
    )
    ranked = candidates.select(
        _digest(text_col), _dedup_sort_key(id_col, text_col), struct("*")
    )
    deduplicated = (
        ranked.toDF("digest", "precedence", "row")
        .groupBy("digest")
        .agg(min_by("row", "precedence").alias("row"))
    )
    return unique.union(deduplicated.select("row.*"))
