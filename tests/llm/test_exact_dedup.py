"""Test exact deduplication against its SQL reference and the Bloom filter against known duplicate counts."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from cityclimate.llm import bloom, queries
from cityclimate.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    assign_duplicate_groups,
    drop_exact_duplicates,
)
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import (
    disable_broadcast_and_coalesce,
    assert_same_table,
    to_sorted_tuples,
)

LONG_TEXT = generate_text(0, 200_000)
TEXTS = [
    *(generate_text(seed % 700, 8) + " " * (seed % 3) for seed in range(1000)),
    *(None, "", " \t\n\x0b\x0c\r", "\xa0", "ab", "a b", "a\tb", "A b", "😀😀", "😀 😀"),
    *(LONG_TEXT, LONG_TEXT.replace(" ", "\r\n"), LONG_TEXT + "!"),
]


def reference_duplicate_groups(docs) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return pa.table(connection.sql(DUPLICATE_GROUPS_SQL))


def test_sharded_bloom_filter_contains_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(1_200_000)
    hashes = keys_df.select(xxhash64("id")).toArrow().column(0).to_numpy()
    duplicates_df = spark.range(120_000).selectExpr("if(id < 20000, id, 0L)")
    bits = bloom.build_duplicate_filter(
        keys_df.union(duplicates_df).select(xxhash64("id"))
    )
    assert (
        bloom.might_contain(bits, hashes[:20_000]).all()
        and bloom.might_contain(bits, hashes[20_000:]).mean() < 0.02
    )
    assert bits.nbytes < len(hashes) / 8


def test_unique_rows_are_not_shuffled(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id < 100, NULL, least(id, 19900)) AS key"
    )
    unique_df, candidates_df = bloom.split_duplicate_candidates(df, col("key"))
    assert "Exchange" not in unique_df._jdf.queryExecution().executedPlan().toString()
    unique_ids, candidate_ids = (
        {row.id for row in split_df.collect()}
        for split_df in (unique_df, candidates_df)
    )
    assert (
        len(unique_ids) + len(candidate_ids)
        == len(unique_ids | candidate_ids)
        == 20_000
    )
    assert (
        candidate_ids >= {*range(100), *range(19_900, 20_000)}
        and len(candidate_ids) < 600
    )


@pytest.mark.parametrize("max_filter_bytes", [bloom.MAX_FILTER_BYTES, 8])
def test_duplicate_groups_are_exact_even_with_saturated_bloom_filter(
    spark, max_filter_bytes
):
    docs = make_documents_df(spark, TEXTS)
    expected = reference_duplicate_groups(docs)
    assert_same_table(
        assign_duplicate_groups(docs, max_filter_bytes=max_filter_bytes), expected
    )
    expected_rows = [
        (doc_id, TEXTS[doc_id])
        for doc_id in sorted(set(expected["keep_id"].to_pylist()))
    ]
    assert (
        to_sorted_tuples(drop_exact_duplicates(docs, max_filter_bytes=max_filter_bytes))
        == expected_rows
    )


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    with disable_broadcast_and_coalesce(spark):
        duplicates = (
            assign_duplicate_groups(docs)
            .withColumn("task", spark_partition_id())
            .where("group_size > 1")
            .toPandas()
        )
    assert (
        len(duplicates),
        set(duplicates.keep_id),
        set(duplicates.group_size),
        duplicates.kept.sum(),
    ) == (30_000, {0}, {30_000}, 1)
    assert duplicates.task.value_counts().max() < 10_000


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    colliding_cols = {
        name: ["own"] * 5 for name in ("digest", "own", "row", "precedence", "kept")
    }
    docs = make_documents_df(
        spark, ["a", "a", "a", "b", "b "], [3, 3, None, 3, None], **colliding_cols
    )
    assert to_sorted_tuples(assign_duplicate_groups(docs).drop("text_sha256")) == [
        (None, None, 2, True),
        (None, 3, 3, False),
        (3, None, 2, False),
        (3, 3, 3, False),
        (3, 3, 3, True),
    ]
    assert to_sorted_tuples(drop_exact_duplicates(docs)) == [
        (None, "b ", *["own"] * 5),
        (3, "a", *["own"] * 5),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_duplicate_groups(make_documents_df(spark, [])).collect()
        == drop_exact_duplicates(make_documents_df(spark, [])).collect()
        == []
    )


def test_sample_corpus_matches_sql_reference(spark, sample):
    assert_same_table(
        queries.exact_copies(spark, sample),
        reference_duplicate_groups(queries.read_corpus(spark, sample)),
    )
