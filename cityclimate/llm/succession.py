"""Pair each text with the next one in id order, without an unpartitioned window over the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead

from cityclimate.llm.tasks import materialize_to_storage, text_or_empty
from cityclimate.operators.ordering import add_row_number

MAX_RUN = 1024


def _run_bits(texts_df: DataFrame) -> int:
    """Return the largest candidate id shift that keeps every bucket within ``MAX_RUN`` rows, or 0 if none does."""
    candidates_df = texts_df.filter("doc_id IS NOT NULL").selectExpr(
        "explode(sequence(8, 60, 4)) AS bits", "doc_id"
    )
    bucket_sizes_df = candidates_df.groupBy(
        "bits", expr("shiftright(doc_id, bits)")
    ).count()
    valid_shifts_df = (
        bucket_sizes_df.groupBy("bits")
        .agg(F.max("count").alias("longest"))
        .filter(col("longest") <= MAX_RUN)
    )
    return valid_shifts_df.agg(F.max("bits")).first()[0] or 0


def with_next_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and the ``next_text`` by descending id. The last row wraps to the first.

    Rows with the same id are ordered by descending text. Rows with a null id come last, in an order
    that depends only on their texts. Null texts are treated as empty, and other columns are ignored.

    Rows are bucketed by id range (``run``). Only the first row of each bucket is replicated, to the
    previous bucket, so the texts are shuffled once and each window partition covers a single bucket.
    """
    texts_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    bucket_expr = f"(doc_id IS NOT NULL AS is_named, coalesce(doc_id >> {_run_bits(texts_df)}, xxhash64(text) >> 48) AS ids)"
    texts_df = texts_df.withColumn("run", expr(bucket_expr))
    first_rows_df = materialize_to_storage(
        texts_df.groupBy("run").agg(expr("max(struct(doc_id, text)).text AS text"))
    )
    buckets_df = add_row_number(first_rows_df.select("run"), [desc("run")], "place")
    previous_df = buckets_df.select(
        col("run").alias("earlier"),
        ((col("place") + 1) % max(buckets_df.count(), 1)).alias("place"),
    )
    lookahead_df = first_rows_df.join(
        buckets_df.join(previous_df, "place"), "run"
    ).selectExpr("text", "earlier AS run", "true AS is_guest")
    window_spec = Window.partitionBy("run").orderBy(
        "is_guest", desc("doc_id"), desc("text")
    )
    paired_df = texts_df.unionByName(lookahead_df, allowMissingColumns=True).withColumn(
        "next_text", lead("text").over(window_spec)
    )
    return paired_df.filter("is_guest IS NULL").select("doc_id", "text", "next_text")
