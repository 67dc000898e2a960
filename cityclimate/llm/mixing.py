"""Mix sources to target weights by upsampling or downsampling whole documents.

Everything here is built from DataFrame functions and runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cityclimate.llm.tasks import flatten_struct, materialize_to_storage, text_or_empty
from cityclimate.llm.words import WORD_PATTERN
from cityclimate.operators.ordering import add_row_number
from cityclimate.operators.reshape import unique_column_name
from cityclimate.operators.skew import join_lookup


def word_count(text_col: str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("long")


def compute_source_sizes(
    docs: DataFrame, source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``. Null counts as its own source."""
    doc_sizes = docs.select(
        col(source_col).alias("source"), word_count(text_col).alias("size")
    )
    return materialize_to_storage(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    numbered = add_row_number(
        sources.select("source", "source_size"), [asc_nulls_last("source")], "place"
    )
    weight = array(*(lit(float(weight)) for weight in weights))[
        (col("place") % len(weights)).cast("int")
    ]
    return numbered.select("source", "source_size", weight.alias("weight"))


def compute_source_targets(
    weighted_sources: DataFrame, total_ratio: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add each source's ``target`` word count and sampling ``rate``.

    A budget of ``total_ratio`` times the total word count is allocated by ``weight``, with rates capped
    at ``max_rate``. Any excess is redistributed by weight among the uncapped sources until none exceeds
    the cap. If all are capped, the mix is smaller than requested. A source with no words, or without
    a positive weight, gets a target and rate of 0.
    """
    sources = weighted_sources.select(
        "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
    )
    max_words = col("source_size") * float(max_rate)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (total_words * total_ratio - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(max_words, weight * words_per_weight)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return materialize_to_storage(sources.withColumns({"target": target, "rate": rate}))


def plan_copies(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size``, ``target`` and ``rate``, and its ``copies``.

    ``copies`` is the integer part of the rate, plus one with probability equal to the fractional part.
    Sampling uses a hash of the seed and the id, so it is deterministic across runs and executors.

    A null text has size 0. Rows with the same id share a random value, and rows with a null id are hashed
    by text. Sources missing from ``targets`` get no copies. Existing columns with these names are overwritten.
    """
    join_key = unique_column_name(docs, "source_key")
    plan_col = unique_column_name(docs, "plan")

    def build_null_safe_key(column: str) -> Column:
        # Structs containing null compare equal, unlike plain nulls, which makes the join null-safe.
        return struct(col(column).alias("source"))

    lookup = targets.select(
        build_null_safe_key("source").alias(join_key),
        struct("source_size", "target", "rate").alias(plan_col),
    )
    joined = join_lookup(
        docs.withColumn(join_key, build_null_safe_key(source_col)),
        lookup,
        join_key,
        spread_by=id_col,
    ).drop(join_key)
    sampling_key = coalesce(col(id_col).cast("string"), text_or_empty(text_col))
    random_value = shiftrightunsigned(xxhash64(lit(seed), sampling_key), 11) / float(
        1 << 53
    )
    rate = coalesce(col(plan_col)["rate"], lit(0.0))
    copies = floor(rate) + (random_value < rate - floor(rate)).cast("long")
    plan_struct = struct(
        word_count(text_col).alias("size"), f"{plan_col}.*", copies.alias("copies")
    )
    return flatten_struct(joined.withColumn(plan_col, plan_struct), plan_col)


def explode_copies(planned_docs: DataFrame) -> DataFrame:
    """Explode ``plan_copies`` output with a zero-based ``copy`` index. Rows with no copies appear once, with a null index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return planned_docs.withColumn("copy", explode_outer(copy_indices))


def mix_sources(
    docs: DataFrame, targets: DataFrame, seed: int = 0, **columns: str
) -> DataFrame:
    """Resample documents according to ``plan_copies``, dropping those with no copies."""
    return explode_copies(plan_copies(docs, targets, seed, **columns)).filter(
        "copy IS NOT NULL"
    )
