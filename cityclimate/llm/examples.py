"""Bounded, deterministic sampling of labelled texts for classifier training."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, shiftrightunsigned, xxhash64

from cityclimate.llm.tasks import (
    with_arrow_columns,
    materialize_to_storage,
    valid_utf8_or_empty,
)
from cityclimate.operators.skew import join_lookup


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Return ``text`` and ``label_col`` for at most ``max_labels`` labels, sampled by ``doc_id`` hash.

    The limit makes the labels safe to broadcast, which avoids shuffling the corpus. Null labels and
    labels without a matching document are dropped before the limit is applied.
    """
    valid_labels = (
        labels.select("doc_id", label_col)
        .dropna()
        .join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), label_col).limit(
        max_labels
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", label_col)
    )


def compute_label_prior(docs: DataFrame, labels: DataFrame, label_col: str) -> float:
    """Return the mean label over distinct (text, label) pairs, or 0 if none. The join carries hashes, not texts."""
    text_hashes = docs.select(
        "doc_id", xxhash64(valid_utf8_or_empty("text")).alias("mark")
    )
    valid_labels = (
        labels.select("doc_id", col(label_col).alias("label")).dropna().distinct()
    )
    labelled = (
        join_lookup(text_hashes, valid_labels, "doc_id", "inner")
        .select("mark", "label")
        .distinct()
    )
    return labelled.agg(avg("label")).first()[0] or 0.0


def sample_examples(
    df: DataFrame, text_col: str, label: Column, limit: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``limit`` distinct pairs of ``text`` and non-null ``label``, with the sampling hash as ``draw``.

    Pairs are deduplicated so that heavily duplicated text cannot dominate a model. A ``balanced`` sample
    has roughly equal counts per label, provided each label has enough examples.
    """
    pairs = df.select(
        valid_utf8_or_empty(text_col).alias("text"), label.alias("label")
    ).dropna()
    hashed_pairs = pairs.withColumn(
        "draw", shiftrightunsigned(xxhash64("text", "label"), 1)
    )
    hashes = hashed_pairs.select("label", "draw").distinct()
    priority = col("draw")
    if balanced:
        hashes = materialize_to_storage(hashes)
        hashes = join_lookup(
            hashes,
            materialize_to_storage(hashes.groupBy("label").count()),
            "label",
            spread_by="draw",
        )
        priority = priority.cast("double") * col("count")
    sampled_hashes = hashes.orderBy(priority, "draw").limit(limit).select("draw")
    return materialize_to_storage(
        hashed_pairs.join(broadcast(sampled_hashes), "draw", "left_semi").distinct()
    )


def collect_features(
    examples: DataFrame, feature_fn: Callable[[pa.Array], Sequence], feature_type: str
) -> pa.RecordBatch:
    """Compute ``features`` for each text on the executors and collect them with ``label`` in deterministic order."""
    with_features = with_arrow_columns(
        examples,
        [col("text")],
        lambda texts: [feature_fn(texts)],
        f"features {feature_type}",
    )
    table = with_features.select("draw", "label", "features").toArrow().sort_by("draw")
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("label", "features")}
    )


def add_scores(
    docs: DataFrame, text_col: str, score_fn: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add each text's ``score`` and a ``predicted`` column that is 1 if ``score >= 0.5`` and 0 otherwise."""
    scored = with_arrow_columns(
        docs,
        [valid_utf8_or_empty(text_col)],
        lambda texts: [score_fn(texts)],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
