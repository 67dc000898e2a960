"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("ka", "lo", "mi", "tur", "sen", "bé", "vo", "ña", "pli", "dor", "ex", "ju")


def generate_text(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **extra_cols
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    ids = list(range(len(texts))) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_cols,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that its values are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
