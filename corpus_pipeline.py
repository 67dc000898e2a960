"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns the columns of ``documents``.

All stages return an empty result for empty input and process texts of any length without truncation.
Extra columns pass through unchanged, even if their names collide with an operator's output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, size, struct, when

from cityclimate.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from cityclimate.llm.mixing import mix_sources
from cityclimate.llm.queries import (
    REPEATED_PASSAGE_WORDS,
    read_corpus,
    pack_default_sequences,
    compute_default_targets,
    fit_default_toxicity_model,
)
from cityclimate.llm.suffix_dedup import remove_repeats
from cityclimate.llm.tasks import materialize_to_storage
from cityclimate.llm.toxicity import score_toxicity
from cityclimate.llm.words import WORD_PATTERN


def _with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct that protects the originals from being overwritten."""
    return docs.select(*input_cols, struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier using the ``labels`` table and drop the documents it flags.

    Null and empty texts are kept. If no document is labelled toxic, nothing is dropped.
    """
    model = fit_default_toxicity_model(docs, read_corpus(spark, sf_dir, "labels"))
    return (
        score_toxicity(_with_row_struct(docs, "text"), model)
        .filter("predicted = 0")
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` per group. Texts without words are all kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicated passages of at least 50 words and recompute ``n_chars``.

    A document is dropped only if the removal leaves it with no words. All others, including null texts, are kept.
    """
    deduped_df = remove_repeats(
        _with_row_struct(docs, "doc_id", "text").withColumn(
            "row", col("row").withField("text", isnotnull("text"))
        ),
        min_length=REPEATED_PASSAGE_WORDS,
        unit="words",
    )
    remaining_text = col("kept").cast("string")
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length(remaining_text))
    row = (
        col("row")
        .withField("text", when(col("row.text"), remaining_text))
        .withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter(is_unchanged | remaining_text.rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the default source mix. Copies keep their ``doc_id``.

    Null and empty texts count as zero words and are sampled at their source's rate. Null counts as its own source.
    """
    return mix_sources(
        _with_row_struct(docs, "doc_id", "source", "text"),
        compute_default_targets(docs),
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into token ID sequences with power-of-two lengths.

    A null or empty text yields one sequence containing only the end-of-text token. Extra columns are dropped.
    """
    return pack_default_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
