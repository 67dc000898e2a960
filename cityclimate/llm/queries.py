"""Corpus jobs over a directory of Parquet tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, octet_length, sha2, size

from cityclimate.llm import (
    jaccard_join,
    language,
    mixing,
    packing,
    quality,
    spelling,
    toxicity,
    vector_search,
)
from cityclimate.llm.exact_dedup import assign_duplicate_groups
from cityclimate.llm.examples import compute_label_prior, sample_labelled_texts
from cityclimate.llm.extraction import extract_main_text
from cityclimate.llm.periodic_runs import collapse_runs
from cityclimate.llm.suffix_dedup import remove_repeats
from cityclimate.llm.tasks import text_or_empty
from cityclimate.llm.tokens import resolve_tokenizer_path
from cityclimate.llm.windows import Windows

# Maximum number of labelled documents sampled to train a classifier.
MAX_LABELS = 30_000

REPEATED_PASSAGE_WORDS = 50


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def fit_default_toxicity_model(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Fit a model on the documents labelled ``toxic`` and the full corpus. The prior is computed over all labels."""
    toxic_docs = sample_labelled_texts(
        docs, labels.filter("toxic = 1"), "toxic", MAX_LABELS
    )
    return toxicity.fit_toxicity(
        toxic_docs, docs, compute_label_prior(docs, labels, "toxic")
    )


def compute_default_targets(docs: DataFrame) -> DataFrame:
    """Compute the default mix: round-robin source weights of 5, 2 and 1, a 150% word budget, and a 2x cap per source."""
    weighted_sources = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(docs), (5, 2, 1)
    )
    return mixing.compute_source_targets(weighted_sources, total_ratio=1.5, max_rate=2)


def pack_default_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into checksummed sequences of up to 2048 tokens. Each has one chunk, so ``offset`` is always 0."""
    sequences = packing.pack_sequences(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, max_length=2048
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "place",
        "ids",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one fifth of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_default_toxicity_model(
        docs.filter(~held_out), read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out one third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    model = quality.fit_quality(
        sample_labelled_texts(docs, labels, "quality", MAX_LABELS)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and count its monolingual segments, holding out a quarter from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    segment_count = size("segments").alias("n_segments")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", segment_count
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and return the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return vector_search.search_index(
        vector_search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default mix's sampled word count and source target for each input row, including duplicates."""
    docs = read_corpus(spark, data_dir)
    copies = mixing.explode_copies(
        mixing.plan_copies(docs, compute_default_targets(docs))
    )
    last_copies = copies.filter("copy IS NULL OR copy = copies - 1")
    sampled_words_expr = "size * coalesce(copy + 1, 0) AS taken"
    return last_copies.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_words_expr, "source"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence manifest, with the location and checksum of each document chunk."""
    return pack_default_sequences(read_corpus(spark, data_dir)).drop("ids")


def _span_bytes(spans_col: str) -> Column:
    return expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400 bytes or more, returning per-document stats and a hash of the remainder.

    A 50-word passage can be shorter than 400 bytes, so the input is also deduplicated at word level, as in the
    pipeline. ``text`` is the result of that pass, and ``n_passage_bytes`` is the number of bytes it removed.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    word_windows = Windows(REPEATED_PASSAGE_WORDS, "words")
    return remove_repeats(
        docs, min_length=400, unit="bytes", also={"passage": word_windows}
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        _span_bytes("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _span_bytes("passage_removed").alias("n_passage_bytes"),
        col("passage_kept").cast("string").alias("text"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using four-word shingles and a Jaccard threshold of 0.85."""
    config = jaccard_join.SimilarityConfig(shingle_words=4, threshold=0.85)
    components = jaccard_join.assign_similarity_components(
        read_corpus(spark, data_dir), config
    )
    return components.select("doc_id", "n_shingles", "component_id")


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (earliest on ties), and hashes of its runs and collapsed text."""
    longest_run_expr = "array_min(transform(runs, run -> struct(-run.length, run AS run))).run AS longest"
    serialized_runs_expr = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .selectExpr("*", longest_run_expr)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2({serialized_runs_expr}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def looping_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the periodic runs (consecutively repeated word sequences) in each document."""
    return summarize_periodic_runs(read_corpus(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return assign_duplicate_groups(read_corpus(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is a variant of."""
    return spelling.group_variants(
        spelling.count_words(spelling.explode_words(read_corpus(spark, data_dir)))
    )
