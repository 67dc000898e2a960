"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no negative examples.

Unlabelled text is a mixture with a known toxic fraction, the class prior. The loss on clean text can
therefore be estimated as the loss on the mixture minus the prior times the loss on the toxic examples.
A flexible model would drive this estimate below zero by overfitting. Non-negative positive-unlabelled
(nnPU) learning (Kiryo et al., 2017) reverses the gradient whenever that happens.

The model is linear in binary features for words, stems and word families, plus character n-grams for
scripts written without spaces. Its weights are non-negative, so no amount of harmless text can outweigh a
toxic passage. Each training step applies feature dropout, so weight is spread over all discriminative terms
rather than just the first few that fit the examples.

Training uses every unlabelled text. Terms from the toxic examples are first counted across all of them. The
texts are then sharded, a model is fitted on each shard against the toxic examples, and the weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from cityclimate.llm.arrays import (
    binary_array,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    string_bytes,
)
from cityclimate.llm.bloom import (
    might_contain,
    might_be_duplicate,
    build_duplicate_filter,
)
from cityclimate.llm.examples import add_scores, collect_features, sample_examples
from cityclimate.llm.fitting import minimize_adam, sigmoid
from cityclimate.llm.tasks import (
    with_arrow_columns,
    set_default_arrow_batch_size,
    share,
    compute_num_partitions,
    slice_text_batches,
    valid_utf8_or_empty,
)
from cityclimate.llm.words import Words, split_words

STEM_LENGTHS = (4, 5, 6, 7)

# A stem's family feature requires two distinct words with that stem and at least one occurrence per this many words.
_WORDS_PER_USE = 250
_STEM_MARK, _FAMILY_MARK, _GRAM_MARK = "-", "+", "#"

# Scripts written without spaces, and the character n-gram sizes used in place of their words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_CHAR_NGRAM_SIZES = (2, 3)

# Each shard is fitted by one task, on the discriminative terms of about this many unlabelled texts.
TEXTS_PER_SHARD = 40_000

# With many examples even small differences are significant, so a term must also be this many times
# as frequent in toxic texts as in the clean part of the unlabelled data.
_MIN_LIFT = 3

# Maps ASCII bytes other than letters and digits to a space.
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)

# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "“”‘’„«»‹›¡¿…–—。、！？"

# Look up terms for this many batches of counts at once, since each lookup rebuilds the index of known terms.
_COUNTS_PER_LOOKUP = 30

_STEPS, _RATE, _HIDDEN_SHARE = 300, 0.2, 0.3


def _term_prefixes(terms: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(
        pc.ascii_rtrim(terms, _STEM_MARK + _FAMILY_MARK), 0, min(STEM_LENGTHS)
    )


def _extract_char_ngrams(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct character n-grams of words in unspaced scripts, with paired text and n-gram indices."""
    is_unspaced = pc.match_substring_regex(
        words.vocabulary, _UNSPACED_SCRIPT_PATTERN
    ).to_numpy(zero_copy_only=False)
    ngrams_per_word = [
        [
            word[start : start + size] + _GRAM_MARK
            for size in _CHAR_NGRAM_SIZES
            for start in range(len(word) - size + 1)
        ]
        for word in words.vocabulary.filter(is_unspaced).to_pylist()
    ]
    ngrams = (
        pa.array(ngrams_per_word, pa.list_(pa.string())).flatten().dictionary_encode()
    )
    offsets = lengths_to_offsets([*map(len, ngrams_per_word)])
    word_positions = np.flatnonzero(is_unspaced[words.ids])
    unspaced_ids = (np.cumsum(is_unspaced) - 1)[words.ids[word_positions]]
    counts = np.diff(offsets)[unspaced_ids]
    num_ngrams = len(ngrams.dictionary)
    text_indices = np.repeat(
        np.searchsorted(words.offsets, word_positions, side="right") - 1, counts
    )
    pair_keys = distinct(
        text_indices * num_ngrams
        + ngrams.indices.to_numpy()[concat_ranges(offsets[unspaced_ids], counts)]
    )
    return ngrams.dictionary, *np.divmod(pair_keys, num_ngrams)


def _extract_terms(
    texts: pa.Array, target_terms: pa.Array | None = None
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct terms of each feature type, with paired text and term indices.

    Words that share no prefix with any of the ``target_terms`` cannot produce one and are skipped.
    """
    data, offsets = string_bytes(texts)
    words = split_words(
        binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    yield _extract_char_ngrams(words)
    min_family_counts = np.diff(words.offsets) / _WORDS_PER_USE
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION))
    if target_terms is not None:
        normalized = pc.if_else(
            pc.is_in(_term_prefixes(normalized), _term_prefixes(target_terms)),
            normalized,
            "",
        )
    words = words.respelled(normalized).without_empty()
    vocab_size = len(words.vocabulary)
    pair_keys, word_counts = np.unique(
        parent_indices(words.offsets) * vocab_size + words.ids, return_counts=True
    )
    text_indices, word_ids = np.divmod(pair_keys, vocab_size)
    yield words.vocabulary, text_indices, word_ids
    for stem_length in STEM_LENGTHS:
        truncated = pc.utf8_replace_slice(
            words.vocabulary,
            stem_length,
            len(data) + stem_length,
            _STEM_MARK * stem_length,
        )
        stems = truncated.dictionary_encode()
        pair_keys, _, inverse_indices, words_per_stem = np.unique_all(
            text_indices * vocab_size + stems.indices.to_numpy()[word_ids]
        )
        rows, columns = np.divmod(pair_keys, vocab_size)
        yield stems.dictionary, rows, columns
        is_family = (words_per_stem > 1) & (
            np.bincount(inverse_indices, word_counts, len(pair_keys))
            >= min_family_counts[rows]
        )
        yield pc.binary_join_element_wise(stems.dictionary, _FAMILY_MARK, ""), rows[
            is_family
        ], columns[is_family]


def _match_known_terms(
    texts: pa.Array, known: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and ``known`` term indices of each distinct match, sorted by text."""
    terms, rows, columns = zip(*_extract_terms(texts, known))
    term_ids = pc.index_in(pa.concat_arrays(terms), known).fill_null(-1).to_numpy()
    offsets = lengths_to_offsets([*map(len, terms)])
    rows, columns = (
        np.concatenate(rows),
        term_ids[
            np.concatenate(
                [offset + local_ids for offset, local_ids in zip(offsets, columns)]
            )
        ],
    )
    return np.divmod(
        np.sort(rows[columns >= 0] * len(known) + columns[columns >= 0]), len(known)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model in which a text's log-odds are ``bias`` plus the ``weights`` of the ``terms`` it contains.

    ``unlabelled_texts`` is the number of distinct unlabelled texts used in training.
    """

    terms: pa.Array
    weights: np.ndarray
    bias: float
    unlabelled_texts: int = 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns = _match_known_terms(texts, self.terms)
        return sigmoid(self.bias + np.bincount(rows, self.weights[columns], len(texts)))


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk under sigmoid loss with respect to each example's margin.

    If the estimated risk on negatives is below zero, return the gradient that raises it instead.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    probs = sigmoid(margins)
    return (
        probs
        * (1 - probs)
        * (
            -negative_weights
            if negative_weights @ probs < 0
            else negative_weights - positive_weights
        )
    )


def _count_all_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        for terms, _, columns in _extract_terms(batch["text"]):
            doc_freqs = np.bincount(columns, minlength=len(terms))
            yield pa.record_batch({"term": terms, "holders": doc_freqs}).filter(
                doc_freqs > 0
            )


def _count_known_terms(
    known: Broadcast, repeats: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each known term, with the total text count as the last entry.

    Possible duplicates are only counted from deduplicated rows, which are flagged ``single``.
    """
    doc_freqs = np.zeros(len(known.value) + 1)

    def deduplicate_and_count(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_counted = batch["single"].to_numpy(zero_copy_only=False) | ~might_contain(
            repeats.value, batch["mark"].to_numpy()
        )
        doc_freqs[-1] += is_counted.sum()
        return batch.filter(is_counted)

    for counts in map(
        pa.Table.from_batches,
        batched(
            _count_all_terms(map(deduplicate_and_count, batches)), _COUNTS_PER_LOOKUP
        ),
    ):
        term_ids = pc.index_in(counts["term"], known.value).fill_null(-1).to_numpy()
        doc_freqs += np.bincount(
            term_ids[term_ids >= 0],
            counts["holders"].to_numpy()[term_ids >= 0],
            len(doc_freqs),
        )
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "amount": doc_freqs[doc_freqs > 0]}
    )
    # Release unused Arrow memory, since other jobs reuse this Python worker.
    pa.default_memory_pool().release_unused()


def _sum_by_term(amounts_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` by ``term`` id into a dense array."""
    term_ids, sums = (
        column.to_numpy()
        for column in amounts_df.groupBy("term").sum("amount").toArrow().columns
    )
    return np.bincount(term_ids, sums, size)


def count_document_frequencies(
    texts: DataFrame, terms: pa.Array
) -> tuple[np.ndarray, float]:
    """Count the distinct ``text`` values containing each term, and in total. Only likely duplicates are shuffled."""
    spark = texts.sparkSession
    hashed_df = texts.selectExpr("text", "xxhash64(text) AS mark", "false AS single")
    duplicate_filter = share(spark, build_duplicate_filter(hashed_df.select("mark")))
    deduplicated_df = (
        hashed_df.filter(might_be_duplicate(duplicate_filter, col("mark")))
        .distinct()
        .withColumn("single", lit(True))
    )
    # Apply the Bloom filter in the counting worker. A separate step would keep a second worker alive per core.
    count_terms = partial(_count_known_terms, share(spark, terms), duplicate_filter)
    doc_freqs = _sum_by_term(
        hashed_df.union(deduplicated_df).mapInArrow(
            count_terms, "term long, amount double"
        ),
        len(terms) + 1,
    )
    return doc_freqs[:-1], doc_freqs[-1]


def _select_discriminative_terms(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    min_evidence: float,
    min_family_evidence: float,
) -> pa.Array:
    """Select terms significantly more frequent in toxic examples than in other texts, by a likelihood-ratio test."""
    num_positives = positives_df.count()
    counts_df = positives_df.select("text").mapInArrow(
        _count_all_terms, "term string, holders long"
    )
    threshold = when(col("term").endswith(_FAMILY_MARK), min_family_evidence).otherwise(
        min_evidence
    )
    totals_df = (
        counts_df.groupBy("term")
        .agg(F.sum("holders").alias("toxic"))
        .withColumn("needed", threshold)
    )
    # Prune terms that would miss the threshold even if they occurred in no other text.
    max_evidence = col("toxic") * float(np.log1p(unlabelled_df.count() / num_positives))
    candidates = (
        totals_df.filter(max_evidence >= col("needed")).toArrow().sort_by("term")
    )
    terms = candidates["term"].combine_chunks()
    positive_freqs = candidates["toxic"].to_numpy()

    # A toxic example that also appears in the unlabelled data counts only as toxic.
    positive_hashes_df = broadcast(positives_df.select(xxhash64("text").alias("mark")))
    unlabelled_freqs, num_unlabelled = count_document_frequencies(
        unlabelled_df.join(positive_hashes_df, "mark", "left_anti"), terms
    )

    def log_likelihood_ratio(observed: np.ndarray, num_texts: float) -> np.ndarray:
        expected = (
            (positive_freqs + unlabelled_freqs)
            * num_texts
            / (num_positives + num_unlabelled)
        )
        return observed * np.log(
            np.divide(observed, expected, out=np.ones(len(terms)), where=observed > 0)
        )

    is_significant = (
        log_likelihood_ratio(positive_freqs, num_positives)
        + log_likelihood_ratio(unlabelled_freqs, num_unlabelled)
        >= candidates["needed"].to_numpy()
    )
    return terms.filter(
        is_significant
        & (
            unlabelled_freqs * num_positives
            < positive_freqs * num_unlabelled * (prior + (1 - prior) / _MIN_LIFT)
        )
    )


def _encode_term_ids(terms: Broadcast, texts: pa.Array) -> pa.Array:
    rows, columns = _match_known_terms(texts, terms.value)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), columns
    )


def _fit_shard(
    positives: pa.Array, shard: pa.Table, num_terms: int, prior: float, sparsity: float
) -> pa.Table:
    """Fit one shard and return its weights and bias scaled by its row count, followed by that count."""
    feature_arrays = [positives, shard.sort_by("mark")["features"].combine_chunks()]
    rows = parent_indices(
        lengths_to_offsets(
            np.concatenate(
                [features.value_lengths().to_numpy() for features in feature_arrays]
            )
        )
    )
    columns = np.concatenate(
        [features.flatten().to_numpy() for features in feature_arrays]
    ).astype(np.int64)
    is_positive = np.arange(len(positives) + len(shard)) < len(positives)
    l1_penalty = sparsity * prior / len(positives)
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        keep_mask = rng.random(len(rows)) >= _HIDDEN_SHARE
        margins = weights[-1] + np.bincount(
            rows, weights[columns] * keep_mask, len(is_positive)
        )
        margin_grads = risk_gradients(margins, is_positive, prior)
        return np.append(
            np.bincount(columns, margin_grads[rows] * keep_mask, num_terms)
            + l1_penalty,
            margin_grads.sum(),
        )

    params = minimize_adam(
        compute_gradient,
        np.zeros(num_terms + 1),
        _STEPS,
        _RATE,
        floor=np.append(np.zeros(num_terms), -np.inf),
    )
    scaled_params = np.append(params, 1) * len(shard)
    return pa.table(
        {
            "term": np.flatnonzero(scaled_params),
            "amount": scaled_params[scaled_params != 0],
        }
    )


def fit_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    text_col: str = "text",
    max_examples: int = 20_000,
    min_evidence: float = 9.0,
    min_family_evidence: float = 2.5,
    sparsity: float = 0.03,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` toxic texts and all unlabelled texts, whose toxic fraction is ``prior``.

    Terms need a log-likelihood ratio of at least ``min_evidence`` and must occur in the toxic examples,
    which bounds the model size. Word families rarely occur by chance, so ``min_family_evidence`` is
    lower. ``sparsity`` is the L1 penalty per unit of weight, measured in toxic examples.

    Duplicate texts count once, and null texts are treated as empty. If either input is empty or the
    prior is 0, nothing can be learned and every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be from 0 to 1")
    set_default_arrow_batch_size(spark := toxic_df.sparkSession)
    positives_df = sample_examples(toxic_df, text_col, lit(True), max_examples)
    hashed_df = unlabelled_df.select(
        valid_utf8_or_empty(text_col).alias("text")
    ).withColumn("mark", xxhash64("text"))
    num_shards = -(-hashed_df.count() // TEXTS_PER_SHARD)
    if not prior or not num_shards or positives_df.isEmpty():
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)
    terms = _select_discriminative_terms(
        positives_df, hashed_df, prior, min_evidence, min_family_evidence
    )
    featurize = partial(_encode_term_ids, share(spark, terms))
    num_terms = len(terms)
    broadcast_positives = share(
        spark, collect_features(positives_df, featurize, "array<int>")["features"]
    )

    features_df = with_arrow_columns(
        hashed_df,
        [col("text")],
        lambda texts: [featurize(texts)],
        "features array<int>",
    )
    sharded_df = (
        features_df.select("mark", "features")
        .distinct()
        .withColumn("shard", pmod("mark", lit(num_shards)))
    )
    shard_params_df = (
        sharded_df.repartition(
            compute_num_partitions(spark, 2 * num_shards, 1), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(
                broadcast_positives.value, shard, num_terms, prior, sparsity
            ),
            "term long, amount double",
        )
    )
    weight_sums, (bias_sum, num_texts) = np.split(
        _sum_by_term(shard_params_df, num_terms + 2), [num_terms]
    )
    nonzero_ids = np.flatnonzero(weight_sums)
    return ToxicityModel(
        terms.take(nonzero_ids),
        weight_sums[nonzero_ids] / num_texts,
        bias_sum / num_texts,
        int(num_texts),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Score each full text, adding or replacing the ``score`` and ``predicted`` (1 = toxic) columns.

    Null or empty texts contain no terms and get the model's lowest score. Identical texts get the same score.
    """
    broadcast_model = share(docs.sparkSession, model)
    return add_scores(docs, text_col, lambda texts: broadcast_model.value.scores(texts))
