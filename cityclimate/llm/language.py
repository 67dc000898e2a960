"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

A word's features are its spelling, its prefixes and suffixes, its byte n-grams and its language in
a lexicon. Transition weights between adjacent words are learned jointly with the feature weights.
Documents have only one label each, so code-switched training sequences are built by concatenating
short runs of words from different documents. The runs cover every sampled text in full.
"""

from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cityclimate.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    string_bytes,
)
from cityclimate.llm.crf import Posterior
from cityclimate.llm.examples import collect_features, sample_examples
from cityclimate.llm.fitting import minimize_adam
from cityclimate.llm.tasks import with_arrow_columns, share, valid_utf8_or_empty
from cityclimate.llm.words import Words, hash_strings, split_words

UNDETERMINED = "und"

_FEATURE_BITS = 17
_AFFIX_BYTES, _GRAM_BYTES = (1, 2, 3, 4), (2, 4)
_LEXICON_MIN_COUNT = 3
_RUN_WORDS = 14
_RUNS_PER_CHAIN = 4
_RUNS_PER_BATCH = 4_000
_STEPS, _RATE, _DECAY = 40, 0.1, 1.0


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words and strip non-letters, which can leave some words empty."""
    words = split_words(texts)
    return words.respelled(
        pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"\PL+", ""))
    )


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` and the index of the language in which each occurs most often."""

    words: pa.Array
    languages: np.ndarray

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return the language index of each word, or -1 if it is not in the lexicon."""
        return np.append(self.languages, -1)[
            pc.index_in(words, self.words).fill_null(-1).to_numpy()
        ]


class WordFeatures:
    """Hashed features for a vocabulary of distinct, non-empty words."""

    def __init__(self, words: pa.Array, lexicon: Lexicon):
        data, self._offsets = string_bytes(words)
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        self._owners = parent_indices(self._offsets)
        # Take a four-byte sliding window at each position, masking out bytes past the end of the word.
        windows = np.ndarray(
            len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=1
        )
        masks = (1 << 8 * np.arange(5)) - 1
        windows = (
            windows & masks[np.minimum(ends[self._owners] - np.arange(len(data)), 4)]
        )
        word_features = [hash_strings(words), lexicon.look_up(words)]
        word_features += [windows[starts] & masks[size] for size in _AFFIX_BYTES]
        word_features += [
            windows[np.maximum(ends - size, starts)] for size in _AFFIX_BYTES
        ]
        all_features = [
            *word_features,
            *(windows & masks[size] for size in _GRAM_BYTES),
        ]
        slots = [
            (
                (values.astype(np.uint64) + salt) * GOLDEN_GAMMA >> 64 - _FEATURE_BITS
            ).view(np.int64)
            for values, salt in zip(all_features, mix64(np.arange(len(all_features))))
        ]
        self._word_slots = slots[: len(word_features)]
        self._gram_slots = slots[len(word_features) :]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores: the sum of each word's feature weights, per language."""
        word_scores = sum(weights.take(slots, axis=0) for slots in self._word_slots)
        ngram_scores = sum(weights.take(slots, axis=0) for slots in self._gram_slots)
        return word_scores + np.add.reduceat(ngram_scores, self._offsets[:-1])

    def spread(self, gradients: np.ndarray) -> np.ndarray:
        """Accumulate per-word gradients into per-feature gradients."""
        slots = np.concatenate([*self._word_slots, *self._gram_slots])
        values = np.concatenate(
            [gradients] * len(self._word_slots)
            + [gradients[self._owners]] * len(self._gram_slots)
        )
        return np.bincount(slots, values, 1 << _FEATURE_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, with their feature ``weights`` and the ``transitions`` between them."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return the predicted language, score and language segments of each text."""
        language_names = pa.array([*self.languages, UNDETERMINED])
        all_words = _normalize_words(texts)
        words = all_words.without_empty()
        emissions = (
            WordFeatures(words.vocabulary, self.lexicon)
            .scores(self.weights)
            .take(words.ids, axis=0)
        )
        marginals = Posterior(emissions, words.offsets, self.transitions).marginals()

        text_indices = parent_indices(words.offsets)
        word_counts = np.diff(words.offsets)
        proportions = np.array(
            [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
        ) / np.maximum(word_counts, 1)
        predictions = np.where(
            word_counts > 0, proportions.argmax(axis=0), len(self.languages)
        )

        labels = marginals.argmax(axis=1)
        segment_starts = np.flatnonzero(
            run_start_mask(labels) | run_start_mask(text_indices)
        )
        first_words = (
            np.flatnonzero(all_words.is_written())[segment_starts]
            - all_words.offsets[text_indices[segment_starts]]
        )
        segments = pa.StructArray.from_arrays(
            [first_words, language_names.take(labels[segment_starts])],
            ["first_word", "lang"],
        )
        segments = pa.ListArray.from_arrays(
            np.searchsorted(segment_starts, words.offsets), segments
        )
        return (
            language_names.take(predictions),
            proportions.max(axis=0).clip(0, 1),
            segments,
        )


def _build_training_sequences(texts: pa.Array) -> pa.Array:
    """Split the normalized words of each text into runs of at most ``_RUN_WORDS`` words."""
    words = _normalize_words(texts).without_empty()
    run_counts = -(-np.diff(words.offsets) // _RUN_WORDS)
    starts = (
        np.repeat(words.offsets[:-1], run_counts)
        + concat_ranges(np.zeros_like(run_counts), run_counts) * _RUN_WORDS
    )
    runs = pa.ListArray.from_arrays(
        np.append(starts, len(words.ids)), words.vocabulary.take(words.ids)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(run_counts), pc.binary_join(runs, " ")
    )


def _count_word_labels(words: Words, labels: np.ndarray, num_states: int) -> np.ndarray:
    """Count the occurrences of each distinct word under each label, given one label per run."""
    flat_indices = words.ids.astype(np.int64) * num_states + np.repeat(
        labels, np.diff(words.offsets)
    )
    return np.bincount(
        flat_indices, minlength=len(words.vocabulary) * num_states
    ).reshape(-1, num_states)


def _slopes(
    runs: pa.Array, labels: np.ndarray, lexicon: Lexicon, weights: np.ndarray
) -> np.ndarray:
    """Compute the loss gradient on chains of concatenated runs. The first rows of ``weights`` are the transition matrix."""
    words = split_words(runs)
    num_states = weights.shape[1]
    features = WordFeatures(words.vocabulary, lexicon)
    chain_offsets = np.append(words.offsets[:-1:_RUNS_PER_CHAIN], len(words.ids))
    word_labels = np.repeat(labels, np.diff(words.offsets))
    non_initial = np.flatnonzero(~run_start_mask(parent_indices(chain_offsets)))
    transition_counts = np.bincount(
        word_labels[non_initial - 1] * num_states + word_labels[non_initial],
        minlength=num_states**2,
    ).reshape(num_states, num_states)
    posterior = Posterior(
        features.scores(weights[num_states:]).take(words.ids, axis=0),
        chain_offsets,
        weights[:num_states],
    )
    expected_counts = [
        np.bincount(words.ids, column, len(words.vocabulary))
        for column in posterior.marginals().T
    ]
    feature_gradients = np.column_stack(
        [
            features.spread(residual)
            for residual in expected_counts
            - _count_word_labels(words, labels, num_states).T
        ]
    )
    return np.vstack(
        [posterior.expected_transitions() - transition_counts, feature_gradients],
        dtype=np.float32,
    )


def _train(
    runs: pa.Array, labels: np.ndarray, languages: tuple[str, ...]
) -> LanguageModel:
    """Maximize the likelihood of the runs' ``labels`` under a Gaussian prior, using whole epochs of mini-batches."""
    words = split_words(runs)
    num_states = len(languages)
    label_counts = _count_word_labels(words, labels, num_states)
    frequent_ids = np.flatnonzero(label_counts.sum(axis=1) >= _LEXICON_MIN_COUNT)
    lexicon = Lexicon(
        words.vocabulary.take(frequent_ids), label_counts[frequent_ids].argmax(axis=1)
    )
    num_batches = -(-len(runs) // _RUNS_PER_BATCH)
    batches = cycle(
        np.array_split(np.random.default_rng(0).permutation(len(runs)), num_batches)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        batch = next(batches)
        return (
            _slopes(runs.take(batch), labels[batch], lexicon, weights)
            + _DECAY / num_batches * weights
        )

    initial_weights = np.zeros(
        (num_states + (1 << _FEATURE_BITS), num_states), np.float32
    )
    weights = minimize_adam(
        compute_gradient,
        initial_weights,
        -(-_STEPS // num_batches) * num_batches,
        _RATE,
    )
    return LanguageModel(languages, lexicon, weights[num_states:], weights[:num_states])


def fit_languages(
    labeled_docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    max_examples: int = 4_000,
) -> LanguageModel:
    """Fit a model on all words of at most ``max_examples`` distinct texts, roughly balanced across languages.

    Rows with a null label or no letters are ignored. If no rows remain, the model contains
    only the language ``und``. The model size is about half a megabyte per language.
    """
    examples = sample_examples(
        labeled_docs,
        text_col,
        col(label_col).cast("string"),
        max_examples,
        balanced=True,
    )
    sample = collect_features(examples, _build_training_sequences, "array<string>")
    runs = sample["features"].flatten()
    if not len(runs):
        return _train(pa.array([UNDETERMINED]), np.zeros(1, int), (UNDETERMINED,))
    run_languages = (
        sample["label"]
        .take(sample["features"].value_parent_indices())
        .to_numpy(zero_copy_only=False)
    )
    languages, labels = np.unique(run_languages, return_inverse=True)
    return _train(runs, labels, tuple(languages))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Label every word of each text, and add ``lang_pred``, ``score`` and ``segments``.

    ``lang_pred`` is the language with the largest expected proportion of words, and ``score`` is that
    proportion. Ties go to the first language in code point order. ``segments`` lists the zero-based
    ``first_word`` and the ``lang`` of each single-language span. A text that is null or has no letters
    gets ``und``, a score of 0 and no segments. All rows are kept, including duplicates, and existing
    columns with these names are overwritten.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double, segments array<struct<first_word: long, lang: string>>"
    return with_arrow_columns(
        docs,
        [valid_utf8_or_empty(text_col)],
        lambda texts: shared_model.value.identify(texts),
        schema,
    )
