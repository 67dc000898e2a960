"""Score document quality with a k-nearest-neighbours (kNN) classifier.

Features are hashed counts of words and word forms: case, trailing punctuation, length, and whether
a word repeats the previous one. Latent semantic analysis (LSA) reduces these counts to a short vector.
The training vectors are broadcast, and neighbours are found by exact brute-force search.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cityclimate.llm.arrays import parent_indices, run_start_mask, mix64, string_bytes
from cityclimate.llm.examples import add_scores, collect_features, sample_examples
from cityclimate.llm.tasks import share
from cityclimate.llm.words import hash_strings, split_words

# Feature hashing dimensions. Word columns come first, followed by word-form columns.
WORD_COLUMNS, FORM_COLUMNS = 768, 256
_NUM_FEATURES = WORD_COLUMNS + FORM_COLUMNS

_FORM_PREDICATES = (
    pc.utf8_is_lower,
    pc.utf8_is_upper,
    pc.utf8_is_title,
    pc.utf8_is_alpha,
    pc.utf8_is_numeric,
)
_PUNCTUATION = np.array(
    [0 if code > 127 or chr(code).isalnum() else code for code in range(256)]
)

# Number of documents compared with the training vectors per matrix multiplication.
_BLOCK_ROWS = 256


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the hashed term-frequency matrix, with one row per text."""
    words = split_words(texts)
    data, offsets = string_bytes(words.vocabulary)
    shapes = _PUNCTUATION[data[offsets[1:] - 1]]
    for predicate in _FORM_PREDICATES:
        shapes = 2 * shapes + predicate(words.vocabulary).to_numpy(zero_copy_only=False)
    length_buckets = np.frexp(np.diff(offsets))[1]
    # The last column is reserved for consecutive duplicate words.
    form_columns = [
        WORD_COLUMNS + mix64(form) % (FORM_COLUMNS - 1)
        for form in (2 * shapes, 2 * length_buckets + 1)
    ]
    word_columns = hash_strings(pc.utf8_lower(words.vocabulary)) % WORD_COLUMNS

    row_starts = parent_indices(words.offsets) * _NUM_FEATURES
    flat_indices = [
        row_starts + columns.astype(np.int64)[words.ids]
        for columns in (word_columns, *form_columns)
    ]
    flat_indices.append(
        row_starts[~(run_start_mask(words.ids) | run_start_mask(row_starts))]
        + _NUM_FEATURES
        - 1
    )
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
    )
    return counts.astype(np.float32).reshape(len(texts), _NUM_FEATURES)


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return sqrt(TF) * IDF, normalizing word and form features separately so both groups have equal weight."""
    return np.hstack(
        [
            _normalize_rows(group)
            for group in np.hsplit(np.sqrt(counts) * idf, [WORD_COLUMNS])
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """kNN model: IDF weights (``rarity``), the LSA ``basis``, and the training ``vectors`` and ``labels``."""

    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalized embedding of each text, or a zero vector if it has no words."""
        return _normalize_rows(
            _compute_tfidf(term_counts(texts), self.rarity) @ self.basis
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        vectors = self.embed(texts)
        scores = np.zeros(len(texts))
        if not len(self.labels):
            return scores
        kth = -min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors), _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            # The tolerance includes all tied neighbours despite floating-point rounding.
            cutoff = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12, 0
            )
            rows, columns = np.nonzero(similarities > cutoff)
            weights = similarities[rows, columns]
            positive_weight, total_weight = (
                np.bincount(rows, values, len(similarities))
                for values in (weights * self.labels[columns], weights)
            )
            scores[start : start + _BLOCK_ROWS] = positive_weight / np.maximum(
                total_weight, 1e-300
            )
        return scores


def fit_quality(
    labelled: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    max_examples: int = 6_000,
    dimensions: int = 48,
    neighbours: int = 5,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` distinct labelled texts. A label of 1 or true means high quality.

    ``max_examples`` also bounds the broadcast size, at ``8 * dimensions`` bytes per example. Rows with a null
    label are dropped, null text is treated as empty, and a text with both labels is an example of each class.
    """
    examples = sample_examples(
        labelled, text_col, col(label_col).cast("boolean"), max_examples
    )
    sample = collect_features(
        examples, lambda texts: [row.tobytes() for row in term_counts(texts)], "binary"
    )
    counts = (
        string_bytes(sample["features"])[0].view(np.float32).reshape(-1, _NUM_FEATURES)
    )
    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tfidf = _compute_tfidf(counts, idf)
    # The right singular vectors of the TF-IDF matrix are the eigenvectors of its Gram matrix.
    basis = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))[1][:, ::-1][
        :, : min(dimensions, len(counts))
    ].copy()
    labels = sample["label"].to_numpy(zero_copy_only=False)
    return QualityModel(idf, basis, _normalize_rows(tfidf @ basis), labels, neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Score each full text, adding or overwriting the ``score`` and ``predicted`` (1 = high quality) columns.

    All examples tied with the k-th nearest neighbour are included. A text with no similar example,
    such as a null or empty one, scores 0. If the model has no training examples, every text scores 0.
    """
    shared_model = share(docs.sparkSession, model)
    return add_scores(docs, text_col, lambda texts: shared_model.value.scores(texts))
