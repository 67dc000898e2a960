"""Shingling, PartEnum signatures (Arasu, Ganti and Kaushik, 2006), and exact Jaccard similarity.

The Hamming distance between two sets with Jaccard similarity ``t`` is at most ``(1 - t) / t`` times
the size of the smaller set. They are matched in the smaller set's size band. Each band splits the
shingle hash space into parts, and each part into cells. A signature hashes a set's shingles in all
but one cell of a part, and every such subset of cells is enumerated. Changing all signatures of a part
takes two differences, and there are more parts than differences, so similar sets share a signature.

The extra parts allow prefix filtering, which drops the least selective signatures: those that are empty
or contain only boilerplate. All sets use the same ranking, and each keeps the shortest prefix that cannot
change entirely within its maximum distance. Both sets therefore keep their top-ranked shared signature.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityclimate.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    mix64,
    string_bytes,
)
from cityclimate.llm.words import hash_strings, split_words

CELLS_PER_PART = 3

# Number of leading hash bits used to index the common-shingle lookup table.
_COMMON_TABLE_BITS = 23

# Number of shingle columns per dense matrix multiplication when comparing sets.
_COLUMNS_PER_PRODUCT = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words becomes a single shingle. A text with no words has no shingles.
    """
    words = split_words(pc.ascii_lower(texts))
    text_indices = parent_indices(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_hashes = np.zeros(len(text_indices) + (len(texts) + 1) * width, np.uint64)
    padded_hashes[np.arange(len(text_indices)) + text_indices * width] = hash_strings(
        words.vocabulary
    )[words.ids]
    shingles = np.zeros(len(padded_hashes) - width, np.uint64)
    for offset in range(width):
        shingles = (shingles ^ shingles >> 32) * GOLDEN_GAMMA + padded_hashes[
            offset : offset + len(shingles)
        ]
    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + np.arange(len(texts)) * width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def build_common_shingle_table(shingles: np.ndarray) -> np.ndarray:
    """Build the lookup table that flags the given shingles as common for ``PartEnum``."""
    is_common = np.zeros(1 << _COMMON_TABLE_BITS, bool)
    is_common[shingles.view(np.uint64) >> 64 - _COMMON_TABLE_BITS] = True
    return is_common


@dataclass(frozen=True)
class PartEnum:
    """Signature generator for a Jaccard ``threshold``. The ``common`` table affects performance, never results."""

    threshold: Fraction
    common: np.ndarray

    def differences(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and any similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signatures of a non-empty set. Band ``b`` covers set sizes with bit length ``b``."""
        size = len(shingles)
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        # Prefix sums of the hashes and their weights. One rare shingle outweighs all common ones.
        prefix_sums = np.zeros((2, size + 1), np.uint64)
        prefix_sums[0, 1:] = shingles
        prefix_sums[1, 1:] = np.where(
            self.common[shingles >> 64 - _COMMON_TABLE_BITS], 1, 1 << 32
        )
        prefix_sums = prefix_sums.cumsum(axis=1)
        bands = range(min_match_size.bit_length(), size.bit_length() + 1)
        return np.concatenate(
            [self._band_signatures(shingles, prefix_sums, band) for band in bands]
        )

    def _band_signatures(
        self, shingles: np.ndarray, prefix_sums: np.ndarray, band: int
    ) -> np.ndarray:
        max_size = (1 << band) - 1
        num_parts = self.differences(max_size) + 1
        cells = np.arange(num_parts * CELLS_PER_PART, dtype=np.uint64)
        bounds = np.append(
            shingles.searchsorted(cells * np.uint64((1 << 64) // len(cells))),
            len(shingles),
        )
        cell_sums = (prefix_sums[:, bounds[1:]] - prefix_sums[:, bounds[:-1]]).reshape(
            2, num_parts, CELLS_PER_PART
        )
        hash_sums, weights = (cell_sums.sum(axis=2, keepdims=True) - cell_sums).reshape(
            2, -1
        )
        signatures = hash_sums + mix64(cells << 8 | band)

        order = np.lexsort((signatures, ~weights))
        ranks = order.argsort().reshape(num_parts, CELLS_PER_PART)
        # Changing a part's top-ranked signature takes one difference; changing all its signatures takes two.
        cutoff_ranks = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))
        return signatures[
            order[: cutoff_ranks[self.differences(min(len(shingles), max_size))] + 1]
        ]


def pairwise_jaccard(sets: pa.ChunkedArray, threshold: Fraction) -> np.ndarray:
    """Return the Jaccard matrix of a few hundred sets given as raw bytes, zeroing values below ``threshold``."""
    data, offsets = string_bytes(sets.combine_chunks())
    shingles = data.view(np.uint64)
    sizes = np.diff(offsets) // 8
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = parent_indices(lengths_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_PRODUCT)), len(rows)]
    ):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    unions = sizes[:, None] + sizes - intersections
    return np.where(
        intersections * threshold.denominator >= unions * threshold.numerator,
        intersections / unions,
        0,
    )
