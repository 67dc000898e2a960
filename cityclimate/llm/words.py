"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text ``t`` has the words ``vocabulary[ids[offsets[t]:offsets[t + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement and deduplicate the resulting vocabulary."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.offsets
        )

    def is_written(self) -> np.ndarray:
        """Return a boolean mask of the non-empty words."""
        return (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.ids]

    def without_empty(self) -> "Words":
        """Return the words with empty strings removed."""
        empty_id = pc.index(self.vocabulary, "").as_py()
        if empty_id < 0:
            return self
        ids = self.ids[self.ids != empty_id]
        empty_positions = np.flatnonzero(self.ids == empty_id)
        vocabulary = pa.concat_arrays(
            [self.vocabulary[:empty_id], self.vocabulary[empty_id + 1 :]]
        )
        return Words(
            vocabulary,
            ids - (ids > empty_id),
            self.offsets - np.searchsorted(empty_positions, self.offsets),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words matching ``WORD_PATTERN``. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    ).without_empty()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
