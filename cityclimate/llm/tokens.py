"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cityclimate.llm.arrays import lengths_to_offsets, string_bytes
from cityclimate.llm.words import split_words

ID_TYPE = np.dtype("<u4")

# Each worker caches the token ids of about this many words, using roughly 150 MB.
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_LINE = 64
_SEPARATOR = "~"
_PROBE_TEXT = " It's  one\tprobe,\r\nof 2 lines.\x0b\x0c"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes batches of texts without adding special tokens. The vocabulary ships with it to the executors.

    A tokenizer that discards whitespace encodes each word independently. In that case each distinct
    word is encoded only once, which produces the same ids several times faster.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Texts must not be null."""
        if not self._is_wordwise:
            return self._encode_whole(texts.to_pylist())
        words = split_words(texts)
        id_bytes, offsets = string_bytes(
            self._look_up(words.vocabulary.to_numpy(zero_copy_only=False)).take(
                words.ids
            )
        )
        return id_bytes.view(ID_TYPE), offsets[words.offsets] // ID_TYPE.itemsize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        return np.array_equal(
            self._encode_whole([_PROBE_TEXT])[0],
            self._encode_whole(_PROBE_TEXT.split())[0],
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids as bytes.

        Words are batched into lines with a separator after each. If the separator is not a single
        token or its id occurs within a word, fall back to encoding the words individually.
        """
        separator_ids = self._encode_whole([_SEPARATOR])[0]
        delimiter = f" {_SEPARATOR} "
        ids, _ = self._encode_whole(
            [
                delimiter.join(line) + delimiter
                for line in batched(words, _WORDS_PER_LINE)
            ]
        )
        offsets, separator_size = (
            np.append(0, np.flatnonzero(np.isin(ids, separator_ids)) + 1),
            ID_TYPE.itemsize,
        )
        if len(separator_ids) != 1 or len(offsets) != len(words) + 1:
            (ids, offsets), separator_size = self._encode_whole(words), 0
        id_bytes = ids.tobytes()
        return [
            id_bytes[start : end - separator_size]
            for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
        ]

    def _look_up(self, words: np.ndarray) -> pa.Array:
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        is_cache_miss = np.equal(encoded, None)
        encoded[is_cache_miss] = np.fromiter(
            self._encode_words(words[is_cache_miss].tolist()), object
        )
        if len(self._known) < _REMEMBERED_WORDS:
            self._known.update(zip(words[is_cache_miss], encoded[is_cache_miss]))
        else:
            self._known = dict(zip(words, encoded))
        return pa.array(encoded, pa.large_binary())
