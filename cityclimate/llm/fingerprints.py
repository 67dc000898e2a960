"""Text fingerprints and containment scores based on content-defined chunking.

A rolling gear hash over the last 32 bytes determines chunk boundaries, so an insertion affects only
nearby boundaries. Chunk sizes are normalised as in FastCDC (Xia et al., 2016): the boundary threshold
is strict before the target chunk size and loose after it.

A fingerprint is the sorted set of a text's chunks, each encoded as 16 hex digits: 12 for the chunk's
digest and 4 for its length in bytes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cityclimate.llm.arrays import mix64, string_bytes
from cityclimate.llm.tasks import with_arrow_columns, text_or_empty

_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint32)
_GEAR_WINDOW = 32
_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Boundaries are ``2 ** normalisation`` times less likely before ``usual``, more likely after."""

    smallest: int = 32
    usual: int = 48
    largest: int = 256
    normalisation: int = 1

    def __post_init__(self):
        # A minimum size of one hash window keeps boundaries independent of the previous text's bytes.
        if (
            not _GEAR_WINDOW
            <= self.smallest
            < self.usual
            <= self.largest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must ascend from {_GEAR_WINDOW} to at most {_LENGTH_MASK}"
            )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash ``hash = 2 * hash + gear[byte]`` after each byte by window doubling."""
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunk_sets(texts: pa.Array, chunking: ChunkingConfig) -> list[set[int]]:
    """Return each text's set of chunk digests, with the chunk length packed into the low bits."""
    data, offsets = string_bytes(texts)
    hashes = gear_hashes(data)
    content = data.tobytes()
    threshold = (1 << 32) // (chunking.usual - chunking.smallest)
    find_strict_boundary = (hashes < threshold >> chunking.normalisation).tobytes().find
    find_loose_boundary = (hashes < threshold << chunking.normalisation).tobytes().find
    min_size = chunking.smallest
    target_size = chunking.usual
    max_size = chunking.largest
    chunks_by_text = []
    for start, end in pairwise(offsets.tolist()):
        chunks = set()
        while start < end:
            boundary = (
                find_strict_boundary(1, start + min_size - 1, start + target_size) + 1
            )
            boundary = min(
                boundary
                or find_loose_boundary(1, start + target_size, start + max_size) + 1
                or start + max_size,
                end,
            )
            chunks.add(
                xxhash.xxh3_64_intdigest(content[start:boundary]) & ~_LENGTH_MASK
                | boundary - start
            )
            start = boundary
        chunks_by_text.append(chunks)
    return chunks_by_text


def _encode_fingerprint(chunks: set[int]) -> str:
    return np.array(sorted(chunks), ">u8").tobytes().hex()


def _decode_fingerprint(fingerprint: str) -> set[int]:
    return set(np.frombuffer(bytes.fromhex(fingerprint), ">u8").tolist())


def _compute_containment(chunks: set[int], others: set[int]) -> float:
    if not chunks:
        return float(not others)
    shared_bytes = sum(chunk & _LENGTH_MASK for chunk in chunks & others)
    return (
        shared_bytes / sum(chunk & _LENGTH_MASK for chunk in chunks)
        if shared_bytes
        else 0.0
    )


def add_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    against: Mapping[str, str] | None = None,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add the ``fingerprint`` of each full text and optionally compare it with other text columns in the same row.

    For each ``name: column`` entry in ``against``, also add ``<name>_fingerprint`` and
    ``near_<name>``, the containment of the text in that column (see ``add_containment``).

    Null or empty text has an empty fingerprint, and identical texts have identical fingerprints. All rows
    are kept, including duplicates, and existing columns with the same names are overwritten.
    """
    against = against or {}

    def fingerprint_batch(*texts: pa.Array) -> list[list]:
        text_chunks = chunk_sets(texts[0], chunking)
        columns = [list(map(_encode_fingerprint, text_chunks))]
        for other_chunks in (chunk_sets(column, chunking) for column in texts[1:]):
            columns += [
                list(map(_encode_fingerprint, other_chunks)),
                list(map(_compute_containment, text_chunks, other_chunks)),
            ]
        return columns

    schema = [
        "fingerprint string",
        *(f"{name}_fingerprint string, near_{name} double" for name in against),
    ]
    return with_arrow_columns(
        docs,
        [text_or_empty(column) for column in (text_col, *against.values())],
        fingerprint_batch,
        ", ".join(schema),
    )


def add_containment(pairs: DataFrame, part_col: str, whole_col: str) -> DataFrame:
    """Add ``containment``: the length-weighted fraction of chunks in fingerprint ``part_col`` also in ``whole_col``.

    Null fingerprints are treated as empty. An empty fingerprint scores 1 against another empty one and 0 otherwise.
    """

    def compare_fingerprints(parts: pa.Array, wholes: pa.Array) -> list[list]:
        return [
            list(
                map(
                    _compute_containment,
                    map(_decode_fingerprint, parts.to_pylist()),
                    map(_decode_fingerprint, wholes.to_pylist()),
                )
            )
        ]

    return with_arrow_columns(
        pairs,
        [text_or_empty(part_col), text_or_empty(whole_col)],
        compare_fingerprints,
        "containment double",
    )
