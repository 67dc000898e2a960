"""Fixed-length sliding token windows and their anchors (minimizers).

A window's anchor is the position of its k-gram with the smallest hash. The choice depends only on
the window's content, so identical windows have their anchors at the same offset. Adjacent windows
usually share an anchor, so the suffixes starting at anchors form a sparse sample that still
detects every duplicate window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from cityclimate.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64

# Anchors for long texts are computed in blocks of this many windows.
_WINDOWS_PER_BLOCK = 1 << 17
_POSITION_BITS = np.uint64(0xFFFFFFFF)
_MULTIPLIERS = mix64(np.arange(32)) | np.uint64(1)


class Anchors(NamedTuple):
    """Runs of ``count`` windows starting at ``first`` that share an anchor at ``position`` with hash ``lead``."""

    first: np.ndarray
    count: np.ndarray
    position: np.ndarray
    lead: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` tokens. ``unit`` is ``bytes`` (UTF-8) or ``words`` (hashed to 64 bits)."""

    length: int
    unit: str

    def __post_init__(self):
        if self.length < 1 or self.unit not in ("bytes", "words"):
            raise ValueError("a window is a positive number of 'bytes' or 'words'")

    @property
    def token_bytes(self) -> int:
        """The size of one token in bytes."""
        return 1 if self.unit == "bytes" else 8

    @property
    def lead_doublings(self) -> int:
        """The base-2 logarithm of the anchor k-gram length. A k-gram spans about a third of a window."""
        return max(self.length // 3, 1).bit_length() - 1

    @property
    def reach(self) -> int:
        """The number of candidate anchor offsets in a window."""
        return self.length - (1 << self.lead_doublings) + 1

    def count(self, text: bytes) -> int:
        """Return the number of windows in ``text``."""
        return max(
            len(text if self.unit == "bytes" else text.split()) - self.length + 1, 0
        )

    def tokens(self, text: bytes) -> np.ndarray:
        """Tokenize ``text`` into bytes or word hashes."""
        if self.unit == "bytes":
            return np.frombuffer(text, np.uint8)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)

    def byte_spans(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token spans to start and end byte offsets in ``text``."""
        if self.unit == "bytes":
            return starts, ends
        padded = np.frombuffer(b" " + text + b" ", np.uint8)
        is_space = (padded == 0x20) | (0x09 <= padded) & (padded <= 0x0D)
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        return word_boundaries[2 * starts], word_boundaries[2 * ends - 1]

    def anchors(self, tokens: np.ndarray) -> Iterator[Anchors]:
        """Yield the anchors of all windows in order, one block at a time."""
        num_offsets = self.reach
        for block_start in range(0, len(tokens) - self.length + 1, _WINDOWS_PER_BLOCK):
            hashes = tokens[
                block_start : block_start + _WINDOWS_PER_BLOCK + self.length - 1
            ].astype(np.uint64)
            for level in range(self.lead_doublings):
                hashes = (
                    hashes[: -(1 << level)] * _MULTIPLIERS[level] + hashes[1 << level :]
                )
            minimizers = (hashes * GOLDEN_GAMMA & ~_POSITION_BITS) | np.arange(
                len(hashes), dtype=np.uint64
            )
            span = 1
            while span < num_offsets:
                step = min(span, num_offsets - span)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span += step
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            positions = (minimizers[run_starts] & _POSITION_BITS).astype(np.int64)
            run_lengths = np.append(run_starts[1:], len(minimizers)) - run_starts
            yield Anchors(
                block_start + run_starts,
                run_lengths,
                block_start + positions,
                hashes[positions].view(np.int64),
            )
