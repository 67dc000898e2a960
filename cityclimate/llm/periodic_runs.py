"""Detect and collapse periodic runs (tandem repeats) in text, such as a phrase repeated many times in a row.

1. Every word in a run occurs at least once per repeat. Each segment, initially the whole text, is split at
   words that occur in it fewer than ``min_repeats`` times. This can make other words rare, so splitting
   repeats until convergence. It prunes almost all ordinary prose.
2. The remaining segments are scanned at every lag. A run of period ``q`` has ``q`` consecutive words that equal
   the word ``q`` positions later, so probing every ``q``-th word finds it: ``m log m`` probes for ``m`` words.

Each text is processed within its partition, so there is no shuffle. Words are compared exactly, not by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cityclimate.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from cityclimate.llm.tasks import with_arrow_columns, text_or_empty
from cityclimate.llm.words import Words, split_words

# Cap the split iterations, since adversarial input may lose only a few words in each. Segments that have
# not converged by this depth are scanned as is, which finds the same runs.
_SPLIT_DEPTH = 64


@dataclass(frozen=True)
class RunThresholds:
    """Minimum run size: a run must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 12
    min_repeats: int = 2

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")


def _group_sizes(is_start: np.ndarray) -> np.ndarray:
    """Return the sizes of consecutive groups, given a mask of each group's first element."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def split_at_rare_words(
    words: Words, rule: RunThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of segments of ``words.ids`` that may contain a run. Segments never span texts."""
    starts = words.offsets[:-1].astype(np.int64)
    lengths = np.diff(words.offsets).astype(np.int64)
    # Sort by (word, position) so a word's occurrences within a segment stay adjacent after any split.
    sorted_keys = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
    segment_ids = parent_indices(words.offsets)
    converged = []
    for _ in range(_SPLIT_DEPTH):
        if not len(starts):
            break
        positions = sorted_keys & 0xFFFFFFFF
        counts = _group_sizes(
            run_start_mask(sorted_keys - positions + segment_ids[positions])
        )
        rare_positions = np.sort(
            positions[np.repeat(counts < rule.min_repeats, counts)]
        )
        is_split = np.bincount(segment_ids[rare_positions], minlength=len(starts)) > 0
        converged.append(
            np.array([starts, lengths])[:, ~is_split & (lengths >= rule.min_words)]
        )

        ends = np.sort(np.concatenate([(starts + lengths)[is_split], rare_positions]))
        starts = np.sort(np.concatenate([starts[is_split], rare_positions + 1]))
        is_long = ends - starts >= max(rule.min_words, rule.min_repeats)
        starts, lengths = starts[is_long], (ends - starts)[is_long]
        segment_ids[positions] = -1
        segment_ids[concat_ranges(starts, lengths)] = parent_indices(
            lengths_to_offsets(lengths)
        )
        sorted_keys = sorted_keys[segment_ids[positions] >= 0]
    starts, lengths = np.hstack([*converged, [starts, lengths]])
    return starts, lengths


class _CommonExtensionIndex:
    """Longest common extension (LCE) index, built by ranking blocks of 1, 2, 4, ... symbols (prefix doubling).

    The first and last symbols must be unique sentinels, so that no match extends to either end.
    """

    def __init__(self, symbols: np.ndarray):
        self._names = []
        while True:
            unique_symbols, ranks = np.unique(symbols, return_inverse=True)
            if len(unique_symbols) == len(symbols):
                break
            width = 1 << len(self._names)
            self._names.append(ranks.astype(np.int32))
            symbols = ranks[:-width] * len(unique_symbols) + ranks[width:]

    def around(
        self, positions: np.ndarray, lags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the maximal span around each position that matches the symbols one lag later."""
        starts, ends = positions.copy(), positions.copy()
        for level, ranks in reversed(list(enumerate(self._names))):
            rank_at = partial(ranks.take, mode="clip")
            width = 1 << level
            ends += (
                width
                * (rank_at(ends) == rank_at(ends + lags))
                * (ends + lags < len(ranks))
            )
            starts -= (
                width
                * (rank_at(starts - width) == rank_at(starts - width + lags))
                * (starts >= width)
            )
        return starts, ends


def _generate_probes(
    starts: np.ndarray, lengths: np.ndarray, rule: RunThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every ``lag``-th position of each segment with its lag. Each lag doubling adds about one probe per word."""
    max_lags = lengths // rule.min_repeats
    for min_lag in (
        1 << power for power in range(int(max_lags.max(initial=0)).bit_length())
    ):
        lag_counts = np.clip(max_lags - min_lag + 1, 0, min_lag)
        segment_ids = parent_indices(lengths_to_offsets(lag_counts))
        lags = concat_ranges(np.full(len(lag_counts), min_lag), lag_counts)
        steps = (lengths[segment_ids] - 1) // lags
        probe_lags = np.repeat(lags, steps)
        yield np.repeat(starts[segment_ids], steps) + concat_ranges(
            np.zeros_like(steps), steps
        ) * probe_lags, probe_lags


def scan_lags(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rule: RunThresholds
) -> np.ndarray:
    """Find runs in the given segments of ``ids``. Return three rows (start, length, period), sorted by start and period."""
    # Concatenate the segments with a unique sentinel on either side of each.
    offsets = lengths_to_offsets(lengths + 1) + 1
    source_indices = np.full(offsets[-1], -1)
    source_indices[concat_ranges(offsets[:-1], lengths)] = concat_ranges(
        starts, lengths
    )
    symbols = -1 - np.arange(len(source_indices))
    symbols[source_indices >= 0] = ids[source_indices[source_indices >= 0]]

    lce_index = _CommonExtensionIndex(symbols)
    run_batches = [np.zeros((3, 0), np.int64)]
    for positions, lags in _generate_probes(offsets[:-1], lengths, rule):
        is_match = symbols[positions] == symbols[positions + lags]
        lags = lags[is_match]
        match_starts, match_ends = lce_index.around(positions[is_match], lags)
        sizes = match_ends + lags - match_starts
        is_run = (sizes >= np.maximum(rule.min_words, rule.min_repeats * lags)) & (
            run_start_mask(match_starts) | run_start_mask(lags)
        )
        run_batches.append(
            np.array([source_indices[match_starts], sizes, lags])[:, is_run]
        )
    runs = np.hstack(run_batches)
    # Deduplicate runs found again at multiples of their period. For equal starts, the longer run has the longer period.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_start_mask(runs[0]) | run_start_mask(runs[1])]


def _find_and_collapse_runs(
    rule: RunThresholds, texts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    words = split_words(texts)
    starts, lengths, periods = scan_lags(
        words.ids, *split_at_rare_words(words, rule), rule
    )
    run_offsets = np.searchsorted(starts, words.offsets)
    fields = [starts - words.offsets[parent_indices(run_offsets)], lengths, periods]
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )

    coverage_deltas = np.zeros(len(words.ids) + 1, np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    retained_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    retained_words = pa.ListArray.from_arrays(
        np.searchsorted(retained_indices, words.offsets),
        words.vocabulary.take(words.ids[retained_indices]),
    )
    return runs, pc.binary_join(retained_words, " ")


def collapse_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds(), text_col: str = "text"
) -> DataFrame:
    """Add ``runs`` (the periodic runs in the full text) and ``collapsed`` (the text with each run cut to one period).

    A run is a span of words that cannot be extended in either direction under its smallest ``period``. Runs have
    a 0-based ``start`` and a ``length`` in words, are sorted by start and then period, and may overlap or nest.
    ``collapsed`` drops each run's words after its first period and joins the rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. All rows are kept, including duplicates,
    and existing columns with these names are overwritten. A task needs about 200 bytes per word of its longest text.
    """
    schema = (
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return with_arrow_columns(
        docs, [text_or_empty(text_col)], partial(_find_and_collapse_runs, rule), schema
    )
