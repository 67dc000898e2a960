"""Multikey quicksort (Bentley and Sedgewick, 1997) for a bucket of byte strings."""

from collections.abc import Sequence

import numpy as np

from cityclimate.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


def multikey_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each unsorted range is partitioned three ways around a pivot in its current column, and only the equal
    partition advances to the next column. Each iteration processes all unsorted ranges in one vectorized step.
    """
    num_rows, num_columns = keys.shape
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < num_columns)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        range_ids = parent_indices(lengths_to_offsets(sizes))
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class SortedStrings:
    """Sort ranks and the longest common prefix (LCP) array for a non-empty sequence of byte strings."""

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        width = 8 * (self.lengths.max() // 8 + 1)
        padded = (
            np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
        )
        order = multikey_argsort(padded.view(">u8"))
        self.ranks = np.argsort(order)
        padded = padded[order]
        mismatches = padded[1:] != padded[:-1]
        self.common = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)

    def classes(
        self, prefix_length: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return equivalence class ids for ``rows``, grouping them by their first ``prefix_length`` bytes.

        Each row must be at least that long. Also returns a mask of the rows that share their prefix
        with the first or last string in the overall sort order.
        """
        class_ids_by_rank = lengths_to_offsets(self.common < prefix_length)
        class_ids = class_ids_by_rank[self.ranks[rows]]
        return class_ids, (class_ids == 0) | (class_ids == class_ids_by_rank[-1])
