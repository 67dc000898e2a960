"""Mergeable, bounded-size histograms that preserve sums of smooth functions up to rounding error.

A histogram is a row with two array columns, ``values`` and ``weights``. It is exact up to ``BINS * NODES``
distinct values. Beyond that, the values are grouped into the narrowest ``BINS`` equal-width bins that cover
them, and each bin is replaced by ``NODES`` weighted points with the same moments up to degree ``NODES - 1``
(Chebyshev points, as in Fong and Darve, 2009). The resulting weights may be negative or fractional.

Merging therefore preserves the count, mean, variance, minimum and maximum, and bins are narrow relative to
the range of the values. As a result, kernel estimation needs no separate pass to select a bandwidth.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.polynomial.chebyshev import chebpts2, chebvander
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from cityclimate.operators.records import map_batches
from cityclimate.session import register_pickle_by_value

register_pickle_by_value(__name__)

BINS, NODES = 8192, 16

# Number of shards used to pre-aggregate keys with very many rows.
SHARDS = 256

SCHEMA = "values array<double>, weights array<double>"

Histogram = tuple[np.ndarray, np.ndarray]


def _merge_duplicate_values(values: np.ndarray, weights: np.ndarray) -> Histogram:
    values, inverse_indices = np.unique(values, return_inverse=True)
    return values, np.bincount(inverse_indices, weights)


def _is_bin_start(values: np.ndarray, exponent: int) -> np.ndarray:
    """Return a mask of the first value in each bin of width ``2 ** exponent``. Values must be sorted."""
    with np.errstate(all="ignore"):
        return np.diff(np.floor(np.ldexp(values, -exponent)), prepend=np.nan) != 0


def compress_histograms(histograms: Sequence[Histogram]) -> Histogram:
    """Merge histograms into one with at most ``BINS * NODES`` points, sorted by ascending value."""
    values, weights = _merge_duplicate_values(*map(np.concatenate, zip(*histograms)))
    if len(values) <= BINS * NODES:
        return values, weights
    exponents = range(-1074, 1025)
    exponent_idx = bisect_left(
        exponents,
        True,
        key=lambda exponent: _is_bin_start(values, exponent).sum() <= BINS,
    )
    is_start = _is_bin_start(values, exponents[exponent_idx])
    bin_min = values[is_start]
    bin_max = values[np.roll(is_start, -1)]
    bin_ids = np.cumsum(is_start) - 1
    scaled = (values - bin_min[bin_ids]) / np.where(
        bin_max > bin_min, bin_max - bin_min, 1
    )[bin_ids]
    moments = np.add.reduceat(
        chebvander(2 * scaled - 1, NODES - 1) * weights[:, None],
        np.flatnonzero(is_start),
    )
    nodes = chebpts2(NODES)
    points = np.vstack(
        [bin_min + (bin_max - bin_min) * (nodes[:-1, None] + 1) / 2, bin_max]
    )
    # Solving for all bins at once would use a multithreaded OpenBLAS code path that can hang after a fork.
    return _merge_duplicate_values(
        points.T.ravel(),
        (moments @ np.linalg.inv(chebvander(nodes, NODES - 1))).ravel(),
    )


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Histogram]]:
    """Yield the key and concatenated points for each run of consecutive rows sharing a key within a batch."""
    for batch in batches:
        *keys, values, weights = batch.columns
        key_codes = np.array(
            [key.dictionary_encode("encode").indices.to_numpy() for key in keys]
        )
        run_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
        offsets = np.cumsum(values.value_lengths().to_numpy())[run_starts[1:] - 1]
        points = (
            np.split(column.flatten().to_numpy(), offsets)
            for column in (values, weights)
        )
        yield from zip(
            zip(*(key.take(run_starts).to_pylist() for key in keys)), zip(*points)
        )


def _merge_runs(
    describe: Callable[..., tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for key, runs in groupby(_iter_key_runs(batches), itemgetter(0)):
        buffer, num_new_points = [], 0
        for _, histogram in runs:
            buffer.append(histogram)
            if (num_new_points := num_new_points + len(histogram[0])) > BINS * NODES:
                buffer = [compress_histograms(buffer)]
                num_new_points = 0
        yield *key, *describe(*compress_histograms(buffer))


def merge_histograms(
    histograms_df: DataFrame,
    keys: Sequence[str],
    describe: Callable[[np.ndarray, np.ndarray], tuple] = lambda values, weights: (
        values,
        weights,
    ),
    schema: str = SCHEMA,
) -> DataFrame:
    """Merge histograms by key, optionally summarizing each with ``describe`` into the columns in ``schema``.

    Each task streams its rows and holds a bounded number of points, regardless of how many rows a key has.
    """
    sorted_df = (
        histograms_df.select(*keys, "values", "weights")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in sorted_df.dtypes[: len(keys)]
    )
    return map_batches(
        sorted_df, partial(_merge_runs, describe), f"{key_schema}, {schema}"
    )


def merge_in_shards(
    histograms_df: DataFrame, keys: Sequence[str], shard_by: Column
) -> DataFrame:
    """Pre-aggregate to at most ``SHARDS`` histograms per key, salting the key with a hash of ``shard_by``."""
    sharded_df = histograms_df.withColumn("shard", pmod(xxhash64(shard_by), SHARDS))
    return merge_histograms(sharded_df, [*keys, "shard"]).drop("shard")
