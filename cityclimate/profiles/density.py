"""Gaussian kernel density estimation (KDE) of high and low temperatures, using Scott's rule for the bandwidth."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cityclimate.cleaning.daily import partial_aggregate_by_city
from cityclimate.cleaning.lookups import join_provinces
from cityclimate.operators.histograms import merge_histograms, merge_in_shards
from cityclimate.session import register_pickle_by_value

register_pickle_by_value(__name__)

POINTS = 200

# Number of bandwidths the curve extends beyond the minimum and maximum values.
MARGIN = 3

_KERNELS_PER_BLOCK = 1024


def curve(values: np.ndarray, weights: np.ndarray) -> tuple:
    """Return the grid start, grid step and densities of a histogram's KDE; all None if its variance is zero."""
    n = weights.sum()
    with np.errstate(all="ignore"):
        bandwidth = (
            np.sqrt(weights @ (values - weights @ values / n) ** 2 / (n - 1)) * n**-0.2
        )
        if len(values) < 2 or bandwidth == 0:
            return None, None, None
        start = values[0] - MARGIN * bandwidth
        step = (values[-1] - values[0] + 2 * MARGIN * bandwidth) / (POINTS - 1)
        grid, kernel_sums = start + step * np.arange(POINTS), np.zeros(POINTS)
        for offset in range(0, len(values), _KERNELS_PER_BLOCK):
            block = slice(offset, offset + _KERNELS_PER_BLOCK)
            kernel_sums += weights[block] @ np.exp(
                -0.5 * ((grid - values[block, None]) / bandwidth) ** 2
            )
        return (
            start,
            step,
            np.maximum(kernel_sums, 0) / (n * bandwidth * np.sqrt(2 * np.pi)),
        )


def temperature_histograms(
    daily: DataFrame, coordinates: DataFrame | None = None
) -> DataFrame:
    """Build one or more histograms per city and ``measure``. See ``aggregate_by_city`` for ``coordinates``.

    Identical readings are counted map-side, so downstream work scales with a city's distinct values rather than
    its row count. Readings in tenths of a degree have low cardinality; more precise ones are sharded across tasks.
    """
    readings = daily.selectExpr(
        "*", "stack(2, 'high', temp_high, 'low', temp_low) AS (measure, value)"
    )
    non_null_readings = readings.filter("value IS NOT NULL")
    counts = partial_aggregate_by_city(
        non_null_readings, ["measure", "value"], {"copies": count("*")}, coordinates
    )
    partial_histograms = counts.selectExpr(
        "*", "array(value) AS values", "array(double(copies)) AS weights"
    )
    shard_key = expr(
        "if(abs(value) < 100 AND rint(value * 10) / 10 = value, NULL, value)"
    )
    return merge_in_shards(partial_histograms, ["city", "measure"], shard_key)


def density_curves(histograms: DataFrame, *keys: str) -> DataFrame:
    """Return ``POINTS`` rows of ``point``, ``x`` and ``density`` for each key with at least two distinct values."""
    curves = merge_histograms(
        histograms, keys, curve, "start double, step double, densities array<double>"
    )
    points = curves.selectExpr("*", "posexplode(densities) AS (point, density)")
    return points.selectExpr(*keys, "point", "start + step * point AS x", "density")


def temperature_density(
    daily: DataFrame, coordinates: DataFrame | None = None
) -> DataFrame:
    """Compute density curves of each city's highs and lows in a single pass over its rows."""
    return density_curves(temperature_histograms(daily, coordinates), "city", "measure")


def province_density(histograms: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute density curves of each province's highs and lows from ``temperature_histograms``, without a rescan."""
    with_province = join_provinces(histograms, provinces)
    keys = ["province", "measure"]
    return density_curves(merge_in_shards(with_province, keys, col("city")), *keys)
