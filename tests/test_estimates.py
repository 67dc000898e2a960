"""Tests that compare sketches and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cityclimate.analytics import estimates, queries
from cityclimate.cleaning.lookups import read_provinces
from cityclimate.cleaning.observations import parse_dated
from cityclimate.cleaning.queries import read_observations
from cityclimate.definitions import load_definition
from tests.support import (
    disable_broadcast_and_coalesce,
    run_sql,
    get_sample_archive_path,
    to_sorted_tuples,
)


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def data_dir(request, awkward):
    return (
        awkward
        if request.param == "awkward"
        else get_sample_archive_path(request.param)
    )


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, data_dir):
    groups = {
        row[:3]: row[3]
        for row in to_sorted_tuples(
            run_sql(data_dir, load_definition("sorted_temperatures"))
        )
    }
    actual = to_sorted_tuples(queries.approx_temperature_quantiles(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for *key, n, p05, p50, p95 in actual:
        values = groups[tuple(key)]
        assert p05 <= p50 <= p95
        for quantile, estimate in ((0.05, p05), (0.5, p50), (0.95, p95)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_distinct_counts_are_exact_for_days_and_within_tolerance_for_cities(
    spark, data_dir
):
    actual = to_sorted_tuples(queries.approx_distinct_comfort_days(spark, data_dir))
    exact = to_sorted_tuples(
        run_sql(data_dir, load_definition("distinct_comfort_days"))
    )
    assert [(*row[:3], row[4]) for row in actual] == [
        (*row[:3], row[4]) for row in exact
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_stratified_samples_are_full_size_distinct_and_unbiased(spark, data_dir):
    strata = {
        row[:2]: row[2]
        for row in to_sorted_tuples(
            run_sql(data_dir, load_definition("sampling_strata"))
        )
    }
    sampled_ids = defaultdict(list)
    for province, month, draw, row_id, stratum_size in to_sorted_tuples(
        queries.stratified_row_sample(spark, data_dir)
    ):
        sampled_ids[province, month].append(row_id)
        assert (draw, stratum_size) == (
            len(sampled_ids[province, month]),
            len(strata[province, month]),
        )
    assert {key: len(ids) for key, ids in sampled_ids.items()} == {
        key: min(20, len(ids)) for key, ids in strata.items()
    }
    assert all(ids == sorted(set(ids)) for ids in sampled_ids.values())
    relative_ranks = [
        (strata[key].index(row_id) + 0.5) / len(strata[key])
        for key, ids in sampled_ids.items()
        for row_id in ids
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward):
    baseline = to_sorted_tuples(queries.stratified_row_sample(spark, awkward, size=2))
    repartitioned_df = parse_dated(read_observations(spark, awkward).repartition(7))
    with disable_broadcast_and_coalesce(spark):
        assert (
            to_sorted_tuples(
                estimates.sample_per_month(
                    repartitioned_df, read_provinces(spark, awkward), size=2
                )
            )
            == baseline
        )
    assert (
        to_sorted_tuples(queries.stratified_row_sample(spark, awkward, size=2, seed=1))
        != baseline
    )
