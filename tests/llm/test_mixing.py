"""Test source mixing against hand-computed targets."""

from collections import Counter

import pyarrow as pa
import pytest

from cityclimate.llm import mixing, queries
from cityclimate.session import session_options
from tests.llm.corpora import index_by_id, make_documents_df
from tests.support import get_sample_archive_path


def collect_source_targets(spark, sources: list[tuple], **options) -> dict:
    weighted_df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    return {
        row.source: row.target
        for row in mixing.compute_source_targets(weighted_df, **options).collect()
    }


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "～", "a", "B"]
    sizes_df = mixing.compute_source_sizes(
        make_documents_df(spark, ["a b", None, "", "x y\tz", " c "], source=sources)
    )
    actual = {
        row.source: (row.source_size, row.weight)
        for row in mixing.assign_weights_round_robin(sizes_df, (5, 2, 1)).collect()
    }
    assert actual == {
        "B": (1, 5),
        "a": (2, 2),
        "～": (0, 1),
        "😀": (0, 5),
        None: (2, 2),
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Source a's share (833 of 1500 words) is capped at 20. The excess raises b from 333 to 740, which is capped at 380.
    sources = [
        ("a", 10, 5.0),
        ("b", 190, 2.0),
        ("c", 400, 1.0),
        ("d", 400, 1.0),
        ("empty", 0, 0.0),
    ]
    expected = {"a": 20, "b": 380, "c": 550, "d": 550, "empty": 0}
    assert collect_source_targets(
        spark, sources, total_ratio=1.5, max_rate=2
    ) == pytest.approx(expected)


def test_targets_stay_capped_when_weighted_sources_cannot_fill_budget(spark):
    sources = [("a", 10, 1.0), ("b", 90, None), ("c", 0, 3.0)]
    assert collect_source_targets(spark, sources, total_ratio=1, max_rate=2) == {
        "a": 20,
        "b": 0,
        "c": 0,
    }


def test_copy_counts_match_sampling_rates_regardless_of_join_strategy(spark):
    docs = make_documents_df(
        spark, ["one two"] * 6000, source=["big"] * 4000 + [None] * 2000
    )
    targets_df = mixing.compute_source_targets(
        mixing.assign_weights_round_robin(mixing.compute_source_sizes(docs), (1, 5))
    )
    copy_plan = index_by_id(mixing.plan_copies(docs, targets_df))
    copy_counts = Counter((row.source, row.copies) for row in copy_plan.values())
    assert copy_counts == pytest.approx(
        {("big", 0): 3000, ("big", 1): 1000, (None, 2): 1000, (None, 3): 1000}, rel=0.08
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_rows = sorted(
            (row.doc_id, row["copy"])
            for row in mixing.mix_sources(docs.repartition(7), targets_df).collect()
        )
    assert mixed_rows == [
        (doc_id, copy_index)
        for doc_id, row in sorted(copy_plan.items())
        for copy_index in range(row.copies)
    ]
    assert index_by_id(mixing.plan_copies(docs, targets_df, seed=1)) != copy_plan


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    colliding_cols = {
        name: ["own"] * 4 for name in ("size", "rate", "plan", "source_key")
    }
    docs = make_documents_df(
        spark,
        ["a b", "a b", "c d", None],
        [1, 1, None, 2],
        source=["s", "s", "s", "void"],
        **colliding_cols,
    )
    copy_plan = (
        mixing.plan_copies(docs, queries.compute_default_targets(docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.size, row.rate, row.plan) for row in copy_plan] == [
        (2, 1.5, "own")
    ] * 3 + [(0, 0, "own")]
    assert (
        copy_plan[0].copies in (1, 2)
        and copy_plan[1] == copy_plan[2]
        and copy_plan[3].copies == 0
    )


def test_report_includes_duplicate_rows_and_unsampled_documents(spark, tmp_path):
    docs = make_documents_df(
        spark, ["a b", "a b", None], [1, 1, 2], source=["s", "s", "void"]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(
        (row.doc_id, row.taken)
        for row in queries.source_mix(spark, str(tmp_path)).collect()
    )
    assert actual in ([(1, 2), (1, 2), (2, 0)], [(1, 4), (1, 4), (2, 0)])


def test_counts_words_in_long_text_without_truncation(spark):
    docs = make_documents_df(spark, ["word\n" * 500_000], source=["s"])
    assert {
        row.size
        for row in mixing.mix_sources(
            docs, queries.compute_default_targets(docs)
        ).collect()
    } == {500_000}


def test_sample_corpus_sources_meet_targets_within_sampling_error(spark):
    sf_dir = get_sample_archive_path("sf0.01")
    docs = queries.read_corpus(spark, sf_dir).collect()
    source_sizes = Counter()
    actual = index_by_id(queries.source_mix(spark, sf_dir))
    doc_sizes = {row.doc_id: len(row.text.encode().split()) for row in docs}
    for row in docs:
        source_sizes[row.source] += doc_sizes[row.doc_id]
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }, {}
    while weights:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * source_sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 2 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    for source, target in targets.items():
        rows = [actual[row.doc_id] for row in docs if row.source == source]
        base_copies, extra_copy_prob = divmod(target / source_sizes[source], 1)
        assert all(
            row[1:4]
            == (doc_sizes[row.doc_id], source_sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row.taken
            in (
                base_copies * row.size,
                (base_copies + (extra_copy_prob > 0)) * row.size,
            )
            for row in rows
        )
        stddev = (
            extra_copy_prob * (1 - extra_copy_prob) * sum(row.size**2 for row in rows)
        ) ** 0.5
        assert abs(sum(row.taken for row in rows) - target) <= 4 * stddev


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [], source=pa.array([], pa.string()))
    assert (
        mixing.mix_sources(docs, queries.compute_default_targets(docs)).collect() == []
    )


def test_mixes_sample_corpus_without_python_udfs(spark, sample):
    mix_df = queries.source_mix(spark, sample)
    rows = mix_df.collect()
    total_words = sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * total_words
    )
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * total_words, rel=0.1)
    assert all(row.taken <= 2 * row.size for row in rows)
    plan = mix_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
