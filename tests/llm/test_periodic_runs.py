"""Tests for periodic run detection against a brute-force search over all periods and word offsets."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityclimate.llm import periodic_runs, queries
from cityclimate.llm.periodic_runs import (
    RunThresholds,
    collapse_runs,
    split_at_rare_words,
)
from cityclimate.llm.words import split_words
from tests.llm.corpora import index_by_id, make_documents_df, generate_text


def brute_force_runs(
    words: list[str], thresholds: RunThresholds = RunThresholds()
) -> tuple[list[tuple], str]:
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        match_spans = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, end in match_spans[
            match_spans[:, 1] - match_spans[:, 0] >= period
        ].tolist():
            if end + period - start >= max(
                thresholds.min_words, thresholds.min_repeats * period
            ):
                periods.setdefault((start, end + period - start), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def reference_report(doc_id: int, words: list[str]) -> tuple:
    runs, collapsed = brute_force_runs(words)
    start, length, period = min(runs, key=lambda run: -run[1], default=[None] * 3)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    )
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        period and 1000 * length // period,
        *digests,
    )


def detect_runs(
    texts: list[str], thresholds: RunThresholds = RunThresholds()
) -> list[tuple[list[tuple], str]]:
    runs, collapsed_texts = periodic_runs._find_and_collapse_runs(
        thresholds, pa.array(texts, pa.string())
    )
    return [
        ([tuple(run.values()) for run in doc_runs], collapsed)
        for doc_runs, collapsed in zip(runs.to_pylist(), collapsed_texts.to_pylist())
    ]


PERIODIC_TEXTS = st.builds(
    lambda pattern, length: (pattern * length)[:length],
    st.text("abcde", min_size=1),
    st.integers(0, 40),
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(PERIODIC_TEXTS, max_size=5), min_size=1, max_size=4),
    st.integers(1, 14),
    st.integers(2, 4),
)
def test_adjacent_and_nested_runs_match_brute_force(texts, min_words, min_repeats):
    sequences = [list("".join(segments)) for segments in texts]
    thresholds = RunThresholds(min_words, min_repeats)
    assert detect_runs(list(map(" ".join, sequences)), thresholds) == [
        brute_force_runs(words, thresholds) for words in sequences
    ]


def test_run_dense_fibonacci_word_matches_brute_force():
    previous, word = "a", "ab"
    while len(word) < 2000:
        previous, word = word, word + previous
    assert detect_runs([" ".join(word)]) == [brute_force_runs(list(word))]


def test_rare_word_splitting_iterates_until_only_periodic_run_remains():
    words = split_words(
        pa.array(
            [
                f"x y {'a b c ' * 5}y z x z once {generate_text(1, 300)}",
                generate_text(2, 300),
            ]
        )
    )
    assert [part.tolist() for part in split_at_rare_words(words, RunThresholds())] == [
        [0],
        [21],
    ]
    words = split_words(pa.array([f"x y {'a b c ' * 5}x y z once z"]))
    assert [
        part.tolist()
        for part in split_at_rare_words(words, RunThresholds(min_repeats=3))
    ] == [[2], [15]]


def test_detects_run_when_each_split_removes_one_word():
    chain = [str(word_id) for i in range(400) for word_id in (i + 1, i)]
    words = [*chain[:401], *"ab" * 7, *chain[401:]]
    assert detect_runs([" ".join(words)]) == [
        brute_force_runs(words)
    ] and brute_force_runs(words)[0] == [(401, 14, 2)]


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = generate_text(3, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "a " * 11,
        " a\t" * 12,
        "é ü " * 100_000 + "é end",
        f"{long_text} {long_text}",
        "A a " * 6,
    ]
    actual = index_by_id(collapse_runs(make_documents_df(spark, texts)))
    assert [
        (list(map(tuple, actual[doc_id].runs)), actual[doc_id].collapsed)
        for doc_id in range(len(texts))
    ] == [
        *[([], "")] * 3,
        ([], " ".join("a" * 11)),
        ([(0, 12, 1)], "a"),
        ([(0, 200_001, 2)], "é ü end"),
        ([(0, 120_000, 60_000)], long_text),
        ([(0, 12, 2)], "A a"),
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs_df = make_documents_df(
        spark, ["a b " * 4] * 3, [1, 1, None], runs=["own"] * 3, annotation=["own"] * 3
    )
    actual = collapse_runs(docs_df.coalesce(1)).collect()
    assert [(row.runs, row.collapsed, row.annotation) for row in actual] == [
        ([], "a b a b a b a b", "own")
    ] * 3


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert queries.summarize_periodic_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        RunThresholds(min_repeats=1)


def test_summary_reports_earliest_longest_run(spark):
    texts = [
        " ".join(random.Random(seed).choices("ab", k=300)) for seed in range(20)
    ] + ["x y " * 7 + "z " * 14, ""]
    actual = index_by_id(
        queries.summarize_periodic_runs(make_documents_df(spark, texts))
    )
    assert actual[20][1:6] == (2, 0, 14, 2, 7000)
    assert [tuple(actual[doc_id]) for doc_id in range(22)] == [
        reference_report(doc_id, texts[doc_id].split()) for doc_id in range(22)
    ]


def test_sample_corpus_matches_reference(spark, sample):
    actual = index_by_id(queries.looping_texts(spark, sample))
    for row in queries.read_corpus(spark, sample).collect():
        words = [word.decode() for word in row.text.encode().split()]
        assert tuple(actual[row.doc_id]) == reference_report(row.doc_id, words)
