"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityclimate.llm import jaccard_join, queries
from cityclimate.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_components,
)
from cityclimate.llm.partenum import PartEnum, build_common_shingle_table
from tests.llm.corpora import index_by_id, make_documents_df, generate_text


def reference_shingle_sets(texts: list[str | None], width: int) -> list[set]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]


def brute_force_components(
    texts: list[str | None], width: int, threshold_percent: int
) -> list[tuple[int, int]]:
    shingles = reference_shingle_sets(texts, width)
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingles), labels))


def get_component_labels(df) -> list[tuple[int, int]]:
    return [
        (row.n_shingles, row.component_id) for _, row in sorted(index_by_id(df).items())
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(3)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 700), st.integers(30, 100), st.floats(0, 1), st.integers(0, 1000))
def test_sets_at_similarity_threshold_share_a_signature(
    n_shared, threshold_percent, split_ratio, seed
):
    n_different = n_shared * (100 - threshold_percent) // threshold_percent
    shingles = np.random.default_rng(seed).integers(
        1 << 64, size=n_shared + n_different, dtype=np.uint64
    )
    n_left_only = round(split_ratio * n_different)
    scheme = PartEnum(
        Fraction(threshold_percent, 100),
        build_common_shingle_table(shingles[:: seed % 3 + 1].copy()),
    )
    a, b = (
        set(scheme.signatures(np.sort(subset)))
        for subset in (shingles[: n_left_only + n_shared], shingles[n_left_only:])
    )
    assert a & b


@pytest.mark.parametrize(
    ("width", "percent", "block_members"), [(4, 85, 512), (5, 80, 6)]
)
def test_components_match_brute_force_for_near_duplicates_chains_and_shared_passages(
    spark, width, percent, block_members
):
    rng = random.Random(width)
    texts = [
        apply_random_edits(generate_text(0, 150), rng.randrange(9), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(
            generate_text(seed % 20, 10 + 13 * (seed % 20)), rng.randrange(5), rng
        )
        for seed in range(100)
    ]
    texts += [
        f"{generate_text(50, 80)} {generate_text(seed, rng.randrange(40))}"
        for seed in range(100, 150)
    ]
    chain_words = generate_text(99, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "one two",
        "one\ttwo ",
        "a " * 9,
        "a " * 5,
    ]
    texts += [generate_text(77, 40_000), generate_text(77, 39_000)]
    rng.shuffle(texts)
    components_df = assign_similarity_components(
        make_documents_df(spark, texts),
        SimilarityConfig(width, percent / 100, block_members),
    )
    assert get_component_labels(components_df) == brute_force_components(
        texts, width, percent
    )


def test_near_duplicate_comparisons_scale_linearly_with_dissimilar_pivot(
    spark, monkeypatch
):
    original_roots = jaccard_join._roots
    row_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_roots",
        lambda *args: row_counts.append(args[0].count()) or original_roots(*args),
    )
    rows = [
        (n, 20, np.append(np.arange(19) + (50 if n == 0 else 0), 100 + n).tobytes())
        for n in range(4000)
    ]
    shingles_df = spark.createDataFrame(
        rows, "member long, n_shingles long, shingles binary"
    )
    edges_df = jaccard_join._find_spanning_edges(
        shingles_df.selectExpr("0L AS pivot", "member"),
        shingles_df,
        SimilarityConfig(block_members=200),
    )
    assert {vertex for edge in edges_df.collect() for vertex in edge} == set(
        range(1, 4000)
    )
    assert sum(row_counts) < 2.2 * 4000


def test_sparsely_connected_template_variants_scale_subquadratically(
    spark, monkeypatch
):
    original_roots = jaccard_join._roots
    row_counts = []
    totals = []
    monkeypatch.setattr(
        jaccard_join,
        "_roots",
        lambda *args: row_counts.append(args[0].count()) or original_roots(*args),
    )
    for n_docs in (2000, 4000):
        edit_mask = np.zeros((n_docs, 200), bool)
        edit_mask[
            np.arange(n_docs)[:, None],
            np.random.default_rng(0).integers(200, size=(n_docs, 3)),
        ] = True
        texts = [
            " ".join(
                f"{doc_id}x{pos}" if edit_mask[doc_id, pos] else str(pos)
                for pos in range(200)
            )
            for doc_id in range(n_docs)
        ]
        intact_shingles = 1 - np.lib.stride_tricks.sliding_window_view(
            edit_mask, 4, axis=1
        ).any(axis=2).astype(np.float32)
        adjacency, labels = 185 * (
            intact_shingles @ intact_shingles.T
        ) >= 85 * 2 * 197, np.arange(n_docs)
        while not np.array_equal(
            next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        ):
            labels = next_labels
        components_df = assign_similarity_components(
            make_documents_df(spark, texts), SimilarityConfig(4, 0.85)
        )
        assert get_component_labels(components_df) == [(197, label) for label in labels]
        totals.append(sum(row_counts) - sum(totals))
    assert totals[1] < 2.4 * totals[0]


def test_join_returns_each_similar_pair_of_distinct_texts_once(spark):
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(seed % 3, 120), rng.randrange(5), rng)
        for seed in range(90)
    ]
    edges_df, members_df = find_similar_pairs(
        make_documents_df(spark, [*texts, None]), SimilarityConfig(block_members=8)
    )
    assert dict(members_df.collect()) == dict(enumerate(map(texts.index, texts)))
    shingles = reference_shingle_sets(texts, 5)
    distinct_ids = sorted(set(map(texts.index, texts)))
    pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(distinct_ids, 2)
    ]
    assert sorted(map(tuple, edges_df.collect())) == [
        pair for pair in pairs if pair[2] >= 0.8
    ]


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    texts = [
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(1, 79),
        generate_text(2, 80),
        generate_text(3, 80),
        None,
    ]
    colliding_cols = {
        name: ["own"] * 6
        for name in ("digest", "label", "row", "member", "component_id")
    }
    docs = make_documents_df(spark, texts, [5, 5, None, 5, None, 9], **colliding_cols)
    actual = assign_similarity_components(docs).collect()
    assert len(actual) == 6 and {
        (row.digest, row.label, row.row, row.member) for row in actual
    } == {("own",) * 4}
    assert {row.text: row.component_id for row in actual} == dict(
        zip(texts, [5, 5, 5, 5, None, 9])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and deduped_df.count() == 4
    assert {row.text: row.doc_id for row in deduped_df.collect()} == {
        texts[0]: 5,
        texts[3]: 5,
        texts[4]: None,
        None: 9,
    }


def test_empty_input_returns_no_rows(spark):
    assert assign_similarity_components(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample):
    texts = [
        row.text
        for row in queries.read_corpus(spark, sample).orderBy("doc_id").collect()
    ]
    assert get_component_labels(
        queries.jaccard_components(spark, sample)
    ) == brute_force_components(texts, 4, 85)
