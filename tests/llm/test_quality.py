"""Tests for the k-NN quality classifier against a naive implementation and on held-out texts."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cityclimate.llm import quality, queries
from cityclimate.llm.quality import fit_quality, score_quality
from tests.llm.corpora import index_by_id, make_documents_df, generate_text
from tests.support import get_sample_archive_path


def junk(seed: int) -> str:
    """Generate deliberately low-quality text: all caps, pipe-delimited or with repeated words."""
    words = generate_text(seed, 60).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(f"{word} " * 6 for word in words[:10]),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(seed, 60) for seed in range(60)),
        *map(junk, range(30)),
        None,
        "unlabelled",
    ]
    return fit_quality(
        make_documents_df(spark, texts, quality=[1] * 60 + [0] * 30 + [1, None])
    )


def test_classifies_unseen_edge_case_and_very_long_texts(spark, model):
    clean_texts = [generate_text(seed, 80) for seed in range(100, 120)] + [
        generate_text(1, 100_000)
    ]
    actual = index_by_id(
        score_quality(
            make_documents_df(
                spark, [*clean_texts, *map(junk, range(100, 120)), None, ""]
            ),
            model,
        )
    )
    assert [actual[doc_id].predicted for doc_id in sorted(actual)] == [1] * 21 + [
        0
    ] * 22


def test_batched_scores_match_naive_knn(model):
    texts = pa.array(
        [f"{generate_text(seed, seed % 120)} {junk(seed)}" for seed in range(300)]
    )
    expected = []
    for vector in model.embed(texts):
        similarities, labels = zip(
            *sorted(zip(model.vectors @ vector, model.labels))[-model.neighbours :]
        )
        expected.append(np.average(labels, weights=similarities))
    assert any(0 < score < 1 for score in expected)
    assert model.scores(texts) == pytest.approx(expected)


def test_includes_tied_neighbours_and_deduplicates_training_examples(spark):
    docs_df = make_documents_df(
        spark, ["a b"] * 4, [1, 1, 2, None], quality=[1, 1, 1, 0], predicted=["own"] * 4
    )
    actual = score_quality(docs_df, fit_quality(docs_df, neighbours=1)).collect()
    assert [row.score for row in actual] == pytest.approx([0.5] * 4)


def test_training_sample_is_capped_at_max_examples(spark):
    docs_df = make_documents_df(
        spark, [generate_text(seed, 9) for seed in range(30)], quality=[1] * 30
    )
    assert len(fit_quality(docs_df, max_examples=7).labels) == 7


def test_handles_empty_scoring_and_training_input(spark, model):
    empty_df = make_documents_df(spark, [], quality=pa.array([], pa.int32()))
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(make_documents_df(spark, ["a"]), fit_quality(empty_df))
        .first()
        .score
        == 0
    )


def test_classifies_held_out_sample_documents(spark):
    data_dir = get_sample_archive_path("sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1


def test_sample_corpus_scores_match_reference_svd_and_knn(spark, sample):
    texts = dict(queries.read_corpus(spark, sample).select("doc_id", "text").collect())
    held_out = {doc_id: crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts}
    label_rows = queries.read_corpus(spark, sample, "labels").collect()
    train_texts, train_labels = zip(
        *{
            (texts[row.doc_id], row.quality)
            for row in label_rows
            if not held_out[row.doc_id]
        }
    )
    train_counts, query_counts = (
        quality.term_counts(pa.array(list(group))).astype(float)
        for group in (train_texts, texts.values())
    )
    idf = 1 + np.log((1 + len(train_counts)) / (1 + (train_counts > 0).sum(axis=0)))

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    def compute_tfidf(counts: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [*map(normalize, np.split(np.sqrt(counts) * idf, [quality.WORD_COLUMNS]))]
        )

    basis = np.linalg.svd(
        np.array([*map(compute_tfidf, train_counts)]), full_matrices=False
    ).Vh[:48]
    train_vectors = [
        normalize(basis @ compute_tfidf(counts)) for counts in train_counts
    ]
    actual = index_by_id(queries.quality_scores(spark, sample))
    for doc_id, counts in zip(texts, query_counts):
        neighbours = sorted(
            zip(train_vectors @ normalize(basis @ compute_tfidf(counts)), train_labels)
        )[-5:]
        score = sum(similarity * label for similarity, label in neighbours) / sum(
            similarity for similarity, _ in neighbours
        )
        assert actual[doc_id][1:] == (
            held_out[doc_id],
            pytest.approx(score, abs=1e-4),
            score >= 0.5,
        )
