"""Test the conditional random field against exhaustive enumeration, and language identification on held-out texts."""

from collections import Counter
from dataclasses import replace
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cityclimate.llm import language, queries
from cityclimate.llm.crf import Posterior
from cityclimate.llm.language import fit_languages, identify_languages
from tests.llm.corpora import index_by_id, make_documents_df, generate_text
from tests.support import get_sample_archive_path

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "na"),
    "bb": ("str", "ün", "ge", "na"),
    "cc": ("да", "ло", "ми"),
}


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    labels = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 10
    texts = [generate_language_text(lang, seed, 50) for seed, lang in enumerate(labels)]
    return fit_languages(
        make_documents_df(
            spark, [*texts, None, "12", "x"], lang=[*labels, "aa", "dd", None]
        ),
        max_examples=90,
    )


def test_posteriors_match_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 5, 5, 8, 8])
    emissions = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        np.add.at(marginals, (positions, paths), weights[:, None] / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    posterior = Posterior(emissions, offsets, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_evidence_propagates_across_blocks_of_long_chain():
    emissions = np.zeros((500, 2))
    emissions[250, 0] = np.log(3)
    marginals = Posterior(
        emissions, np.array([0, 500]), np.log([[0.999, 0.001], [0.001, 0.999]])
    ).marginals()
    assert marginals[:, 0] == pytest.approx(
        0.5 + 0.25 * 0.998 ** abs(np.arange(500) - 250)
    )


def test_handles_code_switched_long_empty_and_non_alphabetic_texts(spark, model):
    code_switched_text = f"1 {generate_language_text('aa', 900, 20)} -- {generate_language_text('cc', 901, 60)} ünge {generate_language_text('bb', 902, 19)}"
    long_text = f"{generate_language_text('aa', 903, 2_000)} {generate_language_text('bb', 904, 98_000).upper()}"
    actual = index_by_id(
        identify_languages(
            make_documents_df(
                spark, [code_switched_text, long_text, None, "", "12 + 3"]
            ),
            model,
        )
    )
    assert list(map(tuple, actual[0].segments)) == [(1, "aa"), (22, "cc"), (82, "bb")]
    assert [actual[doc_id].lang_pred for doc_id in range(5)] == [
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [actual[doc_id].score for doc_id in range(5)] == pytest.approx(
        [0.6, 0.98, 0, 0, 0], abs=0.01
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, model):
    docs = make_documents_df(
        spark, ["kalo mika"] * 3, [1, 1, None], lang_pred=[0] * 3, lang=["own"] * 3
    )
    assert [
        (row.lang_pred, row.lang) for row in identify_languages(docs, model).collect()
    ] == [("aa", "own")] * 3


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark, model):
    # The invalid byte is synthetic test data.
    docs = spark.sql("SELECT concat('kalo', string(x'ff'), ' mika') AS text")
    assert identify_languages(docs, model).first().lang_pred == "aa"


def test_training_uses_every_word_of_sampled_text_equally_often(spark, monkeypatch):
    word_counts = Counter()
    original_slopes = language._slopes

    def spy_slopes(word_spans: pa.Array, *args) -> np.ndarray:
        word_counts.update(" ".join(word_spans.to_pylist()).split())
        return original_slopes(word_spans, *args)

    monkeypatch.setattr(language, "_slopes", spy_slopes)
    monkeypatch.setattr(language, "_RUNS_PER_BATCH", 10)
    texts = [
        "a b c d e f",
        generate_language_text("aa", 1, 15),
        generate_language_text("bb", 2, 2_750),
    ]
    fit_languages(make_documents_df(spark, texts, lang=["aa", "aa", "bb"]))
    assert word_counts == Counter(" ".join(texts).split() * 2)


def test_ties_resolve_to_first_language(model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    predicted_langs, scores, _ = uniform_model.identify(
        pa.array([generate_language_text("cc", 1, 5)])
    )
    assert (predicted_langs.to_pylist(), scores.tolist()) == (
        ["aa"],
        [pytest.approx(1 / 3)],
    )


def test_sample_corpus_predictions_match_forward_backward_reference(
    spark, sample, monkeypatch
):
    models = []
    monkeypatch.setattr(
        language,
        "fit_languages",
        lambda docs: models.append(fit_languages(docs)) or models[0],
    )
    actual, (fitted_model,) = (
        index_by_id(queries.document_languages(spark, sample)),
        models,
    )

    def compute_messages(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        messages = [np.zeros(len(transitions))]
        for scores in emissions[:-1]:
            messages.append(
                np.logaddexp.reduce((messages[-1] + scores)[:, None] + transitions)
            )
        return np.array(messages)

    for row in queries.read_corpus(spark, sample).collect():
        words = list(
            filter(
                None,
                (
                    "".join(filter(str.isalpha, word)).lower()
                    for word in row.text.split()
                ),
            )
        )
        expected_lang, expected_score = "und", 0
        if words:
            word_scores = language.WordFeatures(
                pa.array(words), fitted_model.lexicon
            ).scores(fitted_model.weights)
            log_joint = (
                word_scores
                + compute_messages(word_scores, fitted_model.transitions)
                + compute_messages(word_scores[::-1], fitted_model.transitions.T)[::-1]
            )
            mean_marginals = np.exp(
                log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
            ).mean(axis=0)
            expected_lang = fitted_model.languages[mean_marginals.argmax()]
            expected_score = mean_marginals.max()
        assert actual[row.doc_id][1:4] == (
            crc32(b"%d" % row.doc_id) % 4 == 2,
            expected_lang,
            pytest.approx(expected_score, abs=1e-4),
        )


def test_handles_empty_inference_and_training_input(spark, model):
    empty_df = make_documents_df(spark, [], lang=pa.array([], pa.string()))
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(make_documents_df(spark, ["a"]), fit_languages(empty_df))
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_sample_documents(spark):
    sf_dir = get_sample_archive_path("sf0.01")
    held_out_df = queries.document_languages(spark, sf_dir).filter("held_out")
    labelled_df = held_out_df.join(queries.read_corpus(spark, sf_dir), "doc_id")
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
