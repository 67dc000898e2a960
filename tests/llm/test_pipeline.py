"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from cityclimate.llm.queries import read_corpus
from cityclimate.llm.tasks import materialize_to_storage
from tests.llm.corpora import make_documents_df, generate_text

PASSAGE = generate_text(500, 51)

# "grubnik" is a made-up placeholder for a toxic term.
TEXTS = {
    doc_id: (
        f"{generate_text(doc_id, 80)} grubnik"
        if doc_id < 20
        else generate_text(doc_id, 80)
    )
    for doc_id in range(100)
} | {
    100: generate_text(20, 80),
    101: generate_text(21, 79),
    102: f"{generate_text(102, 80)} one {PASSAGE}",
    103: f"{PASSAGE} two {generate_text(103, 80)}",
    104: PASSAGE,
    105: None,
    106: "",
    107: generate_text(107, 30_000),
    None: generate_text(108, 80),
}


def write_corpus(spark, data_dir: str, doc_ids: list[int | None]) -> str:
    texts = [TEXTS[doc_id] for doc_id in doc_ids]
    columns = {
        name: pa.array(["own"] * len(doc_ids), pa.string())
        for name in ("row", "score", "kept", "size", "copy")
    }
    columns["source"] = pa.array(
        [("a", "b", None)[i % 3] for i in range(len(doc_ids))], pa.string()
    )
    columns["n_chars"] = pa.array(
        [None if text is None else len(text) for text in texts], pa.int64()
    )
    docs_df = make_documents_df(spark, texts, doc_ids, **columns)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "int(doc_id < 20) AS toxic"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    data_dir = write_corpus(spark, str(tmp_path_factory.mktemp("corpus")), [*TEXTS, 30])
    docs_df = input_df = read_corpus(spark, data_dir)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_to_storage(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_filters_labelled_and_unlabelled_toxic_documents(results):
    assert Counter(row.doc_id for row in results["toxicity"]) == Counter(
        [*range(20, 108), None, 30]
    )


def test_keeps_one_document_per_duplicate_cluster(results):
    assert Counter(row.doc_id for row in results["jaccard_join"]) == Counter(
        [*range(20, 100), *range(102, 108), None]
    )


def test_suffix_dedup_removes_only_duplicate_passage(results):
    expected = {
        row.doc_id: row.text and row.text.replace(PASSAGE, "")
        for row in results["jaccard_join"]
    }
    del expected[104]
    assert {row.doc_id: row.text for row in results["suffix_dedup"]} == expected
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in results["suffix_dedup"]
    )


def test_mixing_upsamples_rows_unchanged_and_every_copy_is_packed(results):
    assert set(results["mixing"]) <= set(results["suffix_dedup"])
    copy_counts = Counter(row.doc_id for row in results["mixing"])
    packed_counts = Counter()
    assert set(copy_counts.values()) == {1, 2}
    for chunk in results["packing"]:
        packed_counts[chunk.doc_id] += chunk.length / chunk.doc_tokens
    assert packed_counts == pytest.approx(copy_counts)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path), [])).collect()
        == []
    )
