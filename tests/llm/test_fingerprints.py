"""Test content-defined chunking against a byte-by-byte reference, and check containment scores."""

import pyarrow as pa
import pytest
import xxhash

from cityclimate.llm import fingerprints
from cityclimate.llm.fingerprints import (
    ChunkingConfig,
    add_containment,
    add_fingerprints,
    chunk_sets,
)
from cityclimate.llm.queries import read_corpus
from cityclimate.llm.succession import with_next_text
from tests.llm.corpora import index_by_id, make_documents_df, generate_text
from tests.support import to_sorted_tuples


def reference_fingerprints(text: str, config: ChunkingConfig) -> set[int]:
    base_threshold = 2**32 // (config.usual - config.smallest)
    chunks, rolling_hash = [b""], 0
    for byte in text.encode():
        rolling_hash = (2 * rolling_hash + int(fingerprints._GEAR_TABLE[byte])) % 2**32
        chunks[-1] += bytes([byte])
        size = len(chunks[-1])
        threshold = (
            base_threshold >> config.normalisation
            if size <= config.usual
            else base_threshold << config.normalisation
        )
        if size == config.largest or (
            size >= config.smallest and rolling_hash < threshold
        ):
            chunks.append(b"")
    return {
        xxhash.xxh3_64_intdigest(chunk) >> 16 << 16 | len(chunk)
        for chunk in chunks
        if chunk
    }


@pytest.mark.parametrize("sizes", [ChunkingConfig(), ChunkingConfig(64, 200, 300, 2)])
def test_chunks_match_reference(sizes):
    texts = ["", "a" * 1000, *(generate_text(seed, 7 * seed) for seed in range(40))]
    assert chunk_sets(pa.array(texts), sizes) == [
        reference_fingerprints(text, sizes) for text in texts
    ]


def test_containment_is_shift_resistant_and_measures_overlap(spark):
    text = generate_text(1, 40_000)
    other_text = generate_text(2, 40_000)
    versions = [
        text,
        f"x{text}",
        f"{other_text} {text}",
        text[: len(text) // 4] + other_text,
        other_text,
    ]
    fingerprinted_df = add_fingerprints(
        make_documents_df(spark, [text] * 5, version=versions),
        against={"version": "version"},
    )
    actual = index_by_id(
        add_containment(fingerprinted_df, "fingerprint", "version_fingerprint")
    )
    assert [actual[doc_id].near_version for doc_id in range(5)] == pytest.approx(
        [1, 1, 1, 0.25, 0], abs=0.01
    )
    assert all(row.containment == row.near_version for row in actual.values())
    assert (
        actual[0].fingerprint == actual[0].version_fingerprint == actual[4].fingerprint
    )


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    other_texts = ["", "a", None, "a", "a"]
    docs = make_documents_df(
        spark,
        [None, "", "a", "a", "a"],
        [None, 1, 2, 3, 3],
        other=other_texts,
        fingerprint=[0] * 5,
    )
    actual = (
        add_fingerprints(docs, against={"other": "other"}).orderBy("doc_id").collect()
    )
    assert [(len(row.fingerprint), row.near_other) for row in actual] == [
        (0, 1),
        (0, 0),
        (16, 0),
        (16, 1),
        (16, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        add_fingerprints(make_documents_df(spark, [])).collect()
        == with_next_text(make_documents_df(spark, [])).collect()
        == []
    )


def test_with_next_text_orders_duplicate_and_null_ids(spark):
    docs = make_documents_df(
        spark,
        ["a", "b", "c", "c", None, "e"],
        [2**62, 2, 2, 2, -900, None],
        run=["own"] * 6,
    )
    expected = [
        (None, "e", "a"),
        (-900, "", "e"),
        (2, "b", ""),
        (2, "c", "b"),
        (2, "c", "c"),
        (2**62, "a", "c"),
    ]
    assert to_sorted_tuples(with_next_text(docs)) == expected


def test_containment_of_adjacent_sample_documents_matches_reference(spark, sample):
    docs = read_corpus(spark, sample)
    actual = index_by_id(
        add_fingerprints(with_next_text(docs), against={"next": "next_text"})
    )
    ids, texts = zip(*to_sorted_tuples(docs.select("doc_id", "text")))
    chunks = [reference_fingerprints(text, ChunkingConfig()) for text in texts]
    for i, doc_id in enumerate(ids):
        chunk_sizes, shared_sizes = (
            [chunk % 2**16 for chunk in chunk_set]
            for chunk_set in (chunks[i], chunks[i] & chunks[i - 1])
        )
        assert (actual[doc_id].next_text, actual[doc_id].near_next) == (
            texts[i - 1],
            sum(shared_sizes) / max(sum(chunk_sizes), 1),
        )
        assert actual[doc_id].fingerprint == "".join(
            f"{chunk:016x}" for chunk in sorted(chunks[i])
        )
