"""Round-trip tests for sequence packing against the reference tokenizer."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cityclimate.llm import queries, tokens
from cityclimate.llm.packing import pack_sequences
from cityclimate.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import make_documents_df, generate_text

WORD_BPE_FILE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [*"aB's~ 9.\t\n\x0b\x1c\x85\xa0́　Σİ漢😀", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    return Encoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(encoders[1], text) for text in texts
    ]


def test_full_word_cache_does_not_affect_encoding(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    for text in (generate_text(seed, 100) for seed in range(4)):
        assert encoders[0].encode(pa.array([text]))[0].tolist() == reference_token_ids(
            encoders[1], text
        )


def test_packed_chunks_reconstruct_documents(spark):
    texts = [
        None,
        "",
        " ",
        *(generate_text(seed, 37 * seed) for seed in range(1, 30)),
        generate_text(0, 30_000),
    ]
    chunks = (
        pack_sequences(
            make_documents_df(spark, texts),
            resolve_tokenizer_path(WORD_BPE_FILE),
            1,
            256,
        )
        .orderBy("start")
        .collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE_FILE))
    tokens_by_doc = defaultdict(list)
    lengths_by_doc = defaultdict(list)
    positions_by_bucket = defaultdict(list)
    for chunk in chunks:
        assert (chunk.start, chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            1 << chunk.bucket,
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        lengths_by_doc[chunk.doc_id, chunk.doc_tokens].append(chunk.length)
        positions_by_bucket[chunk.bucket].append(chunk.place)
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(tokenizer, text), 1]
        for doc_id, text in enumerate(texts)
    }
    for (_, num_tokens), lengths in lengths_by_doc.items():
        assert lengths == [256] * (num_tokens // 256) + [
            1 << bit for bit in range(7, -1, -1) if num_tokens >> bit & 1
        ]
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_bucket.values()
    )
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs_df = make_documents_df(
        spark, ["a"] * 3, [4, 4, None], length=["own"] * 3, bucket=["own"] * 3
    )
    chunks = (
        pack_sequences(docs_df, resolve_tokenizer_path(WORD_BPE_FILE), 1)
        .orderBy("doc_id")
        .collect()
    )
    assert [(chunk.doc_id, chunk.length) for chunk in chunks] == [
        (None, 2),
        (4, 2),
        (4, 2),
    ]
    assert {chunk.place for chunk in chunks} == {0, 1, 2}


def test_handles_empty_input_and_rejects_invalid_sequence_length(spark):
    assert (
        pack_sequences(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_BPE_FILE), 1
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_BPE_FILE), 1, 1000
        )


def test_sample_corpus_checksums_match_reference(spark, sample):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE_FILE))
    tokens_by_doc = {
        row.doc_id: [*reference_token_ids(tokenizer, row.text), 1]
        for row in queries.read_corpus(spark, sample).collect()
    }
    chunks = queries.packed_sequences(spark, sample).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        expected = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.offset) == (zlib.crc32(expected.tobytes()), 0)
