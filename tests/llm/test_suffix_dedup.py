"""Tests for substring deduplication against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityclimate.llm import queries, suffix_dedup
from cityclimate.llm.multikey import multikey_argsort
from cityclimate.llm.repeats import DuplicateKeyFinder
from cityclimate.llm.suffix_dedup import remove_repeats
from cityclimate.llm.windows import Windows
from tests.llm.corpora import index_by_id, make_documents_df, generate_text


def reference_duplicate_masks(sequences: list, length: int) -> list[np.ndarray]:
    window_counts = Counter(
        tokens[start : start + length]
        for tokens in sequences
        for start in range(len(tokens) - length + 1)
    )
    masks = [np.zeros(len(tokens), bool) for tokens in sequences]
    for tokens, mask in zip(sequences, masks):
        for start in range(len(tokens) - length + 1):
            if window_counts[tokens[start : start + length]] > 1:
                mask[start : start + length] = True
    return masks


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def assert_matches_brute_force(
    spark, texts: list[str | None], length: int, **options
) -> None:
    encoded = [(text or "").encode() for text in texts]
    actual = index_by_id(
        remove_repeats(make_documents_df(spark, texts), length, **options)
    )
    for doc_id, (text, mask) in enumerate(
        zip(encoded, reference_duplicate_masks(encoded, length))
    ):
        assert list(map(tuple, actual[doc_id].removed)) == runs(mask)
        assert actual[doc_id].kept == np.frombuffer(text, np.uint8)[~mask].tobytes()


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), min_size=1))
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert [rows[i] for i in multikey_argsort(np.array(rows))] == sorted(rows)


@pytest.mark.parametrize(
    ("alphabet", "length"), [("ab", 17), ("a\0é", 12), ("abcdef", 1)]
)
def test_finds_duplicates_across_buckets_in_random_texts(spark, alphabet, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, length, suffixes_per_bucket=300)


def test_multi_pass_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("cityclimate.llm.suffix_dedup.BUCKETS_PER_PASS", 2)
    texts = ["".join(random.Random(seed).choices("ab", k=200)) for seed in range(50)]
    assert_matches_brute_force(spark, texts, 17, suffixes_per_bucket=300)


def test_handles_high_frequency_passage_and_min_length_boundary(spark):
    passage = generate_text(0, 120)
    below_threshold = "s" + "x1y2z" * 79 + "end"
    at_threshold = generate_text(1, 200, "abcdefgh")[:400]
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30 + seed)}"
        for seed in range(2, 150)
    ]
    texts += [
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        at_threshold[:200],
        at_threshold[200:],
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_handles_periodic_and_very_long_texts(spark):
    long_text = generate_text(5, 45_000)
    texts = [
        "a" * 300_000,
        "b" * 400,
        "c" * 401,
        "xyz " * 5_000 + "end",
        long_text + long_text[131_000:131_700],
        None,
        "",
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_word_level_dedup_ignores_whitespace(spark):
    passage = generate_text(1, 50)
    too_short = generate_text(2, 49)
    texts = [
        f"one {passage} two",
        "three\n" + passage.replace(" ", " \t"),
        f"4 {too_short} 5",
        f"6 {too_short} 7",
    ]
    actual = index_by_id(remove_repeats(make_documents_df(spark, texts), 50, "words"))
    assert [actual[doc_id].kept.decode() for doc_id in range(4)] == [
        "one  two",
        "three\n",
        *texts[2:],
    ]


def test_word_level_dedup_matches_brute_force(spark):
    texts = [
        " ".join(random.Random(seed).choices(["é", "bb"], k=150)) for seed in range(30)
    ]
    actual = index_by_id(remove_repeats(make_documents_df(spark, texts), 14, "words"))
    for doc_id, mask in enumerate(
        reference_duplicate_masks([tuple(text.split()) for text in texts], 14)
    ):
        word_spans = [
            word.span() for word in re.finditer(rb"\S+", texts[doc_id].encode())
        ]
        assert list(map(tuple, actual[doc_id].removed)) == [
            (word_spans[start][0], word_spans[end - 1][1]) for start, end in runs(mask)
        ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    texts = [
        generate_text(1, 90),
        generate_text(1, 90),
        generate_text(2, 90),
        generate_text(3, 90),
        generate_text(4, 90),
    ]
    colliding_columns = {
        name: ["own"] * 5 for name in ("id", "mark", "runs", "kept", "annotation")
    }
    actual = remove_repeats(
        make_documents_df(spark, texts, [7, 7, 7, None, None], **colliding_columns)
    ).collect()
    assert sorted(row.kept.decode() for row in actual) == sorted(["", "", *texts[2:]])
    assert {(row.id, row.mark, row.runs, row.annotation) for row in actual} == {
        ("own",) * 4
    }


def test_bucket_comparison_is_independent_of_shuffle_fetch_order():
    windows = Windows(40, "bytes")
    finder = DuplicateKeyFinder("S16", ("id", "mark", "start", "end"), shards=7)
    texts = [
        f"{generate_text(seed, 5)} {generate_text(0, 30)}".encode()
        for seed in range(1, 9)
    ]
    rows = [
        row
        for doc_id, text in enumerate(texts)
        for row in suffix_dedup._iter_text_suffixes(windows, doc_id, 0, text, set())
    ]

    def compare_bucket(suffix_rows: list) -> list:
        batch = pa.record_batch(
            list(map(pa.array, zip(*suffix_rows))), suffix_dedup._SUFFIX_COLUMNS
        )
        return list(suffix_dedup._compare_bucket(windows, finder, iter([batch])))

    assert compare_bucket(rows) == compare_bucket(rows[::-1])


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_corpus(spark, sample).collect()
    }
    actual = index_by_id(queries.suffix_dedup(spark, sample))
    word_masks = reference_duplicate_masks(
        [tuple(text.split()) for text in texts.values()], 50
    )
    for (doc_id, text), byte_mask, word_mask in zip(
        texts.items(), reference_duplicate_masks(list(texts.values()), 400), word_masks
    ):
        digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~byte_mask].tobytes()
        ).hexdigest()
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        deduped_text = text
        for start, end in reversed(runs(word_mask)):
            deduped_text = (
                deduped_text[: word_spans[start][0]]
                + deduped_text[word_spans[end - 1][1] :]
            )
        passage_fields = len(text) - len(deduped_text), deduped_text.decode()
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(text),
            byte_mask.sum(),
            len(runs(byte_mask)),
            digest,
            *passage_fields,
        )


def test_query_removes_passage_above_word_threshold_but_below_byte_threshold(
    spark, tmp_path
):
    passage = " ".join(map(str, range(51)))
    make_documents_df(spark, [f"a {passage}", f"{passage} b", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df = (
        queries.suffix_dedup(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("n_removed", "n_passage_bytes", "text")
    )
    assert list(map(tuple, actual_df.collect())) == [
        (0, len(passage), "a "),
        (0, len(passage), " b"),
        (0, 0, ""),
    ]
