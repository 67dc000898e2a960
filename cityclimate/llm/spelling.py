"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Neighbouring words are the pairs accepted by composing the vocabulary's acceptor, a one-edit transducer and the
acceptor again (see ``automata``). No task builds the full automaton. It is partitioned by initial state:

- Once a ``prefix`` has been matched, both words of a pair are among the words with that prefix.
- If the edit immediately follows the prefix, the words have the same ending, so they also share a ``suffix``.

Oversized partitions are split recursively on one more character. Each task minimises the acceptor of the
``core`` between prefix and suffix, and enumerates the pairs accepted from its own initial state.
"""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from cityclimate.llm.automata import Acceptor, find_accepted_pairs
from cityclimate.llm.tasks import (
    materialize_to_storage,
    compute_num_partitions,
    text_or_empty,
)
from cityclimate.operators.filters import filter_not_null
from cityclimate.operators.reshape import union_by_name
from cityclimate.operators.skew import join_lookup

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Building the acceptor for this many words takes about 100 MB.
WORDS_PER_PARTITION = 100_000

_PARTITION_KEYS = ["prefix", "suffix", "edit"]


def explode_words(
    docs: DataFrame, text_col: str = "text", pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return one row per regex match in the full text, adding the match as ``word`` with only A-Z lowercased.

    Null or empty texts produce no rows, duplicate rows are kept, and an existing ``word`` column is replaced.
    """
    words_df = docs.withColumn(
        "word", explode(regexp_extract_all(text_or_empty(text_col), lit(pattern), 0))
    )
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    lower_if_ascii = when(octet_length("word") == length("word"), lower("word"))
    return words_df.withColumn(
        "word",
        lower_if_ascii.otherwise(translate("word", ascii_uppercase, ascii_lowercase)),
    )


def count_words(
    words_df: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each non-null ``word`` and its count ``n``, filtered by ``min_length`` (code points) and ``min_count``."""
    counts_df = (
        filter_not_null(words_df, "word")
        .filter(length("word") >= min_length)
        .groupBy("word")
        .count()
    )
    return materialize_to_storage(
        counts_df.filter(col("count") >= min_count).withColumnRenamed("count", "n")
    )


def _split_partitions(words_df: DataFrame) -> DataFrame:
    """Assign words to child partitions that together accept the same pairs as their parent.

    Two cores of at most one character share neither a prefix nor a suffix. They get a separate
    partition, whose size is bounded by the alphabet.
    """
    children_expr = """array(
        if(edit = 'anywhere' AND core != '',
           (prefix || left(core, 1) AS prefix, substring(core, 2) AS core, suffix, edit), NULL),
        if(core != '',
           (prefix, left(core, length(core) - 1) AS core, right(core, 1) || suffix AS suffix, 'at once' AS edit), NULL),
        if(length(core) <= 1, (prefix, core, suffix, 'whole core' AS edit), NULL))"""
    return words_df.selectExpr("word", "n", f"inline(array_compact({children_expr}))")


def partition_vocabulary(
    vocabulary_df: DataFrame, max_words: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Return one row per ``word`` and partition it belongs to, with its ``n`` and ``core``."""
    pending_df = vocabulary_df.selectExpr(
        "word",
        "n",
        "'' AS prefix",
        "word AS core",
        "'' AS suffix",
        "'anywhere' AS edit",
    )
    completed_dfs = []
    while True:
        words_df = materialize_to_storage(_split_partitions(pending_df))
        sizes_df = (
            words_df.filter("edit != 'whole core'").groupBy(*_PARTITION_KEYS).count()
        )
        oversized_df = materialize_to_storage(
            sizes_df.filter(col("count") > max_words).drop("count")
        )
        if oversized_df.isEmpty():
            return union_by_name([*completed_dfs, words_df])
        completed_dfs.append(
            join_lookup(
                words_df, oversized_df, _PARTITION_KEYS, "left_anti", spread_by="word"
            )
        )
        pending_df = join_lookup(
            words_df, oversized_df, _PARTITION_KEYS, "left_semi", spread_by="word"
        )


def _match_partition_words(partition: pa.Table) -> pa.Table:
    words = partition.sort_by("core")
    initial_state = "anywhere" if words["edit"][0].as_py() == "anywhere" else "at once"
    index_pairs = find_accepted_pairs(
        Acceptor.of(words["core"].to_pylist()), initial_state
    )
    left, right = (
        words.take(indices)
        for indices in np.hstack([np.zeros((2, 0), np.int64), *index_pairs])
    )
    return pa.table(
        {
            "word": left["word"],
            "n": left["n"],
            "near": right["word"],
            "near_n": right["n"],
        }
    )


def find_one_edit_pairs(
    vocabulary_df: DataFrame, max_words: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Return ``word``, ``n``, ``near`` and ``near_n`` for all word pairs at edit distance 1, in both orders.

    An edit inserts, deletes or substitutes one code point, so each word has few neighbours regardless of
    vocabulary size. ``max_words`` limits the partition size and does not affect the result.
    """
    if max_words < 1:
        raise ValueError("a partition must hold at least one word")
    words_df = partition_vocabulary(vocabulary_df, max_words)
    partitioned_df = words_df.repartition(
        compute_num_partitions(words_df.sparkSession, 2 * words_df.count(), max_words),
        *_PARTITION_KEYS,
    )
    pairs_df = partitioned_df.groupBy(*_PARTITION_KEYS).applyInArrow(
        _match_partition_words, "word string, n long, near string, near_n long"
    )
    both_orders_expr = "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
    return pairs_df.distinct().selectExpr(both_orders_expr)


def _roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` with a ``form`` by pointer jumping, doubling the hops per iteration."""
    links_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hop_df = links_df.selectExpr("word AS root", "root AS further")
        joined_df = materialize_to_storage(
            join_lookup(links_df, next_hop_df, "root", spread_by="word")
        )
        links_df = joined_df.selectExpr("word", "coalesce(further, root) AS root")
        if joined_df.filter("further IS NOT NULL").isEmpty():
            return links_df


def group_variants(
    vocabulary_df: DataFrame, min_ratio: float = 2, max_words: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word from ``count_words``.

    ``form`` is the most frequent neighbour, with ties broken by code point order, provided it occurs at
    least ``min_ratio`` times as often as the word. Otherwise ``form`` and ``form_n`` are null. ``root``
    is the last word in the chain of forms. An empty vocabulary produces no rows.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")
    pairs_by_word = find_one_edit_pairs(vocabulary_df, max_words).groupBy("word")
    neighbours_df = pairs_by_word.agg(
        count("*").alias("n_near"), expr("min(struct(-near_n, near, near_n)) AS best")
    )
    has_form = col("best.near_n") >= min_ratio * col("n")
    forms_df = materialize_to_storage(
        vocabulary_df.join(neighbours_df, "word", "left").select(
            "word",
            when(has_form, col("best.near")).alias("form"),
            "n",
            expr("coalesce(n_near, 0L) AS n_near"),
            when(has_form, col("best.near_n")).alias("form_n"),
        )
    )
    with_roots_df = join_lookup(forms_df, _roots(forms_df), "word")
    return with_roots_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
