"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Decoding then finds the most likely
selection of nodes under two constraints: descendants of a dropped element are also dropped, and
every kept element has at least one kept child.
"""

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cityclimate.llm.arrays import string_bytes
from cityclimate.llm.boosting import BoostedTrees, fit_trees
from cityclimate.llm.dom import Forest
from cityclimate.llm.examples import sample_examples
from cityclimate.llm.layouts import generate_synthetic_pages
from cityclimate.llm.node_features import node_features
from cityclimate.llm.tasks import with_arrow_columns, valid_utf8_or_empty

_DEFAULT_PAGE_COUNT = 900
_MIN_UNAMBIGUOUS_CHARS = 30


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the mask of nodes to keep that maximises total log-odds under the tree constraints."""
    parents = forest.parent.tolist()
    is_text = forest.has("text").tolist()
    # Best achievable score for each subtree, given that its root is kept.
    scores = log_odds.tolist()
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_text[node]:
            scores[node] += (
                min(scores[best_child[node]], 0) if best_child[node] >= 0 else -np.inf
            )
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] < 0 or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    keep_mask = []
    for node, parent in enumerate(parents):
        keep_mask.append(
            (parent == node or keep_mask[parent])
            and (scores[node] > 0 or best_child[parent] == node)
        )
    return np.array(keep_mask)


def _align_main_text(forest: Forest, main_texts: Iterable[str]) -> np.ndarray:
    """Flag the text runs that match their page's main text in order. Short runs must match at the current position."""
    remaining = [f" {' '.join(text.split())} " for text in main_texts]
    is_main = []
    for text, page in zip(forest.texts, forest.page.tolist()):
        offset = remaining[page].find(f" {text} ") if text else -1
        is_main.append(
            offset == 0 or offset > 0 and len(text) >= _MIN_UNAMBIGUOUS_CHARS
        )
        if is_main[-1]:
            remaining[page] = remaining[page][offset + len(text) + 1 :]
    return np.array(is_main)


def _build_training_rows(pages: Iterable[str], main_texts: Iterable[str]) -> np.ndarray:
    """Build one row per node: its features followed by a label for whether it contains main text."""
    forest = Forest.parse(pages)
    return np.column_stack(
        [
            node_features(forest),
            forest.subtree_sums(_align_main_text(forest, main_texts)) > 0,
        ]
    )


def fit_extractor(
    labelled: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    max_pages: int = 1_000,
) -> BoostedTrees:
    """Fit an extractor on all nodes of at most ``max_pages`` pages labelled with their main text.

    Executors parse and label the pages, and the driver collects about 0.5 KB per node. Rows with null
    text are dropped; if no rows remain, this falls back to ``standard_extractor``.
    """

    def encode_training_rows(pages: pa.Array, main_texts: pa.Array) -> list[list]:
        pairs = zip(pages.to_pylist(), main_texts.to_pylist())
        return [
            [
                [row.tobytes() for row in _build_training_rows([page], [text])]
                for page, text in pairs
            ]
        ]

    examples = sample_examples(labelled, html_col, col(text_col), max_pages)
    with_nodes = with_arrow_columns(
        examples,
        [col("text"), col("label")],
        encode_training_rows,
        "nodes array<binary>",
    )
    encoded_rows = (
        with_nodes.select("draw", "nodes")
        .toArrow()
        .sort_by("draw")["nodes"]
        .combine_chunks()
        .flatten()
    )
    if not len(encoded_rows):
        return standard_extractor()
    rows = string_bytes(encoded_rows)[0].view(np.float32).reshape(len(encoded_rows), -1)
    return fit_trees(rows[:, :-1], rows[:, -1])


@cache
def standard_extractor() -> BoostedTrees:
    """Return the general-purpose extractor, fitted once per process on synthetic pages."""
    rows = _build_training_rows(*zip(*generate_synthetic_pages(_DEFAULT_PAGE_COUNT)))
    return fit_trees(rows[:, :-1], rows[:, -1])


def predict_main_texts(model: BoostedTrees, pages: list[str]) -> list[str]:
    """Return each page's predicted main text, with the selected text runs joined by spaces."""
    forest = Forest.parse(pages)
    selected_nodes = np.flatnonzero(
        decode(forest, model.log_odds(node_features(forest))) & forest.has("text")
    )
    texts_by_page = [[] for _ in pages]
    for node, page in zip(
        selected_nodes.tolist(), forest.page[selected_nodes].tolist()
    ):
        texts_by_page[page].append(forest.texts[node])
    return [" ".join(texts) for texts in texts_by_page]


def extract_main_text(
    pages: DataFrame, model: BoostedTrees | None = None, html_col: str = "html"
) -> DataFrame:
    """Add ``text``: each full page's article and headline, without menus, adverts, comments or other boilerplate.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are joined in
    document order. Null or empty pages, and pages without main text, yield an empty string. Malformed markup
    is parsed best-effort. All rows are kept, including duplicates, and an existing ``text`` column is overwritten.
    """
    extractor = model or standard_extractor()

    def extract(html: pa.Array) -> list[list[str]]:
        return [predict_main_texts(extractor, html.to_pylist())]

    return with_arrow_columns(
        pages, [valid_utf8_or_empty(html_col)], extract, "text string"
    )
