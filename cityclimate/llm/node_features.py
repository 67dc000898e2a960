"""DOM node features for main-text extraction: text density, position, sibling and tag/attribute features."""

from collections.abc import Iterator
from itertools import chain

import numpy as np

from cityclimate.llm.dom import TRAIT_FLAGS, Forest

# Traits that propagate from a node to all of its descendants.
_INHERITED_TRAITS = (
    "article",
    "main",
    "story",
    "chrome",
    "header",
    "form",
    "clutter",
    "comments",
)

# Sentinel distance used when there is no matching ancestor.
_MAX_DISTANCE = 99


class _FeatureExtractor:
    """Compute node features. Each public method yields one feature group as arrays over all nodes."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.nodes = np.arange(len(forest.parent))
        self.root = np.flatnonzero(forest.depth == 0)[forest.page]
        self.chars = forest.subtree_sums(forest.chars)
        self.some_chars = np.maximum(self.chars, 1)
        self.share = self.chars / self.some_chars[self.root]
        self.link_density = forest.subtree_sums(forest.link_chars) / self.some_chars
        self.run_length = self.chars / np.maximum(
            forest.subtree_sums(forest.has("text")), 1
        )
        self.has_headline = forest.subtree_sums(forest.has("headline")) > 0

    def densities(self) -> Iterator[np.ndarray]:
        """Yield text and link density features for the subtrees of each node, its parent and its grandparent."""
        forest = self.forest
        chars_per_node = self.chars / (forest.end - self.nodes)
        for ancestor in (self.nodes, forest.parent, forest.parent[forest.parent]):
            for values in (
                self.chars,
                self.share,
                self.link_density,
                self.run_length,
                chars_per_node,
                self.has_headline,
            ):
                yield values[ancestor]
        yield forest.subtree_sums(forest.stops) / self.some_chars

    def position(self) -> Iterator[np.ndarray]:
        """Yield each node's position in the page and its distance from the headline and the main text block."""
        forest, depth = self.forest, self.forest.depth
        char_offset = np.cumsum(forest.chars) - forest.chars
        headline_count = np.cumsum(forest.has("headline"))
        yield from (
            depth,
            (char_offset - char_offset[self.root]) / self.some_chars[self.root],
            headline_count - headline_count[self.root],
        )
        for mask in (self.has_headline, self.share > 0.4):
            ancestor = forest.nearest(mask)
            yield from (
                depth - depth[ancestor],
                depth[ancestor],
                self.link_density[ancestor],
                self.run_length[ancestor],
            )
        has_headline_child = (
            np.bincount(forest.parent, forest.has("headline"), len(depth)) > 0
        )
        yield self._relation(has_headline_child)

    def siblings(self) -> Iterator[np.ndarray]:
        """Yield features comparing each node with all its siblings and with its previous and next sibling."""
        forest = self.forest
        nodes = self.nodes
        parent = self.forest.parent
        sibling_count = np.bincount(parent[forest.depth > 0], minlength=len(nodes))[
            parent
        ]
        char_fraction = self.chars / self.some_chars[parent]
        yield from (
            sibling_count,
            sibling_count[parent],
            char_fraction,
            char_fraction * sibling_count,
        )
        next_sibling = np.where(forest.end < forest.end[parent], forest.end, nodes)
        prev_sibling = nodes.copy()
        prev_sibling[next_sibling[next_sibling > nodes]] = nodes[next_sibling > nodes]
        for sibling in (prev_sibling, next_sibling):
            is_similar = (forest.traits[sibling] == forest.traits) & (
                forest.end[sibling] - sibling == forest.end - nodes
            )
            for values in (self.chars[sibling], self.link_density[sibling], is_similar):
                yield np.where(sibling == nodes, -1, values)

    def traits(self) -> Iterator[np.ndarray]:
        """Yield tag and attribute features of each node and its ancestors. Text nodes inherit their parent's traits."""
        forest, has = self.forest, self.forest.has
        yield from (
            has(trait) | has(trait)[forest.parent] & has("text")
            for trait in TRAIT_FLAGS
        )
        yield from (self._within(has(trait)) for trait in _INHERITED_TRAITS)
        # Section and heading ids are often generated from the title, so they can match clutter keywords by accident.
        is_topic = has("anchor") & (
            has("section")
            | has("heading")
            | has("headline")
            | has("paragraph")
            | has("list")
        )
        has_clutter_keyword = has("clutter") | has("comments")
        is_clutter = has("chrome") | has_clutter_keyword & ~is_topic
        topic = forest.nearest(has_clutter_keyword & is_topic)
        yield from (
            np.where(is_topic[topic], values[topic], -1)
            for values in (self.link_density, self.run_length)
        )
        is_content = (has("article") | has("main") | has("story")) & ~is_clutter
        content_count = forest.subtree_sums(is_content)
        distances = []
        for mask in (
            is_content,
            is_clutter,
            has("form"),
            is_clutter & ~self.has_headline,
        ):
            ancestor = forest.nearest(mask)
            distances.append(
                np.where(
                    mask[ancestor], forest.depth - forest.depth[ancestor], _MAX_DISTANCE
                )
            )
            for values in (
                self.share,
                self.has_headline,
                content_count,
                has("modifier"),
            ):
                yield np.where(mask[ancestor], values[ancestor], -1)
        yield from (
            *distances,
            distances[0] - distances[1],
            forest.subtree_sums(is_clutter)[self.root],
        )
        # A class such as "has-sidebar" describes the page's layout, not its own element.
        in_clutter = self._within(is_clutter & ~has("modifier"))
        yield from (
            in_clutter,
            forest.subtree_sums(forest.chars * in_clutter) / self.some_chars,
        )
        yield from (
            self._relation(mask & ~in_clutter) for mask in (is_content, has("article"))
        )

    def _within(self, mask: np.ndarray) -> np.ndarray:
        return mask[self.forest.nearest(mask)]

    def _relation(self, mask: np.ndarray) -> np.ndarray:
        """Return 1 for matching nodes and their ancestors and descendants, -1 for others, 0 if the page has no match."""
        has_match = self.forest.subtree_sums(mask) > 0
        return np.where(has_match | self._within(mask), 1, -1) * has_match[self.root]


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with one row per node."""
    extractor = _FeatureExtractor(forest)
    columns = chain(
        extractor.densities(),
        extractor.position(),
        extractor.siblings(),
        extractor.traits(),
    )
    return np.ascontiguousarray(
        np.array([column.astype(np.float32) for column in columns]).T
    )
