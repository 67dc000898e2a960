"""Parse the block structure of web pages into flat arrays, with one node per block element and per text run."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from html.parser import HTMLParser
from operator import or_

import numpy as np

# HTML tags grouped by their role in text extraction. All other tags are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main marquee menu nav ol option p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "annotation annotation-xml audio button canvas datalist iframe noscript object rp rt script select style svg "
    "template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Blocks whose entire text is often wrapped in a styling element with an arbitrary class name.
_LABELLED_TAGS = frozenset("h1 li dd dt td th".split())

# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Node traits mapped to the tags that set them.
TAG_TRAITS = {
    "paragraph": "p pre blockquote figcaption",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table tbody thead tr",
    "item": "li dd dt td th",
    "section": "section",
    "article": "article",
    "main": "main",
    "chrome": "nav aside footer dialog menu",
    "header": "header",
    "form": "form fieldset label",
}

# Additional traits mapped to the class, id or role tokens that set them.
TOKEN_TRAITS = {
    "story": "article blog body content entry main post prose story text",
    "clutter": (
        "ad ads adsbygoogle adv advert advertisement advertising alert banner bio breadcrumb breadcrumbs byline "
        "complementary consent contentinfo cookie cookies copyright cta dialog disclaimer foot footer gdpr legal "
        "login masthead menu meta modal nav navbar navigation newsletter notice overlay pager pagination paywall "
        "popular popup promo promotion rail recommended related search share sharing side sidebar signup skip "
        "social sponsor sponsored subscribe tags teaser toolbar topbar trending widget"
    ),
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses reviews",
    "header": "head header top",
    "modifier": "enabled has layout no open with wrap wrapper",
}

# Generic tokens that describe only an element's layout.
SHAPE_WORDS = "area bar block box buttons container form icons links list panel section slot thread".split()

# ``anchor`` flags ids such as "side-effects", where a trait token may just be part of a topic name.
TRAIT_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate({"text": "", "anchor": "", **TAG_TRAITS, **TOKEN_TRAITS})
}
_FLAGS_BY_TAG = {
    tag: TRAIT_FLAGS[name] for name, tags in TAG_TRAITS.items() for tag in tags.split()
}
_FLAGS_BY_TOKEN = {
    token: TRAIT_FLAGS[name]
    for name, tokens in TOKEN_TRAITS.items()
    for token in tokens.split()
}
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the trait flags set by an element's attributes and whether the attributes hide it."""
    traits, hidden = 0, False
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            tokens = [token.lower() for token in _TOKEN_PATTERN.findall(value or "")]
            traits |= (
                token_flags := reduce(
                    or_, (_FLAGS_BY_TOKEN.get(token, 0) for token in tokens), 0
                )
            )
            if (
                name == "id"
                and token_flags
                and any(
                    token not in _FLAGS_BY_TOKEN and token not in SHAPE_WORDS
                    for token in tokens
                )
            ):
                traits |= TRAIT_FLAGS["anchor"]
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hidden = True
    return traits, hidden


class _PageParser(HTMLParser):
    """Appends one page's nodes to ``nodes`` and ``texts`` in document order. Tolerates malformed markup."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open: list[tuple[str, int, bool]] = []
        self._open_tags = Counter()
        self._inline_tags = Counter()
        # Stack of open inline elements with traits, as (tag, accumulated traits, enclosing block depth).
        self._inline: list[tuple[str, int, int]] = []
        self._run = []
        self._run_traits = -1
        self._linked = 0
        self._link_depth = 0
        self._open.append(("", self._add(0), False))

    def read(self, html: str) -> None:
        self.feed(html)
        self.close()
        while self._open:
            self._end()

    def _add(self, traits: int, text: str = "") -> int:
        node = len(self._nodes)
        parent = self._open[-1][1] if self._open else node
        punctuation_count = text.count(".") + text.count(",") + text.count("。")
        self._nodes.append(
            [
                parent,
                node + 1,
                len(self._open),
                traits,
                len(text),
                min(self._linked, len(text)),
                punctuation_count,
            ]
        )
        self._texts.append(text)
        return node

    def _inline_traits(self) -> int:
        """Return the combined traits of the open inline elements in the innermost block."""
        return (
            self._inline[-1][1]
            if self._inline and self._inline[-1][2] == len(self._open)
            else 0
        )

    def _end_run(self) -> None:
        """Flush the text run without splitting sentences. Only inline traits spanning the whole run add a wrapper node."""
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            if (
                needs_wrapper := self._run_traits & TRAIT_FLAGS["clutter"]
                and self._open[-1][0] not in _LABELLED_TAGS
            ):
                self._open.append(("", self._add(self._run_traits), False))
            self._add(TRAIT_FLAGS["text"], text)
            if needs_wrapper:
                self._nodes[self._open.pop()[1]][1] = len(self._nodes)
        self._run, self._run_traits, self._linked = [], -1, 0

    def _end_inline(self) -> str:
        tag = self._inline.pop()[0]
        self._inline_tags[tag] -= 1
        return tag

    def _end(self) -> str:
        if not self._open[-1][2]:
            self._end_run()
        tag, node, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._nodes[node][1] = len(self._nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        while self._inline and self._inline[-1][2] > len(self._open):
            self._end_inline()
        return tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr"):
            return self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        # Treat a custom element's tag name as a class name.
        traits, hidden_by_attrs = _parse_attributes(
            [("class", tag), *attrs] if "-" in tag else attrs
        )
        is_block = tag in _BLOCK_TAGS
        while is_block and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end()
        _, node, is_hidden = self._open[-1]
        is_hidden = is_hidden or hidden_by_attrs or tag in _HIDDEN_TAGS
        if is_hidden or is_block:
            if not is_hidden:
                self._end_run()
                node = self._add(
                    traits | _FLAGS_BY_TAG.get(tag, 0) | self._inline_traits()
                )
            name = "h1" if tag in _HEADING_TAGS else tag
            self._open.append((name, node, is_hidden))
            self._open_tags[name] += 1
        elif traits or self._inline_tags[tag]:
            self._inline.append((tag, traits | self._inline_traits(), len(self._open)))
            self._inline_tags[tag] += 1
        if tag == "a":
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        tag = "h1" if tag in _HEADING_TAGS else tag
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._end() != tag:
                pass
        elif self._inline and self._inline_tags[tag]:
            while self._end_inline() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._run.append(data)
            if self._run_traits and not data.isspace():
                self._run_traits &= self._inline_traits()
            self._linked += len(data) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse ``<![...>`` as a comment, whereas the base class rejects most forms of it.
        return self.parse_bogus_comment(i)


@dataclass(frozen=True)
class Forest:
    """Nodes of multiple pages in document order. A root is its own ``parent``; ``end`` is the exclusive subtree end."""

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    traits: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    stops: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        """Parse one or more pages, skipping scripts, styles, controls and hidden elements."""
        nodes, texts = [], []
        for html in pages:
            _PageParser(nodes, texts).read(html)
        return cls(*np.array(nodes).T.copy(), texts)

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    def has(self, trait: str) -> np.ndarray:
        """Return a boolean mask of the nodes that have ``trait``."""
        return self.traits & TRAIT_FLAGS[trait] > 0

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to the root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors
