"""Synthetic HTML pages with known main text, used to train the default extractor.

Crawled pages are unlabeled, so these are generated from common page components with random nesting
and sizes. They use semantic tags, descriptive class names or neither. Some names are deliberately
misleading: article sections and inline elements carry boilerplate keywords, and boilerplate carries
unknown ones.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase

from cityclimate.llm.dom import SHAPE_WORDS, TOKEN_TRAITS


class _SyntheticPageBuilder:
    """Builds one page and records its main text."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._words = [
            "".join(self._random.choices(ascii_lowercase, k=2 + i % 8))
            for i in range(200)
        ]
        self._style = self._pick("tags", "tags", "names", "names", "bare")
        self.main_blocks: list[str] = []

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            self._words,
            k=round(min_words * (max_words / min_words) ** self._random.random()),
        )
        return " ".join(
            map(
                str.__add__,
                words,
                self._random.choices(["", ",", "."], [12, 1, 1], k=len(words)),
            )
        )

    def _name(self, trait: str) -> str:
        return self._pick(*TOKEN_TRAITS[trait].split())

    def _topic(self) -> str:
        """Return a topic slug that incidentally contains a boilerplate keyword."""
        keyword = self._name(self._pick("clutter", "clutter", "comments", "header"))
        filler = self._pick(*self._words)
        return self._pick(
            f"{keyword}-{filler}",
            f"{filler}-{keyword}",
            f"{filler}-{keyword}-{self._pick(*self._words)}",
        )

    def _anchor(self) -> str:
        return self._pick("", f' id="{self._topic()}"')

    def _box(self, inner_html: str, tag: str | None, trait: str) -> str:
        """Wrap HTML in a container that uses the page's markup style, or occasionally a different one."""
        style = self._style if self._chance(0.8) else self._pick("tags", "names")
        shape_word = self._pick(*SHAPE_WORDS)
        random_word = self._pick(*self._words)
        name = self._name(trait) + self._pick(
            "", "", "", "", f"-{shape_word}", "-content", "-wrapper", " post", " top"
        )
        if style == "tags" and tag:
            return f'<{tag} class="{self._pick("", random_word, name)}">{inner_html}</{tag}>'
        if style == "bare":
            return f'<div class="{random_word}">{inner_html}</div>'
        if self._chance(0.2):
            return (
                f'<section {self._pick("class", "id")}="{name}">{inner_html}</section>'
            )
        return f'<div {self._pick("class", "class", "id")}="{name}{self._pick("", "", f"-{random_word}")}">{inner_html}</div>'

    def _links(self) -> str:
        template = self._pick(
            "<li>{}</li>", "<li>{}</li>", "{} | ", "{} ", "<div>{}</div>"
        )
        max_words = self._pick(2, 3, 10)
        links = self._some(
            lambda: template.format(f'<a href="/">{self._prose(1, max_words)}</a>'),
            2,
            6,
        )
        return f"<ul>{links}</ul>" if "li" in template else links

    def _blurb(self) -> str:
        text = self._prose(2, 25 if self._style == "bare" else 120)
        return self._pick(
            text + " ",
            f"<p>{text}</p>",
            f'<p>{text} <a href="/">{self._prose(1, 3)}</a></p>',
        )

    def _subhead(self) -> str:
        return self._pick("", f"<h3>{self._prose(1, 5)}</h3>")

    def _notice(self) -> str:
        if self._style != "bare" and self._chance(0.2):
            tag = self._pick("p", "span")
            return f'<div></div><{tag} class="{self._name("clutter")}">{self._prose(1, 25)}</{tag}><div></div>'
        return self._box(
            self._some(self._blurb, 1, 2), self._pick(None, None, "aside"), "clutter"
        )

    def _menu(self) -> str:
        if self._style != "bare" and self._chance(0.1):
            return f'<section id="{self._topic()}">{self._subhead()}{self._links()}</section>'
        return self._box(self._links(), "nav", "clutter")

    def _header(self) -> str:
        title = self._pick(
            "", "<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"
        ).format(self._prose(1, 4))
        return self._box(
            title + self._some(self._blurb, 0, 1) + self._some(self._menu, 0, 1),
            "header",
            "header",
        )

    def _footer(self) -> str:
        return self._box(
            self._some(self._blurb, 1, 2) + self._some(self._links, 0, 1),
            "footer",
            "clutter",
        )

    def _form(self) -> str:
        return f"<form>{self._subhead()}{self._blurb()}<label>{self._prose(1, 6)}</label><input></form>"

    def _teaser(self) -> str:
        return self._box(
            f'<h3><a href="/">{self._prose(3, 9)}</a></h3><p>{self._prose(5, 30)}</p>',
            "article",
            "story",
        )

    def _sidebar(self) -> str:
        content = self._subhead() + self._some(
            self._pick(self._links, self._blurb, self._teaser), 1, 3
        )
        return self._box(
            content + self._some(self._links, self._style == "bare", 1),
            "aside",
            "clutter",
        )

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article")
        class_name = self._pick("", "comment") * (self._style != "bare")
        author = self._pick(
            "<div>{}</div>",
            '<a href="/">{}</a>',
            "<b>{}</b>",
            *[""] * (self._style != "bare"),
        )
        body = self._pick("<p>{}</p>", '<div class="text"><p>{}</p></div>')
        max_words = 50 if self._style == "bare" else 250
        template = f'<{tag} class="{class_name}">{author}{body}</{tag}>'
        thread = self._some(
            lambda: template.format(self._prose(1, 3), self._prose(4, max_words)), 1, 6
        )
        return self._box(self._subhead() + thread, None, "comments")

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate and record a block of main text, which may contain a link."""
        self.main_blocks.append(text := self._prose(min_words, max_words))
        if self._chance(0.25):
            words = text.split()
            link_end = self._random.randint(1, min(len(words), 8))
            class_name = self._topic() if link_end < len(words) else ""
            return f'<a class="{class_name}" href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}'
        return text

    def _passage(self) -> str:
        variant = self._random.randrange(12)
        if variant == 0:
            return (
                f"<ul>{self._some(lambda: f'<li>{self._main(1, 25)}</li>', 2, 5)}</ul>"
            )
        if variant == 1:
            rows = self._some(
                lambda: f"<tr><td>{self._main(1, 5)}<td>{self._main(1, 12)}", 1, 3
            )
            return f"<table{self._anchor()}>{rows}</table>"
        if variant in (2, 11):
            intro = f"<h2>{self._main(1, 9)}</h2><p>{self._main(10, 120)}</p>"
            return f"<section{self._anchor()}>{intro}{self._some(self._passage, 0, 2)}</section>"
        if variant == 3:
            id_attr = self._pick(
                self._anchor(), self._anchor(), f' id="{self._name("clutter")}"'
            )
            return f"<h2{id_attr}>{self._main(1, 9)}</h2>"
        if variant == 4 and self._style != "bare":
            return self._pick(
                self._notice, self._notice, self._sidebar, self._form, self._menu
            )()
        templates = (
            "<blockquote><p>{}</p></blockquote>",
            "<pre>{}</pre>",
            "<div>{}</div>",
            "<div></div>{}<div></div>",
        )
        paragraph = (
            f"<p{self._anchor() * (variant == 7)}>{{}}</p>"
            if variant >= 7
            else self._pick(*templates)
        )
        return paragraph.format(self._main(2, 250))

    def _extras(self) -> str:
        builders = self._sidebar, self._comments, self._form, self._footer
        return "".join(builder() for builder in builders if self._chance(0.2))

    def _story(self) -> str:
        """Generate the article's headline and body. Pages in the ``bare`` style get longer opening blocks."""
        headline = (
            self._pick(*["<h1>{}</h1>"] * 4, "<h2>{}</h2>").format(self._main(1, 14))
            if self._chance(0.75)
            else ""
        )
        if self._style != "bare" and self._chance(0.2):
            headline = self._box(
                f'{headline}<p class="byline">{self._prose(2, 8)}</p>',
                "header",
                "header",
            )
        return headline + self._blocks(40 if self._style == "bare" else 1)

    def _blocks(self, min_words: int) -> str:
        template = self._pick(
            "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>"
        )
        intro = self._some(
            lambda: template.format(self._main(min_words, 300)), 1, self._pick(1, 4)
        )
        return intro + self._some(self._passage, 0, self._pick(0, 2, 4, 8, 24))

    def _article(self) -> str:
        if self._style != "bare":
            return self._box(
                self._story() + self._extras(),
                self._pick("article", "article", "main"),
                "story",
            )
        if self._chance(0.65):
            return f"<div>{self._story()}</div>"
        top, bottom = (self._pick("", f"<tr><td>{self._blurb()}") for _ in range(2))
        sidebar = self._pick("", f"<td>{self._links()}")
        return f"<table>{top}<tr><td>{self._links()}<td>{self._story()}{sidebar}{bottom}</table>"

    def _wrap(self, inner_html: str) -> str:
        layout = f'<div class="{self._name("modifier")}-{self._pick("sidebar", "ads", "nav", "comments")}">{{}}</div>'
        semantic_templates = (
            []
            if self._style == "bare"
            else [layout, '<div id="content">{}</div>', "<main>{}</main>"]
        )
        template = self._pick(
            "<div>{}</div>",
            "<div>{}</div>",
            "<table><tr><td>{}</table>",
            "<form>{}</form>",
            *semantic_templates,
        )
        return template.format(inner_html) if self._chance(0.4) else inner_html

    def _stray(self) -> str:
        """Generate boilerplate with no identifying tag, class or id."""
        return f"<div>{self._pick(self._blurb, self._links)()}</div>"

    def _plain_page(self) -> str:
        """Generate a page where any boilerplate is identified by its markup and everything else is the article."""
        boilerplate_prob = self._pick(0, 0.5, 0.5)
        builder_groups = (self._header, self._menu, self._notice), (
            self._sidebar,
            self._comments,
            self._form,
            self._footer,
        )
        top, bottom = (
            "".join(builder() for builder in builders if self._chance(boilerplate_prob))
            for builders in builder_groups
        )
        if self._chance(0.12):
            return top + self._pick("", "<article></article>") + bottom
        article = self._some(
            lambda: f"<h1>{self._main(1, 14)}</h1>", 0, 1
        ) + self._blocks(1)
        return top + self._pick(article, f"<div>{article}</div>") + bottom

    def page(self) -> str:
        """Generate the page's HTML."""
        if self._style != "bare" and self._chance(0.4):
            return self._plain_page()
        top_builders = (
            self._notice,
            self._header,
            self._menu,
            self._notice,
            self._sidebar,
            self._stray,
        )
        bottom_builders = (
            self._comments,
            self._sidebar,
            self._stray,
            self._footer,
            self._notice,
        )
        top, bottom = (
            "".join(builder() for builder in builders if self._chance(0.45))
            for builders in (top_builders, bottom_builders)
        )
        middle = self._wrap(
            self._wrap(self._article() + self._extras()) + self._extras()
        )
        return f"<html><body>{self._wrap(top + middle + bottom)}</body></html>"


def generate_synthetic_pages(
    num_pages: int, first_seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield the HTML and main text of ``num_pages`` deterministically generated pages."""
    for seed in range(first_seed, first_seed + num_pages):
        builder = _SyntheticPageBuilder(seed)
        yield builder.page(), " ".join(builder.main_blocks)
