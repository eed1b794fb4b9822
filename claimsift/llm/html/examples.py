"""Generate labelled training pages without manual annotation.

Pages that mark their article with semantic tags are labelled from their markup. Since a corpus may have
few such pages, its paragraphs are also placed in synthetic layouts where the article text is known.
Tags and hints are then dropped at random so that the model learns to work without them.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import replace
from html import escape

from claimsift.llm.html.dom import TEXT_TAG, Node, parse

Example = tuple[list[Node], list[bool]]

_BOILERPLATE_TAGS = frozenset(["nav", "aside", "footer", "form", "menu", "dialog"])
_SEMANTIC_TAGS = frozenset(["article", "main", "header", "nav", "aside", "footer"])
# Private-use character that prefixes every article block in a synthetic layout.
_CONTENT_MARKER = chr(0xE000)


def generate_training_examples(
    pages: Sequence[str], num_layouts: int, seed: int
) -> Iterator[Example]:
    """Yield ``(nodes, labels)`` pairs, where the label is true for the article's text nodes."""
    rng = random.Random(seed)
    dom_trees = [parse(page) for page in pages]
    for nodes in dom_trees:
        if labels := _labels_from_markup(nodes):
            yield _apply_markup_dropout(nodes, rng), labels
    paragraphs = [
        node.text
        for nodes in dom_trees
        for node in nodes
        if node.tag == TEXT_TAG and not node.link_chars
    ]
    generator = _LayoutGenerator(
        [text.replace(_CONTENT_MARKER, "?") for text in paragraphs] or ["text " * 40],
        rng,
    )
    for _ in range(num_layouts):
        nodes = parse(generator.page())
        yield _apply_markup_dropout(nodes, rng), [
            node.text.startswith(_CONTENT_MARKER) for node in nodes
        ]


def _labels_from_markup(nodes: list[Node]) -> list[bool] | None:
    """Label the non-boilerplate text in the page's only ``article``, falling back to its only ``main``."""
    for tag in ("article", "main"):
        roots = [index for index, node in enumerate(nodes) if node.tag == tag]
        if len(roots) == 1 and nodes[roots[0]].hints <= {"content"}:
            article_mask = [False] * len(nodes)
            for index, node in enumerate(nodes):
                is_content = node.tag not in _BOILERPLATE_TAGS and node.hints <= {
                    "content"
                }
                article_mask[index] = (
                    index == roots[0] or article_mask[node.parent] and is_content
                )
            return [
                in_article and node.tag == TEXT_TAG
                for in_article, node in zip(article_mask, nodes)
            ]
    return None


def _apply_markup_dropout(nodes: list[Node], rng: random.Random) -> list[Node]:
    tag_dropout, hint_dropout = (rng.choice([0, 0, 0.5, 1]) for _ in range(2))
    return [
        replace(
            node,
            tag=(
                "div"
                if node.tag in _SEMANTIC_TAGS and rng.random() < tag_dropout
                else node.tag
            ),
            hints=frozenset() if rng.random() < hint_dropout else node.hints,
        )
        for node in nodes
    ]


def _render_element(tag: str, css_class: str, *content: str) -> str:
    return f'<{tag} class="{css_class}">{"".join(content)}</{tag}>'


class _LayoutGenerator:
    """Generates random HTML page layouts filled with the given paragraphs."""

    def __init__(self, paragraphs: Sequence[str], rng: random.Random) -> None:
        self._paragraphs, self._draws = paragraphs, rng

    def page(self) -> str:
        column = (
            self._maybe(0.2, self._menu())
            + self._article()
            + self._maybe(0.4, self._comments())
        )
        column = self._wrapped(
            column + self._maybe(0.2, self._insert()), ("main", ""), ("div", "main")
        )
        columns = self._draws.sample([column, self._maybe(0.6, self._sidebar())], 2)
        if self._draws.random() < 0.1:
            columns = [
                _render_element(
                    "table",
                    "",
                    _render_element(
                        "tr", "", *(_render_element("td", "", cell) for cell in columns)
                    ),
                )
            ]
        body = self._wrapped(
            "".join(columns), ("div", ""), ("div", "content"), ("div", "sidebar-left")
        )
        logo = _render_element(
            self._draws.choice(["div", "div", "h1"]), "", self._link()
        )
        tagline = self._maybe(0.4, self._line())
        header = _render_element(
            "header", self._draws.choice(["", "masthead"]), logo, tagline, self._menu()
        )
        footer = _render_element(
            "footer", "footer", self._maybe(0.5, self._menu()), self._prose()
        )
        before_header, after_header, after_footer = (
            self._maybe(0.3, self._insert()) for _ in range(3)
        )
        top = self._draws.choice([header, header, self._menu(), ""])
        parts = (
            before_header,
            top,
            after_header,
            body,
            self._maybe(0.8, footer),
            after_footer,
        )
        return self._wrapped("".join(parts), ("div", ""), ("div", ""), ("form", ""))

    def _article(self) -> str:
        paragraph_tag = self._draws.choice(["p"] * 6 + ["div"])
        blocks = [_render_element(paragraph_tag, "", _CONTENT_MARKER, self._text())]
        for _ in range(self._draws.choice([0, 1, 2, 4, 6, 9, 14])):
            blocks += [self._maybe(0.1, self._insert()), self._block(paragraph_tag)]
        if self._draws.random() < 0.15:
            blocks = [
                _render_element("section", "", *blocks[start : start + 6])
                for start in range(0, len(blocks), 6)
            ]
        title = _render_element(
            self._draws.choice(["h1"] * 5 + ["h2"]),
            "",
            _CONTENT_MARKER,
            self._words(12),
        )
        title = self._maybe(
            0.9, self._wrapped(title, ("header", ""), ("header", "entry"), share=0.25)
        )
        body = self._wrapped("".join(blocks), ("div", "body"), ("div", ""), share=0.4)
        footer = _render_element("footer", "tags", self._link(), self._link())
        boilerplate = (
            self._maybe(0.15, footer),
            self._maybe(0.15, self._insert()),
            self._maybe(0.15, self._comments()),
        )
        return _render_element(
            "article", self._draws.choice(["", "post"]), title, body, *boilerplate
        )

    def _block(self, paragraph_tag: str) -> str:
        def render_items(tag: str, max_words: int) -> list[str]:
            return [
                _render_element(tag, "", _CONTENT_MARKER, self._words(max_words))
                for _ in range(self._draws.randint(2, 4))
            ]

        if self._draws.random() < 0.7:
            return _render_element(
                paragraph_tag,
                "",
                _CONTENT_MARKER,
                self._text(),
                self._maybe(0.25, f" {self._link()} {self._words(12)}"),
            )
        choices = [
            _render_element(
                self._draws.choice(["h2", "h3"]), "", _CONTENT_MARKER, self._words(8)
            ),
            _render_element("h2", "", _CONTENT_MARKER, self._words(5)),
            _render_element("ul", "", *render_items("li", 20)),
            _render_element(
                "blockquote",
                "",
                self._wrapped(_CONTENT_MARKER + self._text(), ("p", "")),
            ),
            _render_element(
                "table",
                "",
                *(_render_element("tr", "", *render_items("td", 4)) for _ in range(2)),
            ),
            _render_element(
                "figure",
                "",
                _render_element("figcaption", "", _CONTENT_MARKER, self._words(12)),
            ),
            f"<hr>{_CONTENT_MARKER}{self._text()}<hr>",
        ]
        return self._draws.choice(choices)

    def _insert(self) -> str:
        choices = [
            _render_element(
                self._draws.choice(["div", "div", "p", "aside"]), "ad", self._text()
            ),
            _render_element("div", "ad", self._maybe(0.5, self._line()), self._link()),
            _render_element(
                "div", "notice", self._prose(), self._maybe(0.6, "<button></button>")
            ),
            _render_element(
                "form",
                self._draws.choice(["", "signup"]),
                self._prose(),
                "<input><button></button>",
            ),
            _render_element(
                "div",
                "share",
                self._maybe(0.5, self._words(3)),
                self._link(),
                self._link(),
            ),
            _render_element(
                self._draws.choice(["div", "aside"]),
                "related",
                self._line("h3"),
                self._menu("div", ""),
            ),
            _render_element("aside", "", self._prose()),
        ]
        return self._draws.choice(choices)

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            return _render_element(
                self._draws.choice(["div", "article"]),
                "",
                _render_element("h3", "", self._link()),
                self._prose(),
            )

        widgets = [
            self._line("h3") + self._menu("div", ""),
            self._line("h3") + self._prose(),
            render_teaser() + render_teaser(),
        ]
        return _render_element(
            "aside",
            "sidebar",
            *self._draws.sample([*widgets, self._insert()], self._draws.randint(1, 3)),
        )

    def _comments(self) -> str:
        tag = self._draws.choice(["div", "div", "li", "article"])
        css_class = self._draws.choice(["comment", ""])
        render_author = self._draws.choice(
            [self._link, lambda: self._words(2), lambda: self._line("div"), str]
        )
        posts = [
            _render_element(tag, css_class, render_author(), self._prose())
            for _ in range(self._draws.choice([1, 2, 3, 5, 9]))
        ]
        return _render_element(
            "section", "comments", self._maybe(0.7, self._line("h3")), *posts
        )

    def _menu(self, tag: str = "nav", css_class: str = "menu") -> str:
        links = [self._link() for _ in range(self._draws.randint(2, 5))]
        list_markup = _render_element(
            "ul", "", *(_render_element("li", "", link) for link in links)
        )
        return _render_element(
            tag, css_class, self._draws.choice([list_markup, " | ".join(links)])
        )

    def _prose(self) -> str:
        return self._wrapped(self._text(), ("p", ""), share=0.7)

    def _line(self, tag: str = "p") -> str:
        return _render_element(tag, "", self._words(5))

    def _link(self) -> str:
        return f"<a>{self._words(5)}</a> "

    def _text(self) -> str:
        return escape(self._draws.choice(self._paragraphs))

    def _words(self, max_words: int) -> str:
        count = self._draws.randint(1, max_words)
        return escape(
            " ".join(self._draws.choice(self._paragraphs).split(" ", count)[:count])
        )

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._draws.random() < probability else ""

    def _wrapped(
        self, markup: str, *wrappers: tuple[str, str], share: float = 0.5
    ) -> str:
        return (
            _render_element(*self._draws.choice(wrappers), markup)
            if self._draws.random() < share
            else markup
        )
