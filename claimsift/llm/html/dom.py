"""Parse HTML into a tree of block elements whose leaves are runs of visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT_TAG = "#text"

# HTML tags, grouped by their role in text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
DOCUMENT_TAGS = frozenset("html head body".split())
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Maps a start tag to the open elements it implicitly closes. Every block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords found in class, id, role and similar attributes, grouped by the type of content they indicate.
HINT_WORDS = {
    "content": "article body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip tags toc toolbar",
    "margin": "aside bottom colophon complementary contentinfo copyright foot footer legal masthead rail side sidebar "
    "topbar widget widgets",
    "advert": "ad ads adv advert advertisement advertising adverts banner promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr login modal newsletter notice overlay paywall popup "
    "search signup subscribe",
    "discussion": "comment comments discussion feedback replies reply respond responses",
    "elsewhere": "more popular recommendations recommended related share sharing social teaser trending",
}
_WORD_TO_HINT = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_HINT_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-comments" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|category|tag)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NO_HINTS = frozenset()


@dataclass
class Node:
    """A block element or a text run. ``parent`` is an index into the page's node list."""

    tag: str
    parent: int
    hints: frozenset[str] = _NO_HINTS
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order, parents first. The first node is the root and is its own parent.

    Malformed markup is repaired much as in a browser. Whitespace within a text run is collapsed to single spaces.
    """
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_run()
    return builder.nodes


@dataclass
class _OpenElement:
    """An element that is not yet closed, with the state that applies to text directly inside it."""

    tag: str
    block: int
    hidden: bool
    in_link: bool
    inline_hints: frozenset[str]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0)]
        self._open = [_OpenElement("body", 0, False, False, _NO_HINTS)]
        self._open_tags = Counter()
        self._run: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in DOCUMENT_TAGS:
            return
        self.nodes[self._open[-1].block].controls += tag in FORM_CONTROL_TAGS
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_run()
            return
        is_block = tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS
        if is_block and not self._open[-1].hidden or tag == self._open[-1].tag:
            self._end_implied(tag if is_block else None)

        parent = self._open[-1]
        hints, hidden_by_attrs = _read_attributes(attrs)
        hidden = parent.hidden or hidden_by_attrs or tag in INVISIBLE_TAGS
        in_link = parent.in_link or tag == "a"
        if is_block and not parent.hidden:
            self.end_run()
            self.nodes.append(Node(tag, parent.block, hints | parent.inline_hints))
            self._open.append(
                _OpenElement(tag, len(self.nodes) - 1, hidden, in_link, _NO_HINTS)
            )
        else:
            self._open.append(
                _OpenElement(
                    tag, parent.block, hidden, in_link, hints | parent.inline_hints
                )
            )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        block = self._open[-1].block
        while True:
            # An unmatched inline end tag does not close its enclosing block.
            if tag in INLINE_TAGS and self._open[-2].block != block:
                return
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if self._open[-1].block != closed.block:
                self.end_run()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._run.append((data, self._open[-1]))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment regardless of its content, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(data for data, _ in self._run).split()):
            visible = [
                (data.strip(), element)
                for data, element in self._run
                if data and not data.isspace()
            ]
            link_chars = min(
                sum(len(data) for data, element in visible if element.in_link),
                len(text),
            )
            hints = frozenset.intersection(
                *(element.inline_hints for _, element in visible)
            )
            self.nodes.append(
                Node(TEXT_TAG, visible[0][1].block, hints, text, link_chars)
            )
        self._run = []

    def _end_implied(self, tag: str | None) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, {"p"}) if tag else ()
        while (innermost := self.nodes[self._open[-1].block].tag) in tags_to_close:
            self.handle_endtag(innermost)


def _read_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[frozenset[str], bool]:
    """Return the content hints in the attributes, and whether the attributes hide the element."""
    hints, is_hidden = _NO_HINTS, False
    for name, value in attributes:
        if name in _HINT_ATTRIBUTES and value:
            words = map(
                str.lower,
                _ATTRIBUTE_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", value)),
            )
            hints |= {_WORD_TO_HINT[word] for word in words if word in _WORD_TO_HINT}
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return hints, is_hidden
