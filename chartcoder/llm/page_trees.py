"""Parse possibly malformed HTML into a tree of block elements whose leaves hold the page's visible text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote".split())

# Inline elements, void elements (no end tag), and elements whose content is never rendered as text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# These tags are optional in HTML, so they never become nodes.
_IMPLIED_TAGS = frozenset("html head body tbody".split())

# Maps a start tag to the open elements that it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in roles, class names and ids, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer form gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# As in browsers, unclosed markup extends to the end of the page, which keeps parsing linear in time.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")

# As in browsers, elements nested beyond this depth are flattened into their ancestor. Their text is preserved.
_MAX_DEPTH = 64


class TextBlock(NamedTuple):
    """A line of the page: its index among all lines, its text, and the number of its characters inside links."""

    place: int
    text: str
    linked: int


@dataclass(eq=False)
class Node:
    """An element, or a run of adjacent siblings with the same structure. Only ``TEXT_TAG`` leaves hold blocks."""

    tag: str
    names: tuple[str, ...] = ()
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)

    @property
    def label(self) -> tuple:
        return self.tag, self.names

    def walk(self) -> Iterator["Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def adopt(self, child: "Node") -> None:
        """Append a completed child, merging repeated siblings so that lists of any length align."""
        # Adjacent unnamed divs, cells and rows are usually distinct parts of the layout rather than list items.
        is_list_item = child.names or child.tag not in ("div", "td", "tr")
        if (
            is_list_item
            and self.children
            and _has_same_structure(self.children[-1], child)
        ):
            for target, source in zip(self.children[-1].walk(), child.walk()):
                target.blocks += source.blocks
        else:
            self.children.append(child)


def _has_same_structure(first: Node, second: Node) -> bool:
    roots_match = first.label == second.label and len(first.children) == len(
        second.children
    )
    return roots_match and all(
        map(_has_same_structure, first.children, second.children)
    )


class _OpenElement(NamedTuple):
    """An element that is not yet closed: the node that receives its text, and the flags that apply to that text."""

    tag: str
    node: Node
    hidden: bool = False
    in_link: bool = False
    in_article: bool = False


def _is_boilerplate(element: _OpenElement) -> bool:
    has_boilerplate_tag = element.tag in _BOILERPLATE_TAGS
    if (
        not has_boilerplate_tag
        and element.tag != "form"
        and _BOILERPLATE_KEYWORDS.isdisjoint(element.node.names)
    ):
        return False
    # Keep elements that contain the article, such as an unclosed menu or a layout wrapper named "with-sidebar".
    tags = {node.tag for node in element.node.walk()}
    return not (
        "main" in tags
        or ({"article", "h1", "p"} if has_boilerplate_tag else {"h1", "p"}) <= tags
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [_OpenElement("body", Node("body"))]
        self._pieces: list[str] = []
        self._linked = self._n_blocks = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].hidden:
            text = unescape(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", raw_text))
            self._pieces.append(text)
            self._linked += len(text.strip()) * self._open[-1].in_link

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _IMPLIED_TAGS:
            return
        is_block = tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
        if is_block:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if is_block:
            self._end_implied(tag)
        if len(self._open) >= _MAX_DEPTH + (tag in _INVISIBLE_TAGS):
            return
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent = self._open[-1]
        raw_names = " ".join(
            attributes.get(name, "") for name in ("id", "class", "role")
        )
        names = tuple(
            sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(raw_names)})
        )
        hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        node = Node(tag, names) if is_block else parent.node
        in_link = parent.in_link or "href" in attributes
        in_article = parent.in_article or tag == "article"
        self._open.append(
            _OpenElement(tag, node, parent.hidden or hidden, in_link, in_article)
        )

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._end_from(depth)
                return

    def finish(self) -> Node:
        self._end_block()
        self._end_from(1)
        return self._open[0].node

    def _end_implied(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth].tag
            if open_tag == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end_from(depth)
            elif open_tag not in _INLINE_TAGS:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].node.adopt(
                Node(
                    TEXT_TAG,
                    blocks=[
                        TextBlock(self._n_blocks, text, min(self._linked, len(text)))
                    ],
                )
            )
            self._n_blocks += 1
        self._pieces, self._linked = [], 0

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            parent = self._open[-1].node
            if element.node is parent or not element.node.children:
                continue
            if not _is_boilerplate(element):
                parent.adopt(element.node)
            elif element.tag == "header" and element.in_article:
                for heading in [
                    node for node in element.node.walk() if node.tag in HEADING_TAGS
                ]:
                    parent.adopt(heading)


def parse_page(html: str | None) -> Node:
    """Parse a page into a tree, dropping elements that are invisible, empty, or marked as boilerplate.

    Character references are decoded and whitespace is collapsed. Block elements and line breaks end a text block.
    """
    builder = _TreeBuilder()
    html = html or ""
    offset = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[offset : markup.start()])
        offset = markup.end()
        if tag := (markup["tag"] or "").lower():
            if not markup["end"]:
                builder.start(tag, markup["attributes"])
            if markup["end"] or (
                tag in _INVISIBLE_TAGS and markup["attributes"].endswith("/")
            ):
                builder.end(tag)
    builder.add_text(html[offset:])
    return builder.finish()
