"""Lenient HTML parser that builds an element tree and hashes every subtree."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from xxhash import xxh3_64_intdigest

# Element categories from the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Start tag -> (open tags it implicitly closes, containers that stop the search for those tags).
_IMPLIED_END_TAG_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_LONG_CHARREF_RE = re.compile(r"&#0*+[0-9]{8,};?|(?<=&#)0+(?=[0-9])")


class Element:
    """An HTML element with its tag, raw attributes and `children` (elements and decoded text).

    `digest` hashes the subtree's tags and text. It ignores attributes and whitespace, so a menu has
    the same hash whichever entry is highlighted. `chars` counts the non-whitespace characters in
    the subtree's text.
    """

    def __init__(
        self, tag: str, attributes: str = "", parent: Element | None = None
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []
        self.digest = 0
        self.chars = 0


def parse_html(html: str, seed: int = 0) -> list[Element]:
    """Parse HTML into a list of elements in document order, starting with a root `body`.

    Raw text elements such as scripts are dropped. Any input is accepted: missing end tags are
    implied, unmatched end tags are ignored, and nesting depth is unlimited.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_RE.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if closing_slash:
            builder.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    builder.add_text(html[position:])
    for element in reversed(builder.elements):
        _compute_subtree_stats(element, seed)
    return builder.elements


class _TreeBuilder:
    def __init__(self) -> None:
        self.current = Element("body")
        self.elements = [self.current]
        self._open: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if "&#" in text:
            text = _LONG_CHARREF_RE.sub(
                lambda match: "\ufffd" * match[0].startswith("&"), text
            )
        if text:
            self.current.children.append(unescape(text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and self._open["p"]:
            self.close("p")
        if tag in _IMPLIED_END_TAG_RULES:
            self._close_sibling(*_IMPLIED_END_TAG_RULES[tag])
        if tag in _VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        element = Element(tag, attributes, self.current)
        self.current.children.append(element)
        self.elements.append(element)
        self.current = element
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open[tag]:
            self.add_text(" " if tag in ("p", "br") else "")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open[closed_tag] -= 1

    def _close_sibling(
        self, sibling_tags: tuple[str, ...], container_tags: tuple[str, ...]
    ) -> None:
        if any(self._open[tag] for tag in sibling_tags):
            element = self.current
            while element.tag not in sibling_tags and element.tag not in container_tags:
                element = element.parent
            if element.tag in sibling_tags:
                self.close(element.tag)


def _compute_subtree_stats(element: Element, seed: int) -> None:
    parts = [element.tag]
    for child in element.children:
        if isinstance(child, str):
            parts.append(text := "".join(child.split()))
            element.chars += len(text)
        elif child.chars:
            parts.append(f" {child.digest} ")
            element.chars += child.chars
    element.digest = (
        xxh3_64_intdigest("".join(parts).encode(errors="replace"), seed) - 2**63
    )
