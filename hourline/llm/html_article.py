"""Article extraction and boilerplate detection based on a single page's markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator

from hourline.llm.html_tree import BLOCK_TAGS, Element

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that mark a class name as a modifier, not boilerplate: `has-sidebar`, `tag-social`.
_MODIFIER_KEYWORDS = frozenset(("category", "has", "no", "tag", "with", "without"))
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre", "blockquote"}

_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Page:
    """A parsed page, excluding the `deleted` subtrees that repeat across the site."""

    def __init__(
        self, elements: list[Element], deleted: Collection[Element] = ()
    ) -> None:
        self._root = elements[0]
        self._live = _filter_content_elements(elements, set(deleted))
        self._chars: Counter[Element] = Counter()
        self._linked: Counter[Element] = Counter()
        for element in reversed(self._live):
            child_elements = [
                child for child in element.children if not isinstance(child, str)
            ]
            removed_chars = sum(
                child.chars - self._chars[child] for child in child_elements
            )
            self._chars[element] = element.chars - removed_chars
            link_chars = sum(self._linked[child] for child in child_elements)
            self._linked[element] = (
                self._chars[element] if element.tag == "a" else link_chars
            )
        self._marked = self._marked_articles()

    def text(self) -> str:
        """Return the article text in document order, with whitespace collapsed."""
        return " ".join("".join(self._fragments()).split())

    def blocks(self) -> Iterator[Element]:
        """Yield block elements that contain text. For boilerplate, yield only the subtree root."""
        children = (child for element in self._live for child in element.children)
        return (
            c
            for c in children
            if not isinstance(c, str) and c.tag in BLOCK_TAGS and c.chars
        )

    def core(self) -> set[Element]:
        """Return the elements likely to form the article and its headline, plus their ancestors.

        Without semantic markup, fall back to the headline's container or the deepest container with
        most of the page's non-link text, whichever is smaller.
        """
        core_elements = set(
            self._marked or [min(self._densest(), self._headed(), key=self._prose)]
        )
        for element in self._live:
            if element.parent in core_elements or element.tag == "h1":
                core_elements.add(element)
        for element in reversed(self._live):
            if element in core_elements:
                core_elements.add(element.parent)
        return core_elements

    def _prose(self, element: Element) -> int:
        return self._chars[element] - self._linked[element]

    def _marked_articles(self) -> list[Element]:
        """Return the outermost `article` elements, falling back to `main`, excluding teasers."""
        for tag in ("article", "main"):
            candidates, subtree_elements = [], set()
            for element in self._live:
                if element.parent in subtree_elements:
                    subtree_elements.add(element)
                elif _get_role(element) == tag and self._chars[element]:
                    subtree_elements.add(element)
                    candidates.append(element)
            max_chars = max(map(self._prose, candidates), default=0)
            has_headline = any(element.tag == "h1" for element in subtree_elements)
            if candidates and (
                has_headline
                or tag == "main"
                or 5 * max_chars >= self._prose(self._root)
            ):
                return [
                    element
                    for element in candidates
                    if 5 * self._prose(element) >= max_chars
                ]
        return []

    def _densest(self) -> Element:
        containers = {
            element.parent for element in self._live if element.tag in BLOCK_TAGS
        }
        candidates = (
            e
            for e in reversed(self._live)
            if 2 * self._prose(e) > self._prose(self._root)
        )
        return next(
            (element for element in candidates if element in containers), self._root
        )

    def _headed(self) -> Element:
        """Return the deepest element with all headlines and a third of the other non-link text.

        Fall back to the body if there is no such element.
        """
        h1_chars: Counter[Element] = Counter()
        for element in reversed(self._live):
            subtree_h1_chars = (
                self._prose(element) if element.tag == "h1" else h1_chars[element]
            )
            h1_chars[element.parent] += subtree_h1_chars
        total_h1_chars = h1_chars[self._root]
        min_chars = total_h1_chars + (self._prose(self._root) - total_h1_chars) / 3
        candidates = (
            e
            for e in reversed(self._live)
            if total_h1_chars and h1_chars[e] == total_h1_chars
        )
        return next(
            (element for element in candidates if self._prose(element) >= min_chars),
            self._root,
        )

    def _is_link_list(self, element: Element) -> bool:
        mostly_links = 3 * self._linked[element] > 2 * self._chars[element]
        is_container = element.tag in BLOCK_TAGS and element.tag not in _PARAGRAPH_TAGS
        return (
            not self._marked
            and is_container
            and mostly_links
            and self._prose(element) < 40
        )

    def _fragments(self) -> Iterator[str]:
        roots = self._marked or [self._headed()]
        stack = [node for root in roots for node in (*root.children, " ")][::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
                continue
            separator = " " if node.tag in BLOCK_TAGS else ""
            yield separator
            if node in self._chars and not self._is_link_list(node):
                stack += (separator, *reversed(node.children))


def _filter_content_elements(
    elements: list[Element], removed: set[Element]
) -> list[Element]:
    """Filter out removed subtrees and boilerplate. Article wrappers never count as boilerplate."""
    wrappers: set[Element | None] = set()
    h1_ancestors: set[Element | None] = set()
    for element in reversed(elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        role = _get_role(element)
        if (
            element in wrappers
            or role == "main"
            or (role == "article" and element in h1_ancestors)
        ):
            wrappers.update((element, element.parent))
        elif element in h1_ancestors and 2 * element.chars > elements[0].chars:
            wrappers.add(element)

    content_elements, article_elements = [], set()
    for element in elements:
        if element.parent in article_elements or _get_role(element) in (
            "article",
            "main",
        ):
            article_elements.add(element)
        if element in removed or element.parent in removed:
            removed.add(element)
        elif element not in wrappers and _is_boilerplate(
            element, element in article_elements
        ):
            removed.add(element)
        else:
            content_elements.append(element)
    return content_elements


def _parse_attributes(element: Element) -> dict[str, str]:
    matches = _ATTRIBUTE_RE.findall(element.attributes)
    return {name.lower(): "".join(values) for name, *values in matches}


def _get_role(element: Element) -> str:
    explicit_role = (
        _parse_attributes(element).get("role") if "role" in element.attributes else None
    )
    return explicit_role or element.tag


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS or (element.tag == "header" and not in_article):
        return True
    if not element.attributes:
        return False
    attributes = _parse_attributes(element)
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        return True
    if element.tag in _HEADING_TAGS or element.parent.tag in ("code", "pre"):
        return False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        tokens = {token.lower() for token in _NAME_TOKEN_RE.findall(name)}
        has_keyword = tokens & _BOILERPLATE_KEYWORDS or (
            "header" in tokens and not in_article
        )
        if has_keyword and not tokens & _MODIFIER_KEYWORDS:
            return True
    return attributes.get("role") in _BOILERPLATE_ROLES
