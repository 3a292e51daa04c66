"""Parse an HTML page into text blocks annotated with their position in the DOM tree."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from cohortwise.llm.element_names import (
    ADVERT_WORDS,
    ARTICLE_WORDS,
    BoilerplateHint,
    get_boilerplate_hint,
    tokenize_names,
)
from cohortwise.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    scan_tags,
    normalize_text,
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "a": {"a"}}

_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Region:
    """An element with a boilerplate ``hint``, its enclosing region, and whether it contains an h1 or main element."""

    hint: BoilerplateHint
    outer: Region | None
    holds_headline: bool = False


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with state inherited from its ancestors. Its subtree spans indices ``number`` to ``last``.

    ``outer`` is the nearest block-level ancestor, and ``article`` the nearest article or main element.
    """

    tag: str
    number: int = 0
    depth: int = 0
    outer: Element | None = None
    region: Region | None = None
    article: Element | None = None
    in_named_content: bool = False
    in_link: bool = False
    unread: bool = False
    last: float = math.inf

    def holds(self, other: Element) -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last

    def regions(self) -> Iterator[Region]:
        """Yield the enclosing regions, innermost first."""
        region = self.region
        while region:
            yield region
            region = region.outer


@dataclass(eq=False, slots=True)
class TextBlock:
    """A run of text. ``tags`` counts elements opened since the previous block; ``steps`` is the tree distance to it."""

    text: str
    link_chars: int
    element: Element
    container: Element
    tags: int
    steps: int


def parse_blocks(html: str) -> list[TextBlock]:
    """Return the page's visible text blocks in document order."""
    parser = _BlockParser()
    for text, tag, raw_attrs, content in scan_tags(html):
        if text:
            parser.add(text)
        if tag.startswith("/"):
            parser.close(tag[1:])
        elif tag and content is None:
            parser.open(tag, raw_attrs)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and emits a text block at each block-level element boundary."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self.stack = [Element("")]
        self.block_stack = self.stack * 2
        self.open_tags: Counter[str] = Counter()
        self.texts: list[str] = []
        self.elements = self.earlier_elements = self.link_chars = 0
        self.last_depth = self.lowest_depth = len(self.block_stack)

    def add(self, text: str) -> None:
        element = self.stack[-1]
        if not element.unread:
            self.texts.append(text)
            self.link_chars += element.in_link * len(text)

    def open(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS or (tag in _SKIPPED_TAGS and raw_attrs.endswith("/")):
            return
        if (
            is_block
            and self.block_stack[-1].tag == "p"
            and self.stack[-1].unread == self.block_stack[-1].unread
        ):
            self.close("p")
        while (
            innermost := (self.block_stack if is_block else self.stack)[-1].tag
        ) in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.close(innermost)
        element = self._inherit(tag, parse_attributes(raw_attrs) if raw_attrs else {})
        self.stack.append(element)
        self.open_tags[tag] += 1
        if is_block:
            self.block_stack.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline end tag never closes a block."""
        can_close_blocks = tag in BLOCK_TAGS or tag in _SKIPPED_TAGS or "-" in tag
        if tag in BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            if self.stack[-1] is self.block_stack[-1]:
                if not can_close_blocks:
                    return
                self.end_block()
                self.block_stack.pop()
                self.lowest_depth = min(self.lowest_depth, len(self.block_stack))
            closed = self.stack.pop()
            closed.last = self.elements
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def end_block(self) -> None:
        if self.texts:
            if text := normalize_text("".join(self.texts)):
                depth, (container, element) = (
                    len(self.block_stack),
                    self.block_stack[-2:],
                )
                tree_distance = self.last_depth + depth - 2 * self.lowest_depth
                tag_count, self.earlier_elements = (
                    self.elements - self.earlier_elements,
                    self.elements,
                )
                self.blocks.append(
                    TextBlock(
                        text,
                        self.link_chars,
                        element,
                        container,
                        tag_count,
                        tree_distance,
                    )
                )
                self.last_depth = self.lowest_depth = depth
            self.texts, self.link_chars = [], 0

    def _inherit(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self.stack[-1]
        block = self.block_stack[-1]
        self.elements += 1
        hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        )
        element = Element(
            tag, self.elements, block.depth + 1, block, parent.region, parent.article
        )
        element.in_named_content = parent.in_named_content
        element.in_link = parent.in_link or "href" in attrs
        element.unread = parent.unread or tag in _SKIPPED_TAGS or bool(hidden)
        if tag in ("html", "body"):
            element.unread = False
        elif tag in BLOCK_TAGS:
            self._classify(element, attrs)
        elif "class" in attrs:
            # Skip inline ads here, since they have no block of their own to label as boilerplate.
            element.unread |= any(
                words and words <= ADVERT_WORDS
                for words in tokenize_names(attrs["class"])
            )
        return element

    def _classify(self, element: Element, attrs: dict[str, str]) -> None:
        classes = (
            tokenize_names(
                " ".join(attrs.get(name, "") for name in ("class", "role", "itemprop"))
            )
            if attrs
            else []
        )
        ids = tokenize_names(attrs["id"]) if "id" in attrs else []
        element.in_named_content |= any(
            words & ARTICLE_WORDS for words in (*classes, *ids)
        )
        if hint := get_boilerplate_hint(
            element.tag, classes, ids, in_article=self.open_tags["article"] > 0
        ):
            element.region = Region(hint, element.region)
        if element.tag in ("article", "main") or attrs.get("role") == "main":
            element.article = element
        if element.tag in ("h1", "main"):
            for region in takewhile(
                lambda region: not region.holds_headline, element.regions()
            ):
                region.holds_headline = True
