"""Lenient HTML tokenizer that handles unclosed, misnested or truncated markup without raising."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)

# Elements whose content is neither parsed as markup nor rendered on the page.
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"

_ATTRIBUTES_PATTERN = r"""((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
_MARKUP_RE = re.compile(
    rf"<(?:({_RAW_TEXT_TAGS})(?![^\s/>]){_ATTRIBUTES_PATTERN}((?<=/>)|.*?(?=</\1[\s/>]|\Z))"
    rf"|(/?[a-z][^\s/>]*){_ATTRIBUTES_PATTERN}"
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


def scan_tags(html: str) -> Iterator[tuple[str, str, str, str | None]]:
    """Yield (preceding text, tag name, unparsed attributes, raw text element content) for each tag.

    Tag names are lowercased, and end tags have a leading slash. Comments and the end of input have an empty name.
    """
    parts = iter(_MARKUP_RE.split(html) + [None] * _MARKUP_RE.groups)
    for text, raw_tag, raw_attributes, content, tag, attributes in zip(
        *[parts] * (_MARKUP_RE.groups + 1)
    ):
        yield text, (
            tag or raw_tag or ""
        ).lower(), attributes or raw_attributes or "", content


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_RE.findall(attribute_text))
    return {
        name.lower(): _decode_char_refs(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def normalize_text(text: str) -> str:
    """Decode character references, collapse consecutive whitespace into one space, and trim."""
    return " ".join(_decode_char_refs(text).split())


def _decode_char_refs(text: str) -> str:
    # ``unescape`` raises on numeric references with thousands of digits, which browsers render as U+FFFD.
    return unescape(_OVERSIZED_CHAR_REF_RE.sub("�", text)) if "&" in text else text
