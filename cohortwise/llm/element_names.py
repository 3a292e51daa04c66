"""Boilerplate hints from an HTML element's tag, class, id and role. These are classifier features, not hard rules."""

from __future__ import annotations

import re
from enum import Enum

# Keywords for elements that are never part of an article.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts anzeige promo publicidad publicite sponsor sponsored "
    "werbung".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comentarios comment commentaires commentlist comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr kommentar kommentare navbar navigation newsletter pagination popup".split()
)

# Page layout keywords, which also appear in the names of wrappers and article sections.
LAYOUT_WORDS = frozenset(
    "alert banner copyright dialog disclaimer discussion foot header login masthead menu modal nav notice pager "
    "recommended related replies reply respond search share sharing side sidebar signup social subscribe toolbar "
    "topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Keywords that only describe position or presentation.
_NEUTRAL_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box buttons container form global inner item items left links list page "
    "panel posts primary right secondary section site slot stories text top unit wrap wrapper".split()
)

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_LAYOUT_TAGS = frozenset(("form", "header"))
_ANCHOR_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTENT_DESCRIPTOR_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


class BoilerplateHint(Enum):
    """Signals that an element is boilerplate, strongest first. The value is the weight applied to its text."""

    FURNITURE = 0.0
    LAYOUT = 0.15
    PARTLY_FURNITURE = 0.3
    PARTLY_LAYOUT = 0.7


def tokenize_names(names: str) -> list[set[str]]:
    """Split each whitespace-separated name into a set of lowercase words."""
    return [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
        for name in _CONTENT_DESCRIPTOR_PATTERN.sub("", names).split()
    ]


def get_boilerplate_hint(
    tag: str, classes: list[set[str]], ids: list[set[str]], in_article: bool
) -> BoilerplateHint | None:
    """Return an element's strongest hint. A hint is partial if the name also has unknown words, as in "related-work"."""
    is_article_context = in_article or any(
        words & {"article", "entry", "post"} for words in (*classes, *ids)
    )
    ignored_words = {"header"} if is_article_context else set()
    hints = (
        [BoilerplateHint.FURNITURE]
        if tag in _BOILERPLATE_TAGS
        else [BoilerplateHint.LAYOUT] if tag in _LAYOUT_TAGS - ignored_words else []
    )
    for index, words in enumerate((*classes, *ids)):
        all_words_known = not words - BOILERPLATE_WORDS - LAYOUT_WORDS - _NEUTRAL_WORDS
        # The id of a heading or section usually just repeats its title.
        is_anchor = index >= len(classes) and tag in _ANCHOR_TAGS
        if words & BOILERPLATE_WORDS and (all_words_known or not is_anchor):
            hints.append(
                BoilerplateHint.FURNITURE
                if all_words_known
                else BoilerplateHint.PARTLY_FURNITURE
            )
        elif words & BOILERPLATE_WORDS or words & LAYOUT_WORDS - ignored_words:
            hints.append(
                BoilerplateHint.LAYOUT
                if all_words_known and not is_anchor
                else BoilerplateHint.PARTLY_LAYOUT
            )
    return min(hints, key=lambda hint: hint.value, default=None)
