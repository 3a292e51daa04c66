"""Features for classifying a page's text blocks as content or boilerplate."""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from cohortwise.llm.element_names import BoilerplateHint
from cohortwise.llm.page_blocks import TextBlock, Element, Region

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_PAGE_TAGS = ("", "html", "body")
_SENTENCE_ENDS = tuple('.!?…:"”»。！？؟।')

# Score multipliers for finding the main content element: for text in an element named as content, in an <article> or
# <main>, and in an <article> or <main> that has a headline.
_NAMED_BONUS = 2
_ARTICLE_BONUS = 6
_TITLED_BONUS = 1000


class BlockFeatures(NamedTuple):
    """A block's feature vector, with values from 0 to 1. Also used to hold the classifier's weights."""

    bias: float
    length: float
    link_density: float
    links_around: float
    text_density: float
    depth: float
    ends_sentence: float
    prose_tag: float
    headline: float
    in_furniture: float
    in_layout: float
    partly_in_furniture: float
    partly_in_layout: float
    in_article: float
    in_other_article: float
    beside_article: float
    in_named_content: float
    beside_named_content: float
    in_core: float
    around_core: float


def extract_block_features(blocks: list[TextBlock]) -> list[BlockFeatures]:
    """Compute the features of each block on a page.

    The main element is the one with the most text. Its ancestors are page wrappers, so their boilerplate hints are
    ignored, even for a form or an element named "content-sidebar-wrap". Depth is relative to the main element.
    """
    main = _find_main_element(blocks)
    wrappers = set(main.regions())
    hints_by_region = {None: frozenset()}
    for region in _list_regions_top_down(blocks):
        hints_by_region[region] = hints_by_region[region.outer] | (
            {region.hint} if region not in wrappers else set()
        )
    block_hints = [hints_by_region[block.element.region] for block in blocks]
    unflagged_blocks = [block for block, hints in zip(blocks, block_hints) if not hints]
    has_article = main.article is not None
    has_named_content = not has_article and main.in_named_content
    headline = _find_headline(unflagged_blocks, main.article or main)
    link_densities = _compute_link_densities(unflagged_blocks)
    return [
        BlockFeatures(
            bias=1,
            length=min(math.log2(1 + len(block.text) / 25) / 4, 1),
            link_density=min(block.link_chars / len(block.text), 1),
            links_around=link_densities.get(block.container, 0),
            text_density=min(
                math.log2(1 + len(block.text) / 25 / max(block.tags, 1)) / 4, 1
            ),
            depth=min(abs(block.element.depth - main.depth - 1) / 4, 1),
            ends_sentence=block.text.endswith(_SENTENCE_ENDS),
            prose_tag=block.element.tag in _PROSE_TAGS,
            headline=block is headline,
            in_furniture=BoilerplateHint.FURNITURE in hints,
            in_layout=BoilerplateHint.LAYOUT in hints,
            partly_in_furniture=BoilerplateHint.PARTLY_FURNITURE in hints,
            partly_in_layout=BoilerplateHint.PARTLY_LAYOUT in hints,
            in_article=(
                in_article := bool(main.article and main.article.holds(block.element))
            ),
            in_other_article=bool(block.element.article) and not in_article,
            beside_article=has_article
            and not block.element.article
            and block is not headline,
            in_named_content=block.element.in_named_content,
            beside_named_content=has_named_content
            and not block.element.in_named_content
            and block is not headline,
            in_core=main.holds(block.element),
            around_core=bool(
                main.outer
                and main.outer.tag not in _PAGE_TAGS
                and main.outer.holds(block.element)
            ),
        )
        for block, hints in zip(blocks, block_hints)
    ]


def _find_main_element(blocks: list[TextBlock]) -> Element:
    """Return the element with the most weighted non-link text, counting its own text and its child paragraphs.

    A ``FURNITURE`` region can contain the result only if it also contains a headline or a <main> element.
    """
    region_weights = {None: 1.0}
    for region in _list_regions_top_down(blocks):
        hint = BoilerplateHint.PARTLY_LAYOUT if region.holds_headline else region.hint
        region_weights[region] = region_weights[region.outer] * hint.value
    titled_articles = {
        block.element.article
        for block in blocks
        if block.element.tag == "h1" and not block.link_chars
    }
    scores: Counter[Element] = Counter()
    for block in blocks:
        element = block.element
        if element.article:
            bonus = (
                _TITLED_BONUS if element.article in titled_articles else _ARTICLE_BONUS
            )
        else:
            bonus = _NAMED_BONUS if element.in_named_content else 1
        candidate = block.container if element.tag in _PROSE_TAGS else element
        scores[candidate] += (
            max(len(block.text) - block.link_chars, 0)
            * region_weights[element.region]
            * bonus
        )
    return max(+scores, key=scores.get, default=Element("", last=-1))


def _compute_link_densities(blocks: list[TextBlock]) -> dict[Element, float]:
    """Return, for each element, the fraction of its child and grandchild blocks that are mostly link text."""
    block_counts, link_counts = Counter(), Counter()
    for block in blocks:
        for element in (block.container, block.container.outer):
            block_counts[element] += 1
            link_counts[element] += 2 * block.link_chars > len(block.text)
    return {
        element: link_counts[element] / count for element, count in block_counts.items()
    }


def _find_headline(blocks: list[TextBlock], article: Element) -> TextBlock | None:
    """Return the article's first h1, falling back to the last h1 before the article."""
    headlines = [
        block
        for block in blocks
        if block.element.tag == "h1" and block.element.number <= article.last
    ]
    return next(
        (block for block in headlines if article.holds(block.element)),
        headlines[-1] if headlines else None,
    )


def _list_regions_top_down(blocks: list[TextBlock]) -> list[Region]:
    """Return all regions that contain text, with ancestors before their descendants."""
    seen: dict[Region, None] = {}
    for block in blocks:
        region, new_regions = block.element.region, []
        while region and region not in seen:
            new_regions.append(region)
            region = region.outer
        seen |= dict.fromkeys(reversed(new_regions))
    return list(seen)
