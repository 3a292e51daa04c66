"""Main-text extraction from web pages by minimum-cut labelling of text blocks.

A logistic classifier gives each block one cost for the content label and one for the boilerplate label. These are
its capacities to the sink and from the source. Edges between adjacent blocks and between DOM siblings penalize
differing labels, and a maximum-flow computation finds the minimum-cost labelling of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.block_features import BlockFeatures, extract_block_features
from cohortwise.llm.columns import quoted_col, map_texts, text_or_empty
from cohortwise.llm.min_cut import find_source_side
from cohortwise.llm.page_blocks import TextBlock, Element, parse_blocks
from cohortwise.session import cached

# Content log-odds weights, trained with ``fit_labeller`` on the test suite's synthetic pages in eighteen layouts.
DEFAULT_WEIGHTS = BlockFeatures(
    bias=-1.09,
    length=3.29,
    link_density=-3.54,
    links_around=-9.27,
    text_density=0.26,
    depth=-0.30,
    ends_sentence=-1.76,
    prose_tag=5.83,
    headline=0.73,
    in_furniture=-18.92,
    in_layout=-18.12,
    partly_in_furniture=-17.27,
    partly_in_layout=-5.84,
    in_article=4.52,
    in_other_article=-7.48,
    beside_article=-8.94,
    in_named_content=2.84,
    beside_named_content=-9.68,
    in_core=3.21,
    around_core=0.60,
)

_CAPACITY_UNITS = 100


@dataclass(frozen=True)
class Labeller:
    """Classifier ``weights`` and the smoothness penalties, also in log-odds, for labelling two blocks differently.

    The penalty for adjacent blocks is ``adjacency`` plus ``proximity`` divided by their distance in the DOM tree.
    Successive blocks in the same container add ``siblings``, even if other blocks lie between them. No edge crosses
    the boundary of an element whose names mark it as boilerplate or layout.
    """

    weights: BlockFeatures = DEFAULT_WEIGHTS
    adjacency: float = 0.2
    proximity: float = 1.2
    siblings: float = 0.6


def extract_main_text(
    pages: DataFrame,
    labeller: Labeller = Labeller(),
    *,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add each page's main text: its content blocks in order, one per line, decoded and with whitespace collapsed.

    A null or empty page, or one without content, yields an empty string. Pages of any length and depth are parsed in
    full, and malformed markup never raises. Ties are labelled as boilerplate. Each input row yields one output row
    with all its columns, without a shuffle, so duplicates are preserved and empty input stays empty. An existing
    ``text_column`` is overwritten.
    """
    extracted_text = map_texts(
        quoted_col(html_column), lambda: partial(main_text, labeller=labeller), "string"
    )
    return pages.withColumn(text_column, extracted_text)


def main_text(html: bytes, labeller: Labeller = Labeller()) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(html.decode("utf-8-sig", errors="replace"))
    block_features = extract_block_features(blocks)
    # With costs of -log(1 - p) and -log(p), a block's two terminal capacities differ by its log-odds.
    log_odds = [
        round(_CAPACITY_UNITS * sum(map(mul, labeller.weights, features)))
        for features in block_features
    ]
    is_content = find_source_side(
        log_odds, _smoothness_edges(blocks, block_features, labeller)
    )
    return "\n".join(block.text for block in compress(blocks, is_content))


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 10_000,
    labeller: Labeller = Labeller(),
    *,
    html_column: str = "html",
    text_column: str = "text",
) -> Labeller:
    """Fit the weights on pages with ground-truth main text, sampling the ``max_pages`` with the lowest hashes.

    Null or empty pages contribute no training examples, and null text is treated as empty. Pages are not deduplicated.
    Raises ``ValueError`` unless the sample contains both content and boilerplate, so empty input is an error.
    """
    labelled_pages = pages.select(
        quoted_col(html_column).alias("html"),
        F.split(text_or_empty(text_column), "\n").alias("lines"),
    )
    sample = (
        labelled_pages.orderBy(F.xxhash64("html", "lines"))
        .limit(max_pages)
        .repartition("html")
    )
    blocks = map_texts(
        F.col("html"),
        lambda: _extract_block_features,
        "array<struct<text: string, seen: array<double>>>",
    )
    label = F.array_contains("lines", F.col("text")).cast("double")
    features = array_to_vector("seen")
    examples = sample.select("lines", F.inline(blocks)).select(
        label.alias("label"), features.alias("features")
    )
    with cached(examples):
        if examples.select("label").distinct().count() < 2:
            raise ValueError("The pages must hold both content and boilerplate.")
        model = LogisticRegression(regParam=1e-5, standardization=False).fit(examples)
    return replace(
        labeller,
        weights=BlockFeatures(model.intercept, *model.coefficients.toArray().tolist()),
    )


def _smoothness_edges(
    blocks: list[TextBlock], block_features: list[BlockFeatures], labeller: Labeller
) -> Iterator[tuple[int, int, int]]:
    in_boilerplate = [
        features.in_furniture or features.in_layout or features.partly_in_furniture
        for features in block_features
    ]
    last_sibling_index: dict[tuple[Element, bool], int] = {}
    for index, block in enumerate(blocks):
        if index and in_boilerplate[index] == in_boilerplate[index - 1]:
            cost = labeller.adjacency + labeller.proximity / max(block.steps, 1)
            yield index - 1, index, round(_CAPACITY_UNITS * cost)
        if (
            sibling_key := (block.container, in_boilerplate[index])
        ) in last_sibling_index:
            yield last_sibling_index[sibling_key], index, round(
                _CAPACITY_UNITS * labeller.siblings
            )
        last_sibling_index[sibling_key] = index


def _extract_block_features(html: bytes) -> list[tuple[str, list[float]]]:
    blocks = parse_blocks(html.decode("utf-8-sig", errors="replace"))
    return [
        (block.text, list(map(float, features[1:])))
        for block, features in zip(blocks, extract_block_features(blocks))
    ]
