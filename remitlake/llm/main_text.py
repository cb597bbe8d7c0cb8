"""Main content extraction from web pages by scoring the HTML tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The article consists of the
highest-scoring container and any siblings that continue its content.
"""

from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.batches import limit_arrow_batch_size
from remitlake.llm.columns import valid_utf8_text, expand_struct
from remitlake.llm.html_outline import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    OutlineParser,
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SHORT_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_SIBLING_MIN_SCORE = 5
_MENU_LINK_DENSITY = 0.6
_WRAPPER_MIN_CHARS = 200
# Tags that can hold part of an article but never the whole article.
_FRAGMENT_TAGS = PARAGRAPH_TAGS - {"td"} | {"ul", "ol", "dl", "figure"}


class _PrefixSums:
    """Prefix sums of per-block values, giving the total for any element in constant time."""

    def __init__(self, values: list[int]):
        self._before = [0, *accumulate(values)]

    def __call__(self, element: Element) -> int:
        return self._before[element.last] - self._before[element.first]


def _uncovered_block_mask(n_blocks: int, elements: list[Element]) -> list[bool]:
    """Return a mask that is True for each block not covered by any of the ``elements``."""
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.last] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:n_blocks])]


def _find_boilerplate(page: OutlineParser) -> list[Element]:
    """Find menus, notices, comments, etc., excluding elements that wrap the title and most of the text."""
    char_count = _PrefixSums(
        [len(block.text) - block.link_chars for block in page.blocks]
    )
    title_count = _PrefixSums([block.owner.tag == "h1" for block in page.blocks])
    threshold = max(char_count(page.elements[0]) / 2, _WRAPPER_MIN_CHARS)
    candidates = filter(Element.is_furniture, page.elements)
    return [
        element
        for element in candidates
        if not (title_count(element) and char_count(element) > threshold)
    ]


def _score_elements(blocks: list[Block]) -> dict[Element, float]:
    scores = defaultdict(float)
    for block in blocks:
        length, element = len(block.text), block.owner
        n_commas = sum(map(block.text.count, ",，、،"))
        block_score = (1 + n_commas + min(length / 100, 3)) * min(
            length / _SHORT_CHARS, 1
        )
        is_paragraph = element.tag in PARAGRAPH_TAGS or not element.is_content()
        if is_paragraph and element.parent and element.last - element.first == 1:
            element = element.parent
        for weight in _ANCESTOR_WEIGHTS:
            scores[element] += weight * block_score
            if not (element := element.parent):
                break
    return dict(scores)


def main_text(html: str) -> str:
    """Extract the article text from an HTML page, one block per line."""
    page = OutlineParser(html)
    content_mask = _uncovered_block_mask(len(page.blocks), _find_boilerplate(page))
    char_count = _PrefixSums(
        [len(block.text) * flag for block, flag in zip(page.blocks, content_mask)]
    )
    link_char_count = _PrefixSums(
        [block.link_chars * flag for block, flag in zip(page.blocks, content_mask)]
    )
    scores = _score_elements(
        [block for block, flag in zip(page.blocks, content_mask) if flag]
    )

    def link_density(element: Element) -> float:
        return link_char_count(element) / max(char_count(element), 1)

    def score(element: Element, bonus: int = 0) -> float:
        return (scores.get(element, 0) + bonus * element.is_content()) * (
            1 - link_density(element)
        )

    top_candidate = max(
        scores, key=lambda element: score(element, _CONTENT_BONUS), default=None
    )
    if not top_candidate or not score(top_candidate):
        return ""
    article = _find_article_root(top_candidate, char_count)

    def is_continuation(sibling: Element) -> bool:
        if sibling.tag in HEADING_TAGS:
            return sibling.last == article.first
        if article.tag in ("article", "main") and sibling.tag != article.tag:
            return False
        if sibling.tag in _FRAGMENT_TAGS or (
            article.names and sibling.names == article.names
        ):
            return link_density(sibling) < 0.25
        return score(sibling) >= max(
            _SIBLING_SCORE_RATIO * score(top_candidate), _SIBLING_MIN_SCORE
        )

    def is_menu(element: Element) -> bool:
        wraps_article = element.first <= article.first and article.last <= element.last
        return (
            not wraps_article
            and element.tag not in PARAGRAPH_TAGS
            and link_density(element) > _MENU_LINK_DENSITY
        )

    article_elements = [
        article,
        *filter(is_continuation, article.parent.children if article.parent else []),
    ]
    non_article_mask = _uncovered_block_mask(len(page.blocks), article_elements)
    non_menu_mask = _uncovered_block_mask(
        len(page.blocks), list(filter(is_menu, page.elements))
    )
    flagged_blocks = zip(page.blocks, content_mask, non_menu_mask, non_article_mask)
    return "\n".join(
        block.text
        for block, *include, exclude in flagged_blocks
        if all(include) and not exclude
    )


def _find_article_root(element: Element, char_count: _PrefixSums) -> Element:
    """Return the enclosing ``<article>``, or else expand ``element`` through wrappers that add no text."""
    ancestor = element
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while element.parent and element.tag != "main":
        if element.tag not in _FRAGMENT_TAGS and char_count(
            element.parent
        ) > char_count(element):
            break
        element = element.parent
    return element


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the article extracted from ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are
    emitted in page order, one per line. A null page, or one without an article, produces an empty string.
    Score ties are resolved in favour of the first container.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    return expand_struct(
        limit_arrow_batch_size(pages),
        F.struct(extract(valid_utf8_text("html")).alias("text")),
    )
