"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path from the root. That path has a lot of text and punctuation
per node, whereas menus and notices have little of either. For each page:

1. Compute the mean non-link text length and punctuation count per node for each path.
2. Combine both ratios with the path's total text length within a container. Boost the score for
   the headline section and article markup; penalize boilerplate hints like "menu" or "comments".
3. Smooth the scores over neighbouring nodes, weighted by path similarity.
4. Classify paths above a fraction of the top score as content. The top path locates the article,
   within which headings, lists and other plain prose are included regardless of length.

Pages are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import sanitize_text
from starloom.llm.html_blocks import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    parse_blocks,
)
from starloom.llm.text import rebatch_by_size

PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
ARTICLE_WEIGHT = 8.0
HEADLINE_WEIGHT = 4.0
HINT_WEIGHT = 0.02
# Number of preceding blocks to search when an article has no headline of its own.
MAX_HEADLINE_DISTANCE = 2
# Text with boilerplate hints needs a headline or at least this many blocks to count as an article.
MIN_HINTED_BLOCKS = 3
CONTENT_SCORE_THRESHOLD = 0.5
MAX_LINK_DENSITY = 0.7
# Gaussian kernel weights for neighbours at distances 1 and 2.
NEIGHBOUR_WEIGHTS = (0.61, 0.14)


def _factorize(keys: Iterable[Hashable]) -> np.ndarray:
    codes: dict[Hashable, int] = {}
    return np.array([codes.setdefault(key, len(codes)) for key in keys])


def _group_totals(
    group_ids: np.ndarray, values: Iterable[float] | None = None
) -> np.ndarray:
    """Return the sum of ``values`` over each node's group, or the group size if omitted."""
    return np.bincount(group_ids, values)[group_ids]


def _is_container(element: Element) -> bool:
    return element.tag not in PROSE_TAGS or element.tag in LAYOUT_TAGS


def _find_container(element: Element) -> Element:
    """Return a block's nearest container, treating a single-block layout element as a paragraph."""
    if element.end - element.first == 1 and element.tag in LAYOUT_TAGS:
        element = element.parent
    while not _is_container(element):
        element = element.parent
    return element


def _find_headline_section(blocks: list[Block]) -> Element | None:
    """Return the section that starts with the page's headline, unless it spans the whole page.

    The site name may also be an ``h1``, so the candidate with the most non-link text is chosen.
    """
    candidates = []
    for index, block in enumerate(blocks):
        if (
            block.element.tag == "h1"
            and not block.element.is_furniture
            and not block.link_chars
        ):
            section = block.element
            while section.parent and (
                not _is_container(section) or section.end - index < 2
            ):
                section = section.parent
            if section.first >= index - 1 and section.end - section.first < len(blocks):
                candidates.append(section)
    offsets = [0, *accumulate(len(block.text) - block.link_chars for block in blocks)]
    return max(
        candidates,
        key=lambda section: offsets[section.end] - offsets[section.first],
        default=None,
    )


def _is_within(element: Element, outer: Element | None) -> bool:
    return (
        outer is not None and outer.first <= element.first and element.end <= outer.end
    )


def _smooth_scores(
    scores: np.ndarray, path_ids: np.ndarray, container_ids: np.ndarray
) -> np.ndarray:
    """Average each score with its neighbours, halving the weight per path or container mismatch."""
    sums = scores.copy()
    weights = np.ones(len(scores))
    for distance, weight in enumerate(NEIGHBOUR_WEIGHTS, 1):
        left, right = slice(None, -distance), slice(distance, None)
        pair_weights = weight / 2 ** sum(
            ids[left] != ids[right] for ids in (path_ids, container_ids)
        )
        for target, neighbour in ((left, right), (right, left)):
            sums[target] += pair_weights * scores[neighbour]
            weights[target] += pair_weights
    return sums / weights


def _find_article_element(
    top_element: Element,
    peers: list[tuple[Element, bool]],
    headline_section: Element | None,
) -> Element:
    """Return the element that encloses the article.

    ``peers`` pairs each node on the top-scoring path with whether it meets the score threshold.
    """
    region = ancestor = _find_container(top_element)
    while ancestor.in_article and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        return ancestor
    # A path of classless divs may also match the sidebar; a named path matches only the article.
    is_distinctive = region.is_named or region.tag == "section"
    if _is_within(region, headline_section):
        region = headline_section
    for peer, meets_threshold in peers:
        while (
            is_distinctive or (meets_threshold and region is not headline_section)
        ) and not _is_within(peer, region):
            region = region.parent
    return region


def _drop_empty_headings(
    indices: list[int], elements: list[Element], end: int
) -> list[int]:
    """Return ``indices`` without trailing subheadings whose content, up to ``end``, was dropped."""
    size = len(indices)
    if indices and indices[-1] + 1 < end:
        while size > 1 and elements[indices[size - 1]].tag in HEADING_TAGS - {"h1"}:
            size -= 1
    return indices[:size]


def main_text(page: str) -> str:
    """Return the page's article blocks in document order, separated by blank lines."""
    blocks = parse_blocks(page)
    if not blocks:
        return ""
    elements = [block.element for block in blocks]
    headline_section = _find_headline_section(blocks)
    path_ids = _factorize((element.path, element.hints) for element in elements)
    container_ids = _factorize(map(_find_container, elements))
    group_ids = _factorize(zip(path_ids, container_ids, strict=True))
    lengths = np.array([len(block.text) for block in blocks])
    non_link_chars = lengths - [block.link_chars for block in blocks]
    punct_counts = [len(PUNCTUATION.findall(block.text)) for block in blocks]
    is_link_heavy = _group_totals(group_ids, non_link_chars) < (
        1 - MAX_LINK_DENSITY
    ) * _group_totals(group_ids, lengths)

    def compute_weight(element: Element) -> float:
        if element.is_furniture:
            return 0
        markup_weight = ARTICLE_WEIGHT**element.in_article
        if _is_within(element, headline_section):
            return (
                markup_weight
                * HEADLINE_WEIGHT
                * HINT_WEIGHT ** max(0, element.hints - headline_section.hints)
            )
        return markup_weight * HINT_WEIGHT**element.hints

    text_ratio, punct_ratio = (
        _group_totals(path_ids, counts) / _group_totals(path_ids)
        for counts in (non_link_chars, punct_counts)
    )
    scores = (
        _group_totals(group_ids, non_link_chars)
        * (text_ratio * (1 + punct_ratio)) ** 0.25
    )
    scores *= np.where(is_link_heavy, 0, list(map(compute_weight, elements)))
    top_index = int(scores.argmax())
    top_element = elements[top_index]
    has_min_blocks = _group_totals(group_ids)[top_index] >= MIN_HINTED_BLOCKS
    if not scores[top_index] or (
        top_element.hints
        and not has_min_blocks
        and not _is_within(top_element, headline_section)
    ):
        return ""
    meets_threshold = (
        np.maximum(scores, _smooth_scores(scores, path_ids, container_ids))
        >= CONTENT_SCORE_THRESHOLD * scores[top_index]
    )
    peers = [
        (elements[index], meets_threshold[index])
        for index in np.flatnonzero(path_ids == path_ids[top_index])
    ]
    region = _find_article_element(top_element, peers, headline_section)
    top_container = _find_container(top_element)
    has_clear_boundary = (
        region.tag == "article"
        or region is headline_section
        or region is top_container
        or top_container.is_named
    )
    content_container_ids = set(container_ids[meets_threshold])

    def is_content(index: int) -> bool:
        element = elements[index]
        if element.tag == "h1":
            return element.hints <= top_element.hints or (
                index >= region.first and bool(region.parent)
            )
        if index < region.first or element.hints > top_element.hints:
            return False
        if is_link_heavy[index] and element.tag not in HEADING_TAGS:
            return False
        if region.tag == "article" and element.tag in PROSE_TAGS:
            return meets_threshold[index] or element.wrappers <= max(
                top_container.wrappers, region.wrappers + 1
            )
        if (
            element.wrapper_path == top_container.wrapper_path
            or element.path == top_element.path
        ):
            return (
                has_clear_boundary
                or top_container.tag == "section"
                or container_ids[index] in content_container_ids
            )
        return meets_threshold[index] or (
            has_clear_boundary and element.wrapper_path == region.wrapper_path
        )

    has_headline = elements[region.first].tag == "h1"
    start = (
        region.first if has_headline else max(0, region.first - MAX_HEADLINE_DISTANCE)
    )
    content_indices = list(filter(is_content, range(start, region.end)))
    if top_element.tag not in HEADING_TAGS:
        content_indices = _drop_empty_headings(content_indices, elements, region.end)
    return "\n\n".join(blocks[index].text for index in content_indices)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    Pages that are null, empty or contain only links and boilerplate yield an empty string. Ties
    between paths go to the earlier one. Null ids, null urls and duplicate rows are preserved.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html"):
            texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    id_columns = F.col("page_id").cast("long"), F.col("url").cast("string")
    return (
        pages.select(*id_columns, sanitize_text("html").alias("html"))
        .mapInArrow(extract_batches, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
