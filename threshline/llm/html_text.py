"""Extract the main text of web pages using text-to-tag ratios.

Each line is scored by its text-to-tag ratio. The ratios are Gaussian-smoothed, so that a heading
benefits from the surrounding paragraphs, and thresholded into two clusters. Lines in the upper
cluster are content, and the element containing most of them is the article region. Link text and
text marked up as boilerplate, such as menus and ads, do not count towards the ratio.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from threshline.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)
from threshline.llm.tasks import Columns, make_text_udf

_SMOOTHING_RADIUS = 3
_GAUSSIAN_KERNEL = np.exp(
    -0.5 * np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) ** 2
)
_LINK_DENSITY_THRESHOLD = 0.6
# Score multipliers for regions that have a semantic content tag or the headline.
_SEMANTIC_TAG_WEIGHTS = {"article": 4, "main": 2}
_HEADLINE_WEIGHT = 4
_LINES_BELOW_HEADLINE = 4
# A block with boilerplate hints is treated as an article wrapper if it contains one of these tags
# and more than the given fraction of the page's text.
_WRAPPER_THRESHOLDS = {"main": 0, "h1": 0.5, "article": 0.5, "p": 0.95}
_LANDMARK_TAGS = frozenset(_WRAPPER_THRESHOLDS)
_LAYOUT_KEYWORDS = {"footer", "form", "header", "menu", "nav", "sidebar", "widget"}


class _BlockContext(NamedTuple):
    """The state that a block inherits from its ancestors."""

    region: Element
    weight: int = 1
    furniture: bool = False
    headings_only: bool = False


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with a standard deviation of one line."""
    weights = np.convolve(np.ones(len(ratios)), _GAUSSIAN_KERNEL)
    return (np.convolve(ratios, _GAUSSIAN_KERNEL) / weights)[
        _SMOOTHING_RADIUS:-_SMOOTHING_RADIUS
    ]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values above the best two-cluster threshold (Otsu's method).

    An extra 0 anchors the lower cluster, so a page that is all content is not split.
    """
    sorted_values = np.sort(np.append(values, 0))
    n_low = np.arange(1, len(sorted_values))
    low_sums = np.cumsum(sorted_values)[:-1]
    n_high = len(sorted_values) - n_low
    mean_diffs = (sorted_values.sum() - low_sums) / n_high - low_sums / n_low
    return values > sorted_values[np.argmax(n_low * n_high * mean_diffs**2)]


def main_text(html: str | None) -> str:
    """Return the lines of a page's article, joined by single spaces."""
    lines, blocks = parse_lines(html or "")
    if not lines:
        return ""
    contexts = _build_block_contexts(lines, blocks)
    candidate_mask = np.array(
        [_is_content_candidate(line, contexts[line.block]) for line in lines]
    )
    n_chars = candidate_mask * [
        len(line.text) * (1 - line.link_share) for line in lines
    ]
    n_chars *= [contexts[line.block].weight for line in lines]
    ratios = n_chars / [max(line.n_tags, 1) for line in lines]
    dense_mask = upper_cluster_mask(smooth(np.log1p(ratios)))

    region_scores: Counter[Element] = Counter()
    for line_index in np.flatnonzero(dense_mask & (n_chars > 0)):
        region_scores[contexts[lines[line_index].block].region] += n_chars[line_index]
    if not region_scores:
        return ""
    headlines = np.flatnonzero(
        candidate_mask & [line.block.tag == "h1" for line in lines]
    )
    selected_mask = _select_content_lines(region_scores, headlines, dense_mask, lines)
    return " ".join(
        line.text
        for line, is_selected, is_dense in zip(
            lines, selected_mask & candidate_mask, dense_mask
        )
        if is_selected and not _is_link_list(line, is_dense)
    )


def _build_block_contexts(
    lines: list[Line], blocks: list[Element]
) -> dict[Element, _BlockContext]:
    cumulative_chars = np.cumsum(
        [0, *(len(line.text) * (1 - line.link_share) for line in lines)]
    )
    landmarks: dict[Element, set[str]] = {block: set() for block in blocks}
    for block in reversed(blocks[1:]):
        landmarks[block.parent.block] |= landmarks[block] | {block.tag} & _LANDMARK_TAGS

    def is_article_wrapper(block: Element) -> bool:
        n_chars = cumulative_chars[block.end_line] - cumulative_chars[block.first_line]
        tags = landmarks[block]
        if block.tag not in ("div", "form", "section", "article", "table", "td"):
            tags = tags & {"main"}
        elif not block.hints <= _LAYOUT_KEYWORDS:
            tags = tags & {"main", "h1"}
        return any(
            n_chars > _WRAPPER_THRESHOLDS[tag] * cumulative_chars[-1] for tag in tags
        )

    contexts = {blocks[0]: _BlockContext(blocks[0])}
    for block in blocks[1:]:
        context = contexts[block.parent.block]
        is_container = (
            block.tag not in PROSE_TAGS and block.end_line - block.first_line > 1
        )
        if context.region.tag != "article" and (
            is_container or block.tag in _SEMANTIC_TAG_WEIGHTS
        ):
            context = context._replace(region=block)
        if block.tag in _SEMANTIC_TAG_WEIGHTS:
            context = context._replace(
                weight=max(context.weight, _SEMANTIC_TAG_WEIGHTS[block.tag])
            )
        if block.hints and not is_article_wrapper(block):
            has_article_class = any(
                word in block.classes for word in ("article", "entry", "post")
            )
            if block.hints == {"header"} and (context.weight > 1 or has_article_class):
                context = context._replace(headings_only=True)
            else:
                context = context._replace(furniture=True)
        contexts[block] = context
    return contexts


def _is_content_candidate(line: Line, context: _BlockContext) -> bool:
    return not context.furniture and (
        line.block.tag in HEADING_TAGS or not context.headings_only
    )


def _is_link_list(line: Line, is_dense: bool) -> bool:
    is_prose = line.block.tag in HEADING_TAGS or (line.block.tag == "p" and is_dense)
    return line.link_share > _LINK_DENSITY_THRESHOLD and not is_prose


def _select_content_lines(
    scores: Counter[Element],
    headlines: np.ndarray,
    dense_mask: np.ndarray,
    lines: list[Line],
) -> np.ndarray:
    """Return a line mask for the top-scoring region, its matching siblings and the headline."""

    def find_headline(region: Element) -> int | None:
        index = np.searchsorted(headlines, region.end_line) - 1
        is_near = (
            index >= 0 and headlines[index] >= region.first_line - _LINES_BELOW_HEADLINE
        )
        return headlines[index] if is_near else None

    best = max(
        scores,
        key=lambda r: scores[r] * (1 if find_headline(r) is None else _HEADLINE_WEIGHT),
    )
    is_prose = np.array([line.block.tag in PROSE_TAGS for line in lines])
    if best.tag in ("html", "body"):
        return dense_mask | is_prose

    selected = np.zeros(len(lines), bool)
    for region in scores:
        matches_best = (region.parent, region.tag, region.classes) == (
            best.parent,
            best.tag,
            best.classes,
        )
        if region is best or (matches_best and (best.classes or best.tag == "section")):
            selected[region.first_line : region.end_line] = True
    first = min(
        (region for region in scores if selected[region.first_line]),
        key=_document_order_key,
    )
    headline_index = find_headline(first)
    if headline_index is not None and not lines[headline_index].link_share:
        selected[headline_index : first.first_line] |= is_prose[
            headline_index : first.first_line
        ]
    return selected


def _document_order_key(element: Element) -> tuple[int, int]:
    return element.first_line, -element.end_line


def main_text_column(html: Column | str) -> Column:
    """Apply :func:`main_text` to an HTML column."""

    def extract(pages: pa.Array) -> Columns:
        return [[main_text(page) for page in pages.to_pylist()]]

    return make_text_udf(extract, "text string")(html)["text"]


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Map each ``page_id, url, html`` row to ``page_id, url, text`` without a shuffle.

    Character references are decoded and whitespace is collapsed to single spaces. A page that is
    null, empty or has no article yields an empty string, and malformed HTML is parsed on a
    best-effort basis. Ties between regions go to the first. Null and duplicate ids pass through;
    other columns are ignored.
    """
    return pages_df.select("page_id", "url", main_text_column("html").alias("text"))
