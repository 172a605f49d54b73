"""Extract a page's main text using tag ratios (Weninger et al., "CETR", WWW 2010).

Each line is scored by its text-to-tag ratio, excluding link text and boilerplate. The ratios are
smoothed with a Gaussian kernel and split into high- and low-density clusters. High-density lines
seed the content regions, which are then expanded to their enclosing elements so that an article
keeps its headline and short paragraphs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pitlake.llm.arrays import lengths_to_offsets
from pitlake.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line, parse_lines

SMOOTHING_LINES = 1.0
MAX_LINK_DENSITY = 0.5
# Minimum share of the dense text an ancestor of the headline needs to count as the article's start.
MIN_ARTICLE_SHARE = 0.4
MAX_LABEL_CHARS = 60

_SENTENCE_END = re.compile(r"[.!?…。][\"'”’»)]*$")
_ATTRIBUTION = re.compile(r"^posted (by|on)\b|\b(says:|wrote:|ago)$", re.IGNORECASE)
_CLOSING_TITLE = re.compile(
    r"(\d+ |readers?'? |user |(leave|add|post) an? )?(comments?|repl(y|ies))[\W\d]*"
    r"|\d+ responses?|related (articles|posts|stories)",
    re.IGNORECASE,
)
_NOTICE = re.compile(
    r"©|copyright (©|\(c\)|\d{4})|(we use|this \w+ uses) cookies", re.IGNORECASE
)


def main_text(html: Column, smoothing: float = SMOOTHING_LINES) -> Column:
    """Extract each page's main text, with one line per block and whitespace collapsed."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        sources = ((page.as_py() or b"").decode(errors="replace") for page in pages)
        return pa.array(
            (extract_page_text(source, smoothing) for source in sources), pa.string()
        )

    return extract(html.cast("binary"))


def extract_pages(pages: DataFrame, smoothing: float = SMOOTHING_LINES) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Each row is parsed in full and
    independently, so duplicates are preserved. Other columns pass through, including nulls, but an
    existing ``text`` column is overwritten. Empty input returns no rows.
    """
    return pages.withColumn("text", main_text(col("html"), smoothing)).drop("html")


def extract_page_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract one page's main text. ``smoothing`` is the Gaussian standard deviation in lines."""
    lines, blocks = parse_lines(html)
    is_candidate = ~_boilerplate_mask(lines, blocks)
    content_chars = (
        np.array([len(line.text) - line.linked for line in lines]) * is_candidate
    )
    if not content_chars.any():
        return ""
    ratios = content_chars / np.array([max(1, line.tags) for line in lines])
    # Use a log scale so that one very long paragraph does not form the high-density cluster alone.
    density = gaussian_smooth(np.log1p(ratios), smoothing)
    threshold = min(cluster_threshold(density), density[content_chars > 0].max())
    dense_indices = np.flatnonzero((density >= threshold) & (content_chars > 0))
    h1_indices = [
        i for i in np.flatnonzero(content_chars) if lines[i].block.tag == "h1"
    ]
    is_non_article = _non_article_mask(
        lines,
        blocks,
        is_candidate,
        h1_indices[0] if len(h1_indices) == 1 else dense_indices[0],
    )
    if len(h1_indices) == 1:
        dense_indices = _select_headline_content(
            lines[h1_indices[0]], dense_indices, content_chars, is_non_article
        )
    content_indices = np.flatnonzero(
        _content_region_mask(lines, dense_indices, is_candidate, is_non_article)
    )
    return "\n".join(
        lines[i].text for i in content_indices if not _is_link_row(lines[i])
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return smoothed[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the optimal 2-means decision boundary with the lower centroid fixed at zero."""
    descending = np.sort(values)[::-1]
    means = np.cumsum(descending) / np.arange(1, len(values) + 1)
    return means[np.argmax(np.cumsum(descending) * means)] / 2


def _span_mask(spans: Iterable[tuple[int, int]], num_lines: int) -> np.ndarray:
    deltas = np.zeros(num_lines + 1, np.int64)
    for start, end in spans:
        deltas[start] += 1
        deltas[end] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _boilerplate_mask(lines: Sequence[Line], blocks: Sequence[Element]) -> np.ndarray:
    """Flag lines in menus, headers, footers, sidebars, notices, ads, forms or comments."""
    text_offsets = lengths_to_offsets([len(line.text) for line in lines])
    is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines], bool)
    heading_offsets = lengths_to_offsets(is_heading)
    h1_offsets = lengths_to_offsets([line.block.tag == "h1" for line in lines])
    h1_articles = [
        line.block.article
        for line in lines
        if line.block.tag == "h1" and line.block.article
    ]
    main_blocks = [
        block for block in blocks if block.tag == "main" and block.first < block.end
    ]
    article = max(
        h1_articles + main_blocks,
        key=lambda block: text_offsets[block.end] - text_offsets[block.first],
        default=None,
    )

    def wraps_main_content(block: Element) -> bool:
        """Check whether a block wraps the article, as a form or a "sidebar-layout" element can."""
        if article and block.first <= article.first and article.end <= block.end:
            return True
        title_offsets = (
            heading_offsets
            if block.tag == "form" and not h1_offsets[-1]
            else h1_offsets
        )
        has_title = title_offsets[block.end] > title_offsets[block.first]
        return (
            has_title
            and 2 * (text_offsets[block.end] - text_offsets[block.first])
            > text_offsets[-1]
        )

    boilerplate_spans, article_header_spans = [], []
    for block in blocks:
        if block.is_furniture or (
            block.seems_furniture and not wraps_main_content(block)
        ):
            spans = (
                article_header_spans
                if block.is_header and block.article
                else boilerplate_spans
            )
            spans.append((block.first, block.end))
    return _span_mask(boilerplate_spans, len(lines)) | (
        _span_mask(article_header_spans, len(lines)) & ~is_heading
    )


def _non_article_mask(
    lines: Sequence[Line],
    blocks: Sequence[Element],
    is_candidate: np.ndarray,
    article_start: int,
) -> np.ndarray:
    """Flag lines that cannot continue the article starting at line ``article_start``.

    These precede it, belong to another article, or look like comments or notices despite having no
    identifying class or id: a byline opening an element, a title like "3 replies", or legal text.
    """
    spans = [(0, article_start)]
    for block in blocks:
        if article_start < block.first < block.end:
            has_byline = is_candidate[block.first] and _is_byline(lines[block.first])
            if has_byline or block.tag == "article":
                spans.append((block.first, block.end))
    for i in range(article_start + 1, len(lines)):
        text = lines[i].text
        container = lines[i].block.container
        if _NOTICE.match(text):
            spans.append((i, container.end if container.first == i else i + 1))
        elif is_candidate[i] and not lines[i].linked and _CLOSING_TITLE.fullmatch(text):
            while container.parent and container.end == i + 1:
                container = container.parent
            spans.append((i, container.end))
    return _span_mask(spans, len(lines))


def _is_byline(line: Line) -> bool:
    """Check whether a line is a short label, such as a name or date, rather than body text."""
    if len(line.text) > MAX_LABEL_CHARS or _SENTENCE_END.search(line.text):
        return False
    is_non_prose = line.block.tag not in PROSE_TAGS and line.block.tag not in (
        "td",
        "th",
    )
    return is_non_prose or _is_link_row(line) or bool(_ATTRIBUTION.search(line.text))


def _select_headline_content(
    headline: Line,
    dense_indices: np.ndarray,
    content_chars: np.ndarray,
    is_non_article: np.ndarray,
) -> np.ndarray:
    """Select dense lines in the headline's ancestor, and later ones not flagged ``is_non_article``.

    An ``article`` or ``main`` element delimits the article explicitly, so no later lines are added.
    """
    ancestor = headline.block.parent
    text_offsets = lengths_to_offsets(content_chars[dense_indices])
    while ancestor:
        start, end = np.searchsorted(dense_indices, [ancestor.first, ancestor.end])
        min_chars = (
            1 if ancestor.tag == "article" else MIN_ARTICLE_SHARE * text_offsets[-1]
        )
        if text_offsets[end] - text_offsets[start] >= min_chars:
            enclosed = dense_indices[start:end]
            trailing = dense_indices[end:]
            return (
                enclosed
                if ancestor.article
                else np.append(enclosed, trailing[~is_non_article[trailing]])
            )
        ancestor = ancestor.parent
    return dense_indices


def _content_region_mask(
    lines: Sequence[Line],
    dense_indices: np.ndarray,
    is_candidate: np.ndarray,
    is_non_article: np.ndarray,
) -> np.ndarray:
    """Flag lines that share an article or container with a dense line, or extend such a region."""

    def get_region_span(i: int) -> tuple[int, int]:
        container = lines[i].block.article or lines[i].block.container
        return (
            (i, i + 1)
            if container.tag in ("html", "body")
            else (container.first, container.end)
        )

    def extends_region(i: int, neighbour: int) -> bool:
        block = lines[i].block
        other = lines[neighbour].block
        if not is_candidate[i] or _is_link_row(lines[i]):
            return False
        if block.tag in HEADING_TAGS and i < neighbour:
            return True
        if block.container is other.container:
            return block.tag in PROSE_TAGS
        if block.container.tag == "div" and (
            is_non_article[i] or block.tag not in PROSE_TAGS
        ):
            return False
        parent = block.container.parent
        are_siblings = (
            parent is other.container.parent
            and block.container.tag == other.container.tag
        )
        return are_siblings and parent.tag not in ("html", "body")

    in_region = _span_mask(map(get_region_span, dense_indices), len(lines))
    forward_pairs = [(i, i - 1) for i in range(1, len(lines))]
    backward_pairs = [(prev, i) for i, prev in reversed(forward_pairs)]
    for i, neighbour in forward_pairs + backward_pairs:
        in_region[i] = in_region[i] or (
            in_region[neighbour] and extends_region(i, neighbour)
        )
    return in_region & is_candidate


def _is_link_row(line: Line) -> bool:
    """Check whether a line is mostly link text. Headings and article paragraphs are exempt."""
    if line.block.tag in HEADING_TAGS or (line.block.tag == "p" and line.block.article):
        return False
    return line.linked > MAX_LINK_DENSITY * len(line.text)
