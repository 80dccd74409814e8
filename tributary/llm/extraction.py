"""Main-text extraction from web pages, based on the line-block text distribution.

With its markup stripped, a page becomes a sequence of lines: one per text block, with blank lines
at layout boundaries. The character count in a sliding window over these lines rises sharply where
an article begins and drops to zero where it ends. Everything in between is kept, regardless of the
length of individual lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from tributary.llm.markup import Element, TextRun, parse_text_runs
from tributary.llm.workers import apply_text_udf

_WINDOW_LINES = 3

# A single container boundary, such as between a title and its body, must not split a region.
_BLANK_LINES_PER_STEP = 2

# A region is dense if one of its windows reaches this many characters. Outside the article's
# container, a dense region is kept only if it reaches this fraction of the main region's score.
_PEAK_THRESHOLD_CHARS = 200
_COMPETING_REGION_RATIO = 0.5

# Score multiplier for the region introduced by the page title.
_TITLE_BOOST = 8

# A table with a cell of at least this many lines is a layout table; any other table is content.
_LAYOUT_CELL_LINES = 3

# Tags that never contain article text, and class, id and role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo recommended related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS = re.compile(r"(?<![\w-])(?:has|with|without|no|tag|category)-[\w-]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINK_SEPARATORS = " |·•»›>/-"


class _Line(NamedTuple):
    """A text block with its ``weight`` (length excluding links) and its block-level ancestors."""

    text: str
    weight: int
    path: tuple[Element, ...]

    def is_in(self, *tags: str) -> bool:
        return any(element.tag in tags for element in self.path)

    def containers(self) -> tuple[Element, ...]:
        """Return the enclosing containers and table cells, outermost first."""
        return tuple(e for e in self.path if e.is_container or e.tag == "td")

    def cells(self) -> Iterator[tuple[Element, Element]]:
        """Return the (table, cell) pairs that enclose the line."""
        return zip(*([e for e in self.path if e.tag == tag] for tag in ("table", "td")))


class _TextRegion(NamedTuple):
    """The lines in a contiguous range of non-zero window sums, and the maximum of those sums."""

    lines: list[_Line]
    peak: int

    @property
    def surges(self) -> bool:
        return self.peak >= _PEAK_THRESHOLD_CHARS


def extract_main_text(page: Column | str) -> Column:
    """Extract the article text from a full page, or an empty string if it is null or has none.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a newline. Malformed markup is parsed leniently, and plain text is treated as one block.
    """
    return apply_text_udf(extract, page, "string")


def extract(page: str) -> str:
    """Extract the main text from a single page; see ``extract_main_text``."""
    lines = [*_extract_content_lines(parse_text_runs(page))]
    for landmark in ("main", "article"):
        landmark_lines = [line for line in lines if line.is_in(landmark)]
        if any(line.is_in("h1") for line in landmark_lines) or 4 * _total_weight(
            landmark_lines
        ) > _total_weight(lines):
            lines = landmark_lines
    if not _total_weight(lines):
        return ""
    article_regions = _select_article_regions(
        [region for region in _find_text_regions(lines) if _total_weight(region.lines)]
    )
    return "\n".join(
        line.text
        for region in article_regions
        for line in _trim_link_lines(region.lines)
    )


def _find_text_regions(lines: list[_Line]) -> Iterator[_TextRegion]:
    lines_per_cell = Counter(cell for line in lines for cell in line.cells())
    layout_tables = {
        table
        for (table, _), count in lines_per_cell.items()
        if count >= _LAYOUT_CELL_LINES
    }
    layout_cells = {cell for table, cell in lines_per_cell if table in layout_tables}
    blank_counts = [
        _BLANK_LINES_PER_STEP * _count_container_boundaries(*pair, layout_cells)
        for pair in pairwise(lines)
    ]
    line_numbers = np.arange(len(lines)) + np.cumsum([0, *blank_counts])
    line_lengths = np.zeros(line_numbers[-1] + 1, np.int64)
    line_lengths[line_numbers] = [len(line.text) for line in lines]
    window_sums = np.convolve(line_lengths, np.ones(_WINDOW_LINES, np.int64))
    boundaries = np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
    for start, end in boundaries.reshape(-1, 2):
        start_idx, end_idx = np.searchsorted(line_numbers, [start, end])
        yield _TextRegion(lines[start_idx:end_idx], window_sums[start:end].max())


def _select_article_regions(regions: list[_TextRegion]) -> list[_TextRegion]:
    """Select the regions in the article span, plus dense, high-scoring regions outside it."""
    if len(regions) == 1:
        return regions
    scores = [_total_weight(region.lines) for region in regions]
    title_indices = (
        i for i, (lines, _) in enumerate(regions) for line in lines if line.is_in("h1")
    )
    title_idx = intro_idx = next(title_indices, None)
    if title_idx is not None:
        if all(line.is_in(*_HEADINGS) for line in regions[title_idx].lines):
            intro_idx = min(title_idx + 1, len(regions) - 1)
        scores[intro_idx] *= _TITLE_BOOST
    main_idx = scores.index(max(scores))
    span = _find_article_span(
        regions,
        (
            {main_idx}
            if title_idx is None
            else {title_idx, main_idx, _find_body_index(regions, intro_idx)}
        ),
    )
    return [
        region
        for i, region in enumerate(regions)
        if i in span
        or region.surges
        and scores[i] >= _COMPETING_REGION_RATIO * scores[main_idx]
    ]


def _find_body_index(regions: list[_TextRegion], intro_idx: int) -> int:
    """Return the index of the article body.

    This is ``intro_idx``, unless that region is only a lead-in and the next dense one is longer.
    """
    intro = regions[intro_idx]
    if intro.surges and sum(not line.is_in(*_HEADINGS) for line in intro.lines) > 1:
        return intro_idx
    next_dense_idx = next(
        (i for i in range(intro_idx + 1, len(regions)) if regions[i].surges), intro_idx
    )
    return max(intro_idx, next_dense_idx, key=lambda i: _total_weight(regions[i].lines))


def _find_article_span(regions: list[_TextRegion], seed_indices: set[int]) -> range:
    """Return the index range covering the seed regions and all dense regions in their container.

    A short region outside this range extends it if it continues the text of one of their
    containers, or if it is a paragraph, list item or caption within an article element.
    """
    container_path = _find_container_path(
        [line for i in seed_indices for line in regions[i].lines]
    )
    candidates = {
        i: region
        for i, region in enumerate(regions)
        if any(
            line.containers()[: len(container_path)] == container_path
            for line in region.lines
        )
    }
    core_indices = seed_indices | {
        i for i, region in candidates.items() if region.surges
    }
    core_paths = {line.containers() for i in core_indices for line in regions[i].lines}
    is_in_article = any(map(_is_article_element, container_path))
    content_indices = [
        i
        for i, region in candidates.items()
        for line in region.lines
        if line.containers() in core_paths
        or is_in_article
        and not line.path[-1].is_container
    ]
    return range(content_indices[0], content_indices[-1] + 1)


def _find_container_path(lines: list[_Line]) -> tuple[Element, ...]:
    """Return the lines' common container path, truncated at its outermost article, if any."""
    levels = zip(*(line.containers() for line in lines))
    common_path = tuple(
        level[0] for level in takewhile(lambda level: len(set(level)) == 1, levels)
    )
    return next(
        (
            common_path[: i + 1]
            for i, e in enumerate(common_path)
            if _is_article_element(e)
        ),
        common_path,
    )


def _is_article_element(element: Element) -> bool:
    return element.tag != "main" and _classify_element(element) == "article"


def _count_container_boundaries(
    prev_line: _Line, next_line: _Line, layout_cells: set[Element]
) -> int:
    """Count the containers that close or open between two lines, ignoring text continuations."""
    prev_containers, next_containers = (
        [
            element
            for element in line.path
            if element.is_container or element in layout_cells
        ]
        for line in (prev_line, next_line)
    )
    common_depth = 0
    for prev_elem, next_elem in zip(prev_containers, next_containers):
        is_repeated = (
            prev_elem.tag == next_elem.tag == "div"
            and prev_elem.attributes == next_elem.attributes
        )
        are_paragraphs = (
            prev_elem is prev_line.path[-1] and next_elem is next_line.path[-1]
        )
        is_continuation = is_repeated and (prev_elem.attributes or are_paragraphs)
        if not (
            prev_elem is next_elem
            or is_continuation
            or prev_elem.tag == next_elem.tag == "section"
        ):
            break
        common_depth += 1
    return min(
        len(prev_containers) + len(next_containers) - 2 * common_depth, _WINDOW_LINES
    )


def _extract_content_lines(blocks: list[list[TextRun]]) -> Iterator[_Line]:
    """Convert blocks to lines, dropping text that the markup identifies as boilerplate."""
    wrappers = _find_page_wrappers([run for block in blocks for run in block])
    get_role = cache(_classify_element)

    def is_content(run: TextRun) -> bool:
        roles = {get_role(element) for element in run.path if element not in wrappers}
        if roles & {"header", "article header"} and "furniture" not in roles:
            is_heading = any(element.tag in _HEADINGS for element in run.path)
            return is_heading and bool(roles & {"article", "article header"})
        return "furniture" not in roles

    for block in blocks:
        runs = [run for run in block if is_content(run)]
        if text := _normalize_text(runs):
            path = next(run.path for run in runs if run.text.strip())
            line = _Line(
                text, len(text), tuple(element for element in path if element.is_block)
            )
            non_link_runs = [
                run for run in runs if all(element.tag != "a" for element in run.path)
            ]
            if len(non_link_runs) < len(runs) and not (
                line.is_in("h1") and line.is_in("article")
            ):
                line = line._replace(
                    weight=len(_normalize_text(non_link_runs).strip(_LINK_SEPARATORS))
                )
            yield line


def _find_page_wrappers(runs: list[TextRun]) -> set[Element]:
    """Find forms and divs that look like boilerplate but wrap the title and most of the text."""
    title = next(
        (run for run in runs if any(e.tag in ("h1", "main") for e in run.path)), None
    )
    ancestors = title.path if title else ()
    candidates = [
        e
        for e in ancestors
        if e.tag in ("div", "form") and _classify_element(e) == "furniture"
    ]
    total_chars = sum(len(run.text) for run in runs)
    return {
        e
        for e in candidates
        if 2 * sum(len(run.text) for run in runs if e in run.path) > total_chars
    }


def _classify_element(element: Element) -> str | None:
    """Return the element's role, or None if it is unknown.

    The roles are ``furniture`` (boilerplate), ``header``, ``article`` and ``article header``.
    """
    words = {element.tag}
    attributes = element.attributes
    if attributes:
        names = _MODIFIER_CLASS.sub("", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
        words.update(word.lower() for word in _NAME_WORD.findall(names))
        flags = _QUOTED.sub("", attributes).lower().replace("=", " ").split()
        if "hidden" in flags or _HIDDEN_STYLE.search(attributes):
            return "furniture"
    if (
        element.tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_KEYWORDS
        and element.tag != "main"
    ):
        return "furniture"
    if words & _ARTICLE_KEYWORDS or element.tag == "main":
        return "article header" if "header" in words else "article"
    return "header" if "header" in words else None


def _trim_link_lines(lines: list[_Line]) -> list[_Line]:
    """Trim link-heavy lines (menus) from both ends, unless they are ``<article>`` paragraphs."""

    def is_menu(line: _Line) -> bool:
        return 2 * line.weight < len(line.text) and not (
            line.is_in("article") and line.is_in("p")
        )

    leading, trailing = (
        len([*takewhile(is_menu, side)]) for side in (lines, reversed(lines))
    )
    return lines[leading : len(lines) - trailing]


def _normalize_text(runs: list[TextRun]) -> str:
    return " ".join("".join(run.text for run in runs).split())


def _total_weight(lines: list[_Line]) -> int:
    return sum(line.weight for line in lines)
