"""Extract the main text of web pages using the line-block distribution method (Chen 2010).

With its markup stripped, a page is a sequence of lines, many of them blank. Summing text lengths over a sliding
window of lines gives a text density that rises sharply where the article begins and drops to zero where it ends.

Source line breaks are meaningless on minified pages, so the line layout is derived from the markup instead. Each
text block is one line, boilerplate and link lists are blank, and containers get blank margins unless they are
embedded in the body text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.html_lines import Element, Line, Page, strip_markup

WINDOW_LINES = 3
DENSITY_THRESHOLD_RATIO = 0.5

# Headings that identify boilerplate when the container's tag and attributes do not.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies)( \(\d+\))?|leave a (comment|reply)|related( articles| posts| stories)?"
    r"|advertisement|sponsored",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile("advertisement|sponsored", re.IGNORECASE)
# A longer container that starts with an advert label is treated as content that happens to begin with an advert.
_ADVERT_LINES = 3


def main_text(
    html: Column | str,
    window: int = WINDOW_LINES,
    threshold_ratio: float = DENSITY_THRESHOLD_RATIO,
) -> Column:
    """Extract a page's article text, one block per line. The result is empty if the page is null or has no article.

    A ``window`` of lines is dense if it has at least ``threshold_ratio`` of the text in the page's densest window.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_article_text(source.as_py() or "", window, threshold_ratio)
                for source in sources
            ),
            pa.string(),
        )

    return extract(F.make_valid_utf8(html))


def extract_main_text(
    pages: DataFrame,
    window: int = WINDOW_LINES,
    threshold_ratio: float = DENSITY_THRESHOLD_RATIO,
) -> DataFrame:
    """Apply ``main_text`` to each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Rows are processed independently, so null ids and URLs, duplicate rows and empty tables pass through unchanged.
    """
    extracted = pages.select(
        "page_id", "url", main_text("html", window, threshold_ratio).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(
    source: str,
    window: int = WINDOW_LINES,
    threshold_ratio: float = DENSITY_THRESHOLD_RATIO,
) -> str:
    """Extract the article text from a single HTML string. See ``main_text``."""
    layout = _build_line_layout(strip_markup(source), margin=window)
    lengths = [max(1, len(line.text) - line.linked) if line else 0 for line in layout]
    # Boost the headline by the peak density so that long unrelated text does not outweigh a short article.
    headline = next(
        (i for i, line in enumerate(layout) if line and line.heading == 1), None
    )
    if headline is not None and any(layout[headline + 1 : headline + window]):
        lengths[headline] += max(_window_sums(lengths, window))
    selected = (
        line
        for start, end in find_dense_ranges(lengths, window, threshold_ratio)
        for line in layout[start:end]
    )
    return "\n".join(line.text for line in selected if line)


def find_dense_ranges(
    lengths: Sequence[int], window: int, threshold_ratio: float
) -> Iterator[tuple[int, int]]:
    """Yield the line ranges of nonzero text density that reach ``threshold_ratio`` of the peak density."""
    densities = _window_sums(lengths, window)
    threshold = threshold_ratio * max(densities)
    start, reached_threshold = 0, False
    for position, density in enumerate(densities):
        if density == 0:
            if reached_threshold:
                yield start, position
            start, reached_threshold = position + 1, False
        elif density >= threshold:
            reached_threshold = True


def _window_sums(lengths: Sequence[int], window: int) -> list[int]:
    return [sum(lengths[start : start + window]) for start in range(len(lengths) + 1)]


def _build_line_layout(page: Page, margin: int) -> list[Line | None]:
    """Lay out the page as a list of lines, using None for blank lines."""
    lines = page.lines
    containers = _find_innermost_containers(page)
    blank = _spans_to_mask(
        len(lines),
        chain(
            _find_boilerplate_elements(page),
            _find_labelled_boilerplate(lines, containers),
        ),
    )
    article = _find_semantic_article(page, containers, blank)
    for i, line in enumerate(lines):
        if article:
            blank[i] |= i not in article
        blank[i] |= _is_link(line) and (not article or _has_adjacent_link(lines, i))

    # An article identified by semantic markup has no section breaks.
    breaks = set() if article else _find_section_breaks(page, containers, blank)
    layout: list[Line | None] = []
    previous, gap = None, 0
    for i, line in enumerate(lines):
        # Keep a heading with the text below it.
        if i in breaks and (line.heading == 1 or not (previous and previous.heading)):
            gap = margin
        if blank[i]:
            gap = max(gap, 1)
        else:
            layout += [*[None] * gap, line]
            previous, gap = line, 0
    return layout


def _find_innermost_containers(page: Page) -> dict[int, Element]:
    """Map each line index to its innermost container, omitting lines outside any container."""
    containers, unassigned, next_line = {}, [], 0
    for element in page.boxes:
        unassigned += range(next_line, element.end)
        next_line = element.end
        while unassigned and unassigned[-1] >= element.first:
            containers[unassigned.pop()] = element
    return containers


def _find_section_breaks(
    page: Page, containers: Mapping[int, Element], blank: Sequence[bool]
) -> set[int]:
    """Find the lines that need a margin above them: the headline, and container boundaries outside the body text."""
    lines = page.lines
    headlines = [
        i for i, line in enumerate(lines) if line.heading == 1 and not blank[i]
    ]
    breaks = {
        i
        for element in page.boxes
        for i in (element.first, element.end)
        if _has_margins(element, blank)
    }.union(headlines)
    # Lines directly inside a whole-page wrapper do not count as body text.
    candidates = {
        i: element
        for i, element in containers.items()
        if not blank[i] and element.end - element.first < len(lines)
    }
    breaks.difference_update(_find_body_range(lines, candidates))
    # Inside the container that starts with the headline, the body may span several containers with the same signature.
    if article := next(
        (
            element
            for element in page.boxes
            if element.first in headlines[:1] and element.end - element.first > 1
        ),
        None,
    ):
        signatures = {
            i: element.look
            for i, element in candidates.items()
            if article.first <= i < article.end
        }
        breaks.difference_update(
            _find_body_range(lines, signatures)
            if article.end - article.first < len(lines)
            else ()
        )
    return breaks.union(headlines[:1])


def _find_body_range(
    lines: Sequence[Line], group_keys: Mapping[int, Hashable]
) -> range:
    """Return the line range spanned by the group with the most text, excluding its first line."""
    groups = defaultdict(list)
    for i, key in group_keys.items():
        groups[key].append(i)
    largest_group = max(
        groups.values(),
        key=lambda group: sum(len(lines[i].text) for i in group),
        default=[0],
    )
    return range(min(largest_group) + 1, max(largest_group) + 1)


def _find_labelled_boilerplate(
    lines: Sequence[Line], containers: Mapping[int, Element]
) -> Iterator[range]:
    """Yield line ranges for labelled adverts and for trailing container sections with a heading such as "Comments"."""
    section_end = [len(lines)] * 7
    for i, line in reversed(list(enumerate(lines))):
        first, end = (
            (containers[i].first, containers[i].end)
            if i in containers
            else (0, len(lines))
        )
        if _ADVERT_LABEL.fullmatch(line.text):
            is_advert_container = i == first and end <= min(
                first + _ADVERT_LINES, section_end[1]
            )
            yield range(i, end if is_advert_container else i + 1)
        elif (
            line.heading > 1
            and _BOILERPLATE_HEADING.fullmatch(line.text)
            and section_end[line.heading] >= end
        ):
            yield range(i, end)
        elif line.heading:
            section_end[line.heading :] = [i] * (7 - line.heading)


def _find_boilerplate_elements(page: Page) -> Iterator[range]:
    """Yield line ranges for boilerplate elements, except wrappers that contain the headline and most of the prose."""
    prose_sums = [
        0,
        *accumulate(
            0 if line.heading else len(line.text) - line.linked for line in page.lines
        ),
    ]
    main_starts = {element.first for element in page.boxes if element.role == "main"}
    headline_counts = [
        0,
        *accumulate(
            line.heading == 1 or i in main_starts for i, line in enumerate(page.lines)
        ),
    ]
    for element in page.boxes:
        has_headline = headline_counts[element.end] > headline_counts[
            element.first
        ] and element.name not in ("header", "aside", "footer")
        first_line = page.lines[element.first]
        is_boilerplate = element.is_furniture or (
            first_line.heading > 1 and _BOILERPLATE_HEADING.fullmatch(first_line.text)
        )
        if is_boilerplate and not (
            has_headline
            and 2 * (prose_sums[element.end] - prose_sums[element.first])
            > prose_sums[-1]
        ):
            yield range(element.first, element.end)


def _find_semantic_article(
    page: Page, containers: Mapping[int, Element], blank: Sequence[bool]
) -> range | None:
    """Return the line range of the ``article`` element, falling back to ``main``, if it contains enough of the text.

    If the element does not start with a heading, include a headline directly above it in the same container.
    """
    text_sums = [
        0,
        *accumulate(
            0 if skip else len(line.text) - line.linked
            for line, skip in zip(page.lines, blank)
        ),
    ]
    headline_counts = [
        0,
        *accumulate(
            line.heading == 1 and not skip for line, skip in zip(page.lines, blank)
        ),
    ]

    def score(element: Element) -> tuple[bool, bool, int]:
        return (
            headline_counts[element.end] > headline_counts[element.first],
            element.role == "article",
            text_sums[element.end] - text_sums[element.first],
        )

    semantic = (
        element for element in page.boxes if element.role in ("article", "main")
    )
    candidates = (
        element
        for element in semantic
        if (score(element)[0] and element.end - element.first > 1)
        or 3 * score(element)[2] > text_sums[-1]
    )
    if not (article := max(candidates, key=score, default=None)):
        return None
    prev_line = max(article.first - 1, 0)
    has_headline_above = (
        headline_counts[article.first] > headline_counts[prev_line]
        and not page.lines[article.first].heading
    )
    in_same_container = (
        prev_line not in containers or containers[prev_line].end >= article.end
    )
    return range(
        prev_line if has_headline_above and in_same_container else article.first,
        article.end,
    )


def _has_margins(element: Element, blank: Sequence[bool]) -> bool:
    """Check whether a container gets blank margins. Single-line containers are treated as paragraphs."""
    return (
        element.name != "section"
        and element.end - element.first > 1
        and not (blank[element.first] and blank[element.end - 1])
    )


def _is_link(line: Line) -> bool:
    return line.heading != 1 and 3 * line.linked > 2 * len(line.text)


def _has_adjacent_link(lines: Sequence[Line], index: int) -> bool:
    return any(
        _is_link(lines[i]) for i in (index - 1, index + 1) if 0 <= i < len(lines)
    )


def _spans_to_mask(num_lines: int, spans: Iterable[range]) -> list[bool]:
    """Return a boolean mask of the lines covered by any span."""
    depth_changes = [0] * (num_lines + 1)
    for span in spans:
        depth_changes[span.start] += 1
        depth_changes[span.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_changes[:num_lines])]
