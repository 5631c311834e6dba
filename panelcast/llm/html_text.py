"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup produces one line per text block, with blank lines between layout groups. Text density is the
sum of text lengths over a sliding window of lines. The main text is located at the density peaks and extends in
both directions until the density drops to zero.
"""

from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from panelcast.llm.batches import map_texts
from panelcast.llm.html_lines import Line, find_headline, strip_markup

WINDOW_LINES = 3
PEAK_RATIO = 0.6


def extract_main_text(
    pages: DataFrame,
    column: str = "html",
    window: int = WINDOW_LINES,
    peak_ratio: float = PEAK_RATIO,
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, one per line, with HTML entities decoded.

    The density threshold is ``peak_ratio`` times the peak window sum of the range with the most text, so short
    articles are detected as well as long ones. Pages are parsed in full, and malformed markup is repaired as in a
    browser. Null pages, empty pages and pages without main text yield an empty string. All rows are preserved,
    including duplicates, and an existing ``text`` column is overwritten.
    """
    return map_texts(
        pages,
        column,
        lambda html: (extract_page_text(html, window, peak_ratio),),
        "text STRING",
    )


def extract_page_text(
    html: str, window: int = WINDOW_LINES, peak_ratio: float = PEAK_RATIO
) -> str:
    """Extract the main text of a single page."""
    lines = _pad_between_groups(strip_markup(html), window)
    ranges = find_dense_ranges(
        [line.weight if line else 0 for line in lines], window, peak_ratio
    )
    return "\n".join(
        line.text for start, end in ranges for line in lines[start:end] if line
    )


def find_dense_ranges(
    lengths: Sequence[int], window: int, peak_ratio: float
) -> list[tuple[int, int]]:
    """Return the contiguous line ranges of nonzero density whose peak reaches the density threshold."""
    densities = [sum(lengths[start : start + window]) for start in range(len(lengths))]
    runs = (
        list(run)
        for has_text, run in groupby(
            range(len(densities)), key=lambda i: densities[i] > 0
        )
        if has_text
    )
    ranges = [(run[0], run[-1] + 1) for run in runs]
    if not ranges:
        return []
    main_range = max(ranges, key=lambda bounds: sum(lengths[slice(*bounds)]))
    threshold = peak_ratio * max(densities[slice(*main_range)])
    return [
        (start, end) for start, end in ranges if max(densities[start:end]) >= threshold
    ]


def _pad_between_groups(lines: list[Line], window: int) -> list[Line | None]:
    """Insert ``window`` blank lines (None) between layout groups.

    From the headline to the end of the group with the most text, insert at most one, so that an intervening group
    does not split the article.
    """
    groups = _assign_line_groups(lines)
    weights = Counter()
    headline = find_headline(lines)
    for line, group in zip(lines, groups):
        weights[group] += line.weight
    main_group = max(weights, key=weights.get, default=None)
    main_indices = [i for i, group in enumerate(groups) if group == main_group]
    start = min(
        main_indices[:1]
        + [i for i, line in enumerate(lines) if line is headline and line.weight > 1]
        or [0]
    )
    padded: list[Line | None] = []
    for i, line in enumerate(lines):
        if i and groups[i] != groups[i - 1]:
            padded += [None] * (
                min(1, window - 1) if start < i <= main_indices[-1] else window
            )
        padded.append(line)
    return padded


def _assign_line_groups(lines: list[Line]) -> list[Hashable]:
    """Return a layout group key for each line. A heading joins the group of the next line.

    An article forms one group, as do containers with the same class and consecutive single-line sibling containers.
    """
    counts = Counter(line.block.container for line in lines)
    singletons = {
        line.block.container
        for line in lines
        if counts[line.block.container] == 1 and not line.is_heading
    }
    groups: list[Hashable] = []
    following = None
    for line in reversed(lines):
        current = line.block.container
        in_run = (
            {current, following} <= singletons
            and current.parent is following.parent
            and current.parent.tag != "body"
        )
        fallback_key = (
            (current.look, line.block.tag) if current in singletons else current
        )
        group_key = (
            current.look
            if current.classes or current.tag == "section"
            else fallback_key
        )
        groups.append(
            line.block.article
            or (groups[-1] if in_run or line.is_heading and groups else group_key)
        )
        following = current
    return groups[::-1]
