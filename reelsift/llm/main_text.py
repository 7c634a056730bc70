"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A line is the text of one block element, so the result does not depend on line wrapping in the source. Each line's
ratio (characters per tag) is Gaussian-smoothed, and the lines are clustered into dense and sparse. The dense lines
determine which element contains the article. Within it, sparse lines are dropped unless they are merely short.

Boilerplate hints in an element's tag or name, such as ``nav`` or "ad-slot", only weight the tag counts of its lines.
A hint alone never removes text, and hints on inline elements are ignored.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from reelsift.llm.batches import map_texts
from reelsift.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_html_lines,
)

# Score multiplier for dense text inside an ``article`` element or in the headline's container.
ARTICLE_WEIGHT = 4
# Tag count multiplier for elements that are clearly boilerplate. Ambiguous names get a small power of this weight.
BOILERPLATE_WEIGHT = 500
# A sparse line with fewer tags than this is treated as short text rather than boilerplate.
HIGH_TAG_COUNT = 4

# Link text always counts as content in ``_SENTENCES`` blocks, and in ``_ITEMS`` blocks if the line has non-link text.
_SENTENCES = HEADING_TAGS | {"p"}
_ITEMS = frozenset("blockquote caption dd dt figcaption li pre td th".split())

_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?:?|leave a (comment|reply)",
    re.I,
)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``, renormalising the kernel at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum value of the upper cluster found by exact one-dimensional k-means with k=2."""
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * (len(sorted_values) - lower_sizes)
    )
    return sorted_values[between_variance.argmax() + 1]


def dense_lines(ratios: np.ndarray, tags: np.ndarray, sigma: float) -> np.ndarray:
    """Return a mask of the lines in the high-density cluster. Lines with more tags are smoothed less."""
    log_ratios = np.log1p(ratios)
    density = log_ratios + (gaussian_smooth(log_ratios, sigma) - log_ratios) / tags
    # Pad with zeros to anchor the lower cluster, so that a page with only content is not split in two.
    return density >= two_means_threshold(np.append(density, np.zeros(len(density))))


class _PageStructure:
    """Structural features of a page. Per element: the nearest ``container`` and the outermost ``article`` (or 0).

    Per line: the text length (``characters``), weighted tag count (``tags``) and boilerplate score (``furniture``).
    ``headline`` is the line index of the first ``h1`` that is not clearly boilerplate, or -1.
    """

    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines, self.elements = lines, elements
        char_counts = [0] * len(elements)
        has_h1_or_main = [element.tag in ("h1", "main") for element in elements]
        for line in lines:
            char_counts[line.element] += line.plain * (
                elements[line.element].tag != "h1"
            )
        self.last_inside = list(range(len(elements)))
        for idx in range(len(elements) - 1, 0, -1):
            parent = elements[idx].parent
            char_counts[parent] += char_counts[idx]
            has_h1_or_main[parent] |= has_h1_or_main[idx]
            self.last_inside[parent] = max(
                self.last_inside[parent], self.last_inside[idx]
            )

        self.container = [0]
        self.article = [0]
        boilerplate_scores = [0.0]
        for idx, element in enumerate(elements[1:], start=1):
            parent_article = self.article[element.parent]
            # The entire page is often wrapped in a form, or in an element with a name like "sidebar-left".
            is_page_wrapper = (
                has_h1_or_main[idx]
                and 2 * char_counts[idx] > char_counts[0]
                and element.tag != "header"
            )
            is_article_header = parent_article and (
                element.tag == "header" or has_h1_or_main[idx]
            )
            self.container.append(
                idx if element.tag in CONTAINER_TAGS else self.container[element.parent]
            )
            self.article.append(parent_article or idx * (element.tag == "article"))
            # By HTML convention, a nested article is a user comment.
            score = (
                1.0
                if parent_article and element.tag == "article"
                else element.furniture
            )
            boilerplate_scores.append(
                max(
                    boilerplate_scores[element.parent],
                    0.0 if is_page_wrapper or is_article_header else score,
                )
            )

        self.headings = np.array(
            [self._tag(line) in HEADING_TAGS for line in lines], bool
        )
        self.characters = np.array(list(map(self._characters, lines)))
        # A heading's name, such as "header" or "related", describes its section, so use the parent's score instead.
        scored_elements = (
            elements[line.element].parent if is_heading else line.element
            for line, is_heading in zip(lines, self.headings)
        )
        self.furniture = np.array([boilerplate_scores[idx] for idx in scored_elements])
        self._mark_announced_comments()
        self.tags = (
            np.array([line.tags for line in lines])
            * BOILERPLATE_WEIGHT**self.furniture**4
        )
        h1_indices = (
            line_idx
            for line_idx in np.flatnonzero(self.furniture < 1)
            if self._tag(lines[line_idx]) == "h1"
        )
        self.headline = next(
            (line_idx for line_idx in h1_indices if lines[line_idx].plain), -1
        )

    def _tag(self, line: Line) -> str:
        return self.elements[line.element].tag

    def _characters(self, line: Line) -> int:
        is_prose = (
            self._tag(line) in _SENTENCES
            or self._tag(line) in _ITEMS
            and line.plain > line.tags
        )
        return len(line.text) if is_prose else line.plain

    def _mark_announced_comments(self) -> None:
        """Mark a heading like "3 comments" and the rest of its container as boilerplate, if body text precedes it."""
        container, seen_body_text = None, False
        for line_idx, line in enumerate(self.lines):
            if (
                container is not None
                and not container <= line.element <= self.last_inside[container]
            ):
                container = None
            if (
                container is None
                and seen_body_text
                and self.headings[line_idx]
                and _COMMENTS_HEADING_PATTERN.fullmatch(line.text)
            ):
                container = self.container[line.element]
            seen_body_text |= (
                line.plain > 0
                and self.furniture[line_idx] < 1
                and not self.headings[line_idx]
            )
            if container is not None:
                self.furniture[line_idx] = 1

    def holder(self, content_lines: list[Line]) -> int:
        """Return the article or container with the most dense text. A container's text counts half for its parent."""
        headline_container = (
            self.container[self.lines[self.headline].element]
            if self.headline >= 0
            else None
        )
        scores = Counter()
        for line in content_lines:
            candidate = self.article[line.element] or self.container[line.element]
            is_boosted = (
                self.article[candidate]
                or candidate == headline_container
                and self._tag(line) != "h1"
            )
            weight = max(1, line.plain) * (ARTICLE_WEIGHT if is_boosted else 1)
            scores[candidate] += weight
            if not self.article[candidate]:
                scores[self.container[self.elements[candidate].parent]] += weight / 2
        best = max(scores, key=scores.get)
        # A single-line container is effectively a paragraph, so use its parent container.
        is_paragraph = not self.article[best] and self.lines_in(best).sum() == 1
        return self.container[self.elements[best].parent] if is_paragraph else best

    def lines_in(self, root_idx: int) -> np.ndarray:
        """Return a mask of the lines inside an element, including its sibling sections or same-named siblings."""
        root = self.elements[root_idx]
        is_inside = [root_idx == 0]
        include_siblings = bool(root.names) or root.tag == "section"
        for idx, element in enumerate(self.elements[1:], start=1):
            is_matching_sibling = include_siblings and (
                element.parent,
                element.tag,
                element.names,
            ) == (root.parent, root.tag, root.names)
            is_inside.append(
                idx == root_idx or is_matching_sibling or is_inside[element.parent]
            )
        return np.array([is_inside[line.element] for line in self.lines])

    def lead_up_to(self, body_start: int, is_candidate: np.ndarray) -> np.ndarray:
        """Return the line indices of the headline and lead paragraphs that directly precede a body with no heading."""
        if not 0 <= self.headline < body_start or self.headings[body_start]:
            return np.empty(0, int)
        lead_indices = self.headline + np.flatnonzero(
            is_candidate[self.headline : body_start]
        )
        return (
            lead_indices
            if len(
                {
                    self.container[self.lines[line_idx].element]
                    for line_idx in lead_indices
                }
            )
            == 1
            else lead_indices[:0]
        )


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the main content lines of one page, joined by newlines."""
    lines, elements = parse_html_lines(html)
    structure = _PageStructure(lines, elements)
    ratios = structure.characters / structure.tags
    is_short = (ratios > 0) & (
        (structure.tags < HIGH_TAG_COUNT)
        | structure.headings & (structure.furniture < 1)
    )
    if not (is_short.any() or (ratios >= 1).any()):
        return ""
    is_dense = dense_lines(ratios, structure.tags, sigma)
    content_root = structure.holder(list(compress(lines, is_dense)))
    is_candidate = is_dense | is_short
    is_selected = is_candidate & structure.lines_in(content_root)
    if not structure.article[content_root]:
        # Sparse lines split the page into regions. Drop the regions before the first and after the last dense one.
        region_ids = np.cumsum(~is_candidate)
        content_regions = region_ids[
            is_selected & (is_dense | (np.arange(len(lines)) == structure.headline))
        ]
        is_selected &= (region_ids >= content_regions[0]) & (
            region_ids <= content_regions[-1]
        )
    is_selected[structure.lead_up_to(is_selected.argmax(), is_candidate)] = True
    return "\n".join(line.text for line in compress(lines, is_selected))


def extract_main_text(
    pages: DataFrame, sigma: float = 1.0, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns plus the article ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines.
    ``sigma`` is the smoothing width, in lines. Null or empty pages and pages without content yield an empty string,
    and text without markup is treated as one block. Runtime is linear in page size, even for deeply nested or
    malformed markup. Rows are processed independently, regardless of their ids, with no shuffle.
    """
    return map_texts(
        pages,
        lambda html_batch: [
            [main_text(html, sigma) for html in html_batch.to_pylist()]
        ],
        "text string",
        keep,
        text="html",
    )
