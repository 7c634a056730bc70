"""Convert streaming HTML parser events into lines of visible text and a tree of their elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hr legend li menu ol p pre"
        " summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Open elements that each start tag implicitly closes when their end tag is omitted.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Tags that only structure the content, and so are excluded from a line's tag count.
_STRUCTURAL_TAGS = frozenset(
    "article blockquote body dl html main ol section table tbody tfoot thead tr ul".split()
)

# Words in a class, id or role attribute that indicate boilerplate, and neutral layout words that are ignored.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box buttons container inner item left links list page right site slot top wrap"
    " wrapper".split()
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A parsed HTML element.

    ``parent`` is the index of the parent element, which precedes its children. ``furniture`` is a boilerplate score
    from 0 to 1, based only on the element's own tag, class, id and role.
    """

    tag: str
    parent: int
    names: str = ""
    furniture: float = 0.0
    invisible: bool = False
    link: bool = False
    block: int = 0


class Line(NamedTuple):
    """The text of one block, with its element index, non-link character count and start tag count."""

    text: str
    element: int
    plain: int
    tags: int


def _boilerplate_ratio(name: str) -> float:
    """Return the fraction of non-layout words that indicate boilerplate: 1 for "ad-slot", 0.5 for "related-work"."""
    keywords = [
        word
        for word in map(str.lower, _NAME_PART_PATTERN.findall(name))
        if word not in _LAYOUT_WORDS
    ]
    return sum(word in _BOILERPLATE_WORDS for word in keywords) / max(1, len(keywords))


class _HtmlLineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", 0)]
        self.lines = []
        self._current, self._open = 0, defaultdict(list)
        self._parts, self._linked, self._tags = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            self._close("head")
            while tag != "br" and (
                block_tag := self.elements[self.elements[self._current].block].tag
            ):
                if block_tag != "p" and block_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                    break
                self._close(block_tag)
        elif tag == "a":
            self._close(tag)
        # Don't count tags inside <pre>, so syntax-highlighted code is not penalized for its markup.
        self._tags += (
            tag not in _STRUCTURAL_TAGS
            and not self._open["pre"]
            and not self._open["head"]
        )
        if tag not in _VOID_TAGS:
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            # If the block has exactly one line, add trailing tags to its count; otherwise discard them.
            if (
                self._open[tag]
                and sum(line.element >= self._open[tag][-1] for line in self.lines[-2:])
                == 1
            ):
                self.lines[-1] = self.lines[-1]._replace(
                    tags=self.lines[-1].tags + self._tags
                )
            self._tags = 0
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.elements[self._current]
        if not element.invisible:
            self._parts.append(data)
            self._linked += element.link * len(data.strip())

    def end_line(self) -> None:
        """Flush the current line. If it has no text, its tag count carries over to the next line."""
        if text := " ".join("".join(self._parts).split()):
            non_link_chars = max(0, len(text) - self._linked)
            self.lines.append(
                Line(
                    text,
                    self.elements[self._current].block,
                    non_link_chars,
                    max(1, self._tags),
                )
            )
            self._tags = 0
        self._parts, self._linked = [], 0

    def _begin(self, tag: str, attributes: dict) -> None:
        parent = self.elements[self._current]
        index = len(self.elements)
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        names_to_score = (
            names.split()
            if tag in _BLOCK_TAGS and tag not in ("html", "body", "main")
            else ()
        )
        boilerplate_score = float(tag in _BOILERPLATE_TAGS) or max(
            map(_boilerplate_ratio, names_to_score), default=0.0
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_invisible = parent.invisible or tag in _INVISIBLE_TAGS or is_hidden
        is_link = parent.link or tag == "a" and "href" in attributes
        block_index = index if tag in _BLOCK_TAGS else parent.block
        self.elements.append(
            Element(
                tag,
                self._current,
                names,
                boilerplate_score,
                is_invisible,
                is_link,
                block_index,
            )
        )
        self._current = index
        self._open[tag].append(index)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline end tag never closes a block."""
        if not self._open[tag]:
            return
        index = self._open[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or tag in _INVISIBLE_TAGS
            or index > self.elements[self._current].block
        ):
            while self._current >= index:
                self._open[self.elements[self._current].tag].pop()
                self._current = self.elements[self._current].parent


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its text lines and elements, both in document order. Malformed markup is tolerated."""
    parser = _HtmlLineParser()
    # The standard library parser rejects unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.lines, parser.elements
