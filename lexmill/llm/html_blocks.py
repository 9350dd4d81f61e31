"""Segment an HTML page into text blocks in linear time, even if the markup is malformed."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML tags grouped by role.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PAGE_TAGS = frozenset("body head html".split())
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Keywords in a class, id or role that mark an element as boilerplate or main content.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())

# How explicitly the markup identifies an element as the article, from weakest to strongest.
UNMARKED, BY_NAME, MAIN, ARTICLE = range(4)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:category|has|is|no|tag|with)[-_]\S*", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")


class Element(NamedTuple):
    """An open element and its inherited state. ``box`` is the id of the enclosing container."""

    tag: str = ""
    box: int = 0
    marking: int = UNMARKED
    is_furniture: bool = False
    is_header: bool = False
    is_heading: bool = False
    is_link: bool = False
    is_hidden: bool = False


class Block(NamedTuple):
    """The text between two block boundaries and its enclosing block-level element."""

    text: str
    link_density: float
    element: Element


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references.

    Python cannot parse very long integers, and eight digits already exceed the Unicode range.
    """
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REF.sub(lambda m: f"&#0{m[1].lstrip('0')[:8]}", text)
    )


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``("text", text, "")``, ``("start", tag, attributes)`` and ``("end", tag, "")``."""
    position = 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            yield "text", _decode_entities(page[position : match.start()]), ""
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["slash"]:
            yield "end", tag, ""
        elif tag in NON_RENDERED_TAGS:
            if not match["attributes"].endswith("/"):
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    page, position
                )
                position = end.start() if end else len(page)
        elif tag:
            yield "start", tag, match["attributes"]
    yield "text", _decode_entities(page[position:]), ""


def _create_child_element(
    parent: Element, tag: str, raw_attrs: str, element_id: int
) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "itemprop", "role")
    )
    names = {
        part.lower() for part in _NAME_PART.findall(_MODIFIER_CLASS.sub("", labels))
    }
    is_main = tag == "main" or attributes.get("role") == "main"
    is_boilerplate = tag in BOILERPLATE_TAGS or not names.isdisjoint(BOILERPLATE_NAMES)
    has_content_name = not names.isdisjoint(CONTENT_NAMES)
    marking = (
        ARTICLE if tag == "article" else MAIN if is_main else BY_NAME * has_content_name
    )
    is_hidden = (
        tag in WIDGET_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        or (is_boilerplate and tag not in BLOCK_TAGS and tag != "a")
    )
    return Element(
        tag=tag,
        box=(
            element_id
            if tag in ("article", "div", "main", "section", "td")
            else parent.box
        ),
        marking=max(parent.marking, marking),
        # Ancestors of the main element, such as a page-wide form, are layout, not boilerplate.
        is_furniture=not is_main and (parent.is_furniture or is_boilerplate),
        is_header=not is_main
        and (parent.is_header or tag == "header" or "header" in names),
        is_heading=parent.is_heading or tag in HEADING_TAGS,
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        is_hidden=parent.is_hidden or is_hidden,
    )


class _BlockParser:
    """Streaming parser that tracks the open elements and the current text block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._holders = [Element()]
        self._n_open: Counter[str] = Counter()
        self._n_started = 0
        self._pieces: list[str] = []
        self._n_linked = 0
        self._after_break = False

    def text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            self._pieces.append(text)
            self._n_linked += len(" ".join(text.split())) if element.is_link else 0
            self._after_break &= not text.strip()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            self.finish_block()
            self.end("p")
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self._stack[-1].tag,
            self._holders[-1].tag,
        ):
            self.end(tag)
        is_self_closing = tag in VOID_TAGS or (attributes.endswith("/") and tag != "a")
        if not is_self_closing and tag not in PAGE_TAGS:
            self._n_started += 1
            self._stack.append(
                _create_child_element(self._stack[-1], tag, attributes, self._n_started)
            )
            self._n_open[tag] += 1
            if tag in BLOCK_TAGS:
                self._holders.append(self._stack[-1])

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.finish_block()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self.finish_block()
                self._holders.pop()

    def finish_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._n_linked / len(text), self._holders[-1])
            )
        self._pieces, self._n_linked, self._after_break = [], 0, False

    def _line_break(self) -> None:
        if self._after_break:
            self.finish_block()
        self._pieces.append(" ")
        self._after_break = True


def extract_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in order. One ``<br>`` is a space; two in a row end a block."""
    parser = _BlockParser()
    for kind, value, attributes in _tokenize_html(page):
        if kind == "text":
            parser.text(value)
        elif kind == "start":
            parser.start(value, attributes)
        else:
            parser.end(value)
    parser.finish_block()
    return parser.blocks
