"""Parse an HTML page into blocks of visible text, annotated with link and boilerplate flags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from zlib import crc32

# Elements that delimit a block of text. All others are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)

# Elements whose content is excluded from the extracted text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and class/id/role keywords that indicate boilerplate. Headers count only outside articles.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe widget""".split()
)

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_SPACE = r"[ \t\n\r\f]"
_TAG = "[a-zA-Z][-:a-zA-Z0-9]*"
_CODE = "(?ai:script|style)"
_KEY = r"""[^\s"'/<=>]+"""
_VALUE = r"""'[^']*'|"[^"]*"|[^\s"'=>][^\s>]*"""
_ATTRIBUTE = re.compile(f"({_KEY})(?:=({_VALUE}))?")

# Matches text followed by an end tag, a start tag, non-rendered markup, or else the rest of the page.
_TEXT_AND_MARKUP = re.compile(
    rf"""([^<]*) (?:
        </({_TAG})>
        | <(?!{_CODE}[\s>]) ({_TAG}) ((?:{_SPACE}+{_KEY}(?:=(?:{_VALUE}))?)*) {_SPACE}* (/?)>
        | <(?P<code>{_CODE}) (?:{_SPACE}+{_KEY}(?:=(?:{_VALUE}))?)* {_SPACE}*> .*? </\s*(?ai:(?P=code))\s*>
        | <!--.*?--\s*>
        | <(?:!(?!--)|\?)[^>]*>
        | (.*)
    )""",
    re.DOTALL | re.VERBOSE,
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``stop`` (exclusive).

    ``slot`` is a hash of the DOM path, shared by elements at the same position in a site's template.
    """

    tag: str
    slot: int
    parent: Element | None
    first: int
    stop: int = 0
    is_furniture: bool = False
    is_unseen: bool = False
    is_in_article: bool = False
    is_in_header: bool = False


@dataclass(eq=False, slots=True)
class Block:
    text: str
    element: Element
    is_link: bool
    is_furniture: bool = False


@dataclass
class Page:
    """A parsed page. ``landmarks`` holds its article elements, falling back to its main content elements."""

    blocks: list[Block] = field(default_factory=list)
    landmarks: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into blocks in document order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
    parser.read(html.replace("<![", "<!_["))
    return parser.page()


def _parse_attributes(raw_attributes: str) -> Iterator[tuple[str, str]]:
    for key, value in _ATTRIBUTE.findall(raw_attributes):
        yield key.lower(), unescape(
            value[1:-1] if value.startswith(("'", '"')) else value
        )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> tuple[bytes, bool, bool]:
    """Return an element's DOM path segment and header and boilerplate flags, from its tag and class/id/role."""
    words = (
        [] if tag == "body" else [word.lower() for word in _NAME_PART.findall(names)]
    )
    return (
        " ".join([tag, *words[:1]]).encode(),
        tag == "header" or "header" in words or "banner" in words,
        tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(words),
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = Element("", 0, None, 0)
        self._open_tags: defaultdict[str, int] = defaultdict(int)
        self._elements = [self._open]
        self._landmarks: dict[str, list[Element]] = {"article": [], "main": []}
        self._blocks: list[Block] = []
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0

    def read(self, html: str) -> None:
        """Tokenise well-formed markup with a regex, falling back to the much slower HTMLParser for the rest."""
        for token in _TEXT_AND_MARKUP.finditer(html):
            text, end_tag, start_tag, attributes, is_self_closing, _, remainder = (
                token.groups()
            )
            if text:
                self.handle_data(unescape(text))
            if start_tag:
                self.handle_starttag(
                    start_tag.lower(),
                    _parse_attributes(attributes) if attributes else (),
                )
                if is_self_closing:
                    self.handle_endtag(start_tag.lower())
            elif end_tag:
                self.handle_endtag(end_tag.lower())
            elif remainder:
                self.feed(remainder)
                self.close()

    def page(self) -> Page:
        while self._open.parent:
            self._end_element()
        self._end_block()
        self._open.stop = len(self._blocks)
        for element in self._elements[1:]:
            element.is_furniture |= element.parent.is_furniture
        for block in self._blocks:
            block.is_furniture = block.element.is_furniture
        articles, main_elements = (
            [node for node in nodes if not node.is_furniture]
            for nodes in self._landmarks.values()
        )
        return Page(self._blocks, articles or main_elements)

    def handle_starttag(
        self, tag: str, attrs: Iterable[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open.tag, ()):
                self._end_element()
            self._begin_element(tag, dict(attrs))
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif open_count := self._open_tags[tag]:
            while self._open_tags[tag] == open_count:
                self._end_element()
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open.is_unseen:
            self._pieces.append(data)
            self._linked += self._in_link * len(data)

    def _begin_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent, is_hidden, names = self._open, False, ""
        if attributes:
            is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
                attributes.get("style") or ""
            )
            names = " ".join(
                [attributes.get(name) or "" for name in ("class", "id", "role")]
            )
        is_invisible = (
            parent.is_unseen
            or tag in _NON_CONTENT_TAGS
            or bool(is_hidden and tag != "body")
        )
        if tag in _BLOCK_TAGS and not parent.is_unseen:
            self._end_block()
        path_segment, has_header_hint, has_boilerplate_hint = _classify_element(
            tag, names
        )
        landmark = tag if tag in self._landmarks else attributes.get("role")

        element = Element(
            tag, crc32(path_segment, parent.slot), parent, len(self._blocks)
        )
        element.is_unseen = is_invisible
        element.is_in_article = parent.is_in_article or landmark in self._landmarks
        is_header = has_header_hint and not element.is_in_article
        element.is_in_header = parent.is_in_header or is_header
        element.is_furniture = is_header or has_boilerplate_hint
        self._open = element
        self._open_tags[tag] += 1
        self._elements.append(element)
        if not is_invisible:
            self._landmarks.get(landmark, []).append(element)
            if landmark == "main" or tag == "h1" and not element.is_in_header:
                self._take_ancestors_as_wrappers()

    def _take_ancestors_as_wrappers(self) -> None:
        """Clear the boilerplate flag on main content wrappers, such as a form or a ``with-sidebar`` element."""
        element = self._open
        while element and (
            element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        ):
            element.is_furniture = False
            element = element.parent

    def _end_element(self) -> None:
        element = self._open
        if not element.is_unseen:
            self._end_block()
        element.stop = len(self._blocks)
        self._open_tags[element.tag] -= 1
        self._open = element.parent

    def _end_block(self) -> None:
        if self._open.is_unseen or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append(
                Block(text, self._open, is_link=2 * self._linked > len(text))
            )
        self._pieces.clear()
        self._linked = 0
