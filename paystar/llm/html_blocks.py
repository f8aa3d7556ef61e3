"""Parse an HTML page into text blocks in a single pass, in linear time for any input."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags, grouped by how they affect the surrounding and enclosed text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u var "
    "wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing side sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|no|with|without|category|tag)[-_][\w-]*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Numbers this long are not valid code points, and the longest exceed Python's int conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element containing the blocks with indices in ``[first, end)``."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    names: str = ""
    is_furniture: bool = False
    is_content: bool = False
    in_article: bool = False
    is_hidden: bool = False
    is_link: bool = False
    container: Element | None = None

    @property
    def places(self) -> range:
        """Indices of this element's blocks in ``Page.blocks``."""
        return range(self.first, self.end)


@dataclass(frozen=True)
class Block:
    """Text between block-level tags, with its link count and the fraction of text inside links."""

    text: str
    links: int
    link_density: float
    container: Element


class Page:
    """A parsed page with its text ``blocks`` and block-level ``elements``, both in document order.

    As in a browser, an end tag closes all open descendants, unmatched end tags are ignored, and end
    tags are optional for paragraphs, list items and table cells.
    """

    def __init__(self, html: str) -> None:
        root = Element("", None, 0)
        root.container = root
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open, self._open_tags = root, Counter()
        self._pieces = []
        self._link_lengths = []
        self._after_break = False
        self._read(html)
        while self._open is not root:
            self._close(self._open.tag)
        self._end_block()

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if tag == "br":
                self._line_break()
            elif markup[1]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            elif tag:
                self._start(tag, markup[3])
        self._text(html[position:])

    def _text(self, raw: str) -> None:
        if not raw or self._open.is_hidden:
            return
        text = (
            unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._open.is_link:
            self._link_lengths.append(len(" ".join(text.split())))

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS or self._open.is_hidden
        if tag not in _INLINE_TAGS and self._open.container.tag == "p":
            if not is_inline or self._open.container.is_hidden:
                self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and tag in (
            self._open.tag,
            self._open.container.tag,
        ):
            self._close(tag)
        if not is_inline:
            self._end_block()
        if tag in _VOID_TAGS or (is_inline and tag != "a" and attributes.endswith("/")):
            return
        parent = self._open
        names, is_hidden = (
            _parse_attribute_hints(attributes) if attributes else ("", False)
        )
        name_tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
        element = Element(tag, parent, len(self.blocks), names=names)
        element.in_article = parent.in_article or parent.tag == "article"
        element.is_hidden = parent.is_hidden or is_hidden or tag in _SKIPPED_TAGS
        element.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_KEYWORDS.isdisjoint(name_tokens)
        )
        element.is_content = tag in (
            "article",
            "main",
        ) or not _CONTENT_KEYWORDS.isdisjoint(name_tokens)
        element.is_link = parent.is_link or (is_inline and element.is_furniture)
        element.is_link |= tag == "a" and "href" in attributes.lower()
        element.container = parent.container if is_inline else element
        if not is_inline and tag not in ("html", "body"):
            self.elements.append(element)
        self._open = element
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open
            if element.container is element:
                self._end_block()
            element.end, self._open = len(self.blocks), element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            num_links = len(self._link_lengths)
            link_density = sum(self._link_lengths) / len(text)
            self.blocks.append(
                Block(text, num_links, link_density, self._open.container)
            )
        self._pieces, self._link_lengths, self._after_break = [], [], False


def _parse_attribute_hints(attributes: str) -> tuple[str, bool]:
    """Return an element's combined class, id, role and itemprop values and whether it is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return _MODIFIER_CLASS_PATTERN.sub("", names).strip(), is_hidden
