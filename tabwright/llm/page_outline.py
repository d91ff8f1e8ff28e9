"""Parse a web page into text blocks and a tree of the block-level elements that contain them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CONTAINER_TAGS = set(
    """address article blockquote caption center dd details div dl dt fieldset figcaption figure
    hgroup li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = HEADING_TAGS | BOILERPLATE_TAGS | _CONTAINER_TAGS
_NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "video",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_SITE_HEADER_KEYWORDS = (
    {"header"},
    {"site", "header"},
    {"main", "header"},
    {"global", "header"},
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as "has-sidebar" or "tag-social" describe the page rather than the element.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*"
)


@dataclass(eq=False)
class Element:
    """A block-level element that spans the page's text blocks ``[start, end)``.

    ``digest`` is a hash of the parent's tag and all the tags and text in the element's subtree.
    ``is_furniture`` is true if its tag or attributes mark it as boilerplate or hidden.
    ``holds_content`` is true if it is or contains an ``<h1>`` or ``<main>`` element.
    """

    tag: str
    parent: Element | None
    start: int
    end: int = 0
    attributes: dict[str, str] = field(default_factory=dict)
    is_furniture: bool = False
    in_article: bool = False
    holds_content: bool = False
    digest: int = 0
    parts: list[str] = field(default_factory=list)


@dataclass
class TextBlock:
    """Text between two block boundaries, with its enclosing tag and whether it is mostly links."""

    text: str
    tag: str
    is_links: bool


class PageOutline:
    """A parsed page: text ``blocks`` in document order and non-empty ``elements`` in post-order.

    The parser tolerates malformed HTML, runs in linear time and does not use recursion.
    """

    def __init__(self, markup: str | None) -> None:
        self.blocks: list[TextBlock] = []
        self.elements: list[Element] = []
        self._current = Element("", None, 0)
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._muted_by, self._muted_depth = "", 0

        parts = _MARKUP_PATTERN.split(
            (markup or "").removeprefix("\N{BYTE ORDER MARK}")
        )
        self._text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[k::5] for k in (2, 3, 4, 5)), strict=True
        ):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        while self._current.parent:
            self._close()

    def _text(self, text: str) -> None:
        if not self._muted_depth:
            self._pieces.append(_decode_references(text) if "&" in text else text)
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._enter(tag, _parse_attributes(attributes))
        elif tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif tag in _NON_TEXT_TAGS or _has_boilerplate_attributes(
            _parse_attributes(attributes), in_article=True
        ):
            self._muted_by, self._muted_depth = tag, int(attributes != "/")
        elif tag == "a":
            self._in_link = True

    def _end_tag(self, tag: str) -> None:
        if self._open[tag]:
            self._end_block()
            while self._close().tag != tag:
                pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_by
        elif tag == "a":
            self._in_link = False

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                tag = self._current.tag
                is_mostly_links = self._link_chars > 0.6 * len(text) and tag != "h1"
                self.blocks.append(TextBlock(text, tag, is_mostly_links))
                self._current.parts.append(text)
            self._pieces.clear()
        # Reset at block boundaries so an unclosed inline element cannot hide the rest of the page.
        self._link_chars = self._muted_depth = 0

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        is_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
            tag == "header" and parent.in_article
        )
        # Skip the attribute check for headings, whose ids are usually generated from their text.
        has_boilerplate_attrs = tag not in HEADING_TAGS and _has_boilerplate_attributes(
            attributes, parent.in_article
        )
        self._open[tag] += 1
        self._current = Element(
            tag,
            parent,
            start=len(self.blocks),
            attributes=attributes,
            is_furniture=is_boilerplate_tag or has_boilerplate_attrs,
            in_article=parent.in_article or tag in ("article", "main"),
            holds_content=tag in ("h1", "main"),
        )

    def _close(self) -> Element:
        element = self._current
        parent = self._current.parent
        self._current, self._in_link = parent, False
        self._open[element.tag] -= 1
        element.end = len(self.blocks)
        if element.parts:
            content = "\0".join([parent.tag, element.tag, *element.parts])
            element.digest = xxhash.xxh3_64_intdigest(content.encode()) >> 1
            parent.parts.append(str(element.digest))
            parent.holds_content |= element.holds_content
            self.elements.append(element)
        return element


def _decode_references(text: str) -> str:
    # Python raises on integers with thousands of digits, which are not valid code points anyway.
    return html.unescape(re.sub(r"&#\d{20,};?", "\N{REPLACEMENT CHARACTER}", text))


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(text)
    }


def _has_boilerplate_attributes(attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element's attributes mark it as hidden or as boilerplate."""
    for name, value in attributes.items():
        if name in ("class", "id", "role"):
            # A keyword may end in a digit, but mixed letters and digits indicate a generated name.
            tokens = re.findall(
                r"[A-Z]?[a-z\d]+|[A-Z]+", _DESCRIPTIVE_CLASS_PATTERN.sub("", value)
            )
            words = {re.sub(r"\d\Z", "", token).lower() for token in tokens}
            if words & _BOILERPLATE_KEYWORDS or (
                words in _SITE_HEADER_KEYWORDS and not in_article
            ):
                return True
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
    return False
