"""Extract text from HTML, one line per block element, skipping content that the markup identifies as boilerplate."""

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|<[!?][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
# Class, id and role keywords that indicate boilerplate, and modifiers that make a name descriptive ("has-sidebar").
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
_HEADER_KEYWORDS = frozenset(("header", "topbar"))


class Line(NamedTuple):
    """The text of one block, with flags for whether it is inside the article and whether it contains only links."""

    text: str
    in_article: bool
    is_link: bool


class Page(NamedTuple):
    title: str
    lines: list[Line]
    article_has_headline: bool


class _Element(NamedTuple):
    tag: str
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False


class _LineParser:
    """Lenient, browser-style parser that tracks open elements and collects the text between block boundaries."""

    def __init__(self):
        self.lines: list[Line] = []
        self.article_has_headline = False
        self._open = [_Element("")]
        self._n_open: Counter = Counter()
        self._parts: list[str] = []
        self._is_link = True

    def text(self, source: str) -> None:
        if source and not self._open[-1].is_furniture:
            self._parts.append(
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", source))
                if "&" in source
                else source
            )
            self._is_link &= self._open[-1].in_link or not any(
                map(str.isalnum, self._parts[-1])
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            self._close("p")
        if tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "h1" and self._open[-1].in_article and not self.article_has_headline:
            self._take_headline()
        if tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._open.append(_build_element(tag, attributes, self._open[-1]))
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(
                    Line(
                        text,
                        self._open[-1].in_article,
                        self._is_link and any(map(str.isalnum, text)),
                    )
                )
            self._parts, self._is_link = [], True

    def _take_headline(self) -> None:
        """Mark the article containing the first headline as content, even if its wrappers have boilerplate names."""
        if not any(map(self._n_open.get, ("aside", "footer", "nav"))):
            self.article_has_headline = True
            if self._n_open["article"]:
                start = max(
                    index
                    for index, element in enumerate(self._open)
                    if element.tag == "article"
                )
                self._open[start:] = [
                    element._replace(is_furniture=False)
                    for element in self._open[start:]
                ]

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        n_remaining = self._n_open.get(tag, 0) - 1
        while n_remaining >= 0 and self._n_open[tag] > n_remaining:
            self._n_open[self._open.pop().tag] -= 1


def read_page(source: str) -> Page:
    """Parse HTML into lines, decoding character references and collapsing whitespace. Malformed markup never raises."""
    parser, title, position = _LineParser(), "", 0
    for match in _MARKUP_PATTERN.finditer(source):
        parser.text(source[position : match.start()])
        position = match.end()
        raw_tag, content, closing, tag, attributes = match.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            title = title or content
    parser.text(source[position:])
    parser.end_line()
    return Page(title, parser.lines, parser.article_has_headline)


def _build_element(tag: str, attributes: str, parent: _Element) -> _Element:
    keywords = (
        _extract_attribute_keywords(attributes)
        if attributes and tag not in ("html", "body")
        else frozenset()
    )
    if tag == "main":
        return _Element(tag, in_article=True)
    # On inline text, a class such as "comment" or "share" is only styling and does not indicate boilerplate.
    has_boilerplate_name = not keywords.isdisjoint(_BOILERPLATE_KEYWORDS) and (
        tag in _BLOCK_TAGS or parent.tag in ("div", "body")
    )
    is_page_header = not parent.in_article and (
        tag == "header" or not keywords.isdisjoint(_HEADER_KEYWORDS)
    )
    is_boilerplate = (
        parent.is_furniture
        or tag in _BOILERPLATE_TAGS
        or has_boilerplate_name
        or is_page_header
        or "hidden" in keywords
    )
    return _Element(
        tag,
        is_boilerplate,
        parent.in_article or tag == "article",
        parent.in_link or tag == "a",
    )


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return the keywords in an element's class, id and role, plus `hidden` if the element is not displayed."""
    keywords = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for token in value.split():
                parts = {part.lower() for part in _NAME_PART_PATTERN.findall(token)}
                if parts.isdisjoint(_MODIFIER_KEYWORDS):
                    keywords |= parts - {"hidden"}
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            keywords.add("hidden")
    return keywords
