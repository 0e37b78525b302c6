"""Parse a web page into visible text blocks and their positions in the DOM tree."""

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from itertools import accumulate, compress
from typing import NamedTuple

# Element roles inferred from markup, ordered from least to most likely to be article content.
HIDDEN, FURNITURE, ARTICLE_HEADER, UNMARKED, MAIN, ARTICLE = range(6)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML tags grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS.union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id or role attributes that indicate ads, general boilerplate and main content.
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS.union(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog discussion foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor subscribe toolbar topbar widget""".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
# A titled element with less prose than this is treated as a UI prompt rather than an article.
_MIN_WRAPPED_CHARS = 200


class Element(NamedTuple):
    """An HTML element with its source offset and the role and link state applied to its text."""

    tag: str
    place: int
    parent: "Element | None"
    depth: int
    role: int
    in_link: bool


class Block(NamedTuple):
    """A run of text between block-level tags, with its enclosing block element."""

    text: str
    element: Element
    link_share: float


def parse_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    As in a browser, unclosed elements are closed and unmatched end tags are ignored. A form or an
    element with boilerplate keywords is not classified as boilerplate if it wraps the page title
    and most of the prose.
    """
    reader = _parse_html(html, ())
    wrapper_offsets = reader.wrappers()
    return (_parse_html(html, wrapper_offsets) if wrapper_offsets else reader).blocks


def _parse_html(html: str, wrapper_offsets: Container[int]) -> "_Reader":
    reader, offset = _Reader(wrapper_offsets), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            reader.add_text(html[offset : match.start()])
        offset = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            reader.end_tag(tag.lower())
        elif tag:
            reader.start_tag(tag.lower(), attributes, offset)
    reader.add_text(html[offset:])
    reader.end_block()
    return reader


class _Reader:
    def __init__(self, wrapper_offsets: Container[int]):
        root = Element("", 0, None, 0, UNMARKED, False)
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0
        self._wrappers = wrapper_offsets
        # Start and end block indices of each candidate wrapper, keyed by source offset.
        self._starts: dict[int, int] = {}
        self._ends: dict[int, int] = {}

    def wrappers(self) -> set[int]:
        """Return the source offsets of article wrappers misclassified as boilerplate."""
        is_title = [block.element.tag == "h1" for block in self.blocks]
        if {block.element.role for block in compress(self.blocks, is_title)} != {
            FURNITURE
        }:
            return set()
        cum_titles = [0, *accumulate(is_title)]
        cum_prose = [
            0,
            *accumulate(
                len(text) * (1 - link_share) for text, _, link_share in self.blocks
            ),
        ]
        threshold = max(cum_prose[-1] / 2, _MIN_WRAPPED_CHARS)
        wrapper_offsets = set()
        for offset, start in self._starts.items():
            end = self._ends.get(offset, len(self.blocks))
            if (
                cum_titles[end] > cum_titles[start]
                and cum_prose[end] - cum_prose[start] > threshold
            ):
                wrapper_offsets.add(offset)
        return wrapper_offsets

    def add_text(self, raw: str) -> None:
        element = self._open[-1]
        if element.role != HIDDEN:
            self._parts.append(text := unescape(raw))
            if element.in_link:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_share = min(self._link_chars / len(text), 1.0)
                self.blocks.append(Block(text, self._open_blocks[-1], link_share))
            self._parts, self._link_chars = [], 0

    def start_tag(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(open_tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == self._open[-1].tag == "a":
            self.end_tag(tag)
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        role = _classify_element(
            tag, attributes, enclosing.role, offset in self._wrappers
        )
        in_link = enclosing.in_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(
            element := Element(tag, offset, parent, parent.depth + 1, role, in_link)
        )
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            if role == FURNITURE and (tag == "form" or tag not in _BOILERPLATE_TAGS):
                self._starts[offset] = len(self.blocks)

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags.get(tag):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed is self._open_blocks[-1]:
                self.end_block()
                self._ends[self._open_blocks.pop().place] = len(self.blocks)
            if closed.tag == tag:
                break


def _classify_element(
    tag: str, attributes: str, parent_role: int, is_wrapper: bool
) -> int:
    """Return an element's role. Boilerplate is inherited unless it is marked as the main region."""
    if parent_role == HIDDEN or tag in _NON_TEXT_TAGS:
        return HIDDEN
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    ):
        return HIDDEN
    words = _extract_attribute_words(tag, attrs) if attrs else ()
    if tag not in _BLOCK_TAGS:
        return parent_role if _AD_KEYWORDS.isdisjoint(words) else HIDDEN
    if tag in ("html", "body"):
        return parent_role
    if tag == "main" or attrs.get("role") == "main":
        return max(parent_role, MAIN)
    if parent_role == ARTICLE and (tag == "header" or "header" in words):
        return ARTICLE_HEADER
    if not is_wrapper and (
        tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    ):
        return FURNITURE
    if parent_role < UNMARKED:
        return parent_role
    if tag == "article":
        return ARTICLE
    return (
        parent_role
        if _MAIN_CONTENT_KEYWORDS.isdisjoint(words)
        else max(parent_role, MAIN)
    )


def _extract_attribute_words(tag: str, attrs: dict[str, str]) -> list[str]:
    # Ignore heading ids, which are anchors derived from the heading text, such as "related-work".
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    attr_text = " ".join(attrs.get(name, "") for name in attr_names)
    words = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", attr_text)
    )
    return [word.lower() for word in words]
