"""Parse HTML into text blocks annotated with structural metadata. Malformed markup is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how the parser treats them.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Roles and class/id keywords that sites use to mark boilerplate and article content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_NAMES = frozenset("header masthead".split())
_MAIN_NAME = re.compile("main(?:[-_]?content)?", re.IGNORECASE)
_ARTICLE_NAME = re.compile(
    "article|(?:article|entry|post|story)[-_]*(?:body|content|text)", re.IGNORECASE
)
# Classes that describe a topic or layout rather than the element's role.
_DESCRIPTIVE_NAME = re.compile(
    "^(?:category|tag)-|(?:^|[-_])(?:has|no|with|without)[-_]"
)
_NAME_CHECK_EXEMPT_TAGS = _HEADING_TAGS | {"html", "body"}
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Truncate numeric references: eight digits already exceed the Unicode range, and int() raises on thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Region(IntEnum):
    """The page region indicated by the markup, from least to most specific."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass
class Block:
    """A paragraph, heading, list item or table cell. Element ids start at 1 and follow document order.

    ``parent`` is the id of the parent block element, ``furniture`` of the innermost enclosing boilerplate element
    (such as a menu or ad), and ``story`` of the outermost article element; each is 0 if there is none. ``in_form``
    is true if that boilerplate element is a form.
    """

    text: str
    link_density: float
    tag: str
    parent: int
    furniture: int
    in_form: bool
    story: int
    region: Region

    @property
    def own_chars(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_density)

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in _HEADING_TAGS


class _ElementContext(NamedTuple):
    """Parser state for the text inside an open element."""

    tag: str = ""
    block_tag: str = ""
    block: int = 0
    parent: int = 0
    furniture: int = 0
    in_form: bool = False
    story: int = 0
    region: Region = Region.PAGE
    in_code: bool = False
    in_link: bool = False
    unread: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed."""
    segmenter = _Segmenter()
    segmenter.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    segmenter.close()
    segmenter.end_block()
    return segmenter.blocks


class _Segmenter(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_ElementContext()]
        self._n_open: Counter[str] = Counter()
        self._n_elements = 0
        self._parts: list[str] = []
        self._link_chars = 0
        self._begun_in: _ElementContext | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        outer = self._open[-1]
        if not outer.unread and (
            tag in _BLOCK_TAGS or tag == "br" and self._after_break
        ):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            closes_sibling = outer.block_tag == tag and tag in _CLOSED_BY_SIBLING
            if (
                closes_sibling
                or outer.block_tag == "p"
                or outer.block_tag in _HEADING_TAGS
            ):
                self.handle_endtag(outer.block_tag)
        if tag not in _VOID_TAGS:
            self._n_elements += 1
            self._n_open[tag] += 1
            self._open.append(
                _enter(self._open[-1], tag, dict(attrs), self._n_elements)
            )

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS and not closed.unread:
                self.end_block()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.unread:
            return
        self._parts.append(data)
        if data.strip():
            self._begun_in = self._begun_in or context
            self._after_break = False
            if context.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if context := self._begun_in:
            text = " ".join("".join(self._parts).split())
            metadata = (
                context.block_tag,
                context.parent,
                context.furniture,
                context.in_form,
                context.story,
                context.region,
            )
            self.blocks.append(Block(text, self._link_chars / len(text), *metadata))
        self._parts, self._link_chars, self._begun_in = [], 0, None


def _enter(
    outer: _ElementContext, tag: str, attributes: dict[str, str | None], element_id: int
) -> _ElementContext:
    """Build an element's context from the enclosing context.

    A header is boilerplate only outside an article, where it is the site header. Ancestors of ``<main>`` are
    treated as layout wrappers rather than boilerplate.
    """
    if tag == "main":
        outer = outer._replace(furniture=0, in_form=False)
    in_code = outer.in_code or tag in ("code", "pre")
    raw_names = (
        ""
        if in_code or tag in _NAME_CHECK_EXEMPT_TAGS
        else " ".join(filter(None, map(attributes.get, _NAME_ATTRIBUTES)))
    )
    names = [name for name in raw_names.split() if not _DESCRIPTIVE_NAME.search(name)]
    words = {
        word.lower()
        for name in names
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    }
    is_header = (
        tag == "header" or not _HEADER_NAMES.isdisjoint(words)
    ) and outer.region == Region.PAGE
    is_boilerplate = tag != "main" and (
        tag in _BOILERPLATE_TAGS
        or is_header
        or not _BOILERPLATE_NAMES.isdisjoint(words)
    )
    is_block = tag in _BLOCK_TAGS
    is_hidden = (
        "hidden" in attributes
        or _INVISIBLE_STYLE.search(attributes.get("style") or "") is not None
    )
    return _ElementContext(
        tag=tag,
        block_tag=tag if is_block else outer.block_tag,
        block=element_id if is_block else outer.block,
        parent=outer.block if is_block else outer.parent,
        furniture=element_id if is_boilerplate and is_block else outer.furniture,
        in_form=tag == "form" if is_boilerplate and is_block else outer.in_form,
        story=outer.story or (element_id if tag == "article" else 0),
        region=max(outer.region, *map(_classify_region, (tag, *names))),
        in_code=in_code,
        in_link=outer.in_link or tag == "a" and "href" in attributes,
        unread=outer.unread
        or tag in _SKIPPED_TAGS
        or is_hidden
        or is_boilerplate
        and not is_block,
    )


def _classify_region(name: str) -> Region:
    if _ARTICLE_NAME.fullmatch(name):
        return Region.ARTICLE
    return Region.MAIN if _MAIN_NAME.fullmatch(name) else Region.PAGE
