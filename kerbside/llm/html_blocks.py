"""Parse possibly malformed HTML into blocks of visible text and the tags between them."""

import re
from collections import defaultdict
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements that end a text block, void elements, and elements whose content is never displayed.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    share sidebar social sponsor sponsored subscribe widget""".split()
)

# Classes that describe a page's layout or topic, such as "has-sidebar" and "tag-social", are ignored.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*", re.IGNORECASE
)
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WHITESPACE_PATTERN = re.compile(r"\s(?:\s+|(?<! ))", re.ASCII)

# Link density (fraction of characters inside links) at which a block outside an article is treated as a menu.
_MENU_LINK_SHARE = 0.7


class Region(IntEnum):
    """A block's classification according to the page's markup: boilerplate (`FURNITURE`), unmarked or article."""

    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


class Block(NamedTuple):
    """A block's text, the tags seen since the previous block, and its region."""

    text: str
    tags: str
    region: Region


class _Element(NamedTuple):
    """An open element. Inside a `sealed` element, such as a comment list, even an `<article>` is boilerplate."""

    tag: str = ""
    region: Region = Region.UNMARKED
    sealed: bool = False
    unseen: bool = False
    link: bool = False
    block_depth: int = 0


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace trimmed and collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._tags: list[str] = []
        self._runs: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
            tags_to_close = (
                () if tag == "br" else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._open[depth := self._open[-1].block_depth].tag in tags_to_close:
                self._close_from(depth)
        self._tags.append(f"<{tag}>")
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(
                _make_child_element(self._open[-1], len(self._open), tag, dict(attrs))
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])
            self._tags.append(f"</{tag}>")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._runs.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a bogus comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the current block, dropping inline boilerplate such as a button inside other text."""
        runs, self._runs = self._runs, []
        region = max(
            (element.region for data, element in runs if data.strip()), default=None
        )
        if region is None:
            return
        runs = [
            (data, element.link)
            for data, element in runs
            if element.region >= min(region, Region.UNMARKED)
        ]
        text = _WHITESPACE_PATTERN.sub(" ", "".join(data for data, _ in runs)).strip(
            " "
        )
        if region == Region.UNMARKED and sum(
            len(data) for data, in_link in runs if in_link
        ) >= _MENU_LINK_SHARE * len(text):
            region = Region.FURNITURE
        self.blocks.append(Block(text, " ".join(self._tags), region))
        self._tags = []

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _make_child_element(
    parent: _Element, depth: int, tag: str, attributes: dict[str, str | None]
) -> _Element:
    role = attributes.get("role")
    region = parent.region
    sealed = parent.sealed
    words = (
        _extract_attribute_words(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if tag == "main" or role == "main" or attributes.get("itemprop") == "articleBody":
        region, sealed = Region.ARTICLE, False
    elif (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_KEYWORDS
    ):
        region, sealed = Region.FURNITURE, True
    elif tag == "article" and not sealed:
        region = Region.ARTICLE
    elif tag == "form" or (
        region != Region.ARTICLE and (tag == "header" or "header" in words)
    ):
        region = Region.FURNITURE
    hidden_by_attribute = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    is_hidden = parent.unseen or tag in _HIDDEN_TAGS or hidden_by_attribute
    in_link = parent.link or tag == "a"
    return _Element(
        tag,
        region,
        sealed,
        is_hidden,
        in_link,
        depth if tag in _BLOCK_TAGS else parent.block_depth,
    )


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    return {word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(names)}
