"""Parse an HTML page into text blocks, each with the hash of its enclosing DOM subtree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# Standard HTML elements, grouped by layout and parsing behaviour.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# These repeat across unrelated articles (e.g. a "Yes" cell), so they use their container's hash.
LIST_AND_TABLE_CHILD_TAGS = frozenset("dd dt li tbody td tfoot th thead tr".split())

# Tags, ARIA roles and class name keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies share sharing sidebar signup social sponsor
    sponsored subscribe""".split()
)
# A class with one of these prefixes describes the page or its topic, e.g. "has-sidebar".
MODIFIER_WORDS = frozenset("category has no tag with".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MAX_LINK_DENSITY = 0.7
_MIN_ARTICLE_SHARE = 0.25


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    parent_block: _Element | None = None
    path: int = 0
    slot: int = 0
    marked: bool = False
    main: bool = False
    article: _Element | None = None
    unseen: bool = False
    link: bool = False
    titled: bool = False
    prose: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


@dataclass(eq=False)
class _Block:
    text: str
    owner: _Element
    mostly_links: bool


def parse_blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """Return (text, subtree hash, slot hash, in article, is boilerplate) per block, in page order.

    The subtree hash covers an element's DOM path, its text and its children's hashes. The slot hash
    covers only the tags and classes along that path. Both flags are derived from the markup alone.
    The first is set for blocks inside the ``article`` or ``main`` element. The second is set for
    blocks that are marked up as boilerplate (navigation, comments, etc.), fall outside the article,
    or consist mostly of links.
    """
    parser = _BlockParser()
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    root, *elements = parser.elements
    for element in elements:
        # An element containing the title and most of the prose is a layout wrapper, not boilerplate.
        is_page_wrapper = element.titled and 2 * element.prose > root.prose
        element.marked = element.parent.marked or element.marked and not is_page_wrapper
    article_blocks = _find_article_blocks(
        [block for block in parser.blocks if not block.owner.marked]
    )

    def to_record(block: _Block) -> tuple[str, int, int, bool, bool]:
        container = block.owner
        while container.tag in LIST_AND_TABLE_CHILD_TAGS and container.parent.parent:
            container = container.parent
        # Text that shares its element with other blocks is hashed as a separate leaf node.
        is_only_child = len(block.owner.content) == 1
        subtree_hash = (
            container.digest if is_only_child else _hash(block.owner.path, block.text)
        )
        is_boilerplate = (
            block not in article_blocks
            if article_blocks
            else block.owner.marked or block.mostly_links
        )
        return (
            block.text,
            subtree_hash,
            block.owner.slot,
            block in article_blocks,
            is_boilerplate,
        )

    return [to_record(block) for block in parser.blocks]


def _find_article_blocks(blocks: list[_Block]) -> set[_Block]:
    """Return the blocks in titled articles, falling back to any ``article`` and then to ``main``.

    Other articles next to or nested in a titled one are treated as comments or teasers, as is any
    region that has neither the title nor a large enough share of the prose.
    """
    total_length = sum(len(block.text) for block in blocks if not block.mostly_links)
    article_blocks = {block for block in blocks if block.owner.article}
    titled_blocks = {block for block in article_blocks if block.owner.article.titled}
    for region in (
        titled_blocks,
        article_blocks,
        {block for block in blocks if block.owner.main},
    ):
        region_length = sum(
            len(block.text) for block in region if not block.mostly_links
        )
        if region_length > _MIN_ARTICLE_SHARE * total_length or any(
            block.owner.tag == "h1" for block in region
        ):
            return region
    return set()


def _hash(seed: int, text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if tag == "header" and not (parent.article or parent.main):
        return True
    # Ignore heading ids: they are generated from the heading text and do not indicate a role.
    names = [
        attributes.get("class"),
        None if tag in HEADING_TAGS else attributes.get("id"),
    ]
    for name in " ".join(filter(None, names)).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if not BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in MODIFIER_WORDS:
            return True
    return False


class _BlockParser(HTMLParser):
    """Non-recursive element tree builder that tolerates missing and unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("")]
        self.blocks: list[_Block] = []
        self._current = self._block = self.elements[0]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCK_TAGS and not self._current.unseen:
            self._end_block()
        while tag in BLOCK_TAGS and self._block.tag in (
            "p",
            *IMPLICITLY_CLOSED_BY.get(tag, ()),
        ):
            if self._current.unseen and not self._block.unseen:
                break
            self.handle_endtag(self._block.tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._open_element(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in HEADING_TAGS and self._block.tag in HEADING_TAGS:
            tag = self._block.tag
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            if (
                self._current is self._block
                and tag not in BLOCK_TAGS
                and not self._current.unseen
            ):
                break
            self._close_element()

    def handle_data(self, data):
        if not self._current.unseen:
            self._text.append(data)
            self._link_length += len(data.strip()) if self._current.link else 0

    def close(self):
        super().close()
        while self._current.parent:
            self._close_element()
        self._end_block()

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        is_boilerplate = _is_boilerplate(tag, attributes, parent)
        is_hidden = "hidden" in attributes or "display:none" in "".join(
            (attributes.get("style") or "").split()
        )
        # Inline boilerplate has no block of its own to flag, so skip its text. Code is exempt
        # because a "comment" class there is only syntax highlighting.
        is_inline_boilerplate = (
            is_boilerplate
            and tag not in BLOCK_TAGS
            and not (self._open["code"] or self._open["pre"])
        )
        selector = ".".join(
            [tag, *_NAME_WORD_PATTERN.findall(attributes.get("class") or "")[:2]]
        )
        self._current = element = _Element(
            tag,
            parent,
            self._block,
            _hash(parent.path, tag) if tag in BLOCK_TAGS else parent.path,
            _hash(parent.slot, selector) if tag in BLOCK_TAGS else parent.slot,
            is_boilerplate,
            main=parent.main or tag == "main" or attributes.get("role") == "main",
            unseen=parent.unseen
            or tag in IGNORED_TAGS
            or is_hidden
            or is_inline_boilerplate,
            link=parent.link or tag == "a" and "href" in attributes,
            titled=tag in ("h1", "main"),
        )
        element.article = element if tag == "article" else parent.article
        self.elements.append(element)
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            self._block = element

    def _close_element(self) -> None:
        element = self._current
        parent = self._current.parent
        if element is self._block:
            if not element.unseen:
                self._end_block()
            self._block = element.parent_block
            if element.content:
                element.digest = _hash(element.path, "\n".join(element.content))
                self._block.content.append(f"\t{element.digest}")
        parent.prose += element.prose
        parent.titled |= element.titled
        self._open[element.tag] -= 1
        self._current = parent

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            mostly_links = self._link_length > _MAX_LINK_DENSITY * len(text)
            self.blocks.append(_Block(text, self._block, mostly_links))
            self._block.content.append(text)
            self._block.prose += 0 if mostly_links else len(text)
        self._text, self._link_length = [], 0
