"""Parse HTML pages into flat arrays of block elements and the text blocks between them."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntFlag, auto
from functools import lru_cache
from html import unescape

import numpy as np


class ElementFlag(IntFlag):
    """Flags derived from an element's tag and the tokens in its class, id and role."""

    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    ITEM = auto()
    CELL = auto()
    NAMED_CONTENT = auto()
    NAMED_HEADER = auto()
    NAMED_FURNITURE = auto()


# Common class, id and role tokens for each part of a page.
PART_NAMES = {
    "content": "article content entry main post story text body prose".split(),
    "header": "header masthead topbar".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar".split(),
    "footer": "footer foot copyright colophon contentinfo legal".split(),
    "sidebar": "sidebar side aside rail widget widgets complementary".split(),
    "related": "related recommended popular trending teaser share sharing social tags".split(),
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo banner".split(),
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog paywall".split(),
    "form": "form newsletter subscribe signup login search".split(),
    "comments": "comments comment replies reply responses discussion".split(),
}
_PART_FLAGS = {"content": ElementFlag.NAMED_CONTENT, "header": ElementFlag.NAMED_HEADER}
_TOKEN_FLAGS = {
    token: _PART_FLAGS.get(part, ElementFlag.NAMED_FURNITURE)
    for part, tokens in PART_NAMES.items()
    for token in tokens
}

# Elements that start a block, including those whose text is never treated as page content.
_IGNORED_TAGS = "title noscript template iframe object svg canvas audio video select textarea button"
_BLOCK_FLAGS = {
    tag: flag
    for tags, flag in [
        ("article", ElementFlag.ARTICLE),
        ("main", ElementFlag.MAIN),
        ("header", ElementFlag.HEADER),
        ("nav aside footer form dialog menu search", ElementFlag.FURNITURE),
        ("h1", ElementFlag.TITLE),
        ("h2 h3 h4 h5 h6", ElementFlag.HEADING),
        ("p pre blockquote figcaption caption", ElementFlag.PARAGRAPH),
        ("li dt dd", ElementFlag.ITEM),
        ("td th", ElementFlag.CELL),
        (
            "div section ul ol dl table tr figure fieldset legend address center",
            ElementFlag(0),
        ),
        (f"details summary hgroup {_IGNORED_TAGS}", ElementFlag(0)),
    ]
    for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Every branch can match to the end of the page, so malformed markup also parses in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style)(?![^\s/>]) .*? (?:</\1[^>]*+>?|\Z)
      | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | !-- .*? (?:-->|\Z)
      | [!?/] [^>]*+ >?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,}")


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's flags and whether it is hidden or has an ignored tag."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    flags = _BLOCK_FLAGS.get(tag, ElementFlag(0))
    for token in _NAME_TOKEN_PATTERN.findall(
        " ".join(values.get(n, "") for n in ("class", "id", "role"))
    ):
        flags |= _TOKEN_FLAGS.get(token.lower(), 0)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return int(flags), is_hidden or tag in _IGNORED_TAGS.split()


class PageTrees:
    """Nodes of a batch of pages in document order. Each page's root is its own parent.

    The descendants of node ``i`` occupy ``i + 1:end[i]``. A node is either an element with flags
    in ``marks``, or a block of ``text`` with ``link_length`` characters of link text.
    """

    def __init__(self, pages: Iterable[str]):
        builder = _TreeBuilder()
        self.roots = np.array([builder.add_page(html) for html in pages], np.intp)
        self.text = builder.texts
        self.parent, self.end, self.marks, self.link_length = (
            np.array(builder.nodes, np.intp).reshape(-1, 4).T.copy()
        )
        self.length = np.fromiter(map(len, self.text), np.intp, len(self.text))
        self.page = np.repeat(
            np.arange(len(self.roots)), self.end[self.roots] - self.roots
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` on each node's path to its root, inclusive."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def join_blocks(self, mask: np.ndarray) -> list[str]:
        """Join the text blocks selected by ``mask`` into one newline-separated string per page."""
        pages = [[] for _ in self.roots]
        blocks = np.flatnonzero(mask & (self.length > 0))
        for node, page in zip(blocks.tolist(), self.page[blocks].tolist()):
            pages[page].append(self.text[node])
        return ["\n".join(lines) for lines in pages]


class _TreeBuilder:
    """Build a flat list of ``[parent, end, flags, link_length]`` nodes.

    Hidden or ignored elements and their contents produce no nodes and do not split text blocks.
    """

    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._open: list[tuple[str, int | None]] = []
        self._open_count = Counter()
        self._pending: list[str] = []
        self._link_length = 0

    def add_page(self, html: str) -> int:
        """Parse a page, append its nodes and return the index of its root."""
        root = self._add_node(len(self.nodes))
        in_link = False
        self._open.append(("", root))
        parts = iter([None] * 4 + _MARKUP_PATTERN.split(html))
        for _, is_end_tag, tag, attributes, text in zip(*[parts] * 5):
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag in ("html", "head", "body"):
                self._end_element("title")
            elif is_end_tag:
                self._end_element(tag)
            elif tag and tag not in _VOID_TAGS:
                self._start_element(tag, attributes)
            if text and self._open[-1][1] is not None:
                text = (
                    unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#0", text))
                    if "&" in text
                    else text
                )
                self._pending.append(text)
                self._link_length += in_link * len(text)
        while self._open:
            self._close_last()
        return root

    def _add_node(
        self, parent: int, flags: int = 0, text: str = "", link_length: int = 0
    ) -> int:
        self.texts.append(text)
        self.nodes.append([parent, len(self.texts), flags, link_length])
        return len(self.texts) - 1

    def _start_element(self, tag: str, attributes: str) -> None:
        flags, is_ignored = _classify_tag(tag, attributes)
        if tag in _BLOCK_FLAGS and not is_ignored:
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_last()
        if is_ignored or self._open[-1][1] is None:
            node = None
        elif tag in _BLOCK_FLAGS:
            self._end_block()
            node = self._add_node(self._open[-1][1], flags)
        else:
            return
        self._open.append((tag, node))
        self._open_count[tag] += 1
        if attributes.endswith("/"):
            self._close_last()

    def _end_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        target_count = self._open_count[tag] - 1
        while self._open_count[tag] > target_count >= 0:
            self._close_last()

    def _close_last(self) -> None:
        self._end_block()
        tag, node = self._open.pop()
        self._open_count[tag] -= 1
        if node is not None:
            self.nodes[node][1] = len(self.nodes)

    def _end_block(self) -> None:
        if self._pending and (parent := self._open[-1][1]) is not None:
            if text := " ".join("".join(self._pending).split()):
                self._add_node(parent, 0, text, min(self._link_length, len(text)))
            self._pending, self._link_length = [], 0
