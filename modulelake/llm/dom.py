"""Parse HTML pages into one forest of layout nodes, and compute numeric features for each node.

A node is a block element, an inline element whose attributes suggest boilerplate, or a text run.
Nodes are indexed in document order, so a subtree is a contiguous index range, and subtree sums
are differences of prefix sums.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np

from modulelake.sources.records import register_pickle_by_value

# Training pages label their main text with this attribute: "1" or "0", inherited by descendants.
LABEL_ATTRIBUTE = "data-main-text"

# Block elements, grouped by semantic role.
_TAGS_BY_KIND = {
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "figure": "figure figcaption",
    "box": "div section center details summary hgroup address fieldset",
    "page": "html body",
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "side": "aside",
    "notice": "dialog",
    "form": "form",
    "control": "button label select option textarea legend",
}

# Keywords in class, id and role attributes, grouped by the content they usually indicate.
_KEYWORDS_BY_FLAG = {
    "content": "article content post entry story text body main prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead topbar banner",
    "footer": "footer foot contentinfo copyright colophon legal",
    "side": "sidebar side aside rail widget complementary related recommended trending popular",
    "advert": "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog paywall disclaimer",
    "form": "form search login signup subscribe newsletter",
    "comment": "comment comments reply replies respond responses discussion thread",
    "extra": "share sharing social byline meta tags author",
}

NODE_KINDS = ("text", "inline", *_TAGS_BY_KIND)
NODE_FLAGS = (*_KEYWORDS_BY_FLAG, "article", "main", "control", "hidden")
_CONTENT_FLAGS = ("content", "article", "main")

_FLAG_BITS = {flag: 1 << index for index, flag in enumerate(NODE_FLAGS)}
_BOILERPLATE_MASK = sum(
    bit for flag, bit in _FLAG_BITS.items() if flag not in _CONTENT_FLAGS
)
_KIND_BY_TAG = {
    tag: NODE_KINDS.index(kind)
    for kind, tags in _TAGS_BY_KIND.items()
    for tag in tags.split()
}
_FLAG_BY_TAG = {
    tag: _FLAG_BITS.get(kind, 0)
    for kind, tags in _TAGS_BY_KIND.items()
    for tag in tags.split()
}
_FLAG_BY_KEYWORD = {
    word: _FLAG_BITS[flag]
    for flag, words in _KEYWORDS_BY_FLAG.items()
    for word in words.split()
}

_SKIPPED_TAGS = frozenset(
    "script style template title noscript iframe svg object".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Each start tag implicitly closes these elements if they are open; any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Field indices of a parsed node row. Text runs in the same block are joined without a separator.
PARENT, END, KIND, MARK_BITS, LABEL, BLOCK, CHARS, LINKED = range(8)


def _attribute_flags(attributes: list[tuple[str, str | None]]) -> int:
    flags = 0
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            for word in _ATTRIBUTE_WORD.findall(value):
                flags |= _FLAG_BY_KEYWORD.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            flags |= _FLAG_BITS["hidden"]
    return flags


class _PageParser(HTMLParser):
    """Appends one page to the ``rows`` and ``texts`` of a forest, tolerating missing end tags."""

    def __init__(self, rows: list[list[int]], texts: list[list[str]]) -> None:
        super().__init__()
        self._rows, self._texts = rows, texts
        self._open = [("", len(rows))]
        self._open_count = Counter()
        self._block, self._link_depth = 0, 0
        self._unseen, self._open_unseen = None, Counter()
        self._add(len(rows), NODE_KINDS.index("page"), 0, 0, "")

    def parse(self, html: str) -> None:
        # HTMLParser raises on "<![" and on overlong character references. Browsers treat them as
        # a comment and a replacement character, so rewrite them to match.
        self.feed(_OVERLONG_CHAR_REF.sub("&#0", html.replace("<![", "<!-[")))
        self.close()
        while self._open:
            self._pop()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self._unseen:
            self._open_unseen[tag] += 1
        elif tag in _SKIPPED_TAGS:
            self._unseen, self._open_unseen = tag, Counter([tag])
        elif tag in _VOID_TAGS:
            self._block += tag in ("br", "hr")
        else:
            self._start_element(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and not self._leaves_unseen(tag):
            return
        if tag == "a":
            self._link_depth = 0
        self._block += tag in _KIND_BY_TAG
        if self._open_count[tag]:
            # Closing an inline element does not close the blocks that were opened inside it.
            while (
                tag in _KIND_BY_TAG or self._open[-1][0] not in _KIND_BY_TAG
            ) and self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        parent = self._open[-1][1]
        last_row = self._rows[-1]
        num_chars = len(data.strip())
        continues_run = self._texts[-1] and last_row[BLOCK] == self._block
        if continues_run and (last_row[PARENT] == parent or not num_chars):
            self._texts[-1].append(data)
        elif num_chars:
            last_row = self._add(parent, 0, 0, self._rows[parent][LABEL], data)
        last_row[CHARS] += num_chars
        if self._link_depth:
            last_row[LINKED] += num_chars

    def _leaves_unseen(self, tag: str) -> bool:
        """Process an end tag inside a skipped element, and return whether skipping has ended.

        Skipped elements may nest. One that is never closed ends with its enclosing block.
        """
        if self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
        elif tag == "head" or tag in _KIND_BY_TAG and self._open_count[tag]:
            self._open_unseen.clear()
        if not self._open_unseen[self._unseen]:
            self._unseen = None
        return not self._unseen

    def _start_element(self, tag: str, attributes: list) -> None:
        flags = _attribute_flags(attributes) if attributes else 0
        if is_block := tag in _KIND_BY_TAG:
            self._block += 1
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if (
                    self._open_count[implied_tag]
                    and self._innermost_block() == implied_tag
                ):
                    self.handle_endtag(implied_tag)
        node = self._open[-1][1]
        if is_block or flags & _BOILERPLATE_MASK:
            label = dict(attributes).get(LABEL_ATTRIBUTE, self._rows[node][LABEL]) in (
                "1",
                1,
            )
            self._add(
                node,
                _KIND_BY_TAG.get(tag, 1),
                flags | _FLAG_BY_TAG.get(tag, 0),
                label,
                "",
            )
            node = len(self._rows) - 1
        self._open.append((tag, node))
        self._open_count[tag] += 1
        if tag == "a":
            self._link_depth = len(self._open)

    def _innermost_block(self) -> str | None:
        return next(
            (tag for tag, _ in reversed(self._open) if tag in _KIND_BY_TAG), None
        )

    def _add(
        self, parent: int, kind: int, flags: int, label: int, text: str
    ) -> list[int]:
        row = [parent, len(self._rows) + 1, kind, flags, label, self._block, 0, 0]
        self._rows.append(row)
        self._texts.append([text] if text else [])
        return row

    def _pop(self) -> str:
        tag, node = self._open.pop()
        self._open_count[tag] -= 1
        self._rows[node][END] = len(self._rows)
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag


class DomForest:
    """The nodes of several pages. A root is its own ``parent``; a subtree stops before ``end``."""

    def __init__(self, pages: Iterable[str]) -> None:
        rows, texts = [], []
        for html in pages:
            _PageParser(rows, texts).parse(html)
        self.texts = list(map("".join, texts))
        columns = np.array(rows, np.int64).reshape(-1, 8).T.copy()
        self.parent, self.end, self.kind, self.marks, self.label, self.block = columns[
            :6
        ]
        self.chars, self.linked = columns[6:]
        self.number = np.arange(len(rows))
        self.roots = np.flatnonzero(self.parent == self.number)
        self.page = np.cumsum(self.parent == self.number) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors in ``mask``, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, or its root if there is none."""
        ancestors = np.where(mask, self.number, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.parent != self.number), len(values)
        )

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots)[self.page]

    def is_kind(self, kind: str) -> np.ndarray:
        return self.kind == NODE_KINDS.index(kind)


def _feature_columns(forest: DomForest) -> Iterator[np.ndarray]:
    parent = forest.parent
    root = forest.roots[forest.page]
    is_text = forest.is_kind("text")
    element = np.where(is_text, parent, forest.number)
    all_nodes = np.ones(len(parent), bool)
    depth = forest.above(all_nodes)
    yield from (depth, is_text)
    yield from (
        forest.kind[element] == kind for kind in range(1, NODE_KINDS.index("article"))
    )

    # Text and link density of the subtree and its enclosing subtrees.
    chars = forest.below(forest.chars)
    titles = forest.below(forest.is_kind("title"))
    articles = forest.below(forest.is_kind("article") | forest.is_kind("main"))
    link_density = forest.below(forest.linked) / np.maximum(chars, 1)
    page_fraction = chars / np.maximum(chars[root], 1)
    paragraphs = forest.below(forest.is_kind("paragraph"))
    yield from (
        chars,
        chars / (forest.end - forest.number),
        articles,
        articles[root],
        titles[root],
    )
    for ancestor in (element, parent[element], parent[parent[element]]):
        yield from (
            column[ancestor]
            for column in (link_density, page_fraction, titles, paragraphs)
        )

    # Tag and attribute keyword flags. A wrapper around the main content is never boilerplate.
    has_boilerplate_flag = forest.marks & _BOILERPLATE_MASK > 0
    is_comment = forest.marks & _FLAG_BITS["comment"] > 0
    wraps_content = (titles > 0) & (paragraphs > 0) & (page_fraction > 0.3) | (
        articles > 0
    ) & ~is_comment
    yield from (forest.above(forest.marks & bit > 0) > 0 for bit in _FLAG_BITS.values())
    in_boilerplate = forest.above(has_boilerplate_flag & ~wraps_content) > 0
    has_content_flag = forest.marks & ~_BOILERPLATE_MASK > 0
    nearest_boilerplate = forest.nearest(has_boilerplate_flag)
    nearest_content = forest.nearest(has_content_flag)
    yield from (
        has_boilerplate_flag,
        in_boilerplate,
        depth[nearest_content] - depth[nearest_boilerplate],
    )
    yield from (
        column[idx]
        for idx in (nearest_boilerplate, nearest_content)
        for column in (page_fraction, titles)
    )

    # Position relative to the headline and to the container with the most plain text, meaning
    # text outside links and boilerplate.
    plain_chars = forest.below((forest.chars - forest.linked) * ~in_boilerplate)
    is_text_run = (
        is_text | forest.is_kind("paragraph") | (forest.end - forest.number == 2)
    )
    prose_chars = forest.over_children(plain_chars * is_text_run) * ~is_text_run
    is_densest = (prose_chars > 0) & (prose_chars == forest.best_of_page(prose_chars))
    is_headline = forest.is_kind("title") & (link_density < 0.5)
    has_headline_and_body = (forest.below(is_headline) > 0) & (
        plain_chars > forest.below(plain_chars * is_headline)
    )
    is_content_root = has_headline_and_body & (forest.below(has_headline_and_body) == 1)
    headlines_seen = np.cumsum(is_headline)
    yield from (
        plain_chars / np.maximum(plain_chars[root], 1),
        plain_chars / np.maximum(chars, 1),
        headlines_seen - headlines_seen[root],
    )
    for mask in (
        is_densest,
        is_content_root,
        has_content_flag & ~in_boilerplate,
        forest.is_kind("article") & ~in_boilerplate,
    ):
        subtree_counts = forest.below(mask)
        yield from (forest.above(mask), subtree_counts, subtree_counts[root])

    # Length of a region's first text run and of the plain text before it. User comments follow
    # the main content and start with the author's name.
    run_lengths = np.append(forest.chars[is_text], 0)
    first_run_chars = run_lengths[np.cumsum(is_text) - is_text]
    plain_chars_before = np.cumsum(plain_chars * is_text) - plain_chars * is_text
    plain_chars_before -= plain_chars_before[root]
    has_multiple_children = forest.over_children(chars > 0) > 1
    region = element
    for _ in range(3):
        region = forest.nearest(has_multiple_children)[parent[region]]
        yield from (
            first_run_chars[region],
            plain_chars_before[region],
            titles[region],
            link_density[region],
        )

    # Sibling features.
    siblings = forest.over_children(all_nodes)[parent]
    _, group_ids, group_sizes = np.unique(
        parent * len(NODE_KINDS) + forest.kind, False, True, True
    )
    mean_link_density = forest.over_children(link_density)[parent] / np.maximum(
        siblings, 1
    )
    is_first = forest.number == parent + 1
    is_last = forest.end == forest.end[parent]
    parent_fraction = chars / np.maximum(chars[parent], 1)
    for column in (
        siblings,
        group_sizes[group_ids],
        mean_link_density,
        parent_fraction,
        is_first,
        is_last,
    ):
        yield column[element]


def node_features(forest: DomForest) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    return np.array(list(_feature_columns(forest)), np.float32)


register_pickle_by_value(__name__)
