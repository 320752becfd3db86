"""Parse HTML into a block-level DOM, tolerating malformed markup as a browser does."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntFlag, auto
from html import unescape

import numpy as np


class Trait(IntFlag):
    """Flags derived from a node's tag and attribute tokens."""

    TEXT = auto()
    PARAGRAPH = auto()
    TITLE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    CONTROL = auto()
    HEADER = auto()
    CONTENT_TAG = auto()
    CONTENT_TOKEN = auto()
    CLUTTER_TAG = auto()
    CLUTTER_TOKEN = auto()


CONTENT = Trait.CONTENT_TAG | Trait.CONTENT_TOKEN
BOILERPLATE = Trait.CLUTTER_TAG | Trait.CLUTTER_TOKEN


def _index_traits_by_word(words_by_trait: dict[Trait, str]) -> dict[str, int]:
    return {
        word: int(trait)
        for trait, words in words_by_trait.items()
        for word in words.split()
    }


# HTML elements grouped by role. Any element that is neither inline nor void is treated as a block.
_TAG_TRAITS = _index_traits_by_word(
    {
        Trait.PARAGRAPH: "p pre blockquote",
        Trait.TITLE | Trait.HEADING: "h1",
        Trait.HEADING: "h2 h3 h4 h5 h6",
        Trait.LIST: "ul ol dl li dt dd",
        Trait.TABLE: "table thead tbody tfoot tr td th",
        Trait.CONTENT_TAG: "article main",
        Trait.CLUTTER_TAG: "nav menu aside footer dialog iframe svg object video audio canvas",
        Trait.CLUTTER_TAG | Trait.HEADER: "header",
        Trait.CLUTTER_TAG | Trait.CONTROL: "form fieldset button select option label",
    }
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_NON_NODE_TAGS = frozenset(
    "html head body area base col embed hr input link meta source track".split()
)
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}

# Tokens commonly used in class, id and role attributes to mark content or boilerplate.
_TOKEN_TRAITS = _index_traits_by_word(
    {
        Trait.CONTENT_TOKEN: "article body content entry main post prose story text",
        Trait.CLUTTER_TOKEN | Trait.HEADER: "head header hdr masthead topbar",
        Trait.CLUTTER_TOKEN: """ad ads adsbygoogle advert adverts advertisement advertising alert
            announcement aside banner breadcrumb breadcrumbs comment comments complementary consent
            contentinfo cookie cookies copyright disclaimer discussion disqus feedback foot footer
            form ftr gdpr hidden legal login menu modal nav navbar navigation newsletter notice
            notification overlay pager pagination popup promo promotion rail recommended related
            replies reply respond responses search share sharing side sidebar signup social sponsor
            sponsored subscribe toolbar trending widget""",
    }
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template)(?![^\s/>])(?:.*?</\1[^>]*+>?|.*)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display:\s*none|visibility:\s*hidden", re.IGNORECASE
)

# Numeric character references that may exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{600,};?")


class Nodes:
    """Block elements and text nodes for a batch of pages, as parallel arrays in document order.

    Each page starts with a root node, which is its own ``parent``. The subtree of node ``n`` spans
    indices ``n`` to ``end[n]`` (exclusive). Only text nodes, which are leaves, have non-empty
    entries in ``texts``.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.texts: list[str] = []
        self._rows: list[list[int]] = []
        for html in pages:
            self._read(html)
        columns = np.array(self._rows, np.int64).reshape(-1, 6).T
        (
            self.parent,
            self.end,
            self.depth,
            self.traits,
            self.linked,
            self.inline_tags,
        ) = columns
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1

    def __len__(self) -> int:
        return len(self.texts)

    def have(self, traits: Trait) -> np.ndarray:
        return self.traits & int(traits) != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, where ``mask`` is true."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(self) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, or its root if none."""
        ancestors = np.where(mask, np.arange(len(self)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def blocks(self, selected: np.ndarray) -> list[list[str]]:
        """Return the text of the selected text nodes, grouped by page."""
        pages: list[list[str]] = [[] for _ in self.roots]
        for node in np.flatnonzero(selected & self.have(Trait.TEXT)):
            pages[self.page[node]].append(self.texts[node])
        return pages

    def _read(self, html: str) -> None:
        rows, texts = self._rows, self.texts
        stack = [("", len(rows))]
        open_counts = Counter({"": 1})
        rows.append([len(rows), 0, 0, 0, 0, 0])
        texts.append("")
        fragments, link_chars, link_depth = [], 0, 0

        def close_element() -> str:
            tag, node = stack.pop()
            rows[node][1] = len(rows)
            open_counts[tag] -= 1
            return tag

        parts = [*_MARKUP_PATTERN.split(html.removeprefix("\ufeff")), None, "/", "", ""]
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                fragments.append(
                    unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                )
                link_chars += len(fragments[-1]) if link_depth else 0
            if tag is None:
                continue
            tag = tag.lower()
            if tag in _INLINE_TAGS:
                if tag == "a":
                    link_depth = len(stack) if "href" in attributes.lower() else 0
                continue
            if tag == "br":
                fragments.append(" ")
                continue
            if fragments and (text := " ".join("".join(fragments).split())):
                counts = min(link_chars, len(text)), len(fragments) - 1
                rows.append(
                    [stack[-1][1], len(rows) + 1, len(stack), Trait.TEXT.value, *counts]
                )
                texts.append(text)
            fragments, link_chars = [], 0
            if slash:
                while open_counts[tag] and close_element() != tag:
                    pass
            elif tag not in _NON_NODE_TAGS and not attributes.endswith(
                ('"/', "'/", " /")
            ):
                while stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    close_element()
                link_depth *= link_depth <= len(stack)
                traits = _TAG_TRAITS.get(tag, 0) | _attribute_traits(attributes)
                rows.append([stack[-1][1], 0, len(stack), traits, 0, 0])
                texts.append("")
                stack.append((tag, len(rows) - 1))
                open_counts[tag] += 1
            # An unclosed link ends when its enclosing block closes.
            link_depth *= link_depth <= len(stack)


def _attribute_traits(attributes: str) -> int:
    traits = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            for token in _TOKEN_PATTERN.findall(value):
                traits |= _TOKEN_TRAITS.get(token.lower(), 0)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            traits |= _TOKEN_TRAITS["hidden"]
    return traits
