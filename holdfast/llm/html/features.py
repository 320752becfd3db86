"""DOM node features: subtree statistics, attribute tokens, position and sibling statistics.

No feature depends on the words in the text, so one model works for pages in any language.
"""

import numpy as np

from holdfast.llm.html.dom import BOILERPLATE, CONTENT, Nodes, Trait

_CONTENT_HINT_WEIGHT = 6


def node_features(nodes: Nodes) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    is_text = nodes.have(Trait.TEXT)
    root = nodes.roots[nodes.page]
    own_length = np.fromiter(map(len, nodes.texts), np.int64, len(nodes))
    own_non_link_length = own_length - nodes.linked
    own_punctuation_count = np.array(
        [text.count(".") + text.count(",") for text in nodes.texts], np.int64
    )

    length = nodes.below(own_length)
    non_link_length = nodes.below(own_non_link_length)
    n_text_nodes = nodes.below(is_text)
    link_density = _safe_ratio(length - non_link_length, length)
    page_fraction = _safe_ratio(non_link_length, non_link_length[root])
    n_titles = nodes.below(nodes.have(Trait.TITLE))

    # An element such as a form or a "with-sidebar" div is a content wrapper, not boilerplate, if it
    # contains a title and most of the page's non-link text, or all of the page's text.
    is_wrapper = (n_titles > 0) & (page_fraction > 0.5) | (length == length[root]) & (
        link_density < 0.9
    )
    is_boilerplate = nodes.have(BOILERPLATE) & (
        ~is_wrapper | nodes.have(Trait.HEADER) | (n_text_nodes < 3)
    )
    boilerplate_depth = nodes.above(is_boilerplate)
    is_content = nodes.have(CONTENT) & (boilerplate_depth == 0)
    is_semantic_content = is_content & nodes.have(Trait.CONTENT_TAG)
    own_clean_length = own_non_link_length * (boilerplate_depth == 0)
    clean_length = nodes.below(own_clean_length)
    clean_fraction = _safe_ratio(clean_length, clean_length[root])

    element = np.where(is_text, nodes.parent, np.arange(len(nodes)))
    parent = nodes.parent[element]
    content_ancestor = nodes.nearest(is_content)
    main_block = _find_main_blocks(nodes, own_clean_length, element, is_content)[
        nodes.page
    ]
    contains_main_block = (np.arange(len(nodes)) <= main_block) & (
        main_block < nodes.end
    )
    # Root of the branch that leads from the main block's ancestor path to the node.
    branch = nodes.nearest(contains_main_block[nodes.parent])
    common_ancestor = nodes.nearest(contains_main_block)
    starts_with_heading = np.roll(nodes.have(Trait.HEADING), -1)
    n_children = np.bincount(nodes.parent, nodes.depth > 0, len(nodes))
    n_paragraphs = np.bincount(nodes.parent, nodes.have(Trait.PARAGRAPH), len(nodes))

    subtree_features = [
        length,
        link_density,
        page_fraction,
        clean_fraction,
        n_titles,
        _safe_ratio(clean_length, length),
        _safe_ratio(length, n_text_nodes),
        _safe_ratio(length, nodes.below(nodes.inline_tags + 1)),
        _safe_ratio(nodes.below(own_punctuation_count), length),
        nodes.below(is_content),
    ]
    token_features = [
        is_text,
        *[nodes.have(trait)[element] for trait in Trait if trait is not Trait.TEXT],
        boilerplate_depth,
        nodes.above(is_boilerplate & ~nodes.have(Trait.HEADER)),
        nodes.above(is_content),
        nodes.above(is_semantic_content),
        (nodes.below(is_content)[root] > 0) & (content_ancestor == root),
        (nodes.below(is_semantic_content)[root] > 0)
        & (nodes.above(is_semantic_content) == 0),
        np.where(content_ancestor == root, -1, clean_fraction[content_ancestor]),
    ]
    position_features = [
        nodes.depth,
        contains_main_block,
        nodes.depth[main_block] - nodes.depth[common_ancestor],
        np.sign(np.arange(len(nodes)) - main_block),
        common_ancestor == root,
        n_titles[common_ancestor],
        n_titles[main_block],
        clean_fraction[main_block],
        is_content[common_ancestor],
        is_content[main_block],
        n_titles[branch],
        n_text_nodes[branch],
        length[branch],
        link_density[branch],
        clean_fraction[branch],
        nodes.below(nodes.have(Trait.CONTROL))[branch],
        nodes.have(Trait.PARAGRAPH | Trait.HEADING)[branch],
        starts_with_heading[branch],
    ]
    sibling_features = [
        n_children[parent],
        _safe_ratio(n_paragraphs, n_children)[parent],
        _safe_ratio(length[element], _safe_ratio(length, n_children)[parent]),
        link_density[parent],
        clean_fraction[parent],
    ]
    return np.array(
        [*subtree_features, *token_features, *position_features, *sibling_features],
        np.float32,
    ).T


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _find_main_blocks(
    nodes: Nodes, lengths: np.ndarray, element: np.ndarray, is_content: np.ndarray
) -> np.ndarray:
    """Return, for each page, the block with the most text directly in or between its paragraphs.

    Text is weighted more heavily in blocks that have a title or are within an element marked as
    content.
    """
    is_single_text_child = (nodes.end[element] - element == 2) & ~is_content[element]
    container = np.where(is_single_text_child, nodes.parent[element], element)
    container_lengths = np.bincount(container, lengths, len(nodes))
    has_title = (
        np.bincount(container, lengths * nodes.have(Trait.TITLE)[element], len(nodes))
        > 0
    )
    n_hints = has_title.astype(int) + (nodes.above(is_content) > 0)
    return np.lexsort(
        (-container_lengths * _CONTENT_HINT_WEIGHT**n_hints, nodes.page)
    )[nodes.roots]
