"""Language-independent DOM node features for the main text extractor."""

import numpy as np

from caremarts.llm.page_trees import ElementFlag, PageTrees

_ANCESTOR_DEPTH = 3


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def in_boilerplate(trees: PageTrees) -> np.ndarray:
    """Return a mask of the nodes within an element flagged as boilerplate, ignoring wrappers.

    A wrapper is an element that contains the title or all the text of its page.
    """
    length = trees.below(trees.length)
    contains_all_text = length == length[trees.roots[trees.page]]
    is_wrapper = contains_all_text | (trees.below(trees.marks & ElementFlag.TITLE) > 0)
    return (
        trees.above(
            (trees.marks & (ElementFlag.FURNITURE | ElementFlag.NAMED_FURNITURE) > 0)
            & ~is_wrapper
        )
        > 0
    )


def compute_node_features(trees: PageTrees) -> np.ndarray:
    """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
    nodes = np.arange(len(trees.parent))
    parent = trees.parent
    root = trees.roots[trees.page]
    is_block = trees.length > 0
    is_boilerplate = in_boilerplate(trees)
    in_header = (
        trees.above(trees.marks & (ElementFlag.HEADER | ElementFlag.NAMED_HEADER) > 0)
        > 0
    )

    # Subtree density. Prose is the text outside links, headers and boilerplate.
    node_prose = (trees.length - trees.link_length) * ~(is_boilerplate | in_header)
    length, prose, n_blocks = (
        trees.below(x) for x in (trees.length, node_prose, is_block)
    )
    link_density = _safe_ratio(trees.below(trees.link_length), length)
    prose_share = _safe_ratio(prose, prose[root])
    features = [is_block, is_boilerplate, length, _safe_ratio(length, length[root])]
    features += [
        _safe_ratio(length, trees.end - nodes),
        _safe_ratio(prose, length),
        prose[root],
    ]
    has_copyright = np.array(["©" in text for text in trees.text], bool)
    features.append(_safe_ratio(trees.below(has_copyright), n_blocks))

    # Tag and attribute flags: among the node's ancestors, in its subtree, and only elsewhere.
    for flag in ElementFlag:
        features.append(trees.above(trees.marks & flag > 0))
    for flag in (
        ElementFlag.ARTICLE,
        ElementFlag.MAIN,
        ElementFlag.NAMED_CONTENT,
        ElementFlag.TITLE,
    ):
        subtree_count = trees.below((trees.marks & flag > 0) & ~is_boilerplate)
        is_disjoint = (subtree_count == 0) & (trees.above(trees.marks & flag > 0) == 0)
        features += [subtree_count, subtree_count[root] * is_disjoint]

    # Depth, and position relative to the titles, the element with the most prose in its
    # grandchildren, and the smallest element containing both a title and its body text.
    cumulative_titles = np.cumsum(trees.marks & ElementFlag.TITLE > 0)
    n_titles = trees.below((trees.marks & ElementFlag.TITLE > 0) & ~in_header)
    grandchild_prose = np.bincount(parent[parent], node_prose, len(nodes))
    has_max_prose = (
        grandchild_prose
        == np.maximum.reduceat(grandchild_prose, trees.roots)[trees.page]
    )
    features += [
        trees.above(nodes != root),
        cumulative_titles - cumulative_titles[root],
    ]
    title_length = trees.below(
        node_prose * (trees.above(trees.marks & ElementFlag.TITLE > 0) > 0)
    )
    has_title_and_body = (n_titles > 0) & (prose > 2 * title_length)
    for is_container in (
        has_max_prose,
        has_title_and_body & (trees.below(has_title_and_body) == 1),
    ):
        is_disjoint = (trees.above(is_container) == 0) & (
            trees.below(is_container) == 0
        )
        features += [
            trees.above(is_container),
            trees.below(is_container)[root] * is_disjoint,
        ]

    # Sibling features.
    n_children = np.bincount(parent[nodes != root], minlength=len(nodes))
    text_offset = np.cumsum(trees.length) - trees.length
    features += [n_children, _safe_ratio(length, length[parent])]
    features += [_safe_ratio(text_offset - text_offset[parent], length[parent])]

    ancestor = nodes
    for _ in range(1 + _ANCESTOR_DEPTH):
        features += [x[ancestor] for x in (prose_share, link_density, n_titles)]
        features += [
            _safe_ratio(length, n_blocks)[ancestor],
            n_children[parent[ancestor]],
        ]
        ancestor = parent[ancestor]
    return np.array(features, np.float32)
