"""Structural features of DOM nodes: tag, hints, subtree, position and siblings. No lexical features are used."""

from collections.abc import Sequence

import numpy as np

from claimsift.llm.html.dom import HINT_WORDS, TEXT_TAG, Node

# Tags grouped by their role on a page. Unlisted tags are treated as generic containers.
TAG_GROUPS = {
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
    "article": "article",
    "main": "main",
    "furniture": "nav aside footer menu dialog",
    "header": "header hgroup",
    "form": "form fieldset",
}
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_HINT_TO_BIT = {hint: 1 << bit for bit, hint in enumerate(HINT_WORDS)}


class Forest:
    """The DOM trees of several pages as flat arrays, with aggregations over descendants and ancestors."""

    def __init__(self, pages: Sequence[Sequence[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        node_counts = np.array([len(page) for page in pages], np.int64)
        self.page = np.repeat(np.arange(len(pages)), node_counts)
        self.root = (np.cumsum(node_counts) - node_counts)[self.page]
        self.place = np.arange(len(self.nodes))
        self.parent = self.root + np.array(
            [node.parent for node in self.nodes], np.int64
        )
        depths = []
        for index, parent in enumerate(self.parent.tolist()):
            depths.append(depths[parent] + 1 if parent < index else 0)
        self.depth = np.array(depths, np.int64)
        self.levels = np.split(
            np.argsort(self.depth, kind="stable"), np.cumsum(np.bincount(self.depth))
        )[1:-1]

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node and all its descendants."""
        values = values.astype(float)
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its ancestors."""
        values = values.astype(float)
        for level in self.levels:
            values[level] += values[self.parent[level]]
        return values

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(values))

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page, taking the first on ties."""
        return np.lexsort((-scores, self.page))[self.root]


def node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix with one row per node. Text nodes inherit their parent element's tag group."""
    nodes, parent = forest.nodes, forest.parent
    is_text = np.array([node.tag == TEXT_TAG for node in nodes], bool)
    tag_group = np.array([_TAG_TO_GROUP.get(node.tag, -1) for node in nodes], np.int64)
    tag_group = np.where(is_text, tag_group[parent], tag_group)
    tags = {name: tag_group == group_id for group_id, name in enumerate(TAG_GROUPS)}
    hint_bits = np.array(
        [sum(map(_HINT_TO_BIT.get, node.hints)) for node in nodes], np.int64
    )
    hints = {hint: hint_bits & bit > 0 for hint, bit in _HINT_TO_BIT.items()}
    node_chars = np.array([len(node.text) for node in nodes], float)

    chars = forest.below(node_chars)
    num_text_nodes = forest.below(is_text)
    link_chars = forest.below(np.array([node.link_chars for node in nodes]))
    non_link_chars = chars - link_chars
    link_density = _ratio(link_chars, chars)
    num_controls = forest.below(np.array([node.controls for node in nodes]))
    subtree_features = [
        chars,
        num_text_nodes,
        link_density,
        _ratio(chars, num_text_nodes),
        _ratio(chars, forest.below(~is_text)),
        forest.below(node_chars, np.maximum),
        _ratio(num_controls, num_text_nodes),
        _ratio(non_link_chars, non_link_chars[forest.root]),
    ]

    is_boilerplate = tags["furniture"] | (hint_bits & ~_HINT_TO_BIT["content"] > 0)
    # A wrapper around the whole article may have a class like "sidebar-left", so don't propagate its boilerplate flag.
    has_main_content = (
        forest.below(tags["main"] | tags["title"] & (link_density < 0.5)) > 0
    )
    is_wrapper = has_main_content & ~tags["header"] & ~tags["furniture"]
    in_boilerplate = forest.above(is_boilerplate & ~is_wrapper) > 0
    ancestor_features = [in_boilerplate, forest.above(tags["form"] & ~is_wrapper) > 0]
    ancestor_features += [
        forest.above(flag) > 0
        for flag in (tags["article"], tags["main"], tags["header"], hints["content"])
    ]

    content_score = (
        forest.of_children(non_link_chars * (num_text_nodes == 1))
        * (num_text_nodes > 1)
        * ~in_boilerplate
    )
    title_node = forest.best_of_page(
        (2 * tags["title"] + tags["heading"])
        * (link_density < 0.5)
        * ~in_boilerplate
        * ~is_text
    )
    content_node = forest.best_of_page(content_score)
    position_features = [
        forest.depth,
        _ratio(content_score, content_score[content_node]),
    ]
    position_features += [
        *_landmark_features(forest, title_node),
        *_landmark_features(forest, content_node),
    ]

    sibling_features = _sibling_features(
        forest, np.where(is_text, -2, tag_group), chars, link_density
    )
    parent_features = [
        values[parent]
        for values in (
            chars,
            num_text_nodes,
            link_density,
            _ratio(num_controls, num_text_nodes),
        )
    ]
    columns = [
        is_text,
        *tags.values(),
        *hints.values(),
        *subtree_features,
        *ancestor_features,
        *position_features,
        *sibling_features,
        *parent_features,
    ]
    return np.column_stack(columns).astype(np.float32)


def _landmark_features(forest: Forest, landmark: np.ndarray) -> list[np.ndarray]:
    """Return each node's order relative to its page's landmark, and their distances to their lowest common ancestor."""
    lca_depth = forest.above(forest.below(forest.place == landmark)) - 1
    return [
        np.sign(forest.place - landmark),
        forest.depth - lca_depth,
        forest.depth[landmark] - lca_depth,
    ]


def _sibling_features(
    forest: Forest, tag_group: np.ndarray, chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    parent_key = np.where(forest.depth > 0, forest.parent, -1 - forest.page)
    order = np.argsort(parent_key, kind="stable")
    rank = np.argsort(order)
    start, end = (
        np.searchsorted(parent_key[order], parent_key, side)
        for side in ("left", "right")
    )
    _, inverse, counts = np.unique(
        parent_key * (len(TAG_GROUPS) + 2) + tag_group,
        return_inverse=True,
        return_counts=True,
    )
    columns = [end - start, rank - start, end - 1 - rank]
    columns += [counts[inverse] / (end - start), _ratio(chars, chars[forest.parent])]
    for offset in (-1, 1):
        has_neighbour = (start <= rank + offset) & (rank + offset < end)
        neighbour = order.take(rank + offset, mode="clip")
        columns += [
            np.where(has_neighbour, values[neighbour], -1)
            for values in (chars, link_density)
        ]
    return columns


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
