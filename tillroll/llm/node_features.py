"""DOM node features for the main text extractor. None depend on the language or wording of longer texts."""

import numpy as np

from tillroll.llm.dom import HINT_FLAGS, KIND_IDS, DomForest

_BOILERPLATE_MASK = sum(HINT_FLAGS.values()) - HINT_FLAGS["content"]
_TEXT_BLOCK_KINDS = [KIND_IDS[name] for name in ("headline", "heading", "paragraph")]


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return a (features, nodes) matrix of tag, attribute token, subtree density, depth, sibling and position data."""
    stats = _SubtreeStats(forest)
    nodes = np.arange(len(forest.parent))
    parent = forest.parent
    node_features = [
        *(forest.kind == kind for kind in KIND_IDS.values()),
        *(forest.hints & hint != 0 for hint in HINT_FLAGS.values()),
        *stats.describe(nodes),
        stats.depth,
        stats.in_boilerplate,
        sum_over_ancestors(forest, stats.named_content),
        sum_over_ancestors(forest, forest.kind == KIND_IDS["article"]),
        sum_over_ancestors(forest, forest.hints & HINT_FLAGS["comments"] != 0),
    ]
    features = [
        *node_features,
        *stats.describe(parent),
        *_sibling_features(forest, stats),
        *_main_block_features(forest, stats),
    ]
    return np.array(features, np.float32)


def sum_over_subtree(forest: DomForest, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node and its descendants."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[forest.end] - prefix_sums[:-1]


def sum_over_ancestors(forest: DomForest, values: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` over each node and its ancestors."""
    deltas = np.append(values, 0).astype(np.int64)
    np.subtract.at(deltas, forest.end, deltas[:-1].copy())
    return np.cumsum(deltas[:-1])


class _SubtreeStats:
    """Aggregate statistics for each node's subtree."""

    def __init__(self, forest: DomForest):
        nodes = np.arange(len(forest.parent))
        is_text = forest.kind == KIND_IDS["text"]
        self._forest = forest
        self.root = np.maximum.accumulate(np.where(forest.parent == nodes, nodes, 0))
        self.depth = sum_over_ancestors(forest, np.ones_like(nodes))
        self.chars = sum_over_subtree(forest, forest.chars)
        self.n_texts = sum_over_subtree(forest, is_text)
        self.texts_before = np.cumsum(is_text) - is_text
        self.share = _ratio(self.chars, self.chars[self.root])
        self.link_density = _ratio(
            sum_over_subtree(forest, forest.link_chars), self.chars
        )
        self.is_headline = (forest.kind == KIND_IDS["headline"]) & (self.chars > 0)
        self.headlines = sum_over_subtree(forest, self.is_headline)

        self._named_boilerplate = forest.hints & _BOILERPLATE_MASK != 0
        self.named_content = forest.hints == HINT_FLAGS["content"]
        self._mains = sum_over_subtree(forest, forest.kind == KIND_IDS["main"])
        # A hint like "sidebar-layout" on a wrapper of the headline or the whole page says nothing about its contents.
        wraps_page = (self.headlines + self._mains > 0) | (self.share == 1)
        self.in_boilerplate = sum_over_ancestors(
            forest, self._named_boilerplate & ~wraps_page
        )

        self._link_texts = _ratio(
            sum_over_subtree(forest, 2 * forest.link_chars > forest.chars), self.n_texts
        )
        self._controls = sum_over_subtree(forest, forest.controls)
        self._contents = sum_over_subtree(forest, self.named_content)
        self._boxes = _ratio(
            sum_over_subtree(forest, forest.kind == KIND_IDS["box"]), self.n_texts
        )
        is_boilerplate_caption = np.append(
            forest.caption[is_text] & _BOILERPLATE_MASK != 0, False
        )
        self._captioned = is_boilerplate_caption[self.texts_before] & (self.n_texts > 0)

    def describe(self, nodes: np.ndarray) -> list[np.ndarray]:
        chars = self.chars[nodes]
        density = [
            chars,
            _ratio(chars, self.n_texts[nodes]),
            chars / (self._forest.end[nodes] - nodes),
        ]
        totals = (
            self.n_texts,
            self.share,
            self.link_density,
            self._link_texts,
            self._controls,
            self._boxes,
        )
        indicators = (
            self.headlines,
            self._mains,
            self._contents,
            self._named_boilerplate,
            self._captioned,
        )
        return [*density, *(metric[nodes] for metric in (*totals, *indicators))]


def _sibling_features(forest: DomForest, stats: _SubtreeStats) -> list[np.ndarray]:
    nodes = np.arange(len(forest.parent))
    parent = forest.parent
    has_next = (forest.end < forest.end[parent]) & (nodes != parent)
    next_sibling = np.where(has_next, forest.end, nodes)
    prev_sibling = nodes.copy()
    prev_sibling[next_sibling[has_next]] = nodes[has_next]
    n_siblings = np.bincount(parent[nodes != parent], minlength=len(nodes))[parent]
    parent_kind_key = parent * len(KIND_IDS) + forest.kind
    features = [
        n_siblings,
        np.bincount(parent_kind_key)[parent_kind_key],
        _ratio(stats.chars, stats.chars[parent]),
        _ratio(stats.chars[parent], n_siblings),
    ]
    for sibling in (prev_sibling, next_sibling):
        metrics = (forest.kind, stats.chars, stats.link_density)
        features += [
            np.where(sibling == nodes, -1, metric[sibling]) for metric in metrics
        ]
    return features


def _main_block_features(forest: DomForest, stats: _SubtreeStats) -> list[np.ndarray]:
    """Describe each node's position relative to the estimated main block, and its branch off the path to that block."""
    nodes = np.arange(len(forest.parent))
    main_block = _find_main_block(forest, stats)
    contains_main = (nodes <= main_block) & (main_block < forest.end)
    branch = sum_over_ancestors(
        forest, nodes * (~contains_main & contains_main[forest.parent])
    )
    branch = np.where(contains_main, nodes, branch)
    branch_parent = forest.parent[branch]
    texts_before = stats.texts_before
    main_text_end = stats.texts_before[main_block] + stats.n_texts[main_block]
    in_article = sum_over_ancestors(forest, forest.kind == KIND_IDS["article"]) > 0
    cumulative_headlines = np.cumsum(stats.is_headline)
    return [
        contains_main,
        (main_block < nodes) & (nodes < forest.end[main_block]),
        np.maximum(
            texts_before[main_block] - texts_before[branch] - stats.n_texts[branch], -1
        ),
        np.maximum(texts_before[branch] - main_text_end, -1),
        cumulative_headlines[forest.end - 1]
        - cumulative_headlines[forest.end[main_block] - 1],
        stats.depth[main_block] - stats.depth[branch_parent],
        stats.depth - stats.depth[branch],
        (forest.kind[branch] == forest.kind[main_block])
        & (forest.hints[branch] == forest.hints[main_block]),
        forest.kind[branch],
        in_article[branch_parent],
        in_article[main_block] & ~in_article[branch_parent],
        stats.named_content[branch_parent],
        stats.share[branch_parent],
        stats.headlines[branch_parent],
        stats.headlines[main_block],
        stats.share[main_block],
        *stats.describe(branch),
    ]


def _find_main_block(forest: DomForest, stats: _SubtreeStats) -> np.ndarray:
    """For each node, return the block on its page that directly holds the most non-link text, weighted by context."""
    parent = forest.parent
    is_text_block = np.isin(forest.kind, _TEXT_BLOCK_KINDS) | (
        (stats.n_texts == 1) & (forest.hints == 0)
    )
    container = np.where(is_text_block[parent], parent[parent], parent)
    text_weight = (forest.chars - forest.link_chars) * np.where(
        stats.in_boilerplate > 0, 0.001, 1
    )
    has_headline = np.bincount(parent[stats.is_headline], minlength=len(parent)) > 0
    in_content = sum_over_ancestors(forest, stats.named_content) > 0
    score = (
        np.bincount(container, text_weight, len(parent))
        * (1 + 3 * (has_headline | has_headline[parent]))
        * (1 + in_content)
    )
    ranked_nodes = np.lexsort((-score, stats.root))
    return ranked_nodes[stats.root]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
