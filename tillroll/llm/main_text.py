"""Extract the main text from web pages.

Boosted trees predict the log-odds that each DOM node contains main text. Used independently, these predictions could
keep a paragraph inside a dropped sidebar, or drop the container of a kept article. They are therefore decoded jointly
into the highest-scoring selection in which every selected node has a selected parent.
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillroll.llm.boosting import BoostedTrees, fit_trees
from tillroll.llm.dom import KIND_IDS, DomForest, parse_pages
from tillroll.llm.node_features import (
    extract_node_features,
    sum_over_ancestors,
    sum_over_subtree,
)
from tillroll.llm.practice_pages import generate_synthetic_pages
from tillroll.llm.tasks import with_text_columns

MAX_TRAINING_PAGES = 2500


def with_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add or replace ``text`` with the main content of each row's full-page ``html``, minus markup and boilerplate.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    document order with a newline; ``<br>`` also ends a block. Null or empty pages, and pages without main text, yield
    an empty string. Rows are processed independently without a shuffle, so ids may be null or duplicated.
    """
    extract = partial(extract_main_texts, model or default_extractor())
    return with_text_columns(
        pages,
        lambda html: [pa.array(extract(html.to_pylist()))],
        "text string",
        source="html",
    )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Fit on the ``max_pages`` rows with the lowest ``html`` hashes. ``dom.LABEL_ATTRIBUTE`` marks main text."""
    sample = (
        labelled_pages.select("html")
        .dropna()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    return _fit([row.html for row in sample.collect()])


@cache
def default_extractor() -> BoostedTrees:
    """Return the default model, trained on synthetic pages. Training runs once per process and takes a few seconds."""
    return _fit(generate_synthetic_pages(MAX_TRAINING_PAGES))


def extract_main_texts(model: BoostedTrees, pages: Sequence[str]) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = parse_pages(pages)
    keep_mask = decode(forest, model.log_odds(extract_node_features(forest)))
    page_index = np.cumsum(forest.parent == np.arange(len(keep_mask))) - 1
    blocks = [[] for _ in pages]
    for node in np.flatnonzero(keep_mask & (forest.kind == KIND_IDS["text"])).tolist():
        blocks[page_index[node]].append(forest.texts[node])
    return ["\n".join(texts) for texts in blocks]


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the tree-consistent node mask that maximises total log-odds, weighted by subtree text length.

    A bottom-up pass adds each child's positive gain to its parent. A top-down pass keeps a node if its gain is
    positive and its parent is kept. High-confidence paragraphs can thus override an uncertain parent, and vice versa.
    """
    gains = (log_odds * sum_over_subtree(forest, forest.chars)).tolist()
    for node, parent in reversed(list(enumerate(forest.parent.tolist()))):
        if parent != node and gains[node] > 0:
            gains[parent] += gains[node]
    return sum_over_ancestors(forest, np.array(gains) <= 0) == 0


def _fit(pages: Sequence[str]) -> BoostedTrees:
    forest = parse_pages(pages)
    if not forest.labelled_main.any():
        raise ValueError("no training page has any text that is marked as main text")
    labels = sum_over_subtree(forest, forest.labelled_main) > 0
    # Nodes inside boilerplate are numerous and similar, so downsample them to one in three.
    sample_mask = labels[forest.parent] | (np.arange(len(labels)) % 3 == 0)
    train_mask = sample_mask & (sum_over_subtree(forest, forest.chars) > 0)
    return fit_trees(
        extract_node_features(forest).compress(train_mask, axis=1), labels[train_mask]
    )
