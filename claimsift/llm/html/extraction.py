"""Extract the main text of HTML pages, removing menus, sidebars, notices, adverts, forms and comments.

Boosted trees predict each node's log-odds of containing article text. Each page is then decoded jointly
by choosing the most likely set of nodes in which no node is kept without its parent. As a result, a
high-scoring paragraph is removed when its comment section is, and a low-confidence wrapper does not
cause the article inside it to be dropped.

Pages are processed independently without a shuffle, so duplicate rows and null ids need no special
handling. A page that is null, empty or has no article yields an empty string.
Texts are never truncated. Empty input yields an empty result, and other columns are preserved
unless their names collide with an output column.
"""

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.randomness import DEFAULT_SEED, uniform
from claimsift.llm.arrays import iter_batch_slices
from claimsift.llm.html.dom import parse
from claimsift.llm.html.examples import generate_training_examples
from claimsift.llm.html.features import Forest, node_features
from claimsift.llm.html.trees import BoostedTrees

MAX_TRAINING_PAGES = 300
MAX_TRAINING_PAGE_BYTES = 200_000
NUM_SYNTHETIC_LAYOUTS = 900
TREES, DEPTH = 60, 6


class MainTextExtractor(NamedTuple):
    model: BoostedTrees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_training_pages: int = MAX_TRAINING_PAGES,
        max_training_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
        seed: int = DEFAULT_SEED,
    ) -> "MainTextExtractor":
        """Train on a hash-based sample of distinct ``html`` values, limited by page count and page size."""
        sample_fraction = 4 * max_training_pages / max(pages.count(), 1)
        sample = (
            pages.select(uniform(seed, "training pages", "html").alias("draw"), "html")
            .filter(
                (F.col("draw") < sample_fraction)
                & (F.octet_length("html") <= max_training_page_bytes)
            )
            .distinct()
            .orderBy("draw")
            .limit(max_training_pages)
        )
        dom_trees, labels = zip(
            *generate_training_examples(
                [row.html for row in sample.collect()], NUM_SYNTHETIC_LAYOUTS, seed
            )
        )
        forest = Forest(dom_trees)
        contains_article_text = forest.below(np.concatenate(labels)) > 0
        return cls(
            BoostedTrees.fit(
                node_features(forest), contains_article_text, TREES, DEPTH, seed
            )
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the article's blocks in document order, separated by blank lines."""
        model = self.model

        @F.arrow_udf("string")
        def main_text(html: pa.Array) -> pa.Array:
            texts = [
                text
                for batch_slice in iter_batch_slices(html)
                for text in _extract_main_texts(model, html[batch_slice].to_pylist())
            ]
            return pa.array(texts, pa.string())

        return pages.withColumn("text", main_text("html"))


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds while including every root and every kept node's parent."""
    subtree_scores = log_odds.copy()
    for level in reversed(forest.levels):
        np.add.at(
            subtree_scores, forest.parent[level], np.maximum(subtree_scores[level], 0)
        )
    return forest.above((subtree_scores <= 0) & (forest.depth > 0)) == 0


def _extract_main_texts(model: BoostedTrees, pages: list[str | None]) -> list[str]:
    forest = Forest([parse(page) for page in pages])
    keep_mask = decode(forest, model.log_odds(node_features(forest)))
    page_blocks = [[] for _ in pages]
    for page_index, node in compress(
        zip(forest.page.tolist(), forest.nodes), keep_mask.tolist()
    ):
        if node.text:
            page_blocks[page_index].append(node.text)
    return ["\n\n".join(blocks) for blocks in page_blocks]
