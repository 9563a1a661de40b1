"""Train a DOM node classifier and use it to extract the main text of web pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tableferry.llm.batches import with_batch_columns, map_slices, text_of
from tableferry.llm.html.boosting import Tree, fit_boosted_trees
from tableferry.llm.html.dom import parse
from tableferry.llm.html.features import Forest, node_features
from tableferry.llm.html.layouts import MAIN_LETTER, generate_page
from tableferry.llm.words import to_object_array, matrix_to_list_array

_EXAMPLE_SCHEMA = "features array<float>, main boolean"


@dataclass(frozen=True)
class Extractor:
    """A tree ensemble that predicts the log-odds that a node's subtree contains main text."""

    trees: Sequence[Tree]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the main text of ``html``, adding or replacing ``text`` and ``n_blocks``.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined by a blank line. Malformed HTML is parsed leniently, with no length or depth limit.
        Null, empty and boilerplate-only pages give an empty string. Rows are processed independently,
        so duplicates and nulls in other columns pass through, and nothing is shuffled.
        """
        return with_batch_columns(
            pages, [text_of("html")], self._extract, "text string, n_blocks long"
        )

    def _extract(self, pages: pa.RecordBatch) -> list:
        forest = Forest([parse(html) for html in to_object_array(pages["text"])])
        features = node_features(forest)
        selected = decode(forest, sum(tree.predict(features) for tree in self.trees))
        leaves = np.flatnonzero(selected & (forest.chars > 0))
        blocks = [forest.nodes[leaf].text for leaf in leaves]
        bounds = leaves.searchsorted(forest.bounds)
        texts = ["\n\n".join(blocks[start:stop]) for start, stop in pairwise(bounds)]
        return [texts, np.diff(bounds)]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node selection that satisfies the tree constraints.

    If a node is selected, so are its parent and at least one of its children, if any. A bottom-up
    pass computes the best score for selecting each node, and a top-down pass makes the selection.
    """
    scores = log_odds.astype(float)
    best_child_score = np.full(len(log_odds), -np.inf)
    for level in reversed(forest.levels):
        parents = forest.parent[level]
        np.add.at(scores, parents, np.maximum(scores[level], 0))
        np.maximum.at(best_child_score, parents, scores[level])
        parents = np.unique(parents)
        scores[parents] += np.minimum(best_child_score[parents], 0)
    selected = scores > 0
    for level in forest.levels:
        parents = forest.parent[level]
        selected[level] = selected[parents] & (
            selected[level] | (scores[level] == best_child_score[parents])
        )
    return selected


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = 300,
    sample_nodes: int = 10_000,
    synthetic_pages: int = 2400,
) -> Extractor:
    """Train an extractor on a sample of ``pages`` plus synthetic pages; no labels are needed.

    About ``sample_pages`` pages are sampled by a hash of their ``html``. They contribute at most
    ``sample_nodes`` nodes, weakly labelled from unambiguous semantic markup. The ``synthetic_pages``
    generated layouts cover the cases those labels miss, and are sufficient if the table is empty.
    """
    spark = pages.sparkSession
    stride = max(1, pages.count() // sample_pages)
    sample = pages.filter(pmod(xxhash64("html"), lit(stride)) == 0).select(
        text_of("html")
    )
    labelled = map_slices(
        sample.distinct(), _extract_weakly_labelled_examples, _EXAMPLE_SCHEMA
    )
    labelled = labelled.orderBy(xxhash64("features"), "main").limit(sample_nodes)
    synthetic = map_slices(
        spark.range(synthetic_pages, numPartitions=4),
        _generate_synthetic_examples,
        _EXAMPLE_SCHEMA,
    )
    examples = synthetic.union(labelled).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    return Extractor(
        fit_boosted_trees(np.ascontiguousarray(features.T), examples["main"].to_numpy())
    )


def _generate_synthetic_examples(seeds: pa.RecordBatch) -> list:
    forest = Forest([parse(generate_page(seed)) for seed in seeds["id"].to_pylist()])
    is_main = (
        forest.subtree_sum([MAIN_LETTER in node.text for node in forest.nodes]) > 0
    )
    return [matrix_to_list_array(node_features(forest).T), is_main]


def _extract_weakly_labelled_examples(pages: pa.RecordBatch) -> list:
    """Label plain prose in a page's only article as main text, and aside/footer/nav as boilerplate."""
    forest = Forest([parse(html) for html in to_object_array(pages["text"])])
    is_article = forest.has_tag(["article"])
    has_boilerplate_tag = forest.has_tag(["aside", "footer", "nav"])
    is_boilerplate = has_boilerplate_tag[forest.nearest(has_boilerplate_tag)]
    is_unnamed = np.array([not node.names for node in forest.nodes], bool)
    is_prose = (
        forest.has_tag(["h1", "p"])
        & is_unnamed
        & is_article[forest.parent]
        & ~is_boilerplate
    )
    is_main = (
        forest.subtree_sum(
            is_prose & (forest.subtree_sum(is_article)[forest.root] == 1)
        )
        > 0
    )
    has_label = is_main | is_boilerplate
    return [
        matrix_to_list_array(node_features(forest).T[has_label]),
        is_main[has_label],
    ]
