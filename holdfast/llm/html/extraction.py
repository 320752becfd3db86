"""Main-text extraction: score each DOM node with boosted trees, then select the best subtree."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import text_or_empty
from holdfast.llm.html.dom import Nodes
from holdfast.llm.html.features import node_features
from holdfast.llm.tasks import map_batches, slice_by_size

_HTML_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as arrays of shape (n_trees, n_nodes). Leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each DOM node's raw score: positive predicts main text, negative predicts none."""
        rows = np.arange(len(features))
        scores = np.zeros(len(features))
        for feature, threshold, left, right, value in zip(
            self.feature, self.threshold, self.left, self.right, self.value, strict=True
        ):
            node_ids = np.zeros_like(rows)
            for _ in range(self.depth):
                node_ids = np.where(
                    features[rows, feature[node_ids]] <= threshold[node_ids],
                    left[node_ids],
                    right[node_ids],
                )
            scores += value[node_ids]
        return scores


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Extract the main text from ``html``, adding ``blocks`` and their space-joined ``text``.

    Character references are decoded and whitespace is collapsed to single spaces. Null, empty and
    boilerplate-only pages produce no blocks and empty text. Malformed or truncated markup is parsed
    on a best-effort basis, with no length or depth limit. Nodes with zero net margin are dropped.
    Rows are processed independently, so duplicates are preserved and empty input returns no rows.
    Does not shuffle.
    """

    def extract_blocks(htmls: pa.Array) -> Iterator[pa.Array]:
        for batch in slice_by_size(htmls, pc.binary_length(htmls), _HTML_BATCH_SIZE):
            nodes = Nodes(batch.to_pylist())
            selected = decode(
                nodes.parent.tolist(), trees.margins(node_features(nodes)).tolist()
            )
            yield pa.array(nodes.blocks(np.array(selected)), pa.list_(pa.string()))

    blocks = map_batches(
        F.make_valid_utf8(text_or_empty("html")), extract_blocks, "array<string>"
    )
    return pages.withColumn("blocks", blocks).withColumn(
        "text", F.array_join("blocks", " ")
    )


def decode(parents: list[int], margins: list[float]) -> list[bool]:
    """Select the nodes that maximize total margin, where selecting a node requires its parent.

    High-scoring paragraphs can therefore outweigh a low-scoring wrapper, while rejecting a sidebar
    also drops the text inside it. Parents must precede their children. A root is its own parent
    and is always selected.
    """
    gains = list(margins)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        selected.append(parent == node or selected[parent] and gains[node] > 0)
    return selected
