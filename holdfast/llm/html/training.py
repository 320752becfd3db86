"""Train the extractor's boosted trees on examples with ``html`` and ``main_blocks`` columns.

Examples can be hand-labelled or come from two sources that need no annotation: corpus pages weakly
labelled by their semantic markup, and synthetic layouts that cover sites without such markup.
"""

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.documents import stratified_sample, text_or_empty
from holdfast.llm.html.dom import BOILERPLATE, Nodes, Trait
from holdfast.llm.html.extraction import BoostedTrees
from holdfast.llm.html.features import node_features
from holdfast.llm.html.layouts import made_up_page
from holdfast.llm.tasks import map_elements
from holdfast.model.trees import extract_trees
from holdfast.runtime.scratch import cached, materialize

WEAKLY_LABELLED_PAGES = 200
SYNTHETIC_PAGES = 2_000
TRAINING_NODES = 60_000
SEED = 42

_NODES_PER_PAGE = 30
_TRAINING_TASKS = 4


def sample_weakly_labelled_examples(
    pages: DataFrame, max_pages: int = WEAKLY_LABELLED_PAGES
) -> DataFrame:
    """Sample up to ``max_pages`` pages and return those with one ``article``, labelled from markup."""
    htmls = pages.select(
        "page_id", F.make_valid_utf8(text_or_empty("html")).alias("html")
    )
    sample = stratified_sample(
        htmls, F.xxhash64("page_id", "html"), F.lit("all"), max_pages
    )
    blocks = map_elements(F.col("html"), _extract_article_blocks, "array<string>")
    return sample.select("html", blocks.alias("main_blocks")).filter(
        F.size("main_blocks") > 0
    )


def generate_synthetic_examples(
    spark: SparkSession, count: int = SYNTHETIC_PAGES, first: int = 0
) -> DataFrame:
    """Generate ``count`` pages with random layouts, using consecutive seeds starting at ``first``."""
    page = map_elements(
        F.col("id"), made_up_page, "struct<html: string, main_blocks: array<string>>"
    )
    return spark.range(first, first + count).select(page.alias("page")).select("page.*")


def train_extractor(
    examples: DataFrame,
    max_nodes: int = TRAINING_NODES,
    n_trees: int = 16,
    depth: int = 6,
) -> BoostedTrees:
    """Fit boosted trees on at most ``max_nodes`` nodes to predict whether a node contains main text.

    The number of nodes sampled per page is capped so that long pages do not dominate training.
    """
    return_type = "array<struct<features: array<float>, label: double>>"
    example = F.struct(
        F.make_valid_utf8(text_or_empty("html")).alias("html"), "main_blocks"
    )
    labelled = examples.select(
        map_elements(example, _sample_labelled_nodes, return_type).alias("nodes")
    )
    nodes = materialize(labelled.select(F.inline("nodes")))
    if nodes.isEmpty():
        raise ValueError("There are no examples to learn from")
    sample = nodes.orderBy(F.xxhash64("features", "label")).limit(max_nodes)
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.5, minInstancesPerNode=10, seed=SEED
    )
    with cached(sample.repartition(_TRAINING_TASKS)) as train_df:
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
    return _to_boosted_trees(examples.sparkSession, model, depth)


def _extract_article_blocks(html: str) -> list[str]:
    nodes = Nodes([html])
    is_clean = nodes.above(nodes.have(BOILERPLATE) & ~nodes.have(Trait.HEADER)) == 0
    is_semantic_content = nodes.have(Trait.CONTENT_TAG) & is_clean
    is_innermost = is_semantic_content & (nodes.below(is_semantic_content) == 1)
    return (
        nodes.blocks(is_clean & (nodes.above(is_innermost) > 0))[0]
        if is_innermost.sum() == 1
        else []
    )


def _sample_labelled_nodes(example: dict) -> list[tuple[np.ndarray, float]]:
    nodes = Nodes([example["html"]])
    main_blocks = set(example["main_blocks"] or []) - {""}
    labels = nodes.below(np.array([text in main_blocks for text in nodes.texts])) > 0
    shuffled_nodes = 1 + np.random.default_rng(len(example["html"])).permutation(
        len(nodes) - 1
    )
    features = node_features(nodes)
    return [
        (features[node].tolist(), float(labels[node]))
        for node in shuffled_nodes[:_NODES_PER_PAGE]
    ]


def _to_boosted_trees(
    spark: SparkSession, model: GBTClassificationModel, depth: int
) -> BoostedTrees:
    shape = (model.getNumTrees, 2 ** (depth + 1))
    feature, left, right = np.zeros((3, *shape), np.int64)
    threshold, value = np.zeros((2, *shape))
    weights = model.treeWeights
    for tree_id, nodes in enumerate(extract_trees(spark, model)):
        for node_id, node in nodes.items():
            value[tree_id, node_id] = weights[tree_id] * node.prediction
            left[tree_id, node_id], right[tree_id, node_id] = (
                (node_id, node_id) if node.is_leaf else (node.left, node.right)
            )
            if not node.is_leaf:
                feature[tree_id, node_id], threshold[tree_id, node_id] = (
                    node.feature,
                    node.threshold,
                )
    return BoostedTrees(feature, threshold, left, right, value, depth)
