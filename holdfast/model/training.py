"""Random forest training and holdout evaluation.

Input rows need a ``row_id``, as in the history table, which determines their train/test assignment.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.functions.values import has_binary_label
from holdfast.model.features import FeatureSpace, fit_features, prepare_features
from holdfast.model.scoring import ChurnModel
from holdfast.operators.sampling import in_test_set
from holdfast.runtime.scratch import cached
from holdfast.runtime.session import run_concurrently
from holdfast.schema import FEATURE_FIELDS

# The partition count affects bagging, so it is derived from the row count alone. Small datasets
# are split into a few small partitions to keep the cores of a single machine busy.
ROWS_PER_TASK = 500_000
_SMALL_DATASET_TASKS = 8
_SMALL_DATASET_ROWS_PER_TASK = 10_000

# Declaring both classes saves MLlib a pass, and keeps two probabilities if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Defaults are small so retraining blocks the stream only briefly."""

    trees: int = 8
    max_depth: int = 4
    max_bins: int = 32
    min_leaf_rows: int = 5
    seed: int = DEFAULT_SEED


DEFAULT_FOREST = ForestSettings()


class SplitSizes(NamedTuple):
    """Row counts for the full history and its labeled train and test splits."""

    history_rows: int
    train_rows: int
    test_rows: int

    @property
    def labeled(self) -> int:
        return self.train_rows + self.test_rows


class TrainingResult(NamedTuple):
    """A newly trained model and the row counts of its dataset."""

    model: ChurnModel
    sizes: SplitSizes


def train_classifier(
    history: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> TrainingResult:
    """Fit the preprocessing on all rows and the forest on the training split."""
    features, sizes = fit_and_split(history)
    with training_vectors(
        get_training_split(history), features, sizes.train_rows
    ) as vectors:
        return TrainingResult(
            ChurnModel(features, fit_forest(vectors, settings)), sizes
        )


def fallback_model(df: DataFrame) -> ChurnModel:
    """Build a cold-start model for when no labels are available.

    It imputes missing values and always predicts 0, so the business rules decide the outcome.
    """
    return ChurnModel(fit_features(df))


def holdout_auc(model: ChurnModel, history: DataFrame) -> float | None:
    """Return the test AUC before rule overrides, or None if the forest or a class is missing."""
    if model.forest is None:
        return None
    test_df = history.filter(has_binary_label() & in_test_set())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="churn", numBins=0
    )
    auc, has_both_classes = run_concurrently(
        history.sparkSession,
        lambda: evaluator.evaluate(model.predict(test_df, inline=False)),
        lambda: not any(
            test_df.filter(F.col("churn") == label).isEmpty() for label in (0, 1)
        ),
    )
    return auc if has_both_classes else None


def fit_and_split(history: DataFrame) -> tuple[FeatureSpace, SplitSizes]:
    """Fit the preprocessing and compute the split sizes concurrently, ahead of training."""
    features, sizes = run_concurrently(
        history.sparkSession,
        lambda: fit_features(history),
        lambda: split_sizes(history),
    )
    return features, sizes


def get_training_split(history: DataFrame) -> DataFrame:
    """Return the labeled rows that are not in the test set."""
    return history.filter(has_binary_label() & ~in_test_set())


def split_sizes(history: DataFrame) -> SplitSizes:
    """Count the total, train and test rows in one scan."""
    is_labeled = has_binary_label()
    is_test = in_test_set()
    counts = history.agg(
        F.count("*"),
        F.count_if(is_labeled & ~is_test),
        F.count_if(is_labeled & is_test),
    )
    return SplitSizes(*counts.first())


@contextmanager
def training_vectors(
    rows: DataFrame, features: FeatureSpace, row_count: int
) -> Iterator[DataFrame | None]:
    """Yield labeled vectors, cached for MLlib's repeated passes, or None if there are no rows.

    Rows are repartitioned and sorted by ``row_id`` so that the model is reproducible regardless of
    the input file layout.
    """
    if row_count == 0:
        yield None
        return
    min_partitions = min(
        math.ceil(row_count / _SMALL_DATASET_ROWS_PER_TASK), _SMALL_DATASET_TASKS
    )
    num_partitions = max(min_partitions, math.ceil(row_count / ROWS_PER_TASK))
    inputs = rows.select("row_id", "churn", *FEATURE_FIELDS)
    sorted_df = inputs.repartition(num_partitions, "row_id").sortWithinPartitions(
        *inputs.columns
    )
    label = (
        F.col("churn").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    with cached(
        prepare_features(sorted_df, features).select("features", label)
    ) as vectors:
        yield vectors


def fit_forest(
    vectors: DataFrame | None, settings: ForestSettings = DEFAULT_FOREST
) -> RandomForestClassificationModel | None:
    """Fit a forest on the result of `training_vectors`. The model outputs only ``probability``."""
    if vectors is None:
        return None
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    return classifier.fit(vectors).setRawPredictionCol("").setPredictionCol("")
