"""Scoring: impute numeric features, run the random forest, then apply business rule overrides."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.rules import DEFAULT_RULES, BusinessRules
from holdfast.functions.times import timestamp_literal, resolve_utc_time
from holdfast.model.features import FeatureSpace, drop_derived_columns, prepare_features
from holdfast.model.trees import (
    MAX_INLINED_NODES,
    Tree,
    forest_probability,
    extract_trees,
    load_trees,
)
from holdfast.operators.medians import impute_median
from holdfast.operators.rules import override_with_rules
from holdfast.runtime.folders import Folder
from holdfast.schema import STORED_COLUMNS

CHURN_THRESHOLD = 0.5


@dataclass
class ChurnModel:
    """Fitted preprocessing and a random forest. Without a forest, it always predicts no churn."""

    features: FeatureSpace
    forest: RandomForestClassificationModel | None = None
    _trees: list[Tree] | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def predict(self, df: DataFrame, *, inline: bool = True) -> DataFrame:
        """Impute numeric columns in place and add ``churn_probability``, for a batch or a stream.

        With ``inline=False``, MLlib scores even a small forest, which avoids extracting its trees.
        """
        df = drop_derived_columns(df).drop("churn_probability")
        if self.forest is None:
            result_df = impute_median(df, self.features.medians)
            probability = F.lit(0.0)
        elif inline and self._is_small():
            self._trees = self._trees or extract_trees(df.sparkSession, self.forest)
            result_df = impute_median(df, self.features.medians)
            probability = self._inlined
        else:
            result_df = self.forest.transform(prepare_features(df, self.features))
            probability = vector_to_array("probability")[1]
        return result_df.select(*df.columns, probability.alias("churn_probability"))

    def save(self, folder: Folder) -> None:
        self.features.save(folder / "features.json")
        if self.forest is not None:
            self.forest.write().save((folder / "forest").path)
            self._fetch_trees(folder)

    @classmethod
    def load(cls, folder: Folder) -> ChurnModel:
        forest_folder = folder / "forest"
        forest = (
            RandomForestClassificationModel.load(forest_folder.path)
            if forest_folder.exists()
            else None
        )
        model = cls(FeatureSpace.load(folder / "features.json"), forest)
        model._fetch_trees(folder)
        return model

    def _is_small(self) -> bool:
        return (
            self.forest is not None and self.forest.totalNumNodes <= MAX_INLINED_NODES
        )

    def _fetch_trees(self, folder: Folder) -> None:
        if self._trees is None and self._is_small():
            self._trees = load_trees(folder / "forest")

    @cached_property
    def _inlined(self) -> Column:
        return forest_probability(self._trees, self.features)


def score(
    df: DataFrame, model: ChurnModel, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``churn_probability``, ``model_class``, ``rule_class`` and ``churn_prediction``.

    Numeric columns are imputed first, so the rules and the prediction store receive medians
    instead of missing values.
    """
    model_class = (F.col("churn_probability") > CHURN_THRESHOLD).cast("int")
    return override_with_rules(
        model.predict(df).withColumn("model_class", model_class), rules
    )


def with_prediction_time(
    scored_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Set ``prediction_time`` to ``now``, truncated to whole seconds."""
    return scored_df.withColumn(
        "prediction_time",
        timestamp_literal(resolve_utc_time(now).replace(microsecond=0)),
    )


def to_prediction_rows(scored_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Convert scored records to the prediction store's schema."""
    return with_prediction_time(scored_df, now).select(*STORED_COLUMNS)
