"""Jobs for churn model training, batch scoring and evaluation."""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.values import has_binary_label
from holdfast.model import studies
from holdfast.model.explanations import explain_scores
from holdfast.model.features import count_categories
from holdfast.model.registry import ModelRegistry
from holdfast.model.scoring import score, to_prediction_rows
from holdfast.model.training import train_classifier
from holdfast.operators import rules
from holdfast.operators.evaluation import calibration
from holdfast.operators.frames import literal_df
from holdfast.operators.sampling import BOUNDED_TRAINING, with_row_id
from holdfast.plans.common import SCORING_CLOCK
from holdfast.runtime.scratch import job_folder, materialize
from holdfast.schema import NUMERIC_FEATURES
from holdfast.sources.store import PredictionStore
from holdfast.sources.tables import Tables

SCORE_COLUMNS = ("rule_class", "churn_probability", "churn_prediction")


def forest_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the history, save the model, and return the split sizes and holdout AUC.

    No model is trained if the history has no rows with a binary label.
    """
    history_df = Tables(spark, data_dir).history()
    schema = "labeled bigint, train_rows bigint, test_rows bigint, feature_count int, auc double"
    if history_df.filter(has_binary_label()).isEmpty():
        feature_count = len(NUMERIC_FEATURES) + count_categories(history_df).count()
        return literal_df(spark, [(0, 0, 0, feature_count, None)], schema)

    training = train_classifier(history_df)
    registry = ModelRegistry(spark, job_folder(spark, output))
    version = registry.register(training, history_df)
    sizes = training.sizes
    registry.promote(version)
    report = (
        sizes.labeled,
        sizes.train_rows,
        sizes.test_rows,
        version.feature_count,
        version.auc,
    )
    return literal_df(spark, [report], schema)


def records_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming records with a model trained on the history, then apply rule overrides."""
    tables = Tables(spark, data_dir)
    scored_df = score(tables.records(), train_classifier(tables.history()).model)
    return scored_df.select("msg_offset", "customer_id", "churn", *SCORE_COLUMNS)


def store_rescore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = SCORING_CLOCK,
) -> DataFrame:
    """Rescore the store with a new model, write it, and return each customer's old and new class."""
    tables = Tables(spark, data_dir)
    stored_df = tables.predictions().withColumnRenamed("churn_prediction", "old_class")
    scored_df = materialize(score(stored_df, train_classifier(tables.history()).model))
    PredictionStore(spark, job_folder(spark, output)).replace(
        to_prediction_rows(scored_df, clock)
    )
    classes_df = scored_df.select("customer_id", "old_class", *SCORE_COLUMNS)
    return classes_df.withColumnRenamed("churn_prediction", "new_class")


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deciding rule and feature contributions for each stored customer."""
    tables = Tables(spark, data_dir)
    return explain_scores(
        tables.predictions(), train_classifier(tables.history()).model
    )


def rules_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model accuracy with and without rule overrides."""
    tables = Tables(spark, data_dir)
    return rules.rules_effect(
        score(tables.records(), train_classifier(tables.history()).model)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate model calibration for each probability bin."""
    tables = Tables(spark, data_dir)
    return calibration(
        train_classifier(tables.history()).model.predict(tables.records())
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importance for each of its ten input fields."""
    model = train_classifier(Tables(spark, data_dir).history()).model
    return studies.field_importance(spark, model)


def forest_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the default random forest with larger ones and save the best model."""
    trials_df, best_model = studies.tune_forest(Tables(spark, data_dir).history())
    best_model.save(job_folder(spark, output) / "best_model")
    return trials_df


def training_cap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUC at each training size cap with the AUC using all labeled records."""
    records_df = with_row_id(Tables(spark, data_dir).records())
    return studies.learning_curve(
        records_df, [studies.NO_CAP, *astuple(BOUNDED_TRAINING)]
    )
