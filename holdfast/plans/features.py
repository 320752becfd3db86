"""Feature preprocessing jobs, fitted on the training history and applied to incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.values import is_missing
from holdfast.model import features
from holdfast.model.features import FeatureSpace
from holdfast.model.refits import feature_versions
from holdfast.operators import drift
from holdfast.operators.evaluation import univariate_auc
from holdfast.operators.medians import estimate_medians, impute_median, lower_medians
from holdfast.runtime.scratch import job_folder
from holdfast.schema import NUMERIC_FEATURES
from holdfast.sources.tables import Tables


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each category by its frequency in the training history."""
    return features.rank_categories(Tables(spark, data_dir).history())


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's three categorical features as indexes and one-hot strings."""
    tables = Tables(spark, data_dir)
    encoded = features.one_hot_encode_as_string(
        tables.records(), features.fit_categories(tables.history())
    )
    return encoded.select("msg_offset", *features.DERIVED_COLUMNS)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming categories absent from the training history and so unknown to the model."""
    tables = Tables(spark, data_dir)
    return features.find_unseen_categories(tables.records(), tables.history())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from the training history per batch and feature, to show when to refit."""
    tables = Tables(spark, data_dir)
    return drift.feature_drift(tables.records(), tables.history())


def median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with historical medians and count imputations per record."""
    tables = Tables(spark, data_dir)
    missing_count = sum(
        is_missing(F.col(field)).cast("int") for field in NUMERIC_FEATURES
    )
    numeric_features = tables.records().select(
        "msg_offset", *NUMERIC_FEATURES, missing_count.alias("filled_count")
    )
    return impute_median(numeric_features, lower_medians(tables.history()))


def median_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric feature over all incoming records in a single pass."""
    return estimate_medians(Tables(spark, data_dir).records())


def feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each record's feature vector as columns. Fitted preprocessing is saved and reused."""
    tables = Tables(spark, data_dir)
    features_path = job_folder(spark, output) / "features.json"
    if not features_path.exists():
        features.fit_features(tables.history()).save(features_path)
    feature_space = FeatureSpace.load(features_path)
    prepared = features.prepare_features(tables.records(), feature_space)
    return features.describe_vectors(
        prepared, feature_space, "msg_offset"
    ).withColumnsRenamed(
        {
            "subscription_type_slot": "subscription_slot",
            "contract_length_slot": "contract_slot",
        }
    )


def feature_refits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector layout and imputation values per model version as the history grows."""
    tables = Tables(spark, data_dir)
    return feature_versions(tables.history(), tables.records())


def field_auc_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's univariate AUC to check the training labels for signal."""
    return univariate_auc(Tables(spark, data_dir).history())
