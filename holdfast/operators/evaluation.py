"""Evaluation of scores and predictions against observed churn labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import month_start
from holdfast.functions.values import has_binary_label, is_missing
from holdfast.operators.frames import literal_df, unpivot_fields
from holdfast.operators.joins import fits_broadcast, prefilter_by_keys
from holdfast.operators.labels import latest_outcomes
from holdfast.operators.ranking import running_totals
from holdfast.schema import NUMERIC_FEATURES


def with_latest_labels(predictions: DataFrame, records: DataFrame) -> DataFrame:
    """Add each customer's latest ``churn`` label, or null. The join key is unique on both sides."""
    return predictions.join(latest_outcomes(records), "customer_id", "left")


def area_under_roc(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` of ``score_col`` per group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. It is null unless both classes are present. Pairs are counted without
    being materialized.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts = _count_labels_by_score(df, score_col, by)
    ranked = running_totals(
        counts, [F.col(score_col)], {"negatives_so_far": negatives}, by
    )
    u_statistic = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked.groupBy(*by).agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.try_divide(u_statistic, total_pairs).alias("auc"),
    )


def roc_curve(df: DataFrame, score_col: str) -> DataFrame:
    """Compute true and false positive counts and rates at or above each distinct score."""
    counts = {
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    curve = running_totals(
        _count_labels_by_score(df, score_col), [F.desc(score_col)], counts
    )
    positives, negatives = (
        curve.agg(F.sum(count)).scalar() for count in counts.values()
    )
    return curve.select(
        score_col,
        *counts,
        F.try_divide("true_positives", positives).alias("true_positive_rate"),
        F.try_divide("false_positives", negatives).alias("false_positive_rate"),
    )


def univariate_auc(
    records: DataFrame, fields: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the AUC of each numeric field used alone as a score. Near 0.5 is uninformative."""
    values = unpivot_fields(records, fields, keep=["churn"]).filter(
        ~is_missing(F.col("value"))
    )
    all_fields = literal_df(
        records.sparkSession, [(name,) for name in fields], "field string"
    )
    auc_by_field = area_under_roc(values, "value", by=["field"])
    return all_fields.join(auc_by_field, "field", "left").fillna(
        {"positives": 0, "negatives": 0}
    )


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability to the churn rate per ``churn_probability`` bin."""
    bin_index = F.least(
        F.floor(F.col("churn_probability") * num_bins), F.lit(num_bins - 1)
    )
    return (
        scored.filter(has_binary_label())
        .groupBy((bin_index / num_bins).alias("probability_from"))
        .agg(
            F.count("*").alias("labeled"),
            F.avg("churn_probability").alias("mean_probability"),
            F.avg("churn").alias("churned_share"),
        )
    )


def monthly_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix per prediction month from `with_latest_labels` output."""
    predicted = F.col("churn_prediction") == 1
    actual = F.col("churn") == 1
    return predictions.groupBy(
        month_start(F.col("prediction_time")).alias("month_start")
    ).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("churn").isNull()).alias("no_outcome"),
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
    )


def label_agreement(records: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count each batch's ``labeled`` records, those ``matched`` in the store and those ``agreed``.

    Records are pre-aggregated by customer, so a hot key contributes only a few rows to the join.
    """
    labeled = has_binary_label()
    customer_id = F.when(labeled, F.col("customer_id")).alias("customer_id")
    grouped = records.groupBy(
        "batch_no", customer_id, F.when(labeled, F.col("churn")).alias("churn")
    )
    labeled_ids = records.filter(labeled).select("customer_id")
    lookup = predictions.select("customer_id", "churn_prediction")
    lookup = prefilter_by_keys(
        lookup, labeled_ids, "customer_id", small=fits_broadcast(labeled_ids)
    )
    conditions = {
        "labeled": F.col("churn").isNotNull(),
        "matched": F.col("churn_prediction").isNotNull(),
        "agreed": F.col("churn") == F.col("churn_prediction"),
    }
    totals = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        grouped.count()
        .join(lookup, "customer_id", "left")
        .groupBy("batch_no")
        .agg(*totals)
    )


def _count_labels_by_score(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    churn = F.col("churn")
    return (
        df.filter(has_binary_label())
        .groupBy(*by, score_col)
        .agg(
            F.count_if(churn == 1).alias("positives"),
            F.count_if(churn == 0).alias("negatives"),
        )
    )
