"""Jobs that score churn risk and evaluate stored predictions against actual outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.risk import ranking_score, risk_score
from holdfast.operators import evaluation, risk
from holdfast.plans.common import REPORT_CLOCK, recent_predictions
from holdfast.sources.tables import Tables


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and tier for each stored customer."""
    scored_df = risk.with_risk(Tables(spark, data_dir).predictions())
    return scored_df.select("customer_id", "risk_score", "risk_tier")


def risk_tier_summary(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_CLOCK
) -> DataFrame:
    """Aggregate the last 30 days' customer count and spend by subscription type and risk tier."""
    return risk.tier_summary(
        recent_predictions(spark, data_dir, clock), "subscription_type"
    )


def risk_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk customers per subscription type for retention outreach."""
    top_df = risk.most_at_risk(
        Tables(spark, data_dir).predictions(), "subscription_type"
    )
    return top_df.select(
        "subscription_type", "place", "customer_id", "risk_score", "total_spend"
    )


def portfolio_risk(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_CLOCK
) -> DataFrame:
    """Compute the risk rating by subscription type and contract length for the last 30 days."""
    recent_df = recent_predictions(spark, data_dir, clock)
    return risk.portfolio_risk(recent_df, "subscription_type", "contract_length")


def risk_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the risk scores against actual churn, per subscription type."""
    scored_df = _with_outcomes(Tables(spark, data_dir)).withColumn(
        "score", ranking_score()
    )
    return evaluation.area_under_roc(scored_df, "score", by=["subscription_type"])


def risk_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the risk scores, for choosing an outreach threshold."""
    score_millionths = F.round(risk_score() * 1_000_000).cast("long")
    scored_df = _with_outcomes(Tables(spark, data_dir)).withColumn(
        "score_millionths", score_millionths
    )
    return evaluation.roc_curve(scored_df, "score_millionths")


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix per prediction month, using each customer's latest label."""
    return evaluation.monthly_confusion_matrix(_with_outcomes(Tables(spark, data_dir)))


def _with_outcomes(tables: Tables) -> DataFrame:
    return evaluation.with_latest_labels(tables.predictions(), tables.records())
