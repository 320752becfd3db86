"""Customer-level risk scores and tiers, and segment-level risk ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.risk import (
    ranking_score,
    risk_band,
    risk_gauge,
    risk_score,
    risk_tier,
)
from holdfast.operators.kpis import summary_kpis
from holdfast.operators.ranking import top_k

CONTACT_LIST_LENGTH = 100


def with_risk(predictions: DataFrame) -> DataFrame:
    """Add each customer's ``risk_score`` and ``risk_tier``."""
    scored = predictions.withColumn("risk_score", risk_score())
    return scored.withColumn("risk_tier", risk_tier(F.col("risk_score")))


def tier_summary(predictions: DataFrame, *by: str) -> DataFrame:
    """Return the customer count, total spend and mean risk score per group and risk tier."""
    tiers = with_risk(predictions).groupBy(*by, "risk_tier")
    return tiers.agg(
        F.count("*").alias("customers"),
        F.sum("total_spend").alias("spend"),
        F.avg("risk_score").alias("avg_score"),
    )


def most_at_risk(
    predictions: DataFrame, *by: str, k: int = CONTACT_LIST_LENGTH
) -> DataFrame:
    """Return each group's top ``k`` predicted churners by risk score, ranked in ``place``."""
    churners = predictions.filter(F.col("churn_prediction") == 1)
    order = [F.desc("risk_score"), F.asc("customer_id")]
    return top_k(churners.withColumn("risk_score", ranking_score()), k, order, by)


def portfolio_risk(predictions: DataFrame, *by: str) -> DataFrame:
    """Rate each group's risk using the rounded churn rate shown on the dashboard."""
    rate = F.col("churn_rate")
    return summary_kpis(predictions, *by).select(
        *by,
        "total_customers",
        rate,
        risk_band(rate).alias("risk_band"),
        risk_gauge(rate).alias("gauge"),
    )
