"""Churn risk scores and ratings for individual customers and customer segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A predicted churner starts at the base score, and each factor adds at most its weight. The tenure
# contribution decreases with tenure and the others increase, each saturating at its scale.
BASE_SCORE = 0.7
TENURE_WEIGHT, TENURE_SCALE = 0.1, 36
INCREASING_RISK_FACTORS = {
    "total_spend": (0.1, 1000),
    "support_calls": (0.05, 5),
    "payment_delay": (0.05, 30),
}

# Exclusive lower bound of each tier and band.
TIER_BOUNDS = {"High Risk": 0.7, "Medium Risk": 0.3}
BAND_BOUNDS = {"high": 20, "medium": 10}

_RANKING_DECIMALS = 9


def risk_score() -> Column:
    """Return about 0.7 to 1 for predicted churners, otherwise 0. Null inputs are treated as 0."""
    tenure_factor = F.greatest(F.lit(0.0), 1 - _zero_if_null("tenure") / TENURE_SCALE)
    score = BASE_SCORE + TENURE_WEIGHT * tenure_factor
    for field, (weight, scale) in INCREASING_RISK_FACTORS.items():
        score += weight * F.least(F.lit(1.0), _zero_if_null(field) / scale)
    return F.when(F.col("churn_prediction") == 1, score).otherwise(0.0)


def ranking_score() -> Column:
    """Round the risk score so that floating-point error does not break ties."""
    return F.round(risk_score(), _RANKING_DECIMALS)


def risk_tier(score: Column) -> Column:
    """Map a customer's risk score to the tier shown in the listing."""
    return _classify_by_thresholds(score, TIER_BOUNDS, "Low Risk")


def risk_band(churn_rate: Column) -> Column:
    """Map a segment's churn rate, in percent, to a risk band."""
    return _classify_by_thresholds(churn_rate, BAND_BOUNDS, "low")


def risk_gauge(churn_rate: Column) -> Column:
    """Clamp the churn rate to the risk gauge's range of 0 to 100."""
    return F.least(F.greatest(churn_rate, F.lit(0.0)), F.lit(100.0))


def _classify_by_thresholds(
    value: Column, thresholds: dict[str, float], default_label: str
) -> Column:
    cases = [
        F.when(value > threshold, label) for label, threshold in thresholds.items()
    ]
    return F.coalesce(*cases, F.lit(default_label))


def _zero_if_null(field: str) -> Column:
    return F.coalesce(field, F.lit(0))
