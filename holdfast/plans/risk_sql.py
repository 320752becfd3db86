"""DuckDB reference queries for the risk jobs."""

from holdfast.plans.common_sql import CHURN_RATE, LAST_30_DAYS

_SCORE = """CASE WHEN churn_prediction = 1
    THEN 0.7 + 0.1 * greatest(0, 1 - tenure / 36) + 0.1 * least(1, total_spend / 1000)
        + 0.05 * least(1, support_calls / 5) + 0.05 * least(1, payment_delay / 30)
    ELSE 0 END"""

_TIER = f"""CASE WHEN {_SCORE} > 0.7 THEN 'High Risk' WHEN {_SCORE} > 0.3 THEN 'Medium Risk'
    ELSE 'Low Risk' END"""

_OUTCOMES = """(SELECT customer_id, arg_max(churn, msg_offset) AS churn
    FROM customer_records WHERE churn IN (0, 1) GROUP BY customer_id)"""

RISK_SCORES = f"""
    SELECT customer_id, {_SCORE} AS risk_score, {_TIER} AS risk_tier FROM stored_predictions
"""

RISK_TIER_SUMMARY = f"""
    SELECT subscription_type, {_TIER} AS risk_tier, count(*) AS customers,
        sum(total_spend) AS spend, avg({_SCORE}) AS avg_score
    FROM {LAST_30_DAYS} GROUP BY ALL
"""

RISK_TOP_CUSTOMERS = f"""
    SELECT subscription_type,
        row_number() OVER (
            PARTITION BY subscription_type ORDER BY risk_score DESC, customer_id)::INTEGER AS place,
        customer_id, risk_score, total_spend
    FROM (SELECT *, round({_SCORE}, 9) AS risk_score FROM stored_predictions)
    WHERE churn_prediction = 1 QUALIFY place <= 100
"""

PORTFOLIO_RISK = f"""
    SELECT subscription_type, contract_length, count(*) AS total_customers,
        {CHURN_RATE} AS churn_rate,
        CASE WHEN churn_rate > 20 THEN 'high' WHEN churn_rate > 10 THEN 'medium' ELSE 'low' END
            AS risk_band,
        least(100, greatest(0, churn_rate)) AS gauge
    FROM {LAST_30_DAYS} GROUP BY subscription_type, contract_length
"""

RISK_AUC = f"""
    WITH ranked AS (
        SELECT subscription_type, churn,
            rank() OVER (PARTITION BY subscription_type ORDER BY score)
                + (count(*) OVER (PARTITION BY subscription_type, score) - 1) / 2 AS mean_rank
        FROM (SELECT *, round({_SCORE}, 9) AS score FROM stored_predictions)
        JOIN {_OUTCOMES} USING (customer_id))
    SELECT subscription_type, count(*) FILTER (churn = 1) AS positives,
        count(*) FILTER (churn = 0) AS negatives,
        (sum(mean_rank * churn) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY subscription_type
"""

RISK_ROC_CURVE = f"""
    SELECT DISTINCT score_millionths,
        sum(churn) OVER from_top::BIGINT AS true_positives,
        sum(1 - churn) OVER from_top::BIGINT AS false_positives,
        true_positives / nullif(sum(churn) OVER (), 0) AS true_positive_rate,
        false_positives / nullif(sum(1 - churn) OVER (), 0) AS false_positive_rate
    FROM (SELECT *, round({_SCORE} * 1000000)::BIGINT AS score_millionths FROM stored_predictions)
    JOIN {_OUTCOMES} USING (customer_id)
    WINDOW from_top AS (ORDER BY score_millionths DESC)
"""

PREDICTION_OUTCOMES = f"""
    SELECT date_trunc('month', prediction_time)::DATE AS month_start, count(*) AS customers,
        count(*) FILTER (churn IS NULL) AS no_outcome,
        count(*) FILTER (churn_prediction = 1 AND churn = 1) AS true_positives,
        count(*) FILTER (churn_prediction = 1 AND churn = 0) AS false_positives,
        count(*) FILTER (churn_prediction <> 1 AND churn = 1) AS false_negatives,
        count(*) FILTER (churn_prediction <> 1 AND churn = 0) AS true_negatives
    FROM stored_predictions LEFT JOIN {_OUTCOMES} USING (customer_id) GROUP BY ALL
"""
