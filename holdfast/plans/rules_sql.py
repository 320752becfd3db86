"""DuckDB reference queries for the business rule jobs."""

from holdfast.plans.common_sql import AT_RISK, LOYAL, RULE_CLASS, impute_median_sql

RULES_DECIDE = f"""
    SELECT msg_offset, customer_id,
        CASE WHEN payment_delay > 15 THEN 'late_payment' WHEN support_calls > 5 THEN 'many_calls'
            WHEN usage_frequency < 2 THEN 'low_usage' WHEN last_interaction > 30 THEN 'long_silence'
            WHEN {LOYAL} THEN 'loyal' ELSE 'model' END AS reason,
        {RULE_CLASS} AS rule_class
    FROM {impute_median_sql("customer_records")}
"""

RULES_REAPPLY = f"""
    SELECT customer_id, churn_prediction AS old_class, {RULE_CLASS} AS new_class
    FROM stored_predictions WHERE new_class <> old_class
"""

RULE_COVERAGE = f"""
    WITH matched AS (
        SELECT msg_offset, churn, list_distinct([
            CASE WHEN payment_delay > 15 THEN 'late_payment' END,
            CASE WHEN support_calls > 5 THEN 'many_calls' END,
            CASE WHEN usage_frequency < 2 THEN 'low_usage' END,
            CASE WHEN last_interaction > 30 THEN 'long_silence' END,
            CASE WHEN NOT {AT_RISK} THEN if({LOYAL}, 'loyal', 'model') END]) AS names
        FROM {impute_median_sql("customer_records")})
    SELECT rule_name, count(msg_offset) AS records,
        count(*) FILTER (len(names) = 1) AS sole_records,
        count(*) FILTER (churn IN (0, 1)) AS labeled, count(*) FILTER (churn = 1) AS churned,
        churned / nullif(labeled, 0) AS churned_share
    FROM unnest(['late_payment', 'many_calls', 'low_usage', 'long_silence', 'loyal', 'model'])
        rules(rule_name)
    LEFT JOIN matched ON list_contains(names, rule_name)
    GROUP BY rule_name
"""

RULE_THRESHOLD_SWEEP = """
    WITH known AS (
        UNPIVOT (FROM training_history WHERE churn IN (0, 1))
        ON payment_delay, support_calls, last_interaction, usage_frequency
        INTO NAME field VALUE value),
    trials AS (
        SELECT field, threshold, churn,
            if(field = 'usage_frequency', value < threshold, value > threshold) AS hit
        FROM (SELECT DISTINCT field, value AS threshold FROM known) JOIN known USING (field))
    SELECT field, threshold, count(*) FILTER (hit) AS flagged,
        count(*) FILTER (hit AND churn = 1) AS flagged_churned,
        flagged_churned / nullif(flagged, 0) AS rule_precision,
        flagged_churned / nullif(count(*) FILTER (churn = 1), 0) AS rule_recall
    FROM trials GROUP BY field, threshold
"""
