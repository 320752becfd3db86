"""DuckDB reference queries for the storage jobs."""

from holdfast.plans.common_sql import (
    VALIDATION_ERROR,
    LAST_30_DAYS,
    RECORD_COLUMNS_SQL,
    RETRAINING_BATCHES,
    STORED_COLUMNS_SQL,
)


def admission_outcomes_sql(records: str, stored: str = "stored_predictions") -> str:
    """Build a subquery that adds each record's validation and deduplication ``outcome``."""
    return f"""(
        SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN customer_id IN (SELECT customer_id FROM {stored}) THEN 'already_stored'
            WHEN row_number() OVER (
                PARTITION BY customer_id, flaw ORDER BY batch_no, msg_offset) > 1
                THEN 'repeated'
            ELSE 'accepted' END AS outcome
        FROM (SELECT *, {VALIDATION_ERROR} AS flaw FROM {records}))"""


EMPTY_STORE = "(SELECT * FROM stored_predictions LIMIT 0)"

PREDICTIONS_ADMIT = f"SELECT msg_offset, customer_id, outcome FROM {admission_outcomes_sql('customer_records')}"

_STORED_AND_SAVED = "(FROM stored_predictions UNION ALL BY NAME FROM prediction_saves)"

PREDICTIONS_INSERT = f"""
    SELECT {STORED_COLUMNS_SQL} FROM {_STORED_AND_SAVED}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY save_no NULLS FIRST) = 1
"""

PREDICTIONS_UPSERT = f"""
    SELECT {STORED_COLUMNS_SQL} FROM {_STORED_AND_SAVED}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY save_no DESC NULLS LAST) = 1
"""

PREDICTIONS_DATABASE_LOAD = f"""
    SELECT customer_id, tenure, total_spend, age, churn_prediction, subscription_type,
        prediction_time
    FROM {LAST_30_DAYS}
"""

REPEATED_CUSTOMERS = f"""
    SELECT customer_id, count(*) AS records, count(DISTINCT ({RECORD_COLUMNS_SQL})) AS versions,
        count(DISTINCT batch_no) AS batches, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset,
        customer_id IN (SELECT customer_id FROM stored_predictions) AS already_stored
    FROM customer_records WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING records > 1 OR customer_id IN (SELECT customer_id FROM stored_predictions)
"""

HISTORY_LOAD = """
    SELECT count(*) AS records, count(churn) AS labeled, count(*) FILTER (churn = 1) AS churned,
        count(*) FILTER (churn = 0) AS retained, if(count(*) > 0, 'warm', 'cold') AS start_mode
    FROM training_history
"""

HISTORY_SEED = f"""
    WITH labeled AS (SELECT * FROM customer_records WHERE churn IS NOT NULL)
    SELECT {RECORD_COLUMNS_SQL} FROM labeled WHERE batch_no = (SELECT min(batch_no) FROM labeled)
    UNION ALL
    SELECT {RECORD_COLUMNS_SQL} FROM training_history WHERE NOT EXISTS (FROM labeled)
"""

HISTORY_APPEND = f"""
    SELECT NULL::BIGINT AS batch_no, {RECORD_COLUMNS_SQL} FROM training_history
    UNION ALL
    SELECT batch_no, {RECORD_COLUMNS_SQL} FROM customer_records
    WHERE churn IS NOT NULL AND batch_no IN {RETRAINING_BATCHES}
"""
