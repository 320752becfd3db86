"""DuckDB reference queries for the scoring job outputs that do not depend on model predictions."""

from holdfast.plans.common_sql import (
    VALIDATION_ERROR,
    NUMERIC_COLUMNS_SQL,
    PROFILE_COLUMNS_SQL,
    RETRAINING_BATCHES,
    RULE_CLASS,
    impute_median_sql,
)
from holdfast.plans.features_sql import HISTORY_BY_VERSION
from holdfast.plans.intake_sql import DECODED_MESSAGES, RELAYED_RECORDS
from holdfast.plans.storage_sql import EMPTY_STORE, admission_outcomes_sql

BATCH_OUTCOMES = f"""
    SELECT batch_no, count(*) AS received, count(*) FILTER (outcome = 'accepted') AS stored,
        count(*) FILTER (outcome <> 'accepted') AS rejected,
        if(batch_no % 5 = 0 AND count(churn) > 100, count(churn), 0) AS history_added,
        (SELECT count(*) FROM {RETRAINING_BATCHES} due WHERE due.batch_no < r.batch_no)::INTEGER
            AS model_version
    FROM {admission_outcomes_sql("customer_records")} r GROUP BY batch_no
"""

MODEL_REGISTER = f"""
    SELECT model_version, trigger_batch_no, count(*) AS history_rows,
        (7 + count(DISTINCT gender) + count(DISTINCT subscription_type)
            + count(DISTINCT contract_length))::INTEGER AS feature_count,
        (SELECT coalesce(sum(received), 0) FROM ({BATCH_OUTCOMES}) b
         WHERE b.model_version = h.model_version)::BIGINT AS records_served
    FROM {HISTORY_BY_VERSION} h GROUP BY model_version, trigger_batch_no
"""

BACKLOG_FIGURES = f"""
    WITH kept AS (
        FROM ({RELAYED_RECORDS}) WHERE {VALIDATION_ERROR} IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY modified_at, file_path, line_no) = 1)
    SELECT subscription_type, count(*) AS total_customers,
        count(*) FILTER ({RULE_CLASS} = 1) AS forced_churn,
        count(*) FILTER ({RULE_CLASS} = 0) AS forced_stay, avg(total_spend) AS avg_spend
    FROM {impute_median_sql("kept")} GROUP BY subscription_type
"""


def _stored_messages(initial_history: str, store: str) -> str:
    """Build a query for accepted messages, imputed with the serving model version's medians."""
    numeric_cols = NUMERIC_COLUMNS_SQL.split(", ")
    median_exprs = ", ".join(
        f"quantile_disc({c}, 0.5) FILTER (NOT isnan({c})) AS {c}" for c in numeric_cols
    )
    impute_exprs = ", ".join(
        f"if(NOT isnan(r.{c}), r.{c}, m.{c}) AS {c}" for c in numeric_cols
    )
    return f"""
        WITH decoded AS MATERIALIZED {DECODED_MESSAGES},
        added AS (
            FROM decoded WHERE churn IS NOT NULL
            QUALIFY batch_no % 5 = 0 AND count(*) OVER (PARTITION BY batch_no) > 100),
        history AS (
            SELECT NULL::BIGINT AS added_by, {NUMERIC_COLUMNS_SQL} FROM {initial_history}
            UNION ALL SELECT batch_no, {NUMERIC_COLUMNS_SQL} FROM added),
        models AS (
            SELECT batch_no, count(DISTINCT added_by)::INTEGER AS model_version,
                count(*) AS history_rows, {median_exprs}
            FROM (SELECT DISTINCT batch_no FROM decoded), history
            WHERE added_by IS NULL OR added_by < batch_no GROUP BY batch_no)
        SELECT {PROFILE_COLUMNS_SQL}, customer_feedback, msg_offset, batch_no, model_version, history_rows,
            {RULE_CLASS} AS rule_class
        FROM (
            SELECT r.* REPLACE ({impute_exprs}), model_version, history_rows
            FROM {admission_outcomes_sql("decoded", store)} r JOIN models m USING (batch_no)
            WHERE outcome = 'accepted')"""


_SEEDED_HISTORY = """(FROM decoded WHERE churn IS NOT NULL
    AND batch_no = (SELECT min(batch_no) FROM decoded WHERE churn IN (0, 1)))"""

STORED_AFTER_WARM_START = f"""
    SELECT * EXCLUDE (history_rows)
    FROM ({_stored_messages("training_history", "stored_predictions")})
"""

STORED_AFTER_COLD_START = f"""
    SELECT customer_id, msg_offset, batch_no, model_version, history_rows, rule_class
    FROM ({_stored_messages(_SEEDED_HISTORY, EMPTY_STORE)})
"""

LEDGER_COUNTS = f"""
    WITH decoded AS MATERIALIZED {DECODED_MESSAGES},
    batches AS (
        SELECT batch_no, count(*) AS records, count(churn) AS labeled,
            count(*) FILTER (outcome = 'accepted') AS stored,
            batch_no % 5 = 0 AND labeled > 100 AS due
        FROM {admission_outcomes_sql("decoded")} GROUP BY batch_no)
    SELECT batch_no, records, labeled, stored,
        (count(*) FILTER (due) OVER so_far - due::INTEGER)::INTEGER AS model_version,
        (SELECT count(*) FROM training_history)
            + (sum(if(due, labeled, 0)) OVER so_far)::BIGINT AS history_rows,
        if(due, 'promoted', 'not_due') AS refit
    FROM batches WINDOW so_far AS (ORDER BY batch_no)
"""

OUTCOMES_AFTER_REPLAY = f"""
    WITH offered AS (
        SELECT *, {VALIDATION_ERROR} AS flaw,
            row_number() OVER (PARTITION BY batch_no ORDER BY msg_offset) > 2000 AS replayed
        FROM {impute_median_sql("customer_records")}),
    judged AS (
        SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN customer_id IN (SELECT customer_id FROM stored_predictions) THEN 'already_stored'
            WHEN row_number() OVER (
                PARTITION BY customer_id, flaw ORDER BY replayed, batch_no, msg_offset) > 1
                THEN 'repeated'
            ELSE 'accepted' END AS outcome
        FROM offered)
    SELECT msg_offset, batch_no, customer_id, replayed, outcome,
        if(outcome = 'accepted', {RULE_CLASS}, NULL) AS rule_class
    FROM judged
"""
