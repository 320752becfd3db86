"""DuckDB reference queries for the preprocessing jobs."""

from holdfast.plans.common_sql import (
    NUMERIC_COLUMNS_SQL,
    RETRAINING_BATCHES,
    unpivot_categorical_sql,
    impute_median_sql,
    unpivot_numeric_sql,
)
from holdfast.plans.storage_sql import HISTORY_APPEND

CATEGORY_INDEX = f"""
    SELECT field, category, count(*) AS records,
        (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, category) - 1)::INTEGER
            AS category_index
    FROM {unpivot_categorical_sql("training_history")} GROUP BY field, category
"""

_VOCABULARY_COLUMNS = {
    "gender": "genders",
    "subscription_type": "plans",
    "contract_length": "terms",
}
_VOCABULARY_AGGREGATES = ", ".join(
    f"coalesce(list(category ORDER BY category_index) FILTER (field = '{field}'), []) AS {vocab}"
    for field, vocab in _VOCABULARY_COLUMNS.items()
)
_VOCABULARY = f"(SELECT {_VOCABULARY_AGGREGATES} FROM ({CATEGORY_INDEX}))"

_INDEXES = ", ".join(
    f"coalesce(list_position({vocab}, {field}) - 1, len({vocab}))::INTEGER AS {field}_index"
    for field, vocab in _VOCABULARY_COLUMNS.items()
)
_ONE_HOT_COLUMNS = ", ".join(
    f"array_to_string([if(name = {field}, '1', '0') FOR name IN {vocab}], '') AS {field}_encoded"
    for field, vocab in _VOCABULARY_COLUMNS.items()
)
CATEGORY_ONE_HOT = f"SELECT msg_offset, {_INDEXES}, {_ONE_HOT_COLUMNS} FROM customer_records, {_VOCABULARY}"

UNSEEN_CATEGORIES = f"""
    SELECT field, category, count(*) AS records,
        count(*) / (SELECT count(*) FROM customer_records) AS record_share,
        min(batch_no) AS first_batch_no
    FROM {unpivot_categorical_sql("customer_records")}
    ANTI JOIN {unpivot_categorical_sql("training_history")} USING (field, category)
    GROUP BY field, category
"""

_BINS = ", ".join(
    [
        *[
            f"""{{field: '{name}', bin: CASE WHEN NOT isnan({name})
                THEN floor(sign({name}) * ln(1 + abs({name}::DOUBLE)) * 5)::VARCHAR END}}"""
            for name in NUMERIC_COLUMNS_SQL.split(", ")
        ],
        *[f"{{field: '{name}', bin: {name}}}" for name in _VOCABULARY_COLUMNS],
    ]
)
FEATURE_DRIFT = f"""
    WITH sizes AS (SELECT batch_no, count(*) AS records FROM customer_records GROUP BY ALL),
    weights AS (
        SELECT batch_no, unnest([{_BINS}]) AS cell, 1 / records AS weight
        FROM customer_records JOIN sizes USING (batch_no)
        UNION ALL
        SELECT batch_no, unnest([{_BINS}]), -1 / (SELECT count(*) FROM training_history)
        FROM training_history, sizes)
    SELECT batch_no, cell.field, records, sum(greatest(surplus, 0)) AS distance
    FROM (SELECT batch_no, cell, sum(weight) AS surplus FROM weights GROUP BY ALL)
    JOIN sizes USING (batch_no) GROUP BY ALL
"""

_MISSING_COUNT = " + ".join(
    f"coalesce(isnan(raw.{name}), true)::INTEGER"
    for name in NUMERIC_COLUMNS_SQL.split(", ")
)
MEDIAN_FILL = f"""
    SELECT whole.*, {_MISSING_COUNT} AS filled_count
    FROM (SELECT msg_offset, {NUMERIC_COLUMNS_SQL} FROM {impute_median_sql("customer_records")}) whole
    JOIN customer_records raw USING (msg_offset)
"""

_DOUBLES = ", ".join(
    f"{name}::DOUBLE AS {name}" for name in NUMERIC_COLUMNS_SQL.split(", ")
)
FEATURE_VECTORS = f"""
    SELECT msg_offset, (7 + len(genders) + len(plans) + len(terms))::INTEGER AS vector_size,
        {_DOUBLES},
        (6 + list_position(genders, gender))::INTEGER AS gender_slot,
        (6 + len(genders) + list_position(plans, subscription_type))::INTEGER AS subscription_slot,
        (6 + len(genders) + len(plans) + list_position(terms, contract_length))::INTEGER
            AS contract_slot
    FROM {impute_median_sql("customer_records")}, {_VOCABULARY}
"""

MODEL_VERSIONS = f"""(
    SELECT 0 AS model_version, NULL::BIGINT AS trigger_batch_no
    UNION ALL
    SELECT row_number() OVER (ORDER BY batch_no)::INTEGER, batch_no FROM {RETRAINING_BATCHES})"""

HISTORY_BY_VERSION = f"""(
    FROM {MODEL_VERSIONS}, ({HISTORY_APPEND})
    WHERE batch_no IS NULL OR batch_no <= trigger_batch_no)"""

FEATURE_REFITS = f"""
    WITH slots AS (
        SELECT model_version, field, NULL AS category, quantile_disc(value, 0.5) AS fill_value,
            count(*) AS records
        FROM {unpivot_numeric_sql(HISTORY_BY_VERSION)} GROUP BY model_version, field
        UNION ALL
        SELECT model_version, field, category, NULL, count(*)
        FROM {unpivot_categorical_sql(HISTORY_BY_VERSION)} GROUP BY model_version, field, category)
    SELECT model_version,
        (row_number() OVER (
            PARTITION BY model_version
            ORDER BY list_position({[*NUMERIC_COLUMNS_SQL.split(", "), *_VOCABULARY_COLUMNS]}, field), records DESC, category
        ) - 1)::INTEGER AS slot,
        field, category, fill_value, records
    FROM slots
"""

FIELD_AUC = f"""
    WITH ranked AS (
        SELECT field, churn, rank() OVER (PARTITION BY field ORDER BY value)
            + (count(*) OVER (PARTITION BY field, value) - 1) / 2 AS mean_rank
        FROM {unpivot_numeric_sql("training_history")} WHERE churn IN (0, 1))
    SELECT field, count(*) FILTER (churn = 1) AS positives,
        count(*) FILTER (churn = 0) AS negatives,
        (sum(mean_rank * churn) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM unnest({NUMERIC_COLUMNS_SQL.split(", ")}) fields(field) LEFT JOIN ranked USING (field) GROUP BY field
"""
