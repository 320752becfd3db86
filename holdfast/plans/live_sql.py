"""DuckDB reference queries for the final results of the live jobs."""

from holdfast.plans.common_sql import (
    BUCKETS,
    KPI_AGGREGATES,
    IN_BUCKET,
    LAST_30_DAYS,
    STORED_COLUMNS_SQL,
    TIME_TEXT,
)
from holdfast.plans.storage_sql import PREDICTIONS_INSERT, PREDICTIONS_UPSERT

_NEW_PREDICTION_EVENTS = """(SELECT DISTINCT event_no, prediction.*
    FROM feed_events WHERE event_type = 'new_prediction')"""

LIVE_FEED = f"""
    SELECT * REPLACE ({TIME_TEXT} AS prediction_time) FROM (
        SELECT 'predictions' AS event_type,
            row_number() OVER (ORDER BY prediction_time DESC, customer_id) AS seq_no, {STORED_COLUMNS_SQL}
        FROM stored_predictions QUALIFY seq_no <= 10
        UNION ALL
        SELECT 'new_prediction', save_no, {STORED_COLUMNS_SQL} FROM prediction_saves WHERE created)
"""

STORE_CHANGE_FEED = f"""
    SELECT 'new_prediction' AS event_type, * REPLACE ({TIME_TEXT} AS prediction_time)
    FROM ({PREDICTIONS_INSERT}) ANTI JOIN stored_predictions USING (customer_id)
"""

LIVE_CONNECT_SNAPSHOTS = f"""
    WITH written AS (
        SELECT 0 AS turn, {STORED_COLUMNS_SQL} FROM stored_predictions
        UNION ALL SELECT row_number() OVER (ORDER BY save_no), {STORED_COLUMNS_SQL} FROM prediction_saves),
    stores AS (
        SELECT k::INTEGER AS connection_no, {STORED_COLUMNS_SQL} FROM range(5) connections(k), written
        WHERE turn <= k * (SELECT count(*) FROM prediction_saves) // 4
        QUALIFY turn = max(turn) OVER (PARTITION BY k, customer_id))
    SELECT * REPLACE ({TIME_TEXT} AS prediction_time) FROM (
        SELECT connection_no, row_number() OVER (
            PARTITION BY connection_no ORDER BY prediction_time DESC, customer_id)::INTEGER
            AS place, {STORED_COLUMNS_SQL}
        FROM stores QUALIFY place <= 10)
"""

LIVE_CHART_COUNTS = f"""
    WITH counted AS (
        SELECT churn_prediction, subscription_type FROM {LAST_30_DAYS}
        UNION ALL SELECT churn_prediction, nullif(subscription_type, '') FROM {_NEW_PREDICTION_EVENTS})
    SELECT 'class' AS chart, 'Churn' AS label, count(*) AS customers
    FROM counted WHERE churn_prediction = 1
    UNION ALL SELECT 'class', 'No Churn', count(*) FROM counted WHERE churn_prediction <> 1
    UNION ALL SELECT 'subscription', subscription_type, count(*)
    FROM counted WHERE subscription_type IS NOT NULL GROUP BY subscription_type
"""

LIVE_SPEND_BY_TENURE = f"""
    WITH counted AS (
        SELECT tenure, total_spend FROM {LAST_30_DAYS}
        UNION ALL SELECT tenure, total_spend FROM {_NEW_PREDICTION_EVENTS})
    SELECT bucket_no, label, count(total_spend) AS customers,
        coalesce(avg(total_spend), 0) AS avg_spend
    FROM {BUCKETS} LEFT JOIN counted ON {IN_BUCKET} GROUP BY bucket_no, label
"""

LIVE_SCATTER_POINTS = f"""
    SELECT event_no, customer_id, if(churn_prediction = 1, 'churned', 'retained') AS series, tenure,
        total_spend
    FROM {_NEW_PREDICTION_EVENTS} WHERE tenure <> 0 AND total_spend <> 0
"""

LIVE_LATEST = f"""
    SELECT
        row_number() OVER (ORDER BY prediction_time DESC, customer_id, event_no)::INTEGER AS place,
        *
    FROM {_NEW_PREDICTION_EVENTS}
    WHERE customer_id IS NOT NULL AND prediction_time
        = strftime(try_strptime(prediction_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
    QUALIFY place <= 10
"""

LIVE_KPIS = f"""
    SELECT subscription_type, {KPI_AGGREGATES}
    FROM ({PREDICTIONS_UPSERT}) WHERE prediction_time >= '2026-01-30' GROUP BY subscription_type
"""

LIVE_ACCURACY = """
    WITH batches AS (
        SELECT batch_no, count(*) FILTER (churn IN (0, 1)) AS labeled,
            count(churn_prediction) FILTER (churn IN (0, 1)) AS matched,
            count(*) FILTER (churn IN (0, 1) AND churn = churn_prediction) AS agreed
        FROM customer_records LEFT JOIN stored_predictions USING (customer_id) GROUP BY batch_no)
    SELECT *, sum(agreed) OVER so_far / nullif(sum(matched) OVER so_far, 0) AS running_accuracy
    FROM batches WINDOW so_far AS (ORDER BY batch_no)
"""
