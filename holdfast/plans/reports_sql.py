"""DuckDB reference queries for the report jobs."""

from holdfast.plans.common_sql import (
    BUCKETS,
    KPI_AGGREGATES,
    IN_BUCKET,
    IN_SEGMENT,
    LAST_30_DAYS,
    STORED_COLUMNS_SQL,
    parse_integer_sql,
)

OVERVIEW_REPORT = f"""
    WITH selected AS (
        SELECT request_id, p.* FROM report_requests r, stored_predictions p
        WHERE epoch_us(prediction_time)
                >= epoch_us(requested_at) - coalesce({parse_integer_sql("timeframe")}, 30) * 86400000000
            AND {IN_SEGMENT}),
    totals AS (
        SELECT request_id, {KPI_AGGREGATES}, count(*) FILTER (churn_prediction = 1) AS "Churn",
            count(*) FILTER (churn_prediction <> 1) AS "No Churn"
        FROM (SELECT request_id FROM report_requests) LEFT JOIN selected USING (request_id)
        GROUP BY request_id)
    SELECT request_id, if(label LIKE '%Churn', 'class', 'summary') AS section, label, figure
    FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (request_id)) INTO NAME label VALUE figure)
    UNION ALL BY NAME
    SELECT request_id, 'subscription' AS section, subscription_type AS label, count(*) AS figure
    FROM selected GROUP BY ALL
    UNION ALL BY NAME
    SELECT request_id, 'tenure' AS section, label,
        coalesce(avg(total_spend) FILTER ({IN_BUCKET}), 0) AS figure
    FROM selected, {BUCKETS} GROUP BY request_id, label
    UNION ALL BY NAME
    SELECT request_id, 'point' AS section, customer_id AS label, total_spend AS figure, tenure,
        churn_prediction
    FROM selected
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY prediction_time DESC, customer_id)
        <= 1000
"""

SEGMENT_FILTER = f"""
    SELECT {STORED_COLUMNS_SQL} FROM stored_predictions
    WHERE prediction_time >= '2025-12-01' AND lower(subscription_type) = 'basic'
        AND age BETWEEN 18 AND 30 AND churn_prediction = 0
"""

_TIMEFRAMES = "unnest([7, 30, 90, 365]) timeframes(timeframe_days)"
_IN_TIMEFRAME = "prediction_time >= TIMESTAMP '2026-03-01' - to_days(timeframe_days)"

SUMMARY_KPIS = f"""
    SELECT timeframe_days, {KPI_AGGREGATES}
    FROM {_TIMEFRAMES} LEFT JOIN stored_predictions ON {_IN_TIMEFRAME} GROUP BY timeframe_days
"""

KPI_FILTER_GRID = f"""
    WITH menus AS (
        FROM {_TIMEFRAMES},
            unnest(['all', 'Basic', 'Standard', 'Premium']) plans(subscription_filter),
            unnest(['all', '18-30', '31-50', '51+']) ages(age_filter),
            unnest(['all', '0', '1']) classes(class_filter))
    SELECT menus.*, {KPI_AGGREGATES}
    FROM menus LEFT JOIN stored_predictions ON {_IN_TIMEFRAME}
        AND (subscription_filter = 'all' OR lower(subscription_filter) = lower(subscription_type))
        AND CASE age_filter WHEN '18-30' THEN age BETWEEN 18 AND 30
            WHEN '31-50' THEN age BETWEEN 31 AND 50 WHEN '51+' THEN age >= 51 ELSE true END
        AND class_filter IN ('all', churn_prediction::VARCHAR)
    GROUP BY ALL
"""

KPI_DAILY_BACKFILL = f"""
    SELECT report_date, count(*) FILTER (prediction_time::DATE = report_date) AS new_customers,
        {KPI_AGGREGATES}
    FROM (SELECT DISTINCT prediction_time::DATE AS report_date FROM stored_predictions)
    JOIN stored_predictions ON prediction_time::DATE BETWEEN report_date - 29 AND report_date
    GROUP BY report_date
"""

CHART_SHARES = f"""
    WITH recent AS {LAST_30_DAYS},
    counts AS (
        SELECT 'class' AS chart, 'Churn' AS label, count(*) AS customers
        FROM recent WHERE churn_prediction = 1
        UNION ALL SELECT 'class', 'No Churn', count(*) FROM recent WHERE churn_prediction <> 1
        UNION ALL SELECT 'subscription', subscription_type, count(*) FROM recent GROUP BY ALL)
    SELECT counts.*,
        coalesce((200 * customers + total) // nullif(2 * total, 0), 0)::INTEGER AS share_percent
    FROM counts, (SELECT count(*) AS total FROM recent)
"""

SPEND_TREND = f"""
    WITH means AS (
        SELECT bucket_no, label, count(*) FILTER ({IN_BUCKET}) AS customers,
            coalesce(avg(total_spend) FILTER ({IN_BUCKET}), 0) AS avg_spend
        FROM {BUCKETS}, {LAST_30_DAYS} GROUP BY bucket_no, label)
    SELECT *, CASE WHEN bool_or(avg_spend <> 0) OVER ()
        THEN regr_intercept(avg_spend, bucket_no) OVER ()
            + regr_slope(avg_spend, bucket_no) OVER () * bucket_no END AS trend
    FROM means
"""

SPEND_TREND_BY_SEGMENT = f"""
    WITH means AS (
        SELECT subscription_type, churn_prediction, bucket_no,
            count(*) FILTER ({IN_BUCKET}) AS inside,
            coalesce(avg(total_spend) FILTER ({IN_BUCKET}), 0) AS mean
        FROM {BUCKETS}, stored_predictions WHERE prediction_time >= '2025-03-01'
        GROUP BY subscription_type, churn_prediction, bucket_no)
    SELECT subscription_type, churn_prediction, sum(inside)::BIGINT AS customers,
        CASE WHEN bool_or(mean <> 0) THEN regr_slope(mean, bucket_no) END AS slope,
        CASE WHEN bool_or(mean <> 0) THEN regr_intercept(mean, bucket_no) END AS intercept
    FROM means GROUP BY subscription_type, churn_prediction
"""

SCATTER_SERIES = f"""
    SELECT customer_id, if(churn_prediction = 1, 'churned', 'retained') AS series, tenure,
        total_spend
    FROM (FROM {LAST_30_DAYS} ORDER BY prediction_time DESC, customer_id LIMIT 1000)
    WHERE churn_prediction IN (0, 1)
"""
