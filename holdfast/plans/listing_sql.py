"""DuckDB reference queries for the listing jobs."""

from holdfast.plans.common_sql import (
    IN_SEGMENT,
    NUMERIC_COLUMNS_SQL,
    TIME_TEXT,
    parse_integer_sql,
)

_COLUMNS = [
    "customer_id",
    *NUMERIC_COLUMNS_SQL.split(", "),
    "churn_prediction",
    "subscription_type",
]
_LISTING_SELECT_LIST = f"{', '.join(_COLUMNS)}, {TIME_TEXT} AS prediction_time"

_MATCHES_SEARCH = """(contains(lower(p.customer_id), lower(search_text))
    OR contains(lower(p.subscription_type), lower(search_text)))"""

_SELECTION_CTES = f"""
    requests AS (
        SELECT *, if(page_start IS NULL, 0, {parse_integer_sql("page_start")}) AS skipped,
            if(page_length IS NULL, 10, {parse_integer_sql("page_length")}) AS shown,
            if(order_column IS NULL, 0, {parse_integer_sql("order_column")}) AS column_no,
            order_dir IS NOT DISTINCT FROM 'desc' AS descending,
            coalesce(skipped >= 0 AND shown >= 0 AND column_no >= 0, false) AS is_valid
        FROM listing_requests),
    selected AS (
        SELECT request_id, skipped, shown, least(column_no, 10) AS column_no, descending, p.*
        FROM requests r, stored_predictions p
        WHERE is_valid AND coalesce({_MATCHES_SEARCH}, true) AND {IN_SEGMENT})"""

_REQUESTED_ORDER = ", ".join(
    f"""CASE WHEN column_no = {index} AND NOT descending THEN {name} END,
        CASE WHEN column_no = {index} AND descending THEN {name} END DESC"""
    for index, name in enumerate([*_COLUMNS, "prediction_time"])
)

LISTING_PAGES = f"""
    WITH {_SELECTION_CTES},
    numbered AS (
        SELECT *, count(*) OVER (PARTITION BY request_id) AS records_filtered,
            row_number() OVER (PARTITION BY request_id ORDER BY {_REQUESTED_ORDER}, customer_id)
                AS row_no
        FROM selected)
    SELECT request_id, row_no, (SELECT count(*) FROM stored_predictions) AS records_total,
        records_filtered, {_LISTING_SELECT_LIST}
    FROM numbered WHERE row_no > skipped AND row_no <= skipped + least(shown, 50)
"""

LISTING_COUNTS = f"""
    WITH {_SELECTION_CTES}
    SELECT request_id, if(is_valid, 'ok', 'invalid') AS status,
        if(is_valid, (SELECT count(*) FROM stored_predictions), 0) AS records_total,
        count(customer_id) AS records_filtered
    FROM requests LEFT JOIN selected USING (request_id) GROUP BY request_id, is_valid
"""

LISTING_ALL_PAGES = """
    SELECT customer_id, prediction_time,
        row_number() OVER (ORDER BY prediction_time DESC, customer_id) AS row_no,
        (row_no + 49) // 50 AS page_no
    FROM stored_predictions
"""

PREDICTIONS_SEARCH = f"""
    SELECT search_text, customer_id, subscription_type, churn_prediction
    FROM (SELECT DISTINCT search_text FROM listing_requests WHERE search_text <> '')
    JOIN stored_predictions p ON {_MATCHES_SEARCH}
"""

LISTING_EXPORT = f"""
    SELECT * REPLACE ('$' || total_spend::VARCHAR::DECIMAL(38, 2) AS total_spend)
    FROM (SELECT {_LISTING_SELECT_LIST} FROM stored_predictions WHERE lower(subscription_type) = 'premium')
"""
