"""DuckDB SQL fragments shared by the reference queries.

The queries hard-code their constants instead of importing them from the library, so that tests
comparing the two implementations catch a change to either one.
"""

PROFILE_COLUMNS_SQL = """customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay,
    subscription_type, contract_length, total_spend, last_interaction"""
RECORD_COLUMNS_SQL = f"{PROFILE_COLUMNS_SQL}, churn, customer_feedback"
STORED_COLUMNS_SQL = (
    f"{PROFILE_COLUMNS_SQL}, churn_prediction, prediction_time, customer_feedback"
)
NUMERIC_COLUMNS_SQL = "tenure, total_spend, age, usage_frequency, support_calls, payment_delay, last_interaction"

LAST_30_DAYS = (
    "(SELECT * FROM stored_predictions WHERE prediction_time >= '2026-01-30')"
)
TIME_TEXT = "strftime(prediction_time, '%Y-%m-%d %H:%M:%S')"

# Use integer arithmetic for exact half-up rounding of the rate.
CHURN_RATE = """coalesce((20000 * count(*) FILTER (churn_prediction = 1) + count(customer_id))
    // nullif(2 * count(customer_id), 0) / 100, 0)"""
KPI_AGGREGATES = f"""count(customer_id) AS total_customers, {CHURN_RATE} AS churn_rate,
    coalesce(round(avg(total_spend), 2), 0) AS avg_spend"""

AT_RISK = """(payment_delay > 15 OR support_calls > 5 OR usage_frequency < 2
    OR last_interaction > 30)"""
LOYAL = (
    "(tenure > 24 AND total_spend > 500 AND last_interaction < 7 AND payment_delay = 0)"
)
RULE_CLASS = f"CASE WHEN {AT_RISK} THEN 1 WHEN {LOYAL} THEN 0 END"

VALIDATION_ERROR = """CASE
    WHEN customer_id IS NULL OR gender IS NULL OR subscription_type IS NULL
        OR contract_length IS NULL OR customer_feedback IS NULL THEN 'null_field'
    WHEN length(gender) > 10
        OR greatest(length(customer_id), length(subscription_type), length(contract_length)) > 50
        THEN 'too_long' END"""

RETRAINING_BATCHES = """(SELECT batch_no FROM customer_records
    GROUP BY batch_no HAVING batch_no % 5 = 0 AND count(churn) > 100)"""

BUCKETS = """(SELECT n::INTEGER AS bucket_no, (10 * n) || '-' || (10 * n + 10) AS label
    FROM range(6) buckets(n))"""
IN_BUCKET = "tenure >= 10 * bucket_no AND tenure < 10 * bucket_no + 10"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a request parameter as an integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN trim({expr})::HUGEINT END"


IN_SEGMENT = f"""
    (coalesce(r.subscription_type, '') = ''
        OR lower(p.subscription_type) = lower(r.subscription_type))
    AND CASE r.age_range WHEN '18-30' THEN age BETWEEN 18 AND 30
        WHEN '31-50' THEN age BETWEEN 31 AND 50 WHEN '51+' THEN age >= 51 ELSE true END
    AND coalesce(p.churn_prediction = {parse_integer_sql("r.churn_prediction")}, true)"""


def unpivot_numeric_sql(table: str) -> str:
    """Build SQL that unpivots non-missing numeric values into ``field`` and ``value``."""
    return f"""(SELECT * FROM (UNPIVOT {table} ON {NUMERIC_COLUMNS_SQL} INTO NAME field VALUE value)
        WHERE NOT isnan(value))"""


def unpivot_categorical_sql(table: str) -> str:
    """Build SQL that unpivots non-null categorical values into ``field`` and ``category``."""
    return f"""(UNPIVOT {table} ON gender, subscription_type, contract_length
        INTO NAME field VALUE category)"""


def impute_median_sql(table: str, reference_table: str = "training_history") -> str:
    """Build SQL that imputes missing numeric values with lower medians from ``reference_table``."""
    imputed_columns = ", ".join(f"""CASE WHEN NOT isnan({name}) THEN {name} ELSE
            (SELECT quantile_disc(h.{name}, 0.5) FROM {reference_table} h WHERE NOT isnan(h.{name}))
            END AS {name}""" for name in NUMERIC_COLUMNS_SQL.split(", "))
    return f"(SELECT * REPLACE ({imputed_columns}) FROM {table})"
