"""DuckDB reference queries for the sampling jobs that involve no randomness."""

BATCH_OUTPUT_CAP = """
    SELECT msg_offset, batch_no, customer_id,
        greatest(0, count(*) OVER (PARTITION BY batch_no) - 2000) AS dropped
    FROM customer_records
    QUALIFY row_number() OVER (PARTITION BY batch_no ORDER BY msg_offset) <= 2000
"""
