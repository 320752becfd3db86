"""DuckDB reference queries for the ingestion jobs."""

from holdfast.plans.common_sql import VALIDATION_ERROR, RECORD_COLUMNS_SQL

_FIELDS = [name.strip() for name in RECORD_COLUMNS_SQL.split(",")]
_TEXT_FIELDS = (
    "customer_id",
    "gender",
    "subscription_type",
    "contract_length",
    "customer_feedback",
)


def _typed_select_list(text: str, whole: str, decimal: str) -> str:
    """Build a select list of the record fields from text, integer and decimal SQL templates."""
    templates = {"total_spend": decimal, **dict.fromkeys(_TEXT_FIELDS, text)}
    return ", ".join(
        f"{templates.get(name, whole).format(name=name, place=position)} AS {name}"
        for position, name in enumerate(_FIELDS, start=1)
    )


_STATUS = """CASE WHEN contains(file_path, '/') THEN 'subfolder'
    WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv'
    WHEN contains(file_path, 'customer_data.csv') THEN 'excluded' ELSE 'relayed' END"""

_CELLS = """regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^",])*)', 1)"""

_OBJECTS = """(SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS object
    FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS parsed FROM topic_messages))"""

_JSON_FIELDS = _typed_select_list(
    text="object ->> '{name}'",
    whole="""CASE WHEN json_type(object, '{name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(object ->> '{name}' AS INTEGER) END""",
    decimal="""CASE WHEN json_type(object, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (object ->> '{name}')::DOUBLE END""",
)
DECODED_MESSAGES = f"(SELECT msg_offset, batch_no, {_JSON_FIELDS} FROM {_OBJECTS})"

_CSV_FIELDS = _typed_select_list(
    text="nullif(cells[{place}], '')",
    whole="""CASE WHEN regexp_full_match(cells[{place}], '[+-]?[0-9]+')
        THEN try_cast(cells[{place}] AS INTEGER) END""",
    decimal="""CASE WHEN regexp_full_match(cells[{place}], '[-+0-9.eE]+')
        THEN try_cast(cells[{place}] AS DOUBLE) END""",
)

RELAYED_RECORDS = f"""
    SELECT modified_at, file_path, line_no, {_CSV_FIELDS}
    FROM (
        SELECT *, [CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                   FOR cell IN {_CELLS}] AS cells
        FROM landing_lines
        WHERE {_STATUS} = 'relayed' AND line_no > 1 AND trim(line_text, ' ') <> '')
    WHERE len(cells) <= 13
"""

LANDING_WRITE = f"""
    SELECT {_typed_select_list("nullif({name}, '')", "{name}", "if(isnan({name}), NULL, {name})")}
    FROM customer_records
"""

LANDING_FILE_AUDIT = f"""
    SELECT file_path, {_STATUS} AS status,
        count(*) FILTER (line_no > 1 AND NOT is_blank) AS data_lines,
        count(*) FILTER (line_no > 1 AND is_blank) AS blank_lines,
        count(*) FILTER (line_no > 1 AND NOT is_blank AND cells < 13) AS short_lines,
        count(*) FILTER (line_no > 1 AND cells > 13) AS long_lines
    FROM (SELECT *, trim(line_text, ' ') = '' AS is_blank, len({_CELLS}) AS cells
          FROM landing_lines)
    GROUP BY file_path
"""

LANDING_RECONCILE = f"""
    WITH traced AS (
        SELECT file_path, CASE WHEN flaw IS NOT NULL THEN 'invalid'
            WHEN customer_id IN (SELECT customer_id FROM stored_predictions) THEN 'in_store'
            WHEN row_number() OVER (
                PARTITION BY customer_id, flaw ORDER BY modified_at, file_path, line_no) = 1
                THEN 'lost'
            ELSE 'repeated' END AS fate
        FROM (SELECT *, {VALIDATION_ERROR} AS flaw FROM ({RELAYED_RECORDS})))
    SELECT file_path, count(fate) AS records, count(*) FILTER (fate = 'invalid') AS invalid,
        count(*) FILTER (fate = 'in_store') AS in_store, count(*) FILTER (fate = 'lost') AS lost,
        count(*) FILTER (fate = 'repeated') AS repeated
    FROM (SELECT DISTINCT file_path FROM landing_lines WHERE {_STATUS} = 'relayed')
    LEFT JOIN traced USING (file_path) GROUP BY file_path
"""

TOPIC_BACKLOG_DRAIN = f"""
    SELECT (place - 1) // 5000 AS trigger_no, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, count(*) AS messages, count(churn) AS labeled,
        (SELECT count(*) FROM topic_messages) - max(place) AS waiting
    FROM (SELECT *, row_number() OVER (ORDER BY msg_offset) AS place FROM {DECODED_MESSAGES})
    GROUP BY trigger_no
"""

MESSAGES_DECODE = f"SELECT * EXCLUDE (batch_no) FROM {DECODED_MESSAGES}"

MESSAGE_FIELD_AUDIT = f"""
    WITH cells AS (
        SELECT msg_offset, object, field, json_type(object, field) AS kind, object ->> field AS text
        FROM unnest({_FIELDS}) fields(field) LEFT JOIN {_OBJECTS} ON true),
    states AS (
        SELECT field, CASE
            WHEN msg_offset IS NULL THEN NULL
            WHEN object IS NULL THEN 'unreadable'
            WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'NULL' OR kind = 'DOUBLE' AND lower(text) = 'nan' THEN 'blank'
            WHEN field IN {_TEXT_FIELDS} AND kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                OR field = 'total_spend' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
                THEN 'usable'
            ELSE 'mistyped' END AS state
        FROM cells)
    SELECT field, count(*) FILTER (state = 'unreadable') AS unreadable,
        count(*) FILTER (state = 'absent') AS absent, count(*) FILTER (state = 'blank') AS blank,
        count(*) FILTER (state = 'usable') AS usable,
        count(*) FILTER (state = 'mistyped') AS mistyped
    FROM states GROUP BY field
"""

TOPIC_OFFSET_GAPS = """
    SELECT previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
        msg_offset - previous - 1 AS missing, batch_no AS next_batch_no
    FROM (SELECT *, lag(msg_offset) OVER (ORDER BY msg_offset) AS previous FROM topic_messages)
    WHERE msg_offset - previous > 1
"""

STREAM_SNAPSHOT = """
    SELECT subscription_type, churn, count(*) AS records,
        count(DISTINCT customer_id) AS customers, max(msg_offset) AS last_offset
    FROM customer_records GROUP BY ALL
"""

BATCH_PREVIEW = f"""
    SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY msg_offset)::INTEGER AS slot,
        msg_offset, {RECORD_COLUMNS_SQL}
    FROM customer_records QUALIFY slot <= 2
"""

BATCH_LABEL_PROFILE = """
    SELECT batch_no, count(*) AS records, count(churn) AS labeled,
        count(*) - count(churn) AS unlabeled, count(churn) > 100 AND batch_no % 5 = 0 AS retrain
    FROM customer_records GROUP BY batch_no
"""

INTAKE_PER_HOUR = """
    WITH batches AS (SELECT batch_no, max(msg_time) AS latest FROM topic_messages GROUP BY ALL),
    marked AS (
        SELECT *,
            msg_time < (SELECT max(latest) FROM batches b WHERE b.batch_no < m.batch_no) AS late
        FROM topic_messages m)
    SELECT date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
        count(*) FILTER (late) AS late_messages
    FROM marked GROUP BY ALL
"""

EXACT_CUSTOMER_COUNTS = """
    SELECT batch_no, count(*) AS records, count(DISTINCT customer_id) AS customers,
        (SELECT count(DISTINCT customer_id) FROM customer_records earlier
         WHERE earlier.batch_no <= r.batch_no) AS customers_so_far
    FROM customer_records r GROUP BY batch_no
"""
