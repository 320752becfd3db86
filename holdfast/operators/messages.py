"""Encode and decode customer records as JSON messages, and audit data lost in decoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructType, VariantType

from holdfast.functions.values import finite_or_null
from holdfast.operators.frames import literal_df, unpivot_fields
from holdfast.schema import RECORD_FIELDS, RECORD_SCHEMA, struct_of

FIELD_STATES = ("unreadable", "absent", "blank", "usable", "mistyped")

_CORRUPT_RECORD_COLUMN = "_damaged"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def json_payload(content: Column) -> Column:
    """Serialize a struct as single-line UTF-8 JSON, including null fields."""
    return F.to_json(content, {"ignoreNullFields": "false"}).cast("binary")


def encode_records(records: DataFrame) -> DataFrame:
    """Replace the record fields with a ``payload``. NaN and infinity (invalid JSON) become null."""
    record = F.struct(*RECORD_FIELDS).withField(
        "total_spend", finite_or_null(F.col("total_spend"))
    )
    return records.withColumn("payload", json_payload(record)).drop(*RECORD_FIELDS)


def decode_records(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the record fields, without dropping or failing on bad messages.

    Missing or mistyped fields become null and the other fields are preserved. A payload that is
    not a JSON object yields an all-null record.
    """
    # Spark returns partial results for objects with type mismatches, which we want, and for some
    # malformed JSON, which we don't. Only the few corrupt payloads are reparsed to tell them apart.
    is_malformed = _parse_payload(StructType())[_CORRUPT_RECORD_COLUMN].isNotNull()
    should_discard = F.col("_parsed")[_CORRUPT_RECORD_COLUMN].isNotNull() & is_malformed
    return (
        messages.withColumn("_parsed", _parse_payload(RECORD_SCHEMA))
        .withColumn("_record", F.when(~should_discard, F.col("_parsed")))
        .select(*messages.drop("payload").columns, "_record.*")
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count the messages in each of the `FIELD_STATES`, per record field."""
    variant_schema = struct_of(**dict.fromkeys(RECORD_FIELDS, VariantType()))
    parsed = F.col("parsed")
    is_unreadable = parsed.isNull() | parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
    states = [
        F.when(is_unreadable, "unreadable")
        .otherwise(_field_state(parsed[field.name], F.col(field.name), field.dataType))
        .alias(field.name)
        for field in RECORD_SCHEMA
    ]
    # Nearly all messages have the same combination of states, so aggregate before unpivoting.
    pattern_counts = (
        messages.select(_parse_payload(variant_schema).alias("parsed"))
        .withColumns(
            {name: F.schema_of_variant(parsed[name]) for name in RECORD_FIELDS}
        )
        .groupBy(*states)
        .count()
    )
    counts = unpivot_fields(pattern_counts, RECORD_FIELDS, keep=["count"], name="state")
    zero_rows = [(0, field, None) for field in RECORD_FIELDS]
    totals = [
        F.sum(F.when(F.col("state") == state, F.col("count")).otherwise(0)).alias(state)
        for state in FIELD_STATES
    ]
    zero_counts = literal_df(messages.sparkSession, zero_rows, counts.schema)
    return counts.union(zero_counts).groupBy("field").agg(*totals)


def _parse_payload(schema: StructType) -> Column:
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    return F.from_json(
        text, struct_of(schema, **{_CORRUPT_RECORD_COLUMN: StringType()}), _STRICT_JSON
    )


def _field_state(value: Column, type_name: Column, expected_type: DataType) -> Column:
    """Classify a JSON ``value`` of variant type ``type_name`` against the expected type."""
    is_nan = (type_name == "DOUBLE") & F.isnan(value.try_cast("double"))
    is_number = type_name.isin("BIGINT", "DOUBLE") | type_name.startswith("DECIMAL")
    if expected_type == IntegerType():
        is_usable = (type_name == "BIGINT") & value.try_cast("int").isNotNull()
    elif expected_type == StringType():
        is_usable = (type_name == "STRING") | is_number
    else:
        is_usable = is_number
    return (
        F.when(type_name.isNull(), "absent")
        .when((type_name == "VOID") | is_nan, "blank")
        .when(is_usable, "usable")
        .otherwise("mistyped")
    )
