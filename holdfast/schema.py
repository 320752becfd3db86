"""The shapes of the data, from incoming customer records to stored predictions."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def struct_of(*parts: StructType, **fields: DataType) -> StructType:
    """The fields of ``parts`` followed by the named fields, all nullable."""
    inherited = [field for part in parts for field in part]
    return StructType(
        inherited + [StructField(name, kind) for name, kind in fields.items()]
    )


_PROFILE = struct_of(
    customer_id=StringType(),
    age=IntegerType(),
    gender=StringType(),
    tenure=IntegerType(),
    usage_frequency=IntegerType(),
    support_calls=IntegerType(),
    payment_delay=IntegerType(),
    subscription_type=StringType(),
    contract_length=StringType(),
    total_spend=DoubleType(),
    last_interaction=IntegerType(),
)

# A customer record, as it lies in landing files, messages and the training history.
RECORD_SCHEMA = struct_of(_PROFILE, churn=IntegerType(), customer_feedback=StringType())
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
TEXT_FIELDS = tuple(
    field.name for field in RECORD_SCHEMA if field.dataType == StringType()
)

# The model's inputs, in the order of the feature vector.
NUMERIC_FEATURES = (
    "tenure",
    "total_spend",
    "age",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "last_interaction",
)
CATEGORICAL_FEATURES = ("gender", "subscription_type", "contract_length")
FEATURE_FIELDS = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# A row of the prediction store. Times are UTC and carry no zone.
PREDICTION_SCHEMA = struct_of(
    _PROFILE,
    churn_prediction=IntegerType(),
    prediction_time=TimestampNTZType(),
    customer_feedback=StringType(),
)
STORED_COLUMNS = tuple(PREDICTION_SCHEMA.names)

# The longest text that the store takes, in characters.
MAX_TEXT_LENGTHS = {
    "customer_id": 50,
    "gender": 10,
    "subscription_type": 50,
    "contract_length": 50,
}

# The listing's columns. A request names its sort column by position in this list.
LISTING_COLUMNS = (
    "customer_id",
    "tenure",
    "total_spend",
    "age",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "last_interaction",
    "churn_prediction",
    "subscription_type",
    "prediction_time",
)

# The order in which records were delivered.
DELIVERY_ORDER = ("batch_no", "msg_offset")

_DELIVERY = struct_of(
    msg_offset=LongType(), batch_no=LongType(), msg_time=TimestampNTZType()
)
MESSAGE_SCHEMA = struct_of(_DELIVERY, payload=BinaryType())
DELIVERED_RECORD_SCHEMA = struct_of(_DELIVERY, RECORD_SCHEMA)

LANDING_LINE_SCHEMA = struct_of(
    file_path=StringType(),
    line_no=LongType(),
    modified_at=TimestampNTZType(),
    line_text=StringType(),
)

SAVE_SCHEMA = struct_of(
    struct_of(save_no=LongType(), created=BooleanType()), PREDICTION_SCHEMA
)

# A prediction as the live feed carries it, with its time as text.
FEED_PREDICTION_SCHEMA = struct_of(
    _PROFILE,
    churn_prediction=IntegerType(),
    prediction_time=StringType(),
    customer_feedback=StringType(),
)
FEED_EVENT_SCHEMA = struct_of(
    event_no=LongType(), event_type=StringType(), prediction=FEED_PREDICTION_SCHEMA
)

_SEGMENT_FILTER_SCHEMA = struct_of(
    subscription_type=StringType(),
    age_range=StringType(),
    churn_prediction=StringType(),
)
REPORT_REQUEST_SCHEMA = struct_of(
    struct_of(
        request_id=LongType(), requested_at=TimestampNTZType(), timeframe=StringType()
    ),
    _SEGMENT_FILTER_SCHEMA,
)
LISTING_REQUEST_SCHEMA = struct_of(
    struct_of(
        request_id=LongType(),
        page_start=StringType(),
        page_length=StringType(),
        order_column=StringType(),
        order_dir=StringType(),
        search_text=StringType(),
    ),
    _SEGMENT_FILTER_SCHEMA,
)
