"""Filter, parse, order and audit the lines of landing files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from holdfast.functions.text import (
    csv_field_count,
    empty_as_null,
    is_blank,
    parse_decimal,
    parse_integer,
)
from holdfast.operators.admission import (
    ACCEPTED,
    ALREADY_STORED,
    REPEATED,
    validate_predictions,
)
from holdfast.operators.joins import join_lookup, fits_broadcast
from holdfast.operators.ranking import running_totals
from holdfast.runtime.scratch import materialize
from holdfast.schema import RECORD_FIELDS, RECORD_SCHEMA, struct_of

RELAYED = "relayed"

# The name of the bulk extract, which shares the landing folder but must not be relayed.
EXCLUDED_NAME = "customer_data.csv"

# Quotes are escaped by doubling them, so backslashes are literal. Whitespace is not trimmed.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
RECORD_TEXT_SCHEMA = struct_of(**dict.fromkeys(RECORD_FIELDS, StringType()))

# Rows are ordered by file block, then by position within the block.
FILE_BLOCK = ("modified_at", "file_path", "block_start")

_STATUS_BY_OUTCOME = {
    ALREADY_STORED: "in_store",
    ACCEPTED: "lost",
    REPEATED: "repeated",
}
_PARSERS = {
    IntegerType(): parse_integer,
    DoubleType(): parse_decimal,
    StringType(): empty_as_null,
}


def file_status(path: Column, exclude: str = EXCLUDED_NAME) -> Column:
    """Return ``relayed``, or the reason the relay skips the file at this relative path."""
    return (
        F.when(path.contains("/"), "subfolder")
        .when(~path.endswith(".csv"), "not_csv")
        .when(path.contains(exclude), "excluded")
        .otherwise(RELAYED)
    )


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into *landing rows*, skipping headers and blank lines.

    A landing row has the `FILE_BLOCK` columns, its position in the block (``place``) and the
    record fields as strings. ``odd_text`` holds the raw line if it does not match the schema.
    """
    schema = struct_of(RECORD_TEXT_SCHEMA, odd_text=StringType()).toDDL()
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "odd_text"}
    return (
        lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line_text")))
        .withColumns(
            {
                "block_start": F.lit(0),
                "fields": F.from_csv("line_text", schema, options),
            }
        )
        .select(*FILE_BLOCK, F.col("line_no").alias("place"), "fields.*")
    )


def filter_relayed_rows(df: DataFrame, exclude: str = EXCLUDED_NAME) -> DataFrame:
    """Keep only the rows from files that the relay processes."""
    return df.filter(file_status(F.col("file_path"), exclude) == RELAYED)


def filter_rows_with_extra_fields(df: DataFrame) -> DataFrame:
    """Return landing rows with too many fields, whose values may be in the wrong columns."""
    line_text = F.col("odd_text").alias("line_text")
    return df.filter(_has_extra_fields()).select("file_path", "modified_at", line_text)


def parse_records(df: DataFrame) -> DataFrame:
    """Parse landing rows into typed records, dropping blank rows and rows with extra fields.

    Empty, missing or unparsable fields become null.
    """
    is_unusable = _has_extra_fields() | is_blank(F.col("odd_text"))
    fields = [
        _PARSERS[field.dataType](F.col(field.name)).alias(field.name)
        for field in RECORD_SCHEMA
    ]
    usable_df = df.filter(F.col("odd_text").isNull() | ~is_unusable)
    return usable_df.select(*FILE_BLOCK, "place", *fields)


def assign_offsets(records: DataFrame) -> DataFrame:
    """Replace each record's block and position with an order-preserving ``msg_offset``.

    Only the blocks are sorted. Each block is allocated a range of offsets, and a record's position
    determines its offset within that range, so skipped lines leave gaps.
    """
    position = F.col("place")
    blocks = records.groupBy(*FILE_BLOCK).agg(
        F.max(position).alias("last_place"),
        (F.max(position) - F.min(position) + 1).alias("places"),
    )
    blocks = materialize(blocks)
    order = [F.col(name) for name in FILE_BLOCK]
    if can_broadcast := fits_broadcast(blocks):
        cumulative = blocks.withColumn(
            "places_so_far", F.sum("places").over(Window.orderBy(*order))
        )
    else:
        cumulative = running_totals(blocks, order, {"places_so_far": F.col("places")})
    base_offset = F.col("places_so_far") - F.col("last_place")
    base_offsets = cumulative.select(*FILE_BLOCK, base_offset.alias("shift"))
    return (
        join_lookup(
            records, base_offsets, FILE_BLOCK, spread_by="place", small=can_broadcast
        )
        .withColumn("msg_offset", position + F.col("shift"))
        .drop(*FILE_BLOCK, "place", "shift")
    )


def audit_files(lines: DataFrame, exclude: str = EXCLUDED_NAME) -> DataFrame:
    """Return each file's ``status`` and its counts of data, blank, short and long lines."""
    text = F.col("line_text")
    line_field_count = F.when(is_blank(text), 0).otherwise(csv_field_count(text))
    data_field_count = F.when(F.col("line_no") > 1, line_field_count)
    field_count = F.col("fields")
    return (
        lines.select("file_path", data_field_count.alias("fields"))
        .groupBy("file_path")
        .agg(
            file_status(F.col("file_path"), exclude).alias("status"),
            F.count_if(field_count > 0).alias("data_lines"),
            F.count_if(field_count == 0).alias("blank_lines"),
            F.count_if(field_count.between(1, len(RECORD_FIELDS) - 1)).alias(
                "short_lines"
            ),
            F.count_if(field_count > len(RECORD_FIELDS)).alias("long_lines"),
        )
    )


def trace_records(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each record the relay would publish, with its ``line_no`` and status (``fate``).

    The status is the first that applies: ``invalid``, ``in_store``, ``lost`` for a customer's
    first valid record, or ``repeated``.
    """
    records = parse_records(
        filter_relayed_rows(parse_landing_lines(lines))
    ).withColumnRenamed("place", "line_no")
    validated = validate_predictions(
        records, stored, order=["modified_at", "file_path", "line_no"]
    )
    status_cases = [
        F.when(F.col("outcome") == outcome, status)
        for outcome, status in _STATUS_BY_OUTCOME.items()
    ]
    status = F.coalesce(*status_cases, F.lit("invalid")).alias("fate")
    return validated.select("file_path", "line_no", *RECORD_FIELDS, status)


def count_record_statuses(lines: DataFrame, traced: DataFrame) -> DataFrame:
    """Count the records of each relayed file, in total (``records``) and by status."""
    files = filter_relayed_rows(lines).select("file_path")
    statuses = ["invalid", *_STATUS_BY_OUTCOME.values()]
    status_counts = [
        F.count_if(F.col("fate") == status).alias(status) for status in statuses
    ]
    return (
        files.unionByName(traced.select("file_path", "fate"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(F.count("fate").alias("records"), *status_counts)
    )


def _has_extra_fields() -> Column:
    return csv_field_count(F.col("odd_text")) > len(RECORD_FIELDS)
