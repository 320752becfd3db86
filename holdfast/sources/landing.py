"""The landing folder, where customer records arrive as headed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from holdfast.functions.values import nan_as_null
from holdfast.operators.landing import CSV_DIALECT, RECORD_TEXT_SCHEMA
from holdfast.runtime.folders import NO_FILE_AGE_LIMIT_OPTIONS, Folder, Location
from holdfast.schema import RECORD_FIELDS, RECORD_SCHEMA, struct_of

RECORDS_PER_FILE = 1_000

# pathGlobFilter needs only one listing, whereas a glob in the path stats every file on each poll.
# Recursive lookup disables partition discovery; the relay skips files in subdirectories.
_FILE_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}

# Process a large backlog in bounded micro-batches so that progress is committed after each one.
_FILES_PER_TRIGGER = 100_000


def write_landing_csv(
    records: DataFrame, folder: Location, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Append CSV files with headers. Nulls, NaNs and empty strings are written as empty fields."""
    output_df = records.select(*RECORD_FIELDS)
    (
        output_df.withColumn("total_spend", nan_as_null(F.col("total_spend")))
        .write.mode("append")
        .options(
            **CSV_DIALECT,
            header=True,
            emptyValue="",
            maxRecordsPerFile=records_per_file,
        )
        .csv(str(folder))
    )


def read_landing_csv(spark: SparkSession, folder: Location) -> DataFrame:
    """Read records from files written by `write_landing_csv`."""
    reader = spark.read.schema(RECORD_SCHEMA).options(
        **CSV_DIALECT, header=True, multiLine=True
    )
    return reader.csv(str(folder))


def list_hidden_landing_files(spark: SparkSession, folder: Location) -> list[str]:
    """List the ``.csv`` files that Spark ignores because their names start with ``_`` or ``.``."""
    return sorted(Folder(spark, folder).names("[_.]*.csv"))


def stream_landing_csv(
    spark: SparkSession, folder: Location, multiline: bool = True
) -> DataFrame:
    """Stream landing rows from new ``.csv`` files. The ``place`` column is added downstream.

    With ``multiline``, quoted values may contain line breaks, and each file is read by one task.
    Disable it for very large files so that each line is a row and Spark can split them into blocks.
    """
    root = Folder(spark, folder)
    raw_df = (
        spark.readStream.schema(struct_of(RECORD_TEXT_SCHEMA, odd_text=StringType()))
        .options(
            **CSV_DIALECT, header=True, multiLine=multiline, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        .options(
            columnNameOfCorruptRecord="odd_text", maxFilesPerTrigger=_FILES_PER_TRIGGER
        )
        .options(**_FILE_LISTING_OPTIONS)
        .csv(root.path)
    )
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), "_metadata.file_modification_time"
    )
    return raw_df.select(
        modified_at.alias("modified_at"),
        F.substring_index("_metadata.file_path", f"{root.url_path()}/", -1).alias(
            "file_path"
        ),
        F.col("_metadata.file_block_start").alias("block_start"),
        *raw_df.columns,
    )
