"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``.

The predictions and the history may also be directories maintained by a scoring job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from holdfast import schema
from holdfast.runtime.folders import NO_FILE_AGE_LIMIT_OPTIONS, Folder
from holdfast.sources.history import read_history
from holdfast.sources.store import read_predictions, read_predictions_for

BYTES_PER_TRIGGER = "spark.holdfast.bytesPerTrigger"
DEFAULT_BYTES_PER_TRIGGER = 32 * 2**30

SCHEMAS = {
    "customer_records": schema.DELIVERED_RECORD_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "landing_lines": schema.LANDING_LINE_SCHEMA,
    "training_history": schema.RECORD_SCHEMA,
    "stored_predictions": schema.PREDICTION_SCHEMA,
    "prediction_saves": schema.SAVE_SCHEMA,
    "feed_events": schema.FEED_EVENT_SCHEMA,
    "report_requests": schema.REPORT_REQUEST_SCHEMA,
    "listing_requests": schema.LISTING_REQUEST_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reads each table with its declared schema, as a batch or as a stream."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> Folder:
        return Folder(self.spark, self.data_dir) / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table).path)

    def watch(self, table: str, **options: str) -> DataFrame:
        """Stream the table's existing and future files. Each trigger reads all new files."""
        path = self.path(table)
        if path.is_file():
            # A file stream requires a directory or a glob, so match a single file with a glob.
            path = self.path(f"{{{table}}}")
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(
            **NO_FILE_AGE_LIMIT_OPTIONS, **options
        )
        return reader.parquet(path.path)

    def watch_paced(self, table: str) -> DataFrame:
        """Like `watch`, but limit each trigger to `BYTES_PER_TRIGGER` or a single larger file.

        Remaining files are deferred to later triggers. A batch that spans files may be split,
        so use this only for jobs whose result does not depend on micro-batch boundaries.
        """
        max_bytes = self.spark.conf.get(
            BYTES_PER_TRIGGER, str(DEFAULT_BYTES_PER_TRIGGER)
        )
        return self.watch(table, maxBytesPerTrigger=max_bytes)

    def records(self) -> DataFrame:
        return self.read("customer_records")

    def predictions(self, since: Column | None = None) -> DataFrame:
        return read_predictions(self.spark, self.path("stored_predictions"), since)

    def predictions_for(self, customers: DataFrame) -> DataFrame:
        return read_predictions_for(self.path("stored_predictions"), customers)

    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("training_history"))
