"""Training history, stored without imputation so that every refit starts from raw records."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from holdfast.operators.frames import empty_df
from holdfast.runtime.folders import Folder, Location
from holdfast.schema import RECORD_SCHEMA, struct_of
from holdfast.sources.batch_table import BatchTable

log = logging.getLogger(__name__)

# Records have no key and may contain duplicates, so each row gets an ID for sampling and splitting.
HISTORY_SCHEMA = struct_of(RECORD_SCHEMA, row_id=LongType())

# Error substrings that indicate missing or corrupt files. Any other failure, such as a cluster
# or storage outage, must not be treated as an empty history.
_MISSING_HISTORY_MARKERS = (
    "PATH_NOT_FOUND",
    "CANNOT_READ_FILE_FOOTER",
    "is not a Parquet file",
)


class History(BatchTable):
    """A job's training history table. Seed it with ``replace`` and add batches with ``append``."""

    def __init__(
        self, spark: SparkSession, path: Location, initial: Location | None = None
    ) -> None:
        super().__init__(spark, path, HISTORY_SCHEMA, initial)

    def reserve_for(self, writer_id: str) -> None:
        """Register the only writer. Unreadable batches are not attributed to another writer."""
        self.set_aside_damage()
        super().reserve_for(writer_id)

    def set_aside_damage(self) -> None:
        """Start a new, empty generation if the current generation's files are unreadable."""
        current = self._current()
        if (
            current.exists()
            and _read_if_readable(lambda: self._read_folder(current), current) is None
        ):
            self.replace(empty_df(self.spark, self.schema), forget_batches=True)

    def read_appended(self) -> DataFrame:
        """Read appended rows with their ``batch_no``, without opening the seed data files."""
        return self._read_folder(self._current()).filter(F.col("batch_no").isNotNull())

    def _holds_plain_files(self) -> bool:
        """Check for plain files. Corrupt Parquet has no history to lose, so it is ignored."""
        if self.folder.is_file() or not self.folder.names("*.parquet"):
            return self.folder.is_file()
        parquet_glob = self.folder / "*.parquet"
        reader = self.spark.read.schema(RECORD_SCHEMA)
        return (
            _read_if_readable(lambda: reader.parquet(parquet_glob.path), parquet_glob)
            is not None
        )

    def _read_initial(self, path: str) -> DataFrame:
        return history_if_readable(self.spark, path)


def read_history(spark: SparkSession, path: Location) -> DataFrame:
    """The records in a job's history folder, or in plain Parquet files.

    Plain files have no ``row_id``, so a row's file and its place there stand in for one.
    """
    folder = Folder(spark, path)
    if History.is_at(folder):
        return History(spark, folder).read()
    file_name = F.substring_index("_metadata.file_path", folder.url_path(), -1)
    records = spark.read.schema(RECORD_SCHEMA).parquet(folder.path)
    row_id = F.xxhash64(file_name, "_metadata.row_index")
    return records.select(*RECORD_SCHEMA.names, row_id.alias("row_id"))


def history_if_readable(spark: SparkSession, path: Location) -> DataFrame:
    """Like `read_history`, but log a warning and return no rows if files are missing or corrupt."""
    records = _read_if_readable(lambda: read_history(spark, path), path)
    return empty_df(spark, HISTORY_SCHEMA) if records is None else records


def describe_history(records: DataFrame) -> DataFrame:
    """Return one row with label counts and ``start_mode`` (cold if empty, otherwise warm)."""
    return records.agg(
        F.count("*").alias("records"),
        F.count("churn").alias("labeled"),
        F.count_if(F.col("churn") == 1).alias("churned"),
        F.count_if(F.col("churn") == 0).alias("retained"),
        F.when(F.count("*") > 0, "warm").otherwise("cold").alias("start_mode"),
    )


def _read_if_readable(
    read_fn: Callable[[], DataFrame], path: Location
) -> DataFrame | None:
    try:
        records = read_fn()
        log.info("The history at %s holds %d records", path, records.count())
    except (PySparkException, Py4JJavaError) as error:
        marker = next(
            (marker for marker in _MISSING_HISTORY_MARKERS if marker in str(error)),
            None,
        )
        if marker is None:
            raise
        log.warning("Going on without the history at %s: %s", path, marker)
        return None
    return records
