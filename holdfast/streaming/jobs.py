"""Helpers for starting streaming queries and materializing their results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from holdfast.operators.frames import empty_df
from holdfast.runtime.folders import Folder
from holdfast.runtime.scratch import scratch_scope
from holdfast.runtime.session import default_settings
from holdfast.sources.batch_table import BatchTable

Transform = Callable[[DataFrame], DataFrame]

BEFORE_FIRST_TRIGGER = -1

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, a file source compacts its whole log every ten triggers, and each trigger lists the
# last ten minutes of log files. Both make triggers slower as the log grows.
_SOURCE_LOG_CONF = {
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "0",
    "spark.sql.streaming.minBatchesToRetain": "5",
}
# By default, each rename of a local checkpoint file spawns several processes.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}
# Hadoop writes a checksum file for each local file, which doubles the cost of a trigger's three
# checkpoint entries. Tables are verified by Parquet's own checksums instead.
_NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.verify-checksum.enabled": "true",
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class LiveView:
    """A running streaming query and a ``read`` function that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its final result."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger interval and the directory holding its checkpoint and tables.

    If ``every`` is set, e.g. to ``"3 seconds"``, the query runs until stopped. Otherwise it
    processes all available input and terminates.
    """

    folder: Folder
    every: str | None = None

    def identity(self) -> str:
        """Return a job id with the same lifetime as the checkpoint and its trigger numbers."""
        return (self._checkpoint / "identity.json").first_json(uuid4().hex)

    def triggers_committed(self) -> int:
        """Return the number of committed micro-batches, which are not replayed on restart."""
        return (
            max(map(int, (self._checkpoint / "commits").names("[0-9]*")), default=-1)
            + 1
        )

    def for_each_trigger(
        self,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its number, replaying it after a failure."""

        def process_batch(batch_df: DataFrame, trigger_no: int) -> None:
            with scratch_scope(rows.sparkSession):
                handler(batch_df, trigger_no)

        return self._start(
            rows.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def table(self, name: str, schema: StructType | str) -> BatchTable:
        """Return a table in the job directory that accepts one write per trigger."""
        return BatchTable(
            self.folder.spark, self.folder / name, schema, key="trigger_no"
        )

    def keep_rows(self, rows: DataFrame) -> LiveView:
        """Write every row of the stream exactly once."""
        output = self.folder / "output"
        query = self._start(
            rows.writeStream.format("parquet").option("path", output.path)
        )
        return LiveView(
            query, lambda: output.spark.read.schema(rows.schema).parquet(output.path)
        )

    def keep_aggregate(
        self, agg_df: DataFrame, finalize: Transform = _identity
    ) -> LiveView:
        """Write a small streaming aggregate after each trigger, applying ``finalize`` first."""
        output = self.table(
            "output", finalize(empty_df(self.folder.spark, agg_df.schema)).schema
        )
        query = self._fill(output, agg_df, lambda rows, _: finalize(rows), "complete")
        return LiveView(query, output.read_latest)

    def keep_parts(
        self,
        rows: DataFrame,
        schema: StructType | str,
        reduce: Transform = _identity,
        merge: Transform = _identity,
        mode: str = "append",
    ) -> LiveView:
        """Store each micro-batch's ``reduce`` result, and ``merge`` the partial results on read."""
        output = self.table("output", schema)
        query = self._fill(output, rows, lambda batch_df, _: reduce(batch_df), mode)
        return LiveView(query, lambda: merge(output.read()))

    def keep_summary(
        self,
        rows: DataFrame,
        initial: DataFrame,
        update: Callable[[DataFrame, DataFrame], DataFrame],
        finalize: Transform = _identity,
        mode: str = "append",
    ) -> LiveView:
        """Maintain a small summary incrementally, calling ``update`` with each micro-batch.

        ``initial`` is used only on the first run, as on restart it may include the stream's rows.
        """
        output = self.table("output", initial.schema)
        output.append(initial, BEFORE_FIRST_TRIGGER)

        def update_summary(batch_df: DataFrame, trigger_no: int) -> DataFrame:
            return update(output.read_latest(before=trigger_no), batch_df)

        query = self._fill(output, rows, update_summary, mode)
        return LiveView(query, lambda: finalize(output.read_latest()))

    def _fill(
        self,
        table: BatchTable,
        rows: DataFrame,
        transform_batch: Callable[[DataFrame, int], DataFrame],
        mode: str,
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, trigger_no: int) -> None:
            if not table.has_batch(trigger_no):
                table.append(transform_batch(batch_df, trigger_no), trigger_no)
            elif mode != "append":
                # A replayed batch is already written, but must be read to update aggregation state.
                batch_df.write.format("noop").mode("append").save()

        return self.for_each_trigger(rows, write_batch, mode)

    @property
    def _checkpoint(self) -> Folder:
        return self.folder / "checkpoint"

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self._checkpoint.path)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set.

    The default provider keeps all state on the heap, so unbounded state can exhaust memory.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


@contextmanager
def quick_checkpoints(job: StreamJob) -> Iterator[None]:
    """Tune checkpointing in this context for a stateless job with thousands of short triggers.

    Settings already configured on the session are not overridden.
    """
    conf = _SOURCE_LOG_CONF | (
        _CHECKPOINT_MANAGER_CONF if job.folder.uri().startswith("file:") else {}
    )
    if job.folder.is_plain_local():
        conf |= _NO_CHECKSUM_CONF
    with default_settings(job.folder.spark, conf):
        yield
