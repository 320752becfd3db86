"""Rate-limited consumption of a topic's backlog, to avoid overloading the consumer."""

from collections import deque
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import suppress
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import union_all
from holdfast.operators.messages import decode_records
from holdfast.operators.ranking import running_totals
from holdfast.runtime.folders import Location
from holdfast.runtime.session import default_settings
from holdfast.sources.batch_table import BatchTable
from holdfast.sources.topics import PacedTopic, Topic
from holdfast.streaming.jobs import LiveView, StreamJob

MAX_CONCURRENT_WRITES = 8
TRIGGERS_PER_WRITE = 32

# Whole-stage codegen reruns on every trigger and delays the next, which is not worth it for a few
# thousand rows. Each trigger's directory is committed atomically, so it needs no _SUCCESS marker.
_SHORT_TRIGGER_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def drain_topic(topic: Topic, output_path: Location, job: StreamJob) -> LiveView:
    """Decode and write each message exactly once, in micro-batches as large as the topic allows.

    The returned view exposes the records with their ``msg_offset`` and ``trigger_no``.
    """
    messages = topic.watch().drop("msg_time")
    records = decode_records(messages)
    schema = records.drop("batch_no").schema
    sink = BatchTable(job.folder.spark, output_path, schema, key="trigger_no")
    sink.reserve_for(job.identity())
    if not isinstance(topic, PacedTopic):
        return LiveView(
            job.for_each_trigger(records, sink.append), sink.read_with_batches
        )

    batches_per_write = 1 if job.every else TRIGGERS_PER_WRITE
    writer = _SegmentWriter(sink, topic.segment_count(), batches_per_write)
    for trigger_no in range(sink.next_batch_no(), job.triggers_committed()):
        writer.take(topic.read_segment(trigger_no), trigger_no)
    writer.flush()
    with default_settings(job.folder.spark, _SHORT_TRIGGER_CONF):
        return LiveView(job.for_each_trigger(messages, writer.take), writer.read)


def summarize_drain_progress(records: DataFrame) -> DataFrame:
    """Return each trigger's offset range, total and labeled counts, and lag (``waiting``)."""
    stats = records.groupBy("trigger_no").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("messages"),
        F.count("churn").alias("labeled"),
    )
    reverse_totals = running_totals(
        stats, [F.desc("trigger_no")], {"waiting": F.col("messages")}
    )
    return reverse_totals.withColumn("waiting", F.col("waiting") - F.col("messages"))


class _SegmentWriter:
    """Decodes and writes a `PacedTopic`'s micro-batches asynchronously while the stream continues.

    Planning and committing a write costs more than processing a micro-batch, so with a large
    backlog up to ``batches_per_write`` share a write. Each write is a single task, and several run
    concurrently. Each micro-batch still gets its own directory, in order and without gaps. The
    checkpoint may be a few writes ahead of the output, so a restart must first recover those
    micro-batches from their segments. From the last trigger of the ``backlog`` onward, writes are
    synchronous, so a stream that has caught up has no pending writes.
    """

    def __init__(self, table: BatchTable, backlog: int, batches_per_write: int) -> None:
        self._table = table
        self._backlog = backlog
        self._per_write = batches_per_write
        self._lock = Lock()
        self._taken: dict[int, DataFrame] = {}
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._writes: deque[Future] = deque(maxlen=MAX_CONCURRENT_WRITES)
        self._write_in_job_group = inheritable_thread_target(table.spark)(self._write)

    def take(self, messages: DataFrame, trigger_no: int) -> None:
        """Buffer a micro-batch for the next write. Raises if a write it waits on has failed."""
        remaining = self._backlog - trigger_no - 1
        with self._lock:
            self._taken[trigger_no] = messages
            if len(self._taken) >= min(
                self._per_write, remaining // MAX_CONCURRENT_WRITES
            ):
                self._begin_write()
        if remaining <= 0:
            self.flush()

    def flush(self) -> None:
        """Write buffered micro-batches, wait for all writes and raise the first failure, if any."""
        with self._lock:
            if self._taken:
                self._begin_write()
            writes = self._writes.copy()
        _await_writes(writes)

    def read(self) -> DataFrame:
        """Flush pending writes and return all records received so far."""
        self.flush()
        return self._table.read_with_batches()

    def _begin_write(self) -> None:
        if (
            len(self._writes) == MAX_CONCURRENT_WRITES
            and self._writes[0].exception() is not None
        ):
            _await_writes(self._writes)
        prev_write = self._writes[-1] if self._writes else None
        self._writes.append(
            self._pool.submit(self._write_in_job_group, self._taken, prev_write)
        )
        self._taken = {}

    def _write(self, batches: dict[int, DataFrame], prev_write: Future | None) -> None:
        records = decode_records(_union_triggers(batches).coalesce(1))
        before_commit = prev_write.result if prev_write else None
        while True:
            # Retry on conflict: a just-stopped run may commit some of the same batches first.
            with suppress(FileExistsError):
                if len(batches) == 1:
                    return self._table.append(records, min(batches), before_commit)
                return self._table.append_batches(records, batches, before_commit)


def _union_triggers(batches: dict[int, DataFrame]) -> DataFrame:
    """Union micro-batches and add ``trigger_no``, asserting that it matches the segment number."""
    # A string literal is not inlined in the generated code, so the code is compiled only once.
    messages = union_all(
        [df.withColumn("turn", F.lit(str(n))) for n, df in batches.items()]
    )
    in_order = F.col("batch_no").cast("string") == F.col("turn")
    check = F.assert_true(
        in_order, "A segment came out of turn; were its files dated anew?"
    )
    return (
        messages.filter(check.isNull())
        .drop("turn")
        .withColumnRenamed("batch_no", "trigger_no")
    )


def _await_writes(writes: deque[Future]) -> None:
    """Wait for all ``writes`` to finish, then raise the first failure, if any."""
    wait(writes)
    for write in writes:
        write.result()
