"""Topics of keyless messages, backed by Kafka or the file system."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import timestamp_literal
from holdfast.operators.ranking import number_rows
from holdfast.runtime.folders import Folder, Location
from holdfast.runtime.scratch import scratch_scope
from holdfast.runtime.session import num_shuffle_partitions
from holdfast.sources.batch_table import BatchTable

MESSAGES_PER_TRIGGER = 5_000

_MESSAGE_COLUMNS = "msg_offset bigint, msg_time timestamp_ntz, payload binary"


class Topic(Protocol):
    """A topic whose messages are read as ``msg_offset``, ``msg_time`` and ``payload``."""

    def reserve_for(self, publisher: str) -> None:
        """Register a publisher. Raises if the topic cannot accept its batches."""

    def publish(self, messages: DataFrame, batch_no: int) -> None:
        """Publish each ``payload``, ordered by ``msg_offset`` within the batch."""

    def read(self) -> DataFrame:
        """Read all messages published so far, with a ``batch_no`` column."""

    def watch(self) -> DataFrame:
        """Stream all messages from the earliest offset."""


class FolderTopic:
    """A Parquet-backed topic that stores a single publisher's batches and offsets exactly once."""

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self._messages = BatchTable(spark, path, _MESSAGE_COLUMNS)

    def reserve_for(self, publisher: str) -> None:
        self._messages.reserve_for(publisher)

    def publish(self, messages: DataFrame, batch_no: int) -> None:
        self._messages.append(
            messages.withColumn("msg_time", timestamp_literal()), batch_no
        )

    def publish_missing(self, messages: DataFrame) -> None:
        """Publish a new batch of the messages whose ``msg_offset`` is not yet in the topic."""
        missing = messages.join(self._messages.read(), "msg_offset", "left_anti")
        if not missing.isEmpty():
            self.publish(missing, self._messages.next_batch_no())

    def read(self) -> DataFrame:
        return self._messages.read_with_batches()

    def watch(self) -> DataFrame:
        return self._messages.watch()


class PacedTopic(FolderTopic):
    """A rate-limited `FolderTopic` that delivers at most ``limit`` messages per trigger.

    Published messages are split by offset into as many segments of that size as needed. Each
    trigger reads the next segment and uses the segment number as its ``batch_no``.
    """

    def __init__(
        self, spark: SparkSession, path: Location, limit: int = MESSAGES_PER_TRIGGER
    ) -> None:
        self._messages = _SegmentStore(spark, path, limit)

    def read(self) -> DataFrame:
        return _with_segment_batch_no(super().read())

    def watch(self) -> DataFrame:
        return _with_segment_batch_no(self._messages.watch_rows(maxFilesPerTrigger=1))

    def segment_count(self) -> int:
        """Return the number of triggers needed to deliver all messages published so far."""
        return self._messages.segment_count()

    def read_segment(self, segment_no: int) -> DataFrame:
        """Read one segment's messages without opening the other segments' files."""
        return _with_segment_batch_no(self._messages.read_segment(segment_no))


class _SegmentStore(BatchTable):
    """Stores one file per segment, setting modification times so streams read them in order."""

    def __init__(self, spark: SparkSession, path: Location, limit: int) -> None:
        if limit < 1:
            raise ValueError(f"The limit must be at least 1, not {limit}")
        super().__init__(spark, path, _MESSAGE_COLUMNS)
        self._limit = limit
        self._batches = self.folder / "generation=*" / "batch_no=*"

    def segment_count(self) -> int:
        return max(self._batches.numbers("segment"), default=-1) + 1

    def read_segment(self, segment_no: int) -> DataFrame:
        files = self._batches / f"segment={segment_no}" / "*.parquet"
        return self.spark.read.schema(self.schema).parquet(files.path)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        segment = F.floor((F.col("row_no") - 1) / self._limit) + self.segment_count()
        with scratch_scope(self.spark):
            numbered = number_rows(df, [F.col("msg_offset")])
            segments = (
                numbered.withColumn("segment", segment)
                .drop("row_no")
                .repartition("segment")
            )
            writer = segments.write.option("maxRecordsPerFile", self._limit)
            writer.partitionBy("segment").parquet(folder.path)
        base_time_ms = (self.folder / "_opened.json").first_json(
            time.time_ns() // 10**6
        )
        for segment_no in folder.numbers("segment"):
            segment_dir = folder / f"segment={segment_no}"
            (file_name,) = segment_dir.names("*.parquet")
            (segment_dir / file_name).set_modified(base_time_ms + segment_no)


def _with_segment_batch_no(messages: DataFrame) -> DataFrame:
    segment_no = F.regexp_extract(F.input_file_name(), ".*/segment=([0-9]+)/", 1)
    return messages.withColumn("batch_no", segment_no.cast("long"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Kafka assigns its own offsets, and a replayed batch is sent again, which the store tolerates
    because the first write wins. Kafka guarantees order only within a partition, so messages are
    partitioned by customer and sent in order. ``options`` passes security settings to Spark.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 1
    max_offsets_per_trigger: int | None = MESSAGES_PER_TRIGGER
    min_read_tasks: int = 12
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reserve_for(self, publisher: str) -> None:
        """Do nothing, since Kafka supports multiple publishers."""

    def publish(self, messages: DataFrame, batch_no: int) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read(self) -> DataFrame:
        records = self.spark.read.format("kafka").options(**self.read_options()).load()
        return self.in_batches(self.to_messages(records))

    def watch(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        if self.max_offsets_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.max_offsets_per_trigger)
        return self.to_messages(reader.load())

    def write_options(self) -> dict[str, str]:
        """Return producer options: leader-only acks, 16 KiB batches and in-order delivery."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "1",
            "kafka.batch.size": "16384",
            "kafka.max.in.flight.requests.per.connection": "1",
            **self.options,
        }

    def read_options(self) -> dict[str, str]:
        """Return consumer options: start at the earliest offset and skip any lost to retention."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(self.min_read_tasks),
            "fetchOffset.numRetries": "8",
            **self.options,
        }

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, repartitioned by customer and sorted by offset."""
        customer_id = F.get_json_object(
            F.col("payload").cast("string"), "$.customer_id"
        )
        return (
            messages.withColumn(
                "partition", F.pmod(F.hash(customer_id), F.lit(self.partitions))
            )
            .repartition(num_shuffle_partitions(self.spark), customer_id)
            .sortWithinPartitions("msg_offset")
            .select("partition", F.col("payload").alias("value"))
        )

    def in_batches(self, messages: DataFrame) -> DataFrame:
        """Add the ``batch_no`` of the micro-batch in which a new stream would read each message."""
        if self.max_offsets_per_trigger is None:
            return messages.withColumn("batch_no", F.lit(0).cast("long"))
        position = F.col("msg_offset") - messages.agg(F.min("msg_offset")).scalar()
        return messages.withColumn(
            "batch_no", F.floor(position / self.max_offsets_per_trigger)
        )

    def to_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, interleaving partition offsets to make them unique."""
        partition = F.when(
            F.col("partition") < self.partitions, F.col("partition")
        ).otherwise(
            F.raise_error(
                F.lit(f"Topic {self.name} has more than {self.partitions} partitions")
            )
        )
        return records.select(
            (F.col("offset") * self.partitions + partition).alias("msg_offset"),
            F.convert_timezone(None, F.lit("UTC"), "timestamp").alias("msg_time"),
            F.col("value").alias("payload"),
        )
