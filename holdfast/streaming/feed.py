"""The live dashboard feed: an initial snapshot on connection, then one event per insert.

Every message is a JSON object with ``type`` and ``data`` fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from holdfast.functions.times import time_text
from holdfast.operators.charts import FEED_ROWS, newest_first
from holdfast.operators.frames import named_struct
from holdfast.operators.messages import json_payload
from holdfast.operators.ranking import ranked_top_k
from holdfast.schema import FEED_PREDICTION_SCHEMA, STORED_COLUMNS
from holdfast.sources.store import PredictionStore
from holdfast.sources.topics import Topic
from holdfast.streaming.jobs import BEFORE_FIRST_TRIGGER, StreamJob

SNAPSHOT = "predictions"
NEW_PREDICTION = "new_prediction"


def send_snapshot(
    predictions: DataFrame, topic: Topic, connection_no: int = 0, k: int = FEED_ROWS
) -> None:
    """Send a connection one message containing the latest ``k`` predictions, newest first.

    The message's offset is ``connection_no``. A `FolderTopic` publishes only once per number.
    """
    entries = ranked_top_k(predictions, k, newest_first()).agg(
        F.array_sort(
            F.collect_list(
                named_struct(place=F.col("place"), data=_prediction_struct())
            )
        ).alias("list")
    )
    message = named_struct(type=SNAPSHOT, data=F.col("list.data"))
    payload = json_payload(message).alias("payload")
    offset = F.lit(connection_no).cast("long").alias("msg_offset")
    topic.publish(entries.select(offset, payload), BEFORE_FIRST_TRIGGER - connection_no)


def publish_save_events(
    saves: DataFrame, topic: Topic, job: StreamJob
) -> StreamingQuery:
    """Publish an event for each save that created a row, using ``save_no`` as the offset."""
    topic.reserve_for(job.identity())
    events = saves.filter("created").select(
        F.col("save_no").alias("msg_offset"), _event_payload()
    )
    return job.for_each_trigger(events, topic.publish)


def publish_insert_events(
    store: PredictionStore, topic: Topic, job: StreamJob
) -> StreamingQuery:
    """Publish an event for each row inserted into the store, ignoring updates and compaction."""
    topic.reserve_for(job.identity())

    def publish_batch(events: DataFrame, trigger_no: int) -> None:
        topic.publish(
            events.withColumn("msg_offset", F.monotonically_increasing_id()), trigger_no
        )

    return job.for_each_trigger(store.watch().select(_event_payload()), publish_batch)


def read_feed(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse predictions from feed messages. ``seq_no`` is the snapshot rank or the event offset."""
    envelope = F.from_json(F.col("payload").cast("string"), "type string, data string")
    # Spark parses a single object as a one-element array, so this handles both message types.
    entries = F.posexplode(
        F.from_json("envelope.data", ArrayType(FEED_PREDICTION_SCHEMA))
    )
    is_snapshot = F.col("event_type") == SNAPSHOT
    seq_no = F.when(is_snapshot, F.col("pos") + 1).otherwise(F.col("msg_offset"))
    return (
        messages.select("msg_offset", envelope.alias("envelope"))
        .select("msg_offset", F.col("envelope.type").alias("event_type"), entries)
        .select(*extra_cols, "event_type", seq_no.alias("seq_no"), "col.*")
    )


def read_snapshots(messages: DataFrame) -> DataFrame:
    """Return the snapshot predictions sent to each ``connection_no``, with rank as ``place``."""
    entries = read_feed(messages, F.col("msg_offset")).filter(
        F.col("event_type") == SNAPSHOT
    )
    key_exprs = ("int(msg_offset) AS connection_no", "int(seq_no) AS place")
    return entries.selectExpr(*key_exprs, *STORED_COLUMNS)


def _event_payload() -> Column:
    return json_payload(
        named_struct(type=NEW_PREDICTION, data=_prediction_struct())
    ).alias("payload")


def _prediction_struct() -> Column:
    formatted_time = time_text(F.col("prediction_time"))
    return F.struct(*STORED_COLUMNS).withField("prediction_time", formatted_time)
