"""Ingestion jobs and data quality checks for landing files and topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.delivery import find_offset_gaps
from holdfast.operators.landing import (
    audit_files,
    count_record_statuses,
    parse_landing_lines,
    trace_records,
)
from holdfast.operators.messages import audit_fields, decode_records, encode_records
from holdfast.plans.common import stream_job
from holdfast.runtime.scratch import job_folder, materialize
from holdfast.runtime.session import limit_listing_parallelism
from holdfast.schema import RECORD_FIELDS
from holdfast.sources.landing import read_landing_csv, write_landing_csv
from holdfast.sources.tables import Tables
from holdfast.sources.topics import MESSAGES_PER_TRIGGER, FolderTopic, PacedTopic
from holdfast.streaming import monitors
from holdfast.streaming.drain import summarize_drain_progress, drain_topic
from holdfast.streaming.jobs import quick_checkpoints
from holdfast.streaming.relay import relay

LABELS_RECEIVED = """
    SELECT subscription_type, churn, count(*) AS records,
           count(DISTINCT customer_id) AS customers, max(msg_offset) AS last_offset
    FROM received_records
    GROUP BY subscription_type, churn
"""


def landing_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all customer records as landing CSV files and read them back."""
    landing_dir = job_folder(spark, output)
    write_landing_csv(Tables(spark, data_dir).records(), landing_dir)
    return read_landing_csv(spark, landing_dir)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's relay status and malformed line counts."""
    return audit_files(Tables(spark, data_dir).read("landing_lines"))


def landing_relay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay the landing lines to a topic and return each message with its decoded fields."""
    job = stream_job(spark, output)
    topic = FolderTopic(spark, job.folder / "topic")
    lines = Tables(spark, data_dir).watch_paced("landing_lines")
    relay(parse_landing_lines(lines), topic, job).finish()
    message = F.col("payload").cast("string").alias("message")
    return decode_records(topic.read().select(message, "payload"))


def landing_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile landing files against the store and count the lost records per file.

    Lost records are written to ``lost/run=N`` with their file and line number for replay.
    """
    tables = Tables(spark, data_dir)
    lines = tables.read("landing_lines")
    reconciled = materialize(trace_records(lines, tables.predictions()))
    lost_dir = (job_folder(spark, output) / "lost").next_child("run")
    reconciled.filter(F.col("fate") == "lost").drop("fate").write.parquet(lost_dir.path)
    return count_record_statuses(lines, reconciled)


def records_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the customer records to a topic and return the published messages."""
    topic = FolderTopic(spark, job_folder(spark, output))
    topic.publish_missing(encode_records(Tables(spark, data_dir).records()))
    message = F.col("payload").cast("string")
    customer_id = F.from_json(message, "customer_id string")["customer_id"].alias(
        "customer_id"
    )
    return topic.read().select("msg_offset", customer_id, message.alias("message"))


def messages_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the stream into one typed record per message, including malformed messages."""
    messages = (
        Tables(spark, data_dir)
        .watch_paced("topic_messages")
        .select("msg_offset", "payload")
    )
    return stream_job(spark, output).keep_rows(decode_records(messages)).finish()


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often decoding yields no value, by record field and reason."""
    return audit_fields(Tables(spark, data_dir).read("topic_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return find_offset_gaps(Tables(spark, data_dir).read("topic_messages"))


def topic_backlog_drain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = MESSAGES_PER_TRIGGER,
) -> DataFrame:
    """Decode the backlog, at most ``limit`` messages per trigger, and return per-trigger stats."""
    job = stream_job(spark, output)
    topic = PacedTopic(spark, job.folder / "topic", limit)
    topic.publish_missing(Tables(spark, data_dir).read("topic_messages"))
    with quick_checkpoints(job), limit_listing_parallelism(spark):
        return summarize_drain_progress(
            drain_topic(topic, job.folder / "records", job).finish()
        )


def stream_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expose the record stream as the ``received_records`` view and query its label counts."""
    records = Tables(spark, data_dir).watch_paced("customer_records")
    monitors.stream_snapshot(
        records, stream_job(spark, output), "received_records"
    ).finish()
    return spark.sql(LABELS_RECEIVED)


def batch_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first two records of each batch, exactly as received."""
    records = Tables(spark, data_dir).watch_paced("customer_records")
    preview = monitors.preview_batches(records, stream_job(spark, output)).finish()
    return preview.select("batch_no", "slot", "msg_offset", *RECORD_FIELDS)


def batch_label_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each batch's labeled and unlabeled counts and whether it triggers retraining."""
    records = Tables(spark, data_dir).watch_paced("customer_records")
    return monitors.profile_batches(records, stream_job(spark, output)).finish()


def intake_per_hour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the topic's messages, payload bytes and late arrivals per hour."""
    messages = Tables(spark, data_dir).watch("topic_messages")
    return monitors.track_intake(messages, stream_job(spark, output)).finish()


def customers_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct customer counts."""
    records = Tables(spark, data_dir).watch("customer_records")
    return monitors.estimate_customers(records, stream_job(spark, output)).finish()
