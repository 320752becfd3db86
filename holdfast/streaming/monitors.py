"""Streaming monitors for ingestion: received records, volume, lateness and prediction accuracy."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from holdfast.operators.delivery import hourly_ingestion_stats
from holdfast.operators.evaluation import label_agreement
from holdfast.operators.labels import DEFAULT_SCHEDULE, RetrainSchedule, batch_profiles
from holdfast.operators.ranking import top_k
from holdfast.operators.sampling import (
    DEFAULT_SHEDDING,
    OUTPUT_CAP,
    LoadShedding,
    cap_output,
    shed_load,
)
from holdfast.schema import struct_of
from holdfast.streaming.jobs import LiveView, Transform, StreamJob
from holdfast.streaming.scoring import PREVIEW_RECORDS

# A sketch retains 2**14 hashes: it is exact up to that many ids, with about 0.8% error above that.
_SKETCH_BITS = 14


def stream_snapshot(records: DataFrame, job: StreamJob, view_name: str) -> LiveView:
    """Persist every received record. Each read refreshes the temporary view ``view_name``."""
    snapshot = job.keep_rows(records)

    def read() -> DataFrame:
        snapshot.read().createOrReplaceTempView(view_name)
        return records.sparkSession.table(view_name)

    return LiveView(snapshot.query, read)


def preview_batches(
    records: DataFrame, job: StreamJob, limit: int = PREVIEW_RECORDS
) -> LiveView:
    """Keep the first ``limit`` records of each batch by offset, with their rank in ``slot``."""

    def select_earliest(df: DataFrame) -> DataFrame:
        return top_k(df, limit, [F.col("msg_offset")], by=["batch_no"], name="slot")

    return job.keep_parts(
        records, records.schema, reduce=select_earliest, merge=select_earliest
    )


def profile_batches(
    records: DataFrame, job: StreamJob, schedule: RetrainSchedule = DEFAULT_SCHEDULE
) -> LiveView:
    """Track each batch's label counts and whether it triggers retraining."""
    return job.keep_aggregate(batch_profiles(records, schedule))


def shed_batches(
    records: DataFrame, job: StreamJob, shedding: LoadShedding = DEFAULT_SHEDDING
) -> LiveView:
    """Apply load shedding to each batch. The source must publish each batch atomically."""
    schema = struct_of(records.schema, batch_records=LongType())
    return job.keep_parts(records, schema, lambda df: shed_load(df, shedding))


def cap_batches(records: DataFrame, job: StreamJob, cap: int = OUTPUT_CAP) -> LiveView:
    """Apply the output cap to each batch. The source must publish each batch atomically."""
    schema = struct_of(records.schema, dropped=LongType())
    return job.keep_parts(records, schema, lambda df: cap_output(df, cap))


def estimate_customers(records: DataFrame, job: StreamJob) -> LiveView:
    """Estimate distinct customers per batch (``customers``) and cumulatively (``customers_so_far``).

    Uses one theta sketch per batch, which is unaffected by input order or duplicate ids.
    """
    # Hash the ids first: sketches ignore empty strings, which are valid ids here.
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))

    def build_sketches(df: DataFrame) -> DataFrame:
        id_sketch = F.theta_sketch_agg("customer", _SKETCH_BITS)
        return df.groupBy("batch_no").agg(
            F.count("*").alias("records"), id_sketch.alias("ids")
        )

    def compute_estimates(partial_sketches: DataFrame) -> DataFrame:
        sketch_union = F.theta_union_agg("ids", _SKETCH_BITS)
        agg_exprs = (F.sum("records").alias("records"), sketch_union.alias("ids"))
        batches = partial_sketches.groupBy("batch_no").agg(*agg_exprs)
        return batches.select(
            "batch_no",
            "records",
            F.theta_sketch_estimate("ids").alias("customers"),
            F.theta_sketch_estimate(
                sketch_union.over(_cumulative_batch_window())
            ).alias("customers_so_far"),
        )

    hashes = records.select("batch_no", customer_hash.alias("customer"))
    return job.keep_parts(
        hashes,
        "batch_no bigint, records bigint, ids binary",
        build_sketches,
        compute_estimates,
    )


def track_intake(messages: DataFrame, job: StreamJob) -> LiveView:
    """Count messages, bytes and late messages per hour. The source must publish batches in order.

    No watermark is used, because late messages must be counted rather than dropped.
    """
    metric_columns = ("messages", "payload_bytes", "late_messages")
    metrics_ddl = ", ".join(f"{name} bigint" for name in metric_columns)
    hourly_table = job.table(
        "output", f"hour_start timestamp_ntz, {metrics_ddl}, latest timestamp_ntz"
    )

    def append_hourly_stats(batch_df: DataFrame, trigger_no: int) -> None:
        previous_stats = hourly_table.read_with_batches(without=[trigger_no])
        max_event_time = previous_stats.agg(F.max("latest").cast("string")).first()[0]
        hourly_table.append(
            hourly_ingestion_stats(
                batch_df, F.lit(max_event_time).cast("timestamp_ntz")
            ),
            trigger_no,
        )

    def read() -> DataFrame:
        return (
            hourly_table.read()
            .groupBy("hour_start")
            .agg(*[F.sum(c).alias(c) for c in metric_columns])
        )

    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).alias(
        "payload_bytes"
    )
    message_sizes = messages.select("batch_no", "msg_offset", "msg_time", payload_bytes)
    return LiveView(job.for_each_trigger(message_sizes, append_hourly_stats), read)


def track_accuracy(
    records: DataFrame, predictions_for: Transform, job: StreamJob
) -> LiveView:
    """Track per-batch agreement between labels and stored predictions, and ``running_accuracy``.

    ``predictions_for`` returns the subset of the store containing the given records' customers.
    """
    count_columns = ("labeled", "matched", "agreed")

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        batches = partial_counts.groupBy("batch_no").agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
        window = _cumulative_batch_window()
        accuracy = F.try_divide(
            F.sum("agreed").over(window), F.sum("matched").over(window)
        )
        return batches.withColumn("running_accuracy", accuracy)

    return job.keep_parts(
        records.select("batch_no", "customer_id", "churn"),
        ", ".join(f"{name} bigint" for name in ("batch_no", *count_columns)),
        lambda df: label_agreement(df, predictions_for(df)),
        merge_counts,
    )


def _cumulative_batch_window() -> WindowSpec:
    """Return an unpartitioned cumulative window, for summaries with only one row per batch."""
    return Window.orderBy("batch_no")
