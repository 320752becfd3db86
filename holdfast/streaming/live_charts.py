"""Streaming chart aggregates over the live feed. Late or duplicated events are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.text import empty_as_null
from holdfast.functions.times import is_valid_timestamp_string
from holdfast.operators import charts
from holdfast.operators.frames import empty_df
from holdfast.operators.kpis import sum_kpi_totals
from holdfast.operators.ranking import ranked_top_k
from holdfast.streaming.feed import NEW_PREDICTION
from holdfast.streaming.jobs import LiveView, StreamJob, state_on_disk


def running_counts(
    predictions: DataFrame, events: DataFrame, job: StreamJob
) -> LiveView:
    """Maintain counts by class and subscription type over ``predictions`` and the event stream.

    An event with an empty subscription type does not create a subscription category.
    """
    subscription_type = empty_as_null(F.col("subscription_type")).alias(
        "subscription_type"
    )
    unique_events = _deduplicate_events(
        _select_new_predictions(events).select(
            "event_no", "churn_prediction", subscription_type
        )
    )

    def merge_counts(counts: DataFrame, new_events: DataFrame) -> DataFrame:
        return charts.merge_chart_counts(counts, charts.chart_counts(new_events))

    with state_on_disk(events.sparkSession):
        return job.keep_summary(
            unique_events, charts.chart_counts(predictions), merge_counts, mode="update"
        )


def running_spend_by_tenure(
    predictions: DataFrame, events: DataFrame, job: StreamJob
) -> LiveView:
    """Maintain mean spend by tenure over ``predictions`` and events where both are non-null."""
    spend_events = _select_new_predictions(events).select(
        "event_no", "tenure", "total_spend", "churn_prediction"
    )
    unique_events = _deduplicate_events(
        spend_events.dropna(subset=["tenure", "total_spend"])
    )

    def merge_totals(totals: DataFrame, new_events: DataFrame) -> DataFrame:
        combined = totals.unionByName(charts.aggregate_by_tenure_bucket(new_events))
        return combined.groupBy("bucket_no").agg(*sum_kpi_totals())

    initial_totals = charts.aggregate_by_tenure_bucket(predictions)
    with state_on_disk(events.sparkSession):
        return job.keep_summary(
            unique_events,
            initial_totals,
            merge_totals,
            charts.tenure_chart,
            mode="update",
        )


def scatter_points(events: DataFrame, job: StreamJob) -> LiveView:
    """Emit a scatter point for each distinct event whose tenure and spend are neither null nor 0."""
    points = (
        _select_new_predictions(events)
        .filter((F.col("tenure") != 0) & (F.col("total_spend") != 0))
        .select(
            "event_no", "customer_id", charts.series_name(), "tenure", "total_spend"
        )
    )
    with state_on_disk(events.sparkSession):
        return job.keep_parts(_deduplicate_events(points), points.schema, mode="update")


def track_latest_events(
    events: DataFrame, job: StreamJob, k: int = charts.FEED_ROWS
) -> LiveView:
    """Track the ``k`` events with the latest valid prediction times, with their rank in ``place``.

    The top-k list is the only state needed: a duplicate of an evicted event is evicted again.
    """
    is_valid = F.col("customer_id").isNotNull() & is_valid_timestamp_string(
        F.col("prediction_time")
    )
    valid_events = _select_new_predictions(events).filter(is_valid)
    order = [*charts.newest_first(), F.asc("event_no")]

    def merge_top_k(current_top_k: DataFrame, new_events: DataFrame) -> DataFrame:
        # Duplicates share a dense rank, so each partition contributes at most k distinct events.
        rank = F.dense_rank().over(Window.partitionBy("task").orderBy(*order))
        candidates = (
            new_events.withColumn("task", F.spark_partition_id())
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
            .select(*current_top_k.columns)
        )
        return candidates.union(current_top_k).distinct().orderBy(*order).limit(k)

    initial_state = empty_df(events.sparkSession, valid_events.schema)
    return job.keep_summary(
        valid_events, initial_state, merge_top_k, lambda df: ranked_top_k(df, k, order)
    )


def _select_new_predictions(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == NEW_PREDICTION).select(
        "event_no", "prediction.*"
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each event once, in the micro-batch where it first arrives. Requires update mode.

    Streaming ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas an
    aggregation combines them before the shuffle. New events are identified by the micro-batch
    timestamp, which is stable on replay. Duplicates can arrive arbitrarily late, so every event
    is retained in state.
    """
    return (
        events.withColumn("trigger_time", F.current_timestamp())
        .groupBy(*events.columns)
        .agg((F.min("trigger_time") == F.max("trigger_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
