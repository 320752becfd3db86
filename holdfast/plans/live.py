"""Streaming jobs for the dashboard's live event feed and metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.ranking import number_rows
from holdfast.plans.common import REPORT_CLOCK, recent_predictions, stream_job
from holdfast.runtime.scratch import job_folder, materialize
from holdfast.sources.store import PredictionStore
from holdfast.sources.tables import Tables
from holdfast.sources.topics import FolderTopic
from holdfast.streaming import feed, live_charts
from holdfast.streaming.live_kpis import running_kpis
from holdfast.streaming.monitors import track_accuracy


def live_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ten latest predictions, then every insert, and return the published events."""
    tables = Tables(spark, data_dir)
    job = stream_job(spark, output)
    topic = FolderTopic(spark, job.folder / "topic")
    feed.send_snapshot(tables.predictions(), topic)
    feed.publish_save_events(
        tables.watch_paced("prediction_saves"), topic, job
    ).awaitTermination()
    return feed.read_feed(topic.read())


def store_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the saves into the store and publish one event per new customer, ignoring updates.

    Changes are captured from the store itself, so the feed also covers writers that do not publish
    their own events, such as the scoring job.
    """
    tables = Tables(spark, data_dir)
    job = stream_job(spark, output)
    store = PredictionStore(
        spark, job.folder / "store", tables.path("stored_predictions")
    )
    store.upsert(tables.read("prediction_saves"))
    topic = FolderTopic(spark, job.folder / "topic")
    feed.publish_insert_events(store, topic, job).awaitTermination()
    return feed.read_feed(topic.read()).drop("seq_no")


def live_connect_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None, stretches: int = 4
) -> DataFrame:
    """Return the snapshot of the ten latest predictions sent to each dashboard on connect.

    Saves are upserted in ``stretches`` equal chunks. One dashboard connects before the first chunk
    and another after each chunk.
    """
    tables = Tables(spark, data_dir)
    output_dir = job_folder(spark, output)
    store = PredictionStore(
        spark, output_dir / "store", tables.path("stored_predictions")
    )
    topic = FolderTopic(spark, output_dir / "topic")
    saves = number_rows(tables.read("prediction_saves"), [F.col("save_no")])
    # Materialize in row number order so each chunk's range filter can skip the other chunks' data.
    saves = materialize(saves)
    save_count = saves.count()
    feed.send_snapshot(store.read(), topic)
    for connection_no in range(1, stretches + 1):
        previous_end, chunk_end = (
            save_count * n // stretches for n in (connection_no - 1, connection_no)
        )
        store.upsert(saves.filter(F.col("row_no").between(previous_end + 1, chunk_end)))
        feed.send_snapshot(store.read(), topic, connection_no)
    return feed.read_snapshots(topic.read())


def live_chart_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = REPORT_CLOCK,
) -> DataFrame:
    """Count predictions by class and by subscription over the last 30 days plus feed events."""
    stored = recent_predictions(spark, data_dir, clock)
    events = Tables(spark, data_dir).watch_paced("feed_events")
    return live_charts.running_counts(
        stored, events, stream_job(spark, output)
    ).finish()


def live_spend_by_tenure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = REPORT_CLOCK,
) -> DataFrame:
    """Compute average spend by tenure over the last 30 days plus feed events."""
    stored = recent_predictions(spark, data_dir, clock)
    events = Tables(spark, data_dir).watch_paced("feed_events")
    return live_charts.running_spend_by_tenure(
        stored, events, stream_job(spark, output)
    ).finish()


def live_scatter_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the scatter chart points derived from feed events."""
    events = Tables(spark, data_dir).watch_paced("feed_events")
    return live_charts.scatter_points(events, stream_job(spark, output)).finish()


def live_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the feed's ten latest predictions for newly connected dashboards."""
    events = Tables(spark, data_dir).watch_paced("feed_events")
    return live_charts.track_latest_events(events, stream_job(spark, output)).finish()


def live_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = REPORT_CLOCK,
) -> DataFrame:
    """Maintain 30-day KPIs per subscription type as inserts and updates arrive."""
    tables = Tables(spark, data_dir)
    job = stream_job(spark, output)
    stored = tables.predictions()
    saves = tables.watch_paced("prediction_saves")
    return running_kpis(
        stored, saves, job, clock, predictions_for=tables.predictions_for
    ).finish()


def live_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the accuracy of the stored predictions against each batch's labels."""
    tables = Tables(spark, data_dir)
    job = stream_job(spark, output)
    records = tables.watch_paced("customer_records")
    return track_accuracy(records, tables.predictions_for, job).finish()
