"""Relay new landing files to the topic, publishing one message per record."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.landing import (
    EXCLUDED_NAME,
    assign_offsets,
    filter_relayed_rows,
    filter_rows_with_extra_fields,
    parse_records,
)
from holdfast.operators.messages import encode_records
from holdfast.runtime.folders import Location
from holdfast.runtime.scratch import cached
from holdfast.sources.landing import list_hidden_landing_files, stream_landing_csv
from holdfast.sources.topics import Topic
from holdfast.streaming.jobs import LiveView, StreamJob

log = logging.getLogger(__name__)

POLL_INTERVAL = "10 seconds"


def relay_folder(
    folder: Location,
    topic: Topic,
    job: StreamJob,
    exclude: str = EXCLUDED_NAME,
    multiline: bool = True,
) -> LiveView:
    """Watch a landing folder and `relay` its files. Hidden ones are reported at the start."""
    for name in list_hidden_landing_files(job.folder.spark, folder):
        log.warning(
            "Skipping the hidden landing file %s; rename it to have it relayed", name
        )
    return relay(
        stream_landing_csv(job.folder.spark, folder, multiline), topic, job, exclude
    )


def relay(
    landing_rows: DataFrame, topic: Topic, job: StreamJob, exclude: str = EXCLUDED_NAME
) -> LiveView:
    """Publish a stream of landing rows, oldest file first, and return a view of quarantined rows.

    The job's checkpoint tracks processed files, so they are not republished after a restart.
    """
    topic.reserve_for(job.identity())
    quarantine = job.table(
        "quarantine", filter_rows_with_extra_fields(landing_rows).schema
    )

    def publish_batch(batch_df: DataFrame, trigger_no: int) -> None:
        if "place" not in batch_df.columns:
            # Each task reads its file split sequentially, so row order is stable across retries.
            batch_df = batch_df.withColumn("place", F.monotonically_increasing_id())
        with cached(batch_df):
            quarantine.append(filter_rows_with_extra_fields(batch_df), trigger_no)
            topic.publish(
                encode_records(assign_offsets(parse_records(batch_df))), trigger_no
            )

    return LiveView(
        job.for_each_trigger(filter_relayed_rows(landing_rows, exclude), publish_batch),
        quarantine.read,
    )
