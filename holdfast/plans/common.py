"""Default reference times and streaming setup shared by the built-in jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.parameters import DEFAULT_TIMEFRAME
from holdfast.operators.filters import timeframe_cutoff
from holdfast.runtime.scratch import job_folder
from holdfast.sources.tables import Tables
from holdfast.streaming.jobs import StreamJob

# Jobs take the current time as a parameter so that runs over the same tables are reproducible.
REPORT_CLOCK = datetime(2026, 3, 1)
SCORING_CLOCK = datetime(2026, 3, 15)


def stream_job(spark: SparkSession, output: str | None) -> StreamJob:
    """Create a job that processes the available input, resuming if ``output`` was used before."""
    return StreamJob(job_folder(spark, output))


def recent_predictions(
    spark: SparkSession,
    data_dir: str,
    clock: datetime,
    days: int | str = DEFAULT_TIMEFRAME,
) -> DataFrame:
    """Read the stored predictions within the ``days`` lookback window from ``clock``."""
    return Tables(spark, data_dir).predictions(since=timeframe_cutoff(clock, days))
