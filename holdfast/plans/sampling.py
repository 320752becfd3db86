"""Sampling jobs that bound training cost, and load-shedding jobs that guard against overload."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import sampling
from holdfast.operators.labels import retraining_batches
from holdfast.operators.sampling import BOUNDED_TRAINING
from holdfast.plans.common import stream_job
from holdfast.schema import RECORD_FIELDS
from holdfast.sources.tables import Tables
from holdfast.streaming.history import history_rows
from holdfast.streaming.monitors import cap_batches, shed_batches


def history_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training history for each training size cap."""
    samples_df = sampling.sample_to_caps(
        Tables(spark, data_dir).history(), astuple(BOUNDED_TRAINING)
    )
    return samples_df.select("cap", *RECORD_FIELDS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled record to the train or test set using an 80/20 split."""
    split_df = sampling.train_test_split(
        history_rows(Tables(spark, data_dir).records())
    )
    return split_df.select("msg_offset", "customer_id", "churn", "side")


def retraining_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each retraining batch, combine samples of the history and the batch's labeled records."""
    tables = Tables(spark, data_dir)
    batch_numbers = retraining_batches(tables.records())
    history_sample_df = sampling.sample_to_cap(
        tables.history(), BOUNDED_TRAINING.history
    )
    labeled_df = history_rows(
        tables.records().filter(F.col("batch_no").isin(batch_numbers))
    )
    return sampling.retraining_set(
        history_sample_df.withColumn(
            "batch_no", F.explode(F.lit(batch_numbers).cast("array<bigint>"))
        ),
        sampling.sample_batches(labeled_df, BOUNDED_TRAINING.fresh, "fresh"),
    ).select("batch_no", "origin", *RECORD_FIELDS)


def batch_shed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the records left after downsampling batches of over 10,000 rows to about 3,000."""
    records_df = Tables(spark, data_dir).watch("customer_records")
    projected_df = records_df.select("msg_offset", "batch_no", "customer_id", "churn")
    return shed_batches(projected_df, stream_job(spark, output)).finish()


def batch_output_cap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the earliest 2,000 records of each batch and the number dropped by the cap."""
    records_df = Tables(spark, data_dir).watch("customer_records")
    projected_df = records_df.select("msg_offset", "batch_no", "customer_id")
    return cap_batches(projected_df, stream_job(spark, output)).finish()
