"""Label coverage, the retraining schedule and the latest label per customer."""

from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import has_binary_label

Count = TypeVar("Count", int, Column)


@dataclass(frozen=True)
class RetrainSchedule:
    """Every ``every``-th batch triggers retraining if it has more than ``labels_above`` labels."""

    every: int = 5
    labels_above: int = 100

    def is_due(self, batch_no: Count, labeled_count: Count) -> bool | Column:
        """Return whether the batch triggers retraining. Accepts integers or columns."""
        return (batch_no % self.every == 0) & (labeled_count > self.labels_above)


DEFAULT_SCHEDULE = RetrainSchedule()


def filter_labeled(records: DataFrame) -> DataFrame:
    """Return the records with a non-null label, regardless of its value."""
    return records.filter(F.col("churn").isNotNull())


def label_profile(records: DataFrame, *by: str) -> DataFrame:
    """Count the ``records`` of each group, and how many are ``labeled`` and ``unlabeled``."""
    counts = records.groupBy(*by).agg(
        F.count("*").alias("records"), F.count("churn").alias("labeled")
    )
    return counts.withColumn("unlabeled", F.col("records") - F.col("labeled"))


def batch_profiles(
    records: DataFrame, schedule: RetrainSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return each batch's label profile with a ``retrain`` flag set by the schedule."""
    is_due = schedule.is_due(F.col("batch_no"), F.col("labeled"))
    return label_profile(records, "batch_no").withColumn("retrain", is_due)


def retraining_batches(
    records: DataFrame, schedule: RetrainSchedule = DEFAULT_SCHEDULE
) -> list[int]:
    """Return the batch numbers that trigger retraining, in ascending order."""
    due_batches = batch_profiles(records, schedule).filter("retrain").select("batch_no")
    return sorted(row.batch_no for row in due_batches.collect())


def latest_outcomes(records: DataFrame) -> DataFrame:
    """Return the latest binary (0 or 1) ``churn`` label for each customer."""
    labeled = records.filter(has_binary_label() & F.col("customer_id").isNotNull())
    return labeled.groupBy("customer_id").agg(
        F.max_by("churn", "msg_offset").alias("churn")
    )
