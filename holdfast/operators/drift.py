"""Feature drift between incoming records and the model's training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import log_bin, nan_as_null
from holdfast.operators.frames import unpivot_fields
from holdfast.schema import FEATURE_FIELDS, NUMERIC_FEATURES

# Each bin is about 20% wider than the previous one, which suits both counts and amounts.
_BINS_PER_LOG_UNIT = 5


def feature_drift(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``records`` count and the ``distance`` from ``history`` per batch and feature.

    The metric is the total variation distance: the fraction of the batch, from 0 to 1, that would
    have to change value to match the historical distribution. Missing values form their own bin.
    Sampling noise alone gives a batch of n records a distance of about 1 / sqrt(n).
    """
    expected = _distribution(history).select(
        "field", "bin", F.col("share").alias("expected")
    )
    overlap = F.sum(F.least("share", F.coalesce("expected", F.lit(0.0))))
    return (
        _distribution(records, "batch_no")
        .join(expected, ["field", "bin"], "left")
        .groupBy("batch_no", "field")
        .agg(
            F.sum("count").alias("records"),
            F.greatest(1 - overlap, F.lit(0.0)).alias("distance"),
        )
    )


def _distribution(df: DataFrame, *by: str) -> DataFrame:
    """Compute each bin's ``count`` and ``share``. Bins are structs so null bins match in joins."""
    numeric_bins = {
        field: log_bin(nan_as_null(F.col(field)), _BINS_PER_LOG_UNIT).cast("string")
        for field in NUMERIC_FEATURES
    }
    values = unpivot_fields(df.withColumns(numeric_bins), FEATURE_FIELDS, keep=by)
    total = F.sum("count").over(Window.partitionBy(*by, "field"))
    return (
        values.groupBy(*by, "field", "value")
        .count()
        .withColumns({"bin": F.struct("value"), "share": F.col("count") / total})
    )
