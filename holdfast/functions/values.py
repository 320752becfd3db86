"""Column expressions for numeric values, missing values and labels."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(number: Column) -> Column:
    """Check whether the number is null or NaN."""
    return number.isNull() | F.isnan(number)


def nan_as_null(number: Column) -> Column:
    """Convert NaN to null so that aggregations ignore it."""
    return F.when(~F.isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Convert NaN and infinite values to null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def log_bin(number: Column, bins_per_unit: int) -> Column:
    """Return the number's log-scale bin. Binning preserves order and needs no known range."""
    return F.floor(
        F.signum(number) * F.log1p(F.abs(number.cast("double"))) * bins_per_unit
    )


def has_binary_label() -> Column:
    """Check whether ``churn`` is 1 (churned) or 0 (retained).

    Other non-null values count as labels, but cannot be used for training.
    """
    return F.col("churn").isin(0, 1)
