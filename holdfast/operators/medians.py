"""Exact and approximate medians of numeric fields, and median imputation."""

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.values import is_missing, log_bin, nan_as_null
from holdfast.operators.frames import unpivot_fields, named_struct, union_all
from holdfast.schema import NUMERIC_FEATURES

# The first histogram is logarithmic, so the value range need not be known. At this resolution each
# integer below 128 has its own bin, and the full range of doubles needs under 200,000 bins.
_BINS_PER_LOG_UNIT = 128
_REFINEMENT_BINS = 16_384


class Median(NamedTuple):
    """A field's median and the number of values it was computed from."""

    value: float
    records: int


class _SearchRange(NamedTuple):
    """An inclusive range from ``low`` to ``high``, and the target's 1-based ``rank`` within it."""

    rank: int
    low: float
    high: float


def lower_medians(
    df: DataFrame, fields: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, Median]:
    """Compute the exact lower median of each field, ignoring nulls and NaNs.

    Instead of sorting, each pass builds a histogram and narrows the search to the bin containing
    the median, until that bin has one distinct value. Only histograms are shuffled, and each pass
    reads only the unresolved fields. Small integers take one pass and amounts in cents take two.
    """
    initial_bin = log_bin(F.col("value"), _BINS_PER_LOG_UNIT)
    histograms = _histograms(_non_missing_values(df, fields), initial_bin)
    if empty := [field for field in fields if field not in histograms]:
        raise ValueError(f"No values to take a median from in: {', '.join(empty)}")

    counts = {field: sum(bin_.size for bin_ in histograms[field]) for field in fields}
    targets = {
        field: _locate_rank((counts[field] + 1) // 2, histograms[field])
        for field in fields
    }
    while unresolved := {
        field: target for field, target in targets.items() if target.low < target.high
    }:
        for field, histogram in _refine_histograms(df, unresolved).items():
            targets[field] = _locate_rank(unresolved[field].rank, histogram)
    return {field: Median(targets[field].low, counts[field]) for field in fields}


def impute_median(df: DataFrame, medians: Mapping[str, Median]) -> DataFrame:
    """Replace nulls and NaNs with each field's median, preserving column order and types."""
    imputed_columns = {}
    for field, median in medians.items():
        fill_value = F.lit(median.value).cast(df.schema[field].dataType)
        imputed_columns[field] = F.when(is_missing(F.col(field)), fill_value).otherwise(
            F.col(field)
        )
    return df.withColumns(imputed_columns)


def estimate_medians(
    df: DataFrame, fields: Sequence[str] = NUMERIC_FEATURES, rank_error: float = 0.001
) -> DataFrame:
    """Approximate each field's median in a single pass, within a relative ``rank_error``."""
    # Request half the allowed error to leave a margin for the sketch's own rank rounding.
    accuracy = round(2 / rank_error)
    summaries = []
    for field in fields:
        value = nan_as_null(F.col(field).cast("double"))
        summaries.append(
            named_struct(
                field=field,
                present=F.count(value),
                missing=F.count("*") - F.count(value),
                median_value=F.percentile_approx(value, 0.5, accuracy),
            )
        )
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def _non_missing_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    numeric_df = df.select(*[F.col(field).cast("double") for field in fields])
    return unpivot_fields(numeric_df, fields).filter(~is_missing(F.col("value")))


def _refine_histograms(
    df: DataFrame, targets: Mapping[str, _SearchRange]
) -> dict[str, list[Row]]:
    """Build an equal-width histogram over each field's search range."""
    binned_dfs = []
    for field, (_, low, high) in targets.items():
        in_range_df = _non_missing_values(
            df.filter(F.col(field).between(low, high)), [field]
        )
        normalized = (F.col("value") - low) / (high - low)
        binned_dfs.append(
            in_range_df.withColumn("part", F.floor(normalized * _REFINEMENT_BINS))
        )
    histograms = _histograms(union_all(binned_dfs), F.col("part"))
    return {field: histograms.get(field, []) for field in targets}


def _histograms(values: DataFrame, bin_index: Column) -> dict[str, list[Row]]:
    """Collect each field's bins in ascending order. The bin count is bounded for any input size."""
    bins = values.groupBy("field", bin_index.alias("bin_no")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    by_field = groupby(sorted(bins.collect()), key=lambda bin_: bin_.field)
    return {field: list(histogram) for field, histogram in by_field}


def _locate_rank(rank: int, histogram: Sequence[Row]) -> _SearchRange:
    for bin_ in histogram:
        if rank <= bin_.size:
            return _SearchRange(rank, bin_.low, bin_.high)
        rank -= bin_.size
    raise RuntimeError("The rows changed while their median was being taken")
