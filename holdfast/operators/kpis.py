"""Headline KPIs: customers scored, churn rate and average spend.

Every KPI is derived from additive totals. The store is scanned once into a few partial aggregates,
and overlapping selections are then rolled up from those instead of from the raw rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parameters import (
    AGE_BANDS,
    CLASS_LABELS,
    DEFAULT_TIMEFRAME,
    SUBSCRIPTION_TYPES,
    TIMEFRAMES,
    age_band,
)
from holdfast.functions.times import subtract_days, timestamp_literal
from holdfast.operators.filters import filter_timeframe
from holdfast.operators.frames import alias_columns, literal_df

KPI_TOTAL_COLUMNS = ("customers", "churned", "spend")
ALL_OPTION = "all"


def aggregate_kpi_totals(predictions: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``customers`` and ``churned`` (class 1) customers, and sum ``spend``, per group."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("churn_prediction") == 1).alias("churned"),
        F.sum("total_spend").alias("spend"),
    )


def sum_kpi_totals() -> list[Column]:
    """Return the aggregate expressions that merge partial KPI totals."""
    return [F.sum(name).alias(name) for name in KPI_TOTAL_COLUMNS]


def mean_or_zero(total: Column, count: Column) -> Column:
    """Return the mean, or 0 if there is nothing to average, so the dashboard shows no gaps."""
    return F.coalesce(F.try_divide(total, count), F.lit(0.0))


def headline(decimals: int | None = 2) -> dict[str, Column]:
    """Derive the three headline KPIs from totals, rounded half up. Empty totals yield zeros."""
    customers = F.col("customers")
    means = {
        "churn_rate": mean_or_zero(100.0 * F.col("churned"), customers),
        "avg_spend": mean_or_zero(F.col("spend"), customers),
    }
    if decimals is not None:
        means = {name: F.round(mean, decimals) for name, mean in means.items()}
    return {"total_customers": customers, **means}


def summary_kpis(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute the headline KPIs per group, or as a single row for all predictions."""
    return aggregate_kpi_totals(predictions, *by).select(
        *by, *alias_columns(headline())
    )


def kpis_by_timeframe(
    predictions: DataFrame, as_of: datetime, timeframes: Sequence[int] = TIMEFRAMES
) -> DataFrame:
    """Compute the headline KPIs for each timeframe."""
    return _kpis_by_filters(predictions, as_of, timeframes, {})


def kpi_grid(
    predictions: DataFrame, as_of: datetime, timeframes: Sequence[int] = TIMEFRAMES
) -> DataFrame:
    """Compute the headline KPIs for every combination of the four dashboard filters."""
    plan = F.lower("subscription_type")
    plan_option = F.coalesce(
        *[F.when(plan == name.lower(), name) for name in SUBSCRIPTION_TYPES]
    )
    predicted = F.col("churn_prediction")
    class_option = F.coalesce(
        *[F.when(predicted == int(name), name) for name in CLASS_LABELS]
    )
    filters = {
        "subscription_filter": (plan_option, SUBSCRIPTION_TYPES),
        "age_filter": (age_band(F.col("age")), AGE_BANDS),
        "class_filter": (class_option, CLASS_LABELS),
    }
    return _kpis_by_filters(predictions, as_of, timeframes, filters)


def daily_kpis(predictions: DataFrame, days: int = DEFAULT_TIMEFRAME) -> DataFrame:
    """Compute rolling headline KPIs over the ``days`` days ending on each day with predictions."""
    daily = aggregate_kpi_totals(
        predictions, F.col("prediction_time").cast("date").alias("day")
    )
    new_customers = F.sum(F.when(F.col("lag") == 0, F.col("customers")))
    return (
        daily.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "lag").alias("report_date"))
        .agg(new_customers.alias("new_customers"), *sum_kpi_totals())
        .filter(F.col("new_customers").isNotNull())
        .select("report_date", "new_customers", *alias_columns(headline()))
    )


def _kpis_by_filters(
    predictions: DataFrame,
    as_of: datetime,
    timeframes: Sequence[int],
    filters: Mapping[str, tuple[Column, Iterable[Any]]],
) -> DataFrame:
    """Compute the headline KPIs for every combination of timeframe and filter options.

    ``filters`` maps each filter name to an expression for a row's option and all of its options.
    """
    time = F.col("prediction_time")
    shortest_timeframe = F.coalesce(
        *[
            F.when(time >= subtract_days(timestamp_literal(as_of), F.lit(n)), n)
            for n in sorted(timeframes)
        ]
    )
    filter_columns = [column.alias(name) for name, (column, _) in filters.items()]
    recent = filter_timeframe(predictions, as_of, max(timeframes))
    totals = (
        aggregate_kpi_totals(
            recent, shortest_timeframe.alias("shortest"), *filter_columns
        )
        .withColumn("timeframe_days", F.explode(F.lit(list(timeframes))))
        .filter(F.col("timeframe_days") >= F.col("shortest"))
    )
    for name in filters:
        totals = totals.withColumn(name, F.explode(F.array(name, F.lit(ALL_OPTION))))

    keys = ["timeframe_days", *filters]
    totals = totals.dropna(subset=keys).select(*keys, *KPI_TOTAL_COLUMNS)
    combinations = product(
        timeframes, *[(ALL_OPTION, *options) for _, options in filters.values()]
    )
    zeros = literal_df(
        totals.sparkSession, [(*c, 0, 0, 0.0) for c in combinations], totals.schema
    )
    merged = totals.union(zeros).groupBy(*keys).agg(*sum_kpi_totals())
    return merged.select(*keys, *alias_columns(headline()))
