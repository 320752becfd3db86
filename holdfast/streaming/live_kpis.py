"""Headline KPIs, maintained incrementally as rows are upserted into the prediction store.

Streaming aggregations do not support retractions, so each micro-batch looks up the rows that its
saves replace and applies the delta between the new and old rows to the running totals.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parameters import DEFAULT_TIMEFRAME
from holdfast.operators.admission import latest_saves
from holdfast.operators.filters import filter_timeframe
from holdfast.operators.frames import alias_columns, union_all
from holdfast.operators.joins import broadcast_if, fits_broadcast
from holdfast.operators.kpis import (
    KPI_TOTAL_COLUMNS,
    headline,
    aggregate_kpi_totals,
    sum_kpi_totals,
)
from holdfast.runtime.scratch import cached, materialize
from holdfast.streaming.jobs import BEFORE_FIRST_TRIGGER, LiveView, Transform, StreamJob
from holdfast.streaming.saves import AppliedSaves

_COLUMNS = (
    "customer_id",
    "subscription_type",
    "churn_prediction",
    "total_spend",
    "prediction_time",
)


def running_kpis(
    predictions: DataFrame,
    saves: DataFrame,
    job: StreamJob,
    as_of: datetime,
    days: int = DEFAULT_TIMEFRAME,
    predictions_for: Transform | None = None,
) -> LiveView:
    """Maintain KPIs per subscription type, using each customer's row with the highest ``save_no``.

    ``predictions`` is a snapshot of the store before the first save and must not change across
    restarts. Saves may arrive out of order. ``predictions_for`` returns the subset of that snapshot
    containing the given customers; without it, every micro-batch does a full scan.
    """
    initial_predictions = filter_timeframe(predictions, as_of, days).select(*_COLUMNS)
    saves = saves.select("save_no", *_COLUMNS)

    def compute_totals(df: DataFrame) -> DataFrame:
        # Sum spend by order of magnitude, so that adding and later retracting a very large amount
        # does not cause floating-point precision loss in the smaller amounts.
        magnitude = F.floor(F.log10(F.abs("total_spend") + 1) / 3).alias("magnitude")
        return aggregate_kpi_totals(
            filter_timeframe(df, as_of, days), "subscription_type", magnitude
        )

    applied_saves = AppliedSaves(job, saves.schema)
    totals_table = job.table("tallies", compute_totals(initial_predictions).schema)
    output_table = job.table(
        "output", _compute_kpis(compute_totals(initial_predictions)).schema
    )
    totals_table.append(compute_totals(initial_predictions), BEFORE_FIRST_TRIGGER)

    def update_kpis(new_saves: DataFrame, trigger_no: int) -> None:
        incoming = materialize(latest_saves(new_saves))
        applied_saves.add(incoming, trigger_no)
        customers = incoming.select("customer_id")
        snapshot_rows = predictions_for(customers) if predictions_for else predictions
        snapshot_rows = filter_timeframe(snapshot_rows, as_of, days).select(*_COLUMNS)
        existing_rows = union_all(
            [applied_saves.read_for(customers, before=trigger_no), snapshot_rows]
        ).join(
            broadcast_if(fits_broadcast(customers), customers),
            "customer_id",
            "left_semi",
        )
        with cached(latest_saves(existing_rows.select(*incoming.columns))) as old_rows:
            new_rows = latest_saves(old_rows.unionByName(incoming))
            retractions = compute_totals(old_rows).withColumns(
                {c: -F.col(c) for c in KPI_TOTAL_COLUMNS}
            )
            updated_totals = (
                union_all(
                    [
                        totals_table.read_latest(before=trigger_no),
                        retractions,
                        compute_totals(new_rows),
                    ]
                )
                .groupBy("subscription_type", "magnitude")
                .agg(*sum_kpi_totals())
            )
            totals_table.append(
                updated_totals.filter(F.col("customers") > 0), trigger_no
            )
        output_table.append(_compute_kpis(totals_table.read_latest()), trigger_no)

    return LiveView(
        job.for_each_trigger(saves, update_kpis),
        lambda: _compute_kpis(totals_table.read_latest()),
    )


def _compute_kpis(totals: DataFrame) -> DataFrame:
    merged = totals.groupBy("subscription_type").agg(*sum_kpi_totals())
    return merged.select("subscription_type", *alias_columns(headline()))
