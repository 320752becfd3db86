"""Dashboard overview: headline KPIs and all four charts for a filtered set of predictions."""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.parameters import timeframe_start
from holdfast.functions.times import truncate_to_day, resolve_utc_time
from holdfast.operators import charts
from holdfast.operators.filters import (
    ALL_CUSTOMERS,
    SEGMENT_KEYS,
    Segment,
    filter_segment,
    filter_timeframe,
    join_requests_by_segment,
    requested_segment_keys,
    with_segment_keys,
)
from holdfast.operators.frames import literal_df, named_struct, union_all
from holdfast.operators.joins import fits_broadcast, skew_join
from holdfast.operators.kpis import headline, aggregate_kpi_totals, sum_kpi_totals
from holdfast.operators.ranking import top_k
from holdfast.schema import REPORT_REQUEST_SCHEMA


def overview(
    predictions: DataFrame,
    as_of: datetime | None = None,
    timeframe: str | None = None,
    segment: Segment = ALL_CUSTOMERS,
) -> DataFrame:
    """Build one request's overview, pushing its filters down to the scan. See `build_overviews`."""
    as_of = resolve_utc_time(as_of)
    parameters = (0, as_of, timeframe, *astuple(segment))
    request = literal_df(predictions.sparkSession, [parameters], REPORT_REQUEST_SCHEMA)
    filtered = filter_segment(filter_timeframe(predictions, as_of, timeframe), segment)
    return build_overviews(filtered, request).drop("request_id")


def earliest_start(requests: DataFrame) -> Column:
    """Return the earliest timeframe start of any request as a literal, for predicate pushdown."""
    earliest = F.min(timeframe_start(F.col("requested_at"), F.col("timeframe")))
    return F.lit(requests.agg(earliest.cast("string")).first()[0]).cast("timestamp_ntz")


def build_overviews(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the overview for each request, with one ``figure`` per ``section`` and ``label``.

    The sections are ``summary``, ``class``, ``subscription``, ``tenure`` and ``point``. A request
    that matches no rows gets only the first two, with zeros.

    The table is scanned twice regardless of the number of requests: once to pre-aggregate, and
    once for the latest rows of each segment. Only those small results are joined to the requests.
    """
    start = timeframe_start(F.col("requested_at"), F.col("timeframe"))
    parsed_requests = requests.select(
        "request_id", start.alias("start"), *requested_segment_keys()
    )
    can_broadcast = fits_broadcast(parsed_requests)
    keyed_df = with_segment_keys(predictions)

    def join_requests(df: DataFrame, spread_by: str) -> DataFrame:
        matches = join_requests_by_segment(
            df, parsed_requests, spread_by, small=can_broadcast
        )
        return matches.filter(F.col("prediction_time") >= F.col("start"))

    group_keys = [
        "prediction_time",
        *SEGMENT_KEYS,
        "subscription_type",
        charts.tenure_bucket(),
    ]
    partial_totals = aggregate_kpi_totals(
        _coarsen_times(keyed_df, parsed_requests, small=can_broadcast), *group_keys
    )

    # A timeframe only excludes old rows, so a request's latest rows are among its segments' latest.
    order = charts.newest_first()
    max_points = charts.SCATTER_POINTS
    candidates = top_k(keyed_df, max_points, order, by=SEGMENT_KEYS).drop("place")
    scatter = top_k(
        join_requests(candidates, "customer_id"), max_points, order, by=["request_id"]
    ).select(
        "request_id",
        F.lit("point").alias("section"),
        F.col("customer_id").alias("label"),
        F.col("total_spend").alias("figure"),
        "tenure",
        "churn_prediction",
    )
    return union_all(
        [
            _aggregate_sections(
                join_requests(partial_totals, "prediction_time"), parsed_requests
            ),
            scatter,
        ]
    )


def _coarsen_times(df: DataFrame, requests: DataFrame, *, small: bool) -> DataFrame:
    """Round each timestamp down to the nearest same-day timeframe start, or else to midnight.

    This leaves few distinct timestamps without moving any row across a timeframe boundary.
    """
    intervals = (
        requests.select(F.col("start").cast("date").alias("day"), "start")
        .distinct()
        .withColumn(
            "end", F.lead("start").over(Window.partitionBy("day").orderBy("start"))
        )
    )
    time = F.col("prediction_time")
    join_conditions = [
        time.cast("date") == F.col("day"),
        time >= F.col("start"),
        F.col("end").isNull() | (time < F.col("end")),
    ]
    return (
        skew_join(df, intervals, join_conditions, "customer_id", "left", small=small)
        .withColumn("prediction_time", F.coalesce("start", truncate_to_day(time)))
        .select(*df.columns)
    )


def _aggregate_sections(partial_totals: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate each request's partial totals into every section except ``point``."""
    zero_totals = requests.select(
        "request_id", F.lit(0).alias("customers"), F.lit(0).alias("churned")
    )
    grouping_sets = [["request_id"], ["request_id", "subscription_type"]]
    is_request_total = F.grouping("subscription_type") == 1
    totals = (
        union_all([partial_totals, zero_totals])
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            *sum_kpi_totals(),
            charts.tenure_series(),
            is_request_total.alias("is_whole")
        )
    )

    customers = F.col("customers")
    churned = F.col("churned")
    base_entries = [
        *[_entry("summary", name, value) for name, value in headline().items()],
        _entry(charts.CLASS_CHART, charts.CHURN, churned),
        _entry(charts.CLASS_CHART, charts.NO_CHURN, customers - churned),
    ]
    tenure_entries = [
        _entry("tenure", label, F.col("series")[bucket]["avg_spend"])
        for bucket, label in enumerate(charts.BUCKET_LABELS)
    ]
    subscription_entry = _entry(
        charts.SUBSCRIPTION_CHART, F.col("subscription_type"), customers
    )
    entries = (
        F.when(
            F.col("is_whole") & (customers > 0), F.array(*base_entries, *tenure_entries)
        )
        .when(F.col("is_whole"), F.array(*base_entries))
        .when(customers > 0, F.array(subscription_entry))
    )
    return totals.select("request_id", F.inline(entries))


def _entry(section: str, label: str | Column, value: Column) -> Column:
    return named_struct(section=section, label=label, figure=value.cast("double"))
