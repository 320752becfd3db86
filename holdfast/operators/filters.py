"""Dashboard filters over stored predictions. Invalid filter values are ignored."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.parameters import (
    AGE_BANDS,
    DEFAULT_TIMEFRAME,
    age_band,
    normalize_case,
    in_age_band,
    integer_parameter,
    parse_age_band,
    matches_search,
    searchable_columns,
    timeframe_start,
)
from holdfast.functions.times import timestamp_literal
from holdfast.operators.joins import skew_join

# The three columns on which a request can set an equality filter.
SEGMENT_KEYS = ("plan", "age_band", "churn_prediction")


@dataclass(frozen=True)
class Segment:
    """The raw values of the subscription, age and class filters."""

    subscription_type: str | None = None
    age_range: str | None = None
    churn_prediction: str | None = None


ALL_CUSTOMERS = Segment()


def timeframe_cutoff(
    as_of: datetime | None, days: int | str | None = DEFAULT_TIMEFRAME
) -> Column:
    """Return the start of a timeframe as a constant expression."""
    return timeframe_start(timestamp_literal(as_of), _string_literal(days))


def filter_timeframe(
    predictions: DataFrame,
    as_of: datetime | None,
    days: int | str | None = DEFAULT_TIMEFRAME,
) -> DataFrame:
    """Keep predictions from ``days`` days before ``as_of`` onwards. There is no upper bound."""
    return predictions.filter(F.col("prediction_time") >= timeframe_cutoff(as_of, days))


def filter_subscription(
    predictions: DataFrame, subscription_type: str | None
) -> DataFrame:
    """Filter predictions by subscription type. Case is ignored; spaces and accents are not."""
    requested = normalize_case(_string_literal(subscription_type))
    return predictions.filter(
        requested.isNull() | (F.lower("subscription_type") == requested)
    )


def filter_age_band(predictions: DataFrame, band: str | None) -> DataFrame:
    """Filter predictions to one of the `AGE_BANDS`."""
    return (
        predictions.filter(in_age_band(F.col("age"), band))
        if band in AGE_BANDS
        else predictions
    )


def filter_class(
    predictions: DataFrame, churn_prediction: int | str | None
) -> DataFrame:
    """Filter predictions by predicted class. 0 is a valid value and is not treated as unset."""
    requested = integer_parameter(_string_literal(churn_prediction))
    return predictions.filter(
        requested.isNull() | (F.col("churn_prediction") == requested)
    )


def filter_segment(predictions: DataFrame, segment: Segment) -> DataFrame:
    """Apply the segment's subscription, age and class filters."""
    return (
        predictions.transform(filter_subscription, segment.subscription_type)
        .transform(filter_age_band, segment.age_range)
        .transform(filter_class, segment.churn_prediction)
    )


def search(predictions: DataFrame, text: str | None) -> DataFrame:
    """Return predictions whose id or subscription type contains ``text``, ignoring case."""
    term = normalize_case(_string_literal(text))
    searchable = predictions.withColumns(searchable_columns())
    return searchable.filter(term.isNull() | matches_search(term)).select(
        *predictions.columns
    )


def with_segment_keys(predictions: DataFrame) -> DataFrame:
    """Add the derived `SEGMENT_KEYS` columns, ``plan`` and ``age_band``."""
    return predictions.withColumns(
        {"plan": F.lower("subscription_type"), "age_band": age_band(F.col("age"))}
    )


def requested_segment_keys() -> list[Column]:
    """Parse a raw request's filter value for each of the `SEGMENT_KEYS`. Null means no filter."""
    return [
        normalize_case(F.col("subscription_type")).alias("wanted_plan"),
        parse_age_band(F.col("age_range")).alias("wanted_age_band"),
        integer_parameter(F.col("churn_prediction")).alias("wanted_churn_prediction"),
    ]


def join_requests_by_segment(
    df: DataFrame,
    requests: DataFrame,
    spread_by: str,
    extra_conditions: Sequence[Column] = (),
    *,
    small: bool,
) -> DataFrame:
    """Join rows with `SEGMENT_KEYS` to the requests whose `requested_segment_keys` match them.

    A request sets one of eight combinations of the three filters, encoded as a bitmask. Each row
    is exploded over the bitmasks in use, which allows a hash join and avoids comparing rows with
    non-matching requests. ``extra_conditions`` adds equality conditions to the join. See
    `skew_join` for ``spread_by``.
    """
    requested = [F.col(f"wanted_{key}") for key in SEGMENT_KEYS]
    flags = [
        F.when(value.isNull(), 0).otherwise(2**bit)
        for bit, value in enumerate(requested)
    ]
    active_masks = sorted(requests.agg(F.collect_set(sum(flags))).first()[0])
    filter_mask = F.explode(F.lit(active_masks).cast("array<int>"))
    key_conditions = [
        F.when(F.getbit("_filters", F.lit(bit)) == 1, F.col(key)).eqNullSafe(
            requested[bit]
        )
        for bit, key in enumerate(SEGMENT_KEYS)
    ]
    mask_condition = F.col("_filters") == sum(flags)
    exploded = df.withColumn("_filters", filter_mask)
    on = [mask_condition, *key_conditions, *extra_conditions]
    return skew_join(exploded, requests, on, spread_by, small=small).drop("_filters")


def _string_literal(value: int | str | None) -> Column:
    return F.lit(value).cast("string")
