"""Validation and deduplication of store writes. Rejecting a row does not fail its batch."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.frames import union_all
from holdfast.operators.joins import (
    SALT_COLUMN,
    broadcast_if,
    fits_broadcast,
    prefilter_by_keys,
    with_salt,
)
from holdfast.operators.ranking import first_per_key
from holdfast.runtime.scratch import materialize
from holdfast.schema import DELIVERY_ORDER, RECORD_FIELDS, TEXT_FIELDS, MAX_TEXT_LENGTHS

ACCEPTED = "accepted"
ALREADY_STORED = "already_stored"
REPEATED = "repeated"

# Upsert precedence: among a customer's rows in one group, the highest layer wins.
_STORED, _REMOVED, _SAVED = range(3)


def validate_predictions(
    records: DataFrame, stored: DataFrame, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Validate each record and add the first ``outcome`` that applies.

    ``null_field`` and ``too_long`` flag text that violates the store's constraints. Numeric fields
    never cause a rejection, because missing values are filled before the write. The remaining
    outcomes come from `first_write_wins`.
    """
    has_null = reduce(or_, (F.col(field).isNull() for field in TEXT_FIELDS))
    too_long = reduce(
        or_, (F.length(field) > limit for field, limit in MAX_TEXT_LENGTHS.items())
    )
    error = F.when(has_null, "null_field").when(too_long, "too_long")
    return first_write_wins(records, stored, order, error)


def first_write_wins(
    df: DataFrame, stored: DataFrame, order: Sequence[str], error: Column | None = None
) -> DataFrame:
    """Add an ``outcome``: a validation error, ``already_stored``, ``repeated`` or ``accepted``.

    ``order`` must have no ties. Each customer's first valid row is found by aggregation, so the
    rows of a hot key never land in a single task. Large batches are salted for the same reason.
    For small batches, neither the input nor the store is shuffled. In both cases, only the store's
    key column is read.
    """
    error = F.lit(None).cast("string") if error is None else error
    sort_key = F.struct(*order)
    small = fits_broadcast(df.select("customer_id"))
    incoming = df if small else with_salt(df, spread_by=order[-1])
    keys = ["customer_id"] if small else ["customer_id", SALT_COLUMN]

    candidates = (
        incoming.filter(error.isNull())
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("_claim"))
    )
    min_sort_key = (
        F.min("_claim").over(Window.partitionBy("customer_id")).alias("_first")
    )
    stored_ids = prefilter_by_keys(
        stored.select("customer_id"), df, "customer_id", small=small
    )
    dedup_lookup = candidates.select(*keys, min_sort_key).join(
        stored_ids.withColumn("_taken", F.lit(True)), "customer_id", "left"
    )
    dedup_outcome = (
        F.when(F.col("_taken"), ALREADY_STORED)
        .when(sort_key == F.col("_first"), ACCEPTED)
        .otherwise(REPEATED)
    )
    joined = incoming.join(broadcast_if(small, dedup_lookup), keys, "left")
    return joined.select(*df.columns, F.coalesce(error, dedup_outcome).alias("outcome"))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted rows, without the ``outcome`` column."""
    return validated.filter(F.col("outcome") == ACCEPTED).drop("outcome")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows, each with its rejection ``reason``."""
    return validated.filter(F.col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )


def latest_saves(saves: DataFrame) -> DataFrame:
    """Return the save with the highest ``save_no`` for each customer."""
    return first_per_key(saves, "customer_id", [F.desc_nulls_last("save_no")])


def upsert_predictions(
    stored: DataFrame, saves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the stored predictions with each customer's latest save upserted.

    The result is clustered for a partitioned write on the ``by`` columns, which both inputs must
    have. Full stored rows are shuffled only for that step. When the saves are too large to
    broadcast, they are joined to the stored keys alone, and each match emits a tombstone into the
    partition of the row it replaces.
    """
    saved_ids = saves.select("customer_id")
    latest = latest_saves(saves).select(*stored.columns)
    if fits_broadcast(saved_ids):
        unchanged = stored.join(F.broadcast(saved_ids), "customer_id", "left_anti")
        upserted = unchanged.unionByName(latest)
        return upserted.hint("rebalance", *by) if by else upserted
    keys = [*by, "customer_id"]
    layer = F.col("_layer")
    tombstones = stored.select(*keys).join(saved_ids, "customer_id", "left_semi")
    layers = {_STORED: stored, _REMOVED: materialize(tombstones), _SAVED: latest}
    return (
        union_all(
            df.withColumn("_layer", F.lit(priority)) for priority, df in layers.items()
        )
        .repartitionByRange(*keys)
        .withColumn("_top", F.max(layer).over(Window.partitionBy(*keys)))
        .filter(
            (layer != _REMOVED)
            & ((layer == F.col("_top")) | F.col("customer_id").isNull())
        )
        .select(*stored.columns)
    )


def find_duplicate_customers(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return repeated or already stored ids, with metrics that distinguish resends from id reuse.

    Batches and versions are counted separately. Two distinct counts in one aggregation would make
    Spark buffer and shuffle every record three times, each in a row wide enough for both keys.
    """
    records_with_id = records.filter(F.col("customer_id").isNotNull())
    customer_stats = records_with_id.groupBy("customer_id").agg(
        F.count("*").alias("records"),
        F.count_distinct("batch_no").alias("batches"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    resend_counts = (
        records_with_id.groupBy(*RECORD_FIELDS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .groupBy("customer_id")
        .agg(F.sum(F.col("copies") - 1).alias("resent"))
    )
    versions = (F.col("records") - F.coalesce("resent", F.lit(0))).alias("versions")
    metrics = ("records", versions, "batches", "first_offset", "last_offset")
    stored_ids = stored.select("customer_id", F.lit(True).alias("already_stored"))
    return (
        customer_stats.join(stored_ids, "customer_id", "left")
        .fillna({"already_stored": False})
        .filter((F.col("records") > 1) | F.col("already_stored"))
        .join(resend_counts, "customer_id", "left")
        .select("customer_id", *metrics, "already_stored")
    )
