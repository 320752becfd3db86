"""Preprocessing parameters for all model versions, computed together over a growing history.

Each version's history is the previous version's plus one batch. Values are therefore counted under
the version that adds them, and all versions are derived from those counts. The number of input
scans is independent of the number of versions; the remaining work is O(versions * distinct values).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import is_missing
from holdfast.operators.frames import unpivot_fields, union_all
from holdfast.operators.joins import join_batch_metadata
from holdfast.operators.labels import (
    DEFAULT_SCHEDULE,
    RetrainSchedule,
    batch_profiles,
    filter_labeled,
)
from holdfast.operators.ranking import number_rows, running_totals
from holdfast.runtime.scratch import materialize
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_VERSION_FIELD_KEY = ("model_version", "field")


def feature_versions(
    history: DataFrame, records: DataFrame, schedule: RetrainSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return the feature slots of version 0 and of each refit triggered by a batch in ``records``.

    The slots match `fit_features`, except that a numeric field with no values yet has no row.
    """
    retrain_batches = (
        batch_profiles(records, schedule).filter("retrain").select("batch_no")
    )
    versions = number_rows(retrain_batches, [F.col("batch_no")], "since")
    added_df = join_batch_metadata(filter_labeled(records), versions).filter(
        F.col("since").isNotNull()
    )
    combined_df = union_all([history.withColumn("since", F.lit(0)), added_df])
    counts = _cumulative_counts_by_version(
        materialize(_count_field_values(combined_df)), versions.count()
    )

    is_numeric = F.col("category").isNull()
    slots = union_all(
        [
            _compute_medians(counts.filter(is_numeric)),
            _assign_category_slots(counts.filter(~is_numeric)),
        ]
    )
    int_cols = [F.col(name).cast("int") for name in ("model_version", "slot")]
    return slots.select(*int_cols, "field", "category", "fill_value", "records")


def _count_field_values(df: DataFrame) -> DataFrame:
    cast_df = df.select(
        "since", *[F.col(field).cast("double") for field in NUMERIC_FEATURES]
    )
    numeric_df = unpivot_fields(cast_df, NUMERIC_FEATURES, ["since"]).filter(
        ~is_missing(F.col("value"))
    )
    categorical_df = unpivot_fields(
        df, CATEGORICAL_FEATURES, ["since"], "category"
    ).dropna()
    return (
        union_all([numeric_df, categorical_df])
        .groupBy("field", "category", "value", "since")
        .count()
    )


def _cumulative_counts_by_version(counts: DataFrame, last_version: int) -> DataFrame:
    """Return each value's cumulative ``records`` count per version, from its first appearance."""
    value_window = Window.partitionBy("field", "category", "value").orderBy("since")
    until = F.lead("since", default=last_version + 1).over(value_window) - 1
    ranges = counts.withColumns(
        {"records": F.sum("count").over(value_window), "until": until}
    )
    version = F.explode(F.sequence("since", "until")).alias("model_version")
    return ranges.select(version, "field", "category", "value", "records")


def _compute_medians(counts: DataFrame) -> DataFrame:
    """Compute each lower median: the first value whose cumulative count reaches half the total."""
    weights = counts.withColumn("weight", 2 * F.col("records"))
    # These rows have a null value, so they sort first and start the running sum at minus the total.
    offsets = counts.groupBy(*_VERSION_FIELD_KEY).agg(
        (-F.sum("records")).alias("weight")
    )
    sum_cols = {"balance": F.col("weight")}
    return (
        running_totals(
            union_all([weights, offsets]),
            [F.col("value")],
            sum_cols,
            _VERSION_FIELD_KEY,
        )
        .groupBy(*_VERSION_FIELD_KEY)
        .agg(
            F.min(F.when(F.col("balance") >= 0, F.col("value"))).alias("fill_value"),
            F.sum("records").alias("records"),
        )
        .withColumn("slot", _field_index())
    )


def _assign_category_slots(counts: DataFrame) -> DataFrame:
    order = [_field_index(), F.desc("records"), F.asc("category")]
    ranked_df = running_totals(counts, order, {"place": F.lit(1)}, by=["model_version"])
    return ranked_df.withColumn("slot", F.col("place") + len(NUMERIC_FEATURES) - 1)


def _field_index() -> Column:
    return (
        F.array_position(
            F.lit([*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]), F.col("field")
        )
        - 1
    )
