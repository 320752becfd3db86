"""Model analysis: feature importance, hyperparameter tuning, learning curves and backtesting."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.values import has_binary_label
from holdfast.model.features import fit_features
from holdfast.model.scoring import ChurnModel
from holdfast.model.training import (
    ForestSettings,
    fit_and_split,
    fit_forest,
    holdout_auc,
    split_sizes,
    get_training_split,
    training_vectors,
)
from holdfast.operators.evaluation import area_under_roc
from holdfast.operators.frames import literal_df, union_all
from holdfast.operators.sampling import sample_to_cap
from holdfast.runtime.scratch import materialize
from holdfast.runtime.session import map_concurrently, run_concurrently
from holdfast.schema import FEATURE_FIELDS

FOREST_GRID = tuple(
    ForestSettings(trees, depth) for trees, depth in product((8, 32), (4, 8))
)
NO_CAP = 0


def field_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return each input field's slot count, impurity-based feature importance and rank."""
    slots = model.features.slots
    importances = (
        [0.0] * len(slots) if model.forest is None else model.forest.featureImportances
    )
    by_field = {field: [] for field in FEATURE_FIELDS}
    for index, slot in enumerate(slots):
        by_field[slot.field].append(float(importances[index]))
    ranked_fields = sorted(by_field, key=lambda field: (-sum(by_field[field]), field))
    rows = [
        (field, len(by_field[field]), sum(by_field[field]), rank)
        for rank, field in enumerate(ranked_fields, start=1)
    ]
    return literal_df(
        spark, rows, "field string, slots int, importance double, place int"
    )


def tune_forest(
    history: DataFrame, grid: Sequence[ForestSettings] = FOREST_GRID
) -> tuple[DataFrame, ChurnModel]:
    """Run a grid search on one shared train/test split and return the AUCs and the best model.

    Ties are broken by fewest trees, then lowest maximum depth.
    """
    spark = history.sparkSession
    features, sizes = fit_and_split(history)
    with training_vectors(
        get_training_split(history), features, sizes.train_rows
    ) as vectors:

        def run_trial(settings: ForestSettings) -> tuple[ChurnModel, float | None]:
            model = ChurnModel(features, fit_forest(vectors, settings))
            return model, holdout_auc(model, history)

        trials = dict(zip(grid, map_concurrently(spark, run_trial, grid), strict=True))

    best = min(grid, key=lambda s: (-(trials[s][1] or 0), s.trees, s.max_depth))
    rows = [
        (
            settings.trees,
            settings.max_depth,
            sizes.labeled,
            sizes.test_rows,
            auc,
            settings == best,
        )
        for settings, (_, auc) in trials.items()
    ]
    schema = "trees int, max_depth int, labeled bigint, test_rows bigint, auc double, best boolean"
    return literal_df(spark, rows, schema), trials[best][0]


def learning_curve(df: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Return each cap's AUC on a shared holdout set.

    Each model is trained on about ``cap`` rows, or on all training rows for ``NO_CAP``.
    """
    spark = df.sparkSession
    df = df.select("row_id", "churn", *FEATURE_FIELDS)
    sizes = split_sizes(df)

    def run_trial(cap: int) -> tuple[int, float | None]:
        if sizes.train_rows == 0:
            return 0, None
        train_df = get_training_split(df)
        if cap != NO_CAP:
            train_df = materialize(sample_to_cap(train_df, cap).hint("rebalance"))
        features, train_rows = run_concurrently(
            spark, lambda: fit_features(train_df), train_df.count
        )
        with training_vectors(train_df, features, train_rows) as vectors:
            model = ChurnModel(features, fit_forest(vectors))
        return train_rows, holdout_auc(model, df)

    # Caps that cover the whole training set are equivalent to NO_CAP and reuse its trial.
    effective_caps = [NO_CAP if cap >= sizes.train_rows else cap for cap in caps]
    distinct_caps = sorted(set(effective_caps))
    results = dict(
        zip(
            distinct_caps,
            map_concurrently(spark, run_trial, distinct_caps),
            strict=True,
        )
    )
    curve = [
        (cap, sizes.labeled, train_rows, sizes.test_rows, auc)
        for cap, (train_rows, auc) in zip(
            caps, map(results.get, effective_caps), strict=True
        )
    ]
    schema = "cap int, labeled bigint, train_rows bigint, test_rows bigint, auc double"
    return literal_df(spark, curve, schema)


def backtest(
    df: DataFrame, batch_versions: DataFrame, load_model: Callable[[int], ChurnModel]
) -> DataFrame:
    """Compare the AUC of each batch's serving version with that of version 0."""
    labeled_df = df.filter(has_binary_label()).select(
        "batch_no", "churn", *FEATURE_FIELDS
    )
    # Each version serves a contiguous range of batches, so this collects one row per version.
    ranges = (
        batch_versions.groupBy("model_version")
        .agg(F.min("batch_no"), F.max("batch_no"))
        .collect()
    )
    test_sets = {
        version: labeled_df.filter(F.col("batch_no").between(*bounds))
        for version, *bounds in ranges
    }
    test_sets[0] = labeled_df

    def score_version(version: int) -> DataFrame:
        return (
            load_model(version)
            .predict(test_sets[version])
            .withColumn("scored_by", F.lit(version))
        )

    scores = union_all(map_concurrently(df.sparkSession, score_version, test_sets))
    aucs = area_under_roc(scores, "churn_probability", by=["batch_no", "scored_by"])
    auc, scored_by = F.col("auc"), F.col("scored_by")
    return (
        batch_versions.select("batch_no", "model_version")
        .join(aucs, "batch_no", "left")
        .groupBy("batch_no", "model_version")
        .agg(
            F.coalesce(F.max(F.col("positives") + F.col("negatives")), F.lit(0)).alias(
                "labeled"
            ),
            F.max(F.when(scored_by == F.col("model_version"), auc)).alias(
                "serving_auc"
            ),
            F.max(F.when(scored_by == 0, auc)).alias("first_auc"),
        )
    )
