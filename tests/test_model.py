"""Tests for preprocessing, training, scoring and model analysis."""

import math
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from holdfast.model import features
from holdfast.model.registry import ModelRegistry
from holdfast.model.scoring import ChurnModel, score, to_prediction_rows
from holdfast.model.studies import field_importance
from holdfast.model.training import (
    fit_forest,
    holdout_auc,
    train_classifier,
    get_training_split,
    training_vectors,
)
from holdfast.operators.evaluation import area_under_roc
from holdfast.operators.sampling import in_test_set, with_row_id
from holdfast.plans import models, rules_sql
from holdfast.plans.common import SCORING_CLOCK
from holdfast.schema import FEATURE_FIELDS, STORED_COLUMNS
from holdfast.sources.store import read_predictions
from holdfast.sources.tables import Tables
from tests import awkward
from tests.builders import CLOCK, make_learnable_batch, records
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)

FINAL_CLASS = "coalesce(rule_class, int(churn_probability > 0.5))"


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


@pytest.fixture(scope="module")
def training(tables):
    return train_classifier(tables.history())


def predict_probabilities(model, df, key_col="msg_offset"):
    return collect_sorted_rows(model.predict(df), key_col, "churn_probability")


def test_unknown_and_null_categories_encode_as_zeros(spark):
    train_df = records(
        spark, *[{"gender": gender} for gender in ["b", "b", "c", "", None]]
    )
    input_df = records(
        spark, *[{"gender": gender} for gender in ["b", "", "c", "B", None]]
    )
    encoded = features.one_hot_encode(input_df, features.fit_categories(train_df))
    sorted_rows = collect_sorted_rows(
        encoded, "msg_offset", "gender_index", vector_to_array("gender_encoded")
    )
    assert [row[1:] for row in sorted_rows] == [
        (0, [1, 0, 0]),
        (1, [0, 1, 0]),
        (2, [0, 0, 1]),
        (3, [0, 0, 0]),
        (3, [0, 0, 0]),
    ]


def test_feature_vector_orders_numeric_before_one_hot_and_ignores_stale_columns(spark):
    df = records(
        spark, {"gender": None}, {"gender": None, "subscription_type": "A", "age": None}
    )
    stale = df.withColumns(
        {"gender_index": F.lit(9), "contract_length_encoded": F.lit("old")}
    )
    prepared = features.prepare_features(stale, features.fit_features(df))
    assert prepared.columns == [*df.columns, "features"]
    assert collect_sorted_rows(
        prepared.select("msg_offset", vector_to_array("features"))
    ) == [
        (0, [10, 100, 40, 5, 1, 3, 10, 0, 1, 1]),
        (1, [10, 100, 40, 5, 1, 3, 10, 1, 0, 1]),
    ]


def test_high_cardinality_categories_encode_as_sparse_vectors(spark):
    history = records(
        spark, *[{"subscription_type": f"{n:05d}"} for n in range(10_001)]
    )
    feature_space = features.fit_features(history)
    prepared = features.prepare_features(
        records(spark, {"subscription_type": "10000"}), feature_space
    )
    assert len(prepared.first().features.values) == 10
    summary_df = features.describe_vectors(prepared, feature_space)
    assert collect_sorted_rows(summary_df, "vector_size", "subscription_type_slot") == [
        (10_010, 10_008)
    ]


def test_inlined_forest_matches_mllib_scores(spark, tables, training, awkward_dir):
    model = training.model
    df = tables.records().union(Tables(spark, awkward_dir).records())
    assert "UDF" not in get_physical_plan(model.predict(df))
    mllib_df = model.forest.transform(features.prepare_features(df, model.features))
    expected = dict(
        collect_sorted_rows(
            mllib_df.select("msg_offset", vector_to_array("probability")[1])
        )
    )
    assert dict(predict_probabilities(model, df)) == pytest.approx(expected, abs=1e-12)


def test_forest_uses_expected_hyperparameters(training):
    forest = training.model.forest
    assert (
        forest.getNumTrees,
        forest.getMaxBins(),
        forest.getMinInstancesPerNode(),
    ) == (8, 32, 5)
    assert max(tree.depth for tree in forest.trees) == 4


def test_model_is_independent_of_partitioning_and_holdout_labels(tables, training):
    flipped_label = F.when(in_test_set(), 1 - F.col("churn")).otherwise(F.col("churn"))
    retrained_model = train_classifier(
        tables.history().withColumn("churn", flipped_label).repartition(5)
    ).model
    assert predict_probabilities(
        retrained_model, tables.records()
    ) == predict_probabilities(training.model, tables.records())


def test_multi_partition_training_is_independent_of_input_partitioning(
    tables, training, monkeypatch
):
    monkeypatch.setattr("holdfast.model.training.ROWS_PER_TASK", 500)
    train_df = get_training_split(tables.history())
    feature_space = training.model.features
    scores = []
    for num_partitions in (2, 5):
        with training_vectors(
            train_df.repartition(num_partitions), feature_space, row_count=6_000
        ) as vectors:
            assert vectors.select(F.spark_partition_id()).distinct().count() == 12
            scores.append(
                predict_probabilities(
                    ChurnModel(feature_space, fit_forest(vectors)), tables.records()
                )
            )
    assert scores[0] == scores[1]


def test_no_model_is_trained_or_saved_without_labels(spark, tmp_path):
    data_dir = awkward.write_tables(
        tmp_path, {"training_history": [], "customer_records": []}
    )
    assert collect_sorted_rows(
        models.forest_train(spark, data_dir, f"{data_dir}/out")
    ) == [(0, 0, 0, 7, None)]
    assert not (tmp_path / "out").exists()
    assert (
        collect_sorted_values(models.training_cap_curve(spark, data_dir), "auc")
        == [None] * 4
    )


def test_holdout_auc_is_exact_and_meets_threshold(tables, training):
    holdout_df = training.model.predict(tables.history().filter(in_test_set()))
    auc = holdout_auc(training.model, tables.history())
    assert auc == pytest.approx(
        area_under_roc(holdout_df, "churn_probability").first().auc
    )
    assert auc >= 0.8


@pytest.mark.parametrize(
    ("churn", "probability"), [(0, 0.0), (1, 1.0), (2, 0.0), (None, 0.0)]
)
def test_training_without_both_classes_gives_constant_predictions_and_no_auc(
    spark, churn, probability
):
    history = with_row_id(records(spark, *make_learnable_batch(60, churn=churn)))
    model = train_classifier(history).model
    assert (model.forest is None) == (churn not in (0, 1))
    assert set(collect_sorted_values(model.predict(history), "churn_probability")) == {
        probability
    }
    assert holdout_auc(model, history) is None
    assert set(collect_sorted_values(field_importance(spark, model), "importance")) == {
        0
    }


def test_rules_and_stored_predictions_use_imputed_values(spark):
    late_payers = records(spark, {"payment_delay": 20})
    model = ChurnModel(features.fit_features(late_payers))
    scored = score(
        records(spark, {"payment_delay": None, "total_spend": math.nan}), model
    )
    stored = to_prediction_rows(scored, CLOCK.replace(microsecond=999))
    assert stored.columns == list(STORED_COLUMNS)
    columns = ("payment_delay", "total_spend", "churn_prediction", "prediction_time")
    assert collect_sorted_rows(stored, *columns) == [(20, 100.0, 1, CLOCK)]


def test_registry_serves_only_promoted_versions_from_completed_batches(
    spark, tables, training, folder
):
    registry = ModelRegistry(spark, folder)
    first = registry.register(training, tables.history())
    assert registry.serving() is None
    registry.promote(first)
    second = registry.register(training, tables.history(), trigger_batch_no=5)
    assert (registry.serving(), registry.newest()) == (first, second)
    registry.promote(second)
    registry.promote(second)
    assert (registry.serving(), registry.serving(unfinished=[5])) == (second, first)
    assert collect_sorted_rows(registry.versions()) == [first, second]


def test_training_reports_split_sizes_and_saved_model_reproduces_scores(
    spark, tables, training, folder
):
    report = models.forest_train(spark, tables.data_dir, folder.path).first()
    expected = connect_duckdb(tables.data_dir).sql("""
        SELECT count(*) FILTER (churn IN (0, 1)), 7 + count(DISTINCT gender)
            + count(DISTINCT subscription_type) + count(DISTINCT contract_length)
        FROM training_history""")
    assert [(report.labeled, report.feature_count)] == expected.fetchall()
    assert report.train_rows + report.test_rows == report.labeled
    assert abs(report.test_rows / report.labeled - 0.2) <= 2 / math.sqrt(report.labeled)
    assert report.auc >= 0.7
    loaded_model = ModelRegistry(spark, folder).load(0)
    input_df = tables.records()
    assert predict_probabilities(loaded_model, input_df) == predict_probabilities(
        training.model, input_df
    )


def test_every_record_is_scored_and_rules_override_model(spark, sample_dir):
    scored = models.records_score(spark, sample_dir)
    reference_sql = (
        f"SELECT msg_offset, customer_id, rule_class FROM ({rules_sql.RULES_DECIDE})"
    )
    expected = connect_duckdb(sample_dir).sql(reference_sql)
    assert_same_rows(scored.select("msg_offset", "customer_id", "rule_class"), expected)
    is_valid = f"churn_probability BETWEEN 0 AND 1 AND churn_prediction = {FINAL_CLASS}"
    assert scored.filter(is_valid).count() == scored.count()
    assert area_under_roc(scored, "churn_probability").first().auc >= 0.7


def test_rescoring_updates_only_predictions_and_timestamps(
    spark, tables, training, folder
):
    changes = models.store_rescore(spark, tables.data_dir, folder.path)
    before = tables.predictions()
    after = read_predictions(spark, folder)
    prediction_cols = ("customer_id", "churn_prediction")
    assert collect_sorted_rows(
        changes, "customer_id", "old_class"
    ) == collect_sorted_rows(before, *prediction_cols)
    assert collect_sorted_rows(
        changes, "customer_id", "new_class"
    ) == collect_sorted_rows(after, *prediction_cols)
    assert changes.filter(f"new_class <> {FINAL_CLASS}").isEmpty()
    expected = predict_probabilities(
        training.model, before.drop("churn_prediction"), "customer_id"
    )
    assert collect_sorted_rows(changes, "customer_id", "churn_probability") == expected
    assert set(collect_sorted_values(after, "prediction_time")) == {SCORING_CLOCK}
    updated_cols = ("churn_prediction", "prediction_time")
    assert collect_sorted_rows(after.drop(*updated_cols)) == collect_sorted_rows(
        before.drop(*updated_cols)
    )


def test_rules_effect_counts_are_consistent(spark, sample_dir):
    effect = collect_sorted_rows(models.rules_effect(spark, sample_dir))
    expected = connect_duckdb(sample_dir).sql(f"""
        SELECT CASE rule_class WHEN 1 THEN 'risk_rule' WHEN 0 THEN 'loyalty_rule' ELSE 'model' END,
            churn, count(*)
        FROM ({rules_sql.RULES_DECIDE}) JOIN customer_records USING (msg_offset)
        WHERE churn IN (0, 1) GROUP BY ALL ORDER BY ALL""")
    assert [row[:3] for row in effect] == expected.fetchall()
    for decided_by, churn, count, model_correct, final_correct in effect:
        rule_correct = count if churn == (decided_by == "risk_rule") else 0
        assert final_correct == (
            model_correct if decided_by == "model" else rule_correct
        )
    assert sum(row[3] for row in effect) > sum(row[2] for row in effect if row[1] == 0)


def test_calibration_matches_python_reference(spark, tables, training):
    bins = defaultdict(list)
    scored = training.model.predict(tables.records())
    for probability, churn in collect_sorted_rows(scored, "churn_probability", "churn"):
        if churn in (0, 1):
            bins[min(int(probability * 10), 9) / 10].append((probability, churn))
    assert collect_sorted_rows(models.score_calibration(spark, tables.data_dir)) == [
        pytest.approx((start, len(rows), *map(mean, zip(*rows, strict=True))))
        for start, rows in sorted(bins.items())
    ]


def test_feature_importance_ranks_all_ten_fields(spark, sample_dir, training):
    ranked = models.feature_importance(spark, sample_dir).orderBy("place").collect()
    fields = [row.field for row in ranked]
    assert [row.place for row in ranked] == list(range(1, 11))
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.field))
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert sum(row.slots for row in ranked) == len(training.model.features.slots)
    assert fields.index("support_calls") < fields.index("gender")


def test_tuning_saves_forest_with_highest_auc(spark, tables, training, folder):
    trials = models.forest_tuning(spark, tables.data_dir, folder.path).collect()
    sizes = (training.sizes.labeled, training.sizes.test_rows)
    assert [row[:4] for row in trials] == [
        (t, d, *sizes) for t in (8, 32) for d in (4, 8)
    ]
    (best,) = [row for row in trials if row.best]
    assert all(0.7 <= row.auc <= best.auc for row in trials)
    loaded_model = ChurnModel.load(folder / "best_model")
    assert holdout_auc(loaded_model, tables.history()) == pytest.approx(best.auc)


def test_all_training_caps_use_same_test_set(spark, sample_dir):
    curve = {
        row.cap: row for row in models.training_cap_curve(spark, sample_dir).collect()
    }
    uncapped = curve[0]
    assert uncapped.train_rows + uncapped.test_rows == uncapped.labeled
    assert curve[3_000].train_rows == pytest.approx(3_000, rel=0.1)
    assert curve[20_000].train_rows == curve[30_000].train_rows == uncapped.train_rows
    assert all(
        row.test_rows == uncapped.test_rows and row.auc >= 0.7 for row in curve.values()
    )


def test_each_cap_limits_training_rows_on_large_table(spark, large_dir):
    curve = {
        row.cap: row for row in models.training_cap_curve(spark, large_dir).collect()
    }
    assert curve.pop(0).train_rows > 100_000
    assert all(
        row.train_rows == pytest.approx(cap, rel=0.1) for cap, row in curve.items()
    )
    assert len(curve) == 3 and all(row.auc >= 0.7 for row in curve.values())


def test_feature_effect_equals_probability_change_when_masked(spark, tables, training):
    explanations = (
        models.score_explanations(spark, tables.data_dir).toArrow().to_pylist()
    )
    stored = tables.predictions()
    model = training.model
    baseline = dict(predict_probabilities(model, stored, "customer_id"))
    assert {
        row["customer_id"]: row["churn_probability"] for row in explanations
    } == baseline
    for field in ("support_calls", "contract_length"):
        masked_df = stored.withColumn(field, F.nullif(field, field))
        effects = {
            key: baseline[key] - p
            for key, p in predict_probabilities(model, masked_df, "customer_id")
        }
        assert {
            row["customer_id"]: row[f"{field}_effect"] for row in explanations
        } == effects
        assert any(effects.values())
    for row in explanations:
        top_field = min(
            FEATURE_FIELDS, key=lambda field: (-row[f"{field}_effect"], field)
        )
        assert row["top_field"] == (
            top_field if row[f"{top_field}_effect"] > 0 else None
        )
