"""Tests that fitting preprocessing for all versions at once matches a standalone fit."""

from holdfast.model.features import fit_features
from holdfast.model.refits import feature_versions
from holdfast.operators.frames import union_all
from holdfast.operators.labels import RetrainSchedule, filter_labeled
from holdfast.sources.tables import Tables
from tests.support import collect_sorted_rows


def test_versioned_feature_slots_match_standalone_fit(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    records_df = (
        tables.records()
        .drop("batch_no")
        .selectExpr("*", "pmod(msg_offset, 41) AS batch_no")
    )
    slots = collect_sorted_rows(
        feature_versions(tables.history(), records_df, RetrainSchedule(1, 0))
    )
    assert {version for version, *_ in slots} == set(range(42))

    training_df = union_all(
        [tables.history(), filter_labeled(records_df).filter("batch_no < 23")]
    )
    expected = [
        (23, index, *slot) for index, slot in enumerate(fit_features(training_df).slots)
    ]
    assert [slot for slot in slots if slot[0] == 23] == expected
