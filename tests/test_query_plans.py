"""Query plan tests for performance at scale: scan counts, predicate pushdown and shuffles."""

import re

import pytest

from holdfast.operators.admission import validate_predictions, upsert_predictions
from holdfast.operators.listing import PageRequest, page
from holdfast.plans import features, listing, reports, risk, rules, sampling
from holdfast.schema import SAVE_SCHEMA
from holdfast.sources.tables import Tables
from tests.builders import frame, prediction, predictions
from tests.support import get_physical_plan, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    """Print plans untruncated and disable auto-broadcast, leaving only explicit broadcasts."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "9999"}
    with settings(spark, explain_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def find_table_scans(df, table):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("plan", "count"),
    [
        (reports.summary_kpis, 1),
        (reports.kpi_filter_grid, 1),
        (reports.kpi_daily_backfill, 1),
        (reports.chart_shares, 1),
        (reports.spend_trend, 1),
        (reports.overview_report, 2),
        (listing.listing_counts, 1),
        (listing.predictions_search, 1),
        (risk.risk_top_customers, 1),
    ],
)
def test_store_scans_are_minimal_and_prune_feedback_column(
    spark, sample_dir, plan, count
):
    scans = find_table_scans(plan(spark, sample_dir), "stored_predictions")
    assert len(scans) == count
    assert not any("customer_feedback" in scan for scan in scans)


def test_raw_parameters_are_pushed_down_as_scan_filters(spark, sample_dir):
    (scan,) = find_table_scans(
        reports.segment_filter(spark, sample_dir), "stored_predictions"
    )
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", scan)[1]
    assert "GreaterThanOrEqual(prediction_time,2025-12-01T00:00)" in pushed_filters
    assert "LessThanOrEqual(age,30)" in pushed_filters
    assert "EqualTo(churn_prediction,0)" in pushed_filters


@pytest.mark.parametrize(
    "plan",
    [
        reports.scatter_series,
        listing.predictions_search,
        rules.rules_decide,
        features.category_one_hot,
        sampling.history_sample,
        sampling.train_test_split,
    ],
)
def test_row_wise_and_top_k_jobs_do_not_shuffle(spark, sample_dir, plan):
    assert "Exchange" not in get_physical_plan(plan(spark, sample_dir))


def test_overview_pushes_down_earliest_request_cutoff(spark, sample_dir):
    for scan in find_table_scans(
        reports.overview_report(spark, sample_dir), "stored_predictions"
    ):
        assert re.search(
            r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(prediction_time", scan
        )


def test_page_bounds_use_hash_aggregate_without_sort(spark, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "holdfast.operators.listing.materialize",
        lambda df: plans.append(get_physical_plan(df)) or df,
    )
    listing.listing_pages(spark, sample_dir)
    pre_shuffle_plan = plans[0].partition("Generate")[0].rpartition("Exchange hash")[2]
    assert "HashAggregate" in pre_shuffle_plan
    assert "Sort" not in pre_shuffle_plan


def test_listing_counts_aggregate_store_before_joining_requests(spark, sample_dir):
    plan_above_scan = get_physical_plan(
        listing.listing_counts(spark, sample_dir)
    ).partition("stored_pred")[0]
    assert "partial_count" in plan_above_scan.rpartition("Join")[2]


def test_small_offset_page_uses_top_k_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        page(Tables(spark, sample_dir).predictions(), PageRequest(20, 10, 2, "desc"))
    )
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_large_upsert_uses_one_range_shuffle_and_no_join(spark, large_data_ways):
    updates_df = frame(
        spark, [prediction(save_no=1, customer_id="0", age=9)], SAVE_SCHEMA
    )
    upserted_df = upsert_predictions(predictions(spark, {}, {}), updates_df, by=["age"])
    assert (
        "Join" not in get_physical_plan(upserted_df)
        and get_physical_plan(upserted_df).count("rangepartitioning") == 1
    )
    assert collect_sorted_rows(upserted_df, "customer_id", "age") == [
        ("0", 9),
        ("1", 40),
    ]


def test_small_batch_validation_uses_broadcast_semi_join_on_store_keys(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    validated_df = validate_predictions(tables.records(), tables.predictions())
    (scan,) = find_table_scans(validated_df, "stored_predictions")
    assert scan.endswith("ReadSchema: struct<customer_id:string>")
    assert re.search("BroadcastHashJoin .*LeftSemi", get_physical_plan(validated_df))


def test_large_batch_validation_uses_salting_without_broadcast(
    spark, sample_dir, large_data_ways
):
    tables = Tables(spark, sample_dir)
    plan = get_physical_plan(
        validate_predictions(tables.records(), tables.predictions())
    )
    assert re.search(r"hashpartitioning\(customer_id#\d+, _salt", plan)
    assert "Broadcast" not in plan
    assert re.findall(r"Window \[(\w+\(\w+)", plan) == ["min(_claim"]
