"""Tests for filters, KPIs, charts and the listing, using small, manually verifiable datasets."""

from datetime import timedelta

import pytest

from holdfast.operators import charts, filters, kpis, listing
from holdfast.operators.filters import Segment
from holdfast.operators.listing import PageRequest
from holdfast.operators.overview import overview
from holdfast.operators.searches import search_all
from holdfast.plans.listing_sql import PREDICTIONS_SEARCH
from holdfast.schema import LISTING_REQUEST_SCHEMA
from holdfast.sources.tables import Tables
from tests.builders import CLOCK, frame, predictions
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    collect_sorted_values,
)


def ids(df):
    return collect_sorted_values(df, "customer_id")


@pytest.mark.parametrize("days", [30, "30", " +30 ", "soon", "", None])
def test_timeframe_includes_cutoff_and_has_no_upper_bound(spark, days):
    cutoff = CLOCK - timedelta(days=30)
    timestamps = [cutoff, cutoff - timedelta(seconds=1), CLOCK + timedelta(days=9)]
    stored_df = predictions(spark, *[{"prediction_time": ts} for ts in timestamps])
    assert ids(filters.filter_timeframe(stored_df, CLOCK, days)) == ["0", "2"]


@pytest.mark.parametrize(
    ("segment", "expected"),
    [
        (Segment(), "012"),
        (Segment("", "65+", "yes"), "012"),
        (Segment(subscription_type="bASIC"), "01"),
        (Segment(age_range="18-30"), "1"),
        (Segment(age_range="51+"), "2"),
        (Segment(churn_prediction="0"), "02"),
        (Segment("Basic", "51+", "0"), ""),
    ],
)
def test_segment_filters(spark, segment, expected):
    stored_df = predictions(
        spark,
        {"subscription_type": "Basic", "age": 17},
        {"subscription_type": "BASIC", "age": 30, "churn_prediction": 1},
        {"subscription_type": "Basic ", "age": 51},
    )
    assert ids(filters.filter_segment(stored_df, segment)) == list(expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [("EMI", "0"), ("%", "1"), ("2", "2"), ("2B", ""), ("", "012")],
)
def test_search_matches_literal_text_within_single_column(spark, text, expected):
    stored_df = predictions(
        spark, {"subscription_type": "Premium"}, {"subscription_type": "50%"}, {}
    )
    assert ids(filters.search(stored_df, text)) == list(expected)


def test_bulk_search_by_substring_lookup_matches_reference_sql(
    spark, awkward_dir, both_ways
):
    tables = Tables(spark, awkward_dir)
    searchable_df = tables.predictions().select(
        "customer_id", "subscription_type", "churn_prediction"
    )
    matches_df = search_all(
        searchable_df, tables.read("listing_requests"), max_inline=1
    )
    assert_same_rows(matches_df, connect_duckdb(awkward_dir).sql(PREDICTIONS_SEARCH))


def test_summary_kpis_round_half_up_and_are_zero_for_empty_input(spark):
    stored_df = predictions(
        spark, {"churn_prediction": 1, "total_spend": 104.0}, *[{}] * 31
    )
    assert collect_sorted_rows(kpis.summary_kpis(stored_df)) == [(32, 3.13, 100.13)]
    assert collect_sorted_rows(kpis.summary_kpis(predictions(spark))) == [(0, 0.0, 0.0)]


def test_percentages_round_up_and_need_not_sum_to_100(spark):
    stored_df = predictions(
        spark, {"churn_prediction": 1}, {"churn_prediction": 2}, *[{}] * 6
    )
    percentages_df = charts.with_percent_of_total(charts.class_distribution(stored_df))
    assert collect_sorted_rows(percentages_df) == [
        ("class", "Churn", 1, 13),
        ("class", "No Churn", 7, 88),
    ]
    assert collect_sorted_rows(charts.subscription_distribution(stored_df)) == [
        ("subscription", "Basic", 8)
    ]


def test_tenure_buckets_exclude_upper_bound(spark):
    stored_df = predictions(
        spark, *[{"tenure": tenure} for tenure in (-1, 9, 10, 59, 60)]
    )
    counts = dict(
        collect_sorted_rows(charts.spend_by_tenure(stored_df), "label", "customers")
    )
    assert counts == {
        "0-10": 1,
        "10-20": 1,
        "20-30": 0,
        "30-40": 0,
        "40-50": 0,
        "50-60": 1,
    }


def test_spend_trend_treats_empty_buckets_as_zero(spark):
    bucket_rows = [
        {"tenure": 10 * bucket, "total_spend": 500.0 + 20 * bucket}
        for bucket in range(4)
    ]
    ((_, slope, intercept),) = collect_sorted_rows(
        charts.spend_trend_by(predictions(spark, *bucket_rows))
    )
    assert (slope, intercept) == pytest.approx((-115.428571, 641.904762))


def test_spend_trend_is_null_when_no_bucket_has_spend(spark):
    assert (
        collect_sorted_values(
            charts.spend_trend(predictions(spark, {"tenure": 70})), "trend"
        )
        == [None] * 6
    )


def test_unknown_classes_count_toward_scatter_limit_but_are_not_plotted(spark):
    stored_df = predictions(spark, {"churn_prediction": 2}, {"churn_prediction": 1}, {})
    points_df = charts.with_class_series(charts.latest_scatter_points(stored_df, k=2))
    assert collect_sorted_rows(points_df, "customer_id", "series") == [("1", "churned")]


def test_overview_returns_metrics_for_segment(spark):
    stored_df = predictions(
        spark, {"churn_prediction": 1, "total_spend": 50.0}, {}, {"age": 60}
    )
    report_df = overview(stored_df, CLOCK, "7", Segment(age_range="31-50"))
    metrics = {row[:2]: row[2] for row in collect_sorted_rows(report_df)}
    assert metrics == {
        ("summary", "total_customers"): 2,
        ("summary", "churn_rate"): 50,
        ("summary", "avg_spend"): 75,
        ("class", "Churn"): 1,
        ("class", "No Churn"): 1,
        ("subscription", "Basic"): 2,
        ("point", "0"): 50,
        ("point", "1"): 100,
        **{
            ("tenure", label): 75 if label == "10-20" else 0
            for label in charts.BUCKET_LABELS
        },
    }


def test_empty_overview_has_only_zeros(spark):
    report_df = overview(predictions(spark, {}), CLOCK, segment=Segment("Gold"))
    assert (
        collect_sorted_rows(report_df, "section", "figure")
        == [("class", 0)] * 2 + [("summary", 0)] * 3
    )


parametrize_max_top_k = pytest.mark.parametrize(
    "max_top_k", [1_000, 0], ids=["top-k", "bounded"]
)


@parametrize_max_top_k
def test_page_sorts_ids_lexicographically_and_is_capped_at_50_rows(spark, max_top_k):
    stored_df = predictions(spark, *[{}] * 120, {"age": 20})
    age_segment = Segment(age_range="31-50")
    page_rows = listing.page(
        stored_df, PageRequest(1, 500), age_segment, max_top_k
    ).collect()
    assert [row.customer_id for row in page_rows] == sorted(map(str, range(120)))[1:51]
    assert page_rows[0][:3] == (2, 121, 120)
    assert page_rows[0].prediction_time == "2026-03-01 00:00:00"


@parametrize_max_top_k
def test_descending_sort_puts_prefix_after_longer_strings(spark, max_top_k):
    customer_ids = ["ab", "", "é", "abc", "B", "😀", "～"]
    stored_df = predictions(
        spark, *[{"customer_id": customer_id} for customer_id in customer_ids]
    )
    page_rows = listing.page(
        stored_df, PageRequest(order_dir="desc"), max_top_k=max_top_k
    ).collect()
    assert [row.customer_id for row in page_rows] == sorted(customer_ids, reverse=True)


def test_zero_length_page_is_empty(spark):
    assert listing.page(predictions(spark, {}), PageRequest(page_length=0)).isEmpty()


@pytest.mark.parametrize(
    "parameter", [{"page_start": -1}, {"page_length": "ten"}, {"order_column": ""}]
)
def test_invalid_pagination_fails_only_affected_request(spark, parameter):
    (param_name,) = parameter
    with pytest.raises(ValueError, match=param_name):
        listing.page(predictions(spark), PageRequest(**parameter))

    requests = [
        {"request_id": 1},
        {"request_id": 2, param_name: str(parameter[param_name])},
    ]
    errors_df = listing.request_errors(frame(spark, requests, LISTING_REQUEST_SCHEMA))
    assert collect_sorted_rows(errors_df) == [
        (2, f"{param_name} must be an integer of 0 or more")
    ]
