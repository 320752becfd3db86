"""Boundary tests for the column expressions."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from holdfast.functions import parameters, risk, text, times, values
from holdfast.functions.draws import uniform
from holdfast.functions.rules import BusinessRules, RiskRule
from holdfast.operators.risk import with_risk
from holdfast.operators.rules import explain_rules, override_with_rules
from tests.builders import make_column_df, predictions, records
from tests.support import collect_sorted_rows

LOYAL_CUSTOMER = {
    "tenure": 25,
    "total_spend": 500.01,
    "last_interaction": 6,
    "payment_delay": 0,
}
THRESHOLD_VALUES = {
    "payment_delay": 15,
    "support_calls": 5,
    "usage_frequency": 2,
    "last_interaction": 30,
}
RULE_CASES = [
    (THRESHOLD_VALUES, "model", None),
    ({"payment_delay": 16, "support_calls": 6}, "late_payment", 1),
    ({"support_calls": 6}, "many_calls", 1),
    ({"usage_frequency": 1}, "low_usage", 1),
    ({"last_interaction": 31}, "long_silence", 1),
    (LOYAL_CUSTOMER, "loyal", 0),
    (LOYAL_CUSTOMER | {"tenure": 24}, "model", None),
    (LOYAL_CUSTOMER | {"total_spend": 500.0}, "model", None),
    (LOYAL_CUSTOMER | {"last_interaction": 7}, "model", None),
    (LOYAL_CUSTOMER | {"payment_delay": 1}, "model", None),
    (LOYAL_CUSTOMER | {"payment_delay": -1}, "model", None),
    (LOYAL_CUSTOMER | {"support_calls": 6}, "many_calls", 1),
]


def assert_maps(spark, function, data_type, expected: dict):
    results = make_column_df(spark, list(expected), data_type).select(
        "position", function(F.col("value"))
    )
    assert [result for _, result in collect_sorted_rows(results)] == list(
        expected.values()
    )


def test_rule_thresholds_are_exclusive_and_risk_overrides_loyalty(spark):
    decisions_df = explain_rules(
        records(spark, *[overrides for overrides, _, _ in RULE_CASES])
    )
    expected = [(offset, *case[1:]) for offset, case in enumerate(RULE_CASES)]
    assert (
        collect_sorted_rows(decisions_df, "msg_offset", "reason", "rule_class")
        == expected
    )


@pytest.mark.parametrize("model_class", [0, 1])
def test_model_prediction_is_used_only_when_no_rule_matches(spark, model_class):
    df = records(spark, {}, {"support_calls": 6}, LOYAL_CUSTOMER).withColumn(
        "said", F.lit(model_class)
    )
    actual = collect_sorted_rows(
        override_with_rules(df, model_class="said"), "msg_offset", "churn_prediction"
    )
    assert actual == [(0, model_class), (1, 1), (2, 0)]


def test_custom_rules_replace_defaults(spark):
    rules = BusinessRules(risks=(RiskRule("minor", "age", 18, above=False),))
    decisions_df = explain_rules(
        records(spark, {"age": 17}, {"support_calls": 9}), rules
    )
    assert collect_sorted_rows(decisions_df, "msg_offset", "reason") == [
        (0, "minor"),
        (1, "model"),
    ]


def test_risk_scores_and_tiers(spark):
    columns = (
        "churn_prediction",
        "tenure",
        "total_spend",
        "support_calls",
        "payment_delay",
    )
    cases = {
        (1, 18, 500.0, 2, 15): (0.845, "High Risk"),
        (1, 0, 2000.0, 9, 45): (1.0, "High Risk"),
        (1, 36, 0.0, 0, 0): (0.7, "Medium Risk"),
        (1, None, None, None, None): (0.8, "High Risk"),
        (1, 36, -5000.0, 0, 0): (0.2, "Low Risk"),
        (0, 18, 500.0, 2, 15): (0.0, "Low Risk"),
    }
    scored = with_risk(
        predictions(spark, *[dict(zip(columns, case, strict=True)) for case in cases])
    )
    results = [
        row[1:]
        for row in collect_sorted_rows(scored, "customer_id", "risk_score", "risk_tier")
    ]
    assert results == [(pytest.approx(score), tier) for score, tier in cases.values()]


def test_risk_bands_and_gauge(spark):
    bands = {10.0: "low", 10.01: "medium", 20.0: "medium", 20.01: "high"}
    assert_maps(spark, risk.risk_band, "double", bands)
    assert_maps(spark, risk.risk_gauge, "double", {-1.0: 0.0, 42.5: 42.5, 101.0: 100.0})


def test_parse_integer_accepts_only_plain_32_bit_integers(spark):
    valid = {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid = dict.fromkeys(["2147483648", "25.0", " 7", "7\n", "", "1e2", "٣", None])
    assert_maps(spark, text.parse_integer, "string", valid | invalid)


def test_parse_decimal_accepts_only_plain_numbers(spark):
    valid = {"1.5": 1.5, "-.5": -0.5, "3.": 3.0, "1.0E7": 1e7}
    invalid = dict.fromkeys(["NaN", "Infinity", "$5", "1,204.50", "5d", " 5", "."])
    assert_maps(spark, text.parse_decimal, "string", valid | invalid)


def test_integer_parameter_trims_spaces_and_clamps_large_values(spark):
    valid = {" 90 ": 90, "+1": 1, "-0": 0, "9" * 400: 2**53, "-" + "9" * 30: -(2**53)}
    invalid = dict.fromkeys(["", " ", "7.5", "1 0", "\t1", None])
    assert_maps(spark, parameters.integer_parameter, "string", valid | invalid)


def test_age_band_bounds_are_inclusive(spark):
    bands = {17: None, 18: "18-30", 30: "18-30", 31: "31-50", 50: "31-50", 51: "51+"}
    assert_maps(spark, parameters.age_band, "int", bands)


def test_csv_field_count_ignores_quoted_commas(spark):
    counts = {
        "": 1,
        ",,": 3,
        '"a,b",c': 2,
        '"a"",b",c': 2,
        'a,"b,c': 2,
        "x," * 30_000: 30_001,
    }
    assert_maps(spark, text.csv_field_count, "string", counts)


def test_money_rounds_half_up_and_has_no_negative_zero(spark):
    expected = {1234.5: "$1234.50", -3.2: "$-3.20", 0.125: "$0.13", -0.001: "$0.00"}
    assert_maps(spark, text.money_text, "double", expected | {1e21: f"${10**21}.00"})


def test_time_text_truncates_fractional_seconds_and_ignores_session_timezone(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 59, 999_999)
    assert_maps(
        spark, times.time_text, "timestamp_ntz", {dst_gap_time: "2026-03-08 02:30:59"}
    )
    assert_maps(
        spark,
        times.hour_start,
        "timestamp_ntz",
        {dst_gap_time: datetime(2026, 3, 8, 2)},
    )


def test_timezone_aware_datetime_is_converted_to_utc():
    aware_time = datetime(2026, 3, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert times.resolve_utc_time(aware_time) == datetime(2026, 3, 1)


def test_non_finite_values_become_null(spark):
    expected = {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None}
    assert_maps(spark, values.finite_or_null, "double", expected)


def test_random_values_are_uniform_and_uncorrelated_across_salts(spark):
    first = uniform(F.col("id"), "first")
    second = uniform(F.col("id"), "second")
    agg_exprs = F.min(first), F.max(first), F.avg(first), F.corr(first, second)
    summary = spark.range(100_000).agg(*agg_exprs)
    min_value, max_value, mean, correlation = summary.first()
    assert 0 <= min_value < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert abs(correlation) < 0.02
