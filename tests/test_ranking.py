"""Tests for distributed ranking, join, median and AUC operators against plain Python results."""

import math
from collections import defaultdict
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins, ranking
from holdfast.operators.evaluation import area_under_roc
from holdfast.operators.medians import (
    Median,
    estimate_medians,
    impute_median,
    lower_medians,
)
from tests.builders import make_column_df, frame
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
)

pytestmark = pytest.mark.usefixtures("large_data_ways")

SCHEMA = "team string, key bigint, amount bigint"


@pytest.fixture(scope="module")
def skewed():
    """Return rows with unique keys and a skewed team distribution, including a null team."""
    rng = Random(1)
    teams = ["hot"] * 12 + [None] * 4 + ["a", "b", ""]
    rows = [
        {"team": rng.choice(teams), "key": key, "amount": rng.randrange(-5, 9)}
        for key in rng.sample(range(-9_000, 9_000), 3_000)
    ]
    return [*rows, {"team": "lone", "key": 10_000, "amount": 1}]


def group_by_team(rows):
    rows_by_team = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["key"]):
        rows_by_team[row["team"]].append(row)
    return rows_by_team


def test_rows_are_numbered_across_partitions(spark, skewed):
    numbered_df = ranking.number_rows(frame(spark, skewed, SCHEMA), [F.desc("key")])
    keys = sorted((row["key"] for row in skewed), reverse=True)
    assert collect_sorted_rows(numbered_df, "row_no", "key") == list(
        enumerate(keys, start=1)
    )


def test_running_totals_span_partitions_and_reset_per_group(spark, skewed):
    amounts = {"total": F.col("amount")}
    totals_df = ranking.running_totals(
        frame(spark, skewed, SCHEMA), [F.col("key")], amounts, ["team"]
    )
    expected = [
        (row["key"], sum(window_row["amount"] for window_row in team_rows[: index + 1]))
        for team_rows in group_by_team(skewed).values()
        for index, row in enumerate(team_rows)
    ]
    assert collect_sorted_rows(totals_df, "key", "total") == sorted(expected)


def test_top_k_applies_partial_limit_before_shuffle(spark, skewed):
    top_df = ranking.top_k(frame(spark, skewed, SCHEMA), 3, [F.col("key")], by=["team"])
    assert "Partial" in next(
        line for line in get_physical_plan(top_df).splitlines()[::-1] if "Limit" in line
    )
    expected = [
        (row["key"], rank)
        for team_rows in group_by_team(skewed).values()
        for rank, row in enumerate(team_rows[:3], start=1)
    ]
    assert collect_sorted_rows(top_df, "key", "place") == sorted(expected)


@pytest.mark.parametrize("depth", [1, 20, 5_000])
def test_top_k_bounds_cover_top_rows_with_limited_overfetch(spark, skewed, depth):
    df = frame(spark, skewed, SCHEMA)
    bounds_df = ranking.top_k_bounds(df, F.col("key"), F.lit(depth), ["team"])
    rows_by_team = group_by_team(skewed)
    for team, size, bound in collect_sorted_rows(bounds_df):
        retained_count = sum(
            bound is None or row["key"] <= bound for row in rows_by_team[team]
        )
        assert size == len(rows_by_team[team])
        assert min(depth, size) <= retained_count <= depth * (math.log(depth) + 8)


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = frame(spark, [{"team": "hot", "flag": 1}], "team string, flag int")
    joined_df = joins.join_lookup(
        frame(spark, skewed, SCHEMA), lookup_df, ["team"], "key", small=False
    )
    joined_rows = collect_sorted_rows(
        joined_df.select("key", "flag", F.spark_partition_id())
    )
    assert [row[:2] for row in joined_rows] == sorted(
        (row["key"], 1 if row["team"] == "hot" else None) for row in skewed
    )
    assert len({partition_id for _, flag, partition_id in joined_rows if flag}) >= 4
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_broadcast_check_accounts_for_string_size_and_row_count(spark):
    with settings(spark, {joins.BROADCAST_LIMIT_KEY: "1000"}):
        assert joins.fits_broadcast(make_column_df(spark, ["short", None], "string"))
        assert not joins.fits_broadcast(make_column_df(spark, ["x" * 1_000], "string"))
        nested_df = make_column_df(spark, ["x" * 1_000], "string").select(
            F.struct("*").alias("nested")
        )
        assert not joins.fits_broadcast(nested_df)
        assert not joins.fits_broadcast(spark.range(100))


@pytest.mark.parametrize(
    "numbers",
    [
        [1.0, 2.0, 5.0, 10.0],
        [-math.inf, -1e308, -0.0, 0.0, 1e-300, 1e308, math.inf],
        [math.inf, math.inf, 1.0],
        [1 + step * 2**-52 for step in range(501)] + [1.001] * 400,
        [
            Random(seed).lognormvariate(6, 1) * (-1) ** (seed % 3)
            for seed in range(4_000)
        ],
        [7.25] * 700 + [7.25 + step / 1e6 for step in range(1_400)],
    ],
    ids=["even", "extremes", "infinite", "neighbours", "spread", "hot value"],
)
def test_medians_are_exact(spark, numbers):
    medians = lower_medians(
        make_column_df(spark, [None, math.nan, *numbers], "double"), ["value"]
    )
    assert medians == {"value": Median(median_low(numbers), len(numbers))}


def test_column_with_only_missing_values_has_no_median(spark):
    missing_df = make_column_df(spark, [None, math.nan], "double")
    with pytest.raises(ValueError, match="value"):
        lower_medians(missing_df, ["value"])
    assert collect_sorted_rows(estimate_medians(missing_df, ["value"])) == [
        ("value", 0, 2, None)
    ]


def test_median_imputation_preserves_column_type(spark):
    df = make_column_df(spark, [1, 2, 5, 10, None], "int")
    imputed_df = impute_median(df, lower_medians(df, ["value"]))
    assert imputed_df.dtypes == df.dtypes
    assert collect_sorted_values(imputed_df, "value") == [1, 2, 2, 5, 10]


def test_auc_matches_pairwise_calculation(spark):
    rng = Random(2)
    rows = [
        {
            "team": "mixed",
            "score": rng.randrange(30),
            "churn": rng.choice([0, 0, 1, 2, None]),
        }
        for _ in range(400)
    ]
    positives, negatives = (
        [row["score"] for row in rows if row["churn"] == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )

    rows.append({"team": "one class", "score": 1, "churn": 1})
    scored_df = frame(spark, rows, "team string, score int, churn int")
    auc_df = area_under_roc(scored_df, "score", ["team"])
    assert collect_sorted_rows(auc_df) == [
        (
            "mixed",
            len(positives),
            len(negatives),
            pytest.approx(u_statistic / len(positives) / len(negatives)),
        ),
        ("one class", 1, 0, None),
    ]
