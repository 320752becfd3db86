"""Tests for random samples and estimates, checking sizes and error bounds rather than exact rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.operators import sampling
from holdfast.operators.labels import DEFAULT_SCHEDULE
from holdfast.plans import features, intake, intake_sql
from holdfast.plans import sampling as plans
from holdfast.plans.common_sql import (
    RECORD_COLUMNS_SQL,
    RETRAINING_BATCHES,
    unpivot_numeric_sql,
)
from holdfast.sources.tables import Tables
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture
def db(large_dir):
    return connect_duckdb(large_dir)


def batches(spark, *sizes: int):
    """Build a DataFrame with batches of the given sizes, numbered from 0."""
    end_offsets = F.lit([sum(sizes[: index + 1]) for index in range(len(sizes))])
    batch_no = F.size(F.filter(end_offsets, lambda end: F.col("id") >= end)).cast(
        "long"
    )
    return spark.range(sum(sizes)).select("id", batch_no).toDF("msg_offset", "batch_no")


@pytest.mark.parametrize(
    ("batch_no", "labeled", "due"),
    [(5, 100, False), (5, 101, True), (6, 101, False), (0, 101, True)],
)
def test_retraining_is_due_every_fifth_batch_with_over_100_labels(
    batch_no, labeled, due
):
    assert DEFAULT_SCHEDULE.is_due(batch_no, labeled) is due


def test_sample_is_independent_of_partitioning(spark):
    df = sampling.with_row_id(batches(spark, 20_000))
    sampled_rows = collect_sorted_rows(sampling.sample_to_cap(df, 3_000))
    assert len(sampled_rows) == pytest.approx(3_000, rel=0.1)
    assert (
        collect_sorted_rows(sampling.sample_to_cap(df.repartition(13), 3_000))
        == sampled_rows
    )
    assert sampling.sample_to_cap(df, 20_000).count() == 20_000


def test_train_test_split_is_80_20_after_sampling(spark):
    sample_df = sampling.sample_to_cap(
        sampling.with_row_id(batches(spark, 50_000)), 5_000
    )
    split_counts = dict(
        collect_sorted_rows(
            sampling.train_test_split(sample_df).groupBy("side").count()
        )
    )
    assert split_counts["test"] / sum(split_counts.values()) == pytest.approx(
        0.2, abs=0.03
    )


def test_load_shedding_starts_above_10000_records(spark, both_ways):
    retained_df = sampling.shed_load(batches(spark, 10_000, 10_001))
    full_batch, sampled_batch = collect_sorted_rows(
        retained_df.groupBy("batch_no", "batch_records").count()
    )
    assert full_batch == (0, 10_000, 10_000)
    assert sampled_batch == (1, 10_001, pytest.approx(3_000, rel=0.1))


def test_output_cap_keeps_earliest_records(spark, both_ways):
    capped_df = sampling.cap_output(batches(spark, 2, 3, 5_000), cap=3)
    expected = [(offset, 0) for offset in range(5)] + [
        (offset, 4_997) for offset in (5, 6, 7)
    ]
    assert collect_sorted_rows(capped_df, "msg_offset", "dropped") == expected


def test_small_input_path_matches_default_for_load_shedding_and_output_cap(spark):
    records_df = batches(spark, 2, 2_000, 10_000, 10_001)
    for limit_fn in (sampling.shed_load, sampling.cap_output):
        assert collect_sorted_rows(
            limit_fn(records_df, few=True)
        ) == collect_sorted_rows(limit_fn(records_df))


def test_history_samples_are_near_caps_and_subsets_of_source(spark, large_dir, db):
    db.register("drawn", plans.history_sample(spark, large_dir).toArrow())
    hot_key_query = db.sql("SELECT avg((customer_id = '1')::INT) FROM training_history")
    ((hot_key_fraction,),) = hot_key_query.fetchall()
    summary = db.sql(
        "SELECT cap, count(*), avg((customer_id = '1')::INT) FROM drawn GROUP BY cap"
    )
    assert sorted(summary.fetchall()) == [
        (cap, pytest.approx(cap, rel=0.1), pytest.approx(hot_key_fraction, abs=0.02))
        for cap in (3_000, 20_000, 30_000)
    ]
    for cap in (3_000, 20_000, 30_000):
        extra_rows_sql = f"SELECT {RECORD_COLUMNS_SQL} FROM drawn WHERE cap = {cap} EXCEPT ALL FROM training_history"
        assert db.sql(extra_rows_sql).fetchall() == []


def test_history_below_cap_is_not_downsampled(spark, awkward_dir):
    sizes = collect_sorted_rows(
        plans.history_sample(spark, awkward_dir).groupBy("cap").count()
    )
    assert sizes == [(3_000, 450), (20_000, 450), (30_000, 450)]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_split_holds_out_20_percent_per_label_and_batch(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    db = connect_duckdb(data_dir)
    db.register("sides", plans.train_test_split(spark, data_dir).toArrow())
    group_stats = db.sql(
        """
        SELECT count(*), count(side), count(r.churn), avg((side = 'test')::INT)
        FROM (FROM customer_records WHERE churn IS NOT NULL) r FULL JOIN sides USING (msg_offset)
        GROUP BY GROUPING SETS ((), (r.churn), (batch_no), (r.customer_id IN ('1', 'hot')))"""
    )
    for (
        row_count,
        assigned_count,
        labeled_count,
        test_fraction,
    ) in group_stats.fetchall():
        assert row_count == assigned_count == labeled_count
        assert abs(test_fraction - 0.2) <= 2 / math.sqrt(row_count)


def test_retraining_set_samples_history_and_current_batch(spark, large_dir, db):
    db.register("drawn", plans.retraining_set(spark, large_dir).toArrow())
    due_batches = sorted(
        batch_no for (batch_no,) in db.sql(RETRAINING_BATCHES).fetchall()
    )
    sizes = db.sql(
        "SELECT batch_no, origin, count(*) FROM drawn GROUP BY ALL ORDER BY ALL"
    )
    assert sizes.fetchall() == [
        (batch_no, origin, pytest.approx(cap, rel=0.1))
        for batch_no in due_batches
        for origin, cap in [("fresh", 3_000), ("history", 20_000)]
    ]
    extra_rows_sql = f"""
        SELECT batch_no, origin, {RECORD_COLUMNS_SQL} FROM drawn
        EXCEPT ALL SELECT batch_no, 'fresh', {RECORD_COLUMNS_SQL} FROM customer_records WHERE churn IS NOT NULL
        EXCEPT ALL
        SELECT batch_no, 'history', {RECORD_COLUMNS_SQL} FROM training_history, {RETRAINING_BATCHES}"""
    assert db.sql(extra_rows_sql).fetchall() == []


def test_load_shedding_uniformly_downsamples_only_large_batches(spark, large_dir, db):
    db.register("passed", plans.batch_shed_load(spark, large_dir).toArrow())
    summary = db.sql("""
        SELECT count(*), any_value(batch_records), count(batch_records),
            avg(place) FILTER (batch_records IS NOT NULL)
        FROM (SELECT *, percent_rank() OVER (PARTITION BY batch_no ORDER BY msg_offset) AS place
              FROM customer_records)
        LEFT JOIN passed USING (batch_no, msg_offset) GROUP BY batch_no""").fetchall()
    assert Counter(size > 10_000 for size, *_ in summary).keys() == {True, False}
    for size, reported_size, retained_count, mean_percent_rank in summary:
        assert reported_size == size
        assert retained_count == (
            size if size <= 10_000 else pytest.approx(3_000, rel=0.1)
        )
        assert mean_percent_rank == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_customer_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = sorted(
        connect_duckdb(data_dir).sql(intake_sql.EXACT_CUSTOMER_COUNTS).fetchall()
    )
    assert collect_sorted_rows(intake.customers_estimate(spark, data_dir)) == [
        (
            batch_no,
            record_count,
            pytest.approx(per_batch, rel=0.05),
            pytest.approx(cumulative, rel=0.05),
        )
        for batch_no, record_count, per_batch, cumulative in exact_counts
    ]


def test_customer_estimates_are_unaffected_by_duplicates_and_file_layout(
    spark, large_dir, tmp_path
):
    records_df = Tables(spark, large_dir).records()
    duplicated_df = records_df.union(records_df).repartition(5)
    duplicated_df.write.parquet(str(tmp_path / "customer_records.parquet"))
    expected_df, actual_df = (
        intake.customers_estimate(spark, str(path)) for path in (large_dir, tmp_path)
    )
    assert collect_sorted_rows(expected_df.drop("records")) == collect_sorted_rows(
        actual_df.drop("records")
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_estimated_medians_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    db = connect_duckdb(data_dir)
    db.register("estimates", features.median_estimate(spark, data_dir).toArrow())
    ranks = db.sql(f"""
        SELECT present, missing, count(*), (SELECT count(*) FROM customer_records),
            count(*) FILTER (value < median_value) + 1, count(*) FILTER (value <= median_value)
        FROM estimates JOIN {unpivot_numeric_sql("customer_records")} USING (field)
        GROUP BY field, present, missing""").fetchall()
    assert len(ranks) == 7
    for present, missing, value_count, row_count, first_rank, last_rank in ranks:
        tolerance = 0.001 * value_count + 1
        assert (present, missing) == (value_count, row_count - value_count)
        assert first_rank <= last_rank
        assert first_rank - tolerance <= value_count / 2 <= last_rank + tolerance
