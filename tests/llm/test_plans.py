"""Tests that corpus jobs match their reference SQL and avoid operators that scale poorly."""

import pytest

from holdfast.llm import plans, plans_sql
from tests.llm.support import connect_corpus_duckdb, read_sample_rows
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_values


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.benchmark_contamination, plans_sql.BENCHMARK_CONTAMINATION),
        (plans.exact_duplicates, plans_sql.EXACT_DUPLICATES),
    ],
    ids=["contamination", "exact duplicates"],
)
def test_job_matches_reference_sql(spark, request, tables, plan, statement):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        plan(spark, data_dir), connect_corpus_duckdb(data_dir).sql(statement)
    )


@pytest.mark.parametrize(
    "plan",
    [
        plans.benchmark_contamination,
        plans.texts_without_boilerplate,
        plans.document_shards,
        plans.exact_duplicates,
        plans.leaked_secrets,
    ],
)
def test_returns_one_row_per_document_without_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch, plan
):
    dataframe_cls = type(spark.range(0))
    write_plans = []
    original_write = dataframe_cls.write.fget
    write_spy = property(
        lambda df: write_plans.append(get_physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(dataframe_cls, "write", write_spy)
    result_df = plan(spark, sample_dir)
    plan_text = "".join([*write_plans, get_physical_plan(result_df)])
    assert not any(
        operator in plan_text
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
    expected_ids = sorted(
        doc["doc_id"] for doc in read_sample_rows(sample_dir, "documents")
    )
    assert collect_sorted_values(result_df, "doc_id") == expected_ids
