"""Tests for rerunning a job with the same output directory."""

import os

import pyarrow.parquet as pq
import pytest

from holdfast.plans import listing


@pytest.mark.parametrize("plan", [listing.listing_pages])
def test_each_run_writes_report_to_new_partition(spark, empty_dir, tmp_path, plan):
    for _ in range(2):
        plan(spark, empty_dir, str(tmp_path))
    assert sorted(run_dir.name for run_dir in tmp_path.glob("*/run=*")) == [
        "run=0",
        "run=1",
    ]
