"""Tests for folders, scratch storage and concurrent actions."""

import time
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from holdfast.runtime import scratch
from holdfast.runtime.folders import Folder
from holdfast.runtime.session import run_concurrently
from tests.support import collect_sorted_rows


def test_materialize_writes_to_session_checkpoint_folder(spark):
    materialized_df = scratch.materialize(
        spark.range(10).withColumn("noise", F.expr("uuid()"))
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(materialized_df)
    assert all(
        scratch.get_checkpoint_folder(spark).url_path() in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files_across_threads(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(1))
        )
        assert scoped_df.count() == 1
    assert not any(Folder(spark, file).exists() for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 1


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_folder(master):
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(mock_spark)


def test_temporary_child_cleanup_preserves_sibling_files(folder, tmp_path):
    (tmp_path / "other").write_text("kept")
    with folder.temporary_child("work") as temp_folder:
        (temp_folder / "note.json").write_json({})
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_write_json_does_not_overwrite_existing_file(folder):
    (folder / "note.json").write_json({"text": "é"})
    with pytest.raises(FileExistsError):
        (folder / "note.json").write_json({})
    assert (folder / "note.json").read_json() == {"text": "é"}


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: (time.sleep(0.2), completed.append(True))
        )
    assert completed == [True]


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "mine")
    try:
        job_groups = run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id")
        )
        assert job_groups == ["mine"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
