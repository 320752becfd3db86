"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Data written there survives executor loss. It is deleted when the application exits, or
earlier, at the end of a `scratch_scope`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime.folders import Folder
from holdfast.runtime.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def job_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the job's directory: ``path`` if given, otherwise a new scratch directory."""
    return (
        Folder(spark, path)
        if path
        else get_checkpoint_folder(spark).session_child("holdfast")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so streaming jobs do not accumulate files."""
    with get_checkpoint_folder(spark).temporary_child("holdfast") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to Parquet, truncating lineage so every consumer sees the same data."""
    table_dir = (_scope.get() or job_folder(rows.sparkSession)) / uuid4().hex
    rows.write.parquet(table_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def split_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield a temporary copy of ``rows`` partitioned by ``column`` to enable partition pruning."""
    with get_checkpoint_folder(rows.sparkSession).temporary_child(
        "holdfast"
    ) as table_dir:
        rows.write.partitionBy(column).parquet(table_dir.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
