"""Ranking, running totals and top-k without moving a whole table or group into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.runtime.scratch import materialize

# Number of buckets per group in the first stage of the top-k merge.
_TOP_K_FAN_IN = 256


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number. ``order`` must have no ties.

    The rows are range-partitioned and sorted with one shuffle. Each partition numbers its own rows
    and adds the row count of the preceding partitions. Spark samples to pick the range boundaries,
    so the result is materialized: the counts and the rows must come from the same partitioning.
    The window and the broadcast below hold one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_row_number - F.col("last")).alias("_shift")
    )
    numbered = partitioned.join(F.broadcast(offsets), "_range")
    return numbered.select(*df.columns, (F.col("_id") + F.col("_shift")).alias(name))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of each measure within its group, including the current row.

    A large group spans many range partitions. Each partition sums its own rows and adds an offset
    from the preceding ones. Only the first group in a partition can have an offset, so the
    broadcast holds at most one row per shuffle partition.
    """
    # A struct makes the join key null-safe. The constant keeps the struct from being empty.
    key_columns = {
        "_group": F.struct(*by, F.lit(0).alias("_all")),
        "_range": F.spark_partition_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumns(key_columns)
    )
    keys = list(key_columns)

    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in measures]
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *keys,
            offset.alias("_carry"),
            F.row_number().over(group_window).alias("_piece_no")
        )
        .filter(F.col("_piece_no") > 1)
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (
            F.sum(measure).over(running_window)
            + F.coalesce(F.col("_carry")[name], F.lit(0))
        ).alias(name)
        for name, measure in measures.items()
    ]
    return partitioned.join(F.broadcast(offsets), keys, "left").select(
        *df.columns, *totals
    )


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str],
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Designed for a few large groups.

    For ``k`` up to 1,000, Spark limits each task's output to ``k`` rows per group before the
    shuffle. These partial results are merged in two stages, so the final stage's input is bounded
    regardless of the number of tasks.
    """
    bucketed = df.withColumn("_lane", F.spark_partition_id() % _TOP_K_FAN_IN)
    candidates = _top_k_per_group(bucketed, k, order, [*by, "_lane"], name).select(
        *df.columns
    )
    return _top_k_per_group(candidates, k, order, by, name)


def ranked_top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Return the global top ``k`` rows with their rank (``place``). Each task keeps only ``k``."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), *df.columns
    )


def first_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key. Each task shuffles only one row per key, so hot keys are safe."""
    return _top_k_per_group(df, 1, order, [key], "_place").drop("_place")


def top_k_bounds(
    df: DataFrame,
    key: Column,
    k: Column,
    by: Sequence[str],
    row_id: Column | None = None,
    major_key: Column | None = None,
) -> DataFrame:
    """Return each group's ``group_size`` and an upper ``bound`` on its ``k`` smallest keys.

    This finds top-k candidates without sorting. A group's rows are hashed into ``k`` buckets.
    The bucket minimums come from ``k`` distinct rows, so their maximum is a safe bound, and only
    about ``k * ln(k)`` rows fall within it regardless of group size. The bound is null if the
    group is too small to fill every bucket.

    ``key`` is numeric so that Spark can use a hash aggregate. If it has ties, ``row_id``
    distinguishes the rows. With a low-cardinality ``major_key`` of any type, the bound applies to
    the struct of both keys.
    """
    bucket = F.pmod(F.xxhash64(key if row_id is None else row_id), k)
    major_columns = [] if major_key is None else [major_key.alias("major")]
    bucket_stats = df.groupBy(
        *by, k.alias("depth"), bucket.alias("lane"), *major_columns
    ).agg(F.min(key).alias("lowest"), F.count("*").alias("size"))
    if major_columns:
        bucket_stats = bucket_stats.groupBy(*by, "depth", "lane").agg(
            F.min(F.struct("major", "lowest")).alias("lowest"),
            F.sum("size").alias("size"),
        )
    return bucket_stats.groupBy(*by).agg(
        F.sum("size").alias("group_size"),
        F.when(F.count("*") == F.max("depth"), F.max("lowest")).alias("bound"),
    )


def within_bound(key: Column) -> Column:
    """Check whether a row is a top-k candidate, given the ``bound`` from `top_k_bounds`."""
    return F.col("bound").isNull() | (key <= F.col("bound"))


def _top_k_per_group(
    df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str], name: str
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, rank).filter(F.col(name) <= k)
