"""Broadcast and salted joins for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from holdfast.runtime.scratch import materialize
from holdfast.runtime.session import num_shuffle_partitions

BROADCAST_LIMIT_KEY = "spark.holdfast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 2**20

# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
SALT_COLUMN = "_salt"
_SALTS_PER_TASK = 8

# Per-row and per-column overhead in a broadcast hash table, excluding variable-length data.
_ROW_BYTES = 48
_COLUMN_BYTES = 8

# A single task processes this many rows faster than Spark can start the jobs to distribute them.
_MAX_SINGLE_TASK_ROWS = 50_000


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether its estimated size is within the broadcast limit.

    A large table is ruled out after reading its first few files, without a full scan.
    """
    limit = _broadcast_limit(df.sparkSession)
    if limit < 0 or not df.select().offset(limit // _ROW_BYTES).isEmpty():
        return False
    return (df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0) <= limit


def is_small_row_count(spark: SparkSession, row_count: int) -> bool:
    """Return whether this many rows fit in one task and, at two numbers each, in a broadcast."""
    size_bytes = row_count * (_ROW_BYTES + 2 * _COLUMN_BYTES)
    return row_count <= _MAX_SINGLE_TASK_ROWS and size_bytes <= _broadcast_limit(spark)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of a row with this schema."""
    return (
        sum(
            _estimate_value_bytes(F.col(field.name), field.dataType) for field in schema
        )
        + _ROW_BYTES
    )


def broadcast_if(small: bool, df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if ``small``, the `fits_broadcast` result for it or an upper bound on it."""
    return F.broadcast(df) if small else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join with ``df``, shuffling both sides regardless of size estimates.

    Spark estimates size from compressed file bytes and ignores the rows added by ``explode``.
    """
    return df.hint("merge")


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: str, *, small: bool
) -> DataFrame:
    """Prefilter a large ``table`` to the keys in ``keys_df`` ahead of a lookup.

    A small key set is broadcast and applied during the scan, so the table is never shuffled.
    Otherwise the table is returned unchanged, and the lookup becomes a regular join.
    """
    return (
        table.join(F.broadcast(keys_df.select(key)), key, "left_semi")
        if small
        else table
    )


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add `SALT_COLUMN`, which spreads a hot key across all tasks when used in a shuffle key."""
    num_salts = _SALTS_PER_TASK * num_shuffle_partitions(df.sparkSession)
    return df.withColumn(SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str, *, small: bool
) -> DataFrame:
    """Left-join ``df``, which may have hot keys, with ``lookup``, which has one row per key.

    A small lookup is broadcast. Otherwise ``df`` is salted with a hash of ``spread_by``, and each
    lookup row is replicated only for the salts that occur with its key, so the many single-row
    keys need just one copy each.
    """
    keys = list(on)
    if small:
        return df.join(F.broadcast(lookup), keys, "left")
    salted = with_salt(df, spread_by)
    replicated = (
        salted.select(*keys, SALT_COLUMN)
        .distinct()
        .join(force_shuffle_join(lookup), keys)
    )
    return salted.join(replicated, [*keys, SALT_COLUMN], "left").drop(SALT_COLUMN)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: list[Column],
    spread_by: str,
    how: str = "inner",
    *,
    small: bool,
) -> DataFrame:
    """Join two DataFrames where a single join key may account for most of ``left``.

    A small ``right`` is broadcast. Otherwise ``left`` is salted across all tasks with a hash of
    ``spread_by``, and each task streams its own copy of ``right``.
    """
    if small:
        return left.join(F.broadcast(right), on, how)
    num_salts = num_shuffle_partitions(left.sparkSession)
    replicated = right.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salt_condition = F.pmod(F.xxhash64(spread_by), F.lit(num_salts)) == F.col(
        SALT_COLUMN
    )
    return left.join(replicated, [*on, salt_condition], how).drop(SALT_COLUMN)


def join_batch_metadata(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join one metadata row per batch to its records, without shuffling a batch into one task."""
    metadata = materialize(metadata)
    return join_lookup(
        df, metadata, ["batch_no"], "msg_offset", small=fits_broadcast(metadata)
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return (
            F.coalesce(F.octet_length(value.cast("string")), F.lit(0)) + _COLUMN_BYTES
        )
    return F.lit(_COLUMN_BYTES)
