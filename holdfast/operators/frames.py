"""Small helpers for building and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Embed a few rows as a query plan literal. Unlike ``createDataFrame``, runs no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    one_row = spark.range(0, 1, numPartitions=1)
    return one_row.select(F.inline(F.from_json(F.lit(rows_json), ArrayType(schema))))


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    return literal_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def named_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = (), name: str = "value"
) -> DataFrame:
    """Unpivot to one row per input row and field: the ``keep`` columns, ``field`` and its value."""
    return df.unpivot(list(keep), list(fields), "field", name)
