"""Test data builders with neutral defaults, so tests specify only the fields they exercise."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import DELIVERED_RECORD_SCHEMA, PREDICTION_SCHEMA

CLOCK = datetime(2026, 3, 1)

# This customer matches none of the business rules.
DEFAULT_PROFILE = {
    "customer_id": "1",
    "age": 40,
    "gender": "Female",
    "tenure": 10,
    "usage_frequency": 5,
    "support_calls": 1,
    "payment_delay": 3,
    "subscription_type": "Basic",
    "contract_length": "Monthly",
    "total_spend": 100.0,
    "last_interaction": 10,
    "customer_feedback": "fine",
}


def make_record(**overrides) -> dict:
    return {
        **DEFAULT_PROFILE,
        "churn": 0,
        "batch_no": 0,
        "msg_offset": 0,
        "msg_time": CLOCK,
        **overrides,
    }


def prediction(**overrides) -> dict:
    return {
        **DEFAULT_PROFILE,
        "churn_prediction": 0,
        "prediction_time": CLOCK,
        **overrides,
    }


def make_learnable_batch(count: int, batch_no: int = 0, **overrides) -> list[dict]:
    """Build a batch of distinct customers who churn if and only if they are older than 50."""
    rows = []
    for index in range(count):
        offset = batch_no * 100_000 + index
        age = 20 + index % 50
        values = {
            "customer_id": f"c{offset}",
            "age": age,
            "churn": int(age > 50),
            **overrides,
        }
        rows.append(make_record(batch_no=batch_no, msg_offset=offset, **values))
    return rows


def frame(spark, rows: list[dict], schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_column_df(
    spark, values: list, data_type: str, name: str = "value"
) -> DataFrame:
    """Build a DataFrame with one row per value and its list index in ``position``."""
    rows = [
        {"position": position, name: value} for position, value in enumerate(values)
    ]
    return frame(spark, rows, f"position bigint, {name} {data_type}")


def records(spark, *overrides: dict) -> DataFrame:
    """Build a DataFrame of delivered records. Offsets default to the zero-based row index."""
    rows = [
        make_record(**{"msg_offset": offset, **row})
        for offset, row in enumerate(overrides)
    ]
    return frame(spark, rows, DELIVERED_RECORD_SCHEMA)


def predictions(spark, *overrides: dict) -> DataFrame:
    """Build a DataFrame of stored predictions. Customer ids default to "0", "1" and so on."""
    rows = [
        prediction(**{"customer_id": str(n), **row}) for n, row in enumerate(overrides)
    ]
    return frame(spark, rows, PREDICTION_SCHEMA)


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


class Inbox:
    """A streaming file source directory to which tests add one Parquet file between runs."""

    def __init__(self, spark, path, schema: StructType) -> None:
        self.spark = spark
        self.path = Path(str(path))
        self.schema = schema
        self.path.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        file_name = f"{len(list(self.path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.path / f"_{file_name}")
        (self.path / f"_{file_name}").rename(self.path / file_name)

    def watch(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(str(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(str(self.path))
