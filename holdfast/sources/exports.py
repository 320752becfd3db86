"""CSV exports of the listing, formatted to match the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from holdfast.functions.text import money_text
from holdfast.functions.times import resolve_utc_time, time_text
from holdfast.operators.filters import ALL_CUSTOMERS, Segment, filter_segment, search
from holdfast.operators.landing import CSV_DIALECT
from holdfast.runtime.folders import Folder, Location
from holdfast.schema import LISTING_COLUMNS, struct_of

_TEXT_COLUMNS = ["customer_id", "total_spend", "subscription_type", "prediction_time"]
EXPORT_SCHEMA = struct_of(
    **{
        name: StringType() if name in _TEXT_COLUMNS else IntegerType()
        for name in LISTING_COLUMNS
    }
)


def export_csv(
    predictions: DataFrame,
    folder: Location,
    now: datetime | None = None,
    segment: Segment = ALL_CUSTOMERS,
    search_text: str | None = None,
) -> Folder:
    """Write the full filtered listing to ``<folder>/listing_<date>``, which must not exist yet."""
    export_dir = (
        Folder(predictions.sparkSession, folder)
        / f"listing_{resolve_utc_time(now):%Y-%m-%d}"
    )
    listing_df = search(filter_segment(predictions, segment), search_text).select(
        *LISTING_COLUMNS
    )
    formats = {
        "total_spend": money_text(F.col("total_spend")),
        "prediction_time": time_text(F.col("prediction_time")),
    }
    listing_df.withColumns(formats).write.options(**CSV_DIALECT, header=True).csv(
        export_dir.path
    )
    return export_dir


def read_export(spark: SparkSession, path: Location) -> DataFrame:
    """Read a CSV export. The store has no nulls, so empty text fields become empty strings."""
    reader = spark.read.schema(EXPORT_SCHEMA).options(
        **CSV_DIALECT, header=True, multiLine=True
    )
    return reader.csv(str(path)).fillna("", _TEXT_COLUMNS)
