"""Pagination, count, search and export jobs for the stored predictions listing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import listing
from holdfast.operators.filters import Segment
from holdfast.operators.searches import search_all
from holdfast.plans.common import REPORT_CLOCK
from holdfast.runtime.scratch import job_folder
from holdfast.sources.exports import export_csv, read_export
from holdfast.sources.tables import Tables

PREMIUM = Segment(subscription_type="Premium")


def listing_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the page for each listing request. Invalid requests are logged to ``errors/run=N``."""
    tables = Tables(spark, data_dir)
    requests = tables.read("listing_requests")
    errors_dir = (job_folder(spark, output) / "errors").next_child("run")
    listing.request_errors(requests).write.json(errors_dir.path)
    return listing.pages(tables.predictions(), requests)


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing request's validation status and its filtered and total row counts."""
    tables = Tables(spark, data_dir)
    return listing.listing_counts(tables.predictions(), tables.read("listing_requests"))


def listing_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pagination index of the full listing so any page can be served directly."""
    keys = (
        Tables(spark, data_dir).predictions().select("customer_id", "prediction_time")
    )
    return listing.number_pages(keys)


def predictions_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customers that match each search term in the listing requests."""
    tables = Tables(spark, data_dir)
    predictions = tables.predictions().select(
        "customer_id", "subscription_type", "churn_prediction"
    )
    return search_all(predictions, tables.read("listing_requests"))


def listing_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = REPORT_CLOCK,
    segment: Segment = PREMIUM,
    search_text: str | None = None,
) -> DataFrame:
    """Export a filtered listing as CSV to a path dated by ``clock`` and read it back."""
    predictions = Tables(spark, data_dir).predictions()
    export_path = export_csv(
        predictions, job_folder(spark, output), clock, segment, search_text
    )
    return read_export(spark, export_path)
