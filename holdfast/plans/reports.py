"""Jobs that compute the dashboard's KPIs and chart data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.parameters import TIMEFRAMES
from holdfast.operators import charts, kpis
from holdfast.operators.filters import Segment, filter_segment
from holdfast.operators.overview import earliest_start, build_overviews
from holdfast.plans.common import REPORT_CLOCK, recent_predictions
from holdfast.sources.tables import Tables

YOUNG_BASIC_RETAINED = Segment(
    subscription_type="Basic", age_range="18-30", churn_prediction="0"
)


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview (KPIs and all four charts) for each report request."""
    tables = Tables(spark, data_dir)
    requests_df = tables.read("report_requests")
    return build_overviews(
        tables.predictions(since=earliest_start(requests_df)), requests_df
    )


def segment_filter(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = REPORT_CLOCK,
    timeframe: str = "90",
    segment: Segment = YOUNG_BASIC_RETAINED,
) -> DataFrame:
    """Return the stored predictions for one dashboard segment within the timeframe."""
    return filter_segment(
        recent_predictions(spark, data_dir, clock, timeframe), segment
    )


def summary_kpis(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_CLOCK
) -> DataFrame:
    """Compute the scored customer count, churn rate and average spend per preset timeframe."""
    past_year_df = recent_predictions(spark, data_dir, clock, max(TIMEFRAMES))
    return kpis.kpis_by_timeframe(past_year_df, clock)


def kpi_filter_grid(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_CLOCK
) -> DataFrame:
    """Compute KPIs for every combination of the four dashboard filters in a single scan."""
    return kpis.kpi_grid(
        recent_predictions(spark, data_dir, clock, max(TIMEFRAMES)), clock
    )


def kpi_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rolling 30-day KPIs as of the end of each past day."""
    return kpis.daily_kpis(Tables(spark, data_dir).predictions())


def chart_shares(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_CLOCK
) -> DataFrame:
    """Count the last 30 days' predictions by class and by subscription type, with percentages."""
    return charts.with_percent_of_total(
        charts.chart_counts(recent_predictions(spark, data_dir, clock))
    )


def spend_trend(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_CLOCK
) -> DataFrame:
    """Compute average spend by tenure and its trend line for the last 30 days."""
    return charts.spend_trend(recent_predictions(spark, data_dir, clock))


def spend_trend_by_segment(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_CLOCK
) -> DataFrame:
    """Fit the past year's spend-by-tenure trend for each subscription type and class."""
    past_year_df = recent_predictions(spark, data_dir, clock, days=365)
    return charts.spend_trend_by(past_year_df, "subscription_type", "churn_prediction")


def scatter_series(
    spark: SparkSession, data_dir: str, clock: datetime = REPORT_CLOCK
) -> DataFrame:
    """Return tenure and spend for the latest 1,000 predictions as retained and churned series."""
    return charts.with_class_series(
        charts.latest_scatter_points(recent_predictions(spark, data_dir, clock))
    )
