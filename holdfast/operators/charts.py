"""Data for the dashboard's charts: counts, spend by tenure, spend trend and scatter points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.frames import literal_df, named_struct
from holdfast.operators.kpis import mean_or_zero, aggregate_kpi_totals

CLASS_CHART = "class"
SUBSCRIPTION_CHART = "subscription"
CHURN, NO_CHURN = "Churn", "No Churn"

BUCKET_MONTHS = 10
BUCKETS = range(6)
BUCKET_LABELS = [f"{n * BUCKET_MONTHS}-{(n + 1) * BUCKET_MONTHS}" for n in BUCKETS]

SCATTER_POINTS = 1_000
FEED_ROWS = 10


def chart_counts(predictions: DataFrame) -> DataFrame:
    """Count ``customers`` by ``chart`` and ``label``, covering both charts in a single scan.

    Both class labels always appear. A null class or subscription type is excluded from its chart.
    """
    grouped_counts = predictions.groupBy("churn_prediction", "subscription_type").agg(
        F.count("*").alias("customers")
    )
    predicted = F.col("churn_prediction")
    class_label = F.when(predicted == 1, CHURN).when(predicted != 1, NO_CHURN)
    labels = F.array(
        named_struct(chart=CLASS_CHART, label=class_label),
        named_struct(chart=SUBSCRIPTION_CHART, label=F.col("subscription_type")),
    )
    counts = grouped_counts.select(F.inline(labels), "customers").filter(
        F.col("label").isNotNull()
    )
    zeros = [(CLASS_CHART, CHURN, 0), (CLASS_CHART, NO_CHURN, 0)]
    return merge_chart_counts(
        counts, literal_df(predictions.sparkSession, zeros, counts.schema)
    )


def merge_chart_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two `chart_counts` results by chart and label."""
    combined = left.unionByName(right)
    return combined.groupBy("chart", "label").agg(F.sum("customers").alias("customers"))


def class_distribution(predictions: DataFrame) -> DataFrame:
    """Return two rows: the counts of customers predicted to churn and not to churn."""
    return chart_counts(predictions).filter(F.col("chart") == CLASS_CHART)


def subscription_distribution(predictions: DataFrame) -> DataFrame:
    """Count customers for each subscription type present in the data."""
    return chart_counts(predictions).filter(F.col("chart") == SUBSCRIPTION_CHART)


def with_percent_of_total(counts: DataFrame) -> DataFrame:
    """Add each count's integer percentage of its chart, rounded half up. The sum may not be 100."""
    total = F.sum("customers").over(Window.partitionBy("chart"))
    share = F.round(mean_or_zero(100.0 * F.col("customers"), total))
    return counts.withColumn("share_percent", share.cast("int"))


def tenure_bucket() -> Column:
    """Return a prediction's ``bucket_no``, or null if its tenure is outside the chart's range."""
    bucket = F.floor(F.col("tenure") / BUCKET_MONTHS).cast("int")
    return F.when(bucket.between(BUCKETS[0], BUCKETS[-1]), bucket).alias("bucket_no")


def aggregate_by_tenure_bucket(predictions: DataFrame, *by: str) -> DataFrame:
    """Aggregate KPI totals per group and ``bucket_no``."""
    return aggregate_kpi_totals(predictions, *by, tenure_bucket())


def tenure_series() -> Column:
    """Aggregate tenure totals into an array with one entry per bucket, zero-filling empty ones."""
    entries = []
    for bucket, label in enumerate(BUCKET_LABELS):
        in_bucket = F.col("bucket_no") == bucket
        customers = F.coalesce(F.sum(F.when(in_bucket, F.col("customers"))), F.lit(0))
        avg_spend = mean_or_zero(F.sum(F.when(in_bucket, F.col("spend"))), customers)
        entries.append(
            named_struct(
                bucket_no=bucket, label=label, customers=customers, avg_spend=avg_spend
            )
        )
    return F.array(*entries).alias("series")


def tenure_chart(tallies: DataFrame) -> DataFrame:
    """Return one row per tenure bucket, even if the input is empty."""
    return tallies.agg(tenure_series()).select(F.inline("series"))


def spend_trend(predictions: DataFrame) -> DataFrame:
    """Return each bucket's mean spend and fitted ``trend`` value. Empty input yields no rows."""
    trend = F.col("intercept") + F.col("slope") * F.col("bucket_no")
    points = _fit_trend_lines(predictions).select(
        F.inline("series"), "slope", "intercept"
    )
    return points.withColumn("trend", trend).drop("slope", "intercept")


def spend_by_tenure(predictions: DataFrame) -> DataFrame:
    """Return each bucket's customer count and mean spend. Empty input yields no rows."""
    return spend_trend(predictions).drop("trend")


def spend_trend_by(predictions: DataFrame, *by: str) -> DataFrame:
    """Return each group's trend line and the number of ``customers`` within the buckets."""
    customers = sum(F.col("series")[bucket]["customers"] for bucket in BUCKETS)
    trend_lines = _fit_trend_lines(predictions, *by)
    return trend_lines.select(*by, customers.alias("customers"), "slope", "intercept")


def newest_first() -> list[Column]:
    """Return the listing and feed sort order. A batch shares one timestamp, so ids break ties."""
    return [F.desc("prediction_time"), F.asc("customer_id")]


def latest_predictions(predictions: DataFrame, k: int = FEED_ROWS) -> DataFrame:
    """Return the ``k`` latest predictions. Each task keeps its top ``k``, avoiding a full sort."""
    return predictions.orderBy(*newest_first()).limit(k)


def latest_scatter_points(predictions: DataFrame, k: int = SCATTER_POINTS) -> DataFrame:
    """Return the scatter chart's points: the latest predictions, not a random sample."""
    latest = latest_predictions(predictions, k)
    return latest.select("customer_id", "churn_prediction", "tenure", "total_spend")


def series_name() -> Column:
    """Return a prediction's scatter ``series``: ``churned`` for class 1, otherwise ``retained``."""
    return (
        F.when(F.col("churn_prediction") == 1, "churned")
        .otherwise("retained")
        .alias("series")
    )


def with_class_series(points: DataFrame) -> DataFrame:
    """Label each point with its ``series``, dropping classes other than 0 and 1."""
    valid_points = points.filter(F.col("churn_prediction").isin(0, 1))
    return valid_points.select("customer_id", series_name(), "tenure", "total_spend")


def _fit_trend_lines(predictions: DataFrame, *by: str) -> DataFrame:
    """Fit a least-squares line to each group's bucket means. The fit is null if they are all 0.

    Buckets are weighted equally, and an empty bucket counts as 0 to match the chart. The bucket
    numbers are constant, so the slope is a fixed linear combination of the means.
    """
    means = [F.col("series")[bucket]["avg_spend"] for bucket in BUCKETS]
    x_mean = sum(BUCKETS) / len(BUCKETS)
    sum_of_squares = sum((bucket - x_mean) ** 2 for bucket in BUCKETS)
    slope = (
        sum((bucket - x_mean) * means[bucket] for bucket in BUCKETS) / sum_of_squares
    )
    has_spend = F.greatest(*[F.abs(mean) for mean in means]) > 0
    return (
        aggregate_by_tenure_bucket(predictions, *by)
        .groupBy(*by)
        .agg(tenure_series(), F.count("*").alias("tallies"))
        .filter(F.col("tallies") > 0)
        .withColumn("slope", F.when(has_spend, slope))
        .withColumn("intercept", sum(means) / len(BUCKETS) - F.col("slope") * x_mean)
    )
