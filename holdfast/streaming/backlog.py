"""End-to-end pipeline: publish landing files, score the messages, store predictions and report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.rules import BusinessRules
from holdfast.model.registry import ModelRegistry
from holdfast.operators.kpis import headline, aggregate_kpi_totals, sum_kpi_totals
from holdfast.runtime.folders import Folder, Location
from holdfast.runtime.session import run_concurrently
from holdfast.sources.history import History
from holdfast.sources.store import PredictionStore
from holdfast.sources.topics import FolderTopic
from holdfast.streaming.batches import RecordSource
from holdfast.streaming.jobs import StreamJob
from holdfast.streaming.relay import relay
from holdfast.streaming.retraining import Retrainer
from holdfast.streaming.scoring import DEFAULT_SETTINGS, ScoringJob, ScoringSettings


def process_backlog(
    landing_rows: DataFrame,
    history_path: Location,
    folder: Folder,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Relay and score landing rows with one model trained on ``history_path``, and report KPIs.

    All state is stored in ``folder``, so subsequent calls process only new files.
    """
    spark = folder.spark
    topic = FolderTopic(spark, folder / "topic")
    store = PredictionStore(spark, folder / "store")
    retrainer = Retrainer(
        History(spark, folder / "history", initial=history_path),
        ModelRegistry(spark, folder / "models"),
        schedule=None,
    )
    relay_view = relay(landing_rows, topic, StreamJob(folder / "relay"))
    run_concurrently(spark, relay_view.finish, retrainer.warm_start)

    scoring_job = ScoringJob(StreamJob(folder / "scoring"), store, retrainer, settings)
    scoring_job.start(RecordSource.from_topic(topic)).awaitTermination()
    return build_backlog_report(store.read(), settings.rules)


def build_backlog_report(predictions: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return unrounded headline KPIs and business rule override counts per subscription type."""
    override_counts = [
        F.sum(
            F.when(F.col("rule_class") == value, F.col("customers")).otherwise(0)
        ).alias(name)
        for name, value in {"forced_churn": 1, "forced_stay": 0}.items()
    ]
    metrics = [
        "total_customers",
        "forced_churn",
        "forced_stay",
        "avg_spend",
        "churn_rate",
    ]
    return (
        aggregate_kpi_totals(
            predictions, "subscription_type", rules.rule_class().alias("rule_class")
        )
        .groupBy("subscription_type")
        .agg(*sum_kpi_totals(), *override_counts)
        .withColumns(headline(decimals=None))
        .select("subscription_type", *metrics)
    )
