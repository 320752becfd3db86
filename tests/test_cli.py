"""End-to-end CLI tests, from synthetic customer data to reports."""

import json

import pytest

from holdfast import cli
from holdfast.sources.database import (
    DATABASE_URL_KEY,
    PredictionDatabase,
    embedded_database,
)
from holdfast.sources.store import read_predictions
from holdfast.sources.topics import KafkaTopic
from tests.builders import records
from tests.support import settings


@pytest.fixture
def holdfast(spark, capsys):
    def run_command(command: str, **options) -> list[str]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *flags], spark)
        return capsys.readouterr().out.splitlines()

    return run_command


def test_pipeline_runs_end_to_end_from_landing_to_reports(spark, holdfast, folder):
    landing = folder / "landing"
    topic = folder / "topic"
    store = folder / "store"
    state_dirs = {"history": folder / "history", "models": folder / "models"}
    holdfast("generate", landing=landing, count=60)
    holdfast("generate", landing=landing, count=30, start_id=51)
    holdfast("relay", landing=landing, topic=topic, checkpoint=folder / "relay")
    holdfast(
        "score", topic=topic, store=store, checkpoint=folder / "scoring", **state_dirs
    )
    assert len(read_predictions(spark, store).inputFiles()) == 1
    holdfast("compact", store=store)

    metrics = [
        json.loads(line) for line in holdfast("overview", store=store, timeframe=1)
    ]
    assert {"section": "summary", "label": "total_customers", "figure": 80} in metrics
    page_lines = holdfast("page", store=store, search=7, order_dir="desc", length=2)
    assert [json.loads(line)["customer_id"] for line in page_lines] == ["79", "78"]
    assert all(json.loads(line)["risk_tier"].endswith("Risk") for line in page_lines)
    (export_path,) = holdfast("export", store=store, output=folder, clock="2026-03-01")
    assert spark.read.csv(export_path, header=True).count() == 80

    holdfast("feed", store=store, topic=folder / "feed", checkpoint=folder / "feeding")
    assert cli.open_topic(spark, (folder / "feed").path).read().count() == 81

    connection = embedded_database(folder)
    with settings(spark, {DATABASE_URL_KEY: connection.url}):
        holdfast("load-database", store=store)
    assert PredictionDatabase(spark, connection).read().count() == 80

    assert "model_version=1" in holdfast("train", **state_dirs)[0]
    report = holdfast(
        "backlog",
        landing=landing,
        history=state_dirs["history"],
        output=folder / "again",
    )
    assert sum(json.loads(line)["total_customers"] for line in report) == 80


def test_lists_and_runs_built_in_jobs_by_name(spark, holdfast, sample_dir, folder):
    assert any(line.startswith("summary_kpis ") for line in holdfast("plans"))
    holdfast("run", plan="summary_kpis", data=sample_dir, result=folder / "result")
    assert spark.read.parquet((folder / "result").path).count() == 4
    with pytest.raises(SystemExit, match="no job named"):
        holdfast("run", plan="recent_predictions", data=sample_dir)


def test_training_without_labels_does_not_promote_model(spark, holdfast, folder):
    records(spark, {"churn": None}).write.parquet((folder / "history").path)
    with pytest.raises(SystemExit, match="no outcome"):
        holdfast("train", history=folder / "history", models=folder / "models")
    assert not (folder / "models").exists()


def test_open_topic_parses_kafka_url(spark):
    topic = cli.open_topic(spark, "kafka://a:9092,b:9092/records?partitions=6")
    assert topic == KafkaTopic(spark, "a:9092,b:9092", "records", partitions=6)
