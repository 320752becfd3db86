"""Tests that streaming jobs produce the same results with incremental input and restarts."""

import json

import pyarrow.parquet as pq
import pytest

from holdfast.plans import intake, intake_sql, live, live_sql, sampling, sampling_sql
from holdfast.schema import (
    FEED_EVENT_SCHEMA,
    RECORD_FIELDS,
    SAVE_SCHEMA,
    STORED_COLUMNS,
)
from holdfast.sources.store import PredictionStore
from holdfast.sources.tables import BYTES_PER_TRIGGER, SCHEMAS
from holdfast.sources.topics import FolderTopic
from holdfast.streaming import feed, live_charts
from holdfast.streaming.live_kpis import running_kpis
from holdfast.streaming.saves import AppliedSaves, parts_before
from tests import awkward
from tests.builders import (
    CLOCK,
    Inbox,
    make_arrow_table,
    frame,
    prediction,
    predictions,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
)


def interleaved(rows):
    return rows[1::2], rows[::2]


def by_batch(rows):
    return [
        [row for row in rows if (row["batch_no"] > 1) == is_later_batch]
        for is_later_batch in (False, True)
    ]


STREAMS = {
    live.live_feed: ("prediction_saves", interleaved, live_sql.LIVE_FEED),
    live.live_kpis: ("prediction_saves", interleaved, live_sql.LIVE_KPIS),
    live.live_chart_counts: ("feed_events", interleaved, live_sql.LIVE_CHART_COUNTS),
    live.live_spend_by_tenure: (
        "feed_events",
        interleaved,
        live_sql.LIVE_SPEND_BY_TENURE,
    ),
    live.live_scatter_points: (
        "feed_events",
        interleaved,
        live_sql.LIVE_SCATTER_POINTS,
    ),
    live.live_latest: ("feed_events", interleaved, live_sql.LIVE_LATEST),
    live.live_accuracy: ("customer_records", interleaved, live_sql.LIVE_ACCURACY),
    intake.batch_preview: ("customer_records", interleaved, intake_sql.BATCH_PREVIEW),
    intake.batch_label_profile: (
        "customer_records",
        interleaved,
        intake_sql.BATCH_LABEL_PROFILE,
    ),
    intake.stream_snapshot: (
        "customer_records",
        interleaved,
        intake_sql.STREAM_SNAPSHOT,
    ),
    intake.intake_per_hour: ("topic_messages", by_batch, intake_sql.INTAKE_PER_HOUR),
    sampling.batch_output_cap: (
        "customer_records",
        by_batch,
        sampling_sql.BATCH_OUTPUT_CAP,
    ),
}


@pytest.mark.parametrize("plan", STREAMS, ids=lambda plan: plan.__name__)
def test_replayed_batch_and_new_batch_match_single_run(spark, tmp_path, plan):
    table, split, reference_sql = STREAMS[plan]
    first_batch, second_batch = split(awkward.tables()[table])
    data_dir = awkward.write_tables(tmp_path, awkward.tables() | {table: first_batch})
    output = tmp_path / "output"
    plan(spark, data_dir, str(output))

    # Delete the commit log entries to simulate a crash between writing output and committing.
    for commit in (output / "checkpoint" / "commits").iterdir():
        commit.unlink()
    pq.write_table(
        make_arrow_table(second_batch, SCHEMAS[table]),
        f"{data_dir}/{table}.parquet/more.parquet",
    )
    assert_same_rows(
        plan(spark, data_dir, str(output)), connect_duckdb(data_dir).sql(reference_sql)
    )


RELAYED_RECORDS_SQL = (
    f"SELECT {', '.join(RECORD_FIELDS)} FROM ({intake_sql.RELAYED_RECORDS})"
)
BACKLOGS = {
    live.live_kpis: ("prediction_saves", 4, live_sql.LIVE_KPIS),
    intake.landing_relay: ("landing_lines", 2, RELAYED_RECORDS_SQL),
    intake.messages_decode: ("topic_messages", 3, intake_sql.MESSAGES_DECODE),
}


@pytest.mark.parametrize("plan", BACKLOGS, ids=lambda plan: plan.__name__)
def test_backlog_is_fully_processed_in_bounded_micro_batches(spark, tmp_path, plan):
    table, num_files, reference_sql = BACKLOGS[plan]
    data_dir = awkward.write_tables(tmp_path, awkward.tables(), num_files)
    with settings(spark, {BYTES_PER_TRIGGER: "1"}):
        result = plan(spark, data_dir, str(tmp_path / "output"))
    assert (
        len(list((tmp_path / "output" / "checkpoint" / "commits").glob("[0-9]*")))
        == num_files
    )
    assert_same_rows(
        result.drop("message"), connect_duckdb(data_dir).sql(reference_sql)
    )


def test_compacted_parts_are_bounded_and_cover_each_earlier_trigger_once():
    triggers_by_part = {}
    for trigger_no in range(1_000):
        parts = parts_before(trigger_no)
        assert len(parts) <= 10
        assert sorted(n for part in parts for n in triggers_by_part[part]) == list(
            range(trigger_no)
        )
        merged_parts = parts - parts_before(trigger_no + 1)
        triggers_by_part[trigger_no] = [
            trigger_no,
            *[n for part in merged_parts for n in triggers_by_part[part]],
        ]


def test_applied_saves_are_compacted_and_read_with_predicate_pushdown(spark, job):
    applied_saves = AppliedSaves(job, SAVE_SCHEMA)
    for trigger_no, save_no in enumerate([5, 9, 2, 7]):
        rows = [
            prediction(save_no=save_no, customer_id=customer_id)
            for customer_id in ("a", f"b{save_no}")
        ]
        applied_saves.add(frame(spark, rows, SAVE_SCHEMA), trigger_no)
    customers = frame(
        spark, [{"customer_id": "a"}, {"customer_id": "b2"}], "customer_id string"
    )
    matched_df = applied_saves.read_for(customers, before=4)
    assert collect_sorted_rows(matched_df, "customer_id", "save_no") == [
        ("a", 9),
        ("b2", 2),
    ]
    assert all("trigger_no=3/" in file for file in matched_df.inputFiles())
    assert "PushedFilters: [In(customer_id" in get_physical_plan(matched_df)
    assert collect_sorted_rows(
        applied_saves.read_for(customers, before=1), "customer_id", "save_no"
    ) == [("a", 5)]


def test_running_counts_keep_initial_store_snapshot_across_restarts(spark, folder, job):
    events = Inbox(spark, folder / "events", FEED_EVENT_SCHEMA)
    data = {"churn_prediction": 1, "subscription_type": "Family"}
    events.deliver(
        [{"event_no": 1, "event_type": "new_prediction", "prediction": data}]
    )
    expected = [("Basic", 1), ("Churn", 1), ("Family", 1), ("No Churn", 1)]
    for store in (predictions(spark, {}), predictions(spark, {}, data)):
        counts = live_charts.running_counts(store, events.watch(), job).finish()
        assert collect_sorted_rows(counts, "label", "customers") == expected
        events.deliver([])


def test_duplicate_events_are_partially_aggregated_before_shuffle(
    spark, folder, job, capsys
):
    events = Inbox(spark, folder / "events", FEED_EVENT_SCHEMA)
    data = {"tenure": 1, "total_spend": 2.0}
    events.deliver(
        [{"event_no": 1, "event_type": "new_prediction", "prediction": data}] * 1_000
    )
    points = live_charts.scatter_points(events.watch(), job)
    assert collect_sorted_rows(points.finish()) == [(1, None, "retained", 1, 2.0)]
    points.query.explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "partial_min" in pre_shuffle_plan


def test_update_fully_retracts_previous_row_from_kpis(spark, folder, job):
    stored = predictions(
        spark, {"total_spend": 1e30}, {}, {"subscription_type": "Gold"}
    )
    saves = Inbox(spark, folder / "saves", SAVE_SCHEMA)
    saves.deliver(
        [prediction(save_no=n, customer_id=str(n), total_spend=10.25) for n in (0, 2)]
    )
    kpis_df = running_kpis(stored, saves.watch(), job, CLOCK).finish()
    assert collect_sorted_rows(kpis_df) == [("Basic", 3, 0.0, 40.17)]


def test_feed_sends_snapshot_then_only_inserts(spark, folder, job):
    store = PredictionStore(spark, folder / "store")
    topic = FolderTopic(spark, folder / "topic")
    store.replace(predictions(spark, *[{}] * 12))
    feed.send_snapshot(store.read(), topic)
    store.append(predictions(spark, {"customer_id": "new"}), 0)
    feed.publish_insert_events(store, topic, job).awaitTermination()
    store.upsert(
        frame(spark, [prediction(save_no=1, customer_id="new", age=9)], SAVE_SCHEMA)
    )
    feed.publish_insert_events(store, topic, job).awaitTermination()

    event, snapshot = map(json.loads, collect_sorted_values(topic.read(), "payload"))
    assert snapshot["type"] == "predictions"
    assert [row["customer_id"] for row in snapshot["data"]] == sorted(
        map(str, range(12))
    )[:10]
    data = prediction(customer_id="new", prediction_time="2026-03-01 00:00:00")
    assert event == {"type": "new_prediction", "data": data}
    assert tuple(event["data"]) == STORED_COLUMNS
