"""Tests for landing files, messages and topics. All malformed lines are synthetic test data."""

import csv
import json
import math
import os
import threading
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdfast.operators.messages import decode_records, encode_records
from holdfast.plans import intake, intake_sql
from holdfast.plans.common_sql import RECORD_COLUMNS_SQL
from holdfast.runtime.folders import Folder
from holdfast.runtime.session import num_shuffle_partitions
from holdfast.schema import RECORD_FIELDS, RECORD_SCHEMA
from holdfast.sources import synthetic
from holdfast.sources.batch_table import BatchTable
from holdfast.sources.landing import read_landing_csv, write_landing_csv
from holdfast.sources.tables import Tables
from holdfast.sources.topics import FolderTopic, KafkaTopic, PacedTopic
from holdfast.streaming.drain import drain_topic
from holdfast.streaming.jobs import StreamJob, quick_checkpoints
from holdfast.streaming.relay import relay_folder
from tests import awkward
from tests.builders import frame, records
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing folder").mkdir()
    return tmp_path / "landing folder"


@pytest.fixture
def topic(spark, folder):
    return FolderTopic(spark, folder / "topic")


def write_landing_file(path, *lines: str, modified: int = 1_000) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(RECORD_FIELDS), *lines, ""]))
    os.utime(path, (modified, modified))


def line(customer_id) -> str:
    return f"{customer_id},30,Male,1,1,1,1,Basic,Annual,5.5,1,0,fine"


def published_ids(topic) -> list[str]:
    decoded = collect_sorted_rows(
        decode_records(topic.read()), "batch_no", "msg_offset", "customer_id"
    )
    return [customer_id for *_, customer_id in decoded]


def test_relay_ingests_each_new_csv_file_once_oldest_first(landing, topic, job):
    write_landing_file(landing / "b.csv", line("b1"), line("b2"))
    write_landing_file(landing / "a.csv", line("a1"), modified=2_000_000)
    for name in [
        "c.txt",
        "d.CSV",
        "old_customer_data.csv",
        "day=1/e.csv",
        "folder.csv/f.csv",
    ]:
        write_landing_file(landing / name, line("never"))
    relay_folder(landing, topic, job).finish()
    assert published_ids(topic) == ["b1", "b2", "a1"]

    write_landing_file(landing / "weeks_late.csv", line("late"), modified=5)
    relay_folder(landing, topic, job).finish()
    relay_folder(landing, topic, job).finish()
    assert published_ids(topic) == ["b1", "b2", "a1", "late"]


def test_hidden_files_are_reported_as_skipped(landing, topic, job, caplog):
    write_landing_file(landing / "_b.csv", line("hidden"))
    relay_folder(landing, topic, job).finish()
    assert "hidden landing file _b.csv" in caplog.text


def test_paced_topic_enforces_rate_limit_across_triggers_and_restarts(
    spark, folder, job
):
    topic = PacedTopic(spark, folder / "topic", limit=2)
    messages = encode_records(
        records(spark, *[{"msg_offset": 3 * n} for n in range(47)])
    )
    for backlog_df in (messages.filter("msg_offset < 12"), messages.repartition(4)):
        topic.publish_missing(backlog_df)
        drained = drain_topic(topic, folder / "records", job).finish()
    expected = [(n // 2, 3 * n) for n in range(47)]
    assert collect_sorted_rows(drained, "trigger_no", "msg_offset") == expected
    assert collect_sorted_rows(topic.read(), "batch_no", "msg_offset") == expected


def make_paced_backlog(spark, folder, size):
    topic = PacedTopic(spark, folder / "topic", limit=2)
    topic.publish_missing(
        encode_records(records(spark, *[{"msg_offset": n} for n in range(size)]))
    )
    return topic


def test_slow_write_does_not_block_later_triggers(spark, folder, job, monkeypatch):
    topic = make_paced_backlog(spark, folder, 7)
    original_append = BatchTable.append
    third_write_started = threading.Event()
    observed = []

    def delay_first_append(table, df, trigger_no, *args):
        if trigger_no == 2:
            third_write_started.set()
        if trigger_no == 0:
            observed.append((third_write_started.wait(20), table.batch_numbers()))
        original_append(table, df, trigger_no, *args)

    monkeypatch.setattr(BatchTable, "append", delay_first_append)
    drained = drain_topic(topic, folder / "records", job).finish()
    assert observed == [(True, [])]
    assert collect_sorted_rows(drained, "trigger_no", "msg_offset") == [
        (n // 2, n) for n in range(7)
    ]


@pytest.mark.parametrize("failing", [1, 11])
def test_restart_recovers_checkpointed_but_unwritten_batches(
    spark, folder, job, monkeypatch, failing
):
    topic = make_paced_backlog(spark, folder, 25)
    original_append = BatchTable.append

    def append_or_fail(table, df, trigger_no, *args):
        if trigger_no == failing:
            raise OSError("The disk is full")
        original_append(table, df, trigger_no, *args)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk is full"
    ):
        patch.setattr(BatchTable, "append", append_or_fail)
        drain_topic(topic, folder / "records", job).finish()
    assert (folder / "records" / "generation=0").numbers("trigger_no") == list(
        range(failing)
    )
    assert job.triggers_committed() > failing

    drained = drain_topic(topic, folder / "records", job).finish()
    assert collect_sorted_rows(drained, "trigger_no", "msg_offset") == [
        (n // 2, n) for n in range(25)
    ]


def test_drain_fails_on_out_of_order_segment(spark, folder, job, tmp_path):
    topic = make_paced_backlog(spark, folder, 4)
    os.utime(next(tmp_path.glob("topic/*/*/segment=1/*.parquet")), (1, 1))
    with pytest.raises(PySparkException, match="out of turn"):
        drain_topic(topic, folder / "records", job).finish()


def test_small_batches_skip_whole_stage_codegen_and_success_markers(
    spark, folder, job, tmp_path, capsys
):
    topic = make_paced_backlog(spark, folder, 4)
    original_conf = spark.conf.getAll
    view = drain_topic(topic, folder / "records", job)
    assert collect_sorted_rows(view.finish(), "trigger_no", "msg_offset") == [
        (n // 2, n) for n in range(4)
    ]
    view.query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "*(" not in plan
    assert not list(tmp_path.glob("records/*/*/_SUCCESS"))
    assert spark.conf.getAll == original_conf


def test_large_backlog_batches_writes_across_triggers(
    spark, folder, job, monkeypatch, capsys
):
    topic = make_paced_backlog(spark, folder, 79)
    original_write = BatchTable._write
    writes = []
    monkeypatch.setattr(
        BatchTable, "_write", lambda *args: writes.append(original_write(*args))
    )
    view = drain_topic(topic, folder / "records", job)
    assert collect_sorted_rows(view.finish(), "trigger_no", "msg_offset") == [
        (n // 2, n) for n in range(79)
    ]
    assert (job.triggers_committed(), len(writes)) == (40, 24)
    view.query.explain(extended=True)
    assert "from_json" not in capsys.readouterr().out


def test_batched_write_recovers_from_failure_or_write_conflict(
    spark, folder, job, monkeypatch
):
    topic = make_paced_backlog(spark, folder, 79)
    original_publish = Folder.publish_as

    def publish_or_fail(staging_dir, target):
        if target.path.endswith("trigger_no=2"):
            raise OSError("The disk is full")
        original_publish(staging_dir, target)

    def publish_with_conflict(staging_dir, target):
        original_publish(staging_dir, target)
        if target.path.endswith("trigger_no=3"):
            raise FileExistsError(target.path)

    monkeypatch.setattr(Folder, "publish_as", publish_or_fail)
    with pytest.raises(PySparkException, match="disk is full"):
        drain_topic(topic, folder / "records", job).finish()
    assert (folder / "records" / "generation=0").numbers("trigger_no") == [0, 1]

    monkeypatch.setattr(Folder, "publish_as", publish_with_conflict)
    drained = drain_topic(topic, folder / "records", job).finish()
    assert collect_sorted_rows(drained, "trigger_no", "msg_offset") == [
        (n // 2, n) for n in range(79)
    ]


def test_local_drain_writes_one_file_per_checkpoint_entry(spark, folder, job, tmp_path):
    topic = make_paced_backlog(spark, folder, 4)
    with quick_checkpoints(job):
        drain_topic(topic, folder / "records", job).finish()
    for log in ("offsets", "commits", "sources/0"):
        assert sorted(os.listdir(tmp_path / "job" / "checkpoint" / log)) == ["0", "1"]
    spark.range(1).write.parquet((folder / "other").path)
    assert list(tmp_path.glob("other/.*.crc"))


def test_drain_fails_on_corrupt_segment(spark, folder, job, tmp_path):
    with settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        topic = make_paced_backlog(spark, folder, 2)
    segment = next(tmp_path.glob("topic/*/*/segment=0/*.parquet"))
    # Deliberately corrupt the segment to cause a checksum mismatch.
    segment.write_bytes(segment.read_bytes().replace(b'"tenure"', b'"tenurf"', 1))
    with quick_checkpoints(job), pytest.raises(PySparkException, match="(?i)checksum"):
        drain_topic(topic, folder / "records", job).finish()


def test_backlog_listing_avoids_one_task_per_segment(spark, folder):
    messages = encode_records(records(spark, *[{"msg_offset": n} for n in range(40)]))
    messages.coalesce(1).write.parquet((folder / "topic_messages.parquet").path)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", folder.path)
    try:
        with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
            progress = intake.topic_backlog_drain(spark, folder.path, limit=1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(folder.path))
    stages = [tracker.getStageInfo(stage) for info in jobs for stage in info.stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= num_shuffle_partitions(
        spark
    )
    assert collect_sorted_rows(progress, "trigger_no", "waiting") == [
        (n, 39 - n) for n in range(40)
    ]


def test_relay_with_different_checkpoint_is_rejected_not_treated_as_replay(
    landing, topic, job, folder
):
    write_landing_file(landing / "a.csv", line("a1"))
    relay_folder(landing, topic, job).finish()
    with pytest.raises(ValueError, match="another checkpoint"):
        relay_folder(landing, topic, StreamJob(folder / "second"))


@pytest.mark.parametrize("multiline", [True, False])
def test_relayed_csv_files_match_reference_sql(
    awkward_dir, landing, topic, job, multiline
):
    lines_by_file = {}
    for row in awkward.tables()["landing_lines"]:
        lines_by_file.setdefault(row["file_path"], []).append(row["line_text"])
    for name, (_, *lines) in lines_by_file.items():
        write_landing_file(landing / name, *lines)

    quarantined = relay_folder(landing, topic, job, multiline=multiline).finish()
    expected = connect_duckdb(awkward_dir).sql(
        f"SELECT {RECORD_COLUMNS_SQL} FROM ({intake_sql.RELAYED_RECORDS})"
    )
    assert_same_rows(decode_records(topic.read().select("payload")), expected)
    extra_field_lines = [
        text for text in awkward.DAMAGED_LINES if "too many" in text or "comma," in text
    ]
    assert Counter(collect_sorted_values(quarantined, "line_text")) == dict.fromkeys(
        extra_field_lines, 4
    )


def test_file_split_across_tasks_preserves_row_order(
    spark, landing, topic, job, large_data_ways
):
    write_landing_file(landing / "large.csv", *map(line, range(2_000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        relay_folder(landing, topic, job, multiline=False).finish()
    assert published_ids(topic) == list(map(str, range(2_000)))


def test_landing_write_and_relay_preserve_embedded_newlines(
    awkward_dir, landing, topic, job
):
    write_landing_csv(Tables(job.folder.spark, awkward_dir).records(), landing)
    assert relay_folder(landing, topic, job).finish().isEmpty()
    expected = connect_duckdb(awkward_dir).sql(intake_sql.LANDING_WRITE)
    assert_same_rows(decode_records(topic.read().select("payload")), expected)


def test_landing_write_adds_headers_caps_rows_and_preserves_existing_files(
    spark, landing
):
    write_landing_file(landing / "earlier.csv", line("earlier"))
    write_landing_csv(synthetic.generate_customers(spark, 2_500).coalesce(1), landing)
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in landing.glob("*.csv")
    ]
    assert sorted(len(rows) - 1 for rows in files) == [1, 500, 1_000, 1_000]
    assert {tuple(rows[0]) for rows in files} == {RECORD_FIELDS}
    assert read_landing_csv(spark, landing).count() == 2_501


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_relayed_messages_match_source_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    relayed = intake.landing_relay(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(
        f"SELECT {RECORD_COLUMNS_SQL} FROM ({intake_sql.RELAYED_RECORDS})"
    )
    assert_same_rows(relayed.drop("message"), expected)
    for message, *values in collect_sorted_rows(relayed):
        assert list(json.loads(message).items()) == list(
            zip(RECORD_FIELDS, values, strict=True)
        )


def test_encoded_records_round_trip_through_standard_json_parser(spark, awkward_dir):
    records_by_offset = {
        row["msg_offset"]: row for row in awkward.tables()["customer_records"]
    }
    encoded = collect_sorted_rows(intake.records_encode(spark, awkward_dir))
    assert [offset for offset, *_ in encoded] == sorted(records_by_offset)
    for offset, customer_id, message in encoded:
        expected = {field: records_by_offset[offset][field] for field in RECORD_FIELDS}
        if math.isnan(expected["total_spend"] or 0):
            expected["total_spend"] = None
        assert list(json.loads(message).items()) == list(expected.items())
        assert customer_id == expected["customer_id"]
        assert "\n" not in message


def test_round_trip_preserves_long_text_and_converts_infinity_to_null(spark):
    feedback = 'a "long" note\\\n' * 5_000
    input_df = records(spark, {"customer_feedback": feedback, "total_spend": math.inf})
    decoded_df = decode_records(encode_records(input_df))
    assert collect_sorted_rows(decoded_df, "customer_feedback", "total_spend") == [
        (feedback, None)
    ]


def test_synthetic_customers_cover_value_ranges_and_are_deterministic_by_id(spark):
    customers = synthetic.generate_customers(spark, 5_000, start_id=11)
    assert customers.schema.simpleString() == RECORD_SCHEMA.simpleString()
    columns = customers.toArrow().to_pydict()
    assert columns["customer_id"] == list(map(str, range(11, 5_011)))
    for field, (min_value, max_value) in synthetic.INTEGER_RANGES.items():
        assert set(columns[field]) == set(range(min_value, max_value + 1))
    for field, choices in synthetic.CHOICES.items():
        assert set(columns[field]) == set(choices)
    assert all(
        50 <= spend <= 1000 and round(spend, 2) == spend
        for spend in columns["total_spend"]
    )
    single_customer_df = synthetic.generate_customers(spark, 1, start_id=77)
    assert collect_sorted_rows(single_customer_df) == collect_sorted_rows(
        customers.filter(F.col("customer_id") == "77")
    )


def test_kafka_reads_from_earliest_offset_and_accepts_option_overrides(spark):
    topic = KafkaTopic(spark, "broker:9092", "records", options={"kafka.acks": "all"})
    expected = {
        "subscribe": "records",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert expected.items() <= topic.read_options().items()
    assert {
        "topic": "records",
        "kafka.acks": "all",
    }.items() <= topic.write_options().items()


def test_kafka_offsets_are_made_unique_across_partitions(spark):
    sent_at = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)
    rows = [
        {"partition": n, "offset": 5, "timestamp": sent_at, "value": b"{}"}
        for n in (0, 1)
    ]
    kafka_df = frame(
        spark, rows, "partition int, offset bigint, timestamp timestamp, value binary"
    )
    messages = KafkaTopic(spark, "broker:9092", "records", partitions=2).to_messages(
        kafka_df
    )
    assert collect_sorted_rows(messages) == [
        (offset, sent_at.replace(tzinfo=None), b"{}") for offset in (10, 11)
    ]
    with pytest.raises(PySparkException, match="more than 1 partitions"):
        KafkaTopic(spark, "broker:9092", "records").to_messages(kafka_df).collect()


def test_kafka_write_partitions_by_customer_and_preserves_order(spark):
    input_df = records(
        spark, *[{"customer_id": str(n % 5), "age": n} for n in range(50)]
    )
    topic = KafkaTopic(spark, "broker:9092", "records", partitions=3)
    by_customer = {}
    for partition, value in topic.to_records(
        encode_records(input_df).repartition(4)
    ).collect():
        message = json.loads(value)
        by_customer.setdefault((message["customer_id"], partition), []).append(
            message["age"]
        )
    assert sorted(by_customer.values()) == [
        list(range(start, 50, 5)) for start in range(5)
    ]


def test_single_partition_kafka_write_uses_all_tasks_and_preserves_per_customer_order(
    spark,
):
    input_df = records(
        spark, *[{"customer_id": str(n % 100), "age": n} for n in range(300)]
    )
    topic = KafkaTopic(spark, "broker:9092", "records")
    kafka_df = topic.to_records(encode_records(input_df).repartition(4))
    by_task_and_customer = {}
    for partition, value, task in kafka_df.select(
        "*", F.spark_partition_id()
    ).collect():
        message = json.loads(value)
        by_task_and_customer.setdefault(
            (partition, task, message["customer_id"]), []
        ).append(message["age"])
    assert {key[:2] for key in by_task_and_customer} == {
        (0, task) for task in range(num_shuffle_partitions(spark))
    }
    assert sorted(by_task_and_customer.values()) == [
        list(range(start, 300, 100)) for start in range(100)
    ]


def test_kafka_batch_numbers_follow_max_offsets_per_trigger(spark):
    topic = KafkaTopic(spark, "broker:9092", "records", max_offsets_per_trigger=2)
    retained = records(spark, *[{"msg_offset": offset} for offset in range(101, 106)])
    assert collect_sorted_values(topic.in_batches(retained), "batch_no") == [
        0,
        0,
        1,
        1,
        2,
    ]
