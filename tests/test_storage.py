"""Tests for batch tables, the prediction store, training history, exports and the database."""

import logging
import math
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdfast.functions.times import timestamp_literal
from holdfast.operators.admission import validate_predictions, find_duplicate_customers
from holdfast.plans import live, rules
from holdfast.plans.common_sql import RULE_CLASS
from holdfast.schema import LISTING_COLUMNS, SAVE_SCHEMA
from holdfast.sources import database
from holdfast.sources.batch_table import BatchTable
from holdfast.sources.exports import export_csv
from holdfast.sources.history import (
    History,
    describe_history,
    history_if_readable,
    read_history,
)
from holdfast.sources.store import (
    PredictionStore,
    read_predictions,
    read_predictions_for,
)
from holdfast.sources.tables import Tables
from tests.builders import CLOCK, frame, prediction, predictions, records
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
)


@pytest.fixture
def table(spark, folder):
    return BatchTable(spark, folder / "table", "id bigint")


def test_batch_append_is_idempotent(spark, table):
    assert table.read().isEmpty()
    table.append(spark.range(2), -1)
    table.append(spark.range(5, 6), 10)
    table.append(spark.range(100), 10)
    assert collect_sorted_rows(table.read_with_batches()) == [(0, -1), (1, -1), (5, 10)]
    assert collect_sorted_values(table.read_with_batches(without=[10]), "id") == [0, 1]
    assert collect_sorted_values(table.read_latest(), "id") == [5]
    assert collect_sorted_values(table.read_latest(before=10), "id") == [0, 1]


def test_append_batches_skips_existing_batches(spark, table):
    table.append(spark.range(1), 2)
    table.append_batches(
        spark.range(1, 4).withColumn("batch_no", F.col("id")), [1, 2, 3, 4]
    )
    assert collect_sorted_rows(table.read_with_batches()) == [(0, 2), (1, 1), (3, 3)]
    assert (table.batch_numbers(), table.next_batch_no()) == ([1, 2, 3, 4], 5)


def test_failed_write_commits_no_data(spark, table):
    failing_df = spark.range(100).select(
        F.coalesce(F.assert_true(F.col("id") < 99), "id").alias("id")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(failing_df, 0)
    assert not table.has_batch(0)
    assert table.read().isEmpty()


def test_compaction_preserves_rows_old_files_and_committed_batch_numbers(spark, table):
    table.append(spark.range(20), 0)
    pre_compaction_df = table.read()
    table.compact()
    table.append(spark.range(20), 0)
    assert len(table.read().inputFiles()) == 1
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(pre_compaction_df)
        == [(n,) for n in range(20)]
    )


def test_store_persists_and_validates_initial_source(spark, folder):
    predictions(spark, {"customer_id": "old"}).write.parquet((folder / "old").path)
    store = PredictionStore(spark, folder / "store", initial=folder / "old")
    store.append(predictions(spark, {"customer_id": "new"}), 0)
    derived_store = PredictionStore(spark, folder / "successor", initial=store.folder)
    assert collect_sorted_values(
        read_predictions(spark, derived_store.folder), "customer_id"
    ) == ["new", "old"]
    with pytest.raises(ValueError, match="did not start from"):
        PredictionStore(spark, store.folder, initial=folder / "elsewhere")


def test_reading_recent_predictions_prunes_older_month_partitions(spark, tmp_path):
    timestamps = [CLOCK - timedelta(days=days) for days in (90, 11, 10, 0)]
    store = PredictionStore(spark, tmp_path)
    store.append(predictions(spark, *[{"prediction_time": ts} for ts in timestamps]), 0)
    store.append(predictions(spark), 1)
    store.compact()
    (old_file,) = tmp_path.glob("generation=1/*/month=2025-12-01/*.parquet")
    old_file.write_text("made-up damage, which a read would trip over")
    recent_df = read_predictions(
        spark, tmp_path, since=timestamp_literal(timestamps[2])
    )
    assert collect_sorted_values(recent_df, "customer_id") == ["2", "3"]


def test_history_rejects_plain_parquet_folder(spark, folder):
    records(spark, {}).write.parquet((folder / "plain").path)
    with pytest.raises(ValueError, match="plain Parquet"):
        History(spark, folder / "plain")


def test_validation_assigns_first_matching_outcome(spark, both_ways):
    cases = [
        (
            {"customer_id": "a", "gender": None, "contract_length": "x" * 51},
            "null_field",
        ),
        ({"customer_id": "a", "gender": "x" * 11}, "too_long"),
        ({"customer_id": "a", "batch_no": 2}, "repeated"),
        ({"customer_id": "a", "batch_no": 1, "age": None, "churn": None}, "accepted"),
        ({"customer_id": "stored"}, "already_stored"),
        ({"customer_id": "stored "}, "accepted"),
        ({"customer_id": "", "gender": "😀" * 10}, "accepted"),
        ({"customer_id": None}, "null_field"),
    ]
    incoming_df = records(spark, *[overrides for overrides, _ in cases])
    validated_df = validate_predictions(
        incoming_df, predictions(spark, {"customer_id": "stored"})
    )
    assert collect_sorted_rows(validated_df, "msg_offset", "outcome") == list(
        enumerate(outcome for _, outcome in cases)
    )


def test_distinguishes_exact_duplicates_from_reused_ids_with_edge_case_values(
    spark, both_ways
):
    spends = [None, None, math.nan, math.nan, 0.0, -0.0]
    incoming_df = records(
        spark,
        *[
            {"customer_id": "a", "total_spend": spend, "batch_no": n % 2}
            for n, spend in enumerate(spends)
        ],
        *[
            {"customer_id": "", "gender": gender}
            for gender in (None, "", " ", None, None)
        ],
        *[{"customer_id": key} for key in (None, None, "a ", "stored")],
        *[{"customer_id": "reused", "age": age, "batch_no": None} for age in (1, 2)],
    )
    stored_df = predictions(
        spark, *[{"customer_id": key} for key in ("stored", "absent", None)]
    )
    assert collect_sorted_rows(find_duplicate_customers(incoming_df, stored_df)) == [
        ("", 5, 3, 1, 6, 10, False),
        ("a", 6, 3, 2, 0, 5, False),
        ("reused", 2, 2, 0, 15, 16, False),
        ("stored", 1, 1, 1, 14, 14, True),
    ]


def test_insert_journals_rejected_rows_and_recovers_interrupted_write(
    spark, folder, monkeypatch
):
    store = PredictionStore(spark, folder / "store")
    journal = BatchTable(
        spark, folder / "offers", f"{store.schema.toDDL()}, outcome string"
    )
    df = predictions(spark, *[{"customer_id": "a", "age": age} for age in (2, 1, 3)])
    with monkeypatch.context() as patch:
        patch.setattr(store, "append", lambda *_: None)
        store.insert(df.filter("age < 3"), ["age"], journal)
    store.insert(df, ["age"], journal)
    assert collect_sorted_values(store.read(), "age") == [1]
    outcomes = [(1, "accepted"), (2, "repeated"), (3, "already_stored")]
    assert collect_sorted_rows(journal.read(), "age", "outcome") == outcomes


def test_key_lookups_and_upserts_skip_unrelated_files(spark, tmp_path):
    store = PredictionStore(spark, tmp_path)
    df = predictions(spark, *[{}] * 600).withColumn(
        "batch_no", F.col("customer_id") % 12
    )
    store.append_batches(df, range(12))
    store.compact(target_file_bytes=1)
    files_before = set(collect_sorted_values(store.data_files(), "file"))
    assert len(files_before) > 10

    updates = [
        prediction(save_no=n, customer_id=key, age=9)
        for n, key in enumerate(["77", "x"])
    ]
    updates_df = frame(spark, updates, SAVE_SCHEMA)
    scanned_ids = collect_sorted_values(
        read_predictions_for(tmp_path, updates_df), "customer_id"
    )
    assert "77" in scanned_ids and len(scanned_ids) < 100
    store.upsert(updates_df)
    assert (
        len(files_before - set(collect_sorted_values(store.data_files(), "file"))) == 1
    )
    assert collect_sorted_values(store.read().filter("age = 9"), "customer_id") == [
        "77",
        "x",
    ]
    assert store.read().count() == 601

    for path in tmp_path.glob("generation=1/*DEFAULT*/*/*.parquet"):
        path.write_text("made-up damage, which a read would trip over")
    assert collect_sorted_values(store.read_for(updates_df), "customer_id") == sorted(
        [*scanned_ids, "x"]
    )


def test_compaction_splits_highly_compressed_rows_across_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        "holdfast.sources.store.SORT_BYTES_PER_TASK", 2**20, raising=False
    )
    store = PredictionStore(spark, folder)
    df = predictions(spark, *[{"customer_feedback": "x" * 10_000}] * 400)
    store.append_batches(df.withColumn("batch_no", F.col("customer_id") % 8), range(8))
    store.compact()
    rows_per_file = collect_sorted_values(
        store._read_all().groupBy("file").count(), "count"
    )
    assert len(rows_per_file) == 4 and max(rows_per_file) <= 120
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(df)


def test_compaction_is_idempotent(spark, folder):
    store = PredictionStore(spark, folder)
    store.append(predictions(spark, {}), 0)
    store.compact()
    store.compact()
    assert [generation.path for generation in store.superseded()] == [
        (folder / "generation=0").path
    ]


def test_upsert_detects_any_column_change_and_moves_rows_between_month_partitions(
    spark, folder, both_ways
):
    earlier_time = CLOCK - timedelta(days=90)
    store = PredictionStore(spark, folder)
    store.append(predictions(spark, {}, {}, {"prediction_time": earlier_time}), 0)
    changes = [
        {"customer_id": "0", "prediction_time": earlier_time},
        {
            "customer_id": "2",
            "prediction_time": earlier_time,
            "customer_feedback": "changed",
        },
    ]
    updates = [prediction(save_no=n, **change) for n, change in enumerate(changes)]
    for _ in range(2):
        store.upsert(frame(spark, updates, SAVE_SCHEMA))
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        predictions(spark, *changes, {"customer_id": "1"})
    )
    assert len(store._revisions()) == 1


def test_upsert_scans_store_once_for_lookup_and_once_for_rewrite(
    spark, folder, monkeypatch
):
    store = PredictionStore(spark, folder)
    store.append(predictions(spark, {}, {}).coalesce(1), 0)
    scan_count = spark.sparkContext.accumulator(0)
    original_read_all = store._read_all

    @F.udf("boolean")
    def count_scan(customer_id):
        scan_count.add(int(customer_id == "1"))
        return True

    counting_filter = count_scan.asNondeterministic()("customer_id")
    monkeypatch.setattr(
        store, "_read_all", lambda: original_read_all().filter(counting_filter)
    )
    update = prediction(
        save_no=1, customer_id="0", age=9, prediction_time=CLOCK + timedelta(1)
    )
    store.upsert(frame(spark, [update], SAVE_SCHEMA))
    assert scan_count.value == 2
    assert collect_sorted_rows(store.read(), "customer_id", "age") == [
        ("0", 9),
        ("1", 40),
    ]


def test_upsert_handles_empty_input_and_null_empty_or_duplicate_ids(
    spark, folder, both_ways
):
    store = PredictionStore(spark, folder)
    store.upsert(frame(spark, [], SAVE_SCHEMA))
    assert store.batch_numbers() == []
    store.append(
        predictions(spark, *[{"customer_id": key} for key in ("a", "a", "", None)]), 0
    )
    keys = ["a", "new", None, "", "new", None]
    updates = [
        prediction(save_no=n, customer_id=key, age=n) for n, key in enumerate(keys)
    ]
    store.upsert(frame(spark, updates, SAVE_SCHEMA))
    expected = [(None, 2), (None, 40), ("", 3), ("a", 0), ("new", 4)]
    assert collect_sorted_rows(store.read(), "customer_id", "age") == expected
    assert collect_sorted_rows(store.read_batch(-1), "customer_id", "age") == [
        (None, 2),
        ("new", 1),
    ]


def test_update_row_numbers_are_not_recomputed_between_snapshots(
    spark, awkward_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        PredictionStore,
        "upsert",
        lambda _, updates_df: plans.append(get_physical_plan(updates_df)),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        live.live_connect_snapshots(spark, awkward_dir, stretches=2)
    assert len(plans) == 2
    assert all(
        "LessThanOrEqual(row_no" in plan and "Exchange" not in plan for plan in plans
    )


def test_reapplying_rules_changes_only_predicted_class(spark, awkward_dir, folder):
    rules.rules_reapply(spark, awkward_dir, folder.path)
    corrected_class_sql = (
        f"coalesce({RULE_CLASS}, churn_prediction) AS churn_prediction"
    )
    query = f"SELECT * REPLACE ({corrected_class_sql}) FROM stored_predictions"
    expected = connect_duckdb(awkward_dir).sql(query)
    assert_same_rows(read_predictions(spark, folder), expected)


@pytest.mark.parametrize("state", ["missing", "empty", "damaged"])
def test_unreadable_history_falls_back_to_cold_start(spark, tmp_path, caplog, state):
    path = tmp_path / "history"
    if state != "missing":
        path.mkdir()
    if state == "damaged":
        # Write arbitrary bytes to simulate a corrupt Parquet file.
        (path / "part.parquet").write_bytes(b"not what it claims to be")
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_rows(
            describe_history(history_if_readable(spark, path))
        ) == [(0, 0, 0, 0, "cold")]
    assert ("Going on without the history" in caplog.text) == (state != "empty")


def test_history_row_ids_are_unique_and_independent_of_input_splits(
    spark, awkward_dir, folder
):
    path = Tables(spark, awkward_dir).path("training_history")
    row_ids = collect_sorted_values(read_history(spark, path), "row_id")
    assert len(set(row_ids)) == len(row_ids)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        history = History(spark, folder / "history", initial=path)
        assert (
            collect_sorted_values(read_history(spark, history.folder), "row_id")
            == row_ids
        )


def test_csv_export_has_dated_path_and_header_and_does_not_overwrite(spark, tmp_path):
    export_csv(predictions(spark, {}), tmp_path, CLOCK)
    (csv_file,) = (tmp_path / "listing_2026-03-01").glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        ",".join(LISTING_COLUMNS),
        "0,10,$100.00,40,5,1,3,10,0,Basic,2026-03-01 00:00:00",
    ]
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        export_csv(predictions(spark, {}), tmp_path, CLOCK)


@pytest.fixture
def served(spark, folder):
    prediction_db = database.PredictionDatabase(
        spark, database.embedded_database(folder)
    )
    prediction_db.create_table()
    return prediction_db


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_database_round_trip_preserves_values(
    spark, awkward_dir, jvm_in_new_york, served
):
    stored_df = Tables(spark, awkward_dir).predictions()
    served.insert(stored_df)
    assert collect_sorted_rows(served.read()) == collect_sorted_rows(stored_df)


def test_second_load_inserts_only_new_customers(spark, served):
    served.insert(predictions(spark, {"age": 20}))
    served.create_table()
    later_time = CLOCK + timedelta(microseconds=1)
    served.insert(
        predictions(spark, {"age": 99}, {"age": 30, "prediction_time": later_time})
    )
    assert collect_sorted_rows(served.read(["customer_id", "age"])) == [
        ("0", 20),
        ("1", 30),
    ]
    assert collect_sorted_rows(served.read(["customer_id"], since=later_time)) == [
        ("1",)
    ]
    assert served.read(since=datetime(2030, 1, 1)).isEmpty()


def test_jdbc_read_partitions_evenly_when_timestamps_are_identical(spark, served):
    served.insert(predictions(spark, *[{}] * 80))
    assert (
        collect_sorted_values(
            served.read().groupBy(F.spark_partition_id()).count(), "count"
        )
        == [10] * 8
    )


def test_small_load_looks_up_only_incoming_keys_and_prevents_sql_injection(
    spark, served
):
    served.insert(predictions(spark, *[{}] * 20))
    assert collect_sorted_values(
        served._keys_among(predictions(spark, {})), "customer_id"
    ) == ["0"]
    special_ids_df = predictions(
        spark, {"customer_id": "0') OR ('1'='1"}, {"customer_id": "0 "}
    )
    served.insert(special_ids_df)
    served.insert(special_ids_df)
    assert served.read().count() == 22


def test_load_inserts_remaining_rows_after_duplicate_key_conflict(
    spark, served, monkeypatch
):
    served.insert(predictions(spark, {}))
    # The first key lookup misses the existing row, simulating a task retried after it committed.
    lookup_results = iter([predictions(spark), served.read()])
    with monkeypatch.context() as patch:
        patch.setattr(
            served, "connection", replace(served.connection, max_connections=1)
        )
        patch.setattr(served, "_keys_among", lambda incoming_df: next(lookup_results))
        served.insert(predictions(spark, {}, {}))
    assert collect_sorted_values(served.read(), "customer_id") == ["0", "1"]


def test_table_ddl_has_primary_key_and_no_nullable_columns():
    ddl = database.create_table_sql(database.Connection("jdbc:mysql://host/retention"))
    assert ddl.count("NOT NULL") == 14
    assert ddl.endswith("PRIMARY KEY (customer_id))")
    with pytest.raises(ValueError, match="Unknown kind of database"):
        database.create_table_sql(database.Connection("jdbc:other://host"))


def test_connection_repr_hides_credentials():
    # Dummy password for testing only.
    connection = database.Connection(
        "jdbc:mysql://host?password=abc", properties={"password": "abc"}
    )
    assert "abc" not in repr(connection)
