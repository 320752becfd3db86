"""The ``holdfast`` command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import resolve_utc_time
from holdfast.model.registry import ModelRegistry
from holdfast.model.training import train_classifier
from holdfast.operators.filters import Segment, timeframe_cutoff
from holdfast.operators.listing import PageRequest, page
from holdfast.operators.overview import overview
from holdfast.operators.risk import with_risk
from holdfast.operators.sampling import BOUNDED_TRAINING, DEFAULT_SHEDDING, UNCAPPED
from holdfast.plans import catalog
from holdfast.runtime.folders import Folder
from holdfast.runtime.session import build_session
from holdfast.sources.database import PredictionDatabase, configured_connection
from holdfast.sources.exports import export_csv
from holdfast.sources.history import History, read_history
from holdfast.sources.landing import stream_landing_csv, write_landing_csv
from holdfast.sources.store import TARGET_FILE_BYTES, PredictionStore, read_predictions
from holdfast.sources.synthetic import generate_customers
from holdfast.sources.topics import FolderTopic, KafkaTopic, PacedTopic, Topic
from holdfast.streaming.backlog import process_backlog
from holdfast.streaming.batches import RecordSource
from holdfast.streaming.feed import publish_insert_events, send_snapshot
from holdfast.streaming.jobs import StreamJob
from holdfast.streaming.quarantine import Quarantine
from holdfast.streaming.relay import POLL_INTERVAL, relay_folder
from holdfast.streaming.retraining import NoInputError, Retrainer
from holdfast.streaming.scoring import TRIGGER_INTERVAL, ScoringJob, ScoringSettings

Arguments = argparse.Namespace


def _required_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


OPTIONS = {
    "landing": _required_option("the landing folder"),
    "topic": _required_option(
        "a folder[?limit=N], or kafka://servers/name[?partitions=N]"
    ),
    "checkpoint": _required_option(
        "the job's own folder, for its position and its quarantine"
    ),
    "store": _required_option("the prediction store's folder"),
    "history": _required_option("the training history's folder"),
    "models": _required_option("the folder of the model versions"),
    "output": _required_option("the folder to write to"),
    "data": _required_option("the folder of input tables"),
    "plan": _required_option("the name of a ready-made job; see `holdfast plans`"),
    "result": {
        "help": "write the result to this new Parquet folder instead of showing its start"
    },
    "initial-store": {"help": "predictions that the store starts from"},
    "initial-history": {"help": "records that the history starts from"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": "a UTC time to use instead of the present",
    },
    "follow": _flag_option(
        "keep running, instead of ending when the input is worked off"
    ),
    "single-line": _flag_option(
        "take each line as a record, so that huge files can be split"
    ),
    "bounded-training": _flag_option("fit on samples instead of the whole history"),
    "shed-load": _flag_option("thin out batches of over 10,000 records to about 3,000"),
    "to-database": _flag_option(
        "also insert each batch at spark.holdfast.database.url"
    ),
    "connection": {
        "type": int,
        "required": True,
        "help": "the number of the new connection",
    },
    "file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the file size to aim at",
    },
    "previews": _flag_option("show a few records and predictions of each batch"),
    "output-cap": {
        "type": int,
        "help": "offer the store at most this many records of a batch",
    },
    "count": {"type": int, "default": 1_000, "help": "the number of records"},
    "start-id": {"type": int, "default": 1, "help": "the first customer id"},
    "timeframe": {"help": "the days to look back; 30 by default"},
    "subscription-type": {"help": "only this type, in any case"},
    "age-range": {"help": "only 18-30, 31-50 or 51+"},
    "churn-prediction": {"help": "only this class"},
    "search": {"help": "only ids or subscription types that hold this text"},
    "start": {"help": "the rows to skip"},
    "length": {"help": "the rows to show; 10 by default and 50 at most"},
    "order-column": {"help": "the number of the column to sort by, from 0"},
    "order-dir": {"help": "asc or desc"},
}
_SEGMENT_OPTIONS = "subscription-type age-range churn-prediction"


def generate(spark: SparkSession, args: Arguments) -> None:
    """Add files of made-up customers to the landing folder."""
    write_landing_csv(
        generate_customers(spark, args.count, args.start_id), args.landing
    )


def relay(spark: SparkSession, args: Arguments) -> None:
    """Publish records from new landing files to the topic."""
    job = _build_stream_job(spark, args, POLL_INTERVAL)
    topic = open_topic(spark, args.topic)
    relay_folder(args.landing, topic, job, multiline=not args.single_line).finish()


def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on the history and promote it to the serving version."""
    history = read_history(spark, args.history)
    registry = ModelRegistry(spark, args.models)
    training_result = train_classifier(history)
    if training_result.model.forest is None:
        raise ValueError(
            "The history holds no outcome to learn from; the serving model stays"
        )
    version = registry.register(training_result, history)
    registry.promote(version)
    print(version)


def score(spark: SparkSession, args: Arguments) -> None:
    """Score records from the topic, store the predictions and retrain as labels arrive."""
    retrainer = Retrainer(
        History(spark, args.history, args.initial_history),
        ModelRegistry(spark, args.models),
        caps=BOUNDED_TRAINING if args.bounded_training else UNCAPPED,
    )
    settings = ScoringSettings(
        args.clock,
        shedding=DEFAULT_SHEDDING if args.shed_load else None,
        output_cap=args.output_cap,
        show_previews=args.previews,
    )
    store = PredictionStore(spark, args.store, args.initial_store)
    job = _build_stream_job(spark, args, TRIGGER_INTERVAL)
    database_sink = _open_database(spark).insert if args.to_database else None
    scoring_job = ScoringJob(job, store, retrainer, settings, serve=database_sink)
    scoring_job.start(
        RecordSource.from_topic(open_topic(spark, args.topic))
    ).awaitTermination()


def replay(spark: SparkSession, args: Arguments) -> None:
    """Replay records quarantined during overload into the store. Stop the scoring job first."""
    registry = ModelRegistry(spark, args.models)
    if (serving := registry.serving()) is None:
        raise ValueError(f"No model is serving in {args.models}")
    quarantine = Quarantine(spark, Folder(spark, args.checkpoint) / "quarantine")
    store = PredictionStore(spark, args.store)
    quarantine.replay(store, registry.load(serving.model_version), args.clock)


def backlog(spark: SparkSession, args: Arguments) -> None:
    """Run the landing files through the full pipeline and print the metrics."""
    landing_stream = stream_landing_csv(
        spark, args.landing, multiline=not args.single_line
    )
    output_folder = Folder(spark, args.output)
    _print_rows(
        process_backlog(
            landing_stream, args.history, output_folder, ScoringSettings(args.clock)
        )
    )


def feed(spark: SparkSession, args: Arguments) -> None:
    """Publish a snapshot of the latest predictions, then an event per insert into the store."""
    store = PredictionStore(spark, args.store)
    topic = open_topic(spark, args.topic)
    send_snapshot(store.read(), topic)
    publish_insert_events(
        store, topic, _build_stream_job(spark, args, TRIGGER_INTERVAL)
    ).awaitTermination()


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Publish a snapshot of the latest predictions for a new dashboard connection."""
    topic = open_topic(spark, args.topic)
    send_snapshot(read_predictions(spark, args.store), topic, args.connection)


def show_overview(spark: SparkSession, args: Arguments) -> None:
    """Print summary metrics and chart series for the selected timeframe and segment."""
    reference_time = resolve_utc_time(args.clock)
    predictions = read_predictions(
        spark, args.store, timeframe_cutoff(reference_time, args.timeframe)
    )
    _print_rows(
        overview(predictions, reference_time, args.timeframe, _build_segment(args))
    )


def show_page(spark: SparkSession, args: Arguments) -> None:
    """Print one page of the listing, with each customer's risk."""
    request = PageRequest(
        args.start, args.length, args.order_column, args.order_dir, args.search
    )
    _print_rows(
        with_risk(
            page(read_predictions(spark, args.store), request, _build_segment(args))
        )
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the filtered listing as CSV and print the output path."""
    predictions = read_predictions(spark, args.store)
    print(
        export_csv(
            predictions, args.output, args.clock, _build_segment(args), args.search
        )
    )


def load_database(spark: SparkSession, args: Arguments) -> None:
    """Insert the store's new customers into the database at spark.holdfast.database.url."""
    _open_database(spark).insert(read_predictions(spark, args.store))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in a store with no active writers and list the superseded folders."""
    store = PredictionStore(spark, args.store)
    store.compact(args.file_bytes)
    for folder in store.superseded():
        print(folder)


def list_plans(spark: SparkSession, args: Arguments) -> None:
    """List the built-in jobs."""
    for name, plan in catalog().items():
        print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")


def run_plan(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in job on a folder of input tables."""
    if args.plan not in catalog():
        raise ValueError(f"There is no job named {args.plan}")
    result = catalog()[args.plan](spark, args.data)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "generate": (generate, "landing count start-id"),
    "relay": (relay, "landing topic checkpoint follow single-line"),
    "train": (train, "history models"),
    "score": (
        score,
        "topic store history models checkpoint initial-store initial-history clock follow "
        "bounded-training shed-load output-cap previews to-database",
    ),
    "replay": (replay, "checkpoint store models clock"),
    "backlog": (backlog, "landing history output clock single-line"),
    "feed": (feed, "store topic checkpoint follow"),
    "snapshot": (snapshot, "store topic connection"),
    "overview": (show_overview, f"store clock timeframe {_SEGMENT_OPTIONS}"),
    "page": (
        show_page,
        f"store start length order-column order-dir search {_SEGMENT_OPTIONS}",
    ),
    "export": (export, f"store output clock search {_SEGMENT_OPTIONS}"),
    "load-database": (load_database, "store"),
    "compact": (compact, "store file-bytes"),
    "plans": (list_plans, ""),
    "run": (run_plan, "plan data result"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer retention analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (ValueError, NoInputError) as error:
        raise SystemExit(f"holdfast: {error}") from error


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic for ``kafka://servers/name``, or a folder-backed topic otherwise.

    A folder-backed topic delivers N messages per trigger when both its publisher and its readers
    specify ``?limit=N``.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        folder, _, limit = address.partition("?limit=")
        return (
            PacedTopic(spark, folder, int(limit))
            if limit
            else FolderTopic(spark, folder)
        )
    num_partitions = int(parse_qs(url.query).get("partitions", ["1"])[0])
    return KafkaTopic(spark, url.netloc, url.path.strip("/"), num_partitions)


def _open_database(spark: SparkSession) -> PredictionDatabase:
    database = PredictionDatabase(spark, configured_connection(spark))
    database.create_table()
    return database


def _build_stream_job(
    spark: SparkSession, args: Arguments, trigger_interval: str
) -> StreamJob:
    return StreamJob(
        Folder(spark, args.checkpoint), every=trigger_interval if args.follow else None
    )


def _build_segment(args: Arguments) -> Segment:
    return Segment(args.subscription_type, args.age_range, args.churn_prediction)


def _print_rows(report: DataFrame) -> None:
    """Print a report in JSON Lines format."""
    for (line,) in report.select(F.to_json(F.struct("*"))).collect():
        print(line)
