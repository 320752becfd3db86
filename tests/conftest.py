import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from holdfast.operators.joins import BROADCAST_LIMIT_KEY
from holdfast.runtime.folders import Folder
from holdfast.runtime.session import SESSION_SETTINGS
from holdfast.streaming.jobs import StreamJob
from tests import awkward
from tests.support import settings

# Force large-data query plans on small tables by disabling broadcasts and partition coalescing.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_data_ways(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def both_ways(request, spark):
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward tables"), awkward.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which all tables are empty except the requests and training history."""
    populated_tables = ("report_requests", "listing_requests", "training_history")
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in awkward.tables().items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture
def job(folder):
    return StreamJob(folder / "job")
