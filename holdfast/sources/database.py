"""JDBC access to the database table that serves predictions to the dashboard."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from holdfast.runtime.folders import Folder
from holdfast.runtime.scratch import job_folder
from holdfast.runtime.session import is_local
from holdfast.schema import PREDICTION_SCHEMA, STORED_COLUMNS

DATABASE_URL_KEY = "spark.holdfast.database.url"
ROWS_PER_INSERT = 500
_MAX_LOAD_ATTEMPTS = 3

# Maximum number of customers to look up by key. Above this, scanning all keys is cheaper.
_MAX_LOOKUP_KEYS = 10_000

# Text that is safe in a string literal in every dialect, and the subset that sorts the same in all.
_QUOTABLE = re.compile(r"[^'\\\x00-\x1f]*")
_SORTABLE = re.compile(r"[A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL for column types and a primary key that compares IDs exactly."""

    short_text: str
    long_text: str
    time: str
    key: str = "PRIMARY KEY (customer_id)"
    one_row_after: str = "LIMIT 1 OFFSET {}"


DIALECTS = {
    "mysql": Dialect(
        "VARCHAR(255) COLLATE utf8mb4_0900_bin", "LONGTEXT", "DATETIME(6)"
    ),
    # Derby ignores trailing spaces in comparisons, so the primary key includes the ID length. It
    # converts timestamps via the JVM time zone, which has DST gaps, so they are stored as strings.
    "derby": Dialect(
        "VARCHAR(32672)",
        "CLOB",
        "VARCHAR(29)",
        "id_length INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH(customer_id)), "
        "PRIMARY KEY (customer_id, id_length)",
        "OFFSET {} ROWS FETCH NEXT ROW ONLY",
    ),
}


@dataclass(frozen=True)
class Connection:
    """JDBC connection settings. ``max_connections`` limits the load Spark puts on the database."""

    url: str = field(repr=False)
    table: str = "predictions"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> Dialect:
        name = self.url.removeprefix("jdbc:").partition(":")[0]
        if name not in DIALECTS:
            raise ValueError(
                f"Unknown kind of database {name!r}; known: {', '.join(DIALECTS)}"
            )
        return DIALECTS[name]


def configured_connection(spark: SparkSession) -> Connection:
    """Return the connection specified by `DATABASE_URL_KEY` in the session config."""
    url = spark.conf.get(DATABASE_URL_KEY, None)
    if not url:
        raise ValueError(f"Set {DATABASE_URL_KEY} to the database's JDBC URL")
    return Connection(url)


def default_connection(spark: SparkSession, folder: str | None = None) -> Connection:
    """Use the configured database, or fall back to Derby in ``folder`` or scratch space."""
    if spark.conf.get(DATABASE_URL_KEY, None):
        return configured_connection(spark)
    return embedded_database(job_folder(spark, folder))


def embedded_database(folder: Folder) -> Connection:
    """Configure an embedded Derby database for experimenting in local mode."""
    if not is_local(folder.spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {DATABASE_URL_KEY}"
        )
    directory = folder.absolute_path()
    system = folder.spark._jvm.java.lang.System
    system.setProperty("derby.stream.error.file", f"{directory}/derby.log")
    return Connection(f"jdbc:derby:{directory}/derby;create=true")


def create_table_sql(connection: Connection) -> str:
    """Build the CREATE TABLE statement, with a primary key and all columns NOT NULL."""
    dialect = connection.dialect
    overrides = {
        "customer_feedback": dialect.long_text,
        "prediction_time": dialect.time,
    }
    sql_types = {IntegerType(): "INTEGER", DoubleType(): "DOUBLE PRECISION"}
    column_defs = [
        f"{c.name} {overrides.get(c.name) or sql_types.get(c.dataType, dialect.short_text)} NOT NULL"
        for c in PREDICTION_SCHEMA
    ]
    return f"CREATE TABLE {connection.table} ({', '.join(column_defs)}, {dialect.key})"


class PredictionDatabase:
    """Reads and writes the predictions table from the executors.

    Timestamps are transferred as strings in both directions to avoid time zone conversion.
    """

    def __init__(self, spark: SparkSession, connection: Connection) -> None:
        self.spark = spark
        self.connection = connection

    def create_table(self) -> None:
        """Create the table and the index used by reports, unless the table already exists."""
        table = self.connection.table
        with self._statement() as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                statement.executeUpdate(create_table_sql(self.connection))
                index_name = f"{table.rpartition('.')[2]}_by_time"
                statement.executeUpdate(
                    f"CREATE INDEX {index_name} ON {table} (prediction_time)"
                )

    def insert(self, predictions: DataFrame) -> None:
        """Insert predictions for customers not yet in the table. Existing rows are not updated.

        Each task is one transaction. If an executor is lost just after committing, Spark's task
        retry fails with a duplicate key error. The load is then retried for the remaining rows.
        """
        for attempts_left in reversed(range(_MAX_LOAD_ATTEMPTS)):
            try:
                return self._insert_missing(predictions)
            except Py4JJavaError as error:
                if not attempts_left or "duplicate" not in str(error).lower():
                    raise

    def read(
        self, columns: Sequence[str] = STORED_COLUMNS, since: datetime | None = None
    ) -> DataFrame:
        """Read rows at or after ``since``, with one evenly sized key range per connection."""
        time_expr = "CAST(prediction_time AS CHAR(29)) AS time_text"
        query = f"SELECT {', '.join(STORED_COLUMNS)}, {time_expr} FROM {self.connection.table}"
        if since is not None:
            query += f" WHERE prediction_time >= {_time_literal(since)}"
        df = self._query(query, self._key_slices()).toDF(*STORED_COLUMNS, "time_text")
        df = df.withColumn("prediction_time", F.col("time_text").cast("timestamp_ntz"))
        return df.select(*columns)

    def _insert_missing(self, predictions: DataFrame) -> None:
        new_rows = predictions.join(
            self._keys_among(predictions), "customer_id", "left_anti"
        )
        (
            new_rows.select(*STORED_COLUMNS)
            .withColumn("prediction_time", F.col("prediction_time").cast("string"))
            .repartition(self.connection.max_connections, "customer_id")
            .write.option("batchsize", ROWS_PER_INSERT)
            .jdbc(
                self.connection.url, self.connection.table, "append", self._properties()
            )
        )

    def _keys_among(self, predictions: DataFrame) -> DataFrame:
        """Return stored customer IDs, including at least those that appear in ``predictions``."""
        ids = [
            key
            for (key,) in predictions.select("customer_id").take(_MAX_LOOKUP_KEYS + 1)
        ]
        if len(ids) > _MAX_LOOKUP_KEYS or not all(map(_QUOTABLE.fullmatch, ids)):
            predicates = self._key_slices()
        else:
            chunks = [
                ids[i : i + ROWS_PER_INSERT]
                for i in range(0, len(ids), ROWS_PER_INSERT)
            ]
            predicates = [
                "customer_id IN ('" + "', '".join(chunk) + "')" for chunk in chunks
            ]
        keys = self._query(
            f"SELECT customer_id FROM {self.connection.table}", predicates or ["1 = 0"]
        )
        return keys.toDF("customer_id").coalesce(self.connection.max_connections)

    def _key_slices(self) -> list[str]:
        """Build predicates for evenly sized key ranges, using boundaries from the primary index."""
        table = self.connection.table
        num_ranges = self.connection.max_connections
        key_sql = f"SELECT customer_id FROM {table} ORDER BY customer_id "
        key_sql += self.connection.dialect.one_row_after
        with self._statement() as statement:

            def fetch_scalar(sql: str) -> str:
                result = statement.executeQuery(sql)
                return result.getString(1) if result.next() else ""

            count = int(fetch_scalar(f"SELECT COUNT(*) FROM {table}"))
            keys = [
                fetch_scalar(key_sql.format(count * i // num_ranges))
                for i in range(1, num_ranges)
            ]
        boundaries = sorted({_SORTABLE.match(key)[0] for key in keys})
        lower = ["1 = 1", *[f"customer_id >= '{boundary}'" for boundary in boundaries]]
        upper = [*[f"customer_id < '{boundary}'" for boundary in boundaries], "1 = 1"]
        return [f"{low} AND {high}" for low, high in zip(lower, upper, strict=True)]

    def _query(self, sql: str, predicates: list[str]) -> DataFrame:
        return self.spark.read.jdbc(
            self.connection.url,
            f"({sql}) q",
            predicates=predicates,
            properties=self._properties(),
        )

    def _properties(self) -> dict[str, str]:
        return dict(self.connection.properties)

    @contextmanager
    def _statement(self) -> Iterator[Any]:
        """Yield a raw JDBC statement, since Spark's writer cannot declare a primary key."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties())
        with (
            closing(
                java.sql.DriverManager.getConnection(self.connection.url, properties)
            ) as conn,
            closing(conn.createStatement()) as statement,
        ):
            yield statement


def _time_literal(timestamp: datetime) -> str:
    """Quote a timestamp in Spark's format (no trailing fractional zeros) for string comparison."""
    return f"'{str(timestamp).rstrip('0') if timestamp.microsecond else timestamp}'"
