"""The prediction store: a table with one prediction row per customer."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from holdfast.functions.times import month_start
from holdfast.operators.admission import (
    accepted,
    upsert_predictions,
    first_write_wins,
    latest_saves,
)
from holdfast.operators.frames import empty_df, union_all
from holdfast.operators.joins import (
    broadcast_if,
    fits_broadcast,
    prefilter_by_keys,
    force_shuffle_join,
    estimate_row_bytes,
)
from holdfast.operators.ranking import first_per_key
from holdfast.runtime.folders import Folder, Location
from holdfast.runtime.scratch import materialize, scratch_scope
from holdfast.schema import PREDICTION_SCHEMA, STORED_COLUMNS, struct_of
from holdfast.sources.batch_table import BatchTable

TARGET_FILE_BYTES = 256 * 2**20

# Rows are much larger in memory than on disk, so file size alone does not bound sort memory.
SORT_BYTES_PER_TASK = 256 * 2**20

# Larger lookups touch most files anyway, so their ids are not collected for file pruning.
MAX_LOOKUP_IDS = 100_000

_RANGES_MANIFEST = "_ranges.json"
_REPLACES_MANIFEST = "_replaces.json"
_PARTITIONED_SCHEMA = struct_of(
    PREDICTION_SCHEMA, batch_no=LongType(), month=DateType()
)

# Columns an upsert reads to locate the stored rows it may replace.
_LOCATION_COLUMNS = ("customer_id", "prediction_time", "file")


class PredictionStore(BatchTable):
    """A batch table of predictions whose inserts and upserts keep ``customer_id`` unique.

    Files are partitioned by month. Spark cannot skip Parquet row groups on ``timestamp_ntz``
    columns, so a report on the last few days would otherwise scan the whole store. Compaction sorts
    each month by id and records each file's id range, so small lookups and updates touch only a few
    files. Updates are copy-on-write: affected files are rewritten as a *revision* replacing them.
    """

    def __init__(
        self, spark: SparkSession, path: Location, initial: Location | None = None
    ) -> None:
        super().__init__(spark, path, PREDICTION_SCHEMA, initial)

    def insert(
        self, df: DataFrame, order_by: Sequence[str], journal: BatchTable
    ) -> None:
        """Insert each new customer's first row by ``order_by``, which must uniquely identify rows.

        The ``journal`` records every row with its ``outcome``, including rejected rows. Rows
        already in the journal are skipped, and an interrupted insert is recovered from it.
        """
        self.add_missing(accepted(journal.read_latest()))
        unprocessed = df.join(
            journal.read().select(*order_by), list(order_by), "left_anti"
        )
        if not unprocessed.isEmpty():
            outcomes = first_write_wins(unprocessed, self.read_for(df), order_by)
            journal.append(outcomes, journal.next_batch_no())
            self.add(accepted(journal.read_latest()))

    def add(self, new_customers: DataFrame) -> None:
        """Append new customers outside a stream, using a negative batch number to avoid clashes."""
        self.append(new_customers, self._next_added_no())

    def add_missing(self, customers: DataFrame, known: DataFrame | None = None) -> None:
        """`add` the ``customers`` that are not yet stored. The input must be deduplicated.

        Pass the ids of existing customers as ``known`` if they have already been looked up.
        """
        if known is None:
            if customers.isEmpty():
                return
            small = fits_broadcast(customers.select("customer_id"))
            stored = self.read_for(customers).select("customer_id")
            known = broadcast_if(
                small, prefilter_by_keys(stored, customers, "customer_id", small=small)
            )
        with scratch_scope(self.spark):
            missing = materialize(customers.join(known, "customer_id", "left_anti"))
            if not missing.isEmpty():
                self.add(missing)

    def upsert(self, saves: DataFrame) -> None:
        """Upsert the row with the highest ``save_no`` for each customer.

        A new customer's first save is appended as a batch, making it visible to `watch`. Then only
        files with outdated rows are rewritten. No-op saves write nothing. A single lookup finds
        the new customers, the outdated files and the saves to apply to them.
        """
        with scratch_scope(self.spark):
            latest = materialize(latest_saves(saves))
            small = fits_broadcast(latest.select("customer_id", "prediction_time"))
            existing = materialize(self._places_of(latest, small=small))

            is_added = F.col("batch_no") == self._next_added_no()
            first_saves = first_per_key(saves, "customer_id", [F.col("save_no")])
            self.add_missing(
                first_saves,
                known=_with_join_hint(existing.select("customer_id"), small),
            )
            added = self._read_folder(self._current()).filter(is_added)
            locations = existing.unionByName(added.select(*_LOCATION_COLUMNS))

            if files := self._outdated_files(locations, latest, small=small):
                affected = locations.filter(F.col("file").isin(files)).select(
                    "customer_id"
                )
                updates = latest.join(
                    _with_join_hint(affected, small), "customer_id", "left_semi"
                )
                self._revise(files, materialize(updates))

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the store into files of up to the target size, unless it is already compacted.

        Files are made smaller if a task would otherwise sort more than `SORT_BYTES_PER_TASK`.
        Do not run alongside writers. Readers see the old files until all new ones are written.
        """
        if (self._current() / _RANGES_MANIFEST).exists():
            if not self.batch_numbers() and not self._revisions():
                return
        df = _with_month(self.read())
        sort_keys = ["month", "customer_id"]
        num_files, disk_bytes = (
            self.data_files().agg(F.count("*"), F.sum("file_bytes")).first()
        )
        num_months, memory_bytes = df.agg(
            F.count_distinct("month"), F.sum(estimate_row_bytes(self.schema))
        ).first()
        size_ratios = (disk_bytes or 0) / target_file_bytes, (
            memory_bytes or 0
        ) / SORT_BYTES_PER_TASK
        target_partitions = math.ceil(max(size_ratios))
        # A task starts a new file for each month, so this cap reduces the total file count.
        num_partitions = max(1, min(target_partitions, num_files - num_months))
        if num_partitions < min(target_partitions, num_months):
            clustered = df.repartitionByRange(num_months, "month")
        else:
            clustered = df.repartitionByRange(num_partitions, *sort_keys)
        self.replace(clustered.sortWithinPartitions(*sort_keys))
        ranges = (
            self._read_all()
            .groupBy("file")
            .agg(F.min("customer_id"), F.max("customer_id"))
        )
        (self._current() / _RANGES_MANIFEST).write_json(ranges.collect())

    def read_since(self, start: Column) -> DataFrame:
        """Read predictions at or after the constant ``start``, pruning earlier month partitions."""
        month = F.col("month")
        return (
            self._read_all()
            .filter(month.isNull() | (month >= month_start(start)))
            .filter(F.col("prediction_time") >= start)
            .select(*STORED_COLUMNS)
        )

    def read_for(
        self,
        customers: DataFrame,
        exclude_batches: Collection[int] = (),
        columns: Sequence[str] = STORED_COLUMNS,
    ) -> DataFrame:
        """Read the files that may contain ``customers``, omitting rows in ``exclude_batches``."""
        return self._without(self._files_for(customers), exclude_batches).select(
            *columns
        )

    def data_files(self) -> DataFrame:
        """Return each active data ``file`` with its ``file_bytes`` and ``month``."""
        return self._read_all().select("file", "file_bytes", "month").distinct()

    def superseded(self) -> list[Folder]:
        generations = (self.folder / "revisions").numbers("generation")
        old_revisions = [
            self._revision_folder(n) for n in generations if n < self._generation()
        ]
        return [*super().superseded(), *old_revisions]

    def _files_for(self, customers: DataFrame) -> DataFrame:
        df = self._read_all()
        manifest = self._current() / _RANGES_MANIFEST
        if not manifest.exists():
            return df
        id_rows = customers.select("customer_id").dropna().take(MAX_LOOKUP_IDS + 1)
        if len(id_rows) > MAX_LOOKUP_IDS:
            return df
        ids = sorted(row.customer_id for row in id_rows)
        ranges = manifest.read_json()
        pruned = [
            f
            for f, low, high in ranges
            if bisect_left(ids, low) == bisect_right(ids, high)
        ]
        return df.filter(~F.col("file").isin(pruned))

    def _next_added_no(self) -> int:
        return min([0, *self._earlier_batches(), *self.batch_numbers()]) - 1

    def _places_of(self, customers: DataFrame, *, small: bool) -> DataFrame:
        """Return the prediction time and file of each stored row matching ``customers``."""
        df = self.read_for(customers, columns=_LOCATION_COLUMNS)
        if small:
            return prefilter_by_keys(df, customers, "customer_id", small=True)
        return df.join(force_shuffle_join(customers), "customer_id", "left_semi")

    def _outdated_files(
        self, locations: DataFrame, saves: DataFrame, *, small: bool
    ) -> list[str]:
        """Return the files in ``locations`` that contain a row that differs from its save.

        Comparing timestamps usually suffices. Full rows are read only from files where they match.
        """
        changed = _detect_changes_by_file(locations, saves, ["prediction_time"], small)
        if files_to_check := [file for file in changed if not changed[file]]:
            df = self._read_all().filter(F.col("file").isin(files_to_check))
            changed |= _detect_changes_by_file(df, saves, STORED_COLUMNS)
        return [file for file in changed if changed[file]]

    def _revise(self, files: list[str], updates: DataFrame) -> None:
        df = self._read_all().filter(F.col("file").isin(files)).select(*STORED_COLUMNS)
        merged = upsert_predictions(_with_month(df), _with_month(updates), by=["month"])
        revision = self._revision_folder(self._generation()).next_child("revision")
        with revision.drafted() as staging:
            merged.write.partitionBy("month").parquet(staging.path)
            (staging / _REPLACES_MANIFEST).write_json(files)

    def _revision_folder(self, generation: int) -> Folder:
        return self.folder / "revisions" / f"generation={generation}"

    def _revisions(self) -> list[Folder]:
        folder = self._revision_folder(self._generation())
        return [folder / f"revision={number}" for number in folder.numbers("revision")]

    def _write(self, df: DataFrame, folder: Folder, *partition_cols: str) -> None:
        _with_month(df).write.partitionBy(*partition_cols, "month").parquet(folder.path)

    def _read_all(self) -> DataFrame:
        revisions = self._revisions()
        df = union_all([super()._read_all(), *map(self._read_folder, revisions)])
        replaced = [
            file
            for folder in revisions
            for file in (folder / _REPLACES_MANIFEST).read_json()
        ]
        return df.filter(~F.col("file").isin(replaced)) if replaced else df

    def _read_folder(self, folder: Folder) -> DataFrame:
        if not folder.exists():
            schema = struct_of(
                _PARTITIONED_SCHEMA, file=StringType(), file_bytes=LongType()
            )
            return empty_df(self.spark, schema)
        return _with_file_name(
            self.spark.read.schema(_PARTITIONED_SCHEMA).parquet(folder.path)
        )

    def _read_initial(self, path: str) -> DataFrame:
        if self.is_at(Folder(self.spark, path)):
            return PredictionStore(self.spark, path)._read_all().drop("batch_no")
        return _with_file_name(self.spark.read.schema(PREDICTION_SCHEMA).parquet(path))


def read_predictions(
    spark: SparkSession, path: Location, since: Column | None = None
) -> DataFrame:
    """The predictions in a store's folder or in plain Parquet files: all, or those ``since``."""
    if PredictionStore.is_at(Folder(spark, path)):
        store = PredictionStore(spark, path)
        return store.read() if since is None else store.read_since(since)
    df = spark.read.schema(PREDICTION_SCHEMA).parquet(str(path))
    return df if since is None else df.filter(F.col("prediction_time") >= since)


def read_predictions_for(path: Location, customers: DataFrame) -> DataFrame:
    """Read a superset of the predictions for ``customers``, pruning files where possible."""
    spark = customers.sparkSession
    if PredictionStore.is_at(Folder(spark, path)):
        return PredictionStore(spark, path).read_for(customers)
    return read_predictions(spark, path)


def _detect_changes_by_file(
    df: DataFrame, saves: DataFrame, columns: Sequence[str], small: bool | None = None
) -> dict[str, bool]:
    """Map each file containing a saved customer to whether a save changes any of ``columns``.

    If ``small`` is not given, the saves' columns are sized to decide whether to broadcast them.
    """
    incoming = saves.select("customer_id", F.struct(*columns).alias("wanted"))
    small = fits_broadcast(incoming) if small is None else small
    matches = df.join(_with_join_hint(incoming, small), "customer_id")
    return dict(
        matches.groupBy("file")
        .agg(F.max(F.struct(*columns) != F.col("wanted")))
        .collect()
    )


def _with_join_hint(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast or shuffle join based on measured size rather than compressed file size."""
    return broadcast_if(small, df if small else force_shuffle_join(df))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_start(F.col("prediction_time")))


def _with_file_name(scan: DataFrame) -> DataFrame:
    """Add each row's relative file path, which survives moving the store and supports pruning."""
    # A task reuses its file name across batches and months, so the path must include both.
    file = F.substring_index("_metadata.file_path", "/", -3).alias("file")
    return scan.select("*", file, F.col("_metadata.file_size").alias("file_bytes"))
