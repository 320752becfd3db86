"""A Parquet table with idempotent, exactly-once batch writes."""

from collections.abc import Callable, Collection, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from holdfast.operators.frames import empty_df, union_all
from holdfast.runtime.folders import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    INTEGER_GLOB,
    Folder,
    Location,
)
from holdfast.schema import struct_of

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INITIAL_METADATA_FILE = "_initial.json"
_WRITER_METADATA_FILE = "_writer.json"
_EARLIER_BATCHES_FILE = "_earlier_batches.json"
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


class BatchTable:
    """A single-writer table partitioned into ``generation=G/batch_no=N`` directories.

    Each batch is committed atomically and already committed batches are skipped, so replays are
    idempotent. Overwriting the table starts a new generation, and readers see only the latest.
    Files are never modified or deleted, so concurrent reads are unaffected. The table's owner
    decides when to delete the `superseded` generations.

    ``initial`` is the location of the seed data, which is read in place rather than copied. Its
    path is saved in the table metadata so that later readers can find it.
    ``key`` renames the ``batch_no`` partition column, for data that already uses that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType | str,
        initial: Location | None = None,
        key: str = "batch_no",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = key
        if self._holds_plain_files():
            raise ValueError(
                f"{path} holds plain Parquet; start a new folder from it instead"
            )
        if initial is not None:
            self._start_from(Folder(spark, initial).uri())

    @staticmethod
    def is_at(folder: Folder) -> bool:
        """Whether the folder holds a batch table, and not plain Parquet files."""
        return not folder.is_file() and (
            bool(folder.numbers("generation"))
            or (folder / _INITIAL_METADATA_FILE).exists()
        )

    def reserve_for(self, writer_id: str) -> None:
        """Register a stream as the table's only writer.

        A second stream would restart at batch 0, and its batches would be skipped as replays.
        """
        metadata_file = self.folder / _WRITER_METADATA_FILE
        has_unknown_writer = (
            not metadata_file.exists() and max(self.batch_numbers(), default=-1) >= 0
        )
        if has_unknown_writer or metadata_file.first_json(writer_id) != writer_id:
            raise ValueError(
                f"{self.folder} belongs to another checkpoint; write to a new folder"
            )

    def append(
        self,
        df: DataFrame,
        batch_no: int,
        before_commit: Callable[[], object] | None = None,
    ) -> None:
        """Append the table's columns from ``df``, unless the batch is already committed.

        ``before_commit`` runs after the data is staged. If it raises, the batch is not committed.
        """
        if self.has_batch(batch_no):
            return
        with self._batch_folder(self._generation(), batch_no).drafted() as staging_dir:
            self._write(df.select(*self.schema.names), staging_dir)
            if before_commit is not None:
                before_commit()

    def append_batches(
        self,
        df: DataFrame,
        batch_numbers: Iterable[int],
        before_commit: Callable[[], object] | None = None,
    ) -> None:
        """Like `append`, but for several batches in one write, partitioned by the batch column."""
        pending_batches = [
            batch_no for batch_no in batch_numbers if not self.has_batch(batch_no)
        ]
        if not pending_batches:
            return
        df = df.filter(
            F.col(self._key).between(min(pending_batches), max(pending_batches))
        )
        generation_dir = self._current()
        with generation_dir.temporary_child("_draft") as staging_dir:
            self._write(
                df.select(*self.schema.names, self._key), staging_dir, self._key
            )
            if before_commit is not None:
                before_commit()
            for partition in (
                f"{self._key}={batch_no}" for batch_no in pending_batches
            ):
                if not (staging_dir / partition).exists():
                    (staging_dir / partition / "_empty.json").write_json(None)
                (staging_dir / partition).publish_as(generation_dir / partition)

    def replace(self, df: DataFrame, *, forget_batches: bool = False) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Previous batches still count as committed unless ``forget_batches`` is set.
        """
        committed = (
            [] if forget_batches else [*self._earlier_batches(), *self.batch_numbers()]
        )
        with self._generation_folder(self._generation() + 1).drafted() as staging_dir:
            self._write(
                df.select(*self.schema.names),
                staging_dir / f"{self._key}={_NULL_PARTITION}",
            )
            (staging_dir / _EARLIER_BATCHES_FILE).write_json(committed)

    def compact(self) -> None:
        """Compact small files across batches. Run only after the writer has stopped cleanly."""
        self.replace(self.read().hint("rebalance"))

    def read(self) -> DataFrame:
        return self.read_with_batches().drop(self._key)

    def read_with_batches(self, without: Collection[int] = ()) -> DataFrame:
        """Read rows with their ``batch_no``, which is null for seed data and `replace` output."""
        return self._without(self._read_all(), without).select(
            *self.schema.names, self._key
        )

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest one numbered below ``before``."""
        batch_numbers = [
            n for n in self.batch_numbers() if before is None or n < before
        ]
        return (
            self.read_batch(batch_numbers[-1])
            if batch_numbers
            else empty_df(self.spark, self.schema)
        )

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read one batch from `batch_numbers` without listing the other batches' files."""
        folder = self._batch_folder(self._generation(), batch_no)
        return (
            self.spark.read.schema(self.schema)
            .options(**_RECURSIVE_READ_OPTIONS)
            .parquet(folder.path)
        )

    def watch(self, **options: int) -> DataFrame:
        """Stream appended rows with their ``batch_no``. Each trigger contains complete batches."""
        batch_no = F.regexp_extract(
            "_metadata.file_path", f".*/{self._key}=(-?[0-9]+)/", 1
        )
        return self.watch_rows(**options).withColumn(self._key, batch_no.cast("long"))

    def watch_rows(self, **options: int) -> DataFrame:
        """Like `watch`, but without the ``batch_no`` column."""
        batch_glob = self.folder / "generation=*" / f"{self._key}={INTEGER_GLOB}"
        reader = self.spark.readStream.options(
            **_RECURSIVE_READ_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS, **options
        )
        return reader.schema(self.schema).parquet(batch_glob.path)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch was committed, even if its rows were later overwritten."""
        folder = self._batch_folder(self._generation(), batch_no)
        return folder.exists() or batch_no in self._earlier_batches()

    def next_batch_no(self) -> int:
        """Return the number after the highest committed batch, for writers without a counter."""
        return max([-1, *self._earlier_batches(), *self.batch_numbers()]) + 1

    def superseded(self) -> list[Folder]:
        """List old generations, which can be deleted once their readers and streams finish."""
        return [
            self._generation_folder(n) for n in self.folder.numbers("generation")[:-1]
        ]

    def batch_numbers(self) -> list[int]:
        """List the batch numbers committed since the last overwrite."""
        return self._current().numbers(self._key)

    def _write(self, df: DataFrame, folder: Folder, *partition_cols: str) -> None:
        df.write.partitionBy(*partition_cols).parquet(folder.path)

    def _read_all(self) -> DataFrame:
        generation = self._generation()
        df = self._read_folder(self._generation_folder(generation))
        if generation == 0 and self._initial_rows is not None:
            return union_all([df, self._initial_rows])
        return df

    def _read_folder(self, folder: Folder) -> DataFrame:
        schema = struct_of(self.schema, **{self._key: LongType()})
        if not folder.exists():
            return empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(folder.path)

    def _without(self, df: DataFrame, batches: Collection[int]) -> DataFrame:
        batch_no = F.col(self._key)
        return (
            df.filter(batch_no.isNull() | ~batch_no.isin(*batches)) if batches else df
        )

    def _holds_plain_files(self) -> bool:
        return self.folder.is_file() or bool(self.folder.names("*.parquet"))

    def _earlier_batches(self) -> list[int]:
        metadata_file = self._current() / _EARLIER_BATCHES_FILE
        return metadata_file.read_json() if metadata_file.exists() else []

    def _read_initial(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    @cached_property
    def _initial_rows(self) -> DataFrame | None:
        metadata_file = self.folder / _INITIAL_METADATA_FILE
        return (
            self._read_initial(metadata_file.read_json()["path"])
            if metadata_file.exists()
            else None
        )

    def _start_from(self, path: str) -> None:
        metadata_file = self.folder / _INITIAL_METADATA_FILE
        if not self.is_at(self.folder):
            metadata_file.write_json({"path": path})
        elif not metadata_file.exists() or metadata_file.read_json()["path"] != path:
            raise ValueError(f"The table at {self.folder} did not start from {path}")

    def _generation(self) -> int:
        return max(self.folder.numbers("generation"), default=0)

    def _current(self) -> Folder:
        return self._generation_folder(self._generation())

    def _generation_folder(self, generation: int) -> Folder:
        return self.folder / f"generation={generation}"

    def _batch_folder(self, generation: int, batch_no: int) -> Folder:
        return self._generation_folder(generation) / f"{self._key}={batch_no}"
