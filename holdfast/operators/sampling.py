"""Sampling and train/test splits, plus opt-in load shedding and output limits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, uniform
from holdfast.operators.joins import join_batch_metadata
from holdfast.operators.ranking import top_k_bounds, within_bound
from holdfast.schema import DELIVERY_ORDER

TEST_SHARE = 0.2
OUTPUT_CAP = 2_000


@dataclass(frozen=True)
class TrainingCaps:
    """Approximate limits on training rows per source. ``None`` means no limit."""

    first_fit: int | None = None
    history: int | None = None
    fresh: int | None = None


UNCAPPED = TrainingCaps()
BOUNDED_TRAINING = TrainingCaps(first_fit=30_000, history=20_000, fresh=3_000)


@dataclass(frozen=True)
class LoadShedding:
    """Settings to downsample batches of more than ``above`` records to about ``target``."""

    above: int = 10_000
    target: int = 3_000


DEFAULT_SHEDDING = LoadShedding()


def with_row_id(records: DataFrame) -> DataFrame:
    """Add ``row_id`` as the sampling key. Duplicate records are sampled independently."""
    return records.withColumn("row_id", F.xxhash64(*DELIVERY_ORDER))


def sample_to_cap(
    df: DataFrame, cap: int | None, salt: str = "sample", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample about ``cap`` rows by ``row_id``, or keep all rows if within the cap."""
    if cap is None:
        return df
    return df.filter(uniform(F.col("row_id"), salt, seed) * df.count() < cap)


def sample_to_caps(
    df: DataFrame, caps: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the `sample_to_cap` sample for each ``cap``, sharing a single scan."""
    position = uniform(F.col("row_id"), "sample", seed) * df.count()
    largest_sample = df.filter(position < max(caps))
    return largest_sample.withColumn("cap", F.explode(F.lit(list(caps)))).filter(
        position < F.col("cap")
    )


def in_test_set(fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED) -> Column:
    """Return whether a row is held out. Keyed on ``row_id`` to stay stable as the history grows."""
    return uniform(F.col("row_id"), "split", seed) < fraction


def train_test_split(
    df: DataFrame, fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``side``: ``test`` for a random ``fraction`` of the rows and ``train`` for the rest."""
    return df.withColumn(
        "side", F.when(in_test_set(fraction, seed), "test").otherwise("train")
    )


def retraining_set(history: DataFrame, new_records: DataFrame) -> DataFrame:
    """Union historical and new training rows, tagged by ``origin``. Duplicates are kept."""
    tagged_history = history.withColumn("origin", F.lit("history"))
    return tagged_history.unionByName(
        new_records.withColumn("origin", F.lit("fresh")).select(*tagged_history.columns)
    )


def with_batch_size(records: DataFrame, *, few: bool = False) -> DataFrame:
    """Add ``batch_records``, the number of rows in the row's batch.

    Set ``few`` for small inputs to count with a window, which handles each batch in one task.
    """
    if few:
        other_columns = records.drop("batch_no").columns
        return records.select(
            "batch_no", *other_columns, _batch_row_count().alias("batch_records")
        )
    batch_sizes = records.groupBy("batch_no").agg(F.count("*").alias("batch_records"))
    return join_batch_metadata(records, batch_sizes)


def sample_batches(
    records: DataFrame, cap: int, salt: str = "sample", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``cap`` rows from each batch, as in `sample_to_cap`."""
    position = uniform(F.col("row_id"), salt, seed) * F.col("batch_records")
    return with_batch_size(records).filter(position < cap).drop("batch_records")


def shed_load(
    records: DataFrame, shedding: LoadShedding = DEFAULT_SHEDDING, *, few: bool = False
) -> DataFrame:
    """Downsample oversized batches, seeded by batch number so a replay keeps the same rows.

    Adds ``batch_records``, the batch's size before shedding. For ``few``, see `with_batch_size`.
    """
    batch_size = F.col("batch_records")
    is_sampled = (
        uniform(F.col("msg_offset"), "shed", F.col("batch_no")) * batch_size
        < shedding.target
    )
    return with_batch_size(records, few=few).filter(
        (batch_size <= shedding.above) | is_sampled
    )


def cap_output(
    records: DataFrame, cap: int = OUTPUT_CAP, *, few: bool = False
) -> DataFrame:
    """Keep the first ``cap`` records of each batch by offset and add its ``dropped`` count.

    Set ``few`` for small inputs to rank every record. Otherwise, a first pass prunes most of them.
    """
    if cap < 1:
        raise ValueError(f"The cap must be at least 1, not {cap}")
    offset = F.col("msg_offset")
    if few:
        candidates = records.withColumn("group_size", _batch_row_count())
    else:
        bounds = top_k_bounds(records, offset, F.lit(cap), by=["batch_no"])
        candidates = join_batch_metadata(records, bounds).filter(within_bound(offset))
    row_number = F.row_number().over(Window.partitionBy("batch_no").orderBy(offset))
    dropped_count = F.greatest(F.col("group_size") - cap, F.lit(0))
    return (
        candidates.withColumn("_place", row_number)
        .filter(F.col("_place") <= cap)
        .select(*records.columns, dropped_count.alias("dropped"))
    )


def _batch_row_count() -> Column:
    return F.count("*").over(Window.partitionBy("batch_no"))
