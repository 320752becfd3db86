"""Message delivery metrics: missing offsets, hourly volume and late arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import hour_start
from holdfast.operators.frames import union_all
from holdfast.operators.joins import join_batch_metadata
from holdfast.runtime.scratch import materialize

_WORD_SHIFT = 6
_WORD_SIZE = 2**_WORD_SHIFT

# Adjacent ranges are compared within progressively larger offset blocks. Each level merges a block
# into one range, so no window partition exceeds 2**22 rows, whatever the offset distribution.
_BLOCK_BITS = (22, 44, 64)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between the first and the last message."""
    ranges = materialize(_find_run_boundaries(messages))
    candidate_gaps = []
    for block_bits in _BLOCK_BITS:
        block = F.shiftright("first", block_bits) if block_bits < 64 else F.lit(0)
        ranges = ranges.withColumn("block", block)
        previous_end = F.lag("last").over(Window.partitionBy("block").orderBy("first"))
        candidate_gaps.append(
            ranges.withColumn("previous", previous_end).filter("starts_run")
        )
        ranges = ranges.groupBy("block").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min_by("batch_no", "first").alias("batch_no"),
            F.lit(True).alias("starts_run"),
        )
    return (
        union_all(candidate_gaps)
        .filter(F.col("previous") + 1 < F.col("first"))
        .select(
            (F.col("previous") + 1).alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
            (F.col("first") - F.col("previous") - 1).alias("missing"),
            F.col("batch_no").alias("next_batch_no"),
        )
    )


def _find_run_boundaries(messages: DataFrame) -> DataFrame:
    """Return the offsets that start or end a run of consecutive messages within a batch.

    Offsets are packed into 64-bit bitmap words first, so the shuffle carries one row per 64
    messages. Runs are split at word boundaries.
    """
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _bit_index(F.col("msg_offset"))
    )
    words = messages.groupBy(
        "batch_no", F.shiftright("msg_offset", _WORD_SHIFT).alias("word")
    ).agg(F.bit_or(bitmask).alias("bits"))
    bits = F.col("bits")
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    run_ends = bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    offset = F.shiftleft("word", _WORD_SHIFT) + F.col("bit_no")
    return (
        words.withColumn(
            "bit_no", F.explode(F.sequence(F.lit(0), F.lit(_WORD_SIZE - 1)))
        )
        .filter(F.getbit(run_starts.bitwiseOR(run_ends), "bit_no") == 1)
        .select(
            offset.alias("first"),
            offset.alias("last"),
            "batch_no",
            (F.getbit(run_starts, "bit_no") == 1).alias("starts_run"),
        )
    )


def _bit_index(offset: Column) -> Column:
    return offset.bitwiseAND(_WORD_SIZE - 1).cast("int")


def hourly_ingestion_stats(messages: DataFrame, initial_watermark: Column) -> DataFrame:
    """Compute the message count, ``payload_bytes``, late count and ``latest`` timestamp per hour.

    A message is late if an earlier batch contained a newer one. ``initial_watermark`` is the latest
    timestamp in the batches preceding this input, or null.
    """
    earlier_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.greatest(F.max("latest").over(earlier_batches), initial_watermark)
    batch_watermarks = (
        messages.groupBy("batch_no")
        .agg(F.max("msg_time").alias("latest"))
        .select("batch_no", watermark.alias("deadline"))
    )
    return (
        join_batch_metadata(messages, batch_watermarks)
        .groupBy(hour_start(F.col("msg_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.count_if(F.col("msg_time") < F.col("deadline")).alias("late_messages"),
            F.max("msg_time").alias("latest"),
        )
    )
