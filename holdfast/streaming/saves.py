"""Streaming state that tracks the latest applied save for each customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.admission import latest_saves
from holdfast.operators.frames import empty_df, union_all
from holdfast.streaming.jobs import StreamJob

# Skip predicate pushdown above this many customer ids, as most Parquet pages would match anyway.
MAX_PUSHDOWN_IDS = 1_000


class AppliedSaves:
    """Log-structured store of applied saves, held in a few segments sorted by customer.

    Each trigger writes one segment and compacts earlier ones into it, following the carry pattern
    of a binary counter. After n triggers, log2(n) + 1 bounds both the segments read per lookup and
    the writes per save. Segments are immutable, so a replayed trigger sees its original state.
    """

    def __init__(self, job: StreamJob, schema: StructType) -> None:
        self._parts = job.table("latest_saves", schema)

    def add(self, saves: DataFrame, trigger_no: int) -> None:
        """Store a trigger's saves (one per customer). Must be called for every trigger from 0."""
        segments_to_compact = sorted(
            parts_before(trigger_no) - parts_before(trigger_no + 1)
        )
        if segments_to_compact:
            saves = latest_saves(
                union_all([saves, *map(self._parts.read_batch, segments_to_compact)])
            )
        self._parts.append(saves.sortWithinPartitions("customer_id"), trigger_no)

    def read_for(self, customers: DataFrame, before: int) -> DataFrame:
        """Return a superset of the latest saves for ``customers`` prior to trigger ``before``."""
        segments = [
            self._parts.read_batch(trigger_no)
            for trigger_no in sorted(parts_before(before))
        ]
        if not segments:
            return empty_df(self._parts.spark, self._parts.schema)
        customer_ids = [
            row.customer_id for row in customers.dropna().take(MAX_PUSHDOWN_IDS + 1)
        ]
        if len(customer_ids) > MAX_PUSHDOWN_IDS:
            return union_all(segments)
        return union_all(segments).filter(F.col("customer_id").isin(customer_ids))


def parts_before(trigger_no: int) -> set[int]:
    """Return the triggers whose segments cover everything before ``trigger_no``, one per set bit."""
    set_bits = [bit for bit in range(trigger_no.bit_length()) if trigger_no >> bit & 1]
    return {(trigger_no >> bit << bit) - 1 for bit in set_bits}
