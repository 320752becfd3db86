"""Assign documents to shards using consistent hashing.

Implements Maglev hashing (Eisenbud et al., 2016). Each shard has its own preference order over the
slots of a prime-sized lookup table, and shards claim their next free slot in round-robin order.
Slot counts differ by at most one between shards, and adding or removing a shard reassigns few of
the other shards' slots.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import pack_documents, unpack_documents
from holdfast.runtime.folders import Folder, Location

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21


def shard_names(n_shards: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n_shards)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard table. With at least 100 slots per shard, imbalance is within 1%."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table's size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"Give 1 to {size} shards, each with a name of its own")
    shard_by_slot: dict[int, str] = {}
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferred_slots in itertools.islice(round_robin, size):
        shard_by_slot[
            next(slot for slot in preferred_slots if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing ``key``, without a shuffle.

    The key is cast to a string before hashing, so its type does not matter. Rows with equal keys
    share a shard, as do all rows with a null key. Empty input returns no rows. Keep ``table_size``
    fixed across runs: changing it reassigns nearly every document.
    """
    lookup_table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size))
    shard_lookup = F.broadcast(docs.sparkSession.createDataFrame(lookup_table))
    assigned = pack_documents(docs, slot=slot).join(shard_lookup, "slot")
    return unpack_documents(assigned, {"slot": F.col("slot"), "shard": F.col("shard")})


def write_shards(assigned: DataFrame, path: Location) -> DataFrame:
    """Write `assign_shards` output to a new directory, partitioned by shard, and read it back.

    The directory is published atomically. Large shards are split across multiple tasks and files.
    """
    spark = assigned.sparkSession
    output_dir = Folder(spark, path)
    with output_dir.drafted() as staging_dir:
        writer = assigned.hint("rebalance", "shard").write.partitionBy("shard")
        writer.parquet(staging_dir.path, compression="zstd")
    return spark.read.schema(assigned.schema).parquet(output_dir.path)


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return a permutation of all slots, with the offset and step derived from the shard name."""
    quotient, offset = divmod(
        int.from_bytes(hashlib.sha256(shard.encode()).digest()), size
    )
    step = quotient % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))
