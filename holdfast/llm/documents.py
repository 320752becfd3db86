"""Helpers for joining per-document findings back to the corpus and sampling training data."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import join_lookup, broadcast_if, fits_broadcast
from holdfast.runtime.scratch import materialize

_SAMPLING_BUCKETS = 2**53


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Hash the id and text into a 128-bit key that works even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id, text_or_empty())))


def pack_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct so that ``columns`` can be added without name collisions."""
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return docs.select(F.struct("*").alias("doc"), *extra_columns)


def unpack_documents(
    packed_docs: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``doc`` struct from `pack_documents`, adding or replacing ``columns``."""
    doc = F.col("doc")
    for name, column in (columns or {}).items():
        doc = doc.withField(name, column)
    return packed_docs.select(doc.alias("doc")).select("doc.*")


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Left-join ``lookup`` (one row per key): broadcast if its measured size fits, else salted."""
    lookup = materialize(lookup)
    return join_lookup(df, lookup, join_keys, salt_column, small=fits_broadcast(lookup))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack the documents with `pack_documents` and left-join ``findings`` on ``doc_key``."""
    findings = materialize(findings)
    keyed_docs = pack_documents(docs, doc_key=document_key())
    return keyed_docs.join(
        broadcast_if(fits_broadcast(findings), findings), "doc_key", "left"
    )


def drop_duplicate_documents(docs: DataFrame, dedup_flags: DataFrame) -> DataFrame:
    """Deduplicate documents, given ``doc_key`` and ``kept`` for each row in a duplicate cluster.

    If several rows share both the id and the text of a retained document, only one is returned.
    """
    key_stats = dedup_flags.groupBy("doc_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_keys = materialize(
        key_stats.filter(~F.col("kept") | (F.col("n") > 1)).drop("n")
    )
    flagged = join_findings(docs, duplicate_keys)
    deduplicated = flagged.filter(F.col("kept").isNull())
    if not duplicate_keys.filter("kept").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("kept").dropDuplicates(["doc_key"])
        )
    return unpack_documents(deduplicated)


def stratified_sample(
    df: DataFrame, sample_hash: Column, stratum: Column, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum by ``sample_hash``, regardless of partitioning.

    ``stratum`` must be a low-cardinality string column. Each stratum is downsampled to about twice
    the sample size during the scan, so that only those rows are shuffled.
    """
    hashed = pack_documents(
        df, draw=F.pmod(sample_hash, F.lit(_SAMPLING_BUCKETS)), stratum=stratum
    )
    counts_by_stratum = dict(hashed.groupBy("stratum").count().collect())
    stratum_count = F.from_json(
        F.lit(json.dumps(counts_by_stratum)), "map<string, long>"
    )[F.col("stratum")]
    downsampled = hashed.filter(
        F.col("draw") / _SAMPLING_BUCKETS * stratum_count < 2 * sample_size + 20
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY stratum ORDER BY draw, xxhash64(doc))"
    )
    return unpack_documents(
        downsampled.withColumn("place", row_number).filter(
            F.col("place") <= sample_size
        )
    )
