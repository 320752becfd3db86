"""Exact deduplication by progressively narrowing the set of candidates.

Documents are grouped by length, then by prefix hash. Only documents that still share a group are
hashed in full and grouped by that hash. Document text is never shuffled, and no Python code runs
on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    document_key,
    drop_duplicate_documents,
    skew_safe_left_join,
    text_or_empty,
)
from holdfast.runtime.scratch import materialize

PREFIX_LENGTH = 64
BITMAP_WORDS = 2**20

# Whitespace characters ignored when comparing texts.
_WHITESPACE = " \t\n\x0b\x0c\r"


def find_exact_duplicates(
    docs: DataFrame,
    *,
    prefix_length: int = PREFIX_LENGTH,
    bitmap_words: int = BITMAP_WORDS,
    digest_all: bool = False,
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``doc_key``. The last two are null for documents that are unique by length
    and prefix, except that ``digest_all`` computes ``text_sha256`` for every row. Each group keeps
    the row with the most code points, breaking ties by smallest id (nulls last). Null text is
    treated as empty. Identical rows all count towards ``group_size``, and only one is kept. Empty
    input returns no rows.

    The second scan looks up candidate ids in a broadcast bitmap of at most ``bitmap_words`` 64-bit
    words. Bitmap false positives cause extra documents to be hashed but do not affect the groups.
    """
    candidates = _find_duplicate_candidates(docs, prefix_length)
    digests = materialize(_compute_digests(docs, candidates, bitmap_words, digest_all))
    candidate_digests = digests.filter(F.col("doc_key").isNotNull())

    sort_key = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row_no")
    groups = candidate_digests.groupBy("text_sha256").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("n")
    )
    joined = skew_safe_left_join(
        candidate_digests, groups.filter(F.col("n") > 1), ["text_sha256"], "row_no"
    )
    unique_docs = digests.filter(F.col("doc_key").isNull())
    is_unique = F.col("n").isNull()
    return joined.unionByName(unique_docs, allowMissingColumns=True).select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("best.row_no") == F.col("row_no"))).alias("kept"),
        "text_sha256",
        "doc_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the input rows that `find_exact_duplicates` marks as kept, unchanged."""
    return drop_duplicate_documents(
        docs, find_exact_duplicates(docs).filter(F.col("group_size") > 1)
    )


def _text_without_whitespace() -> Column:
    content = text_or_empty()
    for char in _WHITESPACE:
        content = F.replace(content, F.lit(char))
    return content


def _find_duplicate_candidates(docs: DataFrame, prefix_length: int) -> DataFrame:
    """Return documents with the same length and prefix hash as at least one other document."""
    fingerprints = docs.select(
        "doc_id", _text_without_whitespace().alias("content")
    ).select(
        "doc_id",
        F.octet_length("content").alias("length"),
        F.xxhash64(F.substring("content", 1, prefix_length)).alias("prefix"),
    )
    return _filter_duplicate_keys(
        _filter_duplicate_keys(materialize(fingerprints), ["length"]),
        ["length", "prefix"],
    )


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1)
    return (
        skew_safe_left_join(df, duplicate_keys, keys, "doc_id")
        .filter(F.col("count").isNotNull())
        .drop("count")
    )


def _compute_digests(
    docs: DataFrame, candidates: DataFrame, bitmap_words: int, digest_all: bool
) -> DataFrame:
    """Assign row ids, hash the rows whose ``doc_id`` hits the candidate bitmap, and drop the text."""
    position = F.pmod(F.xxhash64("doc_id"), F.lit(64 * bitmap_words))
    word = F.shiftright(position, 6).alias("word")
    bit = (position % 64).cast("int").alias("bit")
    bitmap = (
        candidates.select(word, bit)
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    is_candidate = F.getbit("bits", "bit") == 1
    return (
        docs.select("doc_id", "text", word, bit)
        .join(F.broadcast(bitmap), "word", "left")
        .select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_no"),
            F.when(is_candidate, F.length(text_or_empty())).alias("n_chars"),
            F.when(is_candidate, document_key()).alias("doc_key"),
            F.when(
                is_candidate | F.lit(digest_all),
                F.sha2(_text_without_whitespace(), 256),
            ).alias("text_sha256"),
        )
    )
