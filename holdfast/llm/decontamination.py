"""Detect benchmark contamination in a corpus and remove the affected spans or documents.

Hashes of the benchmark's word windows (n-grams) are broadcast, and every document window is probed
against them during the scan. Only candidate matches are passed downstream. They are then verified
word for word, so hash collisions cannot cause false positives. No Python runs on the executors.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    document_key,
    unpack_documents,
    text_or_empty,
    join_findings,
)
from holdfast.llm.spans import (
    spans_to_positions,
    positions_to_spans,
    remove_at_positions,
)
from holdfast.operators.frames import union_all
from holdfast.operators.joins import join_lookup, fits_broadcast
from holdfast.runtime.scratch import materialize

WINDOW_WORDS = 10
HASHES_PER_SCAN = 4_000_000

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Find the word spans in each document that match a window of a ``benchmark`` item.

    The benchmark has ``item_id`` and ``text`` columns. A window is ``window_size`` consecutive
    words of an item, or the whole item if it is shorter; only A-Z are lowercased. Each broadcast is
    limited to roughly ``hashes_per_scan`` hashes, so a larger benchmark takes multiple scans to
    produce the same result.

    Returns ``doc_id``, ``doc_key``, ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings) and
    ``spans`` (of word positions). Documents with null or empty text are clean, and such items match
    nothing. Items with a null id still match but are omitted from ``item_ids``. Rows with the same
    id and text count as one document or item. If the benchmark is empty, all documents are clean.
    """
    if window_size < 1:
        raise ValueError("A window has at least one word")
    phrases = materialize(_benchmark_phrases(benchmark, window_size))
    counts_by_length = dict(phrases.groupBy("length").count().collect())
    num_scans = max(1, math.ceil(sum(counts_by_length.values()) / hashes_per_scan))
    buckets = [
        phrases.filter(F.pmod("hash", F.lit(num_scans)) == scan)
        for scan in range(num_scans)
    ]
    candidates = union_all(
        materialize(
            _find_candidate_windows(docs, bucket, [*counts_by_length], window_size)
        )
        for bucket in buckets
    )

    phrase_lookup = phrases.select("phrase", "item_ids")
    verified = join_lookup(
        candidates.filter(F.col("length") > 0),
        phrase_lookup,
        ["phrase"],
        "doc_key",
        small=fits_broadcast(phrase_lookup),
    ).filter(F.col("item_ids").isNotNull())
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    combined = union_all(
        [candidates.filter("length = 0"), verified.withColumn("positions", positions)]
    )
    return (
        combined.groupBy("doc_id", "doc_key", "n_words")
        .agg(
            _collect_array_union("item_ids").alias("item_ids"),
            _collect_array_union("positions").alias("positions"),
        )
        .withColumns(
            {
                "n_hit": F.size("positions").cast("long"),
                "spans": positions_to_spans(F.col("positions")),
            }
        )
        .drop("positions")
    )


def drop_contaminated_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents flagged by `find_contamination` and return the other rows unchanged."""
    return unpack_documents(_join_spans(docs, findings).filter(F.col("spans").isNull()))


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove contaminated words and their preceding separators from ``text``, keeping all rows."""
    text = F.col("doc.text")
    segments = F.regexp_extract_all(
        text, F.lit(f"[{_SEPARATORS}]*+[^{_SEPARATORS}]*+"), 0
    )
    remaining_text = F.array_join(
        remove_at_positions(segments, spans_to_positions(F.col("spans"))), ""
    )
    cleaned_text = F.when(F.col("spans").isNotNull(), remaining_text).otherwise(text)
    return unpack_documents(_join_spans(docs, findings), {"text": cleaned_text})


def _join_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    return join_findings(
        docs, findings.filter(F.col("n_hit") > 0).select("doc_key", "spans")
    )


def _tokenize_words() -> Column:
    text = text_or_empty()
    # Fast path: on ASCII text, ``lower`` is equivalent to ``translate`` and much faster.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _explode_windows(
    tokenized: DataFrame, lengths: Column, window_size: int
) -> DataFrame:
    """Explode ``words`` into windows of each length. A length with none yields a null-start row."""
    length, start = F.col("length"), F.col("start")
    last_start = F.size("words") - length
    starts = F.when((length > 0) & (last_start >= 0), F.sequence(F.lit(0), last_start))
    word_hashes = [
        F.when(length > offset, F.get("hashes", start + offset))
        for offset in range(window_size)
    ]
    return (
        tokenized.withColumn(
            "hashes", F.transform("words", lambda word: F.xxhash64(word))
        )
        .withColumn("length", F.explode(lengths))
        .withColumn("start", F.explode_outer(starts))
        .withColumn("hash", F.xxhash64(*word_hashes))
    )


def _window_phrase() -> Column:
    return F.array_join(
        F.slice("words", F.col("start") + 1, F.col("length")), " "
    ).alias("phrase")


def _benchmark_phrases(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize_words().alias("words")
    )
    windows = _explode_windows(
        items, F.array(F.least(F.size("words"), F.lit(window_size))), window_size
    )
    return (
        windows.filter(F.col("start").isNotNull())
        .groupBy("hash", "length", _window_phrase())
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_windows(
    docs: DataFrame, phrases: DataFrame, lengths: list[int], window_size: int
) -> DataFrame:
    """Return windows matching a phrase hash, plus a zero-length placeholder row per document."""
    hashes = phrases.select("hash", F.lit(True).alias("known")).distinct()
    tokenized = docs.select(
        "doc_id", document_key().alias("doc_key"), _tokenize_words().alias("words")
    )
    n_words = F.size("words").cast("long").alias("n_words")
    return (
        _explode_windows(tokenized, F.lit([0, *lengths]), window_size)
        .join(F.broadcast(hashes), "hash", "left")
        .filter(F.col("known") | (F.col("length") == 0))
        .select("doc_id", "doc_key", n_words, "start", "length", _window_phrase())
    )


def _collect_array_union(array_column: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_column))))
