"""Near-duplicate detection using SimHash and Golay-code locality-sensitive hashing (LSH).

Each fingerprint is split into a cyclic sequence of segments, with more segments than the maximum
Hamming distance. By the pigeonhole principle, two fingerprints within that distance match exactly
in some segment and differ by at most one bit in the next. Each join key therefore combines one
exact segment with a Golay codeword near the next segment. Distinct fingerprints that share a key
are joined and verified, with no false negatives.
"""

from itertools import pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.documents import (
    document_key,
    drop_duplicate_documents,
    skew_safe_left_join,
    text_or_empty,
)
from holdfast.llm.golay import INDEX_BITS, WORD_BITS, bit_flip_masks, nearby_codewords
from holdfast.llm.tasks import map_elements
from holdfast.operators.frames import named_struct
from holdfast.operators.joins import force_shuffle_join
from holdfast.runtime.scratch import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_KEY_THRESHOLD = 128

_MAX_SUPPORTED_DISTANCE = 4


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash of UTF-8 text: the bitwise majority of its XXH64 shingle hashes.

    A bit is set only if more than half of the hashes set it. Words are split on ASCII whitespace
    and only A-Z are lowercased. A text with too few words forms a single shingle, and a text with
    no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``doc_key``, ``fingerprint`` (see `simhash`),
    ``component_id`` (the group's smallest ID), ``group_size`` and ``kept``, which flags the
    document with that ID. Null, empty and blank texts have fingerprint zero and are matched like
    any other. Null IDs sort last. Rows with the same ID and text get the same result, and each
    counts toward ``group_size``. Empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    utf8 = text_or_empty().cast("binary")
    fingerprint = map_elements(utf8, lambda text: simhash(text, shingle_words), "long")
    hashed_docs = materialize(
        docs.select(
            "doc_id", document_key().alias("doc_key"), fingerprint.alias("fingerprint")
        )
    )
    grouped = skew_safe_left_join(
        hashed_docs,
        _find_duplicate_groups(hashed_docs, max_distance),
        ["fingerprint"],
        "doc_key",
    )
    canonical_doc = F.coalesce("first", _document_sort_key())
    return grouped.select(
        "doc_id",
        "doc_key",
        "fingerprint",
        canonical_doc["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_doc["doc_key"] == F.col("doc_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row per `find_near_duplicates` group."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return drop_duplicate_documents(docs, groups.filter(F.col("group_size") > 1))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return edges (``high``, ``low``) between distinct fingerprints within ``max_distance`` bits.

    The edges give the same connected components as the full set of matching pairs. Keys shared by
    more than ``hot_key_threshold`` fingerprints skip the self-join. Their fingerprints are linked
    by `_link_at_midpoints` instead, which is also exact.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"The distance must be 0 to {_MAX_SUPPORTED_DISTANCE} bits")
    keys = _generate_lsh_keys(fingerprints, max(3, max_distance + 1))
    hot_keys = keys.groupBy("key").count().filter(F.col("count") > hot_key_threshold)
    keys = skew_safe_left_join(keys, hot_keys, ["key"], "fingerprint")
    normal_rows = keys.filter(F.col("count").isNull())
    hot_rows = keys.filter(F.col("count").isNotNull())

    probe_side = normal_rows.select("key", F.col("fingerprint").alias("high"))
    index_side = normal_rows.filter(F.col("nearness") == 0).select(
        "key", F.col("fingerprint").alias("low")
    )
    within_distance = (
        F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_distance
    )
    verified_edges = (
        probe_side.join(force_shuffle_join(index_side), "key")
        .filter(within_distance)
        .drop("key")
    )
    hot_key_edges = _link_at_midpoints(
        hot_rows.select("fingerprint").distinct(), max_distance
    )
    return verified_edges.unionByName(hot_key_edges).filter(
        F.col("high") > F.col("low")
    )


def _document_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key")


def _find_duplicate_groups(hashed_docs: DataFrame, max_distance: int) -> DataFrame:
    """Map fingerprints to their group's ``first`` document and ``group_size``; omit singletons."""
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(_document_sort_key()).alias("first"), F.count("*").alias("n")
        )
    )
    components = force_shuffle_join(
        connected_components(link_fingerprints(fingerprints, max_distance))
    )
    members = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(F.col("root").isNotNull() | (F.col("n") > 1))
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    group_stats = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n").alias("group_size")
    )
    return skew_safe_left_join(
        members.select("fingerprint", "root"), group_stats, ["root"], "fingerprint"
    )


def _generate_lsh_keys(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Generate up to six LSH keys per segment; ``nearness`` 0 marks the nearest codeword."""
    segments = [
        F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << (end - start)) - 1)
        for start, end in pairwise(
            BITS * i // n_segments for i in range(n_segments + 1)
        )
    ]
    segment_pairs = [
        named_struct(exact=segments[i - 1] + (i << WORD_BITS), fuzzy=segments[i])
        for i in range(n_segments)
    ]
    codewords = F.posexplode(nearby_codewords(F.col("fuzzy"))).alias(
        "nearness", "codeword"
    )
    key = F.shiftleft("exact", INDEX_BITS) + F.col("codeword")
    return (
        fingerprints.select("fingerprint", F.inline(F.array(*segment_pairs)))
        .select("fingerprint", "exact", codewords)
        .select("fingerprint", "nearness", key.alias("key"))
    )


def _link_at_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link hot-key fingerprints with a meet-in-the-middle join, linear in the input size.

    Two fingerprints are within ``max_distance`` if and only if each can flip its half of the
    differing bits to reach a common midpoint. All fingerprints that share a midpoint are within
    that distance of the midpoint's lowest fingerprint, and are linked only to it.
    """

    def expand_neighbors(radius: int) -> DataFrame:
        masks = (
            np.array(bit_flip_masks(BITS, radius), np.uint64).view(np.int64).tolist()
        )
        flip_mask = F.explode(F.from_json(F.lit(str(masks)), "array<long>")).alias(
            "flip"
        )
        return fingerprints.select("fingerprint", flip_mask).selectExpr(
            "fingerprint AS high", "fingerprint ^ flip AS midpoint"
        )

    min_by_midpoint = (
        expand_neighbors(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("high").alias("low"))
    )
    probe_side = expand_neighbors(max_distance - max_distance // 2)
    return probe_side.join(force_shuffle_join(min_by_midpoint), "midpoint").drop(
        "midpoint"
    )
