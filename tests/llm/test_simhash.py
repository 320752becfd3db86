"""Tests for SimHash, Golay keys, similarity edges and connected components against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.golay import bit_flip_masks, nearby_codewords
from holdfast.llm.plans import near_duplicates
from holdfast.llm.simhash import drop_near_duplicates, link_fingerprints, simhash
from holdfast.runtime.scratch import materialize
from tests.builders import make_column_df, frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    prose,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(shingles: list[str]) -> int:
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def brute_force_cluster_roots(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    clusters = {node: {node} for node in fingerprints}
    for (a, fingerprint_a), (b, fingerprint_b) in combinations(fingerprints.items(), 2):
        if (
            (fingerprint_a ^ fingerprint_b) % 2**64
        ).bit_count() <= max_distance and b not in clusters[a]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {node: min(cluster) for node, cluster in clusters.items()}


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (" \t\x0b", []),
        ("One  É\xa0x", ["one É\xa0x"]),
        ("a B\nc\x1cd e", ["a b c\x1cd", "b c\x1cd e"]),
        ("a a a a b", ["a a a", "a a a", "a a b"]),
    ],
)
def test_fingerprint_is_strict_bitwise_majority_of_shingle_hashes(text, shingles):
    assert simhash(text.encode()) == reference_simhash(shingles)


def test_nearby_codewords_match_nearest_codewords_of_neighbours(spark):
    centres = random.Random(0).sample(range(2**23), 300)
    words_df = make_column_df(
        spark,
        [centre ^ mask for centre in centres for mask in bit_flip_masks(23, 1)],
        "bigint",
    )
    codewords_by_word = dict(
        collect_sorted_rows(words_df.select("value", nearby_codewords(F.col("value"))))
    )
    assert {len(indices) for indices in codewords_by_word.values()} == {1, 6}
    for centre in centres:
        assert {
            codewords_by_word[centre ^ mask][0] for mask in bit_flip_masks(23, 1)
        } == set(codewords_by_word[centre])


@pytest.mark.parametrize(
    ("distance", "crowded_above"), [(1, 3), (2, 999), (2, 3), (3, 8)]
)
def test_fingerprint_components_match_brute_force(spark, distance, crowded_above):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(60)]]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {to_signed_int64(value): value for value in values}
    fingerprints_df = make_column_df(spark, list(fingerprints), "bigint", "fingerprint")
    edges_df = link_fingerprints(fingerprints_df, distance, crowded_above)
    components = dict(collect_sorted_rows(connected_components(edges_df)))
    roots = {
        fingerprint: components.get(fingerprint, fingerprint)
        for fingerprint in fingerprints
    }
    assert roots == brute_force_cluster_roots(fingerprints, distance)


def test_join_keys_are_not_broadcast_for_small_fingerprint_file(spark):
    fingerprints_df = materialize(
        make_column_df(spark, [0, 3, 2**40 - 1], "bigint", "fingerprint")
    )
    edges_df = link_fingerprints(fingerprints_df)
    assert set(map(tuple, edges_df.collect())) == {(3, 0)}
    for condition in ("bit_count", "midpoint"):
        assert set(
            re.findall(rf" (\w+Join) .*{condition}", get_physical_plan(edges_df))
        ) == {"SortMergeJoin"}


def test_chain_and_star_graphs_each_form_one_component(spark, large_data_ways):
    chain = random.Random(0).sample(range(30), 30)
    pairs = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(100, 200)]]
    edges = [{"high": max(pair), "low": min(pair)} for pair in pairs]
    roots = dict(
        collect_sorted_rows(
            connected_components(frame(spark, edges, "high bigint, low bigint"))
        )
    )
    assert roots == {node: 0 if node < 30 else 100 for pair in pairs for node in pair}


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    fingerprints = {
        doc["doc_id"]: simhash(doc["text"].encode()) % 2**64 for doc in docs
    }
    roots = brute_force_cluster_roots(fingerprints, 2)
    actual = collect_sorted_rows(
        near_duplicates(spark, sample_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_cluster(spark, both_ways):
    article = prose(1, 5_000)
    docs_df = make_corpus(
        spark,
        [
            (2, article),
            (1, article + " more"),
            (None, article.upper()),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    non_blank_rows = {
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text and text.strip()
    }
    expected = [(1, article + " more"), (900, None), *non_blank_rows]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
