"""Tests for the shard lookup table, shard assignment and partitioned output."""

from collections import Counter

import pytest

from holdfast.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows
from tests.support import get_physical_plan, collect_sorted_rows


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(shard_names(64))).values()) == {1024, 1025}


def test_removing_shard_reassigns_few_other_slots_regardless_of_name_order():
    removed, *remaining = shard_names(64)
    before = build_lookup_table([removed, *remaining])
    after = build_lookup_table(remaining[::-1])
    n_reassigned = sum(
        old not in (removed, new) for old, new in zip(before, after, strict=True)
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [("ab", 9), ("", 7), ("aa", 7), ("abc", 2)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(list(shards), size)


def test_assigns_shards_by_lookup_without_shuffle_and_writes_all_rows(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(n, "text") for n in range(300)]
    assigned_df = assign_shards(
        make_corpus(spark, rows), shard_names(3), table_size=307
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(assigned_df)
    written_df = write_shards(assigned_df, tmp_path / "shards")
    assert collect_sorted_rows(written_df, "doc_id", "text") == sort_rows(rows)
    lookup = build_lookup_table(shard_names(3), 307)
    assignments = collect_sorted_rows(written_df, "doc_id", "slot", "shard")
    assert all(lookup[slot] == shard for _, slot, shard in assignments)
    assert len(set(assignments)) == len({doc_id for doc_id, _ in rows})
    assert min(Counter(shard for *_, shard in assignments).values()) > 80
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_handles_empty_input(spark, tmp_path):
    assigned_df = assign_shards(make_corpus(spark, []), shard_names(3), table_size=307)
    assert write_shards(assigned_df, tmp_path / "shards").isEmpty()
