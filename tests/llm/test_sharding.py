import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledger_sync.llm import queries
from ledger_sync.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, get_executed_plan, values

LOADS = random.Random(0).choices(range(500, 1500), k=4096)


def sum_bytes_per_shard(shard_ids, sizes) -> Counter:
    totals = Counter()
    for shard, size in zip(shard_ids, sizes):
        totals[shard] += size
    return totals


def compute_moved_fraction(before, after, loads) -> float:
    return sum(
        load for old, new, load in zip(before.owners, after.owners, loads) if old != new
    ) / sum(loads)


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_positions)
    assert to_multiset(shard_positions) == to_multiset(
        (shard, position)
        for shard, count in counts.items()
        for position in range(count)
    )


@pytest.mark.parametrize("shards", [23, 25, 48])
def test_resharding_minimizes_data_movement(shards):
    before = rebalance(None, LOADS, 24)
    after = rebalance(before, LOADS, shards)
    totals = sum_bytes_per_shard(after.owners, LOADS)
    assert sorted(totals) == list(range(shards)) and max(totals.values()) < 1.05 * min(
        totals.values()
    )
    assert compute_moved_fraction(before, after, LOADS) < 1.02 * abs(shards - 24) / max(
        shards, 24
    )


def test_rebalances_only_when_skew_exceeds_tolerance():
    before = rebalance(None, LOADS, 24)
    assert rebalance(before, [load + 1 for load in LOADS], 24) == before
    skewed_loads = [
        load * (2 if shard == 0 else 1) for shard, load in zip(before.owners, LOADS)
    ]
    after = rebalance(before, skewed_loads, 24)
    assert (
        max(sum_bytes_per_shard(after.owners, skewed_loads).values())
        < 1.01 * sum(skewed_loads) / 24
    )
    assert compute_moved_fraction(before, after, skewed_loads) < 0.04


def test_rebalance_rejects_changed_slot_count():
    with pytest.raises(ValueError, match="fixed"):
        rebalance(rebalance(None, LOADS, 24), LOADS[:100], 24)


def test_slot_map_versions_are_retained_and_added_only_on_change(spark, tmp_path):
    map_store = SlotMapStore(spark, str(tmp_path / "maps"))
    docs = documents(spark, [(doc_id, "one text for all") for doc_id in range(3000)])
    before = values(assign_shards(docs, map_store, 4), "doc_id", "shard")
    assert (
        values(assign_shards(docs.repartition(5), map_store, 4), "doc_id", "shard")
        == before
    )
    after = values(assign_shards(docs, map_store, 5), "doc_id", "shard")
    assert [map_store.read(version).shards for version in map_store.versions()] == [
        4,
        5,
    ]
    assert Counter(new[1] for old, new in zip(before, after) if old != new) == {4: 600}


def test_writes_all_edge_case_rows_in_order(spark, odd_docs, tmp_path):
    assigned_df = assign_shards(
        odd_docs, SlotMapStore(spark, str(tmp_path / "maps")), 3
    )
    expected_sizes = [
        (row[0], len((row[1] or "").encode()) + 8) for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(values(assigned_df, "doc_id", "size")) == to_multiset(
        expected_sizes
    )
    assert_contiguous_positions(values(assigned_df, "shard", "position"))
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_rows = [
        (row["shard"], row["position"], row["score"])
        for row in pq.read_table(tmp_path / "shards").to_pylist()
    ]
    assert written_rows == values(assigned_df, "shard", "position", "score")


def test_empty_input_distributes_slots_evenly(spark, no_docs, tmp_path):
    map_store = SlotMapStore(spark, str(tmp_path / "maps"))
    assert assign_shards(no_docs, map_store, 4, slots=100).collect() == []
    assert set(Counter(map_store.read(0).owners).values()) == {25}


def test_sample_shards_are_balanced_without_python_udfs_or_shuffling_text(
    spark, samples, sample_texts
):
    assigned_df = queries.shard_assignment(spark, samples)
    rows = assigned_df.collect()
    checksums = {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    totals = sum_bytes_per_shard(
        [row.shard for row in rows], [row.size for row in rows]
    )
    assert sorted(totals) == list(range(24)) and max(totals.values()) < 1.01 * min(
        totals.values()
    )
    post_shuffle, pre_shuffle = get_executed_plan(assigned_df).split("Exchange")
    assert "text#" not in post_shuffle and not any(
        keyword in post_shuffle + pre_shuffle for keyword in ("Python", "Arrow", "RDD")
    )
