"""Tests for document sharding with virtual slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from siftworks.llm.jobs import document_shards
from siftworks.llm.sharding import (
    SlotMap,
    plan_shards,
    rebalance,
    with_shards,
    write_shards,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import index_by_key, records


def compute_shard_loads(sizes, shards):
    loads = Counter()
    for size, shard in zip(sizes, shards):
        loads[shard] += size
    return loads


def test_shards_are_balanced_with_contiguous_positions_despite_duplicate_skew(
    spark, tmp_path
):
    rows = [(i, generate_text(20 + i % 50, i % 900)) for i in range(1000)]
    rows += [
        (i, generate_text(50, 0)) for i in range(1000, 1500)
    ] + make_edge_case_rows(100)
    actual = records(
        document_shards(spark, write_tables(tmp_path, documents=documents(rows)))
    )
    expected = [
        (doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in actual]
    ) == to_sorted_tuples(expected)

    loads = compute_shard_loads(
        [row["size"] for row in actual], [row["shard"] for row in actual]
    )
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.02 * min(
        loads.values()
    )
    positions_by_shard = defaultdict(list)
    shards_by_crc = defaultdict(set)
    for row in actual:
        positions_by_shard[row["shard"]].append(row["slot"])
        shards_by_crc[row["text_crc32"]].add(row["shard"])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert [
        crc for crc, shards in shards_by_crc.items() if crc and len(shards) > 1
    ] == [zlib.crc32(generate_text(50, 0).encode())]


def test_adding_a_shard_moves_only_records_in_reassigned_slots(spark, tmp_path):
    docs_df = frame(spark, [(i, generate_text(20, i)) for i in range(2000)])
    slot_map_dir = str(tmp_path)
    old_map = plan_shards(docs_df, slot_map_dir, 8)
    new_map = plan_shards(docs_df, slot_map_dir, 9)
    assert (
        SlotMap.load(spark, slot_map_dir, 0),
        SlotMap.load(spark, slot_map_dir),
    ) == (old_map, new_map)
    before, after = (
        index_by_key(with_shards(docs_df, slot_map), "doc_id")
        for slot_map in (old_map, new_map)
    )
    moved_rows = [
        row for doc_id, row in after.items() if row["shard"] != before[doc_id]["shard"]
    ]
    assert {row["virtual_slot"] for row in moved_rows} == set(new_map.moved_slots)
    assert len(moved_rows) == pytest.approx(2000 / 9, rel=0.1) and {
        row["shard"] for row in moved_rows
    } == {8}


def test_write_shards_preserves_columns_and_keeps_positions_contiguous_across_parts(
    spark, tmp_path
):
    docs_df = frame(
        spark, [(i, generate_text(20, i)) for i in range(300)] + make_edge_case_rows()
    )
    slot_map = plan_shards(docs_df, str(tmp_path / "map"), 2)
    written_df = write_shards(
        docs_df, slot_map, str(tmp_path / "shards"), part_bytes=50_000
    )
    data_columns = [
        name for name in docs_df.columns if name not in ("shard", "position")
    ]
    assert to_sorted_tuples(written_df.select(data_columns)) == to_sorted_tuples(
        docs_df.select(data_columns)
    )
    shard_positions = to_sorted_tuples(written_df.select("shard", "position"))
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert set(shard_positions) == {
        (shard, position) for shard in (0, 1) for position in range(row_counts[shard])
    }


def test_rebalance_moves_slots_only_from_removed_or_overloaded_shards():
    rng = random.Random(0)
    sizes = [rng.randrange(1000) for _ in range(4096)]
    initial = rebalance(sizes, 8)
    assert rebalance(sizes, 8, initial) == initial
    assert all(
        old == new for old, new in zip(initial, rebalance(sizes, 7, initial)) if old < 7
    )

    skewed_sizes = [
        size * (3 if shard == 0 else 1) for size, shard in zip(sizes, initial)
    ]
    rebalanced = rebalance(skewed_sizes, 8, initial)
    assert {old for old, new in zip(initial, rebalanced) if old != new} == {0}
    assert (
        max(compute_shard_loads(skewed_sizes, rebalanced).values())
        <= 1.01 * sum(skewed_sizes) / 8
    )


def test_sharding_empty_table_returns_no_rows(spark, tmp_path):
    assert records(document_shards(spark, write_tables(tmp_path))) == []
