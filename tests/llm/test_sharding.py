import random
import zlib
from collections import Counter, defaultdict

import pytest

from cohortlake.llm.queries import shard_layout
from cohortlake.llm.sharding import (
    SlotMapStore,
    rebalance_slots,
    assign_shards,
    read_shard,
    compute_slot_sizes,
    with_group_key,
    write_partitioned_by_slot,
)
from cohortlake.sources.metadata import metadata_frame
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, write_corpus
from tests.support import collect_multiset, get_plan, read_rows

SLOT_SIZES = [random.Random(slot).randint(0, 1000) for slot in range(4096)]


def measure_shard_balance(sizes, shards):
    shard_sizes = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        shard_sizes[shard] += size
    return len(shard_sizes), max(shard_sizes.values()) / min(shard_sizes.values())


def compute_moved_fraction(sizes, before, after):
    return sum(
        size for size, old, new in zip(sizes, before, after) if old != new
    ) / sum(sizes)


def assert_contiguous_positions(assignments):
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("count", [20, 21, 19, 30])
def test_resharding_keeps_data_movement_near_minimum(count):
    before = rebalance_slots(SLOT_SIZES, 20)
    after = rebalance_slots(SLOT_SIZES, count, before)
    assert measure_shard_balance(SLOT_SIZES, after) == (
        count,
        pytest.approx(1, abs=0.011),
    )
    assert compute_moved_fraction(SLOT_SIZES, before, after) <= 1.05 * abs(
        count - 20
    ) / max(count, 20)


def test_rebalance_moves_slots_off_oversized_shard():
    before = rebalance_slots(SLOT_SIZES, 20)
    skewed_sizes = [
        size * (2 if shard == 3 else 1) for size, shard in zip(SLOT_SIZES, before)
    ]
    after = rebalance_slots(skewed_sizes, 20, before)
    assert (
        measure_shard_balance(skewed_sizes, after)[1] < 1.011
        and compute_moved_fraction(skewed_sizes, before, after) < 0.05
    )


def test_oversized_slot_is_isolated_and_remaining_shards_are_balanced():
    sizes = [10**7, *SLOT_SIZES[1:]]
    for previous_shards in (None, rebalance_slots(SLOT_SIZES, 8)):
        shards = rebalance_slots(sizes, 8, previous_shards)
        remaining_slots = [
            (size, shard) for size, shard in zip(sizes[1:], shards[1:]) if size
        ]
        assert measure_shard_balance(*zip(*remaining_slots)) == (
            7,
            pytest.approx(1, abs=0.011),
        )


def test_rebalance_rejects_slot_count_change():
    with pytest.raises(ValueError, match="fixed number"):
        rebalance_slots([1, 2, 3], 2, [0, 1])


def test_store_versions_each_change_and_ignores_incomplete_writes(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    old_map = store.rebalance(SLOT_SIZES, 4)
    (tmp_path / "version=2").mkdir()
    assert store.rebalance(SLOT_SIZES, 4) == old_map
    new_map = store.rebalance(SLOT_SIZES, 5)
    assert (store.versions(), store.load(1), store.load(3)) == (
        [1, 3],
        old_map,
        new_map,
    )
    assert {new_map.shards[slot] for slot in new_map.moved_since(old_map)} == {4}


def test_slot_partitions_remain_readable_after_resharding(spark, tmp_path):
    input_rows = [(i, i % 17) for i in range(200)] + [
        (None, 5),
        (None, None),
        (3, 3),
        (3, 3),
    ]
    df = with_conflicting_columns(
        metadata_frame(spark, input_rows, "id bigint, bytes int"), "shard", "first"
    )
    store = SlotMapStore(spark, str(tmp_path / "map"))
    sizes = compute_slot_sizes(df, "id", "bytes", 16)
    sharded_df = assign_shards(df, "id", store.rebalance(sizes, 2))
    assert_contiguous_positions(sharded_df.select("shard", "position").collect())
    write_partitioned_by_slot(sharded_df, str(tmp_path / "data"))

    new_map = store.rebalance(sizes, 3)
    shard_dfs = [
        read_shard(spark, str(tmp_path / "data"), new_map, shard) for shard in range(3)
    ]
    assert sum(
        (collect_multiset(shard_df.select("id", "bytes")) for shard_df in shard_dfs),
        Counter(),
    ) == Counter(input_rows)
    assert "PartitionFilters: [virtual_slot" in get_plan(shard_dfs[2])


def test_corpus_is_split_into_forty_balanced_shards(spark, medium_dir):
    layout = shard_layout(spark, medium_dir).collect()
    assert len(layout) == len(read_rows(medium_dir, "documents"))
    sizes = [row.size for row in layout]
    shards = [row.shard for row in layout]
    assert measure_shard_balance(sizes, shards) == (40, pytest.approx(1, abs=0.02))
    assert_contiguous_positions((row.shard, row.slot) for row in layout)


def test_computes_size_and_checksum_for_edge_case_texts(spark, tmp_path):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    layout_df = shard_layout(spark, write_corpus(tmp_path, documents=input_rows))
    encoded = ((i, (text or "").encode()) for i, text in input_rows)
    expected = Counter((i, len(data) + 16, zlib.crc32(data)) for i, data in encoded)
    assert (
        collect_multiset(layout_df.select("doc_id", "size", "text_crc32")) == expected
    )


def test_duplicates_are_colocated_unless_they_cause_skew(spark, tmp_path):
    texts = [f"text {i % 2000}" for i in range(6000)] + ["very common"] * 3000
    layout = shard_layout(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()
    shards_by_text = defaultdict(set)
    for row in layout:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text.pop("very common")) == 40 and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    sizes = [row.size for row in layout]
    assert measure_shard_balance(sizes, [row.shard for row in layout]) == (
        40,
        pytest.approx(1, abs=0.02),
    )


def test_group_key_handles_nulls_and_empty_input(spark):
    input_rows = [(1, None, None), (None, None, 1), (2, "a", 50), (3, "a", 50)]
    df = metadata_frame(spark, input_rows, "id bigint, text string, bytes int")
    df = with_conflicting_columns(df, "group_key", "weight", "size")
    keys = dict(
        with_group_key(df, "text", "id", "bytes", 2).select("id", "group_key").collect()
    )
    assert keys[1] == keys[None] and len(set(keys.values())) == 3
    assert with_group_key(df.limit(0), "text", "id", "bytes", 2).isEmpty()
