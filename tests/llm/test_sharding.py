"""Test that shards are balanced, row positions are contiguous and shard map changes are minimal."""

import re
from collections import Counter
from zlib import crc32

import pytest
from xxhash import xxh64_intdigest

from clipyard.llm import sharding
from tests.llm.corpus import EDGE_CASE_ROWS, TEXTS_SCHEMA, write_table
from tests.model.basics import group_rows
from tests.support import assert_same_rows, get_executed_plan

# Skewed input: a third of the rows share the same text.
ROWS = [(n, "copy" * 50 if n % 3 == 0 else "é" * (n % 211)) for n in range(12_000)]


def compute_shard_sizes(index: list) -> list[int]:
    return [
        sum(row.size for row in rows) for rows in group_rows(index, "shard").values()
    ]


@pytest.mark.parametrize(
    "rows", [ROWS, EDGE_CASE_ROWS, []], ids=["skewed", "odd", "empty"]
)
def test_each_row_gets_unique_position_in_balanced_shard(spark, tmp_path, rows):
    index = sharding.shard_index(
        spark, write_table(tmp_path, "documents", TEXTS_SCHEMA, rows)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 16, crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in index], expected)
    for shard, shard_rows in group_rows(index, "shard").items():
        assert 0 <= shard < 40 and sorted(row.slot for row in shard_rows) == list(
            range(len(shard_rows))
        )
    if rows is ROWS:
        assert len(compute_shard_sizes(index)) == 40 and max(
            compute_shard_sizes(index)
        ) < 1.002 * min(compute_shard_sizes(index))


@pytest.mark.parametrize(
    "repeats",
    [[(None, "copy" * 50)] * 6_000, [(7, "long" * 2_000)] * 15],
    ids=["many", "large"],
)
def test_duplicate_rows_are_spread_without_changing_other_virtual_slots(
    spark, tmp_path, repeats
):
    baseline_dir = write_table(tmp_path / "without", "documents", TEXTS_SCHEMA, ROWS)
    duplicates_dir = write_table(
        tmp_path / "with", "documents", TEXTS_SCHEMA, ROWS + repeats
    )
    baseline_index = sharding.shard_index(spark, baseline_dir).collect()
    index = sharding.shard_index(spark, duplicates_dir).collect()
    assert len(index) == len(ROWS + repeats)
    assert max(compute_shard_sizes(index)) < 1.01 * min(compute_shard_sizes(index))
    for shard_rows in group_rows(index, "shard").values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    slots = {(row.doc_id, row.virtual_slot) for row in index}
    assert slots > {(row.doc_id, row.virtual_slot) for row in baseline_index}


@pytest.mark.parametrize("n_others", [100, 12_000])
def test_virtual_slots_and_shard_map_match_reference_regardless_of_other_rows(
    spark, tmp_path, n_others
):
    rows = [(7, "again")] * 12 + ROWS[:n_others]
    slots = []
    hash_counts = Counter()
    slot_bytes = Counter()
    for doc_id, text in rows:
        row_hash = xxh64_intdigest(
            text.encode(), xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        slots.append((row_hash + hash_counts[row_hash]) % 8192)
        hash_counts[row_hash] += 1
        slot_bytes[slots[-1]] += len(text.encode()) + 16
    shard_by_slot, loads = {}, [0] * 40
    for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
        shard_by_slot[slot] = loads.index(min(loads))
        loads[shard_by_slot[slot]] += slot_bytes[slot]
    index = sharding.shard_index(
        spark, write_table(tmp_path, "documents", TEXTS_SCHEMA, rows)
    )
    expected = [
        (doc_id, slot, shard_by_slot[slot]) for (doc_id, _), slot in zip(rows, slots)
    ]
    assert_same_rows(index.select("doc_id", "virtual_slot", "shard"), expected)


def test_stored_map_is_reused_and_adding_shard_moves_few_rows(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", TEXTS_SCHEMA, ROWS)
    map_dir = str(tmp_path / "map [1]")
    initial, rerun, resharded = (
        sorted(sharding.shard_index(spark, data_dir, map_dir, n_shards).collect())
        for n_shards in (10, 10, 11)
    )
    assert initial == rerun and (initial[0].map_version, resharded[0].map_version) == (
        1,
        2,
    )
    assert [row.virtual_slot for row in initial] == [
        row.virtual_slot for row in resharded
    ]
    moved = [new for old, new in zip(initial, resharded) if old.shard != new.shard]
    assert {row.shard for row in moved} == {10}
    assert max(compute_shard_sizes(resharded)) < 1.02 * min(
        compute_shard_sizes(resharded)
    )
    assert len(list((tmp_path / "map [1]").glob("version=*"))) == 2
    with pytest.raises(ValueError, match="8192 slots"):
        sharding.assign_shards(
            spark.createDataFrame([], TEXTS_SCHEMA), map_dir, 10, n_slots=64
        )


def test_rebalance_moves_slots_only_from_overloaded_or_removed_shards():
    initial = sharding.rebalance(None, [10] * 1_000, 4, 0.02)
    sizes = [15 if shard == 0 else 10 for shard in initial.shards]
    for n_shards, source_shards in ((4, {0}), (3, {3})):
        rebalanced, loads = (
            sharding.rebalance(initial, sizes, n_shards, 0.02),
            Counter(),
        )
        for shard, size in zip(rebalanced.shards, sizes):
            loads[shard] += size
        assert sorted(loads) == list(range(n_shards))
        assert max(loads.values()) < 1.02 * min(loads.values())
        assert {
            old for old, new in zip(initial.shards, rebalanced.shards) if old != new
        } == source_shards


def test_written_shards_match_index(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", TEXTS_SCHEMA, ROWS)
    map_dir = str(tmp_path / "map")
    sharding.write_shards(spark, data_dir, str(tmp_path / "out"), map_dir, 5)
    written = spark.read.parquet(str(tmp_path / "out"))
    index = sharding.shard_index(spark, data_dir, map_dir, 5).collect()
    expected = [(*ROWS[row.doc_id], row.shard, row.slot) for row in index]
    assert_same_rows(written.select("doc_id", "text", "shard", "position"), expected)


def test_index_uses_no_python_udf_and_does_not_shuffle_text(spark, sample_dir):
    plan = get_executed_plan(sharding.shard_index(spark, sample_dir))
    post_shuffle_plan, _ = plan.split("Exchange hashpartitioning(virtual_slot")
    assert not re.search("Python|Arrow", plan) and "text#" not in post_shuffle_plan
