"""Test ranking, joins and the Arrow flat map, including their handling of skewed keys."""

from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipyard import runtime
from clipyard.operators import expand as expand_module
from clipyard.operators import joins, ranking
from tests.model.basics import group_rows
from tests.support import assert_same_rows, get_executed_plan, session_settings

RANDOM = Random(3)
IDS = RANDOM.sample(range(-500, 5000), 1200) + [2**63 - 1, -(2**63)]
ROWS = [(n, "hot" if n % 3 == 0 else f"key {RANDOM.randrange(200)}") for n in IDS]
RANKED_ROWS = [
    (*row, rank)
    for group in group_rows(sorted(ROWS), lambda row: row[1]).values()
    for rank, row in enumerate(group, 1)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id long, key string")


@pytest.mark.parametrize("limit", [None, 0, 1, 700, 5000])
def test_number_rows(rows, large_table_plans, limit):
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted(ROWS)[:limit], 1)
    ]
    assert_same_rows(ranking.number_rows(rows, ["id"], "place", limit), expected)


def test_running_totals(rows, large_table_plans):
    totals_df = ranking.with_running_totals(
        rows, ["id"], {"total": F.length("key") - 5}
    )
    expected = accumulate(len(key) - 5 for _, key in sorted(ROWS))
    assert_same_rows(
        totals_df, [(*row, total) for row, total in zip(sorted(ROWS), expected)]
    )


def test_number_rows_per_group_spreads_hot_key_across_partitions(
    rows, large_table_plans
):
    numbered_df = ranking.number_rows_per_group(rows, ["key"], ["id"], "rank")
    assert_same_rows(numbered_df, RANKED_ROWS)
    hot_partitions_df = (
        numbered_df.select("key", F.spark_partition_id())
        .distinct()
        .filter(F.col("key") == "hot")
    )
    assert hot_partitions_df.count() > 1


@pytest.mark.parametrize("n", [0, 3, 100, 2000])
def test_top_n_per_group(rows, n):
    top_n_df = ranking.top_n_per_group(rows, ["key"], ["id"], n, "rank")
    assert_same_rows(top_n_df, [row for row in RANKED_ROWS if row[2] <= n])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, large_table_plans, how):
    with_nulls_df = rows.withColumn("key", F.when(F.col("id") % 5 != 0, F.col("key")))
    lookup_rows = [("hot", 1), ("hot", 2), ("key 7", 3), ("unused", 4), (None, 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, value int")
    joined_df = joins.salted_join(with_nulls_df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, with_nulls_df.join(lookup_df, "key", how).collect())


def test_salted_join_spreads_hot_key_across_partitions(rows, large_table_plans):
    joined_df = joins.salted_join(rows, rows.groupBy("key").count(), ["key"], "id")
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
    )
    assert max(count for _, count in partition_counts) < len(ROWS) / 5


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_id_filters_are_exact_above_and_below_broadcast_threshold(spark, rows, limit):
    keys_df = spark.createDataFrame(ROWS[1::2] + ROWS[1::4], rows.schema)
    with session_settings(spark, {runtime.BROADCAST_BYTES: limit}):
        matched_df = joins.keep_ids(rows, keys_df, "id")
        assert ("BroadcastHashJoin" in get_executed_plan(matched_df)) == bool(limit)
        assert_same_rows(matched_df, ROWS[1::2])
        assert_same_rows(joins.drop_ids(rows, keys_df, "id"), ROWS[::2])
        assert_same_rows(joins.semi_join(rows, keys_df, "id"), ROWS[1::2])


def test_undersized_prefilter_has_false_positives_but_no_false_negatives(
    spark, rows, large_table_plans, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITS", 256)
    keys_df = spark.createDataFrame(ROWS[:100], rows.schema)
    assert (
        set(ROWS[:100])
        < set(joins.prefilter(rows, keys_df, "id").collect())
        < set(ROWS)
    )
    assert_same_rows(joins.semi_join(rows, keys_df, "id"), ROWS[:100])
    assert_same_rows(joins.anti_join(rows, keys_df, ["id", "key"]), ROWS[100:])


def test_flat_map_keeps_rows_aligned_across_frequent_flushes(rows, monkeypatch):
    monkeypatch.setattr(expand_module, "_BATCH_BYTES", 200)

    def extract_digits(key):
        return [(character,) for character in key if character.isdigit()]

    expanded_df = expand_module.flat_map_rows(
        rows, ["id"], [F.col("key")], extract_digits, "digit string"
    )
    assert_same_rows(
        expanded_df, [(n, *digit) for n, key in ROWS for digit in extract_digits(key)]
    )


@pytest.mark.parametrize("start", range(5))
def test_to_python_list_matches_arrow_to_pylist(start):
    extent_lists = [
        [{"holder": "é", "row": 2**62 + 1}],
        [],
        [{"holder": "", "row": 0}] * 2,
    ]
    structs = [
        None,
        *[
            {"size": size, "extents": extents}
            for size, extents in enumerate(extent_lists)
        ],
    ]
    for values in (structs, [None, b"", b"\0", b"\xff\0"], [[None], None, [1], [2, 3]]):
        column = pa.array(values)[start:]
        assert expand_module._to_python_list(column) == values[start:]
        assert repr(expand_module._to_python_list(column)) == repr(column.to_pylist())
