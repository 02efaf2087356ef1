"""Assign records to size-balanced shards that can be rebalanced without moving most records.

A record's virtual slot is permanently determined by its key and its occurrence number within that
key. A small persisted map assigns slots to shards; rebalancing writes a new version of that map.
Records are processed only with built-in Spark functions, and the map is planned from slot totals.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard import folders
from clipyard.llm.expressions import typed_literal
from clipyard.operators.joins import anti_join, semi_join
from clipyard.operators.ranking import number_rows_per_group
from clipyard.runtime import checkpoint, new_scratch_path

RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``shards[slot]`` is the shard of a virtual slot."""

    version: int
    n_shards: int
    shards: tuple[int, ...]


def load_latest_slot_map(spark: SparkSession, map_dir: str) -> SlotMap | None:
    """Load the latest slot map version from ``map_dir``, or return None if there is none."""
    version_dirs = folders.glob_relative_paths(spark, map_dir, "version=*")
    if not version_dirs:
        return None
    version = max(int(name.removeprefix("version=")) for name in version_dirs)
    slots = spark.read.parquet(folders.escape_glob(f"{map_dir}/version={version}"))
    rows = sorted(slots.select("virtual_slot", "shard", "n_shards").collect())
    return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))


def rebalance(
    current_map: SlotMap | None,
    slot_bytes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> SlotMap:
    """Return the next map version, or the same map if all shards are within ``tolerance`` of the mean.

    An overloaded shard releases only slots that fit within its excess load. These slots, and those
    of removed shards, are assigned to the least loaded shard, largest first. Ties go to the lower
    index.
    """
    shards = list(current_map.shards) if current_map else [n_shards] * len(slot_bytes)
    loads = [0] * n_shards
    for shard, size in zip(shards, slot_bytes):
        if shard < n_shards:
            loads[shard] += size
    mean_load = sum(slot_bytes) / n_shards
    same_shard_count = current_map is not None and current_map.n_shards == n_shards
    if same_shard_count and all(
        abs(load - mean_load) <= tolerance * mean_load for load in loads
    ):
        return current_map

    unassigned_slots = []
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
        shard, size = shards[slot], slot_bytes[slot]
        if size == 0:
            # Empty slots cost nothing to move, so spread them round-robin for future records.
            shards[slot] = shard if same_shard_count else slot % n_shards
        elif shard >= n_shards:
            unassigned_slots.append(slot)
        elif size <= loads[shard] - mean_load:
            loads[shard] -= size
            unassigned_slots.append(slot)

    load_heap = sorted(zip(loads, range(n_shards)))
    for slot in unassigned_slots:
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shards[slot]))
    if same_shard_count and tuple(shards) == current_map.shards:
        return current_map
    return SlotMap(
        current_map.version + 1 if current_map else 1, n_shards, tuple(shards)
    )


def _collect_slot_totals(
    slotted: DataFrame, n_slots: int
) -> tuple[list[int], list[int]]:
    """Collect the total bytes and row count of each slot."""
    slot_bytes = [0] * n_slots
    slot_rows = [0] * n_slots
    totals = slotted.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    for slot, n_bytes, n_rows in totals.collect():
        slot_bytes[slot], slot_rows[slot] = n_bytes, n_rows
    return slot_bytes, slot_rows


def _salt_repeated_keys(
    slotted: DataFrame,
    duplicate_keys: DataFrame,
    key_columns: Sequence[str],
    n_slots: int,
) -> DataFrame:
    """Offset each duplicate's slot by its occurrence number. Other records are not shuffled."""
    keyed = slotted.select(
        F.xxhash64(*key_columns).alias("hash"), "size", F.struct("*").alias("row")
    )
    # The id is a tie-breaker that lets range partitioning split even fully identical rows.
    duplicates = semi_join(keyed, duplicate_keys, "hash").withColumn(
        "id", F.monotonically_increasing_id()
    )
    numbered = number_rows_per_group(
        checkpoint(duplicates), ["hash"], ["size", "id"], "copy"
    )
    slot = ((F.col("row.virtual_slot") + F.col("copy") - 1) % n_slots).cast("int")
    salted = numbered.select(F.col("row").withField("virtual_slot", slot).alias("row"))
    return (
        anti_join(keyed, duplicate_keys, ["hash"])
        .select("row.*")
        .union(salted.select("row.*"))
    )


def assign_shards(
    records: DataFrame,
    map_dir: str,
    n_shards: int,
    n_slots: int = 8192,
    tolerance: float = 0.02,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign records to shards using the map in ``map_dir``, creating or rebalancing it as needed.

    Adds ``size``, ``virtual_slot``, ``shard``, ``map_version`` and ``position``, the record's
    contiguous, zero-based index in its shard. Existing columns with these names are replaced. A
    record's size is the UTF-8 byte length of its full ``text`` (0 if null) plus a fixed overhead.

    The default ``key_columns`` spread out both duplicate texts and rows with a shared or null id.
    The n-th duplicate of a full key is offset by n slots, regardless of the rest of the table, so
    a hot key does not skew a single shard or task. A map is also created for an empty table.
    """
    spark = records.sparkSession
    current_map = load_latest_slot_map(spark, map_dir)
    if current_map and len(current_map.shards) != n_slots:
        raise ValueError(
            f"the stored map has {len(current_map.shards)} slots, not {n_slots}"
        )
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"cannot make {n_shards} shards from {n_slots} slots")

    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )
    virtual_slot = F.pmod(F.xxhash64(*key_columns), F.lit(n_slots)).cast("int")
    slotted = records.withColumns({"size": size, "virtual_slot": virtual_slot})
    record_sizes = checkpoint(
        slotted.select(F.xxhash64(*key_columns).alias("hash"), "virtual_slot", "size")
    )
    duplicate_keys = checkpoint(
        record_sizes.groupBy("hash").count().filter(F.col("count") > 1)
    )
    if not duplicate_keys.isEmpty():
        record_sizes = slotted = _salt_repeated_keys(
            slotted, duplicate_keys, key_columns, n_slots
        )
    slot_bytes, slot_rows = _collect_slot_totals(record_sizes, n_slots)

    slot_map = rebalance(current_map, slot_bytes, n_shards, tolerance)
    slot_to_shard = typed_literal(list(slot_map.shards), "array<int>")
    if slot_map != current_map:
        map_entries = spark.range(1, numPartitions=1).select(
            F.posexplode(slot_to_shard).alias("virtual_slot", "shard"),
            F.lit(n_shards).alias("n_shards"),
            F.lit(slot_map.version).alias("version"),
        )
        map_entries.write.mode("append").partitionBy("version").parquet(map_dir)

    # A shard is the concatenation of its slots, so records only need sorting within each slot.
    shard_rows, slot_offsets = [0] * n_shards, []
    for shard, n_rows in zip(slot_map.shards, slot_rows):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    rank_in_slot = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy(F.xxhash64(*key_columns))
    )
    return slotted.withColumns(
        {
            "shard": slot_to_shard[F.col("virtual_slot")],
            "map_version": F.lit(slot_map.version),
            "position": typed_literal(slot_offsets, "array<long>")[
                F.col("virtual_slot")
            ]
            + rank_in_slot
            - 1,
        }
    )


def shard_index(
    spark: SparkSession, data_dir: str, map_dir: str | None = None, n_shards: int = 40
) -> DataFrame:
    """Return the size-balanced ``shard`` and in-shard position (``slot``) of each ``documents`` row.

    Later runs with the same ``map_dir`` load the existing slot map and rebalance it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with_checksum = docs.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    sharded = assign_shards(
        with_checksum, map_dir or new_scratch_path(spark, "slot-map"), n_shards
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def write_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    map_dir: str,
    n_shards: int = 40,
) -> None:
    """Write ``documents`` partitioned by shard. Large shards are written by multiple tasks.

    The ``position`` column in the output matches the ``slot`` column from ``shard_index``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sharded = assign_shards(docs, map_dir, n_shards)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
