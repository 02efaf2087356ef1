"""Join helpers for rows with large audio payloads and for skewed join keys.

Jobs select rows using narrow columns and then re-read the audio. ``semi_join``, ``prefilter`` and
``keep_ids`` filter that second read at the scan, so that unneeded audio is not shuffled.
``salted_join`` distributes the rows of a hot key across many tasks.
"""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.runtime import BROADCAST_BYTES, HOT_KEY_ROWS, is_small, get_tuning_value

_HASH_TABLE_ROW_BYTES = 32
_SIEVE_BITS = 1 << 28
_MAX_HOT_KEYS = 2_000
_MAX_SALT_BUCKETS = 4_096


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold. Runs a job unless its input is small."""
    if is_small(df):
        return True
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in df.columns])
    estimated_bytes = df.agg(
        F.sum(F.octet_length(row_text) + _HASH_TABLE_ROW_BYTES)
    ).first()[0]
    return (estimated_bytes or 0) <= get_tuning_value(df.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def _build_bitmap(df: DataFrame, number: Column) -> DataFrame:
    """Pack a column of longs into a bitmap with one row per range of 64 consecutive values."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
    return df.groupBy(F.shiftright(number, 6).alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )


def _join_bitmap(
    df: DataFrame, number: Column, bitmap_df: DataFrame, how: str
) -> DataFrame:
    is_set = F.getbit("_bits", number.bitwiseAND(63).cast("int")) == 1
    return df.join(bitmap_df, (F.shiftright(number, 6) == F.col("_word")) & is_set, how)


def keep_ids(df: DataFrame, include_df: DataFrame, id_column: str) -> DataFrame:
    """Return exactly the rows whose unique long ID is in ``include_df``.

    As a bitmap, any subset of a hundred million consecutive IDs is small enough to broadcast.
    Larger bitmaps fall back to a shuffle join, in which no join key has more than 64 rows.
    """
    row_id = F.col(id_column)
    return _join_bitmap(
        df, row_id, broadcast_if_small(_build_bitmap(include_df, row_id)), "left_semi"
    )


def drop_ids(df: DataFrame, exclude_df: DataFrame, id_column: str) -> DataFrame:
    """Return exactly the rows whose unique long ID is not in ``exclude_df``. See ``keep_ids``."""
    row_id = F.col(id_column)
    return _join_bitmap(
        df, row_id, broadcast_if_small(_build_bitmap(exclude_df, row_id)), "left_anti"
    )


def filter_by_hash_bitmap(df: DataFrame, include_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``include_df``, plus false positives from hash collisions.

    The bitmap has at most 2**22 rows of two longs regardless of the size of ``include_df``, so it
    is always safe to broadcast.
    """
    key_hash = F.xxhash64(key).bitwiseAND(_SIEVE_BITS - 1)
    return _join_bitmap(
        df, key_hash, F.broadcast(_build_bitmap(include_df, key_hash)), "left_semi"
    )


def prefilter(df: DataFrame, include_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``include_df`` without shuffling it.

    The result is exact if the keys can be broadcast, and may contain false positives otherwise.
    Use this before expensive work whose narrow result is joined on the same key anyway.
    """
    keys_df = include_df.select(key)
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return filter_by_hash_bitmap(df, keys_df, key)


def semi_join(df: DataFrame, include_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose key is in ``include_df``, shuffling only likely matches."""
    keys_df = include_df.select(key)
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return filter_by_hash_bitmap(df, keys_df, key).join(
        keys_df.hint("merge"), key, "left_semi"
    )


def anti_join(df: DataFrame, exclude_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is not in ``exclude_df``, shuffling only likely matches."""
    keys_df = exclude_df.select(*on)
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), list(on), "left_anti")
    key_hash = F.xxhash64(*on).bitwiseAND(_SIEVE_BITS - 1)
    bitmap_df = F.broadcast(_build_bitmap(keys_df, key_hash))
    candidates_df = _join_bitmap(df, key_hash, bitmap_df, "left_semi")
    false_positives_df = candidates_df.join(
        keys_df.hint("merge"), list(on), "left_anti"
    )
    return _join_bitmap(df, key_hash, bitmap_df, "left_anti").unionByName(
        false_positives_df
    )


def _compute_salt_counts(counts: DataFrame, weight: int) -> dict[int, int]:
    """Map each hot key in the ``(key, count)`` rows to the number of salt buckets it needs.

    At most 2,000 keys are collected, which leaves no other key with more than 0.05% of the rows.
    """
    rows_per_bucket = ceil(get_tuning_value(counts.sparkSession, HOT_KEY_ROWS) / weight)
    skewed_df = counts.filter(F.col("count") > rows_per_bucket)
    hot_keys = skewed_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    return {
        key_hash: min(ceil(count / rows_per_bucket), _MAX_SALT_BUCKETS)
        for key_hash, count in hot_keys
    }


def find_hot_keys(df: DataFrame, key: Column, weight: int = 1) -> dict[int, int]:
    """Map each value of a long ``key`` that is too frequent for one task to its salt bucket count."""
    if weight == 1 and is_small(df):
        return {}
    return _compute_salt_counts(df.groupBy(key).count(), weight)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    weight: int = 1,
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting any keys that are skewed in ``df``.

    Keys are counted first. The rows of each hot key, including null, are assigned to salt buckets
    by the hash of ``spread_by``, and only that key's rows in ``lookup_df`` are replicated to every
    bucket. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``weight`` divides the
    bucket size, for rows that each join to audio or to several matches. If ``lookup_df`` already
    has a column with each key's row count, pass its name as ``counted_in`` to skip the count.
    """
    key = F.xxhash64(*[F.col(name).cast("string") for name in on])
    if counted_in and not is_small(df):
        salt_counts = _compute_salt_counts(
            lookup_df.select(key, F.col(counted_in).alias("count")), weight
        )
    else:
        salt_counts = find_hot_keys(df, key, weight)
    if not salt_counts:
        return df.join(lookup_df, list(on), how)

    salt_counts_table = pa.table(
        {"_key": list(salt_counts), "_slices": list(salt_counts.values())}
    )
    salt_counts_df = F.broadcast(df.sparkSession.createDataFrame(salt_counts_table))
    n_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_counts_df = side_df.withColumn("_key", key).join(
            salt_counts_df, "_key", "left"
        )
        return with_counts_df.select(*side_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), n_buckets))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
