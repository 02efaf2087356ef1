"""Compute exact ranks and running totals without sending a whole table or group to one task.

Every ``order_by`` is a list of column names that must uniquely order the rows within a group.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.runtime import (
    SALTED_TOP_ROWS,
    TOP_ROWS,
    checkpoint,
    get_parallelism,
    get_tuning_value,
)

_MAX_SALT_BUCKETS = 1_024


def _partition_into_blocks(
    df: DataFrame, order_by: Sequence[str], block_id: Column | None
) -> DataFrame:
    if block_id is not None:
        return df.withColumn("_block", block_id)
    # Range bounds are sampled, so checkpoint to keep block IDs stable when the result is reused.
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )


def _compute_block_offsets(
    partitioned_df: DataFrame, amounts: Sequence[Column]
) -> list[list[int]]:
    """Return each amount's exclusive prefix sums over the blocks, indexed by block ID."""
    block_sums = (
        partitioned_df.groupBy("_block")
        .agg(*[F.sum(amount) for amount in amounts])
        .collect()
    )
    n_blocks = max((row["_block"] for row in block_sums), default=0) + 1
    totals_by_amount = [[0] * n_blocks for _ in amounts]
    for block_id, *values in block_sums:
        for totals, value in zip(totals_by_amount, values):
            totals[block_id] = value or 0
    return [list(accumulate(totals, initial=0)) for totals in totals_by_amount]


def _lookup_by_block(values: Sequence[int]) -> Column:
    """Look up ``values[_block]``. One string literal keeps planning cheap for thousands of values."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")[
        F.col("_block")
    ]


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each integer amount, including the current row.

    Rows are range-partitioned into blocks. Each block is summed independently and offset by the
    total of the preceding blocks, which requires collecting one row per block to the driver.
    """
    partitioned_df = _partition_into_blocks(df, order_by, None)
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_by_amount = _compute_block_offsets(partitioned_df, list(amounts.values()))
    totals = {
        name: _lookup_by_block(offsets) + F.sum(amount).over(running_window)
        for (name, amount), offsets in zip(amounts.items(), offsets_by_amount)
    }
    return partitioned_df.withColumns(totals).drop("_block")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    limit: int | None = None,
    block_id: Column | None = None,
) -> DataFrame:
    """Add a global row number from 1 and keep the first ``limit`` rows, up to the whole table.

    If the sort key's distribution is known, as for a hash, pass ``block_id``: a small integer that
    is non-decreasing in sort order. This avoids sampling and a shuffle, but reads ``df`` twice.
    A small ``limit`` needs no blocks: each task keeps its own top rows and only those are merged.
    """
    if limit is not None and limit <= get_tuning_value(df.sparkSession, TOP_ROWS):
        top_df = df.orderBy(*order_by).limit(max(limit, 0))
        return top_df.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    partitioned_df = _partition_into_blocks(df, order_by, block_id)
    (offsets,) = _compute_block_offsets(partitioned_df, [F.lit(1)])
    if limit is not None:
        partitioned_df = partitioned_df.filter(
            F.col("_block") < sum(offset < limit for offset in offsets)
        )
    local_rank = F.row_number().over(Window.partitionBy("_block").orderBy(*order_by))
    numbered_df = partitioned_df.withColumn(
        output_col, _lookup_by_block(offsets) + local_rank
    ).drop("_block")
    return (
        numbered_df if limit is None else numbered_df.filter(F.col(output_col) <= limit)
    )


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], block_id: Column, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, assuming ``df`` is already sorted within and across blocks.

    A block is a partition or file in which each group's rows are contiguous. The window runs only
    over the row counts per group and block. Keys must not be null.
    """
    indexed_df = checkpoint(
        df.select(
            "*",
            block_id.alias("_block"),
            F.monotonically_increasing_id().alias("_index"),
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("_block")
    offsets_df = (
        indexed_df.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_rows"), F.max("_index").alias("_last"))
        .select(
            *keys,
            "_block",
            (F.sum("_rows").over(running_window) - F.col("_last")).alias("_shift"),
        )
    )
    joined_df = indexed_df.join(offsets_df, [*keys, "_block"])
    return joined_df.select(
        *df.columns, (F.col("_index") + F.col("_shift")).alias(output_col)
    )


def number_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1. Range partitioning spreads large groups across tasks."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return number_presorted_rows(sorted_df, keys, F.spark_partition_id(), output_col)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Keep the first ``n`` rows of each group and add their rank.

    Groups are salted and each salt bucket keeps its own top ``n``, so the input to the final
    ranking is bounded regardless of group size. For large ``n``, groups are numbered with a
    range-partitioned sort instead.
    """
    spark = df.sparkSession
    sort_cols = [F.desc(column) for column in order_by] if descending else order_by
    if n > get_tuning_value(spark, SALTED_TOP_ROWS):
        return number_rows_per_group(df, keys, sort_cols, output_col).filter(
            F.col(output_col) <= n
        )

    def keep_top_n(candidates: DataFrame, *partition_cols: str | Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        return candidates.withColumn(output_col, rank).filter(F.col(output_col) <= n)

    salt = F.pmod(
        F.xxhash64(*order_by), F.lit(min(get_parallelism(spark), _MAX_SALT_BUCKETS))
    )
    ranked_df = keep_top_n(keep_top_n(df, *keys, salt), *keys)
    return ranked_df.withColumn(output_col, F.col(output_col).cast("long"))
