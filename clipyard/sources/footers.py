"""Read per-row-group sort key ranges from Parquet footer statistics."""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipyard import folders
from clipyard.operators.expand import flat_map_rows
from clipyard.runtime import checkpoint, get_parallelism
from clipyard.sources.mounts import STORAGE_ERRORS, open_scanned_file


def read_parquet_files(
    spark: SparkSession, schema: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files given their percent-encoded ``_metadata.file_path`` values."""
    return spark.read.schema(schema).parquet(
        *[folders.escape_glob(unquote(path)) for path in file_paths]
    )


def get_sort_key_type(schema: str, sort_cols: Sequence[str]) -> str:
    """Return the type string for a struct of the sort columns."""
    parsed_schema = StructType.fromDDL(schema)
    return StructType([parsed_schema[name] for name in sort_cols]).simpleString()


def _has_usable_bounds(statistics: pq.Statistics | None) -> bool:
    """Check for min/max statistics and no nulls. INT96 is rejected as it has no defined sort order."""
    if statistics is None or statistics.physical_type == "INT96":
        return False
    return statistics.has_min_max and not statistics.null_count


def _read_row_group_bounds(file_path: str, sort_cols: Sequence[str]) -> list[tuple]:
    """Return each row group's index, row count, min and max, or one null row if any is unknown."""
    unknown_bounds = [(None, None, None, None)]
    try:
        with open_scanned_file(file_path) as file:
            footer = pq.read_metadata(file)
    except STORAGE_ERRORS:
        return unknown_bounds
    ranges = []
    for index, row_group in enumerate(
        map(footer.row_group, range(footer.num_row_groups))
    ):
        columns = map(row_group.column, range(row_group.num_columns))
        stats_by_column = {
            column.path_in_schema: column.statistics for column in columns
        }
        key_stats = [stats_by_column.get(name) for name in sort_cols]
        if all(map(_has_usable_bounds, key_stats)):
            min_key, max_key = zip(*[(stats.min, stats.max) for stats in key_stats])
            ranges.append((index, row_group.num_rows, min_key, max_key))
        elif row_group.num_rows:
            return unknown_bounds
    return ranges


def has_multiple_key_ranges(
    file_paths: Sequence[str], sort_cols: Sequence[str]
) -> bool:
    """Check whether ``read_key_ranges`` could return multiple ranges. Reads at most one footer."""
    return (
        len(file_paths) > 1 or len(_read_row_group_bounds(file_paths[0], sort_cols)) > 1
    )


def read_key_ranges(
    spark: SparkSession,
    schema: str,
    file_paths: Sequence[str],
    sort_cols: Sequence[str],
) -> DataFrame:
    """Return ``n_rows`` and the key bounds ``first`` and ``last`` per ``file_path`` and ``row_group``.

    The bounds are inclusive and ordered by ``sort_cols``. Tasks normally read only the footers. A
    file without usable statistics (e.g. with INT96 timestamps, or in a store that Arrow cannot
    open) falls back to a scan of its sort columns and is treated as a single row group.
    """
    key_type = get_sort_key_type(schema, sort_cols)
    paths_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(file_paths, pa.string())})
    )
    footer_ranges = checkpoint(
        flat_map_rows(
            paths_df.repartition(min(get_parallelism(spark), len(file_paths))),
            ["file_path"],
            [F.col("file_path")],
            lambda file_path: _read_row_group_bounds(file_path, sort_cols),
            f"row_group int, n_rows bigint, first {key_type}, last {key_type}",
        )
    )
    paths_without_stats = [
        row.file_path
        for row in footer_ranges.filter(F.col("n_rows").isNull()).collect()
    ]
    if not paths_without_stats:
        return footer_ranges
    keys = read_parquet_files(spark, schema, paths_without_stats).select(
        "_metadata.file_path", *sort_cols
    )
    bounds = F.min(F.struct(*sort_cols)), F.max(F.struct(*sort_cols))
    scanned_ranges = keys.groupBy("file_path").agg(F.lit(0), F.count("*"), *bounds)
    return footer_ranges.dropna(subset="n_rows").union(scanned_ranges)
