"""Join manifest rows to their audio files, moving only the rows so the audio is never shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.joins import fits_broadcast, find_hot_keys, salted_join
from clipyard.runtime import FILE_RANGE_BYTES, get_tuning_value
from clipyard.sources.chunks import has_inline_content, locate, files_to_chunks

# Cost of a row joined to a full audio file, relative to a narrow row.
_AUDIO_ROW_WEIGHT = 25


def _attach_by_broadcast(
    rows: DataFrame, files: DataFrame, chunk_bytes: int
) -> DataFrame:
    audio_df = files.select(F.col("path").alias("file_path"), "content")
    return files_to_chunks(
        audio_df.join(F.broadcast(rows), "file_path"), chunk_bytes, ["sha1"]
    )


def _attach_by_storage_partition(
    rows: DataFrame, files: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Join narrow rows to each file's storage location and partition them like the stored table.

    Rows for a heavily referenced file are salted into buckets in proportion to their total bytes.
    """
    locations_df = locate(files).select("path", "size_bytes", "content")
    row_counts_df = rows.groupBy("file_path").agg(F.count("*").alias("_n_rows"))
    referenced_df = (
        locations_df.toDF("file_path", "size_bytes", "place")
        .hint("merge")
        .join(row_counts_df, "file_path")
    )
    joined_df = salted_join(
        rows,
        referenced_df.hint("merge"),
        ["file_path"],
        "row_id",
        "inner",
        _AUDIO_ROW_WEIGHT,
    )
    n_bytes = F.col("_n_rows") * (F.col("size_bytes") + 1)
    n_buckets = F.ceil(n_bytes / get_tuning_value(rows.sparkSession, FILE_RANGE_BYTES))
    salt = F.pmod(F.xxhash64("row_id"), n_buckets).alias("_lane")
    salted_df = joined_df.select(*rows.columns, salt, F.col("place").alias("content"))
    return files_to_chunks(salted_df, chunk_bytes, ["sha1"], F.col("_lane")).drop(
        "_lane"
    )


def attach_audio(rows: DataFrame, files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Join rows that have a ``row_id`` and ``file_path`` to that file's chunks and ``sha1``.

    ``files`` comes from ``read_files``. Unmatched rows are kept with ``found`` set to false.

    Audio is never shuffled. If ``rows`` is small enough and has no hot keys, it is broadcast to
    the audio scan. Otherwise each row is shuffled to the storage partition that holds its file,
    and each task reads only the row groups it needs.
    """
    non_null_df = rows.dropna(subset="file_path")
    can_broadcast = has_inline_content(files) and fits_broadcast(non_null_df)
    use_broadcast = can_broadcast and not find_hot_keys(
        non_null_df, F.xxhash64("file_path"), _AUDIO_ROW_WEIGHT
    )
    matched_df = (
        _attach_by_broadcast if use_broadcast else _attach_by_storage_partition
    )(non_null_df, files, chunk_bytes)
    file_paths_df = files.select(F.col("path").alias("file_path"))
    unmatched_df = salted_join(
        rows, file_paths_df, ["file_path"], "row_id", "left_anti"
    )
    return matched_df.withColumn("found", F.lit(True)).unionByName(
        unmatched_df.withColumn("found", F.lit(False)), allowMissingColumns=True
    )
