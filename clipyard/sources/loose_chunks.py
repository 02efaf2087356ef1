"""Read loose (unarchived) files of any size as one row per chunk.

Spark's ``binaryFile`` source loads each file into a single value, which is limited to 2 GB and read
by one task. This module splits a file listing into chunk ranges and shuffles only that metadata.
"""

from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.expand import flat_map_rows
from clipyard.runtime import FILE_RANGE_BYTES, get_parallelism, get_tuning_value
from clipyard.sources.mounts import BAD_PATH_ERRORS, Mount

_EPOCH = datetime.fromtimestamp(0, UTC)


def _is_unchanged_since_listing(
    mount: Mount, path: str, size: int, mtime_us: int | None
) -> bool:
    entry = mount.describe(path)
    mtime_matches = mtime_us is None or entry.modified_at == _EPOCH + timedelta(
        microseconds=mtime_us
    )
    return entry.size_bytes == size and mtime_matches


def read_chunks(listing: DataFrame, mount: Mount, chunk_bytes: int) -> DataFrame:
    """Read the listed files as ``FILE_CHUNKS_SCHEMA`` rows without shuffling their content.

    A range emits its last chunk only if the file's size and modification time still match the
    listing after the read. A file that is modified, deleted or unreadable is therefore missing a
    chunk, which prevents readers from assembling one file out of two different versions.
    """
    spark = listing.sparkSession
    chunks_per_range = max(get_tuning_value(spark, FILE_RANGE_BYTES) // chunk_bytes, 1)

    def read_range(
        path: str, size: int, mtime_us: int | None, first: int, last: int
    ) -> Iterator[tuple]:
        if not _is_unchanged_since_listing(mount, path, size, mtime_us):
            return
        chunk_nos = range(first, min(first + chunks_per_range, last + 1))
        with suppress(FileNotFoundError, *BAD_PATH_ERRORS), mount.open(path) as file:
            file.seek(first * chunk_bytes)
            for chunk_no in chunk_nos:
                content = file.read(chunk_bytes)
                if chunk_no < chunk_nos[-1] or _is_unchanged_since_listing(
                    mount, path, size, mtime_us
                ):
                    yield chunk_no, content, size if chunk_no == last else None

    size = F.col("size_bytes")
    stored_at = F.col("stored_at")
    last_chunk_no = F.call_function(
        "div", F.greatest(size - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    ranges = (
        listing.withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_chunk_no, F.lit(chunks_per_range))),
        )
        .repartition(get_parallelism(spark), "path", "first")
        .sortWithinPartitions("path", "first")
    )
    # Skip the mtime check for relocated files: they are listed with the referencing table's mtime.
    mtime_us = F.when(F.col("path") == stored_at, F.unix_micros("modified_at"))
    input_cols = [stored_at, size, mtime_us, F.col("first"), last_chunk_no]
    chunk_schema = "chunk_no bigint, content binary, size_bytes bigint"
    return flat_map_rows(
        ranges, ["path", "root", "modified_at"], input_cols, read_range, chunk_schema
    )
