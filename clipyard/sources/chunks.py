"""Chunked table storage for files of any size, and the shared reader for their content.

A file is stored as consecutive rows of ``(path, chunk_no, content)``. All chunks except the last
have the same size, and an empty file has one empty chunk. The last chunk's row carries the file
metadata: ``size_bytes`` and any digests are null on the other rows. A table without ``chunk_no``
is the special case in which every file is a single chunk.

Jobs work with a *files* DataFrame, which has one row per file and can be filtered and joined as
usual. If any file has multiple chunks, ``content`` holds a pointer into the underlying Parquet
files instead of bytes. Only these narrow rows are shuffled, and ``flat_map_files`` fetches the
bytes incrementally in the task that needs them.
"""

import hashlib
import io
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import accumulate, chain, pairwise
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from clipyard.operators.expand import flat_map_rows
from clipyard.runtime import get_parallelism, stage_to_parquet
from clipyard.schemas import FILE_CHUNKS_SCHEMA
from clipyard.sources.mounts import STORAGE_ERRORS, open_scanned_file

# Fetching one file decodes up to a full row group, so chunk tables use small row groups.
CHUNK_TABLE_OPTIONS = {"parquet.block.size": str(16 << 20)}
PIECE_BYTES = 1 << 20

_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 4 << 20
_MAX_CACHED_BATCHES = 24
_MAX_CACHED_BYTES = 24 << 20
_SPARK_DIGESTS = {"sha1": F.sha1, "sha256": lambda content: F.sha2(content, 256)}


class ChunkReadError(Exception):
    """A storage failure. Not an ``OSError``, so parsers cannot mistake it for a corrupt file."""


def is_last_chunk() -> Column:
    return F.col("size_bytes").isNotNull()


def has_inline_content(files: DataFrame) -> bool:
    """Return whether ``content`` holds each file's bytes rather than a pointer to them."""
    return files.schema["content"].dataType == BinaryType()


def _chunk_no(chunks_df: DataFrame) -> Column:
    chunk_no = F.col("chunk_no") if "chunk_no" in chunks_df.columns else F.lit(None)
    return F.coalesce(chunk_no, F.lit(0)).cast("long")


def _can_open(chunks_df: DataFrame) -> bool:
    try:
        for (parquet_path,) in chunks_df.select("_metadata.file_path").take(1):
            open_scanned_file(parquet_path).close()
    except STORAGE_ERRORS:
        return False
    return True


def _collect_sorted(values: Column | str) -> Column:
    return F.sort_array(F.collect_list(values))


def _compute_extents(chunks_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find the chunk ranges ``[chunk_no, stop)`` that are stored in consecutive Parquet rows.

    Chunks in an extent share the same ``shift``, the offset from chunk number to row index. Other
    chunks may share it by coincidence, so the collected chunk numbers are split at gaps. Each
    collected array is bounded by the row count of one Parquet file.
    """
    parquet_path = F.col("_metadata.file_path").alias("holder")
    row_offset = (F.col("_metadata.row_index") - F.col("chunk_no")).alias("shift")
    next_numbers = F.transform("numbers", lambda number: number + 1)
    extents = F.arrays_zip(
        F.array_except("numbers", next_numbers), F.array_except(next_numbers, "numbers")
    )
    return (
        chunks_df.select(
            *key, "chunk_no", parquet_path, row_offset, "_metadata.file_block_start"
        )
        .groupBy(*key, "holder", "shift")
        .agg(
            _collect_sorted("chunk_no").alias("numbers"),
            F.min("file_block_start").alias("split"),
        )
        .select(
            *key,
            "holder",
            "shift",
            "split",
            F.inline(extents).alias("chunk_no", "stop"),
        )
        .withColumn("row", F.col("shift") + F.col("chunk_no"))
    )


def _locate_complete_files(chunks_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``extents`` (usually one) of files whose first ``n_chunks`` each occur once."""
    extents_by_file = _compute_extents(chunks_df, key).groupBy(*key)
    locations_df = extents_by_file.agg(
        _collect_sorted(F.struct("chunk_no", "holder", "split", "row")).alias(
            "extents"
        ),
        _collect_sorted("stop").alias("stops"),
        F.max("stop").alias("n_chunks"),
    )
    starts = F.array_append("extents.chunk_no", F.col("n_chunks"))
    return locations_df.filter(
        starts == F.array_prepend("stops", F.lit(0).cast("long"))
    ).drop("stops")


def locate(chunks_df: DataFrame, key: Sequence[str] = ("path",)) -> DataFrame:
    """Convert chunks read directly from Parquet to one row per file, with a ``content`` pointer.

    No content is read. Rows may be in any order, and files with missing or duplicate chunks are
    dropped. If Spark can read the storage but Arrow cannot, pointers would be unusable, so the
    chunks are shuffled and concatenated into whole files instead.
    """
    if not has_inline_content(chunks_df):
        return chunks_df
    numbered_df = chunks_df.withColumn("chunk_no", _chunk_no(chunks_df))
    join_keys = [*key, "n_chunks"]
    files = _get_last_chunks(numbered_df).drop("content")
    if _can_open(chunks_df):
        located_df = files.join(_locate_complete_files(numbered_df, key), join_keys)
        return located_df.withColumn("content", F.struct("size_bytes", "extents")).drop(
            "extents"
        )
    full_content = F.expr("listagg(content) WITHIN GROUP (ORDER BY chunk_no)").alias(
        "content"
    )
    is_contiguous = _collect_sorted("chunk_no") == F.sequence(
        F.lit(0), F.count("*") - 1
    )
    assembled_df = numbered_df.groupBy(*key).agg(
        full_content, F.when(is_contiguous, F.count("*")).alias("n_chunks")
    )
    return stage_to_parquet(files.join(assembled_df.hint("merge"), join_keys))


def _get_last_chunks(chunks_df: DataFrame) -> DataFrame:
    with_count_df = chunks_df.withColumn("n_chunks", _chunk_no(chunks_df) + 1)
    return with_count_df.filter(is_last_chunk()).drop("chunk_no")


def chunks_to_files(chunks_df: DataFrame, key: Sequence[str] = ("path",)) -> DataFrame:
    """Return one row per file with ``n_chunks``. Content stays inline if that is always 1."""
    all_single_chunk = chunks_df.filter(_chunk_no(chunks_df) > 0).isEmpty()
    return _get_last_chunks(chunks_df) if all_single_chunk else locate(chunks_df, key)


def read_files(spark: SparkSession, table: str) -> DataFrame:
    """Read the Parquet table at path ``table`` as one row per file, whether chunked or not."""
    return chunks_to_files(spark.read.schema(FILE_CHUNKS_SCHEMA).parquet(table))


def read_listing(spark: SparkSession, table: str) -> DataFrame:
    """Like ``read_files``, but omits ``content`` and does not trigger a Spark job."""
    return _get_last_chunks(spark.read.schema(FILE_CHUNKS_SCHEMA).parquet(table)).drop(
        "content"
    )


class _ParquetContentReader:
    """Random-access reader for a Parquet ``content`` column. Forward scans read each page once.

    Parsers also seek back short distances, so the last few batches (about 1 MB each) are cached.
    Parquet deduplicates identical chunks, which can make a decoded batch much larger, so the cache
    is also bounded in bytes.
    """

    def __init__(self):
        self._holder = None

    def _open(self, holder: str) -> None:
        self._holder, self._group = holder, None
        self._file = pq.ParquetFile(open_scanned_file(holder), buffer_size=PIECE_BYTES)
        self._groups = list(
            map(self._file.metadata.row_group, range(self._file.num_row_groups))
        )
        self._starts = list(
            accumulate((row_group.num_rows for row_group in self._groups), initial=0)
        )

    def _longest_chunk(self, number: int) -> int:
        """Bound the chunk size of files that end in this row group, without reading content."""
        size_columns = self._file.read_row_group(
            number, ["size_bytes", "chunk_no"], use_threads=False
        )
        if "size_bytes" not in size_columns.column_names:
            return 1
        lengths = size_columns["size_bytes"].cast(pa.int64())
        if "chunk_no" in size_columns.column_names:
            lengths = pc.divide(
                lengths,
                pc.max_element_wise(size_columns["chunk_no"].cast(pa.int64()), 1),
            )
        return max(pc.max(lengths).as_py() or 0, 1)

    def _enter(self, number: int) -> None:
        row_group = self._groups[number]
        batch_size = min(
            PIECE_BYTES * row_group.num_rows // row_group.total_byte_size + 1,
            # The stored size counts duplicate chunks once, but each copy is decoded in full.
            _MAX_BATCH_BYTES // self._longest_chunk(number) + 1,
            _MAX_BATCH_ROWS,
        )
        self._batches = self._file.iter_batches(
            batch_size, [number], ["content"], use_threads=False
        )
        self._group = number
        sentinel = self._starts[number], pa.nulls(0)
        self._recent = deque([sentinel], _MAX_CACHED_BATCHES if batch_size > 1 else 1)

    def _keep(self, first_row: int, contents: pa.Array) -> None:
        self._recent.append((first_row, contents))
        while (
            len(self._recent) > 1
            and sum(cached.nbytes for _, cached in self._recent) > _MAX_CACHED_BYTES
        ):
            self._recent.popleft()

    def _read(self, holder: str, row: int) -> bytes:
        if holder != self._holder:
            self._open(holder)
        group_index = bisect_right(self._starts, row) - 1
        if group_index != self._group or row < self._recent[0][0]:
            self._enter(group_index)
        first_row, contents = next(
            batch for batch in reversed(self._recent) if batch[0] <= row
        )
        while row >= first_row + len(contents):
            first_row = first_row + len(contents)
            contents = next(self._batches)[0]
            self._keep(first_row, contents)
        return contents[row - first_row].as_py()

    def read(self, holder: str, row: int) -> bytes:
        try:
            return self._read(holder, row)
        except STORAGE_ERRORS as error:
            raise ChunkReadError(f"cannot read row {row} of {holder}") from error


class ChunkedBytes:
    """A lazy, sliceable view of a chunked file that loads chunks on demand."""

    def __init__(self):
        self._cells = _ParquetContentReader()
        self._place = None

    def at(self, location: dict) -> "ChunkedBytes":
        """Point this view at the file stored at ``location``."""
        if location != self._place:
            self._place, self._held = location, (None, b"")
            self._chunk_bytes = len(self._chunk(0)) or 1
        return self

    def _chunk(self, number: int) -> bytes:
        if number != self._held[0]:
            extents = self._place["extents"]
            extent = extents[
                bisect_right(extents, number, key=lambda extent: extent["chunk_no"]) - 1
            ]
            row = extent["row"] + number - extent["chunk_no"]
            self._held = number, self._cells.read(extent["holder"], row)
        return self._held[1]

    def __len__(self) -> int:
        return self._place["size_bytes"]

    def __getitem__(self, byte_range: slice) -> bytes:
        (start, stop, _), size = byte_range.indices(len(self)), self._chunk_bytes
        offsets = range(start - start % size, stop, size)
        return b"".join(
            [
                self._chunk(offset // size)[max(start - offset, 0) : stop - offset]
                for offset in offsets
            ]
        )


class _SliceStream(io.RawIOBase):
    def __init__(self, data: ChunkedBytes):
        self._data, self._position = data, 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"cannot seek to {offset}")
        self._position = max(offset + (0, self._position, len(self._data))[whence], 0)
        return self._position

    def read(self, size: int = -1) -> bytes:
        data = self._data[self._position : None if size < 0 else self._position + size]
        self._position += len(data)
        return data


def as_stream(data: bytes | ChunkedBytes) -> BinaryIO:
    """Wrap a file's content in a seekable binary stream."""
    return io.BytesIO(data) if isinstance(data, bytes) else _SliceStream(data)


def flat_map_files(
    files: DataFrame,
    keep: Sequence[str],
    produce: Callable[..., Iterable[tuple]],
    produced: str,
    inputs: Sequence[Column] = (),
    lane: Column | None = None,
) -> DataFrame:
    """Run ``flat_map_rows`` with each file's bytes (None for null content) as the first argument.

    Files with content pointers are repartitioned by Parquet file and split, then read in storage
    order, so row groups without a requested file are never opened. ``lane`` is an additional
    partition key that spreads a large or frequently referenced file across tasks.
    """
    if has_inline_content(files):
        return flat_map_rows(
            files, keep, [F.col("content"), *inputs], produce, produced
        )
    chunked_bytes = ChunkedBytes()
    first_extent = F.col("place.extents")[0]

    def fetch_and_apply(location: dict | None, *values) -> Iterable[tuple]:
        return produce(location and chunked_bytes.at(location), *values)

    # Rows with null content have no location, so hash them to avoid skewing a single partition.
    split_key = F.coalesce(
        first_extent["split"], F.xxhash64(*[name for name in keep if name != "content"])
    )
    extra_keys = [] if lane is None else [lane]
    sorted_df = (
        files.withColumnRenamed("content", "place")
        .repartition(
            get_parallelism(files.sparkSession),
            first_extent["holder"],
            split_key,
            *extra_keys,
        )
        .sortWithinPartitions(first_extent["holder"], first_extent["row"], *extra_keys)
        .withColumnRenamed("place", "content")
    )
    return flat_map_rows(
        sorted_df, keep, [F.col("content"), *inputs], fetch_and_apply, produced
    )


def read_parts(
    files: DataFrame,
    keep: Sequence[str],
    plan: Callable[..., Iterable[tuple]],
    planned: str,
    produce: Callable[..., Iterable[tuple]],
    produced: str,
) -> DataFrame:
    """Split each file into parts with ``plan(bytes)`` and run ``produce(bytes, *part)`` on each.

    Output rows also include the part's columns. With content pointers, each part becomes a row, so
    multiple tasks can read one file in parallel. Inline content is processed in the scan task.
    """
    if has_inline_content(files):

        def plan_and_produce(data: bytes) -> Iterator[tuple]:
            return (
                (*part, *row) for part in plan(data) for row in produce(data, *part)
            )

        return flat_map_files(files, keep, plan_and_produce, f"{planned}, {produced}")
    part_columns = StructType.fromDDL(planned).names
    parts_df = flat_map_files(
        files, list(dict.fromkeys([*keep, "content"])), plan, planned
    )
    inputs = [F.col(name) for name in part_columns]
    return flat_map_files(
        parts_df,
        [*keep, *part_columns],
        produce,
        produced,
        inputs,
        lane=F.struct(*inputs),
    )


def split_bytes(
    data: bytes | ChunkedBytes, chunk_bytes: int = PIECE_BYTES
) -> Iterator[bytes]:
    return (
        data[start : start + chunk_bytes] for start in range(0, len(data), chunk_bytes)
    )


def build_chunk_rows(
    chunks: Iterable[bytes], digests: Collection[str]
) -> Iterator[tuple]:
    """Yield ``chunk_no``, ``content``, ``size_bytes`` and ``digests`` for each chunk of a file."""
    size = 0
    hashers = [hashlib.new(algorithm) for algorithm in digests]
    chunks = iter(chunks)
    with_lookahead = pairwise(chain([next(chunks, b"")], chunks, [None]))
    for chunk_no, (chunk, next_chunk) in enumerate(with_lookahead):
        size += len(chunk)
        for hasher in hashers:
            hasher.update(chunk)
        if next_chunk is None:
            yield chunk_no, chunk, size, *[hasher.hexdigest() for hasher in hashers]
        else:
            yield chunk_no, chunk, None, *[None] * len(hashers)


def files_to_chunks(
    files: DataFrame,
    chunk_bytes: int,
    digests: Sequence[str] = (),
    lane: Column | None = None,
) -> DataFrame:
    """Split files into chunk rows of ``chunk_bytes``, repeating the other columns on each row.

    ``digests`` may include ``sha1`` and ``sha256``. Content is never shuffled, so a file's chunks
    stay contiguous and in order.
    """
    chunk_columns = ["chunk_no", "content", "size_bytes", *digests]
    keep = [name for name in files.columns if name not in (*chunk_columns, "n_chunks")]
    if not has_inline_content(files):

        def rechunk(data: ChunkedBytes) -> Iterator[tuple]:
            return build_chunk_rows(split_bytes(data, chunk_bytes), digests)

        types = ["bigint", "binary", "bigint", *["string"] * len(digests)]
        return flat_map_files(
            files,
            keep,
            rechunk,
            ", ".join(map(" ".join, zip(chunk_columns, types))),
            lane=lane,
        )

    def split_content(content: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(content, start, chunk_bytes)
        )

    file_metadata = {
        algorithm: _SPARK_DIGESTS[algorithm](F.col("content")) for algorithm in digests
    }
    file_metadata["size_bytes"] = F.length("content").cast("long")
    # Passing the content as a lambda argument copies it out of the row once, not once per chunk.
    exploded = F.posexplode(F.transform(F.array("content"), split_content)[0]).alias(
        "chunk_no", "content"
    )
    chunks_df = files.withColumns(file_metadata).select(*keep, *file_metadata, exploded)
    chunk_no = F.col("chunk_no").cast("long")
    is_last = (chunk_no + 1) * chunk_bytes >= F.col("size_bytes")
    last_chunk_metadata = {name: F.when(is_last, F.col(name)) for name in file_metadata}
    return chunks_df.withColumns({"chunk_no": chunk_no, **last_chunk_metadata}).select(
        *keep, *chunk_columns
    )
