"""Select and extract zip archives stored as table rows."""

import io
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.formats import zips
from clipyard.formats.headers import HEADER_SCHEMA, LazyFileBytes, read_header
from clipyard.operators.expand import flat_map_rows
from clipyard.operators.joins import anti_join
from clipyard.runtime import (
    FILE_RANGE_BYTES,
    SMALL_ARCHIVE_BYTES,
    get_parallelism,
    stage_to_parquet,
    get_tuning_value,
)
from clipyard.sources.chunks import (
    PIECE_BYTES,
    as_stream,
    build_chunk_rows,
    has_inline_content,
    read_parts,
)

MEMBER_SCHEMA = (
    "member string, status string, chunk_no bigint, content binary, size_bytes bigint, "
    f"sha1 string, sha256 string, {HEADER_SCHEMA}"
)
UNPACKED_SCHEMA = f"archive_path string, root string, path string, {MEMBER_SCHEMA}"

# File metadata that can be computed during decompression.
DIGEST_COLUMNS = ("sha1", "sha256")
METADATA_COLUMNS = (*DIGEST_COLUMNS, "header")

_ARCHIVE_KEY_COLUMNS = ["archive_path", "root", "modified_at"]
_BUFFER_BYTES = 64 << 20
# The bytes are in memory, so an OSError also indicates corrupt data rather than an I/O failure.
_CORRUPTION_ERRORS = (*zips.CORRUPTION_ERRORS, OSError)


class ArchiveMember(NamedTuple):
    member: str
    status: str
    chunk_no: int | None = None
    content: bytes | None = None
    size_bytes: int | None = None
    sha1: str | None = None
    sha256: str | None = None
    format: str | None = None
    sample_rate: int | None = None
    channels: int | None = None
    frames: int | None = None


@dataclass(frozen=True)
class EntryDecompressor:
    """Decompresses zip entries into one row per chunk, or per file if ``chunk_bytes`` is unset."""

    chunk_bytes: int | None = None
    facts: Collection[str] = METADATA_COLUMNS

    def _rows(self, data: bytes, entry: zips.ZipEntry) -> Iterator[ArchiveMember]:
        stream, header = entry.open(as_stream(data)), None
        if entry.file_size <= _BUFFER_BYTES:
            decompressed = stream.read(entry.file_size + 1)
            stream = io.BytesIO(decompressed)
            header = (
                read_header(decompressed, len(decompressed))
                if "header" in self.facts
                else None
            )
        elif "header" in self.facts:
            lazy_bytes = LazyFileBytes(entry.open(as_stream(data)), entry.file_size)
            header = read_header(lazy_bytes, entry.file_size)

        algorithms = [name for name in DIGEST_COLUMNS if name in self.facts]
        chunks = iter(partial(stream.read, self.chunk_bytes or PIECE_BYTES), b"")
        for chunk_no, chunk, size, *digests in build_chunk_rows(chunks, algorithms):
            chunk_fields = (chunk_no, chunk) if self.chunk_bytes else (None, None)
            if entry.member and size is not None:
                metadata = dict(zip(algorithms, digests)) | (
                    header._asdict() if header else {}
                )
                yield ArchiveMember(
                    entry.member, zips.OK, *chunk_fields, size, **metadata
                )
            elif entry.member and self.chunk_bytes:
                yield ArchiveMember(entry.member, zips.OK, *chunk_fields)

    def whole(self, content: bytes) -> Iterator[ArchiveMember]:
        """Yield the rows of a small archive, only after every entry has passed its CRC check.

        An archive too large to buffer is decompressed twice: to validate it, then to emit rows.
        """
        try:
            entries = list(zips.iter_entries(as_stream(content)))
            rows = (row for entry in entries for row in self._rows(content, entry))
            if (
                self.chunk_bytes
                and sum(entry.file_size for entry in entries) > _BUFFER_BYTES
            ):
                for entry in entries:
                    list(EntryDecompressor(facts=())._rows(content, entry))
            else:
                rows = list(rows)
        except _CORRUPTION_ERRORS:
            yield ArchiveMember("", zips.DAMAGED)
        else:
            has_files = any(entry.member for entry in entries)
            yield from rows if has_files else [ArchiveMember("", zips.NO_FILES)]

    def one_entry(
        self, status: str, compressed: bytes, *entry_fields
    ) -> Iterator[ArchiveMember]:
        """Decompress one ``_read_zip_entries`` record, ending with a ``damaged`` row if corrupt."""
        try:
            if status == zips.OK:
                yield from self._rows(compressed, zips.ZipEntry(*entry_fields))
        except _CORRUPTION_ERRORS:
            status = zips.DAMAGED
        if status != zips.OK:
            yield ArchiveMember("", status)

    def one_run(
        self, data: bytes, start: int, stop: int, has_files: bool
    ) -> Iterator[ArchiveMember]:
        """Like ``one_entry``, but for the entries from ``start`` to ``stop`` of a full archive."""
        try:
            for entry in zips.iter_entries(as_stream(data), slice(start, stop)):
                yield from self._rows(data, entry)
            if not (start or has_files):
                yield ArchiveMember("", zips.NO_FILES)
        except _CORRUPTION_ERRORS:
            yield ArchiveMember("", zips.DAMAGED)


def filter_zip_files(archives_df: DataFrame) -> DataFrame:
    """Keep completed downloads: paths ending in exactly ``.zip``, which excludes ``.zip.tmp``."""
    return archives_df.filter(F.col("path").endswith(".zip"))


def get_latest_zips(archives_df: DataFrame) -> DataFrame:
    """Return each root's ``n_zips`` and the ``archive_path`` and ``modified_at`` of its latest zip.

    Ties go to the greatest path. Archive content is not read.
    """
    return (
        filter_zip_files(archives_df)
        .groupBy("root")
        .agg(
            F.max(F.struct("modified_at", "path")).alias("zip"),
            F.count("*").alias("n_zips"),
        )
        .select(
            "root", F.col("zip.path").alias("archive_path"), "zip.modified_at", "n_zips"
        )
    )


def _read_zip_entries(content: bytes) -> Iterator[tuple]:
    """Yield each entry's status, compressed bytes and ``zips.ENTRY_SCHEMA`` fields.

    A final status row is added if the archive is damaged or contains no files.
    """
    status = zips.NO_FILES
    try:
        for entry in zips.iter_entries(as_stream(content)):
            status = zips.OK if entry.member else status
            compressed = content[entry.start : entry.start + entry.length]
            yield zips.OK, compressed, *entry._replace(start=0, length=len(compressed))
    except _CORRUPTION_ERRORS:
        status = zips.DAMAGED
    if status != zips.OK:
        yield status, None, *[None] * len(zips.ZipEntry._fields)


def _decompress_by_entry(
    archives_df: DataFrame, decompressor: EntryDecompressor
) -> DataFrame:
    """Split inline archives into compressed entries, then repartition and decompress them."""
    entry_schema = f"status string, packed binary, {zips.ENTRY_SCHEMA}"
    entries_df = flat_map_rows(
        archives_df,
        _ARCHIVE_KEY_COLUMNS,
        [F.col("content")],
        _read_zip_entries,
        entry_schema,
    )
    repartitioned_df = entries_df.repartition(
        get_parallelism(archives_df.sparkSession), "archive_path", "member", "crc"
    )
    inputs = [F.col(name) for name in ("status", "packed", *zips.ZipEntry._fields)]
    return flat_map_rows(
        repartitioned_df,
        _ARCHIVE_KEY_COLUMNS,
        inputs,
        decompressor.one_entry,
        MEMBER_SCHEMA,
    )


def _decompress_by_entry_range(
    archives_df: DataFrame, decompressor: EntryDecompressor
) -> DataFrame:
    """Decompress chunked archives by entry range. Each task fetches the bytes for its own range."""
    spark = archives_df.sparkSession
    range_bytes = get_tuning_value(spark, FILE_RANGE_BYTES)
    n_tasks = get_parallelism(spark)

    def plan_ranges(data: bytes) -> list[tuple]:
        try:
            archive = ZipFile(as_stream(data))
        except _CORRUPTION_ERRORS:
            return [(0, 0, False)]
        sizes = [info.file_size for info in archive.infolist()]
        members = zips.get_members_by_name(archive)
        return [
            (*entry_range, bool(members))
            for entry_range in zips.plan_splits(sizes, range_bytes, n_tasks)
        ]

    range_schema = "start bigint, stop bigint, has_files boolean"
    return read_parts(
        archives_df,
        _ARCHIVE_KEY_COLUMNS,
        plan_ranges,
        range_schema,
        decompressor.one_run,
        MEMBER_SCHEMA,
    )


def _collapse_damaged_archives(members_df: DataFrame) -> DataFrame:
    """Stage all decompressed rows, then reduce each archive with a corrupt entry to a single row."""
    staged_df = stage_to_parquet(members_df)
    damaged_df = (
        staged_df.filter(is_damaged())
        .select(*_ARCHIVE_KEY_COLUMNS, "member", "status")
        .distinct()
    )
    valid_df = anti_join(staged_df, damaged_df, ["archive_path"])
    return valid_df.unionByName(damaged_df, allowMissingColumns=True)


def unpack_archives(
    archives_df: DataFrame,
    chunk_bytes: int | None = None,
    facts: Collection[str] = METADATA_COLUMNS,
) -> DataFrame:
    """Extract archives into rows with status ``ok`` for each file, with paths under their root.

    With ``chunk_bytes``, each file yields one row per chunk, and the last carries its size, digests
    and audio header. Otherwise only that last row is emitted, and no content leaves the Python
    worker. A ``damaged`` or ``no_files`` archive yields one row with that status and a null path.

    Small archives are extracted in the scan task; large ones are split across tasks. Spark cannot
    prune columns computed in a Python worker, so callers list the metadata they need in ``facts``.
    """
    renamed_df = archives_df.withColumnRenamed("path", "archive_path")
    decompressor = EntryDecompressor(chunk_bytes, facts)
    is_small = F.col("size_bytes") <= get_tuning_value(
        archives_df.sparkSession, SMALL_ARCHIVE_BYTES
    )
    if has_inline_content(archives_df):
        small_df = renamed_df.filter(is_small)
        large_df = renamed_df.filter(~is_small)
        members_df = flat_map_rows(
            small_df,
            _ARCHIVE_KEY_COLUMNS,
            [F.col("content")],
            decompressor.whole,
            MEMBER_SCHEMA,
        )
        if not large_df.isEmpty():
            members_df = members_df.unionByName(
                _collapse_damaged_archives(_decompress_by_entry(large_df, decompressor))
            )
    else:
        members_df = _collapse_damaged_archives(
            _decompress_by_entry_range(renamed_df, decompressor).select(
                *_ARCHIVE_KEY_COLUMNS, *ArchiveMember._fields
            )
        )
    return members_df.withColumn(
        "path", F.when(is_file(), F.concat_ws("/", "root", "member"))
    )


def is_file() -> Column:
    return F.col("status") == zips.OK


def is_damaged() -> Column:
    return F.col("status") == zips.DAMAGED


def build_damage_report(unpacked_df: DataFrame) -> DataFrame:
    """Return a quarantine record for each damaged archive."""
    reason = F.col("status").alias("reason")
    return unpacked_df.filter(is_damaged()).select("root", "archive_path", reason)
