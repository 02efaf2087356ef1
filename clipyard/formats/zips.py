"""Read zip archive members, sanitizing their names to prevent path traversal."""

import lzma
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from zipfile import ZIP_BZIP2, BadZipFile, ZipExtFile, ZipFile, ZipInfo

OK = "ok"
DAMAGED = "damaged"
NO_FILES = "no_files"

# Exceptions that the standard library raises for corrupt, encrypted or unsupported archives.
CORRUPTION_ERRORS = (
    BadZipFile,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

_PIECE_BYTES = 1 << 20
_MAX_SPLITS_PER_TASK = 4
# A local header ends with the lengths of the name and the extra field that follow it.
_LOCAL_HEADER_FORMAT = "<26xHH"

ENTRY_SCHEMA = "member string, method int, crc bigint, file_size bigint, start bigint, length bigint"


class ZipEntry(NamedTuple):
    """A central directory record, with the offset and length of its compressed data.

    ``member`` is None for an entry that is not extracted to a file, but it must still pass its
    CRC check.
    """

    member: str | None
    method: int
    crc: int
    file_size: int
    start: int
    length: int

    def open(self, file: BinaryIO) -> ZipExtFile:
        """Open the decompressed stream. Reading it to the end raises if the data is corrupt."""
        info = ZipInfo()
        info.compress_type, info.compress_size = self.method, self.length
        info.CRC, info.file_size = self.crc, self.file_size
        file.seek(self.start)
        return ZipExtFile(file, "rb", info)


def get_members_by_name(archive: ZipFile) -> dict[str, ZipInfo]:
    """Map each sanitized file name to its entry, keeping the last entry for duplicate names."""
    members = {}
    for entry in archive.infolist():
        parts = [
            part for part in entry.filename.split("/") if part not in ("", ".", "..")
        ]
        if parts and not entry.is_dir():
            members["/".join(parts)] = entry
    return members


def pieces(archive: ZipFile, entry: ZipInfo) -> Iterator[bytes]:
    """Yield an entry's bytes in chunks. Raises if it is truncated or fails its CRC check."""
    try:
        with archive.open(entry) as stream:
            yield from iter(partial(stream.read, _PIECE_BYTES), b"")
    except OSError as error:
        # Only the bzip2 decompressor raises OSError for corrupt data; otherwise it is an I/O error.
        if entry.compress_type != ZIP_BZIP2:
            raise
        raise BadZipFile(f"{entry.filename} cannot be expanded") from error


def verify_entries(archive: ZipFile, entries: Iterable[ZipInfo]) -> None:
    """Decompress entries in chunks and discard the output, raising if any entry is corrupt."""
    for entry in entries:
        for _ in pieces(archive, entry):
            continue


def iter_entries(
    file: BinaryIO, entry_slice: slice = slice(None)
) -> Iterator[ZipEntry]:
    """Yield an archive's entries without decompressing them. Raises if its structure is corrupt."""
    archive = ZipFile(file)
    member_names = {info: name for name, info in get_members_by_name(archive).items()}
    for info in archive.infolist()[entry_slice]:
        # Opening validates the local header and rejects encrypted or overlapping entries.
        archive.open(info).close()
        file.seek(info.header_offset)
        skip_bytes = sum(
            struct.unpack(
                _LOCAL_HEADER_FORMAT, file.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
            )
        )
        metadata = info.compress_type, info.CRC, min(info.file_size, 2**62)
        yield ZipEntry(
            member_names.get(info),
            *metadata,
            file.tell() + skip_bytes,
            info.compress_size,
        )


def plan_splits(
    sizes: list[int], split_bytes: int, n_tasks: int
) -> Iterator[tuple[int, int]]:
    """Group entries by size into ``(start, stop)`` index ranges. Always yields at least one split.

    Each split rereads the central directory. To avoid quadratic work on a very large archive,
    splits grow beyond ``split_bytes`` once there are ``_MAX_SPLITS_PER_TASK`` for every task.
    """
    target_bytes = max(split_bytes, sum(sizes) / (_MAX_SPLITS_PER_TASK * n_tasks))
    start = current_bytes = 0
    for index, size in enumerate(sizes):
        if current_bytes >= target_bytes:
            yield start, index
            start, current_bytes = index, 0
        current_bytes += size
    yield start, len(sizes)
