"""Open, list and write files on shared storage from within Spark tasks.

File names are arbitrary bytes, but Spark strings are Unicode. Bytes that are not valid UTF-8 are
therefore escaped as the private-use characters U+10FE80 to U+10FEFF. The escaping is reversible, so
such a file can be listed in a manifest and reopened using the listed path.
"""

import errno
import hashlib
import io
import os
import posixpath
import re
import secrets
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from functools import partial
from stat import S_ISDIR, S_ISLNK, S_ISREG
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

from pyarrow import ArrowException, NativeFile, fs


class BadPathError(OSError):
    """Raised when a path is too long or contains a symlink loop."""


# Non-retryable errors specific to one path. Any other error propagates so that Spark retries it.
BAD_PATH_ERRORS = (
    BadPathError,
    FileExistsError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)
# Errors that Arrow raises when a storage backend fails or is unsupported.
STORAGE_ERRORS = (OSError, ArrowException)

# Reasons for skipping an entry in a directory listing.
FOLDER_LINK = "folder_link"
NOT_A_FILE = "not_a_file"
_PERMANENT_ERRORS = {
    errno.EACCES: "unreadable",
    errno.EPERM: "unreadable",
    errno.ELOOP: "link_loop",
    errno.ENAMETOOLONG: "path_too_long",
    errno.ENOENT: "broken_link",
    errno.ENOTDIR: "broken_link",
}

_PIECE_BYTES = 1 << 20
_ESCAPE_BASE = 0x10FE00
_NEEDS_ESCAPE_PATTERN = re.compile(r"[\udc80-\udcff\U0010fe80-\U0010feff]")
_ESCAPE_TO_SURROGATE = {
    _ESCAPE_BASE + byte: 0xDC00 + byte for byte in range(0x80, 0x100)
}


def escape_file_name(name: bytes) -> str:
    """Decode a file name to valid Unicode, escaping bytes so that distinct names never collide."""
    if name.isascii():
        return name.decode()

    def escape_match(match: re.Match) -> str:
        return "".join(
            chr(_ESCAPE_BASE + byte)
            for byte in match[0].encode(errors="surrogateescape")
        )

    return _NEEDS_ESCAPE_PATTERN.sub(
        escape_match, name.decode(errors="surrogateescape")
    )


def path_to_bytes(path: str) -> bytes:
    unescaped = path if path.isascii() else path.translate(_ESCAPE_TO_SURROGATE)
    return unescaped.encode(errors="surrogateescape")


@contextmanager
def _translate_path_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        if error.errno in (errno.ELOOP, errno.ENAMETOOLONG):
            raise BadPathError(*error.args) from error
        raise


class DirectoryEntry(NamedTuple):
    """A direct child of a directory: a file, a subdirectory, or an entry with an ``error``."""

    path: str
    is_file: bool = False
    size_bytes: int | None = None
    modified_at: datetime | None = None
    error: str | None = None


def _make_error_entry(path: str, error: OSError) -> DirectoryEntry:
    if error.errno not in _PERMANENT_ERRORS:
        raise error
    return DirectoryEntry(path, error=_PERMANENT_ERRORS[error.errno])


def _get_local_file_type(location: bytes) -> fs.FileType:
    """Return the file type, or ``Unknown`` if the entry exists but is not a file or directory."""
    is_link = False
    try:
        mode = os.stat(location, follow_symlinks=False).st_mode
        if is_link := S_ISLNK(mode):
            mode = os.stat(location).st_mode
    except OSError as error:
        if error.errno not in _PERMANENT_ERRORS:
            raise
        return fs.FileType.Unknown if is_link else fs.FileType.NotFound
    if S_ISREG(mode):
        return fs.FileType.File
    return fs.FileType.Directory if S_ISDIR(mode) else fs.FileType.Unknown


def _stat_local_entry(path: str, location: bytes) -> DirectoryEntry:
    try:
        file_stat = os.stat(location)
    except OSError as error:
        return _make_error_entry(path, error)
    if S_ISDIR(file_stat.st_mode):
        return DirectoryEntry(
            path, error=FOLDER_LINK if os.path.islink(location) else None
        )
    if not S_ISREG(file_stat.st_mode):
        return DirectoryEntry(path, error=NOT_A_FILE)
    with suppress(OverflowError, ValueError):
        return DirectoryEntry(
            path,
            True,
            file_stat.st_size,
            datetime.fromtimestamp(file_stat.st_mtime, UTC),
        )
    return DirectoryEntry(path, True, file_stat.st_size)


def _open_for_write(
    filesystem: fs.FileSystem, location: bytes | str
) -> BinaryIO | NativeFile:
    """Open a file for writing. A local parent directory is created only if the first open fails."""
    if isinstance(location, str):
        filesystem.create_dir(posixpath.dirname(location))
        return filesystem.open_output_stream(location, compression=None)
    try:
        return open(location, "wb", io.DEFAULT_BUFFER_SIZE)
    except FileNotFoundError:
        parent_dir = posixpath.dirname(location)
    try:
        os.mkdir(parent_dir)
    except (FileExistsError, FileNotFoundError):
        filesystem.create_dir(parent_dir)
    return open(location, "wb", io.DEFAULT_BUFFER_SIZE)


class Mount:
    """Maps the absolute paths used in manifests to a directory shared by all executors.

    ``base_dir`` maps to ``url``. A path outside ``base_dir`` is appended to ``url`` in full, so
    all reads and writes stay under ``url``. Defaults to the executors' local filesystem.
    """

    def __init__(self, url: str = "file:/", base_dir: str = "/"):
        self.url, self.base_dir = url, base_dir
        self._opened: tuple[fs.FileSystem, str] | None = None

    def _locate(self, path: str) -> tuple[fs.FileSystem, bytes | str]:
        """Resolve ``path`` to a filesystem and a location: ``bytes`` if local, otherwise ``str``."""
        if self._opened is None:
            scheme, _, location = self.url.partition(":")
            if scheme == "file":
                self._opened = fs.LocalFileSystem(), "/" + location.lstrip("/")
            else:
                arrow_scheme = "s3" if scheme == "s3a" else scheme
                self._opened = fs.FileSystem.from_uri(
                    f"{arrow_scheme}:{quote(location, '/:@')}"
                )
        filesystem, root_dir = self._opened
        relative_path = f"{path}/".removeprefix(self.base_dir.rstrip("/") + "/").strip(
            "/"
        )
        location = (
            f"{root_dir.rstrip('/')}/{relative_path}" if root_dir else relative_path
        )
        return filesystem, (
            path_to_bytes(location)
            if isinstance(filesystem, fs.LocalFileSystem)
            else location
        )

    def _kind(self, path: str) -> fs.FileType:
        filesystem, location = self._locate(path)
        if "\0" in path:
            return fs.FileType.NotFound
        if isinstance(location, bytes):
            return _get_local_file_type(location)
        with suppress(*BAD_PATH_ERRORS):
            return filesystem.get_file_info(location).type
        return fs.FileType.NotFound

    def exists(self, path: str) -> bool:
        return self._kind(path) != fs.FileType.NotFound

    def is_file(self, path: str) -> bool:
        return self._kind(path) == fs.FileType.File

    def describe(self, path: str) -> DirectoryEntry:
        """Return the current metadata of ``path``, as a directory listing would report it."""
        filesystem, location = self._locate(path)
        if isinstance(location, bytes):
            return _stat_local_entry(path, location)
        info = filesystem.get_file_info(location)
        return DirectoryEntry(path, info.is_file, info.size, info.mtime)

    def open(self, path: str) -> NativeFile:
        filesystem, location = self._locate(path)
        with _translate_path_errors():
            return filesystem.open_input_file(location)

    def pieces(self, path: str, offset: int = 0) -> Iterator[bytes]:
        with self.open(path) as file:
            file.seek(offset)
            yield from iter(partial(file.read, _PIECE_BYTES), b"")

    def children(self, path: str) -> Iterator[DirectoryEntry]:
        """Yield a directory's entries, or the directory itself with an error if it cannot be opened.

        Directory symlinks are not followed. Local listings are streamed, not loaded into memory.
        """
        filesystem, location = self._locate(path)
        try:
            if isinstance(location, bytes):
                prefix = posixpath.join(path, "")
                with os.scandir(location) as entries:
                    for entry in entries:
                        yield _stat_local_entry(
                            prefix + escape_file_name(entry.name), entry.path
                        )
            elif self._kind(path) == fs.FileType.Directory:
                for info in filesystem.get_file_info(fs.FileSelector(location)):
                    child_path = posixpath.join(path, info.base_name)
                    yield DirectoryEntry(
                        child_path, info.is_file, info.size, info.mtime
                    )
        except (FileNotFoundError, NotADirectoryError):
            return
        except OSError as error:
            yield _make_error_entry(path, error)

    def _write_beside(self, path: str, chunks: Iterable[bytes]) -> str:
        """Write to a hidden temp file, so that a lost executor leaves no partial file at ``path``."""
        temp_path = f"{path.rpartition('/')[0]}/.{secrets.token_hex(16)}.part"
        with _translate_path_errors(), _open_for_write(
            *self._locate(temp_path)
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return temp_path

    def _finish(self, temp_path: str, path: str) -> None:
        filesystem, location = self._locate(temp_path)
        move = os.replace if isinstance(location, bytes) else filesystem.move
        with _translate_path_errors():
            move(location, self._locate(path)[1])

    def _digest(self, path: str) -> str:
        digest = hashlib.sha256()
        for chunk in self.pieces(path):
            digest.update(chunk)
        return digest.hexdigest()

    def write_new(self, path: str, chunks: Iterable[bytes]) -> bool:
        """Write a file unless it already exists, and return whether it was written."""
        if self.exists(path):
            return False
        self._finish(self._write_beside(path, chunks), path)
        return True

    def write_version(self, path: str, chunks: Iterable[bytes]) -> None:
        """Replace a file atomically, backing up the old content as ``<path>.<digest>.old`` if it differs."""
        if self.exists(path) and not self.is_file(path):
            raise FileExistsError(path)
        temp_path = self._write_beside(path, chunks)
        if self.exists(path) and (old_digest := self._digest(path)) != self._digest(
            temp_path
        ):
            self.write_new(f"{path}.{old_digest[:16]}.old", self.pieces(path))
        self._finish(temp_path, path)


LOCAL_MOUNT = Mount()


def open_scanned_file(file_path: str) -> NativeFile:
    """Open a file given its percent-encoded ``_metadata.file_path`` value from Spark."""
    parent_url, name = posixpath.split(unquote(file_path))
    return Mount(parent_url).open(f"/{name}")
