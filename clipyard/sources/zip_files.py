"""Validate and extract zip files of any size on shared storage, in parallel across tasks."""

import io
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.formats import zips
from clipyard.formats.headers import NULL_HEADER, read_header
from clipyard.operators.expand import flat_map_rows
from clipyard.runtime import checkpoint, get_parallelism, stage_to_parquet
from clipyard.sources.files import PROBED_FILE_SCHEMA, read_file_header
from clipyard.sources.folder_tree import get_storable_path
from clipyard.sources.manifest_csv import MANIFEST_FILE
from clipyard.sources.mounts import BAD_PATH_ERRORS, Mount

NAME_CLASH = "name_clash"
SLICE_BYTES = 128 << 20
_MAX_IN_MEMORY_BYTES = 8 << 20


@contextmanager
def _opened(mount: Mount, path: str) -> Iterator[ZipFile]:
    """Open a zip. Corruption raises ``zips.CORRUPTION_ERRORS``; storage errors do not, so Spark retries."""
    if not mount.is_file(path):
        raise BadZipFile(f"{path} does not exist")
    with mount.open(path) as file:
        # ``zipfile`` seeks before the start of a very short archive, which Arrow files do not allow.
        yield ZipFile(
            file if file.size() > _MAX_IN_MEMORY_BYTES else io.BytesIO(file.read())
        )


def _has_name_clash(archive: ZipFile, root: str, mount: Mount) -> bool:
    """Check whether a required directory conflicts with a file in the archive or under ``root``."""
    members = zips.get_members_by_name(archive)
    required_dirs = set()
    for name in members:
        while (name := posixpath.dirname(name)) and name not in required_dirs:
            required_dirs.add(name)
    conflicts = (
        dir_name in members or mount.is_file(f"{root}/{dir_name}")
        for dir_name in required_dirs
    )
    return MANIFEST_FILE in required_dirs or any(conflicts)


def check_slices(
    archives: DataFrame, mount: Mount, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Split each ``archive_path`` into slices of entries and return each slice's ``fault``, if any.

    The fault is ``damaged``, or ``name_clash`` if file and directory paths conflict under ``root``.
    Only the central directory is read by a single task. Slices are repartitioned before any entry
    is decompressed.
    """
    n_tasks = get_parallelism(archives.sparkSession)

    def plan_slices(path: str) -> Iterator[tuple[int, int]]:
        try:
            with _opened(mount, path) as archive:
                sizes = [entry.file_size for entry in archive.infolist()]
        except (*zips.CORRUPTION_ERRORS, *BAD_PATH_ERRORS):
            sizes = []
        return zips.plan_splits(sizes, slice_bytes, n_tasks)

    def validate_slice(root: str, path: str, start: int, stop: int) -> list[tuple]:
        try:
            with _opened(mount, path) as archive:
                if start == 0 and _has_name_clash(archive, root, mount):
                    return [(NAME_CLASH,)]
                zips.verify_entries(archive, archive.infolist()[start:stop])
        except (*zips.CORRUPTION_ERRORS, *BAD_PATH_ERRORS):
            return [(zips.DAMAGED,)]
        return [(None,)]

    keys = ["root", "archive_path"]
    # Repartition explicitly: these rows are so small that Spark would put all archives in one task.
    archives_df = archives.repartition(n_tasks, "archive_path")
    slices = flat_map_rows(
        archives_df,
        keys,
        [F.col("archive_path")],
        plan_slices,
        "start bigint, stop bigint",
    )
    repartitioned = slices.repartition(n_tasks, "archive_path", "start")
    input_cols = [F.col(name) for name in slices.columns]
    return checkpoint(
        flat_map_rows(
            repartitioned, slices.columns, input_cols, validate_slice, "fault string"
        )
    )


def _extract_entry(archive: ZipFile, entry: ZipInfo, mount: Mount, path: str) -> tuple:
    """Extract an entry unless ``path`` already exists, and return the header of the file at ``path``.

    For a small, newly written file, the header is parsed from memory to avoid reopening it.
    """
    if entry.file_size > _MAX_IN_MEMORY_BYTES:
        mount.write_new(path, zips.pieces(archive, entry))
    elif mount.write_new(path, [content := b"".join(zips.pieces(archive, entry))]):
        return read_header(content, len(content)) or NULL_HEADER
    return read_file_header(mount, path)


def extract_slices(slices: DataFrame, mount: Mount) -> DataFrame:
    """Extract archives whose slices are all valid; return ``root`` and ``PROBED_FILE_SCHEMA`` per file.

    Each task copies its slice's entries in chunks and reads their headers. Existing files are not
    overwritten. A file that cannot be written is returned with a null ``stored_at``.
    """

    def extract_slice(
        root: str, archive_path: str, start: int, stop: int
    ) -> Iterator[tuple]:
        with _opened(mount, archive_path) as archive:
            slice_entries = set(archive.infolist()[start:stop])
            for name, entry in zips.get_members_by_name(archive).items():
                if entry in slice_entries:
                    path = f"{root}/{name}"
                    stored_at = get_storable_path(root, path)
                    try:
                        header = _extract_entry(archive, entry, mount, stored_at)
                    except BAD_PATH_ERRORS:
                        stored_at, header = None, NULL_HEADER
                    yield path, stored_at, *header

    invalid_slices = slices.filter(F.col("fault").isNotNull())
    valid_slices = slices.join(
        invalid_slices, ["root", "archive_path"], "left_anti"
    ).drop("fault")
    repartitioned = valid_slices.repartition(
        get_parallelism(slices.sparkSession), "archive_path", "start"
    )
    input_cols = [F.col(name) for name in valid_slices.columns]
    return stage_to_parquet(
        flat_map_rows(
            repartitioned, ["root"], input_cols, extract_slice, PROBED_FILE_SCHEMA
        )
    )
