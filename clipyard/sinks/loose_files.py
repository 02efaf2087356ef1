"""Restore files stored in a table, whole or chunked, to the file system."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.runtime import stage_to_parquet
from clipyard.sources.chunks import split_bytes, flat_map_files
from clipyard.sources.folder_tree import get_storable_path
from clipyard.sources.mounts import BAD_PATH_ERRORS, Mount

OK = "ok"
DIFFERS = "differs"
UNWRITABLE = "unwritable"
OUTSIDE_ROOT = "outside_root"


def _is_under_root(root: str | None, path: str | None) -> bool:
    is_normalized = (
        path
        and path[0] == "/"
        and "\0" not in path
        and path == posixpath.normpath(path)
    )
    return bool(is_normalized and root and path.startswith(root.rstrip("/") + "/"))


def _file_content_matches(mount: Mount, path: str, data: bytes) -> bool:
    if not mount.is_file(path):
        return False
    with mount.open(path) as file:
        chunk_matches = (file.read(len(chunk)) == chunk for chunk in split_bytes(data))
        return file.size() == len(data) and all(chunk_matches)


def restore_files(files_df: DataFrame, mount: Mount) -> DataFrame:
    """Write any missing files, and return each file's ``stored_at`` path and ``state``.

    The state is ``ok`` if the destination has the expected content, regardless of who wrote it, so
    task retries and reruns are idempotent. Anything else at the destination is left untouched and
    reported as ``differs``. A path is ``unwritable`` if its folder cannot be created, and
    ``outside_root`` unless it is a normalized absolute path under its ``root``. Content is streamed
    from the table to storage in chunks and is never shuffled.
    """

    def restore_file(data: bytes, root: str | None, path: str | None) -> list[tuple]:
        if not _is_under_root(root, path):
            return [(None, OUTSIDE_ROOT)]
        stored_at = get_storable_path(root, path)
        try:
            is_restored = mount.write_new(
                stored_at, split_bytes(data)
            ) or _file_content_matches(mount, stored_at, data)
        except BAD_PATH_ERRORS:
            return [(None, UNWRITABLE)]
        return [(stored_at, OK if is_restored else DIFFERS)]

    keep_cols = ["root", "path", "size_bytes"]
    input_cols = [F.col("root"), F.col("path")]
    return stage_to_parquet(
        flat_map_files(
            files_df,
            keep_cols,
            restore_file,
            "stored_at string, state string",
            input_cols,
        )
    )
