"""Incremental snapshots of corpus folders, stored as a table that every file operator can read.

Folders are edited manually, but a manifest is only valid for the files it was built from. A
*snapshot* is a metadata-only catalog of the files under a set of roots at a point in time. File
contents are stored in ``snapshot_chunks`` once per file version, so a snapshot only needs to list
the folders and copy the changed files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.runtime import stage_to_parquet, run_concurrently
from clipyard.schemas import FILE_CHUNKS_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.output import Output
from clipyard.sources import chunks
from clipyard.sources.files import (
    FolderStore,
    get_skipped_entries,
    filter_valid_entries,
)
from clipyard.sources.loose_chunks import read_chunks
from clipyard.sources.mounts import LOCAL_MOUNT, Mount

ADDED = "added"
CHANGED = "changed"
UNCHANGED = "unchanged"
REMOVED = "removed"
SKIPPED = "skipped"

# ``held_in`` references the ``snapshot_chunks`` commit that stores the file's contents.
_CATALOG_SCHEMA = (
    "path string, root string, size_bytes bigint, modified_at timestamp, held_in string"
)
_VERSION_COLUMNS = ["path", "size_bytes", "modified_at"]


def _deduplicate_by_path(listing_df: DataFrame) -> DataFrame:
    """Keep one row per path, assigning a file under nested roots to the innermost root."""
    innermost = F.max_by(F.struct(*listing_df.columns), F.length("root")).alias("file")
    return listing_df.groupBy("path").agg(innermost).select("file.*")


def _change_type() -> Column:
    return (
        F.when(F.col("stored_at").isNull(), REMOVED)
        .when(F.col("held_in").isNull(), SKIPPED)
        .when(F.col("was_held_in").isNull(), ADDED)
        .when(F.col("was_held_in") != F.col("held_in"), CHANGED)
        .otherwise(UNCHANGED)
    )


class SnapshotStore:
    """Reads and writes the snapshots of one output folder, numbered from 1."""

    def __init__(self, output: Output):
        self._output = output
        options = chunks.CHUNK_TABLE_OPTIONS
        self._chunks = output.table(
            "snapshot_chunks", FILE_CHUNKS_SCHEMA, options=options
        )
        self._catalogs = output.table("snapshots", _CATALOG_SCHEMA)

    def count(self) -> int:
        return len(self._catalogs.commits())

    def _pack(self, files_df: DataFrame, mount: Mount, chunk_bytes: int) -> DataFrame:
        """Store the files with a null ``held_in``, and set it for those that were fully read."""
        self._chunks.append(
            read_chunks(files_df.filter(F.isnull("held_in")), mount, chunk_bytes)
        )
        complete_df = chunks.chunks_to_files(self._chunks.history(1)).select(
            "path", "commit"
        )
        joined_df = files_df.join(complete_df, "path", "left")
        return stage_to_parquet(
            joined_df.withColumn("held_in", F.coalesce("held_in", "commit"))
        )

    def take(
        self,
        roots_df: DataFrame,
        settings: Settings = DEFAULTS,
        mount: Mount = LOCAL_MOUNT,
    ) -> DataFrame:
        """Snapshot the files under each ``root`` and return each ``path`` with its ``change``.

        A file whose size and modification time match the previous snapshot is ``unchanged`` and is
        not opened. Other files are ``added``, ``changed`` or ``removed``. A file that cannot be
        opened, or is modified while being read, is ``skipped``: it is excluded and retried by the
        next snapshot. These files and all entries skipped during listing are written to
        ``quarantine/entries``. The catalog is written last, so a failed run creates no snapshot.
        """
        previous_df = self._catalogs.latest()
        entries_df = FolderStore(mount, settings.base_dir).walk(roots_df)
        listing_df = _deduplicate_by_path(filter_valid_entries(entries_df))
        matched_df = stage_to_parquet(
            listing_df.join(previous_df.drop("root"), _VERSION_COLUMNS, "left")
        )
        files_df = self._pack(matched_df, mount, settings.chunk_bytes)

        is_stored = F.col("held_in").isNotNull()
        skipped_df = files_df.filter(~is_stored).select(
            "root", "path", F.lit(SKIPPED).alias("reason")
        )
        previous_commits_df = previous_df.select(
            "path", F.col("held_in").alias("was_held_in")
        )
        diff_df = files_df.join(previous_commits_df, "path", "full").select(
            "path", _change_type().alias("change")
        )
        changes_df, _ = run_concurrently(
            self._output.spark,
            lambda: stage_to_parquet(diff_df),
            lambda: self._output.quarantine(
                "entries", get_skipped_entries(entries_df).union(skipped_df)
            ),
        )
        self._catalogs.append(files_df.filter(is_stored))
        return changes_df

    def files(self, number: int | None = None) -> DataFrame:
        """Return the files of a snapshot (default: latest), with storage locations as ``content``.

        Raises ``FileNotFoundError`` if the snapshot does not exist.
        """
        commits = self._catalogs.commits()
        number = len(commits) if number is None else number
        if not 1 <= number <= len(commits):
            raise FileNotFoundError(
                f"{self._output.folder} has {len(commits)} snapshots"
            )
        catalog_df = self._catalogs.scan([commits[number - 1]])
        join_keys = ["path", "commit"]
        requested_df = catalog_df.select(
            "path", F.col("held_in").alias("commit"), "root"
        )
        versions_df = chunks.locate(self._chunks.history(), join_keys).drop(
            "root", "file_name"
        )
        return versions_df.join(requested_df, join_keys).drop("commit")
