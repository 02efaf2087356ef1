"""Storage backends for audio files: individual files on shared storage, or rows in a table.

Files on shared storage are listed, probed, decoded and written by path inside tasks. They are read
incrementally, so they can be any size, and their bytes never pass through the JVM on read.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipyard.formats import wav
from clipyard.formats.headers import (
    HEADER_SCHEMA,
    NULL_HEADER,
    LazyFileBytes,
    read_header,
)
from clipyard.functions import paths
from clipyard.operators.expand import flat_map_rows
from clipyard.operators.flac import audit_flac
from clipyard.operators.joins import salted_join, prefilter
from clipyard.operators.lossy import audit_lossy
from clipyard.runtime import (
    WALK_ENTRIES,
    get_parallelism,
    stage_to_parquet,
    get_tuning_value,
)
from clipyard.sources.chunks import flat_map_files, read_parts
from clipyard.sources.folder_tree import ENTRY_SCHEMA, TreeWalker, get_storable_path
from clipyard.sources.mounts import BAD_PATH_ERRORS, Mount

PROBED_FILE_SCHEMA = f"path string, stored_at string, {HEADER_SCHEMA}"
_FILE_METADATA_SCHEMA = (
    "found boolean, file_rate bigint, frames bigint, decoded boolean"
)


def read_file_header(mount: Mount, path: str) -> tuple:
    """Read a file's audio header, returning nulls if it is missing or is not readable audio."""
    if mount.is_file(path):
        with suppress(*BAD_PATH_ERRORS), mount.open(path) as file:
            return (
                read_header(LazyFileBytes(file, file.size()), file.size())
                or NULL_HEADER
            )
    return NULL_HEADER


def _probe_content(data: bytes | LazyFileBytes) -> list[tuple]:
    """Extract the file metadata needed for an audit. WAV files are fully decoded to verify them."""
    header = read_header(data, len(data))
    if not header:
        return [(True, None, None, False)]
    n_decoded = sum(map(len, wav.decode(data))) if header.format == "wav" else 0
    return [(True, header.sample_rate, header.frames, n_decoded > 0)]


def _read_manifest_entry(
    tree: TreeWalker, produce: Callable, root: str, path: str | None, *part
):
    """Apply ``produce`` to the file at a manifest path. Yield nothing if it cannot be opened."""
    if stored_at := path and tree.stored_at(root, path):
        with suppress(*BAD_PATH_ERRORS), tree.mount.open(stored_at) as file:
            yield from produce(LazyFileBytes(file, file.size()), *part)


def _probe_path(tree: TreeWalker, root: str, path: str | None) -> list[tuple]:
    return list(_read_manifest_entry(tree, _probe_content, root, path)) or [
        (None, None, None, False)
    ]


def _check_blocks(files_df: DataFrame, read_parts_fn: Callable) -> DataFrame:
    flac_df, lossy_df = (
        audit(files_df, "file_path", read_parts_fn)
        for audit in (audit_flac, audit_lossy)
    )
    readable_df = flac_df.dropna(subset="frames").unionByName(
        lossy_df, allowMissingColumns=True
    )
    return readable_df.select("file_path", "verdict")


def fetch_contents(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``content`` once per referenced file. May include other files."""
    referenced_paths_df = manifest_df.select(F.col("file_path").alias("path")).dropna()
    return prefilter(
        files_df.select("path", "content"), referenced_paths_df, "path"
    ).toDF("file_path", "content")


class TableStore:
    """Files stored in tables, whole or chunked. ``path`` must be unique across all tables."""

    def __init__(self, *tables: DataFrame):
        self._tables = tables

    def inspect(self, manifest_df: DataFrame) -> DataFrame:
        """Add metadata for each ``file_path``. Each file is decoded once and never shuffled."""
        metadata_dfs = [
            flat_map_files(
                fetch_contents(files_df, manifest_df),
                ["file_path"],
                _probe_content,
                _FILE_METADATA_SCHEMA,
            )
            for files_df in self._tables
        ]
        return salted_join(
            manifest_df,
            reduce(DataFrame.union, metadata_dfs),
            ["file_path"],
            spread_by="row_id",
        )

    def check_blocks(self, manifest_df: DataFrame) -> DataFrame:
        """Return a ``verdict`` per compressed ``file_path`` referenced. May include other files."""
        audit_dfs = [
            _check_blocks(fetch_contents(files_df, manifest_df), read_parts)
            for files_df in self._tables
        ]
        return reduce(DataFrame.union, audit_dfs)


@dataclass(frozen=True)
class FolderStore:
    """Files stored under corpus root directories, with manifest paths relative to ``base_dir``.

    Path rows are tiny but each costs a storage request, so they are explicitly repartitioned
    rather than coalesced by size.
    """

    mount: Mount
    base_dir: str = "/"

    @property
    def _walker(self) -> TreeWalker:
        return TreeWalker(self.mount, self.base_dir)

    def walk(self, roots_df: DataFrame) -> DataFrame:
        """Recursively list every root in ``roots_df``, as the ``folder_tree`` source does for one.

        Each task traverses a directory to any depth. If it exhausts its listing budget, it returns
        the unvisited directories, which are repartitioned for another pass with a larger budget.
        The number of passes is thus logarithmic in the tree's size and independent of its depth.
        """
        spark = roots_df.sparkSession
        walker = self._walker

        def walk_subtree(root: str, directory: str, budget: int) -> Iterator[tuple]:
            pending_dirs = deque([directory])
            yield from (
                (*entry, False) for entry in walker.walk(root, pending_dirs, budget)
            )
            yield from ((path, None, None, None, None, True) for path in pending_dirs)

        root = F.col("root")
        path = F.col("path")
        is_unopened = F.col("is_unopened")
        pending_df = roots_df.select(root, root.alias("path")).distinct()
        pass_results = []
        while not pass_results or not pending_df.isEmpty():
            inputs = [
                root,
                path,
                F.lit(get_tuning_value(spark, WALK_ENTRIES) * 8 ** len(pass_results)),
            ]
            repartitioned_df = pending_df.repartition(get_parallelism(spark), path)
            entries_df = stage_to_parquet(
                flat_map_rows(
                    repartitioned_df,
                    ["root"],
                    inputs,
                    walk_subtree,
                    f"{ENTRY_SCHEMA}, is_unopened boolean",
                )
            )
            pass_results.append(entries_df.filter(~is_unopened).drop(is_unopened))
            pending_df = entries_df.filter(is_unopened).select(root, path)
        return reduce(DataFrame.union, pass_results)

    def scan(self, roots_df: DataFrame) -> DataFrame:
        """List every file under each ``root`` with its ``path``, size, mtime and ``stored_at``."""
        return filter_valid_entries(self.walk(roots_df))

    def probe(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed audio files' headers into ``root`` and ``PROBED_FILE_SCHEMA`` columns."""
        mount = self.mount

        def probe_header(path: str) -> list[tuple]:
            return [read_file_header(mount, path)]

        audio_files_df = listing_df.filter(paths.is_audio_file(F.col("path")))
        repartitioned_df = audio_files_df.repartition(
            get_parallelism(listing_df.sparkSession), "path"
        )
        return flat_map_rows(
            repartitioned_df,
            ["root", "path", "stored_at"],
            [F.col("stored_at")],
            probe_header,
            HEADER_SCHEMA,
        )

    def inspect(self, manifest_df: DataFrame) -> DataFrame:
        """Add metadata for each ``file_path``. Rows must also include their manifest's ``root``."""
        probe_file = partial(_probe_path, self._walker)
        repartitioned_df = manifest_df.repartition(
            get_parallelism(manifest_df.sparkSession), "root", "row_id"
        )
        return flat_map_rows(
            repartitioned_df,
            manifest_df.columns,
            [F.col("root"), F.col("file_path")],
            probe_file,
            _FILE_METADATA_SCHEMA,
        )

    def read_parts(
        self,
        files: DataFrame,
        keep: Sequence[str],
        plan: Callable[..., Iterable[tuple]],
        planned: str,
        produce: Callable[..., Iterable[tuple]],
        produced: str,
    ) -> DataFrame:
        """Like ``chunks.read_parts``, but for files identified by ``root`` and ``file_path``."""

        def run_stage(
            df: DataFrame, keep_columns: list[str], func: Callable, schema: str
        ) -> DataFrame:
            inputs = [
                F.col(name)
                for name in ("root", "file_path", *part_columns)
                if name in df.columns
            ]
            repartitioned_df = df.repartition(get_parallelism(df.sparkSession), *inputs)
            return flat_map_rows(
                repartitioned_df,
                keep_columns,
                inputs,
                partial(_read_manifest_entry, self._walker, func),
                schema,
            )

        part_columns = StructType.fromDDL(planned).names
        return run_stage(
            run_stage(files, files.columns, plan, planned),
            [*keep, *part_columns],
            produce,
            produced,
        )

    def check_blocks(self, manifest_df: DataFrame) -> DataFrame:
        """Return a ``verdict`` per compressed ``file_path`` referenced by ``manifest_df``."""
        files_df = manifest_df.groupBy("file_path").agg(F.min("root").alias("root"))
        return _check_blocks(files_df, self.read_parts)

    def add(self, files_df: DataFrame) -> None:
        """Write each row's ``content`` to its ``stored_at`` path, skipping existing files."""
        mount = self.mount

        def write_file(path: str, content: bytes) -> list[tuple]:
            return [(mount.write_new(path, [content]),)]

        written_df = flat_map_rows(
            files_df,
            [],
            [F.col("stored_at"), F.col("content")],
            write_file,
            "new boolean",
        )
        written_df.write.format("noop").mode("append").save()

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``stored_at`` target and an ``exists`` flag for each ``path`` under ``root``."""
        mount = self.mount

        def resolve_path(root: str, path: str) -> list[tuple]:
            stored_at = get_storable_path(root, path)
            return [(stored_at, mount.exists(stored_at))]

        repartitioned_df = df.repartition(get_parallelism(df.sparkSession), "path")
        inputs = [F.col("root"), F.col("path")]
        return flat_map_rows(
            repartitioned_df,
            df.columns,
            inputs,
            resolve_path,
            "stored_at string, exists boolean",
        )


def filter_valid_entries(entries_df: DataFrame) -> DataFrame:
    """Return the file entries of a directory walk, dropping those with errors."""
    return entries_df.filter(F.col("error").isNull()).drop("error")


def get_skipped_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries that a directory walk skipped, formatted for the quarantine table."""
    return entries_df.dropna(subset="error").select(
        "root", "path", F.col("error").alias("reason")
    )
