"""Exhaustive recursive directory listing, and the ``folder_tree`` Spark data source.

Spark's ``binaryFile`` source drops empty files and names that start with ``_`` or ``.``, lists on
the driver and fails on the first bad entry. This source returns a row for every regular file,
regardless of its name, and a row for every skipped entry, with the reason in ``error``.
"""

import csv
import hashlib
import io
import posixpath
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import islice
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from clipyard.runtime import get_parallelism
from clipyard.sources.mounts import BAD_PATH_ERRORS, DirectoryEntry, Mount

ENTRY_SCHEMA = "path string, stored_at string, size_bytes bigint, modified_at timestamp, error string"

# File systems reject names over 255 bytes and paths over 4 KiB. Such a file keeps its logical path
# in the manifest, and this sidecar CSV maps that path to its physical ``stored_at`` location.
RELOCATIONS_FILE = "relocated_files.csv"
BAD_RELOCATION = "bad_relocation"
_LONGEST_NAME_BYTES = 255
_LONGEST_PATH_BYTES = 3_500

# Listing budgets are measured in entries. Opening a directory counts as this many entries.
_FOLDER_LISTING_COST = 20
_PLANNING_BUDGET = 100_000


def get_relocated_path(root: str, path: str) -> str:
    """Return a short path that is hidden from clip listings and stays valid if ``root`` moves."""
    digest = hashlib.sha1(path.removeprefix(root).encode()).hexdigest()
    return f"{root}/_relocated/.{digest}{posixpath.splitext(path)[1][:8]}"


def get_storable_path(root: str, path: str) -> str:
    """Return ``path`` if it is within file system length limits, otherwise its relocated path."""
    encoded = path.encode()
    max_name_bytes = max(map(len, encoded.split(b"/")))
    within_limits = (
        max_name_bytes <= _LONGEST_NAME_BYTES and len(encoded) <= _LONGEST_PATH_BYTES
    )
    return path if within_limits else get_relocated_path(root, path)


@dataclass(frozen=True)
class TreeWalker:
    """Lists directory trees on ``mount``. Paths in their metadata are relative to ``base_dir``."""

    mount: Mount
    base_dir: str

    def _relocated(
        self, root: str, relocations_file: DirectoryEntry
    ) -> Iterator[tuple]:
        """Parse the untrusted relocations file, accepting only rows this library would write."""
        seen = set()
        with suppress(csv.Error, *BAD_PATH_ERRORS), self.mount.open(
            relocations_file.path
        ) as file:
            for row in csv.DictReader(
                io.TextIOWrapper(file, "utf-8", "replace", newline="")
            ):
                path, stored_at = (
                    posixpath.join(self.base_dir, row.get(name) or "")
                    for name in ("path", "stored_at")
                )
                is_under_root = path.startswith(
                    f"{root}/"
                ) and path == posixpath.normpath(path)
                is_valid_target = stored_at == get_relocated_path(
                    root, path
                ) and self.mount.is_file(stored_at)
                if (
                    is_under_root
                    and is_valid_target
                    and stored_at not in seen
                    and not self.mount.exists(path)
                ):
                    seen.add(stored_at)
                    with self.mount.open(stored_at) as stored_file:
                        yield path, stored_at, stored_file.size(), relocations_file.modified_at, None
                else:
                    yield path, None, None, None, BAD_RELOCATION

    def stored_at(self, root: str, path: str) -> str | None:
        """Resolve a manifest ``path`` under ``root`` to its physical path, or None if missing."""
        if self.mount.is_file(path):
            return path
        relocations_file = DirectoryEntry(f"{root}/{RELOCATIONS_FILE}")
        relocations = (
            self._relocated(root, relocations_file)
            if self.mount.is_file(relocations_file.path)
            else ()
        )
        return next(
            (
                target
                for listed_path, target, *_ in relocations
                if listed_path == path and target
            ),
            None,
        )

    def entries(
        self, root: str, directory: str, pending_dirs: deque
    ) -> Iterator[tuple]:
        """Yield ``ENTRY_SCHEMA`` rows for one directory, queueing its subdirectories."""
        for child in self.mount.children(directory):
            if child.error:
                yield child.path, None, None, None, child.error
            elif not child.is_file:
                pending_dirs.append(child.path)
            else:
                yield child.path, child.path, child.size_bytes, child.modified_at, None
                if child.path == f"{root}/{RELOCATIONS_FILE}":
                    yield from self._relocated(root, child)

    def walk(
        self, root: str, pending_dirs: deque, budget: float = inf
    ) -> Iterator[tuple]:
        """Traverse breadth-first until ``budget`` runs out. Unvisited directories stay queued."""
        while pending_dirs and budget > 0:
            budget -= _FOLDER_LISTING_COST
            for entry in self.entries(root, pending_dirs.popleft(), pending_dirs):
                budget -= 1
                yield entry


@dataclass
class _TreeReader(DataSourceReader):
    walker: TreeWalker
    root: str
    n_partitions: int

    def partitions(self) -> list[InputPartition]:
        """Expand the top of the tree, within a budget, until each partition has several subtrees.

        A partition contains subtrees to list recursively, and already expanded directories for
        which only the files are listed.
        """
        subtrees, expanded_dirs, budget = deque([self.root]), [], _PLANNING_BUDGET
        while subtrees and len(subtrees) < 8 * self.n_partitions and budget > 0:
            children = list(islice(self.walker.mount.children(subtrees[0]), budget))
            if len(children) < budget:
                expanded_dirs.append(subtrees.popleft())
                subtrees += [
                    child.path
                    for child in children
                    if not (child.is_file or child.error)
                ]
            budget -= len(children) + _FOLDER_LISTING_COST
        work_items = [(directory, True) for directory in subtrees] + [
            (directory, False) for directory in expanded_dirs
        ]
        n_partitions = min(self.n_partitions, len(work_items))
        return [
            InputPartition(work_items[index::n_partitions])
            for index in range(n_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for directory, recursive in partition.value:
            entries = self.walker.walk(
                self.root, deque([directory]), inf if recursive else 1
            )
            yield from ((self.root, *entry) for entry in entries)


class FolderTreeSource(DataSource):
    """Data source that recursively lists a path as ``root`` plus the ``ENTRY_SCHEMA`` columns.

    Returns no rows if the path is not a directory.

    Options: ``mount`` is the storage URL that the ``mountedAt`` directory maps to, ``baseDir`` is
    the base for relative paths, and ``partitions`` is the maximum number of input partitions.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> str:
        return f"root string, {ENTRY_SCHEMA}"

    def reader(self, schema) -> DataSourceReader:
        mount = Mount(
            self.options.get("mount", "file:/"), self.options.get("mountedAt", "/")
        )
        walker = TreeWalker(mount, self.options.get("baseDir", "/"))
        return _TreeReader(
            walker, self.options["path"], int(self.options.get("partitions", "8"))
        )


def read_tree(
    spark: SparkSession, root: str, mount: Mount, base_dir: str = "/"
) -> DataFrame:
    """List one directory tree of any depth in a single stage, distributed across the cluster."""
    spark.dataSource.register(FolderTreeSource)
    options = {"mount": mount.url, "mountedAt": mount.base_dir, "baseDir": base_dir}
    return spark.read.load(
        root, FolderTreeSource.name(), partitions=get_parallelism(spark), **options
    )
