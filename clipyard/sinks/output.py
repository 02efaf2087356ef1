"""A job's output directory and its append-only tables.

Every write goes to a new partition, ``<table>/commit=<number>``, and becomes visible once Spark
writes its ``_SUCCESS`` marker. Readers therefore never see partial writes, committed data survives
a crash, and nothing has to be overwritten or deleted. A table supports one writer at a time.
Commit numbers are contiguous, so the latest commits can be found without listing the directory.
"""

import logging
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import dropwhile, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipyard import folders
from clipyard.operators.joins import anti_join, semi_join
from clipyard.runtime import checkpoint, new_scratch_path
from clipyard.sources.chunks import chunks_to_files

log = logging.getLogger(__name__)

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_COMMITS_PER_SNAPSHOT = 8


@dataclass(frozen=True)
class Table:
    """A table in any Spark file format, partitioned by commit.

    A table opened for a micro-batch tags its commit with the ``batch`` ID. It is written at most
    once, and reads return the state before that batch, so replaying a batch is idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    batch: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def _folder(self, commit_no: int) -> str:
        return f"{self.path}/commit={commit_no:010d}"

    def _n_attempts(self) -> int:
        def is_unused(commit_no: int) -> bool:
            return not folders.exists(self.spark, self._folder(commit_no))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _finished(self) -> Iterator[str]:
        attempts = map(self._folder, range(self._n_attempts(), 0, -1))
        return (
            commit
            for commit in attempts
            if folders.exists(self.spark, f"{commit}/_SUCCESS")
        )

    def _is_own(self, commit: str) -> bool:
        return bool(self.batch) and folders.exists(
            self.spark, f"{commit}/_BATCH-{self.batch}"
        )

    def newest_first(self) -> Iterator[str]:
        """Lazily iterate over the visible commit directories, newest first."""
        return dropwhile(self._is_own, self._finished())

    def commits(self) -> list[str]:
        """Return all visible commit directories, oldest first."""
        return list(self.newest_first())[::-1]

    def exists(self) -> bool:
        return any(self.newest_first())

    def append(
        self, df: DataFrame, partition_by: Sequence[str] = (), mark: str = ""
    ) -> None:
        """Write a new commit. ``mark`` names an empty marker file and must start with ``_``."""
        if self.batch and any(map(self._is_own, islice(self._finished(), 1))):
            return
        commit_dir = self._folder(self._n_attempts() + 1)
        if self.batch:
            folders.touch(self.spark, f"{commit_dir}/_BATCH-{self.batch}")
        if mark:
            folders.touch(self.spark, f"{commit_dir}/{mark}")
        writer = df.select(*self.schema.names).write.partitionBy(list(partition_by))
        writer.options(**self.options, **_SUCCESS_MARKER_OPTIONS).save(
            commit_dir, self.format, mode="append"
        )
        log.info("wrote %s", commit_dir)

    def scan(self, commits: Sequence[str]) -> DataFrame:
        """Read the given commits, or partitions within them, with the schema of ``history``."""
        schema = StructType(list(self.schema)).add("commit", "string")
        if not commits:
            return self.spark.createDataFrame(
                [], schema.add("file_name", "string")
            ).limit(0)
        reader = self.spark.read.format(self.format).options(
            **self.options, basePath=self.path
        )
        df = reader.schema(schema).load(
            [folders.escape_glob(commit) for commit in commits]
        )
        return df.select("*", "_metadata.file_name")

    def history(self, n_commits: int | None = None) -> DataFrame:
        """Read the last ``n_commits`` (all by default), adding ``commit`` and ``file_name``."""
        return self.scan(list(islice(self.newest_first(), n_commits)))

    def read(self) -> DataFrame:
        """Read all rows of an append-only table."""
        return self.history().select(*self.schema.names)

    def latest(self) -> DataFrame:
        """Read the latest commit, for tables where each write is a full refresh."""
        return self.history(1).select(*self.schema.names)

    def _since_snapshot(self) -> list[str]:
        commits = []
        for commit in self.newest_first():
            commits.append(commit)
            if folders.exists(self.spark, f"{commit}/_SNAPSHOT"):
                break
        return commits

    def upsert(self, changes_df: DataFrame, *key: str) -> None:
        """Upsert one narrow row per changed key.

        Every few commits, a full snapshot including the unchanged rows is written, so ``upserted``
        reads a bounded number of commits no matter how long a stream has run.
        """
        if len(self._since_snapshot()) < _COMMITS_PER_SNAPSHOT:
            self.append(changes_df)
        else:
            changed_df = checkpoint(changes_df.select(*self.schema.names))
            unchanged_df = self.upserted(*key).join(changed_df, list(key), "left_anti")
            self.append(unchanged_df.unionByName(changed_df), mark="_SNAPSHOT")

    def upserted(self, *key: str, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key.

        If ``among`` is given, the rows are first semi-joined with it on the first key column.
        """
        commits = self._since_snapshot()
        df = self.scan(commits)
        if commits and among is not None:
            df = semi_join(df, among.select(key[0]).distinct(), key[0])
        if len(commits) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*key).orderBy(F.desc("commit"))
            )
            df = df.withColumn("_age", recency_rank).filter(F.col("_age") == 1)
        return df.select(*self.schema.names)

    def _without_outdated(self, df: DataFrame, key: str) -> DataFrame:
        commits = self.commits()
        if len(commits) < 2:
            return df
        versions_df = self.scan(commits).select(key, "commit").distinct()
        with_latest_df = versions_df.withColumn(
            "_last", F.max("commit").over(Window.partitionBy(key))
        )
        outdated_df = checkpoint(
            with_latest_df.filter(F.col("commit") < F.col("_last"))
        )
        return anti_join(df, outdated_df, [key, "commit"])

    def replaced(self, key: str) -> DataFrame:
        """Return all rows for each key from the latest commit that contains it.

        Versions are resolved from the keys alone, so this suits large groups and rows with audio.
        """
        return self._without_outdated(self.history(), key).select(*self.schema.names)

    def files(self, key: str) -> DataFrame:
        """Like ``replaced``, but for a chunk table, returning one row per file."""
        versions_df = chunks_to_files(self.history(), sorted({key, "path", "commit"}))
        return self._without_outdated(versions_df, key)


@dataclass(frozen=True)
class Output:
    spark: SparkSession
    folder: str
    batch: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Output":
        """Open ``output_dir``, defaulting to a new path in the session's shared scratch space."""
        return cls(
            spark,
            folders.qualify_path(
                spark, output_dir or new_scratch_path(spark, "output")
            ),
        )

    def for_batch(self, batch_id: str) -> "Output":
        """Return a copy of this output scoped to one micro-batch."""
        return replace(self, batch=batch_id)

    def table(self, name: str, schema: StructType | str, **table_kwargs) -> Table:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            parsed_schema,
            self.batch,
            **table_kwargs,
        )

    def save(self, name: str, df: DataFrame, **table_kwargs) -> Table:
        table = self.table(name, df.schema, **table_kwargs)
        table.append(df)
        return table

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Write rejected rows to a quarantine table for later inspection."""
        self.save(f"quarantine/{name}", df)
