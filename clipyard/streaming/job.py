"""Base class for streaming jobs that process a growing table with exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipyard import folders
from clipyard.operators.ranking import number_rows, with_running_totals
from clipyard.runtime import limit_listing_parallelism
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.output import Output
from clipyard.sources.footers import (
    has_multiple_key_ranges,
    read_key_ranges,
    get_sort_key_type,
    read_parquet_files,
)

ROWS_PER_RUN = 1_000_000
_FILES_PER_BATCH = 10_000
# Spark ignores files over a week older than the newest it has seen, but shards arrive months late.
_MAX_FILE_AGE = "36500d"


def _collect_file_paths(df: DataFrame) -> list[str]:
    return sorted(row.file_path for row in df.select("file_path").distinct().collect())


def _exponential_bucket(row_offset: Column, initial_rows: int) -> Column:
    """Return a row's 1-based bucket number, where each bucket is twice the size of the previous."""
    return F.length(F.bin(F.floor(row_offset / initial_rows) + 1))


def _iter_key_ranges(
    plan: DataFrame, group_col: str
) -> Iterator[tuple[int, Column, Column]]:
    """Yield each value of ``group_col`` in ascending order, with its first and last sort key."""
    bounds = plan.groupBy(group_col).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    # Arrow preserves the time zone; without it, timestamps are ambiguous when DST ends.
    for key_range in bounds.toArrow().sort_by(group_col).to_pylist():
        first, last = (
            F.struct(
                *[
                    F.lit(value).alias(column)
                    for column, value in key_range[bound].items()
                ]
            )
            for bound in ("first", "last")
        )
        yield key_range[group_col], first, last


class StreamJob(ABC):
    """A Parquet file stream whose micro-batches are written to tables in an output directory.

    The stream only discovers new files; each batch then reads them by path. This lets every step
    prune columns and shards independently. It also avoids the duplicate rows that a Spark 4.1 file
    stream produces when a file name such as ``train[0].parquet`` looks like a glob pattern.

    If a job sets ``order``, each batch is processed in runs (chunks of rows) in that sort order.
    Modification times are meaningless for a copied table, so all pending files form one batch. A
    job that can stop early splits the batch into waves (key ranges planned from Parquet footers),
    so files and row groups that contain only later rows are not read, not even for their keys.

    Spark replays an interrupted batch. To keep this idempotent, ``process`` receives a view of the
    output that hides the batch's own writes and does not repeat them. The checkpoint is stored in
    the same directory, so a new job on that directory resumes where the previous one stopped.
    """

    name: str
    schema: str
    order: tuple[str, ...] = ()
    stops_early = False

    def __init__(
        self,
        output: Output,
        settings: Settings = DEFAULTS,
        rows_per_run: int = ROWS_PER_RUN,
    ):
        self.output = output
        self.settings = settings
        self.rows_per_run = rows_per_run

    @abstractmethod
    def process(self, batch: DataFrame, output: Output) -> None:
        """Process a batch of new rows and write the results to ``output``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def is_finished(self) -> bool:
        """Return whether the result is final, in which case further input is skipped unread."""
        return False

    def first_run_rows(self) -> int:
        """Return the size of the first run. Run sizes double until they reach ``rows_per_run``."""
        return self.rows_per_run

    def start(
        self, path: str, files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start streaming from ``path``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        spark = self.output.spark
        limit_listing_parallelism(spark)
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch or not self.order:
            reader = reader.option(
                "maxFilesPerTrigger", files_per_batch or _FILES_PER_BATCH
            )
        if folders.is_file(spark, path):
            # A file stream requires a directory or a glob, so match a single file with a glob.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Safe to collect: there is one path per file, and the stream already holds them all.
            files = [] if self.is_finished() else _collect_file_paths(batch_df)
            batch_name = f"{self.name}-{batch_id}"
            if files and self.order:
                self._process_in_order(files, batch_name)
            elif files:
                self.process(self._read(files), self.output.for_batch(batch_name))

        writer = (
            reader.parquet(path)
            .select("_metadata.file_path")
            .writeStream.foreachBatch(write_batch)
            .option(
                "checkpointLocation", f"{self.output.folder}/checkpoints/{self.name}"
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all data currently available at ``path``, then stop and return ``result``."""
        query = self.start(path, files_per_batch, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _read(self, files: list[str]) -> DataFrame:
        return read_parquet_files(self.output.spark, self.schema, files)

    def _up_to(self, last: Column) -> Column:
        """Build ``sort key <= last`` per column, as struct comparisons cannot prune row groups."""
        *leading_cols, final_col = self.order
        predicate = F.col(final_col) <= last[final_col]
        for name in reversed(leading_cols):
            predicate = (F.col(name) < last[name]) | (
                (F.col(name) == last[name]) & predicate
            )
        return predicate

    def _between(self, first: Column, last: Column) -> Column:
        leading_col = self.order[0]
        # The first condition is logically redundant, but enables Parquet row group pruning.
        lower_bound = (F.col(leading_col) >= first[leading_col]) & (
            F.struct(*self.order) >= first
        )
        return lower_bound & self._up_to(last)

    def _progress(self, batch_name: str) -> Output:
        """Return the store for a batch's plans, so that a restart reuses the same boundaries."""
        return Output(
            self.output.spark, f"{self.output.folder}/checkpoints/{batch_name}"
        )

    def _plan_waves(
        self, files: list[str], initial_rows: int, progress: Output
    ) -> DataFrame:
        """Return each row group's key range and the ``wave`` in which the group is completed.

        A wave ends once its completed row groups hold twice as many rows as the previous wave.
        """
        key_type = get_sort_key_type(self.schema, self.order)
        plan_table = progress.table(
            "waves", f"wave int, file_path string, first {key_type}, last {key_type}"
        )
        if not plan_table.exists():
            ranges = read_key_ranges(self.output.spark, self.schema, files, self.order)
            sort_cols = ["last", "file_path", "row_group"]
            cumulative_df = with_running_totals(
                ranges, sort_cols, {"end": F.col("n_rows")}
            )
            wave = _exponential_bucket(F.col("end") - F.col("n_rows"), initial_rows)
            plan_table.append(cumulative_df.withColumn("wave", wave))
        return plan_table.latest()

    def _plan_runs(
        self, df: DataFrame, initial_rows: int, progress: Output
    ) -> DataFrame:
        """Return the ``first`` and ``last`` sort key for each ``run`` and file.

        Only the sort key columns are read.
        """
        keys = df.select("_metadata.file_path", *self.order)
        sort_key = F.struct(*self.order)
        bounds = F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
        plan = keys.groupBy(F.lit(1).cast("long").alias("run"), "file_path").agg(
            *bounds
        )
        plan_table = progress.table("runs", plan.schema)
        if not plan_table.exists():
            if keys.count() > initial_rows:
                offset = F.col("position") - 1
                run = _exponential_bucket(offset, initial_rows) + F.floor(
                    offset / self.rows_per_run
                )
                numbered_df = number_rows(keys, self.order, "position")
                plan = numbered_df.groupBy(run.alias("run"), "file_path").agg(*bounds)
            plan_table.append(plan)
        return plan_table.latest()

    def _process_runs(self, df: DataFrame, initial_rows: int, batch_name: str) -> None:
        spark = self.output.spark
        progress = self._progress(batch_name)
        plan = self._plan_runs(df, min(initial_rows, self.rows_per_run), progress)
        for run, first, last in _iter_key_ranges(plan, "run"):
            done_marker = f"{progress.folder}/_DONE-{run}"
            if folders.exists(spark, done_marker):
                continue
            if self.is_finished():
                break
            run_df = self._read(_collect_file_paths(plan.filter(F.col("run") == run)))
            output = self.output.for_batch(f"{batch_name}-{run}")
            self.process(run_df.filter(self._between(first, last)), output)
            folders.touch(spark, done_marker)

    def _process_in_order(self, files: list[str], batch_name: str) -> None:
        initial_rows = min(max(self.first_run_rows(), 1), self.rows_per_run)
        if not (self.stops_early and has_multiple_key_ranges(files, self.order)):
            self._process_runs(self._read(files), initial_rows, batch_name)
            return
        plan = self._plan_waves(files, initial_rows, self._progress(batch_name))
        prev_last = None
        for wave, _, last in _iter_key_ranges(plan, "wave"):
            overlapping_ranges = plan.filter(
                (F.col("wave") >= wave) & (F.col("first") <= last)
            )
            df = self._read(_collect_file_paths(overlapping_ranges))
            sort_key = F.struct(*self.order)
            in_wave = self._up_to(last)
            if prev_last is not None:
                in_wave = self._between(prev_last, last) & (sort_key > prev_last)
            self._process_runs(
                df.filter(in_wave), initial_rows << wave - 1, f"{batch_name}-wave{wave}"
            )
            if self.is_finished():
                break
            prev_last = last
