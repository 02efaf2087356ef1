"""Test helpers for running jobs, comparing rows and writing input tables."""

import math
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import ANY

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipyard import runtime
from clipyard.schemas import INPUT_TABLE_SCHEMAS
from clipyard.sinks.output import Output

ANYTHING = ANY

# Force the large-table plans (salting, pre-filtering and range sorting) on small inputs.
LARGE_TABLE_PLANS = {
    runtime.SMALL_INPUT_BYTES: 0,
    runtime.BROADCAST_BYTES: 0,
    runtime.CSV_RANGE_BYTES: 150,
    runtime.FILE_RANGE_BYTES: 50,
    runtime.SMALL_ARCHIVE_BYTES: 0,
    runtime.WALK_ENTRIES: 10,
    runtime.HOT_KEY_ROWS: 3,
    runtime.SALTED_TOP_ROWS: 0,
    runtime.TOP_ROWS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def load_tables(folder) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in INPUT_TABLE_SCHEMAS
    }


def add_rows(folder: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table atomically, as a running stream requires.

    The file name contains glob characters and needs URL escaping, which every job must handle.
    """
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLE_SCHEMAS[name]))
    part_no = len(list(table_dir.iterdir()))
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part [{part_no}] 5%.parquet")


def write_tables(folder: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write each input table round-robin across ``files`` files. Omitted tables are written empty."""
    for name in INPUT_TABLE_SCHEMAS:
        for file_index in range(files):
            add_rows(folder, name, tables.get(name, [])[file_index::files])
    return str(folder)


def table(output: Output, name: str) -> DataFrame:
    """Read all rows ever written to an output table, using the plain Parquet reader."""
    return output.spark.read.parquet(f"{output.folder}/{name}")


def reassemble_chunks(chunks_df: DataFrame, *key_columns: str) -> list[tuple]:
    """Return the key values and concatenated content of each file in a chunk table."""
    chunks_by_key = {}
    for *key, content in (
        chunks_df.orderBy("chunk_no").select(*key_columns, "content").collect()
    ):
        chunks_by_key.setdefault(tuple(key), []).append(content)
    return [
        (*key, None if chunks == [None] else b"".join(chunks))
        for key, chunks in chunks_by_key.items()
    ]


def get_exchanged_columns(df: DataFrame) -> set[str]:
    """Return ``name:type`` for each column that the physical plan shuffles or broadcasts."""
    stack = [df._jdf.queryExecution().executedPlan()]
    columns = set()
    while stack:
        node = stack.pop()
        node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if "Exchange" in node.nodeName():
            fields = node.schema().fields()
            columns |= {
                f"{field.name()}:{field.dataType().catalogString()}" for field in fields
            }
    # Partial aggregation buffers for lists are shuffled as binary, regardless of element type.
    return columns - {"buf:binary"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def snapshot_files(folder: Path, pattern: str = "*") -> dict[str, tuple[bytes, int]]:
    """Return the content and modification time of every matching file under a folder."""
    files = (path for path in folder.rglob(pattern) if path.is_file())
    return {
        str(p.relative_to(folder)): (p.read_bytes(), p.stat().st_mtime_ns)
        for p in files
    }


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12)
    return expected == actual


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""

    def sort_rows(rows) -> list[tuple]:
        exact_types = (str, int, type(None))
        return sorted(
            map(tuple, rows),
            key=lambda row: [repr(v) for v in row if type(v) in exact_types],
        )

    actual = sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def capture_task_counts(spark):
    """Yield a list filled on exit with each stage's task count, using Spark's default listing parallelism."""
    task_counts = []
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    saved_listing_tasks = spark.conf.get(runtime.LISTING_TASKS)
    tracker = sc.statusTracker()
    spark.conf.unset(runtime.LISTING_TASKS)
    sc.addJobTag(job_tag)
    try:
        yield task_counts
    finally:
        sc.removeJobTag(job_tag)
        spark.conf.set(runtime.LISTING_TASKS, saved_listing_tasks)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    for job in map(
        tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    ):
        task_counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]


@contextmanager
def session_settings(spark, values: dict):
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
