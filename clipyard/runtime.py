"""Spark session utilities: shared scratch storage, tuning options and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clipyard import folders

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
CHECKPOINT_DIR = "spark.checkpoint.dir"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Tuning options that select between equivalent execution plans. They never affect results.
BROADCAST_BYTES = "spark.clipyard.broadcastBytes"
CSV_RANGE_BYTES = "spark.clipyard.csvRangeBytes"
FILE_RANGE_BYTES = "spark.clipyard.fileRangeBytes"
HOT_KEY_ROWS = "spark.clipyard.hotKeyRows"
INDEX_BUCKET_ROWS = "spark.clipyard.indexBucketRows"
SALTED_TOP_ROWS = "spark.clipyard.saltedTopRows"
SMALL_ARCHIVE_BYTES = "spark.clipyard.smallArchiveBytes"
SMALL_INPUT_BYTES = "spark.clipyard.smallInputBytes"
TOP_ROWS = "spark.clipyard.topRows"
WALK_ENTRIES = "spark.clipyard.walkEntries"
TUNING_DEFAULTS = {
    BROADCAST_BYTES: 128 << 20,
    CSV_RANGE_BYTES: 8 << 20,
    FILE_RANGE_BYTES: 32 << 20,
    HOT_KEY_ROWS: 25_000,
    INDEX_BUCKET_ROWS: 16_384,
    SALTED_TOP_ROWS: 1_000,
    SMALL_ARCHIVE_BYTES: 4 << 20,
    SMALL_INPUT_BYTES: 2 << 20,
    TOP_ROWS: 10_000,
    WALK_ENTRIES: 50_000,
}


def get_tuning_value(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(TUNING_DEFAULTS[key])))


def _set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set; Python workers hold several copies of a batch."""
    _set_conf_if_unset(spark, ARROW_BATCH_BYTES, "4m")


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing tasks unless already set; Spark defaults to one per path, up to 10,000."""
    _set_conf_if_unset(
        spark, LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism)
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is well below the auto-broadcast threshold and needs no measuring."""
    return estimate_size_bytes(rows) < get_tuning_value(
        rows.sparkSession, SMALL_INPUT_BYTES
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, visible to every executor.

    Only a local session, whose executors share one disk, falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            folders.qualify_path(spark, configured_dir)
        ):
            context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="clipyard-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing them to scratch Parquet files and reading them back.

    Use this instead of ``checkpoint`` when the output can be far larger than the input, as with a
    file listing. A checkpoint inherits its input's size estimate, while Parquet files report the
    actual size, which keeps Spark from broadcasting a large listing derived from a single root.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "staged")
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(folders.escape_glob(staging_path))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Overlapping the actions keeps the cluster busy while one of them waits on straggler tasks.
    """
    # Each action needs its own copy of the caller's job group, tags and other local properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(target) for target in targets]
        return [future.result() for future in futures]
