"""SparkSession builders with the recommended configuration. Jobs also run in any other session."""

import os

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # A 30 s clip is 2 MB of floats, so the default of 4,096 rows per batch would need gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    # Smaller batches let the JVM and a Python worker process audio concurrently.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Recording the call site of every Column operation doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and multi-step jobs reuse generated code after hundreds of other cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one listing task per manifest folder, scheduling overhead far exceeds the run time.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Clean up unreferenced checkpoints; streaming jobs create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def create_builder(app_name: str = "clipyard") -> SparkSession.Builder:
    """Create a builder with the recommended config, leaving master and sizing to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)


def create_local_builder(cores: int | None = None) -> SparkSession.Builder:
    """Create a local-mode builder with one shuffle partition per core."""
    cores = cores or os.cpu_count()
    return (
        create_builder()
        .master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", cores)
    )
