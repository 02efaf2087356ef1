"""CSV manifest import and export: validate and load incoming files, and publish manifest rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.runtime import checkpoint, run_concurrently
from clipyard.schemas import (
    MANIFEST_COLUMNS,
    MANIFEST_FILES_SCHEMA,
    MANIFEST_ROWS_SCHEMA,
)
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.manifests import ManifestStore
from clipyard.sinks.output import Output
from clipyard.sources.manifest_csv import split_records, cast_records


def _has_missing_columns() -> Column:
    return F.col("missing_columns") != ""


def check_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each incoming CSV has all seven columns and only correctly typed records."""
    csv_files = spark.read.schema(MANIFEST_FILES_SCHEMA).parquet(
        f"{data_dir}/manifest_files.parquet"
    )
    file_stats = (
        cast_records(split_records(csv_files))
        .groupBy("csv_path", "missing_columns")
        .agg(
            F.count("record_no").alias("n_records"), F.count("fault").alias("n_faults")
        )
    )
    outcome = (
        F.when(F.col("n_records") == 0, "empty")
        .when(_has_missing_columns(), "missing_columns")
        .when(F.col("n_faults") > 0, "bad_records")
        .otherwise("ok")
    )
    return file_stats.select(
        "csv_path",
        "n_records",
        "missing_columns",
        F.when(~_has_missing_columns(), F.col("n_faults")).alias("n_bad"),
        outcome.alias("outcome"),
    )


def read_manifest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the incoming CSV manifests as typed rows, regardless of column order.

    Each invalid record is quarantined with its raw text and the reason. A file with missing
    columns is quarantined as a single row.
    """
    csv_files = spark.read.schema(MANIFEST_FILES_SCHEMA).parquet(
        f"{data_dir}/manifest_files.parquet"
    )
    is_first_record = F.coalesce("record_no", F.lit(1)) == 1
    records = cast_records(split_records(csv_files)).filter(
        ~_has_missing_columns() | is_first_record
    )
    reason = F.when(_has_missing_columns(), "missing_columns").otherwise(F.col("fault"))
    error_detail = F.when(_has_missing_columns(), F.col("missing_columns")).when(
        F.col("fault").isNotNull(), F.col("record")
    )
    checked_records = checkpoint(
        records.select(
            "csv_path",
            F.when(~_has_missing_columns(), F.col("record_no")).alias("record_no"),
            *MANIFEST_COLUMNS,
            reason.alias("reason"),
            error_detail.alias("evidence"),
        )
    )
    invalid_records = checked_records.dropna(subset="reason").drop(*MANIFEST_COLUMNS)
    Output.at(spark, output_dir).quarantine("csv_records", invalid_records)
    valid_records = checked_records.filter(
        F.col("reason").isNull() & F.col("record_no").isNotNull()
    )
    return valid_records.drop("reason", "evidence")


def write_manifest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each root's manifest rows as canonical CSV and return the rows read back from it.

    Rows without a sample rate cannot be published and are quarantined. Raises ``ManifestError``
    if no rows remain.
    """
    rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    has_sample_rate = F.col("sample_rate").isNotNull()
    invalid_rows = rows.filter(~has_sample_rate).withColumn(
        "reason", F.lit("no_sample_rate")
    )
    output = Output.at(spark, output_dir)
    store = ManifestStore(output, settings)
    run_concurrently(
        spark,
        lambda: store.publish(rows.filter(has_sample_rate), F.col("row_id")),
        lambda: output.quarantine("unpublished_rows", invalid_rows),
    )
    return store.read_back(rows.filter(has_sample_rate))
