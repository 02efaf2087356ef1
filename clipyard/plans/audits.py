"""Sampled, full and estimated audits of manifests against the stored audio."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions import csv_text, paths
from clipyard.functions.times import duration_matches
from clipyard.operators import audio, audit
from clipyard.operators.flac import audit_flac
from clipyard.operators.joins import salted_join
from clipyard.operators.lossy import audit_lossy, filter_lossy_candidates
from clipyard.operators.selection import sample_n
from clipyard.runtime import checkpoint
from clipyard.schemas import (
    CORPORA_SCHEMA,
    FLAC_FILES_SCHEMA,
    MANIFEST_FILES_SCHEMA,
    MANIFEST_ROWS_SCHEMA,
)
from clipyard.settings import DEFAULTS, VERSE, Settings
from clipyard.sinks.output import Output
from clipyard.sources.chunks import read_files
from clipyard.sources.files import TableStore, fetch_contents
from clipyard.sources.manifest_csv import split_records


def verify_manifest_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Spot-check every manifest by decoding ``audit_size`` of its rows, sampled with ``seed``.

    If ``strict``, raises ``AuditError`` when there are no rows or any sampled row fails.
    """
    manifest = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    verdicts = audit.audit_sample(manifest, TableStore(stored_files), settings)
    if strict:
        if manifest.isEmpty():
            raise audit.AuditError("the manifest is empty")
        verdicts = checkpoint(verdicts)
        audit.require_passed(verdicts)
    return verdicts.select(
        "row_id", "root", F.col("draw").cast("int"), "verdict", "decoded"
    )


def verify_manifest_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check every manifest row against its file, and quarantine the rows that fail."""
    manifest = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    verdicts = checkpoint(
        audit.audit_rows(manifest, TableStore(stored_files), settings)
    )
    failures = verdicts.filter(audit.is_failure()).select(*manifest.columns, "verdict")
    Output.at(spark, output_dir).quarantine("manifest_rows", failures)
    return verdicts.select(
        "row_id", "root", "verdict", "file_rate", "frames", "decoded"
    )


def verify_manifest_deep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``verify_manifest_full``, also marking truncated or corrupt compressed files as damaged."""
    deep_settings = replace(settings, check_blocks=True)
    return verify_manifest_full(spark, data_dir, output_dir, deep_settings)


def verify_manifest_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each submitted CSV manifest by checking all its records against the audio.

    A record also fails if it is malformed or its CSV lacks the path or sample rate column.
    """
    csv_files = spark.read.schema(MANIFEST_FILES_SCHEMA).parquet(
        f"{data_dir}/manifest_files.parquet"
    )
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    records = split_records(csv_files).select(
        "csv_path",
        "record_no",
        F.xxhash64("csv_path", "record_no").alias("row_id"),
        F.when(F.col("fits_header"), F.col("path")).alias("path"),
        csv_text.parse_unsigned_integer(F.col("sample_rate")).alias("sample_rate"),
    )
    verdicts = audit.audit_rows(checkpoint(records), TableStore(stored_files), settings)
    failed_record_no = F.when(audit.is_failure(), F.col("record_no"))
    totals = verdicts.groupBy("csv_path").agg(
        F.count("record_no").alias("n_records"),
        F.count(failed_record_no).alias("n_failed"),
        F.min(failed_record_no).alias("first_failure"),
    )
    outcome = F.when(F.col("n_records") == 0, "empty").when(
        F.col("n_failed") > 0, "failed"
    )
    return totals.withColumn("outcome", outcome.otherwise("passed"))


def audit_flac_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate every block of every FLAC recording to detect truncated and corrupt files.

    Returns each file's ``verdict``, its header metadata and how much of it is intact. Files that
    are not ``ok`` are quarantined; if ``strict``, any such file then raises ``AuditError``.
    """
    recordings = spark.read.schema(FLAC_FILES_SCHEMA).parquet(
        f"{data_dir}/flac_files.parquet"
    )
    verdicts = checkpoint(audit_flac(recordings, "file_id"))
    failures = verdicts.filter(audit.is_failure())
    Output.at(spark, output_dir).quarantine("flac_files", failures)
    if strict and (first_failure := failures.orderBy("file_id").first()):
        raise audit.AuditError(
            f"{failures.count()} FLAC files failed; file {first_failure.file_id} is {first_failure.verdict}"
        )
    return verdicts


def audit_lossy_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the framing of every stored MP3, Ogg and M4A file from start to end.

    The format is detected from the content, not the extension. Returns each file's ``verdict`` and,
    for a damaged file, its first ``fault`` and that fault's position. Files that are not ``ok`` are
    quarantined; if ``strict``, any such file then raises ``AuditError``.
    """
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    verdicts = checkpoint(audit_lossy(filter_lossy_candidates(stored_files)))
    failures = verdicts.filter(audit.is_failure())
    Output.at(spark, output_dir).quarantine("lossy_files", failures)
    if strict and (first_failure := failures.orderBy("path").first()):
        raise audit.AuditError(
            f"{failures.count()} lossy files failed; {first_failure.path}: {first_failure.fault or first_failure.verdict}"
        )
    return verdicts


def estimate_audit_failures(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sample_size: int = 10_000,
) -> DataFrame:
    """Estimate the proportion of each verdict across all manifests from one seeded row sample.

    With the default sample size, the standard error of each proportion is at most 0.005.
    """
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    manifest = manifest_rows.select("row_id", "path", "sample_rate")
    sample = checkpoint(sample_n(manifest, sample_size, settings.seed, "row_id"))
    verdicts = audit.audit_rows(sample, TableStore(stored_files), settings)
    verdict_names = [*audit.VERDICTS, *[audit.DAMAGED] * settings.check_blocks]
    shares = verdicts.agg(
        F.count("*").alias("n_sampled"),
        *[
            F.avg((F.col("verdict") == name).cast("int")).alias(name)
            for name in verdict_names
        ],
    )
    shares_by_verdict = shares.fillna(0.0).unpivot(
        "n_sampled", verdict_names, "verdict", "share"
    )
    return shares_by_verdict.select("verdict", "n_sampled", "share")


def manifest_duration_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duration mismatches and non-mono verse clips, which audit verdicts do not cover."""
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    file_path = paths.resolve_path(F.col("path"), settings.base_dir).alias("file_path")
    rows = manifest_rows.select("row_id", "root", "path", "duration_s", file_path)
    headers = audio.probe(fetch_contents(stored_files, rows)).dropna(subset="format")
    measurements = headers.select(
        "file_path", audio.measured_seconds().alias("measured_s"), "channels"
    )
    checked_rows = salted_join(
        rows, measurements, ["file_path"], spread_by="row_id", how="inner"
    ).withColumn(
        "bad_duration", ~duration_matches(F.col("duration_s"), F.col("measured_s"))
    )
    flagged_rows = checkpoint(
        checked_rows.filter(F.col("bad_duration") | (F.col("channels") != 1))
    )
    return (
        salted_join(
            flagged_rows, corpora.select("root", "kind"), ["root"], spread_by="row_id"
        )
        .select(
            "row_id",
            "root",
            "duration_s",
            "measured_s",
            "channels",
            "bad_duration",
            (F.col("kind").eqNullSafe(VERSE) & (F.col("channels") != 1)).alias(
                "not_mono"
            ),
        )
        .filter(F.col("bad_duration") | F.col("not_mono"))
    )
