"""Parse the ingestion request log and record the provenance of each corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.functions.times import format_utc_timestamp
from clipyard.settings import VERSE, Settings
from clipyard.sinks.output import Output, Table

# Constant values used in provenance records.
VERSE_SOURCE = "clip_examples"
VERSE_LICENSE = "CC BY 4.0"
VERSE_FORMAT = "{kilohertz:g} kHz mono WAV (PCM_16)"
CHAPTER_LICENSE = "Research / non-commercial"
CHAPTER_FORMAT = "original"
DATASET_URL = "https://data.example/datasets/"
LOCAL_SOURCE = "(provided via --archive)"
LOCAL_URL = "(N/A — local archive)"

# Legacy corpora store their provenance in this file in their root directory.
ATTRIBUTION_FILE = "ATTRIBUTION.md"


def is_verse() -> Column:
    return F.col("kind") == VERSE


def is_missing_source() -> Column:
    """Return whether a request is for a chapter run with neither a dataset nor an archive."""
    return ~is_verse() & F.col("dataset_slug").isNull() & F.col("archive_path").isNull()


def parse_requests(request_log: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate logged requests, resolve their paths, apply defaults and add ``root``."""

    def null_if_empty(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(""))

    def with_default(name: str, default: int) -> Column:
        return F.coalesce(name, F.lit(default)).alias(name)

    default_root = F.when(is_verse(), settings.verse_root).otherwise(
        settings.chapter_root
    )
    requested_root = paths.resolve_path(null_if_empty("output_dir"), settings.base_dir)
    return request_log.distinct().select(
        "run_id",
        "kind",
        "requested_at",
        F.coalesce(requested_root, default_root).alias("root"),
        null_if_empty("dataset_slug").alias("dataset_slug"),
        paths.resolve_path(null_if_empty("archive_path"), settings.base_dir).alias(
            "archive_path"
        ),
        with_default("target_clips", settings.target_clips),
        with_default("per_reciter_cap", settings.per_reciter_cap),
        with_default("shuffle_key", settings.seed),
        with_default("verify_n", settings.audit_size),
    )


def describe_current_run(
    roots: DataFrame, kind: str, settings: Settings, dataset_slug: str | None = None
) -> DataFrame:
    """Return one row per root that describes the current job in the form of a logged request."""
    return roots.select(
        "root",
        F.lit(None).cast("long").alias("run_id"),
        F.lit(kind).alias("kind"),
        F.current_timestamp().alias("requested_at"),
        F.lit(dataset_slug).cast("string").alias("dataset_slug"),
        F.lit(settings.target_clips).cast("long").alias("target_clips"),
        F.lit(settings.per_reciter_cap).cast("long").alias("per_reciter_cap"),
        F.lit(settings.seed).cast("long").alias("shuffle_key"),
    )


def filter_runs_without_attribution(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the runs (one per root) whose root does not already contain an attribution file."""
    path = F.col("path")
    suffix = f"/{ATTRIBUTION_FILE}"
    attribution_files = files.filter(path.endswith(suffix))
    attributed_roots = attribution_files.select(
        F.left(path, F.length(path) - len(suffix)).alias("root")
    )
    return runs.join(attributed_roots, "root", "left_anti")


def build_provenance(runs: DataFrame, settings: Settings) -> DataFrame:
    """Build a provenance record with each run's audio source, licence and parameters."""
    dataset = F.when(is_verse(), VERSE_SOURCE).otherwise(F.col("dataset_slug"))
    verse_format = VERSE_FORMAT.format(kilohertz=settings.sample_rate / 1000)
    return runs.select(
        "root",
        "run_id",
        F.coalesce(dataset, F.lit(LOCAL_SOURCE)).alias("source"),
        F.coalesce(F.concat(F.lit(DATASET_URL), dataset), F.lit(LOCAL_URL)).alias(
            "url"
        ),
        F.when(is_verse(), VERSE_LICENSE).otherwise(CHAPTER_LICENSE).alias("license"),
        F.when(is_verse(), verse_format)
        .otherwise(CHAPTER_FORMAT)
        .alias("audio_format"),
        *[
            F.when(is_verse(), F.col(name)).alias(name)
            for name in ("target_clips", "per_reciter_cap", "shuffle_key")
        ],
        format_utc_timestamp(F.col("requested_at")).alias("recorded_at"),
    )


def record_provenance_if_absent(
    runs: DataFrame, output: Output, settings: Settings
) -> Table:
    """Append a provenance record for each run (one per root) whose root has no record yet."""
    records = build_provenance(runs, settings)
    table = output.table("provenance", records.schema)
    new_records = records.join(table.read(), "root", "left_anti")
    if not table.exists() or not new_records.isEmpty():
        table.append(new_records)
    return table
