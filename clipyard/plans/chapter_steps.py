"""Validation, publishing and provenance steps shared by all chapter ingestion pipelines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.operators import guards, runs, trees
from clipyard.runtime import checkpoint, run_concurrently
from clipyard.schemas import MANIFEST_COLUMNS
from clipyard.settings import CHAPTER, Settings
from clipyard.sinks.manifests import ManifestStore
from clipyard.sinks.output import Output

AUDIT_ONLY = "audit_only"
NO_ZIP = "no_zip"
REUSE_TREE = "reuse_tree"
EXTRACT = "extract"


def validate_manifests(
    classified_files: DataFrame, output: Output, settings: Settings
) -> DataFrame:
    """Quarantine the skipped files and return all manifest rows with their root's ``outcome``."""
    classified_files = checkpoint(classified_files)
    manifest_rows = trees.build_chapter_manifest(classified_files, settings)
    manifest, _ = run_concurrently(
        output.spark,
        lambda: checkpoint(trees.with_outcome(manifest_rows, settings)),
        lambda: output.quarantine("files", trees.get_skipped_files(classified_files)),
    )
    return manifest.select("root", *MANIFEST_COLUMNS, "outcome")


def passed(manifest: DataFrame) -> DataFrame:
    return manifest.filter(F.col("outcome") == guards.OK)


def publish(manifest: DataFrame, output: Output, settings: Settings) -> bool:
    """Overwrite the CSV manifest of each root that passed validation; return whether any passed."""
    sort_key = paths.path_sort_key(F.col("path"))
    return ManifestStore(output, settings).write(passed(manifest), sort_key)


def get_passed_roots(manifest: DataFrame) -> DataFrame:
    return passed(manifest).select("root").distinct()


def record_provenance(
    roots: DataFrame,
    output: Output,
    settings: Settings,
    dataset_slug: str | None = None,
) -> None:
    runs.record_provenance_if_absent(
        runs.describe_current_run(roots, CHAPTER, settings, dataset_slug),
        output,
        settings,
    )
