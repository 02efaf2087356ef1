"""Ingest and audit corpora stored as folders, zip files and CSV files on shared storage.

Paths are absolute within a ``Mount``: by default, paths on a file system mounted at the same
location on every executor, or, with ``Mount("s3a://bucket")``, object store keys. Each corpus
stores its manifest at ``<root>/manifest.csv``. A failure in one root never blocks the others.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.operators import archives, audit, guards, runs, trees
from clipyard.operators.joins import salted_join
from clipyard.plans import chapter_steps as steps
from clipyard.runtime import checkpoint, get_parallelism, stage_to_parquet
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.manifests import (
    ManifestStore,
    publish_relocations,
    create_single_root_df,
)
from clipyard.sinks.output import Output
from clipyard.sources import manifest_csv, zip_files
from clipyard.sources.files import (
    FolderStore,
    get_skipped_entries,
    filter_valid_entries,
)
from clipyard.sources.folder_tree import read_tree
from clipyard.sources.manifest_csv import MANIFEST_FILE, read_manifests
from clipyard.sources.mounts import LOCAL_MOUNT, Mount

DOWNLOADS_FOLDER = "_zip"
REBUILT, UNFINISHED = "rebuilt", "unfinished"


def list_audio_folder(
    spark: SparkSession,
    root: str,
    settings: Settings = DEFAULTS,
    mount: Mount = LOCAL_MOUNT,
) -> DataFrame:
    """List a folder's audio files like ``list_audio_files``; empty if ``root`` is not a folder."""
    entries = stage_to_parquet(
        read_tree(spark, settings.absolute(root), mount, settings.base_dir)
    )
    return trees.list_ordered_audio_files(filter_valid_entries(entries))


def folder_inventory(
    spark: SparkSession,
    root: str,
    settings: Settings = DEFAULTS,
    mount: Mount = LOCAL_MOUNT,
) -> DataFrame:
    """Summarize a directory tree before ingestion, without opening any audio files.

    Returns one row per ``folder`` that directly contains non-folder entries, with ``n_files``,
    ``total_bytes`` and the counts of audio files, empty files and skipped entries.
    """
    entries = read_tree(spark, settings.absolute(root), mount, settings.base_dir)
    path = F.col("path")
    is_file = F.col("error").isNull()
    return entries.groupBy(F.regexp_replace(path, r"/[^/]*\z", "").alias("folder")).agg(
        F.count_if(is_file).alias("n_files"),
        F.count_if(is_file & paths.is_audio_file(path)).alias("n_audio"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        F.zeroifnull(F.sum("size_bytes")).alias("total_bytes"),
        F.count("error").alias("n_skipped"),
    )


def verify_manifest(
    spark: SparkSession,
    csv_path: str,
    settings: Settings = DEFAULTS,
    mount: Mount = LOCAL_MOUNT,
) -> audit.AuditPassCounts:
    """Audit a seeded sample of the files listed in a CSV manifest, with columns in any order.

    ``csv_path`` is a file or a folder of part files. Raises ``AuditError`` if the manifest is
    empty or any sampled file fails the audit.
    """
    folder, name = posixpath.split(settings.absolute(csv_path))
    if not mount.exists(posixpath.join(folder, name)):
        raise FileNotFoundError(f"the manifest {csv_path} does not exist")
    records = read_manifests(create_single_root_df(spark, folder), mount, name)
    store = FolderStore(mount, settings.base_dir)
    audit_results = checkpoint(audit.audit_single_manifest(records, store, settings))
    audit.require_passed(audit_results)
    pass_counts = audit.AuditPassCounts(
        *audit_results.agg(F.count_if("decoded"), F.count_if(~F.col("decoded"))).first()
    )
    if not any(pass_counts) and records.isEmpty():
        raise audit.AuditError("the manifest is empty")
    return pass_counts


def _count_records(
    roots: DataFrame, mount: Mount, min_records: Column
) -> tuple[DataFrame, DataFrame]:
    """Add each root's manifest record count (``n_records``, 0 if absent) and ``is_complete`` flag.

    Also returns the manifest ranges, so the manifests can be read without being rescanned.
    """
    partitioned_roots = roots.repartition(get_parallelism(roots.sparkSession), "root")
    ranges = checkpoint(manifest_csv.plan_manifests(partitioned_roots, mount))
    n_records = F.col("n_records")
    root_counts = roots.join(manifest_csv.count_records(ranges), "root", "left").fillna(
        0, "n_records"
    )
    is_complete = (n_records > 0) & (n_records >= min_records)
    return checkpoint(root_counts.withColumn("is_complete", is_complete)), ranges


def _list_files(roots: DataFrame, store: FolderStore, output: Output) -> DataFrame:
    """The files below the roots. What the walk has to step over goes to ``quarantine/entries``."""
    entries = store.walk(roots)
    output.quarantine("entries", get_skipped_entries(entries))
    return filter_valid_entries(entries)


def _publish_and_audit_roots(
    manifest: DataFrame,
    complete_roots: DataFrame,
    ranges: DataFrame,
    store: FolderStore,
    output: Output,
    settings: Settings,
    strict: bool,
) -> DataFrame:
    """Publish the roots that passed the guards, then audit them along with ``complete_roots``.

    Returns one row per audited root, with the size and audit summary of its stored manifest.
    """
    num_partitions = get_parallelism(output.spark)
    ranges = ranges.join(complete_roots, "root", "left_semi")
    if steps.publish(manifest, output, settings):
        passed_roots = steps.get_passed_roots(manifest).repartition(
            num_partitions, "root"
        )
        installed_roots = ManifestStore(output).install(
            passed_roots, store.mount, MANIFEST_FILE
        )
        ranges = ranges.union(manifest_csv.plan_manifests(installed_roots, store.mount))
    records = manifest_csv.read_records(ranges, store.mount)
    records = stage_to_parquet(
        records.select("root", "record_no", "path", "reciter", "sample_rate")
    )
    _, summary = audit.write_audit_results(
        audit.audit_sample(records, store, settings), output, strict
    )
    manifest_sizes = guards.count_clips_and_reciters(records).toDF(
        "root", "listed_clips", "listed_reciters"
    )
    return manifest_sizes.join(summary.drop("outcome"), "root", "left").fillna(0)


def import_corpus_folders(
    corpora: DataFrame,
    output: Output,
    settings: Settings = DEFAULTS,
    mount: Mount = LOCAL_MOUNT,
    strict: bool = False,
) -> DataFrame:
    """Import externally created corpus folders, each specified by its ``root`` and ``kind``.

    A complete ``manifest.csv`` is left unchanged (``audit_only``). A chapter corpus with a missing
    or incomplete manifest gets a new one from its files if they pass the guards (``rebuilt``). Any
    other root is ``unfinished``. Audio is never modified. Returns each root's ``action``, its
    manifest's current ``n_records`` and, unless it is unfinished, its failed audit sample count.
    """
    store = FolderStore(mount, settings.base_dir)
    is_verse = runs.is_verse()
    min_records = F.when(is_verse, settings.target_clips).otherwise(
        settings.complete_chapter_rows
    )
    root_counts, ranges = _count_records(
        corpora.select("root", "kind"), mount, min_records
    )
    is_complete = F.col("is_complete")

    listing = _list_files(root_counts.filter(~is_complete & ~is_verse), store, output)
    manifest = steps.validate_manifests(
        trees.classify_probed(store.probe(listing)), output, settings
    )
    unattributed_roots = runs.filter_runs_without_attribution(
        steps.get_passed_roots(manifest), listing
    )
    steps.record_provenance(unattributed_roots, output, settings)
    complete_roots = root_counts.filter(is_complete)
    audit_summary = _publish_and_audit_roots(
        manifest, complete_roots, ranges, store, output, settings, strict
    )

    action = (
        F.when(is_complete, steps.AUDIT_ONLY)
        .when(F.col("listed_clips").isNotNull(), REBUILT)
        .otherwise(UNFINISHED)
    )
    return root_counts.join(audit_summary, "root", "left").select(
        "root",
        action.alias("action"),
        F.coalesce("listed_clips", "n_records").alias("n_records"),
        "n_failed",
    )


def _plan_ingestion(requests: DataFrame, files: DataFrame, finish: bool) -> DataFrame:
    """Determine each root's ``action`` and ``archive_path``, which defaults to its latest download."""
    path = F.col("path")
    in_downloads = path == F.concat_ws(
        "/", "root", F.lit(DOWNLOADS_FOLDER), paths.file_name(path)
    )
    downloads = archives.get_latest_zips(files.filter(in_downloads))
    action = (
        F.when(F.col("is_complete"), steps.AUDIT_ONLY)
        .when(F.col("archive_path").isNotNull() & F.lit(finish), steps.EXTRACT)
        .when(F.col("has_audio"), steps.REUSE_TREE)
        .when(F.col("archive_path").isNull(), steps.NO_ZIP)
        .otherwise(steps.EXTRACT)
    )
    latest_archives = downloads.select("root", F.col("archive_path").alias("newest"))
    return checkpoint(
        requests.join(latest_archives, "root", "left")
        .join(
            trees.get_roots_with_audio(files).withColumn("has_audio", F.lit(True)),
            "root",
            "left",
        )
        .withColumn("archive_path", F.coalesce("archive_path", "newest"))
        .select("root", "archive_path", action.alias("action"))
    )


def _extract_archives(
    selected_archives: DataFrame, mount: Mount, output: Output
) -> tuple[DataFrame, DataFrame]:
    """Extract archives into their roots. Returns the probed files and the quarantined archives.

    Each archive is fully validated first, because a partial tree would make reruns skip extraction.
    """
    slices = zip_files.check_slices(selected_archives, mount)
    extracted_files = zip_files.extract_slices(slices, mount)
    unwritable_archives = selected_archives.join(
        extracted_files.filter(F.col("stored_at").isNull()), "root", "left_semi"
    )
    failures = slices.dropna(subset="fault").unionByName(
        unwritable_archives.withColumn("fault", F.lit(guards.UNWRITABLE)),
        allowMissingColumns=True,
    )
    rejected_archives = failures.groupBy("root", "archive_path").agg(
        F.min("fault").alias("reason")
    )
    return (
        extracted_files,
        output.save("quarantine/archives", rejected_archives).latest(),
    )


def ingest_folders(
    requests: DataFrame,
    output: Output,
    settings: Settings = DEFAULTS,
    mount: Mount = LOCAL_MOUNT,
    dataset_slug: str | None = None,
    finish: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Extract, list, publish and audit each ``root`` in ``requests``, skipping completed steps.

    A null ``archive_path`` defaults to the latest zip in the root's ``_zip`` folder. A root with a
    complete ``manifest.csv`` is only audited. A tree with any audio is treated as extracted; after
    an interrupted run, pass ``finish`` to extract the missing files.

    Returns each root's ``action``, size, ``outcome`` and audit counts. The outcome is ``ok`` only
    if the root has a manifest and none of its audit samples failed. With ``strict``, a failed
    sample raises ``AuditError`` after everything has been published.
    """
    store = FolderStore(mount, settings.base_dir)
    min_records = F.lit(settings.complete_chapter_rows)
    root_counts, ranges = _count_records(requests, mount, min_records)
    if finish:
        root_counts = root_counts.withColumn("is_complete", F.lit(False))
    listing = _list_files(root_counts.filter(~F.col("is_complete")), store, output)
    plan = _plan_ingestion(root_counts, listing, finish)

    extracted_files, rejected_archives = _extract_archives(
        plan.filter(F.col("action") == steps.EXTRACT), mount, output
    )
    probed_files = stage_to_parquet(
        store.probe(listing).union(extracted_files).dropDuplicates(["root", "path"])
    )
    location_columns = ["root", "path", "stored_at"]
    publish_relocations(
        listing.select(location_columns).union(
            extracted_files.select(location_columns)
        ),
        output,
        store,
    )
    usable_files = salted_join(
        probed_files,
        rejected_archives.select("root"),
        ["root"],
        "path",
        how="left_anti",
    )
    manifest = steps.validate_manifests(
        trees.classify_probed(usable_files), output, settings
    )
    unattributed_roots = runs.filter_runs_without_attribution(
        steps.get_passed_roots(manifest), listing
    )
    steps.record_provenance(unattributed_roots, output, settings, dataset_slug)
    # Publish the manifest last because reruns treat it as the completion marker.
    complete_roots = root_counts.filter(F.col("is_complete"))
    audit_summary = _publish_and_audit_roots(
        manifest, complete_roots, ranges, store, output, settings, strict
    )

    guard_outcome = guards.chapter_outcome(settings)
    outcome = (
        F.when(F.col("n_failed") > 0, audit.AUDIT_FAILED)
        .when(F.col("n_failed") == 0, guards.OK)
        .when(F.col("reason") == guards.UNWRITABLE, guards.UNWRITABLE)
        .when(F.col("reason").isNotNull(), guards.BAD_ARCHIVE)
        .when(guard_outcome == guards.OK, guards.UNWRITABLE)
        .otherwise(guard_outcome)
    )
    return (
        plan.join(guards.count_clips_and_reciters(manifest), "root", "left")
        .fillna(0, ["n_clips", "n_reciters"])
        .join(rejected_archives.select("root", "reason"), "root", "left")
        .join(audit_summary, "root", "left")
        .select(
            "root",
            "action",
            F.coalesce("listed_clips", "n_clips").alias("n_clips"),
            F.coalesce("listed_reciters", "n_reciters").alias("n_reciters"),
            outcome.alias("outcome"),
            *audit.AuditPassCounts._fields,
            "n_failed",
        )
    )


def ingest_folder(
    spark: SparkSession,
    root: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    archive_path: str | None = None,
    dataset_slug: str | None = None,
    mount: Mount = LOCAL_MOUNT,
    finish: bool = False,
) -> DataFrame:
    """Ingest one chapter corpus in place and return its manifest.

    Raises ``FileNotFoundError`` if the given archive does not exist, ``GuardError`` if the corpus
    cannot be published and ``AuditError`` if a sampled file fails the audit.
    """
    archive = settings.absolute(archive_path) if archive_path else None
    if archive and not mount.is_file(archive):
        raise FileNotFoundError(f"the archive {archive} does not exist")
    corpus = create_single_root_df(spark, settings.absolute(root))
    output = Output.at(spark, output_dir)
    request = corpus.withColumn("archive_path", F.lit(archive).cast("string"))
    reports = ingest_folders(
        request, output, settings, mount, dataset_slug, finish, strict=True
    )
    guards.GuardResult(
        *reports.select("outcome", "n_clips", "n_reciters").first()
    ).require()
    return read_manifests(corpus, mount)
