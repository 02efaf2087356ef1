"""Ingest zip archives and directory trees into chapter corpora, for any number of roots at once.

A failure in one root is recorded in a table and does not block the other roots.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.formats.headers import AudioHeader
from clipyard.operators import archives, audit, guards, runs, trees
from clipyard.operators.joins import salted_join, semi_join
from clipyard.plans import chapter_steps as steps
from clipyard.plans.archive_reports import pending_archives
from clipyard.runtime import checkpoint, stage_to_parquet, run_concurrently
from clipyard.schemas import CORPORA_SCHEMA, FILE_CHUNKS_SCHEMA, MANIFEST_ROWS_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.manifests import ManifestStore
from clipyard.sinks.output import Output, Table
from clipyard.sources.chunks import (
    CHUNK_TABLE_OPTIONS,
    is_last_chunk,
    read_files,
    files_to_chunks,
)
from clipyard.sources.files import TableStore


def ingest_audio_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the manifest for every stored chapter tree without modifying the audio.

    Reciter and chapter are parsed from each file's path, sample rate and duration from its header.
    Returns the manifest rows with their root's ``outcome``; only roots that pass validation are
    published.
    """
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    roots = trees.get_chapter_roots(corpora)
    classified_files = trees.classify_trees(stored_files, roots)
    output = Output.at(spark, output_dir)
    manifest = steps.validate_manifests(classified_files, output, settings)
    steps.publish(manifest, output, settings)
    return manifest


def _get_unpacked_table(output: Output) -> Table:
    return output.table(
        "unpacked", archives.UNPACKED_SCHEMA, options=CHUNK_TABLE_OPTIONS
    )


def _unpack_new_archives(
    landed_archives: DataFrame,
    selected_zips: DataFrame,
    output: Output,
    settings: Settings,
) -> DataFrame:
    """Unpack the selected zips into the ``unpacked`` table, skipping roots that have audio in it.

    Returns the table's contents, including one marker row per corrupt archive.
    """
    table = _get_unpacked_table(output)
    if table.exists():
        selected_zips = checkpoint(
            selected_zips.join(
                trees.get_roots_with_audio(table.read()), "root", "left_anti"
            )
        )
    if not selected_zips.isEmpty():
        zips_to_unpack = semi_join(
            landed_archives,
            selected_zips.select(F.col("archive_path").alias("path")),
            "path",
        )
        table.append(archives.unpack_archives(zips_to_unpack, settings.chunk_bytes))
    return table.replaced("root")


def _classify_unpacked(unpacked: DataFrame, roots: DataFrame) -> DataFrame:
    """Classify the given roots' files using the audio headers parsed during unpacking."""
    headers = unpacked.filter(is_last_chunk()).select(
        "root", "path", *AudioHeader._fields
    )
    selected_headers = salted_join(
        headers, roots.select("root"), ["root"], "path", how="left_semi"
    )
    return trees.classify_probed(selected_headers)


def _quarantine_unpublished_roots(
    all_roots: DataFrame,
    unpacked: DataFrame,
    manifest: DataFrame,
    output: Output,
    settings: Settings,
) -> None:
    damaged_roots = unpacked.filter(archives.is_damaged()).select(
        "root", F.lit(True).alias("damaged")
    )
    reason = (
        F.when(F.col("archive_path").isNull(), steps.NO_ZIP)
        .when(F.col("damaged"), guards.BAD_ARCHIVE)
        .otherwise(guards.chapter_outcome(settings))
    )
    roots = (
        all_roots.join(damaged_roots, "root", "left")
        .join(guards.count_clips_and_reciters(manifest), "root", "left")
        .fillna(0, ["n_clips", "n_reciters"])
        .select("root", "archive_path", "n_clips", "n_reciters", reason.alias("reason"))
    )
    output.quarantine("roots", roots.filter(F.col("reason") != guards.OK))


def _ingest_zips(
    landed_archives: DataFrame,
    output: Output,
    settings: Settings,
    archive_path: str | None,
    dataset_slug: str | None,
    strict: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unpack, publish and audit. Returns the manifest rows, audit sample and audit summary."""
    if archive_path:
        landed_archives = landed_archives.filter(
            F.col("path") == settings.absolute(archive_path)
        )
        selected_zips = landed_archives.select(
            "root", F.col("path").alias("archive_path")
        )
        if selected_zips.isEmpty():
            raise FileNotFoundError(f"no landed archive has the path {archive_path}")
    else:
        selected_zips = checkpoint(archives.get_latest_zips(landed_archives))
    unpacked = _unpack_new_archives(landed_archives, selected_zips, output, settings)
    manifest = steps.validate_manifests(
        _classify_unpacked(unpacked, selected_zips), output, settings
    )
    published_roots = steps.get_passed_roots(manifest)

    def publish_and_audit() -> tuple[DataFrame, DataFrame]:
        steps.publish(manifest, output, settings)
        records = ManifestStore(output).read_back(published_roots)
        store = TableStore(_get_unpacked_table(output).files("root"))
        return audit.write_audit_results(
            audit.audit_sample(records, store, settings), output, strict
        )

    all_roots = (
        landed_archives.select("root").distinct().join(selected_zips, "root", "left")
    )
    (verdicts, summary), *_ = run_concurrently(
        output.spark,
        publish_and_audit,
        lambda: steps.record_provenance(
            published_roots, output, settings, dataset_slug
        ),
        lambda: output.quarantine("archives", archives.build_damage_report(unpacked)),
        lambda: _quarantine_unpublished_roots(
            all_roots, unpacked, manifest, output, settings
        ),
    )
    return manifest, verdicts, summary


def ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    archive_path: str | None = None,
    dataset_slug: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Unpack each root's latest zip, or only ``archive_path``, then publish and audit its manifest.

    Files are stored as chunks in the ``unpacked`` table, and a rerun does not unpack roots that
    already have audio in it. ``dataset_slug`` identifies the source in the provenance record.
    Unpublished roots are written to ``quarantine/roots`` with the reason. A failed audit does not
    roll back the manifests; it logs a warning or, if ``strict``, raises ``AuditError``. Returns the
    same columns as ``ingest_audio_tree``.
    """
    landed_archives = read_files(spark, f"{data_dir}/landed_archives.parquet")
    output = Output.at(spark, output_dir)
    manifest, _, _ = _ingest_zips(
        landed_archives, output, settings, archive_path, dataset_slug, strict
    )
    return manifest


def audit_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Run the same ingestion as ``ingest_archives``, but return the audit results.

    Returns one row per record sampled from a published CSV manifest, with the ``verdict`` for its
    stored file and the overall ``outcome`` for its root.
    """
    landed_archives = read_files(spark, f"{data_dir}/landed_archives.parquet")
    output = Output.at(spark, output_dir)
    _, verdicts, summary = _ingest_zips(
        landed_archives, output, settings, None, None, strict
    )
    return verdicts.join(summary, "root").select(
        "root",
        F.col("draw").cast("int"),
        F.col("row_id").alias("record_no"),
        "path",
        "verdict",
        "outcome",
    )


def _plan_resumption(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Determine each chapter root's ``action`` from metadata only, without reading file contents."""
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    manifest_counts = guards.count_clips_and_reciters(manifest_rows).toDF(
        "root", "listed_clips", "listed_reciters"
    )
    action = (
        F.when(
            F.col("listed_clips") >= settings.complete_chapter_rows, steps.AUDIT_ONLY
        )
        .when(F.col("archive_path").isNull(), steps.NO_ZIP)
        .when(F.col("has_audio"), steps.REUSE_TREE)
        .otherwise(steps.EXTRACT)
    )
    root_state = pending_archives(spark, data_dir).join(manifest_counts, "root", "left")
    return root_state.withColumn("action", action)


def resume_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Resume ingestion of every chapter corpus from its current state, skipping completed steps.

    A complete manifest is only audited, and a tree that already has audio is reused. A zip is
    extracted only when neither applies. A failed audit is recorded in ``audit_summary``, and logs a
    warning or, if ``strict``, raises ``AuditError``. Returns each root's ``action``, its clip and
    reciter counts, and whether it was ``published``.
    """
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    landed_archives = read_files(spark, f"{data_dir}/landed_archives.parquet")
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    output = Output.at(spark, output_dir)
    plan = output.save(
        "resumption_plan", _plan_resumption(spark, data_dir, settings)
    ).latest()
    complete_roots = plan.filter(F.col("action") == steps.AUDIT_ONLY).select("root")
    roots_to_reuse = plan.filter(F.col("action") == steps.REUSE_TREE)
    roots_to_extract = plan.filter(F.col("action") == steps.EXTRACT)

    unpacked = _unpack_new_archives(landed_archives, roots_to_extract, output, settings)
    extracted_files = _classify_unpacked(unpacked, roots_to_extract)
    classified_files = trees.classify_trees(stored_files, roots_to_reuse).unionByName(
        extracted_files
    )
    manifest = steps.validate_manifests(classified_files, output, settings)
    published_roots = steps.get_passed_roots(manifest)

    def publish_and_audit() -> None:
        steps.publish(manifest, output, settings)
        records = ManifestStore(output).read_back(published_roots)
        existing_rows = salted_join(
            manifest_rows, complete_roots, ["root"], "row_id", how="left_semi"
        )
        rows = records.withColumnRenamed("record_no", "row_id").unionByName(
            existing_rows
        )
        store = TableStore(
            stored_files,
            trees.filter_audio_files(_get_unpacked_table(output).files("root")),
        )
        audit.write_audit_results(
            audit.audit_sample(rows, store, settings), output, strict
        )

    run_concurrently(
        spark,
        publish_and_audit,
        lambda: steps.record_provenance(
            runs.filter_runs_without_attribution(published_roots, stored_files),
            output,
            settings,
        ),
        lambda: output.quarantine("archives", archives.build_damage_report(unpacked)),
    )
    return _build_resumption_report(plan, unpacked, manifest, settings)


def _build_resumption_report(
    plan: DataFrame, unpacked: DataFrame, manifest: DataFrame, settings: Settings
) -> DataFrame:
    damaged_roots = unpacked.filter(archives.is_damaged()).select(
        "root", F.lit(True).alias("damaged")
    )
    action = F.col("action")
    extraction_failed = (action == steps.EXTRACT) & F.col("damaged")

    def resolve_count(existing_col: str, new_col: str) -> Column:
        return F.coalesce(
            F.when(action == steps.AUDIT_ONLY, F.col(existing_col)), new_col
        ).alias(new_col)

    return (
        plan.join(damaged_roots, "root", "left")
        .join(guards.count_clips_and_reciters(manifest), "root", "left")
        .fillna(0, ["n_clips", "n_reciters"])
        .select(
            "root",
            F.when(extraction_failed, guards.BAD_ARCHIVE)
            .otherwise(action)
            .alias("action"),
            resolve_count("listed_clips", "n_clips"),
            resolve_count("listed_reciters", "n_reciters"),
            (guards.chapter_outcome(settings) == guards.OK).alias("published"),
        )
    )


def _get_stored_files_table(output: Output) -> Table:
    schema = f"{FILE_CHUNKS_SCHEMA}, sha256 string"
    return output.table("stored_files", schema, options=CHUNK_TABLE_OPTIONS)


def read_repaired_store(output: Output) -> DataFrame:
    """Read the file chunks maintained by ``finish_extraction``, usable as ``stored_files`` input."""
    return _get_stored_files_table(output).replaced("path")


def finish_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Repair partially extracted trees, which a normal rerun skips because they contain audio.

    Each file in a root's latest zip is compared with the store by checksum, and missing or changed
    files are upserted into a copy of the store in ``output_dir``. The copy persists the checksums,
    so later runs do not need to read its audio. Returns each file's ``state`` before the repair.
    """
    landed_archives = read_files(spark, f"{data_dir}/landed_archives.parquet")
    target_table = _get_stored_files_table(Output.at(spark, output_dir))

    def initialize_target_table() -> None:
        if not target_table.exists():
            stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
            target_table.append(
                files_to_chunks(stored_files, settings.chunk_bytes, ["sha256"])
            )

    def compute_member_checksums() -> DataFrame:
        latest_paths = archives.get_latest_zips(landed_archives).select(
            F.col("archive_path").alias("path")
        )
        zips_to_unpack = semi_join(landed_archives, latest_paths, "path")
        files = archives.unpack_archives(zips_to_unpack, facts=["sha256"]).filter(
            archives.is_file()
        )
        return stage_to_parquet(
            files.select("archive_path", "root", "path", "size_bytes", "sha256")
        )

    _, expected_files = run_concurrently(
        spark, initialize_target_table, compute_member_checksums
    )
    versions = target_table.history().filter(is_last_chunk())
    current_checksums = versions.groupBy("path").agg(
        F.max_by("sha256", "commit").alias("current")
    )
    state = (
        F.when(F.col("current").isNull(), "absent")
        .when(F.col("current") == F.col("sha256"), "present")
        .otherwise("differs")
    )
    file_states = stage_to_parquet(
        expected_files.join(current_checksums, "path", "left").withColumn(
            "state", state
        )
    )

    files_to_repair = file_states.filter(F.col("state") != "present")
    if not files_to_repair.isEmpty():
        affected_zip_paths = files_to_repair.select(
            F.col("archive_path").alias("path")
        ).distinct()
        zips_to_unpack = semi_join(landed_archives, affected_zip_paths, "path")
        chunks = archives.unpack_archives(
            zips_to_unpack, settings.chunk_bytes, facts=["sha256"]
        )
        chunks_to_upsert = semi_join(chunks, files_to_repair, "path")
        target_table.append(
            chunks_to_upsert.withColumn("modified_at", F.current_timestamp())
        )
    return file_states.select("root", "path", "size_bytes", "state")
