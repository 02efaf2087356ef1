"""Maintenance of published manifests: guards, duplicates, paths, unlisted files and refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.functions.times import duration_matches
from clipyard.operators import clips, runs, trees
from clipyard.operators.attach import attach_audio
from clipyard.operators.joins import salted_join
from clipyard.operators.ranking import number_rows
from clipyard.runtime import checkpoint
from clipyard.schemas import CORPORA_SCHEMA, MANIFEST_COLUMNS, MANIFEST_ROWS_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.output import Output, Table
from clipyard.sources.chunks import CHUNK_TABLE_OPTIONS, read_files, read_listing

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"

_MEASURED_COLUMNS = ("reciter", "surah", "sample_rate", "duration_s")


def manifest_guards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each corpus's manifest meets the minimum row and reciter counts.

    Verse corpora count reciters by slug, as their quotas do; chapter corpora by exact name.
    """
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    reciter_counts = (
        manifest_rows.fillna({"reciter": ""}).groupBy("root", "reciter").count()
    )
    root_counts = (
        clips.with_slug(reciter_counts)
        .groupBy("root")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_names"),
            F.count_distinct("slug").alias("n_slugs"),
        )
    )

    def choose_by_kind(verse_value, chapter_value):
        return F.when(runs.is_verse(), verse_value).otherwise(chapter_value)

    n_rows = F.col("n_rows")
    n_reciters = choose_by_kind(F.col("n_slugs"), F.col("n_names"))
    min_rows = choose_by_kind(settings.target_clips, settings.complete_chapter_rows)
    min_reciters = choose_by_kind(
        settings.min_verse_reciters, settings.min_chapter_reciters
    )
    corpus_stats = corpora.join(root_counts, "root", "left").fillna(0)
    return corpus_stats.select(
        "root",
        "kind",
        n_rows,
        n_reciters.alias("n_reciters"),
        (n_rows >= min_rows).alias("complete"),
        (n_reciters >= min_reciters).alias("diverse"),
    )


def normalize_manifest_paths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each manifest path in absolute form and, if under the base directory, relative to it."""
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    rows = manifest_rows.withColumn(
        "file_path", paths.resolve_path(F.col("path"), settings.base_dir)
    )
    return rows.select(
        "row_id",
        F.col("file_path").alias("absolute_path"),
        paths.to_portable_path(F.col("file_path"), settings.base_dir).alias(
            "portable_path"
        ),
    )


def duplicate_clip_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate clip ids in each manifest, distinguishing exact duplicates from conflicts."""
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    distinct_rows = (
        manifest_rows.dropna(subset="clip_id")
        .groupBy("root", *MANIFEST_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("row_id"))
    )
    return (
        distinct_rows.withColumn(
            "file_path", paths.resolve_path(F.col("path"), settings.base_dir)
        )
        .groupBy("root", "clip_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.count_distinct("file_path").alias("n_files"),
            (F.count("*") == 1).alias("identical"),
        )
        .filter(F.col("n_rows") > 1)
    )


def unlisted_audio_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stored audio files missing from their root's manifest, e.g. orphans of a failed run."""
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    stored_files = read_listing(spark, f"{data_dir}/stored_files.parquet")
    rows = manifest_rows.withColumn(
        "file_path", paths.resolve_path(F.col("path"), settings.base_dir)
    )
    listed_paths = rows.select("root", F.col("file_path").alias("path")).distinct()
    roots_with_manifest = rows.select(
        "root", F.lit(True).alias("root_has_manifest")
    ).distinct()
    audio_files = trees.filter_audio_files(stored_files)
    return (
        salted_join(
            audio_files.select("path", "root", "size_bytes"),
            roots_with_manifest,
            ["root"],
            "path",
        )
        .join(listed_paths, ["root", "path"], "left_anti")
        .fillna({"root_has_manifest": False})
        .select("path", "root", "size_bytes", "root_has_manifest")
    )


def pack_clips(
    manifest_rows: DataFrame,
    files: DataFrame,
    output: Output,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the ``packed_clips`` table, repeating each manifest row for every chunk of its file.

    Returns one row per manifest row, with its file's size and SHA-1.
    """
    rows = manifest_rows.withColumn(
        "file_path", paths.resolve_path(F.col("path"), settings.base_dir)
    )
    packed_clips = attach_audio(rows, files, settings.chunk_bytes)
    table = output.save("packed_clips", packed_clips, options=CHUNK_TABLE_OPTIONS)
    summary_rows = table.latest().filter(F.col("sha1").isNotNull() | ~F.col("found"))
    return summary_rows.select(
        "row_id", "root", "clip_id", "file_path", "found", "size_bytes", "sha1"
    )


def attach_manifest_audio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pack every manifest row with its file's bytes into the self-contained ``packed_clips`` table.

    Rows whose file is missing are kept with ``found`` false. Returns each file's size and SHA-1.
    """
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    return pack_clips(
        manifest_rows, stored_files, Output.at(spark, output_dir), settings
    )


def get_refreshed_manifests_table(output: Output) -> Table:
    """Return the table maintained by ``refresh_manifests``; its latest write is the current state."""
    return output.table("manifest_rows", MANIFEST_ROWS_SCHEMA)


def _diff_manifests(
    existing_rows: DataFrame, measured_rows: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``old`` row, ``new`` row and ``change`` type per ``root`` and ``file_path``.

    Files listed more than once in a manifest are deduplicated, keeping the lowest ``row_id``.
    """
    old_rows = (
        existing_rows.dropna(subset="path")
        .withColumn("file_path", paths.resolve_path(F.col("path"), settings.base_dir))
        .groupBy("root", "file_path")
        .agg(F.min(F.struct("row_id", *MANIFEST_COLUMNS)).alias("old"))
    )
    new_rows = measured_rows.select(
        "root",
        paths.to_absolute_path(F.col("path"), settings.base_dir).alias("file_path"),
        F.struct(*MANIFEST_COLUMNS).alias("new"),
    )
    is_unchanged = duration_matches(F.col("old.duration_s"), F.col("new.duration_s"))
    for name in ("reciter", "surah", "sample_rate"):
        is_unchanged &= F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = (
        F.when(F.col("old").isNull(), INSERT)
        .when(F.col("new").isNull(), DELETE)
        .when(is_unchanged, KEEP)
        .otherwise(UPDATE)
    )
    return old_rows.join(new_rows, ["root", "file_path"], "full").withColumn(
        "change", change
    )


def _apply_changes(changes: DataFrame, max_row_id: int) -> DataFrame:
    """Apply the changes and return the manifest rows of the compared roots, one per clip.

    Retained rows keep their ids; inserted rows get sequential ids after ``max_row_id``.
    """
    change = F.col("change")
    column_updates = {
        name: F.when(change == UPDATE, F.col(f"new.{name}")).otherwise(F.col(name))
        for name in _MEASURED_COLUMNS
    }
    retained_rows = changes.filter(change.isin(KEEP, UPDATE)).select(
        "root", "change", "new", "old.*"
    )
    inserted_rows = changes.filter(change == INSERT).select(
        "root", "new.*", paths.path_sort_key(F.col("file_path")).alias("_order")
    )
    numbered_inserts = number_rows(inserted_rows, ["root", "_order"], "row_id")
    columns = ["row_id", "root", *MANIFEST_COLUMNS]
    return (
        retained_rows.withColumns(column_updates)
        .select(columns)
        .unionByName(
            numbered_inserts.withColumn("row_id", F.col("row_id") + max_row_id).select(
                columns
            )
        )
    )


def refresh_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile the existing chapter manifests with the stored files.

    The merged table, with one row per clip and all other roots unchanged, is written to
    ``output_dir`` and used as the baseline for later runs. Returns each file's ``change`` type.
    """
    manifest_rows = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    table = get_refreshed_manifests_table(Output.at(spark, output_dir))
    is_first_run = not table.exists()
    current_rows = manifest_rows if is_first_run else table.latest()
    chapter_roots = trees.get_chapter_roots(corpora)
    roots = checkpoint(
        current_rows.select("root").distinct().join(chapter_roots, "root", "left_semi")
    )

    classified_files = trees.classify_trees(stored_files, roots)
    flagged_rows = salted_join(
        current_rows, roots.withColumn("refresh", F.lit(True)), ["root"], "row_id"
    )
    measured_rows = trees.build_chapter_manifest(classified_files, settings)
    changes = checkpoint(
        _diff_manifests(flagged_rows.filter(F.col("refresh")), measured_rows, settings)
    )

    if is_first_run or not changes.filter(F.col("change") != KEEP).isEmpty():
        max_row_id = current_rows.agg(F.max("row_id")).first()[0] or 0
        passthrough_rows = flagged_rows.filter(F.col("refresh").isNull()).drop(
            "refresh"
        )
        table.append(passthrough_rows.unionByName(_apply_changes(changes, max_row_id)))
    return changes.select(
        "root",
        F.col("file_path").alias("path"),
        "change",
        "new.reciter",
        "new.surah",
        "new.sample_rate",
        "new.duration_s",
    )
