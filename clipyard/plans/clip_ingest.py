"""Ingest the clip table into a verse corpus: WAV audio, a manifest, provenance and an audit."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipyard import folders
from clipyard.functions import paths
from clipyard.operators import audio, audit, clips, guards, runs, selection
from clipyard.operators.joins import broadcast_if_small, drop_ids
from clipyard.operators.ranking import number_rows, with_running_totals
from clipyard.runtime import (
    TOP_ROWS,
    checkpoint,
    stage_to_parquet,
    run_concurrently,
    get_tuning_value,
    limit_listing_parallelism,
)
from clipyard.schemas import CLIP_EXAMPLES_SCHEMA, EXAMPLE, MANIFEST_COLUMNS
from clipyard.settings import DEFAULTS, VERSE, Settings
from clipyard.sinks.audio import SlugTable, WavTable, store_missing_audio
from clipyard.sinks.manifests import (
    ManifestError,
    ManifestStore,
    publish_relocations,
    create_single_root_df,
)
from clipyard.sinks.output import Output
from clipyard.sources.chunks import read_files
from clipyard.sources.files import FolderStore
from clipyard.sources.manifest_csv import (
    MANIFEST_FILE,
    count_records,
    plan_manifests,
    read_records,
)
from clipyard.sources.mounts import Mount

log = logging.getLogger(__name__)

# Maps each manifest record to its source row, since the CSV has no column for that.
_SELECTION_SCHEMA = "root string, position bigint, path string, seq bigint"


@dataclass(frozen=True)
class SubsetRun:
    """A subset run's selected ``clips``, newly ``written`` absolute paths and ``guard`` result."""

    clips: DataFrame
    written: DataFrame
    guard: guards.GuardResult


def ingest_subset(
    examples: DataFrame, output: Output, settings: Settings = DEFAULTS
) -> SubsetRun:
    """Build a balanced subset from any DataFrame of clip examples and write it under ``output``.

    The output folder acts as the working directory, so relative paths in the corpus's
    ``manifest.csv`` resolve to the WAV files inside it. If a name is too long for the file system,
    ``relocated_files.csv`` next to the manifest records the actual location. If a guard fails, the
    audio is kept for the next attempt to reuse, but nothing else is published. An existing
    manifest that meets the target is only audited, regardless of what wrote it. A failed audit
    raises ``AuditError``.
    """
    root_df = create_single_root_df(output.spark, settings.verse_root)
    store = FolderStore(Mount(output.folder, settings.base_dir), settings.base_dir)
    ranges = plan_manifests(root_df, store.mount)
    records = read_records(ranges, store.mount)
    has_manifest = store.mount.exists(f"{settings.verse_root}/{MANIFEST_FILE}")
    count_row = has_manifest and count_records(ranges).first()
    if count_row and count_row.n_records >= settings.target_clips:
        log.info(
            "the manifest of %s meets the target and is only audited",
            settings.verse_root,
        )
        records = checkpoint(records.fillna({"reciter": ""}))
        selections = output.table("selections", _SELECTION_SCHEMA).replaced("root")
        numbered_records = records.withColumnRenamed("record_no", "position")
        records_with_seq = numbered_records.join(
            selections, ["root", "position", "path"], "left"
        )
        run = SubsetRun(
            records_with_seq,
            records.select("path").limit(0),
            guards.GuardResult(guards.OK),
        )
    else:
        run = _select_and_store(examples, store, output, settings)
    if run.guard.passed:
        audit_table = output.save(
            "audits", audit.audit_single_manifest(records, store, settings)
        )
        audit.require_passed(audit_table.latest())
    return run


def _select_and_store(
    examples: DataFrame, store: FolderStore, output: Output, settings: Settings
) -> SubsetRun:
    """Rank a narrow projection, then read, label and encode only the selected clips in one pass."""
    spark = output.spark
    root_df = create_single_root_df(output.spark, settings.verse_root)

    def get_candidates(df: DataFrame) -> DataFrame:
        return clips.get_valid_clips(df, settings).select("seq", "shard", "slug")

    subset = selection.draw_subset(examples, get_candidates, settings)
    selected_clips = selection.filter_selected_examples(
        clips.flatten_examples(examples), subset
    )
    encoded = stage_to_parquet(
        audio.encode_wav(
            selected_clips.drop("split", "landed_at"), settings.sample_rate
        )
    )
    clip_metadata = encoded.drop("content").join(
        subset.select("seq", "slug", "position"), "seq"
    )
    labelled = clips.with_destination(clips.with_verse_numbers(clip_metadata), settings)
    manifest = checkpoint(labelled.withColumn("root", F.lit(settings.verse_root)))
    is_small = settings.target_clips <= get_tuning_value(spark, TOP_ROWS)
    if is_small:
        # With so few narrow rows, counting and grouping are faster without a shuffle.
        manifest = manifest.coalesce(1)

    def store_first_clip_per_path() -> DataFrame:
        first_clips = selection.get_first_clip_per_path(manifest, ["position"]).select(
            "seq",
            F.lit(settings.verse_root).alias("root"),
            paths.to_absolute_path(F.col("path"), settings.base_dir).alias("path"),
        )
        files = checkpoint(store.locate(first_clips))
        missing_files = files.filter(~F.col("exists")).select("seq", "stored_at")
        store.add(
            encoded.join(
                missing_files.hint("broadcast" if is_small else "shuffle_hash"), "seq"
            )
        )
        return files

    files, guard = run_concurrently(
        spark,
        store_first_clip_per_path,
        lambda: guards.check_verse_corpus(
            manifest, settings.target_clips, settings.min_verse_reciters
        ),
    )
    if guard.passed:
        manifest_store = ManifestStore(output, settings)
        run_concurrently(
            spark,
            lambda: manifest_store.publish(manifest, F.col("position")),
            lambda: output.table("selections", _SELECTION_SCHEMA).append(manifest),
            lambda: runs.record_provenance_if_absent(
                runs.describe_current_run(root_df, VERSE, settings), output, settings
            ),
            lambda: publish_relocations(files, output, store),
        )
        # Write the manifest file last, because a rerun treats it as the completion marker.
        if manifest_store.install(root_df, store.mount, MANIFEST_FILE).isEmpty():
            raise ManifestError(
                f"{MANIFEST_FILE} cannot be written in {settings.verse_root}"
            )
    else:
        log.warning(
            "no manifest is published in %s: %s", output.folder, guard.complaint
        )
    return SubsetRun(manifest, files.filter(~F.col("exists")).select("path"), guard)


def ingest_clip_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a reproducible, reciter-balanced corpus of WAV files from the clip table.

    ``settings`` provides the target size, per-reciter cap, seed and audit size. Returns the
    manifest row for each selected ``seq``, with the guard ``outcome``. See ``ingest_subset``.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    run = ingest_subset(examples, Output.at(spark, output_dir), settings)
    return run.clips.select(
        "seq", *MANIFEST_COLUMNS, F.lit(run.guard.outcome).alias("outcome")
    )


def grow_clip_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_target: int = 1_500,
) -> DataFrame:
    """Ingest a pilot subset, then extend it in place, writing only the new audio.

    A smaller subset is always a prefix of a larger one with the same seed and cap. Returns the
    clips of the larger subset; ``written_in`` is 2 if the second run stored the file, otherwise 1.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    output = Output.at(spark, output_dir)
    ingest_subset(examples, output, replace(settings, target_clips=first_target))
    second_run = ingest_subset(examples, output, settings)
    new_paths = second_run.written.select(
        paths.to_portable_path(F.col("path"), settings.base_dir).alias("path"),
        F.lit(2).alias("written_in"),
    )
    clips_with_run = second_run.clips.join(new_paths, "path", "left").fillna(
        {"written_in": 1}
    )
    return clips_with_run.select("seq", "position", "path", "written_in")


def _store_whole_split(
    examples: DataFrame,
    store: WavTable,
    output: Output,
    settings: Settings,
    least_reciters: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store a split's audio, quarantine rejected clips and publish the manifest if guards pass.

    Returns the valid clips, the first clip per path and the newly written clips.
    """
    validated = clips.checked_clips(clips.flatten_examples(examples), settings)
    labelled = checkpoint(
        clips.label_clips(validated.drop("split", "landed_at"), settings)
    )
    valid_clips = labelled.filter(clips.is_ok())
    first_clips = checkpoint(
        selection.get_first_clip_per_path(valid_clips, selection.SOURCE_ORDER)
    )
    written, guard, _ = run_concurrently(
        output.spark,
        lambda: store_missing_audio(
            validated, first_clips, store.paths(), store, settings
        ),
        lambda: guards.check_verse_corpus(valid_clips, 1, least_reciters),
        lambda: output.quarantine("clips", clips.get_rejected_clips(labelled)),
    )
    if guard.passed:
        manifest = valid_clips.withColumn("root", F.lit(settings.verse_root))
        ManifestStore(output, settings).publish(manifest, F.col("seq"))
    else:
        log.warning(
            "no manifest is published in %s: %s", output.folder, guard.complaint
        )
    return valid_clips, first_clips, written


def ingest_all_clips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest every valid clip in the split, with no cap, and quarantine the rejected ones.

    Audio is written to the ``verse_audio`` table, since a full split has too many files for a
    folder. Returns each clip's manifest row; ``stored`` flags the clip whose audio is stored at
    that path.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    output = Output.at(spark, output_dir)
    valid_clips, first_clips, _ = _store_whole_split(
        examples, WavTable(output), output, settings, settings.min_verse_reciters
    )
    return selection.mark_stored(valid_clips, first_clips).select(
        "seq", *MANIFEST_COLUMNS, "stored"
    )


def read_shards(spark: SparkSession, folder: str, split: str = "*") -> DataFrame:
    """Read the shards of one ``split``, or all splits, into the clip table schema plus ``row_no``.

    A shard is either a single ``<split>-<anything>.parquet`` file, identified by its file name, or
    the files in the partition ``split=<split>/shard=<name>``, ordered by name. Files from other
    splits are not opened. ``row_no`` is the 1-based row number within a shard, and ``seq`` is the
    0-based row index across all shards ordered by name. Computing them reads only row counts.
    """
    limit_listing_parallelism(spark)
    reader = spark.read.schema(EXAMPLE)
    escaped_folder = folders.escape_glob(folder)
    if folders.has_glob_match(spark, folder, f"split={split}"):
        reader = spark.read.schema(f"{EXAMPLE}, split string, shard string")
        rows = reader.option("basePath", folder).parquet(
            f"{escaped_folder}/split={split}"
        )
        # Spark writes an empty partition value as null.
        split_col = F.col("split")
        shard_col = F.coalesce("shard", F.lit(""))
    elif folders.has_glob_match(spark, folder, f"{split}-*.parquet"):
        rows = reader.option("pathGlobFilter", f"{split}-*.parquet").parquet(
            escaped_folder
        )
        # Spark percent-encodes file names. Escape "+" so that it is not decoded as a space.
        shard_col = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        split_col = F.substring_index(shard_col, "-", 1)
    elif folders.exists(spark, folder):
        return spark.createDataFrame([], f"{CLIP_EXAMPLES_SCHEMA}, row_no bigint")
    else:
        raise FileNotFoundError(f"the folder of shards {folder} does not exist")

    rows_with_metadata = rows.select(
        split_col.alias("split"),
        shard_col.alias("shard"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *StructType.fromDDL(EXAMPLE).names,
        "_metadata.file_path",
        "_metadata.row_index",
    )
    sort_keys = ["shard", "split", "file_path"]
    file_start = F.col("start")
    row_index = F.col("row_index")
    end_offsets = with_running_totals(
        rows_with_metadata.groupBy(sort_keys).count(),
        sort_keys,
        {"end": F.col("count")},
    )
    start_offsets = checkpoint(
        end_offsets.withColumn("start", F.col("end") - F.col("count"))
        .withColumn(
            "shard_start", F.min(file_start).over(Window.partitionBy("shard", "split"))
        )
        .select("file_path", "start", "shard_start")
    )
    return rows_with_metadata.join(
        broadcast_if_small(start_offsets), "file_path"
    ).select(
        (file_start + row_index).alias("seq"),
        *rows_with_metadata.columns[:-2],
        (file_start - F.col("shard_start") + row_index + 1).alias("row_no"),
    )


def ingest_shards(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Like ``ingest_all_clips``, but read a dataset's raw shard files, whose rows have no ID.

    See ``read_shards`` for the supported ``folder`` layouts. Every clip, including quarantined
    ones, records its source ``shard`` and ``row_no``. Returns the valid clips with their manifest
    ``position``.
    """
    examples = read_shards(spark, folder, settings.split)
    output = Output.at(spark, output_dir)
    valid_clips, first_clips, _ = _store_whole_split(
        examples, WavTable(output), output, settings, settings.min_verse_reciters
    )
    label_columns = ["slug", "surah", "ayah", "path"]
    numbered = number_rows(
        valid_clips.select("seq", "shard", "row_no", *label_columns),
        ["seq"],
        "position",
    )
    flagged = selection.mark_stored(numbered, first_clips)
    return flagged.select("shard", "row_no", "position", *label_columns, "stored")


def resume_clip_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resume an interrupted ingestion: write the missing audio and republish the full manifest.

    Existing files are never modified, even if corrupt. Returns one row per path, with its action
    (``kept`` or ``written``) and the file's current number of ``frames``.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    in_corpus = F.col("path").startswith(settings.verse_root + "/")
    output = Output.at(spark, output_dir)
    store = WavTable(output, existing=stored_files.filter(in_corpus))
    _, first_clips, written = _store_whole_split(
        examples, store, output, settings, least_reciters=1
    )

    portable_path = paths.to_portable_path(F.col("path"), settings.base_dir).alias(
        "path"
    )
    frame_counts = store.frames().select(portable_path, "frames")
    actions = written.select(portable_path, F.lit("written").alias("action"))
    return (
        first_clips.join(actions, "path", "left")
        .join(frame_counts, "path", "left")
        .fillna({"action": "kept"})
        .select("path", "n_clips", F.col("seq").alias("first_seq"), "action", "frames")
    )


def encoded_clips(output: Output) -> SlugTable:
    """Return the table that ``encode_pcm16`` writes to."""
    schema = "seq bigint, size_bytes bigint, sha1 string, content binary"
    return SlugTable(output, "encoded_clips", schema)


def encode_pcm16(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Encode every valid clip as a mono 16-bit WAV and append it to a table readable by reciter.

    Clips already in the table are skipped. Returns the size and SHA-1 of each WAV.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    slug_table = encoded_clips(Output.at(spark, output_dir))
    valid_clips = clips.get_valid_clips(examples, settings)
    new_clips = valid_clips.select("seq", "slug", "samples")
    if slug_table.table.exists():
        new_clips = drop_ids(new_clips, slug_table.table.read(), "seq")
    encoded = audio.encode_wav(new_clips, settings.sample_rate)
    size_bytes = F.octet_length("content").cast("long")
    slug_table.append(
        encoded.withColumns({"size_bytes": size_bytes, "sha1": F.sha1("content")})
    )
    return slug_table.table.read().select("seq", "slug", "size_bytes", "sha1")
