"""Build manifest rows from chapter directory trees laid out as ``<reciter>/<surah>.<ext>``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions import labels, paths
from clipyard.functions.text import slugify
from clipyard.operators import audio, guards
from clipyard.operators.joins import fits_broadcast, salted_join, filter_by_hash_bitmap
from clipyard.operators.ranking import number_rows_per_group
from clipyard.runtime import checkpoint
from clipyard.settings import CHAPTER, Settings

IGNORED = "ignored"
ORPHAN = "orphan"
UNDECODABLE = "undecodable"
CLIP = "clip"


def get_chapter_roots(corpora: DataFrame) -> DataFrame:
    return corpora.filter(F.col("kind") == CHAPTER).select("root")


def filter_audio_files(files: DataFrame) -> DataFrame:
    return files.filter(paths.is_audio_file(F.col("path")))


def get_roots_with_audio(files: DataFrame) -> DataFrame:
    """Return roots considered extracted: those with any audio extension, even on a hidden file."""
    return (
        files.filter(paths.has_audio_extension(F.col("path"))).select("root").distinct()
    )


def list_ordered_audio_files(files: DataFrame) -> DataFrame:
    """List each root's audio files with their ``position`` in manifest order."""
    path = F.col("path")
    audio_files = filter_audio_files(files).select(
        "path",
        "root",
        paths.strip_root(path, F.col("root")).alias("rel_path"),
        paths.extension(path).alias("extension"),
        "size_bytes",
    )
    keyed_df = audio_files.withColumn("_order", paths.path_sort_key(F.col("rel_path")))
    return number_rows_per_group(keyed_df, ["root"], ["_order"], "position").drop(
        "_order"
    )


def _status_by_name() -> Column:
    """Return why a file's path excludes it, or null. Orphans have no reciter directory."""
    path = F.col("path")
    in_subdirectory = paths.strip_root(path, F.col("root")).contains("/")
    return F.when(~paths.is_audio_file(path), IGNORED).when(~in_subdirectory, ORPHAN)


def classify_probed(probed_files: DataFrame) -> DataFrame:
    """Add ``reciter`` and ``status`` (ignored, orphan, undecodable or clip) to probed files."""
    status = (
        _status_by_name().when(F.col("format").isNull(), UNDECODABLE).otherwise(CLIP)
    )
    return probed_files.withColumns(
        {"status": status, "reciter": paths.parent_name(F.col("path"))}
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Probe and classify files. The content of files excluded by path is not sent to the probe."""
    content = F.when(_status_by_name().isNull(), F.col("content")).alias("content")
    return classify_probed(audio.probe(files.select("root", "path", content)))


def classify_trees(files: DataFrame, roots: DataFrame) -> DataFrame:
    """Apply ``classify_files`` to the given roots only, without shuffling file contents."""
    roots = roots.select("root")
    if fits_broadcast(roots):
        return classify_files(files.join(F.broadcast(roots), "root", "left_semi"))
    candidates = checkpoint(classify_files(filter_by_hash_bitmap(files, roots, "root")))
    return salted_join(candidates, roots, ["root"], spread_by="path", how="left_semi")


def is_clip() -> Column:
    return F.col("status") == CLIP


def get_skipped_files(classified_files: DataFrame) -> DataFrame:
    """Return the orphan and undecodable audio files, with the ``reason`` each was skipped."""
    skipped_files = classified_files.filter(F.col("status").isin(ORPHAN, UNDECODABLE))
    return skipped_files.select("root", "path", F.col("status").alias("reason"))


def build_chapter_manifest(
    classified_files: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Return each clip's ``root`` and manifest columns, with measured sample rate and duration."""
    path = F.col("path")
    clips = classified_files.filter(is_clip()).withColumn(
        "surah", labels.extract_chapter_number(path)
    )
    chapter_name = labels.build_chapter_name(F.col("surah"), path)
    return clips.select(
        *passthrough_cols,
        "root",
        labels.clip_id(
            settings.chapter_prefix, slugify(F.col("reciter")), chapter_name
        ).alias("clip_id"),
        paths.to_portable_path(path, settings.base_dir).alias("path"),
        "reciter",
        "surah",
        F.lit(None).cast("long").alias("ayah"),
        audio.measured_seconds().alias("duration_s"),
        "sample_rate",
    )


def with_outcome(manifest: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``outcome`` of each root's guard checks to its manifest rows."""
    outcomes = guards.count_clips_and_reciters(manifest).select(
        "root", guards.chapter_outcome(settings).alias("outcome")
    )
    return salted_join(manifest, outcomes, ["root"], spread_by="path")
