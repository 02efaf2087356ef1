"""Flatten and validate nested clip examples, and assign their IDs and output paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions import labels, paths
from clipyard.functions.text import slugify
from clipyard.operators import audio
from clipyard.settings import Settings

OK = "ok"
WRONG_RATE = "wrong_rate"
EMPTY = "empty"


def flatten_examples(examples_df: DataFrame) -> DataFrame:
    """Flatten the ``audio`` struct, filling null strings with ``''`` and null numbers with zero."""
    return examples_df.select(
        *[
            name
            for name in examples_df.columns
            if name not in ("audio", "reciter", "duration")
        ],
        F.coalesce("reciter", F.lit("")).alias("reciter"),
        F.coalesce("audio.path", F.lit("")).alias("source_path"),
        F.coalesce("audio.sampling_rate", F.lit(0)).cast("long").alias("sample_rate"),
        F.coalesce(F.array_size("audio.array"), F.lit(0))
        .cast("long")
        .alias("n_samples"),
        F.coalesce("duration", F.lit(0.0)).alias("duration_s"),
        F.col("audio.array").alias("samples"),
    )


def clip_status(settings: Settings) -> Column:
    """Return a flattened clip's rejection reason, or ``ok``. Clips are never resampled."""
    return (
        F.when(F.col("sample_rate") != settings.sample_rate, WRONG_RATE)
        .when(F.col("n_samples") == 0, EMPTY)
        .otherwise(OK)
    )


def is_ok() -> Column:
    return F.col("status") == OK


def with_slug(df: DataFrame) -> DataFrame:
    return df.withColumn("slug", slugify(F.col("reciter")))


def checked_clips(flat_clips_df: DataFrame, settings: Settings) -> DataFrame:
    """Return all clips in the configured split, with ``status`` and the reciter's ``slug`` added."""
    split_df = flat_clips_df.filter(F.col("split") == settings.split)
    return with_slug(split_df.withColumn("status", clip_status(settings)))


def filter_usable_examples(examples_df: DataFrame, settings: Settings) -> DataFrame:
    """Keep valid examples from all splits, using a filter that allows Parquet predicate pushdown."""
    has_expected_rate = F.col("audio.sampling_rate") == settings.sample_rate
    return examples_df.filter(has_expected_rate & (F.array_size("audio.array") > 0))


def get_valid_clips(examples_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the clips that ingestion accepts, flattened and with ``slug`` added."""
    return checked_clips(
        flatten_examples(filter_usable_examples(examples_df, settings)), settings
    )


def with_verse_numbers(clips_df: DataFrame) -> DataFrame:
    """Add ``surah`` and ``ayah``, parsed from the source file name."""
    with_code_df = clips_df.withColumn(
        "_code", labels.extract_verse_code(F.col("source_path"))
    )
    return with_code_df.withColumns(labels.parse_verse_code(F.col("_code"))).drop(
        "_code"
    )


def with_destination(clips_df: DataFrame, settings: Settings) -> DataFrame:
    """Derive ``clip_id`` and the WAV ``path`` from ``slug``, verse numbers and ``fingerprint``."""
    slug = F.col("slug")
    name_parts = [F.col("surah"), F.col("ayah"), F.col("fingerprint")]
    root_dir = paths.to_portable_path(F.lit(settings.verse_root), settings.base_dir)
    file_name = F.concat(labels.build_verse_name(*name_parts), F.lit(".wav"))
    destination_cols = {
        "clip_id": labels.clip_id(
            settings.verse_prefix, slug, labels.build_verse_name(*name_parts, "_")
        ),
        "path": F.concat_ws("/", root_dir, slug, file_name),
    }
    return clips_df.withColumns(destination_cols).drop("fingerprint")


def label_clips(clips_df: DataFrame, settings: Settings) -> DataFrame:
    """Add manifest columns to the output of ``checked_clips`` and drop the waveforms.

    Samples are sent to Python only for clips that need a fingerprint.
    """
    with_verses_df = with_verse_numbers(clips_df)
    samples_to_fingerprint = F.when(F.col("surah").isNull() & is_ok(), F.col("samples"))
    fingerprinted_df = audio.fingerprint_clips(
        with_verses_df.withColumn("samples", samples_to_fingerprint)
    )
    return with_destination(fingerprinted_df, settings)


def get_rejected_clips(clips_df: DataFrame) -> DataFrame:
    """Return rejected clips with their ``reason`` and the columns that locate them in their shard."""
    return clips_df.filter(~is_ok()).select(
        *[name for name in ("seq", "shard", "row_no") if name in clips_df.columns],
        "reciter",
        "source_path",
        "sample_rate",
        "n_samples",
        F.col("status").alias("reason"),
    )
