"""Profiling and data quality reports for the clip table, including data loss on ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.times import duration_matches, is_valid_duration
from clipyard.operators import audio, clips
from clipyard.operators.joins import salted_join
from clipyard.runtime import checkpoint
from clipyard.schemas import CLIP_EXAMPLES_SCHEMA
from clipyard.settings import DEFAULTS, Settings

# HyperLogLog sketches with 2**16 registers have a standard error of 0.4%.
_SKETCH_BITS = 16
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def validate_clips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the examples of all splits, parse verse numbers and add a validation status."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    flattened = clips.with_verse_numbers(clips.flatten_examples(examples))
    validated = flattened.withColumn("status", clips.clip_status(settings))
    return validated.drop("shard", "landed_at", "samples")


def clip_shard_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each shard's rows, valid audio and reciters, and find its most frequent reciter."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    validated = clips.checked_clips(clips.flatten_examples(examples), settings)
    reciter_stats = validated.groupBy("shard", "reciter").agg(
        F.count("*").alias("rows"),
        F.min("seq").alias("first"),
        F.count_if(clips.is_ok()).alias("valid"),
        F.sum(F.when(clips.is_ok(), F.col("n_samples")).otherwise(0)).alias("samples"),
    )
    return reciter_stats.groupBy("shard").agg(
        F.sum("rows").alias("n_rows"),
        F.min("first").alias("first_seq"),
        F.sum("valid").alias("n_valid"),
        F.sum("samples").alias("n_samples"),
        F.count("*").alias("n_reciters"),
        F.min(F.struct(-F.col("rows"), "reciter")).reciter.alias("top_reciter"),
        F.max("rows").alias("top_rows"),
    )


def reciter_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reciter name to its slug, showing which names will share a quota and a folder."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    flattened = clips.flatten_examples(examples)
    reciter_counts = checkpoint(
        clips.with_slug(flattened.groupBy("reciter").agg(F.count("*").alias("n_rows")))
    )
    slug_counts = reciter_counts.groupBy("slug").agg(
        F.count("*").alias("n_spellings"), F.sum("n_rows").alias("slug_rows")
    )
    return salted_join(
        reciter_counts, slug_counts, ["slug"], spread_by="reciter"
    ).select("reciter", "slug", "n_rows", "n_spellings", "slug_rows")


def shadowed_clips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find clips whose path collides with an earlier clip's, and flag whether the audio matches."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    valid_clips = clips.get_valid_clips(examples, settings)
    digest = audio.waveform_digest(F.col("samples")).alias("digest")
    clips_with_digest = valid_clips.select(
        "seq", "slug", "status", "source_path", "samples", digest
    )
    labelled = checkpoint(
        clips.label_clips(clips_with_digest, settings).select("seq", "path", "digest")
    )
    first_clips = labelled.groupBy("path").agg(
        F.min(F.struct("seq", "digest")).alias("stored")
    )
    return (
        salted_join(labelled, first_clips, ["path"], spread_by="seq")
        .filter(F.col("seq") != F.col("stored.seq"))
        .select(
            "seq",
            "path",
            F.col("stored.seq").alias("stored_seq"),
            (F.col("digest") == F.col("stored.digest")).alias("same_audio"),
        )
    )


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fingerprints shared by multiple clips, distinguishing duplicates from collisions.

    A fingerprint covers only the start of a clip, so ``n_waveforms`` above 1 means that different
    recordings collide.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    samples = F.col("audio.array")
    with_audio = examples.filter(F.array_size(samples) > 0)
    digest = audio.waveform_digest(samples).alias("digest")
    fingerprinted = audio.fingerprint_clips(
        with_audio.select("seq", samples.alias("samples"), digest)
    )
    fingerprint_stats = fingerprinted.groupBy("fingerprint").agg(
        F.count("*").alias("n_clips"),
        F.min("seq").alias("first_seq"),
        F.count_distinct("digest").alias("n_waveforms"),
    )
    return fingerprint_stats.filter(F.col("n_clips") > 1)


def clip_duration_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare declared durations, which manifests copy, with measured durations per reciter."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    valid_clips = clips.get_valid_clips(examples, settings)
    declared_s = F.col("duration_s")
    measured_s = F.col("n_samples") / settings.sample_rate
    has_valid_duration = is_valid_duration(declared_s)
    return valid_clips.groupBy("slug").agg(
        F.count("*").alias("n_clips"),
        F.count_if(~has_valid_duration).alias("n_unusable"),
        F.count_if(
            has_valid_duration & ~duration_matches(declared_s, measured_s)
        ).alias("n_wrong"),
        F.sum(F.when(has_valid_duration, declared_s).otherwise(0.0)).alias("claimed_s"),
        (F.sum("n_samples") / settings.sample_rate).alias("measured_s"),
    )


def pcm_round_trip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the clipping and quantization error of 16-bit PCM encoding per reciter."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    valid_clips = clips.get_valid_clips(examples, settings)
    losses = audio.measure_pcm16_loss(
        valid_clips.select("slug", "n_samples", "samples")
    )
    return losses.groupBy("slug").agg(
        F.count("*").alias("n_clips"),
        F.sum("n_samples").alias("n_samples"),
        F.sum("clipped_samples").alias("clipped_samples"),
        F.count_if(losses.clipped_samples > 0).alias("clipped_clips"),
        F.max("max_error").alias("max_error"),
    )


def approx_clip_diversity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct reciters and verse recordings per split, shuffling only HLL sketches."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    usable_clips = clips.flatten_examples(
        clips.filter_usable_examples(examples, settings)
    )
    labelled = clips.with_verse_numbers(clips.with_slug(usable_clips))
    recording_key = F.when(
        F.col("surah").isNotNull(), F.concat_ws("/", "slug", "surah", "ayah")
    )
    return labelled.groupBy("split").agg(
        F.count("*").alias("n_clips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("slug", _SKETCH_BITS)).alias(
            "approx_slugs"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg(recording_key, _SKETCH_BITS)).alias(
            "approx_recordings"
        ),
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reciter's 5th, 50th and 95th percentile of duration without reading audio."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    with_valid_duration = examples.filter(is_valid_duration(F.col("duration")))
    probabilities = {"p05_s": 0.05, "p50_s": 0.5, "p95_s": 0.95}
    quantiles = F.percentile_approx(
        "duration", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        clips.with_slug(with_valid_duration)
        .groupBy("slug")
        .agg(
            F.count("*").alias("n_clips"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
