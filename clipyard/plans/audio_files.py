"""List, probe and decode stored audio files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.operators import audio, guards, trees
from clipyard.operators.segments import decode_segments
from clipyard.schemas import CORPORA_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sources.chunks import read_files, read_listing


def list_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the audio files of every root, numbered in manifest order.

    To list a filesystem directory, see ``clipyard.plans.folder_ingest.list_audio_folder``.
    """
    stored_files = read_listing(spark, f"{data_dir}/stored_files.parquet")
    return trees.list_ordered_audio_files(stored_files)


def probe_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format, sample rate, channel count and duration of every stored audio file."""
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    headers = audio.probe(
        trees.filter_audio_files(stored_files).select("path", "content")
    )
    return headers.select(
        "path",
        F.when(F.col("format").isNull(), trees.UNDECODABLE)
        .otherwise("ok")
        .alias("status"),
        "format",
        "sample_rate",
        "channels",
        "frames",
        audio.measured_seconds().alias("duration_s"),
    )


def decode_wav_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored WAV, regardless of extension, to mono floats at its native sample rate."""
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    decoded = audio.decode_wav(stored_files.select("path", "content"))
    return decoded.select(
        "path", "sample_rate", "channels", "n_samples", "peak", "samples"
    )


def decode_wav_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode every stored WAV, regardless of length, into rows of ``segment_frames`` mono samples.

    Concatenating a file's segments in ``first_frame`` order gives the waveform that
    ``decode_wav_audio`` returns in a single row. Each row also includes the length and peak
    amplitude of the full waveform.
    """
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    return decode_segments(stored_files, settings.segment_frames).select(
        "path", "first_frame", "sample_rate", "file_frames", "file_peak", "samples"
    )


def audio_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored audio by detected format, sample rate and channel count.

    Also counts the files whose extension does not match their detected format.
    """
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    audio_files = trees.filter_audio_files(stored_files)
    extension = paths.extension(F.col("path")).alias("name")
    files_with_extension = audio_files.select(
        "root", "size_bytes", "content", extension
    )
    return (
        audio.probe(files_with_extension)
        .withColumns(
            {
                "seconds": audio.measured_seconds(),
                "misnamed": F.col("name") != F.col("format"),
            }
        )
        .fillna(
            {"format": "unreadable", "sample_rate": 0, "channels": 0, "seconds": 0.0}
        )
        .groupBy("format", "sample_rate", "channels")
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("root").alias("n_roots"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum("seconds").alias("total_s"),
            F.count_if("misnamed").alias("n_misnamed"),
        )
    )


def tree_ingest_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run tree ingestion, returning file status counts and the validation outcome per root."""
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    roots = trees.get_chapter_roots(corpora)
    statuses = {
        "n_ignored": trees.IGNORED,
        "n_orphans": trees.ORPHAN,
        "n_undecodable": trees.UNDECODABLE,
        "n_clips": trees.CLIP,
    }
    counts = (
        trees.classify_trees(stored_files, roots)
        .groupBy("root")
        .agg(
            *[
                F.count_if(F.col("status") == statuses[name]).alias(name)
                for name in statuses
            ],
            F.count_distinct(F.when(trees.is_clip(), F.col("reciter"))).alias(
                "n_reciters"
            ),
        )
    )
    summary = roots.join(counts, "root", "left").fillna(0)
    return summary.withColumn("outcome", guards.chapter_outcome(settings))
