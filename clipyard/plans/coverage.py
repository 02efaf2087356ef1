"""Recording coverage and gaps per reciter.

The collected sets are bounded regardless of data size: at most 114 chapters or 286 verses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions import labels
from clipyard.operators import audio, clips, trees
from clipyard.operators.joins import salted_join
from clipyard.runtime import checkpoint
from clipyard.schemas import CLIP_EXAMPLES_SCHEMA, CORPORA_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sources.chunks import read_files


def chapter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chapters each reciter is missing relative to others in the same chapter corpus."""
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    recordings = trees.classify_trees(
        stored_files, trees.get_chapter_roots(corpora)
    ).filter(trees.is_clip())
    reciter_stats = checkpoint(
        recordings.withColumn("surah", labels.extract_chapter_number(F.col("path")))
        .groupBy("root", "reciter")
        .agg(
            F.count("*").alias("n_clips"),
            F.count_if(F.col("surah").isNull()).alias("n_unlabelled"),
            F.collect_set("surah").alias("own"),
        )
    )
    chapters = reciter_stats.select("root", F.explode("own").alias("surah"))
    chapters_by_root = chapters.groupBy("root").agg(
        F.sort_array(F.collect_set("surah")).alias("known")
    )
    return salted_join(
        reciter_stats, chapters_by_root, ["root"], spread_by="reciter"
    ).select(
        "root",
        "reciter",
        "n_clips",
        "n_unlabelled",
        F.size("own").cast("long").alias("n_chapters"),
        F.array_except(F.coalesce("known", "own"), "own").alias("missing"),
    )


def verse_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count recorded verses per reciter and chapter, and those missing relative to other reciters."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    valid_clips = clips.get_valid_clips(examples, settings)
    reciter_stats = checkpoint(
        clips.with_verse_numbers(valid_clips)
        .groupBy("slug", "surah")
        .agg(F.count("*").alias("n_clips"), F.collect_set("ayah").alias("own"))
    )
    verses = reciter_stats.select("surah", F.explode("own").alias("ayah"))
    verses_by_surah = verses.groupBy("surah").agg(F.collect_set("ayah").alias("known"))
    missing_verses = F.array_except("known", "own")
    return reciter_stats.join(F.broadcast(verses_by_surah), "surah").select(
        "slug",
        "surah",
        "n_clips",
        F.size("own").cast("long").alias("n_verses"),
        F.size(missing_verses).cast("long").alias("n_missing"),
        F.array_min(missing_verses).alias("first_missing"),
    )


def reciter_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the valid audio in the clip table and the chapter corpora by reciter slug."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    stored_files = read_files(spark, f"{data_dir}/stored_files.parquet")
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    valid_clips = clips.get_valid_clips(examples, settings)
    verse_totals = valid_clips.groupBy("slug").agg(
        F.count("*").alias("verse_clips"),
        (F.sum("n_samples") / settings.sample_rate).alias("verse_s"),
    )
    recordings = trees.classify_trees(
        stored_files, trees.get_chapter_roots(corpora)
    ).filter(trees.is_clip())
    chapter_totals = (
        clips.with_slug(recordings)
        .groupBy("slug")
        .agg(
            F.count("*").alias("chapter_clips"),
            F.sum(audio.measured_seconds()).alias("chapter_s"),
            F.count_distinct("root").alias("n_roots"),
        )
    )
    return verse_totals.join(chapter_totals, "slug", "full").fillna(0)
