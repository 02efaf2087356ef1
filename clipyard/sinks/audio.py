"""Idempotent verse audio sink: each clip is encoded and written once, bucketed by reciter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.operators import audio, clips, selection
from clipyard.operators.joins import filter_by_hash_bitmap
from clipyard.runtime import checkpoint, get_parallelism
from clipyard.settings import Settings
from clipyard.sinks.output import Output


class SlugTable:
    """A Parquet table bucketed by slug for efficient single-reciter reads.

    Partitioning by slug would create a small file for every rare reciter. Instead, slugs are hashed
    into one bucket per shuffle partition and sorted within it, so a read prunes to one partition
    and then skips data using page statistics. Rebalancing spreads a skewed reciter's bucket across
    multiple tasks.
    """

    def __init__(self, output: Output, name: str, columns: str):
        self.table = output.table(name, f"slug string, {columns}, bucket string")

    @staticmethod
    def _bucket(slug: Column, n_buckets: Column) -> Column:
        """Build a bucket name such as ``3-of-200``, including the count for later sessions."""
        return F.concat_ws("-of-", F.pmod(F.xxhash64(slug), n_buckets), n_buckets)

    def append(self, df: DataFrame) -> None:
        bucket = self._bucket(F.col("slug"), F.lit(get_parallelism(df.sparkSession)))
        bucketed_df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
        self.table.append(
            bucketed_df.sortWithinPartitions("bucket", "slug"), ["bucket"]
        )

    def read_slug(self, slug: str) -> DataFrame:
        n_buckets = F.substring_index("bucket", "-", -1).cast("int")
        partition_filter = F.col("bucket") == self._bucket(F.lit(slug), n_buckets)
        return (
            self.table.read()
            .filter(partition_filter & (F.col("slug") == slug))
            .drop("bucket")
        )


class WavTable:
    """A writable WAV store backed by the ``verse_audio`` table plus any ``existing`` files."""

    def __init__(self, output: Output, existing: DataFrame | None = None):
        columns = "path string, seq bigint, frames bigint, content binary"
        self.by_slug = SlugTable(output, "verse_audio", columns)
        self._existing = existing

    def paths(self) -> DataFrame:
        stored_df = self.by_slug.table.read().select("path")
        return (
            stored_df
            if self._existing is None
            else stored_df.union(self._existing.select("path"))
        )

    def frames(self) -> DataFrame:
        """Return the frame count for each ``path``. Only externally written files are probed."""
        stored_df = self.by_slug.table.read().select("path", "frames")
        if self._existing is None:
            return stored_df
        return stored_df.union(
            audio.probe(self._existing.select("path", "content")).select(
                stored_df.columns
            )
        )


def store_missing_audio(
    flat_clips_df: DataFrame,
    first_takes_df: DataFrame,
    existing_df: DataFrame,
    store: WavTable,
    settings: Settings,
) -> DataFrame:
    """Store audio for the first takes whose path is not in ``existing_df``, and return those takes.

    The anti join uses metadata columns only. Waveforms are read and encoded afterwards, so a rerun
    with nothing to add reads no audio here.
    """
    absolute_path = paths.to_absolute_path(F.col("path"), settings.base_dir)
    requested_df = first_takes_df.select(absolute_path.alias("path"), "seq", "shard")
    pending_df = checkpoint(
        requested_df.join(
            filter_by_hash_bitmap(existing_df, requested_df, "path"),
            "path",
            "left_anti",
        )
    )
    if not pending_df.isEmpty():
        waveforms_df = selection.filter_selected_examples(
            flat_clips_df, pending_df
        ).select(
            "seq",
            "reciter",
            "source_path",
            F.col("n_samples").alias("frames"),
            "samples",
        )
        encoded_df = audio.encode_wav(waveforms_df, settings.sample_rate)
        output_df = clips.with_destination(
            clips.with_verse_numbers(clips.with_slug(encoded_df)), settings
        )
        store.by_slug.append(output_df.withColumn("path", absolute_path))
    return pending_df
