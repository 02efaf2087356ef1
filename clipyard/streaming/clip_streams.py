"""Streaming clip ingestion for continuously arriving shards.

Each class is a job that can run indefinitely on the clip table; each function backfills and stops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.functions.times import format_utc_date
from clipyard.operators import clips, guards, selection
from clipyard.operators.ranking import number_rows
from clipyard.runtime import checkpoint, run_concurrently
from clipyard.schemas import CLIP_EXAMPLES_SCHEMA, MANIFEST_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.audio import WavTable, store_missing_audio
from clipyard.sinks.key_index import KeyIndex
from clipyard.sinks.output import Output, Table
from clipyard.streaming.job import ROWS_PER_RUN, StreamJob


class ClipIngestStream(StreamJob):
    """Stores the first clip to arrive per path as a WAV and appends every valid clip to a manifest."""

    name, schema, order = "clip_ingest", CLIP_EXAMPLES_SCHEMA, selection.ARRIVAL_ORDER

    def _manifest(self, output: Output) -> Table:
        return output.table(
            "verse_manifest", f"seq bigint, {MANIFEST_SCHEMA}, stored boolean"
        )

    def process(self, batch: DataFrame, output: Output) -> None:
        checked = clips.checked_clips(clips.flatten_examples(batch), self.settings)
        labelled = checkpoint(clips.label_clips(checked, self.settings))
        valid = labelled.filter(clips.is_ok())
        deduplicated = selection.get_first_clip_per_path(valid, self.order)
        # The index keeps the per-batch cost stable as the number of stored paths grows.
        index = KeyIndex(output, "stored_paths", "path string")
        absolute_path = paths.to_absolute_path(F.col("path"), self.settings.base_dir)
        existing_paths = index.get(valid.select(absolute_path.alias("path")))
        newly_stored = store_missing_audio(
            checked, deduplicated, existing_paths, WavTable(output), self.settings
        )
        run_concurrently(
            output.spark,
            lambda: self._manifest(output).append(
                selection.mark_stored(valid, newly_stored)
            ),
            lambda: index.add(newly_stored),
            lambda: output.quarantine("clips", clips.get_rejected_clips(labelled)),
        )

    def result(self) -> DataFrame:
        return self._manifest(self.output).read()


class QuotaStream(StreamJob):
    """Accepts valid clips in arrival order until their reciter reaches the cap.

    The state is one count per reciter, so a batch never reads previously accepted clips.
    """

    name, schema, order = "quota", CLIP_EXAMPLES_SCHEMA, selection.ARRIVAL_ORDER
    accepted_columns = "seq bigint, slug string, slug_rank bigint, shard string"

    def _accepted(self, output: Output) -> Table:
        return output.table(f"{self.name}_clips", self.accepted_columns)

    def _quotas(self, output: Output) -> Table:
        return output.table(f"{self.name}_used", "slug string, used bigint")

    def _admit(self, batch: DataFrame, output: Output) -> DataFrame:
        cap = self.settings.per_reciter_cap
        valid = clips.get_valid_clips(batch, self.settings).select(
            "seq", "landed_at", "shard", "slug"
        )
        return (
            selection.cap_per_slug(valid, self.order, cap)
            .join(self._quotas(output).upserted("slug"), "slug", "left")
            .withColumn("slug_rank", F.col("slug_rank") + F.coalesce("used", F.lit(0)))
            .filter(F.col("slug_rank") <= cap)
        )

    def process(self, batch: DataFrame, output: Output) -> None:
        accepted = checkpoint(self._admit(batch, output))
        self._accepted(output).append(accepted)
        quota_usage = accepted.groupBy("slug").agg(F.max("slug_rank").alias("used"))
        self._quotas(output).upsert(quota_usage, "slug")

    def result(self) -> DataFrame:
        return self._accepted(self.output).read()


class TargetStream(QuotaStream):
    """A ``QuotaStream`` that stops accepting clips once the target count is reached.

    The first run reads twice the target number of rows. No audio is read after the target is met.
    """

    name, stops_early = "target", True
    accepted_columns = "seq bigint, slug string, position bigint"

    def first_run_rows(self) -> int:
        return 2 * self.settings.target_clips

    def _n_taken(self, output: Output) -> int:
        quotas = self._quotas(output)
        return (
            quotas.exists() and quotas.upserted("slug").agg(F.sum("used")).first()[0]
        ) or 0

    def _admit(self, batch: DataFrame, output: Output) -> DataFrame:
        n_accepted = self._n_taken(output)
        n_remaining = self.settings.target_clips - n_accepted
        numbered = number_rows(
            super()._admit(batch, output), self.order, "position", limit=n_remaining
        )
        return numbered.withColumn("position", F.col("position") + n_accepted)

    def is_finished(self) -> bool:
        return self._n_taken(self.output) >= self.settings.target_clips

    def result(self) -> DataFrame:
        accepted = super().result()
        settings = self.settings
        guard_result = guards.check_verse_corpus(
            accepted, settings.target_clips, settings.min_verse_reciters
        )
        return accepted.withColumn("outcome", F.lit(guard_result.outcome))


class BalancedSubsetStream(StreamJob):
    """Maintains the seeded balanced subset of all clips seen so far.

    An evicted clip can never re-enter the subset, because new clips cannot improve its rank.
    The subset itself is therefore the only state needed, regardless of how long the stream runs.
    """

    name, schema = "balanced_subset", CLIP_EXAMPLES_SCHEMA

    def _subset(self, output: Output) -> Table:
        return output.table(
            self.name, "seq bigint, slug string, position bigint, reciter string"
        )

    def process(self, batch: DataFrame, output: Output) -> None:
        table = self._subset(output)
        valid = clips.get_valid_clips(batch, self.settings).select(
            "seq", "slug", "reciter"
        )
        candidates = valid.unionByName(table.latest().drop("position"))
        table.append(selection.balanced_subset(candidates, self.settings))

    def result(self) -> DataFrame:
        return self._subset(self.output).latest()


class DailyCountStream(StreamJob):
    """Counts clips by landing day, in source order and with no watermark, as shards can be late.

    The state holds counts per day and slug, which gives exact distinct reciter counts without
    storing a set per day. Days affected by a batch are re-aggregated and upserted.
    """

    name, schema, order = "daily_counts", CLIP_EXAMPLES_SCHEMA, selection.SOURCE_ORDER
    counters = ("n_valid", "n_wrong_rate", "n_empty", "n_samples")

    def _days(self, output: Output) -> Table:
        counts_ddl = ", ".join(f"{name} bigint" for name in (*self.counters, "n_slugs"))
        return output.table(self.name, f"landed_day string, {counts_ddl}")

    def process(self, batch: DataFrame, output: Output) -> None:
        checked = clips.checked_clips(clips.flatten_examples(batch), self.settings)
        batch_counts = checkpoint(
            checked.groupBy(
                format_utc_date(F.col("landed_at")).alias("landed_day"), "slug"
            ).agg(
                F.count_if(clips.is_ok()).alias("n_valid"),
                F.count_if(F.col("status") == clips.WRONG_RATE).alias("n_wrong_rate"),
                F.count_if(F.col("status") == clips.EMPTY).alias("n_empty"),
                F.sum(F.when(clips.is_ok(), F.col("n_samples")).otherwise(0)).alias(
                    "n_samples"
                ),
            )
        )
        slug_table = output.table("daily_slug_counts", batch_counts.schema)
        keys = ["landed_day", "slug"]
        sums = [F.sum(name).alias(name) for name in self.counters]
        totals = (
            slug_table.upserted(*keys, among=batch_counts)
            .unionByName(batch_counts)
            .groupBy(keys)
            .agg(*sums)
        )
        n_slugs = F.count_if(F.col("n_valid") > 0).alias("n_slugs")
        daily_counts = totals.groupBy("landed_day").agg(*sums, n_slugs)
        run_concurrently(
            output.spark,
            lambda: slug_table.upsert(totals, *keys),
            lambda: self._days(output).upsert(daily_counts, "landed_day"),
        )

    def result(self) -> DataFrame:
        return self._days(self.output).upserted("landed_day")


def stream_ingest_clips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Ingest the clip table in arrival order, writing audio and manifest rows exactly once."""
    job = ClipIngestStream(Output.at(spark, output_dir), settings, rows_per_run)
    return job.catch_up(f"{data_dir}/clip_examples.parquet")


def stream_cap_per_reciter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Enforce the per-reciter cap across the whole stream, keeping the earliest clips to arrive."""
    job = QuotaStream(Output.at(spark, output_dir), settings, rows_per_run)
    return job.catch_up(f"{data_dir}/clip_examples.parquet")


def stream_take_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Accept clips within the per-reciter cap until the target is met, then apply the guards."""
    job = TargetStream(Output.at(spark, output_dir), settings, rows_per_run)
    return job.catch_up(f"{data_dir}/clip_examples.parquet")


def stream_ingest_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Maintain daily counts of valid clips, rejected clips and reciters, including late shards."""
    job = DailyCountStream(Output.at(spark, output_dir), settings, rows_per_run)
    return job.catch_up(f"{data_dir}/clip_examples.parquet")


def stream_balanced_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the seeded balanced subset, with no sampling bias against late shards."""
    job = BalancedSubsetStream(Output.at(spark, output_dir), settings)
    return job.catch_up(f"{data_dir}/clip_examples.parquet")
