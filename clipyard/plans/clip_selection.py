"""Jobs that shuffle, cap and sample the clip table, and reports on what those runs select."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import clips, selection
from clipyard.operators.joins import salted_join
from clipyard.operators.ranking import with_running_totals
from clipyard.runtime import checkpoint
from clipyard.schemas import CLIP_EXAMPLES_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.output import Output


def _compute_clip_statuses(examples: DataFrame, settings: Settings) -> DataFrame:
    """Return ``seq``, ``slug`` and ``status`` for the split's clips, scanning the audio once."""
    flattened = clips.flatten_examples(examples)
    return checkpoint(
        clips.checked_clips(flattened, settings).select("seq", "slug", "status")
    )


def seeded_shuffle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign every row in the split its position in the seeded random order.

    Shards are clustered by reciter, so taking the first rows would favour a few reciters.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    split_rows = examples.filter(F.col("split") == settings.split).select(
        "seq", "shard", "reciter"
    )
    shuffled = selection.number_shuffled_rows(
        selection.with_random_key(split_rows, settings.seed)
    )
    return shuffled.select("seq", "position", "shard", "reciter")


def cap_per_reciter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep each reciter's first valid clips, up to the cap. Rejected clips do not count."""
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    valid_clips = clips.get_valid_clips(examples, settings)
    clip_metadata = valid_clips.select("seq", "slug", "reciter", "n_samples")
    capped = selection.cap_per_slug(
        clip_metadata, selection.SOURCE_ORDER, settings.per_reciter_cap
    )
    return capped.select("seq", "slug", "slug_rank", "reciter", "n_samples")


def select_large_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    share: float = 0.5,
) -> DataFrame:
    """Sample a balanced subset whose target size is the fraction ``share`` of all valid clips.

    Writes the selected examples, including audio, to the ``subset_examples`` table and their
    order to ``subset_order``, which is returned.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    valid_clips = checkpoint(
        clips.get_valid_clips(examples, settings).select("seq", "shard", "slug")
    )
    subset_settings = replace(settings, target_clips=int(valid_clips.count() * share))
    output = Output.at(spark, output_dir)
    subset = selection.balanced_subset(valid_clips, subset_settings).drop("random_key")
    subset_order = output.save("subset_order", subset).latest()
    output.save(
        "subset_examples", selection.filter_selected_examples(examples, subset_order)
    )
    return subset_order.select("seq", "slug", "position", "slug_rank")


def clip_ingest_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the split's rows per reciter by their outcome in a subset run.

    A row is ``not_reached`` if it sorts after the row that meets the target, and ``over_cap`` if
    it sorts after the row that fills its reciter's quota. Both outcomes depend only on those two
    cutoff rows; the remaining rows are classified by their validation status.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    statuses = _compute_clip_statuses(examples, settings)
    sort_keys = selection.selection_order(settings)
    sort_key_struct = F.struct(*sort_keys)
    meets_target = F.col("position") == settings.target_clips
    fills_quota = F.col("slug_rank") == settings.per_reciter_cap
    accepted = selection.balanced_subset(
        statuses.filter(clips.is_ok()).drop("status"), settings
    )
    cutoffs = checkpoint(accepted.filter(meets_target | fills_quota))

    target_cutoff = cutoffs.filter(meets_target).select(*sort_keys).first()
    if target_cutoff:
        not_reached = sort_key_struct > F.struct(
            *[F.lit(target_cutoff[name]).alias(name) for name in sort_keys]
        )
    else:
        not_reached = F.lit(settings.target_clips <= 0)
    quota_cutoffs = cutoffs.filter(fills_quota).select(
        "slug", sort_key_struct.alias("quota_end")
    )
    over_cap = (sort_key_struct > F.col("quota_end")) | F.lit(
        settings.per_reciter_cap <= 0
    )
    outcome = (
        F.when(not_reached, "not_reached")
        .when(over_cap, "over_cap")
        .when(clips.is_ok(), "accepted")
        .otherwise(F.col("status"))
    )
    with_cutoffs = salted_join(
        selection.with_random_key(statuses, settings.seed),
        quota_cutoffs,
        ["slug"],
        "seq",
    )
    outcome_names = (
        "accepted",
        "over_cap",
        clips.WRONG_RATE,
        clips.EMPTY,
        "not_reached",
    )
    return (
        with_cutoffs.select("slug", outcome.alias("fate"))
        .groupBy("slug")
        .agg(
            *[
                F.count_if(F.col("fate") == name).alias(f"n_{name}")
                for name in outcome_names
            ]
        )
    )


def ingest_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, every: int = 200
) -> DataFrame:
    """Simulate a capped run in source order to show the cost and coverage of each target size.

    Returns cumulative counts of rows read and reciters seen, at intervals of ``every`` accepted
    clips and at the last accepted clip.
    """
    examples = spark.read.schema(CLIP_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/clip_examples.parquet"
    )
    statuses = _compute_clip_statuses(examples, settings)
    valid_clips = statuses.filter(clips.is_ok()).drop("status")
    accepted = selection.cap_per_slug(
        valid_clips, selection.SOURCE_ORDER, settings.per_reciter_cap
    )
    accepted_ranks = checkpoint(accepted.select("seq", "slug_rank"))

    # Each row gets a read event with rank 0, which sorts just before that row's accept event.
    events = statuses.select("seq", F.lit(0).alias("slug_rank")).unionByName(
        accepted_ranks
    )
    rank = F.col("slug_rank")
    n_accepted = F.col("n_accepted")
    count_conditions = {
        "n_accepted": rank > 0,
        "n_read": rank == 0,
        "n_slugs": rank == 1,
    }
    increments = {
        name: condition.cast("long") for name, condition in count_conditions.items()
    }
    is_milestone = (n_accepted % every == 0) | (n_accepted == accepted_ranks.count())
    return (
        with_running_totals(events, ["seq", "slug_rank"], increments)
        .filter((rank > 0) & is_milestone)
        .select("n_accepted", "seq", "n_read", "n_slugs")
    )
