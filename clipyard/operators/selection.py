"""Select clips in seeded order, subject to a per-reciter cap and an overall target count.

Ranking within each slug, applying the cap and then limiting to the target is equivalent to
iterating over the clips and accepting each one while both limits allow, but needs no sequential
pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.operators.joins import keep_ids
from clipyard.operators.ranking import top_n_per_group, number_rows
from clipyard.runtime import TOP_ROWS, checkpoint, get_parallelism, get_tuning_value
from clipyard.settings import Settings

SOURCE_ORDER = ("seq",)
SHUFFLED_ORDER = ("random_key", "seq")
ARRIVAL_ORDER = ("landed_at", "seq")

# Use several blocks per partition to reduce skew when blocks are hash-partitioned.
_BLOCKS_PER_PARTITION = 4
_SMALL_SELECTION_ROWS = 10_000
# The first attempt samples _LOOKAHEAD_FACTOR rows per target clip, and only runs if the table is
# more than _MIN_REDUCTION_FACTOR times the size of that sample.
_LOOKAHEAD_FACTOR = 3
_MIN_REDUCTION_FACTOR = 10


def random_key(seed: int | Column, row_id: Column) -> Column:
    """Return the hex MD5 of ``<seed>:<row id>``, a sort key for reproducible random ordering."""
    return F.md5(
        F.concat(F.lit(seed).cast("string"), F.lit(":"), row_id.cast("string"))
    )


def random_key_fraction(key: Column) -> Column:
    """Map a random key to a uniformly distributed value in [0, 1), preserving sort order."""
    return F.conv(F.substring(key, 1, 12), 16, 10).cast("long") / 16**12


def with_random_key(
    df: DataFrame, seed: int | Column, id_column: str = "seq"
) -> DataFrame:
    return df.withColumn("random_key", random_key(seed, F.col(id_column)))


def number_shuffled_rows(
    df: DataFrame, limit: int | None = None, id_column: str = "seq"
) -> DataFrame:
    """Add each row's ``position`` in random key order and keep the first ``limit`` rows."""
    n_blocks = _BLOCKS_PER_PARTITION * get_parallelism(df.sparkSession)
    block_id = (random_key_fraction(F.col("random_key")) * n_blocks).cast("int")
    return number_rows(df, ["random_key", id_column], "position", limit, block_id)


def sample_n(df: DataFrame, n: int, seed: int, id_column: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly ``n`` rows, or all rows if there are fewer."""
    keyed_df = with_random_key(df, seed, id_column)
    return number_shuffled_rows(keyed_df, n, id_column).select(*df.columns)


def cap_per_slug(clips: DataFrame, order_by: Sequence[str], cap: int) -> DataFrame:
    """Keep each slug's first ``cap`` clips and add their ``slug_rank``."""
    return top_n_per_group(clips, ["slug"], order_by, cap, "slug_rank")


def selection_order(settings: Settings) -> Sequence[str]:
    return SHUFFLED_ORDER if settings.shuffle else SOURCE_ORDER


def balanced_subset(clips: DataFrame, settings: Settings) -> DataFrame:
    """Return the first ``target_clips`` valid clips within the per-reciter cap.

    Adds ``slug_rank`` and ``position``. Pass narrow rows, because every input column is shuffled.
    Returns fewer rows if there are not enough clips.
    """
    keyed_df = with_random_key(clips, settings.seed)
    capped_df = cap_per_slug(
        keyed_df, selection_order(settings), settings.per_reciter_cap
    )
    if settings.target_clips > get_tuning_value(clips.sparkSession, TOP_ROWS):
        capped_df = checkpoint(capped_df)
    if settings.shuffle:
        return number_shuffled_rows(capped_df, settings.target_clips)
    return number_rows(capped_df, SOURCE_ORDER, "position", settings.target_clips)


def get_first_clip_per_path(clips: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the ``seq`` and ``shard`` of the first clip for each ``path``, plus ``n_clips``.

    Clips that share a destination path all get a manifest row, but only the first one's audio is
    stored.
    """
    first_clip = F.min(F.struct(*dict.fromkeys([*order_by, "seq", "shard"])))
    first_clips = clips.groupBy("path").agg(
        first_clip.alias("take"), F.count("*").alias("n_clips")
    )
    return first_clips.select("path", "take.seq", "take.shard", "n_clips")


def mark_stored(clips: DataFrame, stored_clips: DataFrame) -> DataFrame:
    """Add a ``stored`` flag to each clip. The join key ``seq`` is unique, so there is no skew."""
    stored_flags = stored_clips.select("seq", F.lit(True).alias("stored"))
    return clips.join(stored_flags, "seq", "left").fillna({"stored": False})


def filter_selected_examples(
    examples: DataFrame, selected: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Return the ``examples`` whose ``seq`` and ``shard`` are in ``selected``, including audio.

    A small selection also adds a ``shard`` filter, so the scan can prune the row groups of other
    shards instead of reading the whole table. Pass a ``predicate`` that matches the same rows to
    avoid the join.
    """
    shards = [
        row.shard for row in selected.select("shard").take(_SMALL_SELECTION_ROWS + 1)
    ]
    if not shards:
        return examples.limit(0)
    is_small_selection = len(shards) <= _SMALL_SELECTION_ROWS
    if is_small_selection:
        examples = examples.filter(F.col("shard").isin(sorted(set(shards))))
    if predicate is not None:
        return examples.filter(predicate)
    if is_small_selection:
        return examples.join(F.broadcast(selected.select("seq")), "seq", "left_semi")
    return keep_ids(examples, selected, "seq")


def draw_subset(
    examples: DataFrame,
    candidates_of: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> DataFrame:
    """Return the ``balanced_subset`` of ``candidates_of(examples)``, minimizing audio reads.

    Clips after the one that reaches the target cannot affect the subset, and the order depends
    only on ``seq``. When the target is much smaller than the table, a prefix of the shuffled order
    is therefore tried first, falling back to all rows if it yields too few clips. The result is
    the same either way.
    """
    sample_size = _LOOKAHEAD_FACTOR * settings.target_clips
    if settings.shuffle and _MIN_REDUCTION_FACTOR * sample_size < (
        n_examples := examples.count()
    ):
        is_sampled = (
            random_key_fraction(random_key(settings.seed, F.col("seq"))) * n_examples
            < sample_size
        )
        sample_df = filter_selected_examples(
            examples, examples.filter(is_sampled), is_sampled
        )
        subset = checkpoint(balanced_subset(candidates_of(sample_df), settings))
        if subset.count() >= settings.target_clips:
            return subset
    return checkpoint(balanced_subset(candidates_of(examples), settings))
