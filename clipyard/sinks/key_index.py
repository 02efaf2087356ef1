"""An LSM-style index of unique keys whose lookup cost scales with the query, not the index size.

Each commit is a *run*: keys are hashed into fixed-size buckets, one sorted Parquet file each, so a
larger run has more buckets rather than larger ones. Two narrow columns store each bucket's Bloom
filter. A lookup first reads the filters of the buckets that its keys hash to, then reads the keys
only from buckets with a possible match.

Compaction is size-tiered: runs of similar size form a tier, and a full tier is merged into one run
of the next. The run count and write amplification therefore grow logarithmically with index size.
"""

from functools import reduce
from itertools import takewhile
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipyard import folders
from clipyard.runtime import INDEX_BUCKET_ROWS, checkpoint, get_tuning_value
from clipyard.sinks.output import Output

_RUNS_PER_TIER = 4
# Large enough that, in practice, hashing never leaves a bucket empty and without a file.
_MIN_BUCKET_ROWS = 128
# Maximum number of buckets to read by explicit path. Larger lookups scan all runs.
_MOST_BUCKETS = 20_000
# Blocked Bloom filter: all bits of a key are in one 64-bit word. False positive rate is about 0.5%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 6


class IndexRun(NamedTuple):
    commit: str
    n_rows: int
    n_buckets: int


def _size_tier(n_rows: int) -> int:
    return int(log(n_rows, _RUNS_PER_TIER))


def count_runs_to_merge(run_sizes: list[int], n_new: int) -> int:
    """Return how many runs to compact with the new rows, given run sizes ordered newest first."""
    n_merged = 0
    while True:
        candidates = list(
            takewhile(
                lambda size: _size_tier(size) <= _size_tier(n_new), run_sizes[n_merged:]
            )
        )
        if len(candidates) < _RUNS_PER_TIER - 1:
            # Still merge lower-tier runs: later compactions could not reach them behind a larger run.
            candidates = [
                size for size in candidates if _size_tier(size) < _size_tier(n_new)
            ]
        if not candidates:
            return n_merged
        n_merged, n_new = n_merged + len(candidates), n_new + sum(candidates)


class KeyIndex:
    """An index of narrow rows with the given ``columns``, the first of which is a unique key.

    Like any table in a micro-batch, it is written at most once and reads return the pre-batch state.
    """

    def __init__(self, output: Output, name: str, columns: str):
        self._spark = output.spark
        self._columns = StructType.fromDDL(columns).names
        self._key = self._columns[0]
        self._table = output.table(
            name, f"{columns}, word int, bits bigint, bucket int"
        )

    def runs(self) -> list[IndexRun]:
        """Return the active runs, newest first. Each run's marker points to the next older run."""
        runs = []
        latest_path = next(self._table.newest_first(), "")
        commit = latest_path.rpartition("=")[2]
        while commit:
            (marker,) = folders.glob_relative_paths(
                self._spark, f"{self._folder(commit)}/_RUN", "[0-9]*"
            )
            n_rows, n_buckets, previous_commit = marker.split("-")
            runs.append(IndexRun(commit, int(n_rows), int(n_buckets)))
            commit = previous_commit
        return runs

    def _folder(self, commit: str) -> str:
        return f"{self._table.path}/commit={commit}"

    def _place(self, n_rows: int, n_buckets: int) -> list[Column]:
        """Return a key's ``bucket`` and Bloom filter ``word`` index for a run of the given size."""
        key_hash = F.xxhash64(self._key)
        n_words = ceil(n_rows / n_buckets / _KEYS_PER_WORD)
        bucket = F.pmod(key_hash, F.lit(n_buckets))
        word = F.shiftrightunsigned(key_hash, 32) % n_words
        return [bucket.cast("int").alias("bucket"), word.cast("int").alias("word")]

    def _mask(self) -> Column:
        key_hash = F.xxhash64(self._key, F.lit(1))
        one = F.lit(1).cast("long")
        positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        ]
        bits = [
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        ]
        return reduce(Column.bitwiseOR, bits)

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as a new run, compacting any tier it fills. Its keys must all be new."""
        n_rows, runs = df.count(), self.runs()
        if not n_rows:
            return
        df = df.select(self._columns)
        n_merged = count_runs_to_merge([run.n_rows for run in runs], n_rows)
        if runs_to_merge := runs[:n_merged]:
            n_rows += sum(run.n_rows for run in runs_to_merge)
            existing_df = self._table.scan(
                [self._folder(run.commit) for run in runs_to_merge]
            )
            df = df.union(existing_df.select(self._columns))
        n_buckets = ceil(
            n_rows
            / max(get_tuning_value(self._spark, INDEX_BUCKET_ROWS), _MIN_BUCKET_ROWS)
        )

        # Store each Bloom filter word on the first row that hashes to it; other rows get nulls.
        word_window = Window.partitionBy("bucket", "word").orderBy(self._key)
        unbounded_window = word_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_first = F.row_number().over(word_window) == 1
        bucketed_df = df.select("*", *self._place(n_rows, n_buckets)).repartition(
            "bucket"
        )
        run_df = bucketed_df.select(
            *self._columns,
            F.when(is_first, F.col("word")).alias("word"),
            F.when(is_first, F.bit_or(self._mask()).over(unbounded_window)).alias(
                "bits"
            ),
            "bucket",
        )
        previous_commit = runs[n_merged].commit if runs[n_merged:] else ""
        self._table.append(
            run_df, ["bucket"], mark=f"_RUN/{n_rows}-{n_buckets}-{previous_commit}"
        )

    def _buckets(self, probes_df: DataFrame, runs: list[IndexRun]) -> DataFrame:
        buckets = (
            probes_df.select("commit", "bucket").distinct().take(_MOST_BUCKETS + 1)
        )
        if len(buckets) > _MOST_BUCKETS:
            return self._table.scan([self._folder(run.commit) for run in runs])
        return self._table.scan(
            [f"{self._folder(commit)}/bucket={bucket}" for commit, bucket in buckets]
        )

    def get(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``lookup_df``, with no false positives."""
        if not (runs := self.runs()):
            return self._table.scan([]).select(self._columns)
        locations = [
            F.struct(F.lit(commit).alias("commit"), *self._place(*counts))
            for commit, *counts in runs
        ]
        keys_df = lookup_df.select(self._key).dropna().distinct()
        probes_df = checkpoint(keys_df.select(self._key, F.inline(F.array(*locations))))

        bloom_df = self._buckets(probes_df, runs).select(
            "commit", "bucket", "word", "bits"
        )
        joined_df = probes_df.join(bloom_df, ["commit", "bucket", "word"])
        bloom_hits_df = checkpoint(
            joined_df.filter(F.col("bits").bitwiseAND(self._mask()) == self._mask())
        )
        candidates_df = self._buckets(bloom_hits_df, runs).select(self._columns)
        return candidates_df.join(bloom_hits_df, self._key, "left_semi")
