"""Test that key index lookups are exact and that small lookups stay cheap as the index grows."""

from math import log
from random import Random
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clipyard import runtime
from clipyard.sinks import key_index
from clipyard.sinks.key_index import KeyIndex, count_runs_to_merge
from tests.support import assert_same_rows, session_settings

SCHEMA = "path string, id bigint"


@pytest.fixture(autouse=True)
def small_buckets(spark):
    with session_settings(spark, {runtime.INDEX_BUCKET_ROWS: 1_000}):
        yield


def paths(spark, *range_args: int):
    return spark.range(*range_args).select(
        F.format_string("/r/%d.wav", "id").alias("path"), "id"
    )


def get_parquet_read_bytes(df, columns: set[str]) -> int:
    """Return the total size of the footers and given columns in the Parquet input files of ``df``."""
    footers = [
        pq.read_metadata(unquote(urlparse(file).path)) for file in df.inputFiles()
    ]
    column_chunks = [
        column
        for footer in footers
        for column in footer.row_group(0).to_dict()["columns"]
    ]
    selected_chunks = [
        column for column in column_chunks if column["path_in_schema"] in columns
    ]
    return sum(f.serialized_size for f in footers) + sum(
        c["total_compressed_size"] for c in selected_chunks
    )


def test_lookups_are_exact_after_merges_and_replayed_batches(
    spark, output, monkeypatch
):
    for batch_id, start in enumerate(range(0, 4_200, 700)):
        index = KeyIndex(output.for_batch(str(batch_id)), "paths", SCHEMA)
        index.add(paths(spark, start, start + 700))
        if batch_id == 3:
            assert index.get(paths(spark, 5_000)).count() == start
            index.add(paths(spark, -9, 0))
    index = KeyIndex(output, "paths", SCHEMA)
    index.add(paths(spark, 0))
    assert [run[1:] for run in index.runs()] == [(700, 1), (700, 1), (2_800, 3)]

    edge_case_keys = spark.createDataFrame([(None, 0), ("/r/0.wav", 1)], SCHEMA)
    lookup_keys = paths(spark, -21, 9_000, 3).union(edge_case_keys)
    assert_same_rows(index.get(lookup_keys), paths(spark, 0, 4_200, 3).collect())
    monkeypatch.setattr(key_index, "_MOST_BUCKETS", 1)
    assert_same_rows(index.get(lookup_keys), paths(spark, 0, 4_200, 3).collect())


def test_small_lookup_reads_similar_bytes_when_index_grows_tenfold(
    spark, output, monkeypatch
):
    scans = []
    original_buckets = KeyIndex._buckets
    bytes_read = []

    def spy_buckets(*args):
        scans.append(original_buckets(*args))
        return scans[-1]

    monkeypatch.setattr(KeyIndex, "_buckets", spy_buckets)
    for n_stored in (30_000, 300_000):
        index = KeyIndex(output, f"paths_{n_stored}", SCHEMA)
        index.add(paths(spark, n_stored))
        assert_same_rows(index.get(paths(spark, -10, 2)), paths(spark, 2).collect())
        filters_df, keys_df = scans[-2:]
        assert len(keys_df.inputFiles()) == 2
        bytes_read.append(
            get_parquet_read_bytes(filters_df, {"word", "bits"})
            + get_parquet_read_bytes(keys_df, {"path", "id"})
        )
    assert bytes_read[1] < 1.3 * bytes_read[0]


@pytest.mark.parametrize("largest", [1, 10, 10_000])
def test_merging_bounds_run_count_and_write_amplification(largest):
    rng, run_sizes, n_written = Random(0), [], 0
    for _ in range(5_000):
        n_new = round(largest ** rng.random())
        n_merged = count_runs_to_merge(run_sizes, n_new)
        run_sizes[:n_merged] = [n_new + sum(run_sizes[:n_merged])]
        n_written += run_sizes[0]
        assert len(run_sizes) <= 3 * (log(sum(run_sizes), 4) + 1)
    assert n_written <= sum(run_sizes) * (log(sum(run_sizes), 4) + 1)
