"""Test jobs against their reference models and SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark import inheritable_thread_target

from clipyard import DEFAULTS
from clipyard.jobs import JOBS, run_job
from clipyard.plans import clip_sql, corpus_sql, run_sql
from clipyard.schemas import INPUT_TABLE_SCHEMAS
from clipyard.sinks.manifests import ManifestError
from clipyard.streaming import clip_streams_sql
from tests.model import get_reference_model
from tests.model import clips as clip_model
from tests.odd_tables import SMALL_SETTINGS
from tests.support import (
    LARGE_TABLE_PLANS,
    assert_same_rows,
    load_tables,
    session_settings,
    write_tables,
)

JOBS_WITH_MODELS = [name for name in JOBS if get_reference_model(name)]

SQL_BY_JOB = {
    "ingest_clip_table": clip_sql.BALANCED_MANIFEST,
    "grow_clip_subset": clip_sql.GROWN_SUBSET,
    "ingest_all_clips": clip_sql.FULL_MANIFEST,
    "encode_pcm16": clip_sql.ENCODED_CLIPS,
    "seeded_shuffle": clip_sql.SHUFFLED_SPLIT,
    "cap_per_reciter": clip_sql.CAPPED_CLIPS,
    "select_large_subset": clip_sql.HALF_SUBSET,
    "clip_ingest_summary": clip_sql.ROW_OUTCOMES,
    "ingest_progress": clip_sql.PROGRESS_MILESTONES,
    "validate_clips": clip_sql.VALIDATED_CLIPS,
    "clip_shard_profile": clip_sql.SHARD_PROFILE,
    "reciter_slugs": clip_sql.NAME_SLUGS,
    "shadowed_clips": clip_sql.SHADOWED_CLIPS,
    "fingerprint_collisions": clip_sql.SHARED_FINGERPRINTS,
    "clip_duration_check": clip_sql.CLAIMED_DURATIONS,
    "pcm_round_trip": clip_sql.PCM_LOSS,
    "verse_coverage": clip_sql.VERSE_GAPS,
    "pending_archives": corpus_sql.PENDING_ZIPS,
    "list_audio_files": corpus_sql.AUDIO_LISTING,
    "manifest_guards": corpus_sql.GUARD_RESULTS,
    "normalize_manifest_paths": corpus_sql.NORMALIZED_PATHS,
    "duplicate_clip_ids": corpus_sql.REPEATED_CLIP_IDS,
    "unlisted_audio_files": corpus_sql.UNLISTED_FILES,
    "attach_manifest_audio": corpus_sql.ATTACHED_FILES,
    "write_manifest_csv": corpus_sql.PUBLISHED_RECORDS,
    "audit_file_table": corpus_sql.WHOLE_FILE_VERDICTS,
    "plan_ingest_runs": run_sql.REMAINING_WORK,
    "record_provenance": run_sql.FIRST_PROVENANCE,
    "sample_rows_per_run": run_sql.AUDIT_DRAWS,
    "forecast_run_yield": run_sql.RUN_YIELDS,
    "smallest_feasible_cap": run_sql.MIN_CAPS,
    "stream_ingest_clips": clip_streams_sql.ARRIVAL_MANIFEST,
    "stream_cap_per_reciter": clip_streams_sql.ARRIVALS_WITHIN_QUOTA,
    "stream_take_target": clip_streams_sql.ARRIVALS_UP_TO_TARGET,
    "stream_balanced_subset": clip_streams_sql.BALANCED_SUBSET,
    "stream_ingest_counters": clip_streams_sql.DAILY_COUNTS,
}

# Arguments small enough for these jobs to reach their limits on the edge-case tables.
SMALL_JOB_ARGUMENTS = {
    "grow_clip_subset": {"first_target": 10},
    "ingest_progress": {"every": 5},
    "estimate_audit_failures": {"sample_size": 20},
}


def run_all_jobs(spark, data_dir, settings, kwargs_by_job=None) -> dict:
    """Return each job's completed future. Small jobs leave most cores idle, so run them concurrently."""

    def run_and_collect(name: str) -> list:
        job_kwargs = (kwargs_by_job or {}).get(name, {})
        return run_job(name, spark, data_dir, settings=settings, **job_kwargs).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_and_collect), name)
            for name in JOBS
        }


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return load_tables(sample_dir), run_all_jobs(spark, sample_dir, DEFAULTS)


@pytest.fixture(
    scope="module", params=["plans for small tables", "plans for large tables"]
)
def odd(request, spark, odd_dir):
    with session_settings(spark, LARGE_TABLE_PLANS if "large" in request.param else {}):
        return load_tables(odd_dir), run_all_jobs(
            spark, odd_dir, SMALL_SETTINGS, SMALL_JOB_ARGUMENTS
        )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return load_tables(data_dir), run_all_jobs(spark, data_dir, DEFAULTS)


@pytest.mark.parametrize("name", JOBS_WITH_MODELS)
def test_job_matches_reference_model_on_sample_tables(sample, name):
    tables, results = sample
    assert results[name].result()
    assert_same_rows(
        results[name].result(), get_reference_model(name)(tables, DEFAULTS)
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_sample_tables(sample, sample_dir, name):
    connection = duckdb.connect()
    for table in INPUT_TABLE_SCHEMAS:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(SQL_BY_JOB[name])
    rows = sample[1][name].result()
    assert list(rows[0].asDict()) == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", JOBS_WITH_MODELS)
def test_job_matches_reference_model_on_edge_case_tables(odd, name):
    tables, results = odd
    assert results[name].result()
    expected = get_reference_model(name)(
        tables, SMALL_SETTINGS, **SMALL_JOB_ARGUMENTS.get(name, {})
    )
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(empty, name):
    tables, results = empty
    if name == "write_manifest_csv":
        assert isinstance(results[name].exception(), ManifestError)
    else:
        expected = (
            get_reference_model(name)(tables, DEFAULTS)
            if name in JOBS_WITH_MODELS
            else []
        )
        assert_same_rows(results[name].result(), expected)


def check_open_ended_jobs(tables, results):
    exact_counts = clip_model.exact_diversity(tables, DEFAULTS)
    estimates = results["approx_clip_diversity"].result()
    assert {row.split for row in estimates} == exact_counts.keys()
    for split, n_clips, *approx_counts in estimates:
        assert n_clips == exact_counts[split][0]
        assert approx_counts == pytest.approx(exact_counts[split][1:], rel=0.05, abs=2)

    durations = clip_model.sorted_durations(tables, DEFAULTS)
    quantiles = results["approx_duration_quantiles"].result()
    assert {row.slug: row.n_clips for row in quantiles} == {
        s: len(d) for s, d in durations.items()
    }
    for slug, n, *values in quantiles:
        assert values == sorted(values)
        for probability, value in zip((0.05, 0.5, 0.95), values):
            ranks = [rank for rank, d in enumerate(durations[slug], 1) if d == value]
            assert any(abs(rank - probability * n) <= 0.01 * n + 1 for rank in ranks)


def test_estimates_are_within_tolerance_on_sample_tables(sample):
    check_open_ended_jobs(*sample)


def test_estimates_are_within_tolerance_on_edge_case_tables(odd):
    check_open_ended_jobs(*odd)
