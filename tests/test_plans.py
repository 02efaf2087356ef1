"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from clipyard.jobs import run_job
from clipyard.operators import selection
from clipyard.settings import Settings
from tests.support import get_executed_plan, session_settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "seeded_shuffle",
        "approx_duration_quantiles",
        "pending_archives",
        "plan_ingest_runs",
    ],
)
def test_metadata_jobs_prune_audio_columns(spark, sample_dir, name):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_executed_plan(run_job(name, spark, sample_dir))
    )
    assert read_schemas and not any(
        "content" in schema or "array" in schema for schema in read_schemas
    )


@pytest.mark.parametrize(
    "name", ["seeded_shuffle", "list_audio_files", "ingest_progress"]
)
def test_row_numbering_avoids_single_partition_exchange(spark, sample_dir, name):
    assert "SinglePartition" not in get_executed_plan(run_job(name, spark, sample_dir))


def test_validation_runs_in_single_codegen_stage(spark, sample_dir):
    *operators, scan = (
        get_executed_plan(run_job("validate_clips", spark, sample_dir))
        .strip()
        .splitlines()
    )
    assert "FileScan" in scan and all("*(1)" in operator for operator in operators)


def test_capping_uses_salting_and_partial_group_limits_without_python_udfs(
    spark, sample_dir
):
    plan = get_executed_plan(run_job("cap_per_reciter", spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning\(slug#\d+, _w\d+#", plan)
    assert (
        len(re.findall("WindowGroupLimit.*Partial", plan))
        == plan.count("Exchange")
        == 2
    )
    assert (
        "EqualTo(split,train)" in plan and "EqualTo(audio.sampling_rate,16000)" in plan
    )
    assert "Arrow" not in plan


def test_filter_selected_examples_prunes_shards_without_shuffling_audio(
    spark, sample_dir
):
    examples_df = spark.read.parquet(f"{sample_dir}/clip_examples.parquet")
    selected_df = spark.createDataFrame(
        [(1, "a.parquet"), (2, "b.parquet")], "seq long, shard string"
    )
    plan = get_executed_plan(
        selection.filter_selected_examples(examples_df, selected_df)
    )
    assert "In(shard, [a.parquet,b.parquet])" in plan
    assert "hashpartitioning" not in plan


def test_subset_selection_uses_no_python_udfs(spark, sample_dir, monkeypatch):
    plans = []
    original_draw_subset = selection.draw_subset

    def spy_draw_subset(examples, get_candidates, settings):
        plans.append(
            get_executed_plan(
                selection.balanced_subset(get_candidates(examples), settings)
            )
        )
        return original_draw_subset(examples, get_candidates, settings)

    monkeypatch.setattr(selection, "draw_subset", spy_draw_subset)
    run_job("ingest_clip_table", spark, sample_dir, settings=Settings(target_clips=3))
    (plan,) = plans
    assert "WindowGroupLimit" in plan and not re.search("Python|Arrow", plan)
