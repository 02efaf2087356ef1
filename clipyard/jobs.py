"""Registry of the jobs that run on a folder of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clipyard.plans import (
    archive_ingest,
    archive_reports,
    audio_files,
    audits,
    clip_ingest,
    clip_reports,
    clip_selection,
    corpus_store,
    coverage,
    manifest_exchange,
    manifest_upkeep,
    run_planning,
)
from clipyard.streaming import clip_streams, corpus_streams

_JOB_MODULES = (
    clip_ingest,
    clip_selection,
    clip_reports,
    archive_ingest,
    archive_reports,
    corpus_store,
    audio_files,
    audits,
    manifest_exchange,
    manifest_upkeep,
    run_planning,
    coverage,
    clip_streams,
    corpus_streams,
)


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(name, member)
}


def run_job(name: str, spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run a job, passing only the options it accepts, such as ``output_dir`` or ``settings``."""
    job = JOBS[name]
    accepted_params = inspect.signature(job).parameters
    return job(
        spark,
        data_dir,
        **{key: options[key] for key in options.keys() & accepted_params}
    )
