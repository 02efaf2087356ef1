"""Validate manifest rows against the audio files they reference."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.operators.flac import DAMAGED
from clipyard.operators.joins import salted_join
from clipyard.operators.ranking import top_n_per_group
from clipyard.operators.selection import number_shuffled_rows, with_random_key
from clipyard.runtime import checkpoint, run_concurrently
from clipyard.settings import Settings
from clipyard.sinks.output import Output
from clipyard.sources.files import FolderStore, TableStore

log = logging.getLogger(__name__)

OK, AUDIT_FAILED = "ok", "audit_failed"
MISSING = "missing"
UNDECODABLE = "undecodable"
EMPTY = "empty"
RATE_MISMATCH = "rate_mismatch"
VERDICTS = (MISSING, UNDECODABLE, EMPTY, RATE_MISMATCH, OK)

_ERROR_MESSAGES = {
    MISSING: "missing file",
    UNDECODABLE: "undecodable file",
    DAMAGED: "damaged file",
    EMPTY: "empty waveform",
    RATE_MISMATCH: "sample-rate mismatch",
}


class AuditError(AssertionError):
    """Raised when a manifest does not match the audio it lists."""


class AuditPassCounts(NamedTuple):
    """Counts of sampled rows that passed. Only WAV is decoded; other formats get a header check."""

    n_decoded: int
    n_header_only: int


def verdict() -> Column:
    """Return a row's audit verdict from its listed ``sample_rate`` and its file's metadata."""
    return (
        F.when(F.col("found").isNull(), MISSING)
        .when(F.col("frames").isNull(), UNDECODABLE)
        .when(F.col("frames") == 0, EMPTY)
        .when(~F.col("sample_rate").eqNullSafe(F.col("file_rate")), RATE_MISMATCH)
        .otherwise(OK)
    )


def is_failure() -> Column:
    return F.col("verdict") != OK


def audit_rows(
    df: DataFrame, store: TableStore | FolderStore, settings: Settings
) -> DataFrame:
    """Add a ``verdict`` to rows that have ``row_id``, ``path`` and ``sample_rate``.

    ``decoded`` is true if the file's samples were read in addition to its header. With
    ``settings.check_blocks``, truncated or corrupt compressed files are marked ``damaged``.
    """
    file_path = paths.resolve_path(F.col("path"), settings.base_dir)
    inspected_df = store.inspect(df.withColumn("file_path", file_path))
    audited_df = (
        inspected_df.withColumn("verdict", verdict())
        .fillna({"decoded": False})
        .drop("found")
    )
    if not settings.check_blocks:
        return audited_df
    audited_df = checkpoint(audited_df)
    block_checks_df = store.check_blocks(
        audited_df.filter(F.col("frames").isNotNull() & ~F.col("decoded"))
    )
    damaged_df = block_checks_df.filter(F.col("verdict") == DAMAGED)
    joined_df = salted_join(
        audited_df,
        damaged_df.toDF("file_path", "damage"),
        ["file_path"],
        spread_by="row_id",
    )
    return joined_df.withColumn("verdict", F.coalesce("damage", "verdict")).drop(
        "damage"
    )


def audit_sample(
    manifest_df: DataFrame, store: TableStore | FolderStore, settings: Settings
) -> DataFrame:
    """Audit a seeded random sample of ``audit_size`` rows per root, numbered by ``draw``.

    Only the sampled files are opened. CSV manifest records are sampled by ``record_no``, which is
    renamed to ``row_id``.
    """
    renamed_df = manifest_df.withColumnRenamed("record_no", "row_id")
    candidates_df = renamed_df.select("row_id", "root", "path", "sample_rate")
    keyed_df = with_random_key(candidates_df, settings.seed, "row_id")
    sampled_df = top_n_per_group(
        keyed_df, ["root"], ["random_key", "row_id"], settings.audit_size, "draw"
    )
    return audit_rows(checkpoint(sampled_df.drop("random_key")), store, settings)


def audit_single_manifest(
    records_df: DataFrame, store: FolderStore, settings: Settings
) -> DataFrame:
    """Return the same result as ``audit_sample`` for a single root, without grouping by root."""
    candidates_df = records_df.select(
        F.col("record_no").alias("row_id"), "root", "path", "sample_rate"
    )
    keyed_df = with_random_key(candidates_df, settings.seed, "row_id")
    sampled_df = number_shuffled_rows(keyed_df, settings.audit_size, "row_id").drop(
        "random_key"
    )
    return audit_rows(sampled_df.withColumnRenamed("position", "draw"), store, settings)


def get_first_error(audits_df: DataFrame) -> str | None:
    """Return the error message for the first failed row, or ``None`` if all rows passed."""
    failure = audits_df.filter(is_failure()).orderBy("draw", "root").first()
    return failure and (
        f"{_ERROR_MESSAGES[failure.verdict]} at {failure.path} in draw {failure.draw} of {failure.root} "
        f"(listed rate {failure.sample_rate}, file rate {failure.file_rate})"
    )


def require_passed(audits_df: DataFrame) -> None:
    """Raise ``AuditError`` for the first failed row, if any."""
    if error_message := get_first_error(audits_df):
        raise AuditError(error_message)


def write_audit_results(
    audits_df: DataFrame, output: Output, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``audits`` (the audited rows) and ``audit_summary`` (one row per root).

    After writing, the first failure is logged as a warning or, if ``strict``, raised as
    ``AuditError``.
    """
    audits_df = output.save("audits", audits_df).latest()
    passed, decoded = ~is_failure(), F.col("decoded")
    root_stats_df = audits_df.groupBy("root").agg(
        F.count_if(passed & decoded).alias("n_decoded"),
        F.count_if(passed & ~decoded).alias("n_header_only"),
        F.count_if(~passed).alias("n_failed"),
        F.when(F.bool_and(passed), OK).otherwise(AUDIT_FAILED).alias("outcome"),
    )
    summary_df, error_message = run_concurrently(
        output.spark,
        lambda: output.save("audit_summary", root_stats_df).latest(),
        lambda: get_first_error(audits_df),
    )
    if error_message and strict:
        raise AuditError(error_message)
    if error_message:
        log.warning(
            "%s; %s/audit_summary lists the failed roots", error_message, output.folder
        )
    return audits_df, summary_df
