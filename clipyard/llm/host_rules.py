"""Score hosts by how often their documents fail quality rules, and flag documents by host.

A host's raw failure rate is noisy when it has few documents. Rates are therefore shrunk towards a
beta prior fitted across all hosts (empirical Bayes), so a host is only blocked when there is
enough evidence.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.texts import (
    NON_SPACE_BYTE_CLASS,
    WHITE_SPACE,
    Runs,
    TextBatch,
    byte_class,
    interval_mask,
    derive_hashes,
    repartition_if_small,
    counts_to_row_indices,
    rolling_hashes,
    row_sums,
    make_struct_array,
    text_udf,
)
from clipyard.operators.joins import fits_broadcast, salted_join
from clipyard.runtime import checkpoint

REPEAT_WINDOW = 8
SYMBOL_BYTE_CLASS = byte_class(b"#*$%&|<>")
METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_LINE_BYTE_CLASS = byte_class(value for value in range(256) if value != ord("\n"))
_WORD_CHAR_START_BYTE_CLASS = byte_class(
    value
    for value in range(256)
    if value not in WHITE_SPACE and not 0x80 <= value < 0xC0
)

# Bounds on the prior strength (alpha + beta), as an effective number of documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e6


def _find_duplicate_pairs(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes within each text: n equal hashes give n - 1 pairs."""
    keys = derive_hashes(hashes, text_idx)
    order = np.argsort(keys)
    match_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[match_idx], order[match_idx + 1]


def count_duplicate_lines(words: Runs) -> np.ndarray:
    """Count each text's non-blank lines that duplicate an earlier line, compared by 64-bit hash."""
    lines = words.texts.runs(_LINE_BYTE_CLASS)
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    text_idx = counts_to_row_indices(lines.counts)[has_word]
    _, duplicate_idx = _find_duplicate_pairs(lines.hashes()[has_word], text_idx)
    return np.bincount(text_idx[duplicate_idx], minlength=len(words.texts))


def count_repeated_words(words: Runs, hashes: np.ndarray) -> np.ndarray:
    """Count each text's words covered by an 8-gram repeated in that text, compared by 64-bit hash."""
    starts = words.window_starts(REPEAT_WINDOW)
    duplicate_pairs = _find_duplicate_pairs(
        rolling_hashes(hashes, REPEAT_WINDOW)[starts],
        counts_to_row_indices(words.counts)[starts],
    )
    repeat_starts = starts[np.concatenate(duplicate_pairs)]
    return row_sums(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.offsets,
    )


def compute_text_metrics(strings: pa.Array) -> pa.StructArray:
    """Compute ``METRICS_SCHEMA`` per text, splitting words on ASCII whitespace. Nulls give zeros."""
    texts = TextBatch(strings)
    words = texts.runs(NON_SPACE_BYTE_CLASS)
    return make_struct_array(
        n_words=words.counts,
        word_chars=texts.count(_WORD_CHAR_START_BYTE_CLASS),
        n_symbols=texts.count(SYMBOL_BYTE_CLASS),
        n_dup_lines=count_duplicate_lines(words),
        n_repeat_words=count_repeated_words(words, words.hashes()),
    )


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds. The first two drop a document; all four count against its host."""

    least_words: int = 20
    most_repeat_percent: int = 30
    most_symbols_per_word: float = 0.1
    most_dup_lines_per_word: float = 0.03

    def failures(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.least_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.most_repeat_percent * n_words,
            "symbol_heavy": F.col("n_symbols") > self.most_symbols_per_word * n_words,
            "line_heavy": F.col("n_dup_lines") > self.most_dup_lines_per_word * n_words,
        }


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit beta-binomial alpha and beta to ``n_failed`` out of ``n_docs`` by the method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the prior. Its strength comes
    from the variance in failure rates beyond sampling noise. With fewer than two hosts, or when
    noise cannot be separated from between-host variance, the minimum strength is used.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    mean, variance, noise = hosts_df.agg(*moments).first()
    if variance is None or mean in (0, 1):
        return _LEAST_STRENGTH / 2, _LEAST_STRENGTH / 2
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise) if noise < 1 else 1
    )
    strength = max(1 / max(correlation, 1 / _MOST_STRENGTH) - 1, _LEAST_STRENGTH)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each ``host``'s failure counts by rule, smoothed ``host_rate`` and ``host_blocked``."""
    failures = rules.failures()
    hosts_df = checkpoint(
        metrics_df.groupBy("host").agg(
            F.count("*").alias("n_docs"),
            F.count_if(reduce(operator.or_, failures.values())).alias("n_failed"),
            *[
                F.count_if(failed).alias(f"n_{name}")
                for name, failed in failures.items()
            ],
        )
    )
    alpha, beta = fit_beta_prior(hosts_df.filter(F.col("host") != ""))
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    is_blocked = (F.col("host") != "") & (smoothed_rate > max_failure_rate)
    return hosts_df.withColumns(
        {"host_rate": smoothed_rate, "host_blocked": is_blocked}
    )


def apply_host_rules(
    docs_df: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Compute metrics on each full ``text``, score the hosts, and flag which documents to keep.

    Returns ``doc_id``, the metrics, ``base_failed`` (too short or repetitive), ``kept`` (neither
    failed nor from a blocked host), ``host``, ``host_rate`` and ``host_blocked``. Other columns are
    ignored, and text is never shuffled. A null text is treated as empty and fails as too short. A
    null or empty host is unknown: it is returned as ``""`` and never blocked. Duplicate rows and
    rows with a null id are retained and counted. A rate equal to the threshold passes. Empty input
    produces empty output.
    """
    metrics_df = checkpoint(
        docs_df.select(
            "doc_id",
            text_udf(compute_text_metrics, METRICS_SCHEMA)("text").alias("measures"),
            F.lower(F.coalesce(host, F.lit(""))).alias("host"),
        ).select("doc_id", "measures.*", "host")
    )

    hosts_df = evaluate_hosts(metrics_df, rules, max_failure_rate)
    host_status_df = hosts_df.select("host", "n_docs", "host_rate", "host_blocked")
    if fits_broadcast(host_status_df):
        joined_df = metrics_df.join(F.broadcast(host_status_df), "host")
    else:
        joined_df = salted_join(
            metrics_df, host_status_df, ["host"], "doc_id", "inner", counted_in="n_docs"
        )

    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    return joined_df.select(
        *metrics_df.drop("host").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("host_blocked")).alias("kept"),
        "host",
        "host_rate",
        "host_blocked",
    )


def host_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the host rules to all ``documents``, using the ``source`` column as the host."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_host_rules(repartition_if_small(docs_df), F.col("source"))
