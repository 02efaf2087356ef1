"""Allow or block pages by URL, using explicit rules with a classifier as the fallback."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.expressions import typed_literal
from clipyard.llm.learning import SPARSE_ROW_SCHEMA, LinearScorer, SparseRows
from clipyard.llm.texts import (
    TextBatch,
    derive_hashes,
    mix64,
    counts_to_row_indices,
    cache_per_worker,
    concat_ranges,
    rolling_hashes,
    text_udf,
)
from clipyard.operators.joins import broadcast_if_small, salted_join
from clipyard.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 18

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = "verdict string, host string, path string"
# Up to this many rules are evaluated inline against each URL, which avoids a shuffle.
_MAX_INLINE_RULES = 100


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _hash_ngram_features(paths: pa.Array, hosts: pa.Array) -> SparseRows:
    """Build hashed n-gram features, normalized per field so a long path cannot outweigh the host."""
    coo_blocks = []
    for field_index, strings in enumerate((paths, hosts)):
        boundary = pa.scalar(".", strings.type)
        separator = pa.scalar("", strings.type)
        # Normalize delimiters and numbers so that a token has the same n-grams in any position
        # and the model does not overfit to page numbers.
        normalized = pc.replace_substring_regex(pc.ascii_lower(strings), "[-_/]", ".")
        normalized = pc.replace_substring_regex(normalized, "[0-9]+", "0")
        texts = TextBatch(
            pc.binary_join_element_wise(boundary, normalized, boundary, separator)
        )
        byte_hashes = derive_hashes(texts.bytes.astype(np.uint64), field_index)
        counts = [
            np.maximum(np.diff(texts.offsets) - size + 1, 0) for size in NGRAM_SIZES
        ]
        weights = np.maximum(sum(counts), 1) ** -0.5
        for size, ngram_counts in zip(NGRAM_SIZES, counts):
            hashes = mix64(
                rolling_hashes(byte_hashes, size)[
                    concat_ranges(texts.offsets[:-1], ngram_counts)
                ]
            )
            row_indices = counts_to_row_indices(ngram_counts)
            coo_blocks.append(
                (
                    row_indices,
                    (hashes >> (64 - FEATURE_BITS)).astype(np.int64),
                    weights[row_indices],
                )
            )
    return SparseRows(len(paths), *map(np.concatenate, zip(*coo_blocks)))


def train_url_classifier(
    labelled_df: DataFrame, sample_size: int = 20_000
) -> LinearScorer:
    """Fit a logistic regression to at most ``sample_size`` distinct rows of ``(url, verdict)``.

    Rows whose verdict is neither ``allow`` nor ``block`` are ignored. If no rows remain, every
    URL scores 0.5 and is allowed at the default threshold.
    """
    valid_df = (
        labelled_df.select("url", "verdict")
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    sampled_df = valid_df.orderBy(F.xxhash64("url"), "verdict").limit(sample_size)
    features_udf = text_udf(
        lambda paths, hosts: _hash_ngram_features(paths, hosts).to_arrow(),
        SPARSE_ROW_SCHEMA,
    )
    examples_df = sampled_df.select(
        "verdict", features_udf(extract_path("url"), extract_host("url")).alias("row")
    )
    sample = examples_df.select(
        (F.col("verdict") == BLOCK).alias("blocked"), "row.*"
    ).toArrow()
    targets = sample["blocked"].to_numpy().astype(float)
    return LinearScorer.fit(
        SparseRows.from_arrow(sample), targets, 1 << FEATURE_BITS, 2e-5
    )


def _find_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def matches_url(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    sorted_rules = [
        rule._asdict() for rule in sorted(rules, key=precedence, reverse=True)
    ]
    rules_array = typed_literal(sorted_rules, f"array<struct<{_RULE_SCHEMA}>>")
    return F.get(F.filter(rules_array, matches_url), 0)


def _match_rules_by_join(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Find the best matching ``rule``, if any, per distinct ``(host, path)`` using only equi-joins.

    Each host suffix is joined to the path lengths of its rules, then each path prefix of those
    lengths is joined to its rule. The cost per URL therefore does not grow with the rule count.
    """
    rules_df = (
        rules_df.select("verdict", "host", "path")
        .dropna()
        .toDF("verdict", "suffix", "prefix")
    )
    suffix = F.col("suffix")
    prefix = F.col("prefix")
    verdict = F.col("verdict")
    lengths_df = rules_df.groupBy(suffix).agg(
        F.collect_set(F.length(prefix)).alias("lengths")
    )
    max_labels = rules_df.agg(F.max(F.size(F.split(suffix, r"\.")))).first()[0] or 1

    n_labels = F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    suffixes = F.transform(
        F.sequence(F.lit(1), n_labels),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    distinct_df = checkpoint(urls_df.distinct()).withColumn(
        "salt", F.xxhash64("host", "path")
    )
    suffixes_df = distinct_df.withColumn("suffix", F.explode(suffixes))
    prefixes = F.explode(F.transform("lengths", lambda n: F.left("path", n)))
    candidates_df = salted_join(
        suffixes_df, lengths_df, ["suffix"], "salt", "inner"
    ).withColumn("prefix", prefixes)
    matches_df = salted_join(
        candidates_df, rules_df.distinct(), ["suffix", "prefix"], "salt", "inner"
    )

    precedence = F.struct(
        F.length(suffix) + F.length(prefix), F.length(suffix), verdict == BLOCK
    )
    rule = F.struct(verdict, suffix.alias("host"), prefix.alias("path"))
    return checkpoint(
        matches_df.groupBy("host", "path").agg(F.max_by(rule, precedence).alias("rule"))
    )


def _with_matching_rule(
    pages_df: DataFrame, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    if not isinstance(rules, DataFrame):
        if len(rules) <= _MAX_INLINE_RULES:
            return pages_df.withColumn(
                "rule", _find_longest_rule(F.col("host"), F.col("path"), rules)
            )
        rules = pages_df.sparkSession.createDataFrame(rules, _RULE_SCHEMA)
    matches_df = broadcast_if_small(
        _match_rules_by_join(pages_df.select("host", "path"), rules)
    )
    base_df = pages_df.drop("rule")
    return base_df.join(matches_df, ["host", "path"], "left").select(
        *base_df.columns, "rule"
    )


def classify_urls(
    pages_df: DataFrame,
    classifier: LinearScorer,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each full ``url``.

    The longest matching rule wins; ties go to the longer host, then to the blocking rule. If no
    rule matches, ``rule`` is null and the page is blocked when its score exceeds ``threshold``. A
    URL that is null or has no ``://`` gets an empty host and path. All rows are preserved,
    including duplicates, and existing columns with these five names are overwritten. ``rules``
    may be a DataFrame of any size with the columns of ``UrlRule``. A short list needs no shuffle.
    """
    get_scorer = cache_per_worker(
        pages_df.sparkSession, LinearScorer, classifier.weights, classifier.intercept
    )
    score_udf = text_udf(
        lambda *fields: pa.array(
            get_scorer().probabilities(_hash_ngram_features(*fields))
        ),
        "double",
    )

    score = score_udf("path", "host")
    rule = F.col("rule")
    predicted_verdict = F.when(score > threshold, BLOCK).otherwise(ALLOW)
    parsed_df = pages_df.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return _with_matching_rule(parsed_df, rules).withColumns(
        {
            "rule": F.concat(rule["host"], rule["path"]),
            "verdict": F.coalesce(rule["verdict"], predicted_verdict),
            "block_score": score,
        }
    )


def write_allowed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    rules: Sequence[UrlRule] | DataFrame = (),
) -> None:
    """Train on the ``labelled_urls`` table and write the allowed ``pages`` to ``output_dir``."""
    labelled_df = spark.read.parquet(f"{data_dir}/labelled_urls.parquet")
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    classified_df = classify_urls(pages_df, train_url_classifier(labelled_df), rules)
    classified_df.filter(F.col("verdict") == ALLOW).write.parquet(output_dir)
