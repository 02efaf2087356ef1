"""Detect credentials in text by pattern matching and entropy, and redact them.

All logic uses built-in, row-level Spark expressions, so no shuffle is needed.
"""

import math
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.expressions import typed_literal, extract_spans, let, prefix_sums
from clipyard.llm.texts import repartition_if_small

# Kinds of findings, in tie-break order for findings with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
CANDIDATE_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|xxxxxx",
    "(?i)01234567|abcdefgh|qwerty",
    "^sha(1|256|384|512)-",
    "^(iVBORw0KGgo|/9j/|R0lGOD)",  # Base64-encoded PNG, JPEG and GIF images
    "[a-z]{3}[/_-][A-Za-z][a-z]+[/_-][A-Za-z][a-z]{2}",  # titles and paths made of words
)

# Sums of c * log2(c) use fixed-point integers so the sliding window accumulates no rounding error.
_ENTROPY_SCALE = 1 << 30
_MATCHES_TYPE = "array<struct<start: int, end: int, value: string>>"


@dataclass(frozen=True)
class CharacterClass:
    """A character set, its entropy threshold, and the patterns a secret in that set must contain."""

    pattern: str
    least_bits: float
    required: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(re.findall(self.pattern, bytes(range(128)).decode()))


# Calibrated for 20-character windows. Each threshold is about two standard deviations below the
# mean entropy of a uniformly random window.
CHARACTER_CLASSES = (
    CharacterClass("[0-9A-Fa-f]", 3.0, ("[0-9]", "[A-Fa-f]")),
    CharacterClass("[0-9a-z]", 3.5, ("[0-9][a-z]+[0-9]",)),
    CharacterClass("[0-9A-Z]", 3.5, ("[0-9][A-Z]+[0-9]",)),
    CharacterClass(CANDIDATE_CHAR_PATTERN, 3.75, ("[0-9]", "[a-z]", "[A-Z]")),
)


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    ``value`` must have at least ``window`` characters, all from ``alphabet``. For character counts
    c, the entropy is ``log2(window) - sum(c * log2(c)) / window``, so each step updates two terms.
    """
    scaled_terms = [
        round(c * math.log2(c) * _ENTROPY_SCALE) if c else 0 for c in range(window + 1)
    ]
    terms = typed_literal(scaled_terms, "array<long>")

    def min_window_sum(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[index]
            outgoing = F.get(symbols, index - window)

            def update_count(count: Column, symbol: Column) -> Column:
                incremented = F.when(symbol == incoming, count + 1)
                return incremented.when(symbol == outgoing, count - 1).otherwise(count)

            increase = terms[counts[incoming] + 1] - terms[counts[incoming]]
            decrease = F.coalesce(
                terms[counts[outgoing]] - terms[counts[outgoing] - 1], F.lit(0)
            )
            total = state["total"] + increase - decrease
            min_total = F.when(index >= window - 1, F.least(state["least"], total))
            next_state = F.struct(
                F.transform(counts, update_count).alias("counts"),
                total.alias("total"),
                min_total.alias("least"),
            )
            return F.when(incoming == outgoing, state).otherwise(next_state)

        initial_values = {"counts": [0] * len(alphabet), "total": 0, "least": None}
        initial_state = typed_literal(
            initial_values, "counts array<int>, total long, least long"
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["least"]

    symbol_indices = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return math.log2(window) - let(symbol_indices, min_window_sum) / (
        window * _ENTROPY_SCALE
    )


def _is_high_entropy(
    candidate: Column, char_class: CharacterClass, window: int
) -> Column:
    def meets_criteria(run: Column) -> Column:
        conditions = [run.rlike(pattern) for pattern in char_class.required]
        conditions.append(
            max_window_entropy(run, char_class.alphabet, window)
            >= char_class.least_bits
        )
        return reduce(operator.and_, conditions)

    runs = F.regexp_extract_all(
        candidate, F.lit(f"{char_class.pattern}{{{window},}}"), 0
    )
    return F.exists(runs, meets_criteria)


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches, with offsets derived from match and gap lengths."""

    def make_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, prefix_sums(lengths), make_match)
        return F.when(F.size(values) > 0, matches).otherwise(
            typed_literal([], _MATCHES_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def find_secret_spans(
    text: Column,
    allow_list: Sequence[str] = ALLOW_LIST,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = 20,
) -> Column:
    """Return all findings in a text as ``(kind, start, end)`` in code points, ``end`` exclusive.

    ``assign`` is a full assignment to a name like ``password``, ``access`` is a cloud access key
    id and ``hex`` is a long hexadecimal string; these are always reported. ``entropy`` is a
    contiguous string with a high-entropy ``window`` in one of the ``char_classes``, unless it
    contains a match for a regex in ``allow_list``. Findings of different kinds may overlap. They
    are sorted by start, then by the order of ``KINDS``. A null or empty text has no findings.
    """
    text = F.coalesce(text, F.lit(""))

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_secret(match: Column) -> Column:
        is_allowed = reduce(
            operator.or_, map(match["value"].rlike, allow_list), F.lit(False)
        )
        entropy_checks = [
            _is_high_entropy(match["value"], char_class, window)
            for char_class in char_classes
        ]
        return ~is_allowed & reduce(operator.or_, entropy_checks)

    def to_sort_keys(matches: Column, rank: int) -> Column:
        def sort_key(match: Column) -> Column:
            start = match["start"].alias("start")
            end = match["end"].alias("end")
            return F.struct(start, F.lit(rank).alias("rank"), end)

        return F.transform(matches, sort_key)

    def to_finding(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    candidates = _find_regex_matches(
        text, f"{CANDIDATE_CHAR_PATTERN}{{{window},}}={{0,2}}"
    )
    matches_by_kind = {
        "assign": F.filter(
            _find_regex_matches(text, ASSIGNMENT_PATTERN), is_long_enough
        ),
        "access": _find_regex_matches(text, ACCESS_KEY_PATTERN),
        "hex": _find_regex_matches(text, HEX_STRING_PATTERN),
        "entropy": F.filter(candidates, is_secret),
    }
    spans = F.concat(
        *[to_sort_keys(matches_by_kind[kind], rank) for rank, kind in enumerate(KINDS)]
    )
    return F.transform(F.sort_array(spans), to_finding)


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans in ``text`` with ``placeholder``, merging adjacent or overlapping spans."""

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def redact(findings: Column) -> Column:
        # With starts and ends sorted independently, a gap is where an end precedes the next start.
        gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0)
        gap_ends = F.array_append(F.sort_array(findings["start"]), F.length(text))
        gaps = F.filter(
            F.zip_with(gap_starts, gap_ends, make_gap),
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(findings)),
        )
        redacted = F.array_join(extract_spans(text, gaps), placeholder)
        return F.when(F.size(findings) > 0, redacted).otherwise(text)

    return let(spans, redact)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add or replace a ``secrets`` column by applying ``find_secret_spans`` to the full ``text``.

    All rows are preserved, including duplicates. No other column is read.
    """
    return docs.withColumn("secrets", find_secret_spans(F.col("text"), allow_list))


def redact_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Redact all findings in ``text``. All rows are preserved, and a null text stays null."""
    spans = find_secret_spans(F.col("text"), allow_list)
    return docs.withColumn("text", redact_spans(F.col("text"), spans, placeholder))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in ``documents`` as ``kind:start:end``, without exposing their values.

    ``base_sha256`` hashes only the pattern-based findings, which no entropy threshold or allow
    list affects. Every row is reported, including duplicates. A null text has no findings.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(repartition_if_small(docs)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("entropy")).cast("long").alias("n_entropy"),
    )
