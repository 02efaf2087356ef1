"""Test secret scanning against plain regular expressions and entropy recomputed for every window.

All keys and passwords in this module are fake test values.
"""

import re
from collections import Counter
from hashlib import sha256
from math import log2
from random import Random

import pytest
from pyspark.sql import functions as F

from clipyard.llm import secret_scan
from tests.llm.corpus import EDGE_CASE_ROWS, TEXTS_SCHEMA, read_sample_rows, write_table
from tests.support import assert_same_rows, get_executed_plan

FAKE_API_KEY = "q7Zp2Lx9Vb4Nw8Kd3Rt6Ym1H"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
TEXT_FRAGMENTS = [
    "Token",
    "API_KEY",
    "apikey",
    "passwd",
    "ſecret",
    "toKen",
    "=",
    " : ",
    '"',
    "'",
    " ",
]
TEXT_FRAGMENTS += [
    "\n",
    "AKIA",
    "Q7ZP2LX9",
    "9f3a61c0e4b7",
    "abc",
    "hunter2",
    "😀",
    "é",
    "\ufeff",
    FAKE_API_KEY,
]
RANDOM = Random(4)
ROWS = [
    (n, "".join(RANDOM.choices(TEXT_FRAGMENTS, k=RANDOM.randrange(40))))
    for n in range(1_500)
]
ROWS += [
    (-1, f"é {FAKE_API_KEY} token=abcdef " * 700),
    (-2, "AKIA" + "Q7ZP2LX9" * 2),
    *EDGE_CASE_ROWS,
]


def peak_entropy(value: str, window: int = 20) -> float:
    window_counts = (
        Counter(value[start : start + window])
        for start in range(len(value) - window + 1)
    )
    return max(
        -sum(n / window * log2(n / window) for n in counts.values())
        for counts in window_counts
    )


def is_secret(candidate: str) -> bool:
    return not any(
        re.search(pattern, candidate) for pattern in secret_scan.ALLOW_LIST
    ) and any(
        all(re.search(pattern, run) for pattern in char_class.required)
        and peak_entropy(run) >= char_class.least_bits
        for char_class in secret_scan.CHARACTER_CLASSES
        for run in re.findall(char_class.pattern + "{20,}", candidate)
    )


def find_secret_spans(text: str | None) -> list[tuple]:
    detectors = [
        ("assign", "(?ai)" + ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
        ("entropy", "[A-Za-z0-9+/_-]{20,}={0,2}", lambda match: is_secret(match[0])),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, predicate in detectors
        for match in filter(predicate, re.finditer(pattern, text or ""))
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_report_row(doc_id: int | None, text: str | None) -> tuple:
    spans = [":".join(map(str, span)) for span in find_secret_spans(text)]
    counts = Counter(span.partition(":")[0] for span in spans)
    digest = sha256(
        ",".join(s for s in spans if "entropy" not in s).encode()
    ).hexdigest()
    return (
        doc_id,
        counts["assign"],
        counts["access"],
        counts["hex"],
        digest,
        ",".join(spans),
        counts["entropy"],
    )


def test_report_matches_brute_force(spark, sample_dir, tmp_path):
    rows = ROWS + read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [expected_report_row(*row) for row in rows]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3, 6))
    report = secret_scan.secret_report(
        spark, write_table(tmp_path, "documents", TEXTS_SCHEMA, rows)
    )
    assert_same_rows(report, expected)


def test_max_window_entropy_matches_brute_force(spark):
    rng = Random(1)
    values = [
        "".join(rng.choices("aaabbcd", k=rng.randrange(5, 60))) for _ in range(300)
    ]
    docs = spark.createDataFrame(
        list(enumerate([*values, "aaaaa", "abcda"])), TEXTS_SCHEMA
    )
    for text, entropy in docs.select(
        "text", secret_scan.max_window_entropy(docs.text, "abcd", 5)
    ).collect():
        assert entropy == pytest.approx(peak_entropy(text, 5), abs=1e-7)


def test_allow_list_suppresses_entropy_findings_but_not_assignments(spark):
    texts = [
        FAKE_API_KEY,
        "z" * 200 + FAKE_API_KEY + "z" * 200,
        f"{FAKE_API_KEY}EXAMPLE",
        f"token={FAKE_API_KEY}",
        "Donaudampf" * 3,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS_SCHEMA)

    def detect_kinds(*allow_list) -> list[list[str]]:
        findings = secret_scan.find_secrets(docs, *allow_list).select("secrets.kind")
        return [row.kind for row in findings.collect()]

    assert detect_kinds() == [["entropy"], ["entropy"], [], ["assign", "entropy"], []]
    assert detect_kinds(["^q7Zp"]) == [[], ["entropy"], [], ["assign"], []]


def test_redaction_replaces_exactly_the_detected_spans(spark):
    def redact(text: str) -> str:
        secret_positions = {
            position
            for _, start, end in find_secret_spans(text)
            for position in range(start, end)
        }
        masked = "".join(
            "\1" if position in secret_positions else char
            for position, char in enumerate(text)
        )
        return re.sub("\1+", "[SECRET]", masked)

    docs = spark.createDataFrame(ROWS, TEXTS_SCHEMA).withColumn("secrets", F.lit(1))
    expected = [(doc_id, text and redact(text), 1) for doc_id, text in ROWS]
    assert_same_rows(secret_scan.redact_secrets(docs), expected)


def test_empty_table_produces_empty_report(spark, tmp_path):
    assert secret_scan.secret_report(
        spark, write_table(tmp_path, "documents", TEXTS_SCHEMA, [])
    ).isEmpty()


def test_scan_uses_no_python_udf_or_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(secret_scan.redact_secrets(docs))
    )
