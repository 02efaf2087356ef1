"""Test the multi-pattern search against a brute-force lookup of every n-gram in every text."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from clipyard.llm import decontamination
from clipyard.llm.texts import NON_SPACE_BYTE_CLASS, TextBatch, rolling_hashes
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    generate_text,
    read_sample_rows,
    write_table,
)
from tests.support import (
    LARGE_TABLE_PLANS,
    assert_same_rows,
    get_exchanged_columns,
    get_executed_plan,
    session_settings,
)

RANDOM = Random(6)
SMALL_VOCABULARY = ["a ", "A, ", "b-", "É ", "é\n"]
BENCHMARK_ITEMS = [
    (n, "".join(RANDOM.choices(SMALL_VOCABULARY, k=3 + n % 15))) for n in range(90)
]
BENCHMARK_ITEMS += [
    (100, None),
    (101, "?!"),
    (None, "12345"),
    (7, "tick tock " * 9),
    (102, generate_text(1)),
] * 2
ROWS = [
    (
        n,
        "".join(
            RANDOM.choices(
                [*SMALL_VOCABULARY * 9, BENCHMARK_ITEMS[n % 90][1]],
                k=RANDOM.randrange(300),
            )
        ),
    )
    for n in range(-300, 0)
] + EDGE_CASE_ROWS


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - 12, 1)):
                ngram_index[tuple(words[start : start + 13])].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def expected_report(rows: list[tuple], items: list[tuple]):
    for doc_id, n_words, hits, matched_ids in compute_overlaps(rows, items):
        digest = sha256(",".join(matched_ids).encode()).hexdigest()
        yield doc_id, n_words, len(hits), len(matched_ids), digest, 20 * len(
            hits
        ) >= max(n_words, 1)


def test_sample_report_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        expected_report(
            rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in expected)
    assert_same_rows(decontamination.contamination_report(spark, sample_dir), expected)


def test_sample_report_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(decontamination.BENCHMARK_OVERLAP_SQL)
    report = decontamination.contamination_report(spark, sample_dir)
    assert report.columns == expected.columns
    assert_same_rows(report, expected.fetchall())


@pytest.mark.parametrize(
    ("rows", "items"), [(ROWS, BENCHMARK_ITEMS), (ROWS, []), ([], BENCHMARK_ITEMS)]
)
def test_report_matches_brute_force_on_edge_cases_and_empty_tables(
    spark, tmp_path, rows, items
):
    write_table(tmp_path, "benchmark", BENCHMARK_SCHEMA, items)
    data_dir = write_table(tmp_path, "documents", TEXTS_SCHEMA, rows)
    assert_same_rows(
        decontamination.contamination_report(spark, data_dir),
        expected_report(rows, items),
    )


@pytest.mark.parametrize("plans", [{}, LARGE_TABLE_PLANS], ids=["small", "large"])
def test_multi_block_benchmark_finds_same_hits_without_shuffling_or_checkpointing_text(
    spark, monkeypatch, plans
):
    checkpointed_columns = []
    checkpoint = decontamination.checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.append(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    docs = spark.createDataFrame(ROWS, TEXTS_SCHEMA).selectExpr(
        "*", "0 AS digest", "0 AS overlap"
    )
    items = spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    with session_settings(spark, plans):
        overlaps = decontamination.find_benchmark_overlap(
            docs, items, block_bytes=1_300
        )
        report = overlaps.select("doc_id", "overlap.*")
        assert "text:string" not in get_exchanged_columns(report)
        assert_same_rows(report, compute_overlaps(ROWS, BENCHMARK_ITEMS))
        clean_docs = decontamination.drop_contaminated(docs, items, block_bytes=1_300)
        expected = [
            (*row, 0, 0)
            for row, result in zip(ROWS, expected_report(ROWS, BENCHMARK_ITEMS))
            if not result[-1]
        ]
        assert_same_rows(clean_docs, expected)
    assert len(checkpointed_columns) > 4 and all(
        columns == ["digest", "overlap"] for columns in checkpointed_columns
    )


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark):
    item_text = generate_text(3, 13)
    rows = [
        (1, f"{item_text} {generate_text(4, 247)}", "x"),
        (2, f"{item_text} {generate_text(4, 248)}", "y"),
    ]
    docs = spark.createDataFrame(rows, f"{TEXTS_SCHEMA}, overlap string")
    clean_docs = decontamination.drop_contaminated(
        docs, spark.createDataFrame([(1, item_text)], BENCHMARK_SCHEMA)
    )
    assert (
        "Exchange" not in get_executed_plan(clean_docs)
        and get_executed_plan(clean_docs).count("ArrowEvalPython") == 1
    )
    assert_same_rows(clean_docs, rows[1:])


def test_wu_manber_skips_most_positions_and_handles_hash_collisions():
    item = TextBatch(pa.array([generate_text(5, 13)])).runs(NON_SPACE_BYTE_CLASS)
    words = TextBatch(
        pa.array([f"{generate_text(6, 5_000)} {generate_text(5, 13)}"])
    ).runs(NON_SPACE_BYTE_CLASS)
    searcher = decontamination.WuManber(item, item.hashes(), np.array([0]), 13)
    assert len(searcher._stops(rolling_hashes(words.hashes(), searcher.block))) < 20

    colliding_searcher = decontamination.WuManber(
        item, item.hashes() * 0, np.array([0]), 13
    )
    assert colliding_searcher.search(words, words.hashes() * 0)[0].tolist() == [5_000]
