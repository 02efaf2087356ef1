"""Tests for the chunk table audit, using deliberately corrupted synthetic files."""

from random import Random

import duckdb
import pytest

from clipyard.operators.chunk_audit import audit_chunks
from clipyard.plans.corpus_sql import CHUNK_VERDICTS
from clipyard.plans.corpus_store import audit_file_table
from clipyard.sources.chunks import read_files, files_to_chunks
from tests.support import (
    assert_same_rows,
    get_exchanged_columns,
    reassemble_chunks,
    get_executed_plan,
    table,
)

# Each function maps one ``(chunk_no, content, size_bytes)`` row to its replacement rows.
CORRUPTIONS = [
    lambda chunk_no, content, size: [],
    lambda chunk_no, content, size: [(chunk_no, content, size)] * 2,
    lambda chunk_no, content, size: [(chunk_no, None, size)],
    lambda chunk_no, content, size: [(chunk_no - 1, content, size)],
    lambda chunk_no, content, size: [(chunk_no + 64, content, size)],
    lambda chunk_no, content, size: [(chunk_no, b"x", size)],
    lambda chunk_no, content, size: [(chunk_no, b"too long", size)],
    lambda chunk_no, content, size: [(chunk_no, content, None)],
    lambda chunk_no, content, size: [(chunk_no, content, 5)],
]


def make_corrupted_chunks(seed: int) -> list[tuple]:
    rng = Random(seed)
    data = rng.randbytes(rng.choice([0, 1, 3, 4, 9, 192, 193, 400]))
    offsets = range(0, len(data) or 1, 3)
    rows = [
        (
            offset // 3,
            data[offset : offset + 3],
            len(data) if offset == offsets[-1] else None,
        )
        for offset in offsets
    ]
    for _ in range(rng.randrange(3)):
        if rows:
            rows += rng.choice(CORRUPTIONS)(*rows.pop(rng.randrange(len(rows))))
    return rows


FILES = {
    f"/r/{seed}": rows for seed in range(600) if (rows := make_corrupted_chunks(seed))
}


def expected_verdict(rows: list[tuple]) -> str:
    chunk_nos, contents, sizes = zip(*sorted(rows, key=lambda row: row[0]))
    if None in contents or chunk_nos[0] < 0:
        return "malformed"
    faults = {
        "repeated_chunk": len(set(chunk_nos)) < len(chunk_nos),
        "cut_off": set(sizes) == {None},
        "early_end": set(sizes[:-1]) - {None},
        "missing_chunk": chunk_nos != tuple(range(len(chunk_nos))),
        "uneven_chunks": {len(content) for content in contents[:-1]}
        - {max(map(len, contents))},
        "size_mismatch": len(b"".join(contents)) != sizes[-1],
    }
    return next(filter(faults.get, faults), "ok")


def expected_row(path: str, rows: list[tuple]) -> tuple:
    declared_size = max((size for *_, size in rows if size is not None), default=None)
    return (
        path,
        declared_size,
        sum(len(content or b"") for _, content, _ in rows),
        expected_verdict(rows),
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [(path, *row) for path, chunks in FILES.items() for row in chunks]
    Random(0).shuffle(rows)
    table_dir = tmp_path_factory.mktemp("damaged") / "stored_files.parquet"
    schema = "path string, chunk_no bigint, content binary, size_bytes bigint"
    spark.createDataFrame(rows, schema).write.parquet(str(table_dir))
    return table_dir


def test_verdicts_match_reference_model_and_sql(spark, stored, output):
    expected = [expected_row(*file) for file in FILES.items()]
    assert len({verdict for *_, verdict in expected}) == 8
    assert_same_rows(
        audit_file_table(spark, str(stored.parent), output.folder), expected
    )
    quarantined_df = table(output, "quarantine/stored_files").drop("commit")
    assert_same_rows(quarantined_df, [row for row in expected if row[-1] != "ok"])

    chunks_sql = f"SELECT *, octet_length(content) AS length FROM '{stored}/*.parquet'"
    sql_result = duckdb.sql(f"WITH file_chunks AS ({chunks_sql}) {CHUNK_VERDICTS}")
    assert_same_rows(sql_result.fetchall(), expected)


def test_valid_files_are_reassembled_in_chunk_order(spark, stored):
    passed_df = audit_chunks(spark.read.parquet(str(stored))).filter("verdict = 'ok'")
    files_df = read_files(spark, str(stored)).join(passed_df, "path", "left_semi")
    valid_files = {
        path: sorted(rows)
        for path, rows in FILES.items()
        if expected_verdict(rows) == "ok"
    }
    expected = [
        (path, b"".join(row[1] for row in rows)) for path, rows in valid_files.items()
    ]
    assert_same_rows(
        reassemble_chunks(files_to_chunks(files_df, 1_000), "path"), expected
    )


def test_audit_uses_no_python_udfs_and_shuffles_no_binary_columns(spark, stored):
    verdicts_df = audit_chunks(spark.read.parquet(str(stored)))
    assert "Arrow" not in get_executed_plan(
        verdicts_df
    ) and "Python" not in get_executed_plan(verdicts_df)
    assert not any(
        column.endswith(":binary") for column in get_exchanged_columns(verdicts_df)
    )
