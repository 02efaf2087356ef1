"""Tests for the FLAC audit, using synthetic files, most of which are deliberately corrupted."""

from random import Random

import pytest

from clipyard import Settings, cli, runtime
from clipyard.operators.audit import AuditError
from clipyard.operators.flac import audit_flac
from clipyard.plans.audits import audit_flac_files
from clipyard.plans.folder_ingest import verify_manifest
from clipyard.sources.chunks import chunks_to_files, files_to_chunks
from tests.builders import make_flac_block as block
from tests.builders import make_flac_header, make_flac
from tests.model import flac as model
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_exchanged_columns,
    get_executed_plan,
    session_settings,
    table,
)

A, B, C, D = map(block, range(4))
PADDED_FLAC = b"fLaC\0" + make_flac(192)[5:] + b"\x81\0\0\x03\xff\xf8\0"
VARIABLE_SIZE_BLOCKS = [
    block(0, "f9 7d a8", b"\xff\xfe\x1f\x40"),
    block(65_535, "f9 6c 1e", b"\x09\x08"),
    block(65_545, "f9 fe 00", b"\x03\x20"),
    block(98_313, "f9 59 0c"),
]
MALFORMED_HEADER_CODES = [
    "f8 00 08",
    "f8 1f 08",
    "f8 10 b8",
    "f8 10 06",
    "f8 10 09",
    "f9 10 08",
    "fa 10 08",
]

# Maps file content to its expected verdict and number of valid blocks.
CASES = {
    make_flac(768, A, B, C, D): ("ok", 4),
    make_flac(0, A, B): ("ok", 2),
    make_flac(0): ("empty", 0),
    make_flac(192): ("damaged", 0),
    make_flac(768, A, B): ("damaged", 2),
    make_flac(384, A, B, b"TAG"): ("damaged", 1),
    make_flac(0, B, C): ("damaged", 0),
    make_flac(0, b"\0\0", A): ("damaged", 0),
    make_flac(0, A, make_flac_header(1)): ("damaged", 1),
    make_flac(768, A, B, D): ("damaged", 2),
    make_flac(768, A, C, B, D): ("damaged", 2),
    make_flac(768, A, B, A, B, C, B, D): ("ok", 4),
    make_flac(384, block(0, body=make_flac_header(1) * 3), B): ("ok", 2),
    make_flac(0, *map(block, range(2_100))): ("ok", 2_100),
    make_flac(0, block(0, body=Random(0).randbytes(300_000)), B): ("ok", 2),
    make_flac(102_921, *VARIABLE_SIZE_BLOCKS): ("ok", 4),
    make_flac(0, block(0, "f8 70 08", b"\xff\xff")): ("damaged", 0),
    make_flac(384, A, block(b"\xc0\x81")): ("damaged", 1),
    PADDED_FLAC + A: ("ok", 1),
    PADDED_FLAC[:-1]: ("damaged", 0),
    PADDED_FLAC[:43]: ("damaged", 0),
    **{
        make_flac(384, A, block(1, codes)): ("damaged", 1)
        for codes in MALFORMED_HEADER_CODES
    },
    **{
        make_flac(0, A, block(bytes([lead_byte]) + b"\xbf" * 6)): ("ok", 1)
        for lead_byte in b"\x81\xfe\xff"
    },
}


def make_files_df(spark, contents):
    rows = [(str(n), content) for n, content in enumerate(contents)]
    return spark.createDataFrame(rows, ["path", "content"])


def expected_audits(contents) -> list[tuple]:
    return [
        (str(n), *model.audit_content(content)) for n, content in enumerate(contents)
    ]


def test_audit_returns_expected_verdicts_for_known_cases(spark):
    expected = expected_audits(CASES)
    assert [(row[1], row[4]) for row in expected] == list(CASES.values())
    assert_same_rows(audit_flac(make_files_df(spark, CASES)), expected)


def test_audit_of_chunked_files_in_small_ranges_matches_reference_model(spark, output):
    chunks_df = output.save(
        "recordings", files_to_chunks(make_files_df(spark, CASES), 64)
    ).latest()
    with session_settings(spark, {runtime.FILE_RANGE_BYTES: 15}):
        audits_df = audit_flac(chunks_to_files(chunks_df))
    assert not any("binary" in column for column in get_exchanged_columns(audits_df))
    assert_same_rows(audits_df, expected_audits(CASES))


def test_audit_detects_every_truncation_and_bit_flip(spark):
    valid_flac = make_flac(768, A, B, C, D)
    flac_as_int = int.from_bytes(valid_flac)
    flipped = [
        (flac_as_int ^ 1 << bit).to_bytes(len(valid_flac))
        for bit in range(8 * (len(valid_flac) - 42))
    ]
    contents = flipped + [valid_flac[:length] for length in range(len(valid_flac))]
    audit_rows = audit_flac(make_files_df(spark, contents)).collect()
    assert {row.verdict for row in audit_rows} == {"damaged", "undecodable"}
    assert_same_rows(audit_rows, expected_audits(contents))


def test_audit_shuffles_once_without_binary_columns(spark, sample_dir):
    audits_df = audit_flac(
        spark.read.parquet(f"{sample_dir}/flac_files.parquet"), "file_id"
    )
    assert get_executed_plan(audits_df).count("Exchange") == 1
    assert not any("binary" in column for column in get_exchanged_columns(audits_df))


def test_strict_audit_raises_after_quarantining(spark, odd_dir, output):
    with pytest.raises(
        AuditError, match="8 FLAC files failed; file -10 is undecodable"
    ):
        audit_flac_files(spark, odd_dir, output.folder, strict=True)
    failures = [
        row
        for row in model.audit_flac_files(make_edge_case_tables(), None)
        if row[1] != "ok"
    ]
    assert_same_rows(table(output, "quarantine/flac_files").drop("commit"), failures)


def test_verify_manifest_fails_on_truncated_flac_file(spark, tmp_path, capsys):
    manifest_path = tmp_path / "manifest.csv"
    flac_path = tmp_path / "1.flac"
    manifest_path.write_text(f"path,sample_rate\n{flac_path},8000\n")
    flac_path.write_bytes(make_flac(768, A, B, C, D))
    with session_settings(spark, {runtime.FILE_RANGE_BYTES: 7}):
        assert verify_manifest(
            spark, str(manifest_path), Settings(check_blocks=True)
        ) == (0, 1)
    flac_path.write_bytes(make_flac(768))
    assert cli.main(["verify", str(manifest_path)]) == 1
    assert f"damaged file at {flac_path}" in capsys.readouterr().err
