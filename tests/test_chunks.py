"""Tests for chunked file tables: jobs give the same results at any file size and never shuffle content."""

import inspect
import math
import re
import struct
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

from clipyard import DEFAULTS
from clipyard.jobs import JOBS, run_job
from clipyard.operators.attach import attach_audio
from clipyard.plans import (
    archive_ingest,
    audio_files,
    audits,
    corpus_store,
    manifest_upkeep,
)
from clipyard.schemas import INPUT_TABLE_SCHEMAS
from clipyard.sources import chunks
from tests import builders as make
from tests.model import files as model
from tests.model import get_reference_model
from tests.model.basics import sha1
from tests.odd_tables import SMALL_SETTINGS, make_edge_case_tables
from tests.support import (
    LARGE_TABLE_PLANS,
    add_rows,
    assert_same_rows,
    get_exchanged_columns,
    reassemble_chunks,
    session_settings,
    table,
    write_tables,
)

TABLES = make_edge_case_tables()
FILE_TABLE_PATTERN = re.compile(
    r"(stored_files|landed_archives)\.parquet|verify_manifest_full\("
)
FILE_READING_JOBS = [
    name
    for name, job in JOBS.items()
    if FILE_TABLE_PATTERN.search(inspect.getsource(job))
]
PARAMETRIZE_PLANS = pytest.mark.parametrize(
    "plans", [{}, LARGE_TABLE_PLANS], ids=["small", "large"]
)


def write_chunked_tables(folder, tables: dict, **chunked_dfs) -> str:
    """Write the input tables to a folder, replacing the named ones with the given chunked DataFrames."""
    for name in INPUT_TABLE_SCHEMAS.keys() - chunked_dfs.keys():
        add_rows(folder, name, tables.get(name, []))
    for name, df in chunked_dfs.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def chunked_dir(spark, odd_dir, tmp_path_factory) -> str:
    chunked_dfs = {
        name: chunks.files_to_chunks(
            chunks.read_files(spark, f"{odd_dir}/{name}.parquet"), 7
        )
        for name in ("stored_files", "landed_archives")
    }
    return write_chunked_tables(
        tmp_path_factory.mktemp("chunked"), TABLES, **chunked_dfs
    )


@pytest.fixture(scope="module")
def from_chunks(spark, chunked_dir) -> dict:
    def collect_job(name: str) -> list:
        return run_job(name, spark, chunked_dir, settings=SMALL_SETTINGS).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(inheritable_thread_target(spark)(collect_job), job)
            for job in FILE_READING_JOBS
        }


@pytest.mark.parametrize("name", FILE_READING_JOBS)
def test_job_on_chunked_tables_matches_reference_model(from_chunks, name):
    assert_same_rows(
        from_chunks[name].result(), get_reference_model(name)(TABLES, SMALL_SETTINGS)
    )


def test_reassembles_scattered_chunks_and_drops_incomplete_files(spark, tmp_path):
    contents = {
        "/empty": b"",
        "/exact": bytes(range(30)),
        "/ragged": bytes(range(200, 247)),
    }
    files_df = spark.createDataFrame(
        [*contents.items(), ("/holed", bytes(40))], ["path", "content"]
    )
    chunks_df = chunks.files_to_chunks(files_df, 5).filter(
        "path != '/holed' OR chunk_no != 2"
    )
    chunks_df.repartition(3).sortWithinPartitions(F.hash("content")).write.parquet(
        f"{tmp_path}/5% a+b"
    )
    rechunked_df = chunks.files_to_chunks(
        chunks.read_files(spark, f"{tmp_path}/5% a+b"), 15, ["sha1"]
    )
    assert_same_rows(reassemble_chunks(rechunked_df, "path"), contents.items())
    expected_last_chunks = [
        (n, len(data), sha1(data)) for n, data in zip((0, 1, 3), contents.values())
    ]
    assert_same_rows(
        rechunked_df.select("chunk_no", "size_bytes", "sha1").dropna(),
        expected_last_chunks,
    )


def test_probe_audit_attach_and_digest_handle_small_and_large_files(
    spark, output, tmp_path
):
    # One hour of synthetic audio is 115 MB. The prime period ensures that adjacent segments differ.
    pcm = np.resize(
        np.random.default_rng(0).integers(-30_000, 30_000, 1_009, np.int16), 57_600_000
    )
    pcm[-1] = -32_768
    contents = {
        "A/1.wav": make.make_wav(pcm[:500].tobytes()),
        "A/2.wav": make.make_wav(pcm.tobytes()),
    }
    tables = {
        "landed_archives": [
            make.make_file_row("/r", "_zip/a.zip", make.make_zip(contents))
        ],
        "manifest_rows": [
            make.make_manifest_row(n, "/r", f"/r/A/{n}.wav") for n in (1, 2)
        ],
    }
    zipped_dir = write_tables(tmp_path / "zipped", tables)
    archive_ingest.finish_extraction(spark, zipped_dir, output.folder)
    repaired_df = archive_ingest.read_repaired_store(output)
    data_dir = write_chunked_tables(
        tmp_path / "repaired", tables, stored_files=repaired_df
    )

    expected_digests = [(len(data), sha1(data)) for data in contents.values()]
    expected_frames = [("ok", 500), ("ok", len(pcm))]
    states_df = archive_ingest.finish_extraction(spark, data_dir).select("state")
    assert_same_rows(states_df, [("present",)] * 2)
    assert_same_rows(
        audio_files.probe_audio(spark, data_dir).select("status", "frames"),
        expected_frames,
    )
    verdicts_df = audits.verify_manifest_full(spark, data_dir)
    assert_same_rows(verdicts_df.select("verdict", "frames"), expected_frames)
    for job in (manifest_upkeep.attach_manifest_audio, corpus_store.pack_corpus_store):
        assert_same_rows(
            job(spark, data_dir).select("size_bytes", "sha1"), expected_digests
        )

    segments_df = audio_files.decode_wav_segments(spark, data_dir).filter(
        "path = '/r/A/2.wav'"
    )
    assert not any(
        "binary" in column or "float" in column
        for column in get_exchanged_columns(segments_df)
    )
    arrow_table = (
        segments_df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .sort_by("first_frame")
    )
    assert arrow_table["first_frame"].to_pylist() == list(range(0, len(pcm), 1_024))
    assert np.array_equal(
        arrow_table["samples"].combine_chunks().flatten(), pcm / np.float32(32_768)
    )
    assert arrow_table["file_frames"].unique().tolist() == [len(pcm)]
    assert arrow_table["file_peak"].unique().tolist() == [1]
    assert len(arrow_table["task"].unique()) > 1


@PARAMETRIZE_PLANS
def test_nan_propagates_to_file_peak_in_any_layout(spark, tmp_path, plans):
    content = make.make_wav(
        struct.pack("<40f", *[0.5] * 20, math.nan, *[-9.0] * 19), bits=32, tag=3
    )
    unchunked_dir = write_tables(
        tmp_path / "whole", {"stored_files": make.files("/r", {"a": content})}
    )
    chunks_df = chunks.files_to_chunks(
        chunks.read_files(spark, f"{unchunked_dir}/stored_files.parquet"), 10
    )
    for data_dir in (
        unchunked_dir,
        write_chunked_tables(tmp_path / "cut", {}, stored_files=chunks_df),
    ):
        with session_settings(spark, plans):
            rows = audio_files.decode_wav_segments(
                spark, data_dir, SMALL_SETTINGS
            ).collect()
        assert len(rows) == 14 and all(math.isnan(row.file_peak) for row in rows)


@PARAMETRIZE_PLANS
def test_packing_prefers_zips_and_nested_roots_and_quarantines_failures(
    spark, output, tmp_path, plans
):
    tables = {
        "stored_files": make.files(
            "/r", {"in/1.wav": b"stored", "2.wav": b"stored", "3": b""}
        ),
        "landed_archives": [
            make.make_file_row(
                "/r",
                "a.zip",
                make.make_zip({"in/1.wav": b"outer" * 30, "2.wav": b"outer"}),
            ),
            make.make_file_row(
                "/r/in", "a.zip", make.make_zip({"1.wav": make.make_wav()})
            ),
            make.make_file_row(
                "/bad",
                "a.zip",
                make.make_zip_with_bad_checksum(make.make_audio_tree(2)),
            ),
        ],
        "manifest_rows": [
            make.make_manifest_row(n, "/r", path)
            for n, path in enumerate(["/r/./in/1.wav", "/r/3", "/x", None])
        ],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    with session_settings(spark, plans):
        for settings in (DEFAULTS, replace(DEFAULTS, chunk_bytes=1)):
            result_df = corpus_store.pack_corpus_store(
                spark, data_dir, output.folder, settings
            )
            assert_same_rows(result_df, model.pack_corpus_store(tables, settings))
    written_files = dict(
        reassemble_chunks(corpus_store.corpus_store(output).latest(), "path")
    )
    assert written_files == {
        "/r/in/1.wav": make.make_wav(),
        "/r/2.wav": b"outer",
        "/r/3": b"",
    }
    assert_same_rows(
        table(output, "quarantine/archives").select("root").distinct(), [("/bad",)]
    )
    quarantined_df = (
        table(output, "quarantine/manifest_rows").select("row_id", "verdict").distinct()
    )
    assert_same_rows(
        quarantined_df, [(1, "undecodable"), (2, "missing"), (3, "missing")]
    )


@PARAMETRIZE_PLANS
@pytest.mark.parametrize("layout", ["odd_dir", "chunked_dir"])
def test_attach_does_not_shuffle_or_broadcast_audio(
    spark, request, monkeypatch, layout, plans
):
    exchanged_columns = set()
    data_dir = request.getfixturevalue(layout)

    def attach_audio_spy(*args):
        attached_df = attach_audio(*args)
        exchanged_columns.update(get_exchanged_columns(attached_df))
        return attached_df

    monkeypatch.setattr(manifest_upkeep, "attach_audio", attach_audio_spy)
    with session_settings(spark, plans):
        manifest_upkeep.attach_manifest_audio(spark, data_dir)
    assert exchanged_columns and not any(
        "binary" in column or "content" in column for column in exchanged_columns
    )


def test_attach_spreads_skewed_file_across_partitions(spark, tmp_path):
    stored_files = make.files("/r", {"hot.wav": make.make_wav(bytes(100_000))})
    add_rows(tmp_path, "stored_files", stored_files)
    files_df = chunks.read_files(spark, f"{tmp_path}/stored_files.parquet")
    manifest_df = (
        spark.range(2_000).toDF("row_id").withColumn("file_path", F.lit("/r/hot.wav"))
    )
    partition_counts = (
        attach_audio(manifest_df, files_df, 1 << 20)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(n for _, n in partition_counts) == 2_000 and len(partition_counts) > 2


@pytest.mark.parametrize(
    "name", ["attach_manifest_audio", "pack_corpus_store", "stream_take_target"]
)
def test_reads_tables_from_filesystem_only_spark_can_open(
    spark, chunked_dir, large_table_plans, name
):
    mount_link_key = "fs.viewfs.mounttable.test.link./in"
    spark._jsc.hadoopConfiguration().set(mount_link_key, f"file://{chunked_dir}")
    result_df = run_job(name, spark, "viewfs://test/in", settings=SMALL_SETTINGS)
    assert_same_rows(result_df, get_reference_model(name)(TABLES, SMALL_SETTINGS))


def write_chunk_table(spark, folder, chunk_numbers: list[int], last_chunk_no: int):
    """Write the given chunks, each containing its own number, to one Parquet file and read them back reassembled."""
    sizes = [
        last_chunk_no + 1 if chunk_no == last_chunk_no else None
        for chunk_no in chunk_numbers
    ]
    rows = [
        ("/r/f", chunk_no, bytes([chunk_no]), size)
        for chunk_no, size in zip(chunk_numbers, sizes)
    ]
    schema = "path string, chunk_no bigint, content binary, size_bytes bigint"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder))
    files_df = chunks.read_files(spark, str(folder))
    return reassemble_chunks(chunks.files_to_chunks(files_df, 1_000), "path")


def test_reassembles_out_of_order_chunks(spark, tmp_path):
    shuffled = Random(1).sample(range(200), 200)
    assert write_chunk_table(spark, tmp_path / "t", shuffled, 199) == [
        ("/r/f", bytes(range(200)))
    ]


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_duplicate_chunk_does_not_mask_missing_chunk(
    spark, tmp_path, monkeypatch, arrow_can_open
):
    monkeypatch.setattr(chunks, "_can_open", lambda _: arrow_can_open)
    assert write_chunk_table(spark, tmp_path / "t", [0, 0, 3, 3, 4], 4) == []
