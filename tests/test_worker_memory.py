"""Test that archive jobs send Python workers a few megabytes per batch, regardless of partition size."""

from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest

from clipyard import runtime
from clipyard.plans import archive_ingest, archive_reports, corpus_store
from clipyard.settings import Settings
from clipyard.sources import chunks
from clipyard.streaming import corpus_streams
from tests import builders as make
from tests.support import session_settings, write_tables

N_ARCHIVES = 24
FILE_BYTES = 1 << 20
MOST_BATCH_BYTES = 6 << 20
MAX_READER_BYTES = 64 << 20


@pytest.fixture(scope="module")
def archives_dir(tmp_path_factory) -> str:
    """Write synthetic archives of incompressible random bytes and return the data directory."""
    rng = Random(0)
    contents = [
        make.make_zip({"noise": rng.randbytes(FILE_BYTES)}) for _ in range(N_ARCHIVES)
    ]
    archive_rows = [
        make.make_file_row(f"/r{n}", "_zip/a.zip", content)
        for n, content in enumerate(contents)
    ]
    tables = {"landed_archives": archive_rows, "stored_files": [], "manifest_rows": []}
    return write_tables(tmp_path_factory.mktemp("archives"), tables)


@pytest.fixture
def assert_small_batches(spark, tmp_path, monkeypatch):
    """Yield a function that runs a job and checks the size of every worker input and output batch.

    The job starts with Spark's default Arrow batch size.
    """
    dataframe_cls = type(spark.range(0))
    log_path = tmp_path / "sizes"
    original_map_in_arrow = dataframe_cls.mapInArrow
    original_batch_bytes = spark.conf.get(runtime.ARROW_BATCH_BYTES)

    def log_batch_sizes(batches):
        for batch in batches:
            with open(log_path, "a") as file:
                file.write(f"{batch.nbytes}\n")
            yield batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: log_batch_sizes(func(log_batch_sizes(batches))), schema
        )

    def run_and_check(job, data_dir: str) -> list:
        with session_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
            rows = job(spark, data_dir).collect()
        batch_sizes = list(map(int, log_path.read_text().split()))
        assert (
            sum(batch_sizes) > N_ARCHIVES * FILE_BYTES
            and max(batch_sizes) < MOST_BATCH_BYTES
        )
        return rows

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    spark.conf.unset(runtime.ARROW_BATCH_BYTES)
    yield run_and_check
    spark.conf.set(runtime.ARROW_BATCH_BYTES, original_batch_bytes)


@pytest.fixture
def most_bytes_held(tmp_path, monkeypatch):
    """Return a function that reports the peak Arrow memory of any worker, sampled at each chunk read."""
    log_path = tmp_path / "held"
    original_read = chunks._ParquetContentReader.read

    def read_and_log_memory(reader, file_path, row_index):
        content = original_read(reader, file_path, row_index)
        with open(log_path, "a") as file:
            file.write(f"{pa.total_allocated_bytes()}\n")
        return content

    monkeypatch.setattr(chunks._ParquetContentReader, "read", read_and_log_memory)
    return lambda: max(map(int, log_path.read_text().split()))


def test_configured_batch_size_is_not_overridden(spark):
    configured_batch_bytes = spark.conf.get(runtime.ARROW_BATCH_BYTES)
    runtime.use_small_batches(spark)
    assert spark.conf.get(runtime.ARROW_BATCH_BYTES) == configured_batch_bytes


def test_explode_archives_uses_small_batches(archives_dir, assert_small_batches):
    members = assert_small_batches(archive_reports.explode_archives, archives_dir)
    assert [member.size_bytes for member in members] == [FILE_BYTES] * N_ARCHIVES


def test_audit_archive_ingest_uses_small_batches(archives_dir, assert_small_batches):
    assert assert_small_batches(archive_ingest.audit_archive_ingest, archives_dir) == []


def test_pack_corpus_store_uses_small_batches(archives_dir, assert_small_batches):
    packed_files = assert_small_batches(corpus_store.pack_corpus_store, archives_dir)
    assert [file.size_bytes for file in packed_files] == [FILE_BYTES] * N_ARCHIVES


def test_stream_archive_manifests_uses_small_batches(
    archives_dir, assert_small_batches
):
    roots = assert_small_batches(corpus_streams.stream_archive_manifests, archives_dir)
    assert [root.outcome for root in roots] == ["no_decodable_audio"] * N_ARCHIVES


def test_auditing_silent_recordings_uses_bounded_memory(
    spark, tmp_path, most_bytes_held
):
    # Synthetic silence produces identical chunks, which take almost no space in Parquet.
    silence = make.make_wav(bytes(6 << 20))
    content = make.make_zip({f"R{n}/001.wav": silence for n in range(25)})
    archive_rows = [make.make_file_row("/r", "_zip/a.zip", content)]
    data_dir = write_tables(tmp_path / "in", {"landed_archives": archive_rows})
    audit_rows = archive_ingest.audit_archive_ingest(spark, data_dir).collect()
    assert [row.verdict for row in audit_rows] == ["ok"] * 10
    assert most_bytes_held() < MAX_READER_BYTES


def test_packing_duplicate_files_uses_bounded_memory(spark, tmp_path, most_bytes_held):
    # Parquet stores these synthetic duplicates once. The zip's path exceeds the broadcast threshold
    # here, so the duplicates are fetched from the input table and then again from the packed table.
    noise = Random(0).randbytes(600_000)
    file_rows = [make.make_file_row("/r", f"copy{n}", noise) for n in range(256)]
    archive_rows = [
        make.make_file_row("/z", "_zip/a.zip", make.make_zip({"noise": noise}))
    ]
    data_dir = write_tables(
        tmp_path / "in", {"stored_files": file_rows, "landed_archives": archive_rows}
    )
    settings = Settings(chunk_bytes=500_000)
    with session_settings(
        spark, {runtime.SMALL_INPUT_BYTES: 0, runtime.BROADCAST_BYTES: 0}
    ):
        packed_files = corpus_store.pack_corpus_store(
            spark, data_dir, settings=settings
        ).collect()
    file_metadata = [
        (file.n_chunks, file.size_bytes, file.sha1) for file in packed_files
    ]
    assert file_metadata == [(2, len(noise), sha1(noise).hexdigest())] * 257
    assert most_bytes_held() < MAX_READER_BYTES
