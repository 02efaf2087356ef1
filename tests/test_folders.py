"""Tests for corpora stored on disk as folders, zip files and CSV files, via the library API and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clipyard import Settings, cli
from clipyard.operators.audit import AuditError
from clipyard.operators.guards import GuardError
from clipyard.plans.folder_ingest import (
    import_corpus_folders,
    ingest_folder,
    ingest_folders,
    list_audio_folder,
    verify_manifest,
)
from clipyard.runtime import estimate_size_bytes, get_parallelism
from clipyard.sinks.manifests import create_single_root_df
from clipyard.sources import zip_files
from clipyard.sources.files import FolderStore
from clipyard.sources.mounts import LOCAL_MOUNT, Mount
from tests import builders as make
from tests.model import files as model
from tests.odd_tables import TREE
from tests.support import (
    ANYTHING,
    assert_same_rows,
    snapshot_files,
    table,
    write_tables,
)

HEADER = "clip_id,path,reciter,surah,ayah,duration_s,sample_rate"


def write_tree(root: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_folder_contents(folder: Path, pattern: str = "*") -> dict[str, bytes]:
    return {
        name: content for name, (content, _) in snapshot_files(folder, pattern).items()
    }


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(base_dir=str(tmp_path), min_chapter_reciters=2)


def run_ingest(spark, settings, archive=None, **options):
    return ingest_folder(
        spark, "corpus", f"{settings.base_dir}/out", settings, archive, **options
    )


def test_folder_listing_matches_table_listing(spark, tmp_path):
    root = write_tree(tmp_path, TREE)
    (tmp_path / "A" / "loop").symlink_to(tmp_path)
    expected = model.list_audio_files({"stored_files": make.files(root, TREE)}, None)
    assert_same_rows(list_audio_folder(spark, root), expected)


def test_listing_does_not_inherit_size_estimate_of_root(spark, tmp_path):
    root_df = create_single_root_df(
        spark, write_tree(tmp_path, make.make_audio_tree(100))
    )
    assert estimate_size_bytes(
        FolderStore(LOCAL_MOUNT).scan(root_df)
    ) > 100 * estimate_size_bytes(root_df)


@pytest.mark.parametrize("name", ["missing", "001.wav"])
def test_listing_is_empty_when_root_is_not_a_folder(spark, tmp_path, name):
    write_tree(tmp_path, {"001.wav": make.make_wav()})
    assert list_audio_folder(spark, str(tmp_path / name)).collect() == []


def test_ingest_extracts_zip_and_builds_manifest_then_only_audits_on_rerun(
    spark, tmp_path, settings
):
    entries = {
        **make.make_audio_tree(2),
        "../../Up/036.wav": make.make_wav(),
        "orphan.wav": make.make_wav(),
    }
    write_tree(
        tmp_path / "corpus/_zip",
        {"a.zip": b"older, broken", "b.zip": make.make_zip(entries)},
    )
    settings = replace(settings, complete_chapter_rows=5)
    *other_rows, last_row = run_ingest(spark, settings).orderBy("record_no").collect()
    assert last_row[2:] == (
        "chapter_up_036",
        "corpus/Up/036.wav",
        "Up",
        36,
        None,
        0.0005,
        16000,
    )
    assert [row.path for row in other_rows] == [
        f"corpus/{name}" for name in make.make_audio_tree(2)
    ]
    expected = {
        name.removeprefix("../../"): content for name, content in entries.items()
    }
    assert read_folder_contents(tmp_path / "corpus", "*.wav") == expected

    write_tree(tmp_path, {"corpus/Late/001.wav": make.make_wav()})
    assert run_ingest(spark, settings).count() == 5


def test_ingest_skips_zip_when_folder_already_has_audio(spark, tmp_path, settings):
    write_tree(
        tmp_path / "corpus", {**make.make_audio_tree(2), "../given.zip": b"not a zip"}
    )
    assert run_ingest(spark, settings, "given.zip").count() == 4


def test_finish_option_completes_partial_extraction(spark, tmp_path, settings):
    existing = {"Reader 0/001.wav": make.make_wav(), "ATTRIBUTION.md": b"made up"}
    write_tree(
        tmp_path / "corpus",
        {**existing, "../given.zip": make.make_zip(make.make_audio_tree(2))},
    )
    assert run_ingest(spark, settings, "given.zip", finish=True).count() == 4
    assert read_folder_contents(tmp_path / "corpus") == make.make_audio_tree(
        2
    ) | existing | {"manifest.csv": ANYTHING}
    assert spark.read.parquet(str(tmp_path / "out/provenance")).isEmpty()


@pytest.mark.parametrize(
    ("archive", "error", "complaint", "n_files"),
    [
        (make.make_zip(make.make_audio_tree(1)), GuardError, "distinct reciters", 2),
        (make.make_zip({}), GuardError, "no decodable audio", 0),
        (
            make.make_zip_with_bad_checksum(make.make_audio_tree(2)),
            GuardError,
            "damaged",
            0,
        ),
        (
            make.make_zip({**make.make_audio_tree(1), "B/1.wav": make.make_wav(b"")}),
            AuditError,
            "empty waveform",
            3,
        ),
    ],
    ids=["one reciter", "no audio", "bad checksum", "no frames"],
)
def test_ingest_rejects_invalid_archive(
    spark, tmp_path, settings, archive, error, complaint, n_files
):
    write_tree(tmp_path, {"given.zip": archive})
    with pytest.raises(error, match=complaint):
        run_ingest(spark, settings, "given.zip")
    assert len(snapshot_files(tmp_path, "*.wav")) == n_files


def test_failed_root_is_reported_without_blocking_other_roots(
    spark, output, tmp_path, settings
):
    long_name = "L" * 300 + "/001.wav"
    entries_by_root = {
        "good": {
            **make.make_audio_tree(2),
            long_name: make.make_wav(),
            "B/2.ogg": make.make_ogg(),
        },
        "clash": {
            **make.make_audio_tree(2),
            "A": b"made up",
            "A/1.wav": make.make_wav(),
        },
        "occupied": make.make_audio_tree(2),
        "locked": make.make_audio_tree(2),
    }
    write_tree(
        tmp_path,
        {
            f"{name}/_zip/a.zip": make.make_zip(entries)
            for name, entries in entries_by_root.items()
        },
    )
    write_tree(
        tmp_path,
        {"occupied/Reader 0": b"made up", "locked/manifest.csv/note": b"made up"},
    )
    request_rows = [(f"{tmp_path}/{name}", None) for name in entries_by_root]
    requests_df = spark.createDataFrame(
        request_rows, "root string, archive_path string"
    )

    def ingest_and_report() -> dict[str, tuple]:
        report_df = ingest_folders(
            requests_df, output, replace(settings, complete_chapter_rows=6)
        )
        return {Path(row.root).name: row[1:] for row in report_df.collect()}

    assert ingest_and_report() == {
        "good": ("extract", 6, 4, "ok", 5, 1, 0),
        "clash": ("extract", 0, 0, "bad_archive", None, None, None),
        "occupied": ("extract", 0, 0, "bad_archive", None, None, None),
        "locked": ("extract", 4, 2, "unwritable", None, None, None),
    }
    assert_same_rows(
        table(output, "quarantine/archives").select("reason"), [("name_clash",)] * 2
    )
    assert list(read_folder_contents(tmp_path / "clash")) == ["_zip/a.zip"]
    path, stored_at = (
        (tmp_path / "good/relocated_files.csv").read_text().split()[1].split(",")
    )
    assert (
        path == f"good/{long_name}"
        and (tmp_path / stored_at).read_bytes() == make.make_wav()
    )

    for file in (tmp_path / "good").rglob("*.wav"):
        file.write_text("deliberately broken for the test")
    assert ingest_and_report()["good"] == ("audit_only", 6, 4, "audit_failed", 0, 1, 5)


def test_imports_external_folders_without_data_loss(spark, output, tmp_path, settings):
    manifest_text = (
        "sample_rate,path\n8000,kept/Reader 0/001.wav\n16000,kept/Reader 1/001.wav\n"
    )
    trees = {
        "kept": {
            **make.make_audio_tree(2),
            "manifest.csv": (manifest_text + "too,many,fields").encode(),
        },
        "short": {**make.make_audio_tree(3), "manifest.csv": manifest_text.encode()},
        "credited": {**make.make_audio_tree(2), "ATTRIBUTION.md": b"made up"},
        "few": {**make.make_audio_tree(1), "manifest.csv": manifest_text.encode()},
        "verses": make.make_audio_tree(2),
        "absent": {},
    }
    corpus_rows = [
        (
            write_tree(tmp_path / "in" / name, contents),
            "verse" if name == "verses" else "chapter",
        )
        for name, contents in trees.items()
    ]
    corpora_df = spark.createDataFrame(corpus_rows, "root string, kind string")
    before = snapshot_files(tmp_path)
    settings = replace(settings, base_dir=f"{tmp_path}/in", complete_chapter_rows=3)
    report = import_corpus_folders(corpora_df, output, settings).collect()
    assert {Path(row.root).name: row[1:] for row in report} == {
        "kept": ("audit_only", 3, 2),
        "short": ("rebuilt", 6, 0),
        "credited": ("rebuilt", 4, 0),
        "few": ("unfinished", 2, None),
        "verses": ("unfinished", 0, None),
        "absent": ("unfinished", 0, None),
    }
    changed_files = before.items() - snapshot_files(tmp_path).items()
    assert [name for name, _ in changed_files] == ["in/short/manifest.csv"]
    assert list(read_folder_contents(tmp_path, "*.old").values()) == [
        manifest_text.encode()
    ]
    header, *records = (tmp_path / "in/short/manifest.csv").read_text().splitlines()
    assert header == HEADER
    assert [record.split(",")[1] for record in records] == [
        f"short/{n}" for n in make.make_audio_tree(3)
    ]
    assert_same_rows(
        table(output, "provenance").select("root"), [(f"{tmp_path}/in/short",)]
    )


def check_archive_slices(spark, folder: Path):
    request_rows = [
        (f"{folder}/r", str(path))
        for path in [*folder.iterdir(), folder / "missing.zip"]
    ]
    archives_df = spark.createDataFrame(
        request_rows, "root string, archive_path string"
    )
    return zip_files.check_slices(archives_df, LOCAL_MOUNT, slice_bytes=60)


def test_extracts_zip_in_slices_without_loading_audio_into_spark(spark, tmp_path):
    entries = [
        ("Reader 0/001.wav", b"replaced by a later slice" * 3),
        *make.make_audio_tree(6).items(),
    ]
    write_tree(tmp_path, {"a.zip": make.make_zip(entries)})
    slices_df = check_archive_slices(spark, tmp_path)
    assert slices_df.count() > 4
    extracted_df = zip_files.extract_slices(slices_df, LOCAL_MOUNT)
    assert "binary" not in dict(extracted_df.dtypes).values()
    expected = [
        (f"{tmp_path}/r/{name}", int(name[-5])) for name in make.make_audio_tree(6)
    ]
    assert_same_rows(extracted_df.select("path", "frames"), expected)
    assert read_folder_contents(tmp_path / "r") == make.make_audio_tree(6)


def test_small_files_are_not_reopened_after_extraction(spark, tmp_path):
    class NoReopenMount(Mount):
        def open(self, path: str):
            assert not path.endswith("new.wav")
            return super().open(path)

    entries = dict.fromkeys(["a/b/new.wav", "kept.wav"], make.make_wav(rate=8_000))
    (tmp_path / "a.zip").write_bytes(make.make_zip(entries))
    (tmp_path / "kept.wav").write_bytes(make.make_wav(rate=44_100))
    archive_path = F.lit(f"{tmp_path}/a.zip")
    request_df = create_single_root_df(spark, str(tmp_path)).withColumn(
        "archive_path", archive_path
    )
    files_df = zip_files.extract_slices(
        zip_files.check_slices(request_df, LOCAL_MOUNT), NoReopenMount()
    )
    expected = [(f"{tmp_path}/a/b/new.wav", 8_000), (f"{tmp_path}/kept.wav", 44_100)]
    assert_same_rows(files_df.select("path", "sample_rate"), expected)
    assert (tmp_path / "a/b/new.wav").read_bytes() == entries["a/b/new.wav"]


def test_slice_count_is_bounded_by_parallelism_for_zip_with_many_entries(
    spark, tmp_path
):
    entries = make.make_audio_tree(200)
    write_tree(tmp_path, {"a.zip": make.make_zip(entries)})
    slices_df = check_archive_slices(spark, tmp_path)
    n_valid = slices_df.filter(F.col("fault").isNull()).count()
    assert get_parallelism(spark) <= n_valid <= 4 * get_parallelism(spark)
    assert zip_files.extract_slices(slices_df, LOCAL_MOUNT).count() == len(entries)
    assert read_folder_contents(tmp_path / "r") == entries


def test_corrupt_zip_never_fails_a_task(spark, tmp_path):
    # Flip each byte of a synthetic archive in turn, and truncate the archive at every offset.
    valid_zip = make.make_zip({"é/1.wav": make.make_wav()})
    flipped = [
        valid_zip[:n] + bytes([valid_zip[n] ^ 0xFF]) + valid_zip[n + 1 :]
        for n in range(len(valid_zip))
    ]
    variants = flipped + [valid_zip[:n] for n in range(len(valid_zip))]
    write_tree(tmp_path, {f"{n}.zip": content for n, content in enumerate(variants)})
    n_valid = (
        check_archive_slices(spark, tmp_path).filter(F.col("fault").isNull()).count()
    )
    assert n_valid == sum(model.unzip(content) is not None for content in variants)


def test_mount_confines_paths_to_its_folder_and_never_overwrites(tmp_path):
    mount = Mount(f"file:{tmp_path}", "/srv/lab")
    assert mount.write_new("/srv/lab/a/1.wav", [b"1"])
    assert mount.write_new("/srv/lab2/2.wav", [b"2"])
    assert not mount.write_new("/srv/lab/a/1.wav", [b"other"])
    assert read_folder_contents(tmp_path) == {"a/1.wav": b"1", "srv/lab2/2.wav": b"2"}
    assert not mount.is_file("/srv/lab/" + "x" * 300)
    assert not mount.is_file("/srv/lab/a/1.wav/below") and not mount.is_file(
        "/srv/lab/a\0"
    )


def test_audits_external_manifest_file(spark, tmp_path, settings):
    write_tree(
        tmp_path,
        {
            **make.make_audio_tree(6),
            "bad.wav": b"made-up text",
            "a.ogg": make.make_ogg(),
        },
    )

    def write_and_verify(*records: str) -> tuple[int, int]:
        reversed_columns = [
            ",".join(line.split(",")[::-1]) for line in [HEADER, *records, ""]
        ]
        (tmp_path / "manifest.csv").write_text("\r\n".join(reversed_columns))
        return verify_manifest(spark, str(tmp_path / "manifest.csv"), settings)

    records = [f"id,{name},Reader,1,,0.5,16000" for name in make.make_audio_tree(6)]
    assert write_and_verify(*records) == (10, 0)
    assert write_and_verify(*records[:2], "id,a.ogg,,,,0.5,22050") == (2, 1)
    failure_cases = {
        "manifest is empty": [],
        "undecodable": [*records[:2], f"id,{tmp_path}/bad.wav,,,,0.5,16000"],
        "sample-rate mismatch": [records[0].replace("16000", "8000")],
    }
    for expected_message, case_records in failure_cases.items():
        with pytest.raises(AuditError, match=expected_message):
            write_and_verify(*case_records)


def test_cli_builds_and_verifies_corpus(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in", {"clip_examples": make.make_interleaved_examples(8, 2)}
    )
    dir_args = ["--data-dir", data_dir, "--output-dir", str(tmp_path / "out")]
    assert cli.main(["verses", *dir_args, "--target-clips", "12", "--no-shuffle"]) == 0
    printed_path = capsys.readouterr().out.strip().removeprefix("12 clips listed in ")
    for manifest_path in [
        printed_path,
        *tmp_path.glob("out/manifests/commit=*/corpus=verses-*"),
    ]:
        assert (
            cli.main(
                ["verify", str(manifest_path), "--base-dir", str(tmp_path / "out")]
            )
            == 0
        )
        assert "10 clips passed decoding" in capsys.readouterr().out

    assert (
        cli.main(["run", "cap_per_reciter", *dir_args, "--per-reciter-cap", "1"]) == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out/results/cap_per_reciter")).count() == 8
    )


def test_cli_reports_failure_without_traceback(spark, tmp_path, capsys):
    args = [
        "chapters",
        str(tmp_path),
        "--archive",
        "gone.zip",
        "--output-dir",
        str(tmp_path),
    ]
    assert cli.main(args) == 1
    assert "gone.zip does not exist" in capsys.readouterr().err
