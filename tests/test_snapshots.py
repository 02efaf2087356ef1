"""Test taking versioned snapshots of synthetic folders into a chunk table and restoring them."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from clipyard import Settings, cli, runtime
from clipyard.plans.corpus_store import describe_files, restore_corpus_folders
from clipyard.plans.snapshots import SnapshotStore
from clipyard.schemas import FILES_SCHEMA
from clipyard.sinks.loose_files import restore_files
from clipyard.sinks.manifests import create_single_root_df
from clipyard.sinks.output import Table
from clipyard.sources.chunks import chunks_to_files
from clipyard.sources.files import FolderStore
from clipyard.sources.loose_chunks import read_chunks
from clipyard.sources.mounts import LOCAL_MOUNT, Mount
from tests import builders as make
from tests.support import (
    assert_same_rows,
    get_exchanged_columns,
    reassemble_chunks,
    session_settings,
    snapshot_files,
    table,
    write_tables,
)
from tests.test_folders import read_folder_contents, write_tree


def collect_by_filename(df, column: str) -> dict:
    return {Path(row.path).name: row[column] for row in df.collect()}


def test_snapshots_are_incremental_and_restore_completely(
    spark, output, tmp_path, large_table_plans
):
    # One file name is not valid UTF-8, and ``A`` is also passed as a separate root.
    common_files = {
        "A/kept.wav": make.make_wav(bytes(300)),
        "_b/.empty": b"",
        os.fsdecode(b"\xe9/odd"): b"odd",
    }
    v1_files = common_files | {"edited": b"before", "gone": bytes(14)}
    v2_files = common_files | {"edited": b"behind", "new": bytes(15)}
    root = write_tree(tmp_path / "r", v1_files)
    (tmp_path / "r/loop").symlink_to("loop")
    roots_df = spark.createDataFrame([[root], [f"{root}/A"]], ["root"])
    snapshots = SnapshotStore(output)
    changes = snapshots.take(roots_df, Settings(chunk_bytes=7))
    assert_same_rows(changes.select("change"), [("added",)] * len(v1_files))

    (tmp_path / "r/gone").rename(tmp_path / "r/new")
    write_tree(tmp_path / "r", {name: v2_files[name] for name in ("edited", "new")})
    changes = collect_by_filename(
        snapshots.take(roots_df, Settings(chunk_bytes=4)), "change"
    )
    unchanged = dict.fromkeys(["kept.wav", ".empty", "odd"], "unchanged")
    assert changes == unchanged | {
        "edited": "changed",
        "gone": "removed",
        "new": "added",
    }
    new_chunks_df = table(output, "snapshot_chunks").filter("commit = 2")
    assert collect_by_filename(new_chunks_df, "root") == {"edited": root, "new": root}
    assert collect_by_filename(table(output, "quarantine/entries"), "reason") == {
        "loop": "link_loop"
    }

    for version, contents in [(1, v1_files), (None, v2_files)]:
        restored_df = restore_files(
            snapshots.files(version), Mount(f"file:{tmp_path}/{version}", root)
        )
        assert read_folder_contents(tmp_path / str(version)) == contents
        assert collect_by_filename(restored_df, "root")["kept.wav"] == f"{root}/A"
    assert (
        collect_by_filename(describe_files(snapshots.files()), "frames")["kept.wav"]
        == 150
    )


def test_large_file_is_read_in_parallel_without_shuffling_content(spark, tmp_path):
    data = Random(0).randbytes(3_000_001)
    listing_df = FolderStore(LOCAL_MOUNT).scan(
        create_single_root_df(spark, write_tree(tmp_path, {"long": data}))
    )
    with session_settings(spark, {runtime.FILE_RANGE_BYTES: 50_000}):
        chunks_df = read_chunks(listing_df, LOCAL_MOUNT, 20_000)
    assert not any(
        column.endswith(":binary") for column in get_exchanged_columns(chunks_df)
    )
    assert (
        len(
            {
                partition_id
                for (partition_id,) in chunks_df.select(
                    F.spark_partition_id()
                ).collect()
            }
        )
        > 4
    )
    assert reassemble_chunks(chunks_df) == [(data,)]


def test_file_modified_during_read_is_skipped(spark, output, tmp_path):
    class ConcurrentlyModifiedMount(Mount):
        def open(self, path: str):
            if "busy" in path.rpartition("/")[2]:
                os.utime(path, (1, 1))
            return super().open(path)

    root = write_tree(
        tmp_path / "r", {"calm": bytes(20), "busy": bytes(20), "busy too": b""}
    )
    listing_df = FolderStore(LOCAL_MOUNT).scan(create_single_root_df(spark, root))
    chunks_df = output.save(
        "packed", read_chunks(listing_df, ConcurrentlyModifiedMount(), 7)
    ).latest()
    assert collect_by_filename(chunks_to_files(chunks_df), "size_bytes") == {"calm": 20}


def test_snapshots_stay_consistent_and_recover_after_crash_or_race(
    spark, output, tmp_path, monkeypatch
):
    roots_df = create_single_root_df(
        spark, write_tree(tmp_path / "r", {"calm": b"1", "grows": b"2"})
    )
    snapshots = SnapshotStore(output)
    original_append = Table.append
    original_walk = FolderStore.walk

    def fail_snapshot_append(target_table: Table, df) -> None:
        if target_table.path.endswith("/snapshots"):
            raise RuntimeError("made-up crash")
        original_append(target_table, df)

    def walk_then_modify_file(store: FolderStore, roots):
        entries = original_walk(store, roots)
        write_tree(tmp_path / "r", {"grows": b"22"})
        return entries

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Table, "append", fail_snapshot_append)
        snapshots.take(roots_df)
    with pytest.raises(FileNotFoundError, match="0 snapshots"):
        snapshots.files()
    with monkeypatch.context() as patch:
        patch.setattr(FolderStore, "walk", walk_then_modify_file)
        assert collect_by_filename(snapshots.take(roots_df), "change") == {
            "calm": "added",
            "grows": "skipped",
        }
    assert collect_by_filename(table(output, "quarantine/entries"), "reason") == {
        "grows": "skipped"
    }
    assert collect_by_filename(snapshots.take(roots_df), "change") == {
        "calm": "unchanged",
        "grows": "added",
    }
    assert collect_by_filename(snapshots.files(), "size_bytes") == {
        "calm": 1,
        "grows": 2,
    }


def test_restore_never_overwrites_files_or_writes_outside_root(spark, tmp_path):
    existing_files = {
        "same": b"new",
        "other": b"old",
        "longer": b"newer",
        "folder/a": b"",
        "file": b"",
    }
    write_tree(tmp_path / "to/r", existing_files)
    files_before = snapshot_files(tmp_path)
    mount = Mount(f"file:{tmp_path}/to")
    expected_states = {
        "same": "ok",
        "absent": "ok",
        "other": "differs",
        "longer": "differs",
        "folder": "differs",
        "file/below": "unwritable",
        "../../escaped": "outside_root",
        "nul\0": "outside_root",
    }
    files_df = spark.createDataFrame(
        make.files("/r", dict.fromkeys(expected_states, b"new")), FILES_SCHEMA
    )
    expected = [(f"/r/{name}", state) for name, state in expected_states.items()]
    for _ in range(2):
        assert_same_rows(
            restore_files(files_df, mount).select("path", "state"), expected
        )
    assert [
        name for name, _ in snapshot_files(tmp_path).items() ^ files_before.items()
    ] == ["to/r/absent"]


def test_table_restores_to_folders_and_snapshot_handles_long_names(
    spark, output, tmp_path
):
    contents = {
        **make.make_audio_tree(2),
        "L" * 300 + "/1.wav": make.make_wav(bytes(6)),
    }
    data_dir = write_tables(
        tmp_path / "in", {"stored_files": make.files("/srv/lab/r", contents)}
    )
    restore_corpus_folders(spark, data_dir, output.folder)
    assert (
        read_folder_contents(tmp_path / "out/trees/r").items()
        > make.make_audio_tree(2).items()
    )

    snapshots = SnapshotStore(output)
    restored_mount = Mount(f"{output.folder}/trees", "/srv/lab")
    snapshots.take(create_single_root_df(spark, "/srv/lab/r"), mount=restored_mount)
    assert (
        collect_by_filename(describe_files(snapshots.files()), "frames")["1.wav"] == 3
    )


def test_cli_takes_and_restores_snapshots(spark, tmp_path, capsys):
    base_dir_args = ["--base-dir", str(tmp_path)]
    snapshot_dir = str(tmp_path / "kept")
    snapshot_args = ["snapshot", "r", "--output-dir", snapshot_dir, *base_dir_args]
    restore_args = [
        "restore",
        snapshot_dir,
        "--to",
        str(tmp_path / "copy"),
        *base_dir_args,
    ]
    assert (
        cli.main(snapshot_args) == 0
        and "snapshot 1: no files" in capsys.readouterr().out
    )
    write_tree(tmp_path / "r", make.make_audio_tree(2))
    assert (
        cli.main(snapshot_args) == 0
        and "snapshot 2: 4 added" in capsys.readouterr().out
    )
    assert cli.main(restore_args) == 0 and read_folder_contents(
        tmp_path / "copy/r"
    ) == make.make_audio_tree(2)

    write_tree(tmp_path / "copy/r", {"Reader 0/001.wav": b"edited by hand"})
    assert cli.main(restore_args) == 1 and "1 differs, 3 ok" in capsys.readouterr().err
    assert cli.main([*restore_args, "--number", "3"]) == 1
