"""Tests for listing directory trees on disk: unusual names, invalid entries, deep nesting and forged relocations."""

import os
import posixpath
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipyard import Settings
from clipyard.plans.folder_ingest import (
    import_corpus_folders,
    folder_inventory,
    ingest_folders,
)
from clipyard.sinks.manifests import create_single_root_df
from clipyard.sources.files import FolderStore
from clipyard.sources.folder_tree import FolderTreeSource, read_tree, get_relocated_path
from clipyard.sources.mounts import LOCAL_MOUNT, path_to_bytes, escape_file_name
from tests import builders as make
from tests.support import assert_same_rows, table
from tests.test_folders import write_tree
from tests.test_formats import deterministic_settings


@pytest.fixture(params=["data source", "table of roots"])
def entries_of(spark, request):
    """Return a function that maps each path under a root to its error, or to its size if it has none."""

    def list_entries(root: Path) -> dict[str, str | int]:
        if request.param == "data source":
            rows = read_tree(spark, str(root), LOCAL_MOUNT).collect()
        else:
            rows = (
                FolderStore(LOCAL_MOUNT)
                .walk(create_single_root_df(spark, str(root)))
                .collect()
            )
        assert len({row.path for row in rows}) == len(rows)
        return {
            row.path.removeprefix(f"{root}/"): row.error or row.size_bytes
            for row in rows
        }

    return list_entries


def make_nested_folders(folder: Path, names: list[str]) -> None:
    """Create nested folders, using file descriptors so the path can exceed the OS length limit."""
    current_fd = os.open(folder, os.O_RDONLY)
    for name in names:
        os.mkdir(name, dir_fd=current_fd)
        parent_fd = current_fd
        current_fd = os.open(name, os.O_RDONLY, dir_fd=current_fd)
        os.close(parent_fd)
    os.close(current_fd)


@deterministic_settings
@given(
    st.lists(
        st.binary(max_size=3) | st.sampled_from(["é".encode(), "\U0010fee9".encode()])
    )
)
def test_escaped_file_name_is_valid_utf8_and_round_trips(parts):
    name = b"".join(parts)
    assert path_to_bytes(escape_file_name(name).encode().decode()) == name


def test_lists_all_files_and_reports_invalid_entries(entries_of, tmp_path):
    long_path = "/".join(["d" * 200] * 18 + ["1.wav"])
    write_tree(
        tmp_path,
        {"_a/.b": b"", os.fsdecode(b"caf\xe9/3.wav"): b"odd", long_path: b"long"},
    )
    for name, target in {
        "loop": "loop",
        "gone": "nowhere",
        "up": ".",
        "alias": "_a/.b",
    }.items():
        (tmp_path / name).symlink_to(target)
    os.mkfifo(tmp_path / "pipe")
    make_nested_folders(tmp_path, ["e" * 250] * 17)

    entries = entries_of(tmp_path)
    assert [entries.pop(path) for path in list(entries) if path[0] == "e"] == [
        "path_too_long"
    ]
    assert entries == {
        "_a/.b": 0,
        "alias": 0,
        "caf\U0010fee9/3.wav": 3,
        long_path: 4,
        "loop": "link_loop",
        "gone": "broken_link",
        "up": "folder_link",
        "pipe": "not_a_file",
    }


def test_reports_permission_error_but_raises_io_error(monkeypatch):
    def failing_scandir(_):
        raise error

    monkeypatch.setattr(os, "scandir", failing_scandir)
    error = PermissionError(13, "made up")
    assert [(child.path, child.error) for child in LOCAL_MOUNT.children("/a")] == [
        ("/a", "unreadable")
    ]
    error = OSError(5, "made up")
    with pytest.raises(OSError, match="made up"):
        list(LOCAL_MOUNT.children("/a"))


def test_rejects_relocations_the_library_would_not_create(entries_of, tmp_path):
    root = tmp_path / "root"
    long_name = "L" * 300 + "/1.wav"
    names = [
        long_name,
        "A/../../up.wav",
        "A/outside.wav",
        "A/alias.wav",
        "A/absent.wav",
    ]
    stored_paths = [get_relocated_path(str(root), f"{root}/{name}") for name in names]
    write_tree(
        tmp_path,
        {stored_paths[0]: b"own", stored_paths[1]: b"forged", "secret.wav": b"made up"},
    )
    stored_paths[2:4] = f"{tmp_path}/secret.wav", stored_paths[0]
    lines = [
        f"{root}/{name},{stored_path}" for name, stored_path in zip(names, stored_paths)
    ]
    (root / "relocated_files.csv").write_text("\n".join(["path,stored_at", *lines]))
    entries = entries_of(root)
    assert [entries[name] for name in names] == [3] + ["bad_relocation"] * 4


def test_scans_deep_tree_in_single_pass(spark, tmp_path):
    write_tree(tmp_path, {"a/" * depth + "1.wav": b"" for depth in range(300)})
    listing_df = FolderStore(LOCAL_MOUNT).scan(
        create_single_root_df(spark, str(tmp_path))
    )
    assert listing_df.count() == 300
    assert len({posixpath.dirname(file) for file in listing_df.inputFiles()}) == 1


def test_scans_large_tree_in_parallel(spark, tmp_path, large_table_plans):
    contents = {
        f"one/way/down/{name}": data for name, data in make.make_audio_tree(100).items()
    }
    root = write_tree(tmp_path, contents | {"one/note": b""})
    expected = [(f"{root}/{name}",) for name in [*contents, "one/note"]]
    scanned_df = FolderStore(LOCAL_MOUNT).scan(create_single_root_df(spark, root))
    assert_same_rows(scanned_df.select("path"), expected)
    assert len(scanned_df.inputFiles()) > 8

    spark.dataSource.register(FolderTreeSource)
    loaded_df = spark.read.format("folder_tree").option("partitions", 5).load(root)
    assert_same_rows(loaded_df.select("path"), expected)
    partition_counts = loaded_df.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(n for _, n in partition_counts) == [40, 40, 40, 40, 41]


def test_invalid_entries_do_not_abort_ingest_and_unusual_names_pass_audit(
    spark, output, tmp_path
):
    non_utf8_files = {
        os.fsdecode(name + b"/1.wav"): make.make_wav()
        for name in (b"caf\xe9", b"caf\xe8")
    }
    write_tree(
        tmp_path / "in/odd",
        non_utf8_files | {"/".join(["d" * 200] * 18) + "/1.wav": make.make_wav()},
    )
    write_tree(tmp_path / "in/blocked", make.make_audio_tree(2))
    write_tree(
        tmp_path / "in/zipped", {"_zip/a.zip": make.make_zip(make.make_audio_tree(2))}
    )
    symlink_loops = [
        "in/odd/loop",
        "in/looping",
        "in/blocked/manifest.csv",
        "in/zipped/Reader 0",
    ]
    for link in symlink_loops:
        (tmp_path / link).symlink_to(Path(link).name)
    corpus_rows = [(str(root), "chapter", None) for root in (tmp_path / "in").iterdir()]
    corpora_df = spark.createDataFrame(
        corpus_rows, "root string, kind string, archive_path string"
    )
    settings = Settings(base_dir=str(tmp_path), min_chapter_reciters=2)

    imported_df = import_corpus_folders(corpora_df, output, settings).drop("root")
    assert_same_rows(imported_df, [("rebuilt", 3, 0)] + [("unfinished", 0, None)] * 3)
    quarantined_df = table(output, "quarantine/entries").select("path", "reason")
    assert_same_rows(
        quarantined_df, [(f"{tmp_path}/{link}", "link_loop") for link in symlink_loops]
    )
    outcomes = (
        ingest_folders(corpora_df, output, settings).select("root", "outcome").collect()
    )
    assert {Path(root).name: outcome for root, outcome in outcomes} == {
        "odd": "ok",
        "looping": "no_decodable_audio",
        "blocked": "unwritable",
        "zipped": "unwritable",
    }


def test_inventory_counts_only_direct_children_of_each_folder(spark, tmp_path):
    root = write_tree(tmp_path, {"A/1.wav": b"123", "A/.2.wav": b"", "A/B/note": b"12"})
    (tmp_path / "gone.wav").symlink_to("nowhere")
    expected = [
        (root, 0, 0, 0, 0, 1),
        (f"{root}/A", 2, 1, 1, 3, 0),
        (f"{root}/A/B", 1, 0, 0, 2, 0),
    ]
    assert_same_rows(folder_inventory(spark, root), expected)
