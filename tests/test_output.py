"""Test output tables, manifest publishing and the shared scratch directory."""

import csv
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from clipyard import runtime
from clipyard.schemas import INPUT_TABLE_SCHEMAS, MANIFEST_COLUMNS
from clipyard.settings import Settings
from clipyard.sinks.manifests import ManifestError, ManifestStore, create_single_root_df
from clipyard.sinks.output import Output
from clipyard.sources.mounts import Mount
from tests.builders import make_manifest_row
from tests.support import LARGE_TABLE_PLANS, assert_same_rows, session_settings

KEY_VALUE_SCHEMA = "key string, value int"


def manifest(spark, rows):
    return spark.createDataFrame(rows, INPUT_TABLE_SCHEMAS["manifest_rows"])


def test_table_read_modes(spark, tmp_path):
    table = Output.at(spark, str(tmp_path / "odd [name] {1}")).table(
        "pairs", KEY_VALUE_SCHEMA
    )
    assert table.read().collect() == table.replaced("key").collect() == []
    first_rows = [("a", 1), ("b", 2)]
    second_rows = [("b", 3), ("c", 4)]
    table.append(spark.createDataFrame(first_rows, KEY_VALUE_SCHEMA))
    table.append(spark.createDataFrame(second_rows, KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), first_rows + second_rows)
    assert_same_rows(table.latest(), second_rows)
    assert_same_rows(table.upserted("key"), [("a", 1), *second_rows])
    assert_same_rows(
        table.replaced("key").select("key", "value"), [("a", 1), *second_rows]
    )


def test_upserted_read_starts_at_latest_snapshot(spark, output, monkeypatch):
    monkeypatch.setattr("clipyard.sinks.output._COMMITS_PER_SNAPSHOT", 2)
    table = output.table("pairs", KEY_VALUE_SCHEMA)
    expected = {}
    for value, key in enumerate("abacb"):
        table.upsert(
            spark.range(1).select(F.lit(key), F.lit(value)).toDF("key", "value"), "key"
        )
        expected[key] = value
        current_df = table.upserted("key")
        assert_same_rows(current_df, expected.items())
        assert len({path.split("/")[-2] for path in current_df.inputFiles()}) <= 2


def test_failed_write_is_not_committed_and_does_not_block_next_write(spark, output):
    table = output.table("pairs", KEY_VALUE_SCHEMA)
    df = spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)
    table.append(df)
    with pytest.raises(SparkRuntimeException):
        table.append(
            df.withColumn("key", F.raise_error("made-up failure").cast("string"))
        )
    assert_same_rows(table.latest(), [("a", 1)])
    table.append(df)
    assert table.read().count() == 2


def test_replayed_batch_reads_prior_state_and_writes_idempotently(spark, output):
    df = spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)
    output.for_batch("job-1").save("pairs", df)
    for _ in range(2):
        table = output.for_batch("job-11").table("pairs", KEY_VALUE_SCHEMA)
        assert table.read().count() == 1
        table.append(df)
    assert output.table("pairs", KEY_VALUE_SCHEMA).read().count() == 2


def test_published_manifest_is_standard_csv(spark, output, tmp_path):
    reciter = ' A, "B"\\\r\n'
    rows = [
        make_manifest_row(2, "/r", "b.wav", reciter=None, surah=None),
        make_manifest_row(1, "/r", "a.wav", reciter=reciter),
    ]
    ManifestStore(output).publish(manifest(spark, rows), F.col("row_id"))
    (csv_path,) = tmp_path.glob("out/manifests/commit=*/corpus=r-*/*.csv")
    with csv_path.open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == list(MANIFEST_COLUMNS)
    assert [float(record.pop(5)) for record in records] == [0.0005, 0.0005]
    assert records == [
        ["clip_1", "a.wav", reciter, "1", "", "16000"],
        ["clip_2", "b.wav", "", "", "", "16000"],
    ]


def test_publish_replaces_only_given_roots(spark, output):
    store = ManifestStore(output)
    long_root = "/" + "é" * 300
    old_df = manifest(
        spark,
        [make_manifest_row(n, r, f"old{n}") for n in (1, 2) for r in ("/a", long_root)],
    )
    store.publish(old_df, F.col("row_id"))
    store.publish(manifest(spark, [make_manifest_row(9, "/a", "new")]), F.col("row_id"))
    expected = [("/a", 1, "new"), (long_root, 1, "old1"), (long_root, 2, "old2")]
    current_df = (
        store.read("/a").union(store.read(long_root)).union(store.read("/none"))
    )
    assert_same_rows(current_df.select("root", "record_no", "path"), expected)


@pytest.mark.parametrize("plans", [{}, LARGE_TABLE_PLANS], ids=["small", "large"])
def test_manifest_layout_depends_only_on_part_size(spark, output, tmp_path, plans):
    df = manifest(
        spark, [make_manifest_row(n, "/r", str(n)) for n in range(310, 0, -1)]
    )
    store = ManifestStore(output, Settings(manifest_part_rows=25))
    mount = Mount(f"file:{tmp_path}")
    with session_settings(spark, plans | {"spark.sql.files.maxRecordsPerFile": 7}):
        store.publish(df, F.col("row_id"))
    parts = sorted(tmp_path.glob("out/manifests/commit=*/corpus=*/*.csv"))
    assert [len(part.read_text().splitlines()) - 1 for part in parts] == [25] * 12 + [
        10
    ]
    assert len({part.name.split("-")[1] for part in parts}) > 4
    expected = [(n, str(n)) for n in range(1, 311)]
    assert_same_rows(store.read("/r").select("record_no", "path"), expected)

    store.install(create_single_root_df(spark, "/r"), mount, "manifest.csv")
    with (tmp_path / "r/manifest.csv").open(newline="") as file:
        assert [
            (n, row["path"]) for n, row in enumerate(csv.DictReader(file), 1)
        ] == expected


def test_read_back_preserves_order_and_skips_superseded_versions(
    spark, output, tmp_path, large_table_plans
):
    store = ManifestStore(output)
    df = manifest(
        spark, [make_manifest_row(n, f"/r{n % 3}", str(n)) for n in range(3, 903)]
    )
    store.publish(df, -F.col("row_id"))
    for part in tmp_path.glob("out/manifests/**/*.csv"):
        part.write_text("deliberately broken for the test")
    store.publish(df, F.col("row_id"))
    expected = [(f"/r{n % 3}", n // 3, str(n)) for n in range(3, 903)]
    assert_same_rows(store.read_back(df).select("root", "record_no", "path"), expected)


def test_publish_rejects_invalid_manifests(spark, output):
    store = ManifestStore(output)
    df = manifest(spark, [make_manifest_row(1, "/r", "a", sample_rate=None)])
    with pytest.raises(ManifestError, match="empty"):
        store.publish(df.limit(0), F.col("row_id"))
    with pytest.raises(ManifestError, match="missing columns.*ayah, sample_rate"):
        store.publish(df.drop("sample_rate", "ayah"), F.col("row_id"))
    with pytest.raises(SparkRuntimeException, match="no sample_rate"):
        store.publish(df, F.col("row_id"))
    assert store.location("/r") is None


def test_scratch_output_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Output.at(spark, None).folder.startswith(f"file:{checkpoint_dir}/")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
