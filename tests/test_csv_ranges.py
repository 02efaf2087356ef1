"""Tests for reading a CSV file in parallel byte ranges, using synthetic data with many quotes and line breaks."""

import csv
from random import Random

import pytest
from pyspark.sql import functions as F

from clipyard import runtime
from clipyard.schemas import MANIFEST_COLUMNS
from clipyard.sinks.manifests import create_single_root_df
from clipyard.sources import csv_ranges, manifest_csv
from clipyard.sources.mounts import LOCAL_MOUNT
from tests.model.basics import parse_csv_lines
from tests.support import assert_same_rows, session_settings
from tests.test_folders import write_tree

TOKENS = ['"', '"', '""', ",", ',"', "\n", "\n", "\r\n", "\r", "é", "word"]
TEXTS = [
    "",
    "\ufeff\n\r\n",
    "only,a header",
    "\ufeff"
    + "\r\n\n".join(
        ["a,b", '"x\r\ny",""""', 'lone\rreturn,5" tape', '"never closed\n,']
    ),
    *["".join(Random(seed).choices(TOKENS, k=60)) for seed in range(150)],
]


@pytest.mark.parametrize("range_bytes", [1, 7, 40, 1_000])
def test_range_reads_match_sequential_parse_for_any_range_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(csv_ranges, "_PIECE_BYTES", 3)
    monkeypatch.setattr(csv_ranges, "_RECORDS_PER_TEXT", 2)
    text_by_root = {f"{tmp_path}/{n}": text for n, text in enumerate(TEXTS)}
    write_tree(
        tmp_path,
        {f"{root}/m.csv": text.encode() for root, text in text_by_root.items()},
    )
    roots_df = spark.createDataFrame(zip(text_by_root), "root string")
    with session_settings(spark, {runtime.CSV_RANGE_BYTES: range_bytes}):
        ranges_df = csv_ranges.plan_ranges(roots_df, LOCAL_MOUNT, "m.csv")

    def parse_records(root: str, record_offset: int, text: str) -> list[tuple]:
        lines = parse_csv_lines(text)
        return [
            (root, n, lines[0], line) for n, line in enumerate(lines[1:], record_offset)
        ]

    batches = csv_ranges.read_ranges(ranges_df, LOCAL_MOUNT).collect()
    actual = [row for batch in batches for row in parse_records(*batch)]
    assert_same_rows(
        actual,
        [
            row
            for root, text in text_by_root.items()
            for row in parse_records(root, 0, text)
        ],
    )


def test_counts_and_reads_large_multiline_csv_in_parallel(spark, tmp_path):
    # Nearly every line feed is inside a quoted field and is followed by text that looks like a record.
    reciter = 'A "B"\n' + "id,path,reciter,1,1,0.5,8000\n" * 60
    n_records = 20_000
    with (tmp_path / "manifest.csv").open("w", newline="") as file:
        rows = (
            [n, f"{n}.wav", reciter, 1, "", 0.5, 16000] for n in range(1, n_records + 1)
        )
        csv.writer(file).writerows([MANIFEST_COLUMNS, *rows])
    ranges_df = manifest_csv.plan_manifests(
        create_single_root_df(spark, str(tmp_path)), LOCAL_MOUNT
    )
    assert ranges_df.filter("starts_quoted").count() > 2
    assert manifest_csv.count_records(ranges_df).first().n_records == n_records

    records_df = manifest_csv.read_records(ranges_df, LOCAL_MOUNT)
    valid_df = records_df.filter(
        (F.col("clip_id") == F.col("record_no")) & (F.col("reciter") == reciter)
    )
    partition_counts = valid_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        sum(n for _, n in partition_counts) == n_records and len(partition_counts) > 1
    )
