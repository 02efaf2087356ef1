"""Parallel reads of CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a line feed only ends a record outside
quotes, which depends on all preceding bytes. Right after a line feed, however, there are only two
possible states: inside or outside quotes. Each byte range is therefore scanned under both, to find
how many lines start in it and whether it ends inside quotes. A prefix scan over these summaries
then resolves each range's actual quote state and the index of its first record.
"""

import io
import posixpath
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions import csv_text
from clipyard.operators.expand import flat_map_rows
from clipyard.runtime import CSV_RANGE_BYTES, get_parallelism, get_tuning_value
from clipyard.sources.mounts import BAD_PATH_ERRORS, Mount

_LINE_PATTERN = re.compile(csv_text.LINE_PATTERN.encode())
# Prepending this makes text parse as the continuation of a quoted field.
_OPEN_QUOTE = b'"\n'
_PIECE_BYTES = 16 << 10
_RECORDS_PER_TEXT = 1_000

_RANGE_SCHEMA = "part_no int, part string, start bigint, stop bigint"
# Each array has two elements: the result if the range starts outside quotes, then if inside.
_QUOTE_STATES_SCHEMA = "n_lines array<bigint>, ends_quoted array<int>"


def list_part_files(mount: Mount, path: str) -> list[str]:
    """List a directory's CSV part files in Spark's write order, or ``[path]`` if it is a file."""

    def sort_key(part_path: str) -> tuple:
        match = re.search(r"/part-([0-9]+)[^/]*c([0-9]+)\.csv$", part_path)
        return [int(number) for number in match.groups()] if match else [], part_path

    if mount.is_file(path):
        return [path]
    file_paths = (child.path for child in mount.children(path) if child.is_file)
    return sorted(
        (
            file_path
            for file_path in file_paths
            if re.search(r"/[^/._][^/]*\.csv$", file_path)
        ),
        key=sort_key,
    )


def _extend_to_line_end(file: io.BufferedReader, text: bytes) -> bytes:
    return text if text.endswith(b"\n") or not text else text + file.readline()


def _read_aligned_range(file: io.BufferedReader, start: int, stop: int) -> bytes:
    """Read a byte range, with both ends aligned forward to just after a line feed."""
    if not start:
        file.seek(0)
        return _extend_to_line_end(file, file.read(stop)).removeprefix(BOM_UTF8)
    file.seek(start - 1)
    return _extend_to_line_end(file, file.read(stop - start + 1).partition(b"\n")[2])


def _split_lines(text: bytes, starts_quoted: bool) -> tuple[list[bytes], bool]:
    """Return the lines that start in ``text``, and whether it ends inside quotes."""
    lines = _LINE_PATTERN.findall(_OPEN_QUOTE * starts_quoted + text)
    return lines[starts_quoted:], bool(lines) and lines[-1].endswith(b"\n")


def _read_complete_lines(
    file: io.BufferedReader, start: int, stop: int, starts_quoted: bool
) -> list[bytes]:
    """Read the lines that start in a range, continuing past its end to complete the last one."""
    lines, in_quotes = _split_lines(
        _read_aligned_range(file, start, stop), starts_quoted
    )
    continuation = []
    while (
        lines
        and in_quotes
        and (block := _extend_to_line_end(file, file.read(_PIECE_BYTES)))
    ):
        continuation.append(
            _LINE_PATTERN.match(_OPEN_QUOTE + block)[0].removeprefix(_OPEN_QUOTE)
        )
        in_quotes = continuation[-1].endswith(b"\n")
    return (
        [*lines[:-1], b"".join([lines[-1], *continuation])] if continuation else lines
    )


def plan_ranges(roots: DataFrame, mount: Mount, csv_name: str) -> DataFrame:
    """Split ``csv_name`` under each distinct ``root`` into independently readable byte ranges.

    The CSV may be a file, a directory of ordered part files that each have a header, or missing.
    Each range has its initial quote state (``starts_quoted``), its record count (``n_records``)
    and the number of preceding records in the same root (``n_before``).
    """
    spark = roots.sparkSession
    n_partitions = get_parallelism(spark)
    range_bytes = get_tuning_value(spark, CSV_RANGE_BYTES)

    def split_into_ranges(root: str) -> Iterator[tuple]:
        for part_no, part_path in enumerate(
            list_part_files(mount, posixpath.join(root, csv_name))
        ):
            with suppress(*BAD_PATH_ERRORS), mount.open(part_path) as file:
                for start in range(0, file.size(), range_bytes):
                    yield part_no, part_path, start, min(
                        start + range_bytes, file.size()
                    )

    def scan_range(part_path: str, start: int, stop: int) -> list[tuple]:
        with io.BufferedReader(mount.open(part_path)) as file:
            text = _read_aligned_range(file, start, stop)
        lines, ends_quoted = zip(_split_lines(text, False), _split_lines(text, True))
        return [(list(map(len, lines)), list(map(int, ends_quoted)))]

    ranges_df = flat_map_rows(
        roots, ["root"], [F.col("root")], split_into_ranges, _RANGE_SCHEMA
    )
    inputs = [F.col("part"), F.col("start"), F.col("stop")]
    scanned_df = flat_map_rows(
        ranges_df.repartition(n_partitions, *inputs),
        ranges_df.columns,
        inputs,
        scan_range,
        _QUOTE_STATES_SCHEMA,
    )

    preceding = Window.orderBy("part_no", "start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_window = preceding.partitionBy("root", "part_no")
    root_window = preceding.partitionBy("root")
    # A range either preserves the quote state, flips it, or resets it to a fixed value. The state
    # at the start of a range is thus the last reset value, toggled once for each flip since then.
    end_if_unquoted = F.col("ends_quoted")[0]
    end_if_quoted = F.col("ends_quoted")[1]
    n_flips = F.zeroifnull(
        F.sum((end_if_unquoted > end_if_quoted).cast("int")).over(part_window)
    )
    reset_state = F.when(
        end_if_unquoted == end_if_quoted, end_if_unquoted + F.col("n_flips")
    )
    quote_state = (
        F.zeroifnull(F.last(reset_state, ignorenulls=True).over(part_window))
        + F.col("n_flips")
    ) % 2
    has_header = (F.col("n_lines") > 0) & (
        F.zeroifnull(F.sum("n_lines").over(part_window)) == 0
    )
    return (
        scanned_df.repartition("root")
        .withColumn("n_flips", n_flips)
        .withColumn("starts_quoted", quote_state == 1)
        .withColumn("n_lines", F.col("n_lines")[F.col("starts_quoted").cast("int")])
        .withColumn("n_records", F.col("n_lines") - has_header.cast("int"))
        .withColumn("n_before", F.zeroifnull(F.sum("n_records").over(root_window)))
        .filter(F.col("n_records") > 0)
        .select(
            "root", "part", "start", "stop", "starts_quoted", "n_records", "n_before"
        )
    )


def read_ranges(ranges_df: DataFrame, mount: Mount) -> DataFrame:
    """Read planned ranges as small CSV batches with headers: ``root``, ``n_before``, ``content``."""

    def read_range(
        part_path: str,
        start: int,
        stop: int,
        starts_quoted: bool,
        n_records: int,
        n_before: int,
    ):
        with io.BufferedReader(mount.open(part_path)) as file:
            records = _read_complete_lines(file, start, stop, starts_quoted)[
                -n_records:
            ]
            offsets = range(0, stop, _PIECE_BYTES)
            leading_blocks = (
                _read_complete_lines(file, offset, offset + _PIECE_BYTES, False)
                for offset in offsets
            )
            header = next(filter(None, leading_blocks))[0]
        for batch_start in range(0, n_records, _RECORDS_PER_TEXT):
            text = b"\r\n".join(
                [header, *records[batch_start : batch_start + _RECORDS_PER_TEXT]]
            )
            yield n_before + batch_start, text.decode(errors="replace")

    repartitioned_df = ranges_df.repartition(
        get_parallelism(ranges_df.sparkSession), "part", "start"
    )
    inputs = [F.col(name) for name in ranges_df.columns if name != "root"]
    return flat_map_rows(
        repartitioned_df,
        ["root"],
        inputs,
        read_range,
        "n_before bigint, content string",
    )
