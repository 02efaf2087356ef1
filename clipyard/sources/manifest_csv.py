"""Parse CSV manifests from any producer, stored either as strings in a table or as files.

Each manifest has its own header, so columns are resolved by name. Malformed records never fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions import csv_text
from clipyard.runtime import get_parallelism
from clipyard.schemas import MANIFEST_COLUMNS
from clipyard.sources.csv_ranges import plan_ranges, read_ranges
from clipyard.sources.mounts import Mount

# File name of the current manifest in the root of a directory-backed corpus.
MANIFEST_FILE = "manifest.csv"

# Splitting lines is cheap but parsing fields is not, so lines are repartitioned in batches of this
# size between the two steps. This keeps one huge file from creating a straggler task.
_LINES_PER_BATCH = 1_000


def _split_record_lines(files: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each ``record`` with its ``index`` and the header position of each manifest column."""
    lines, header = F.col("lines"), F.col("header")
    header_names = F.transform(
        csv_text.split_raw_fields(F.get(lines, 0)), csv_text.unquote
    )
    expected_names = F.array(*map(F.lit, MANIFEST_COLUMNS))
    return (
        files.select(*key_cols, csv_text.split_lines(F.col("content")).alias("lines"))
        .withColumn("header", F.coalesce(header_names, F.array()))
        .select(
            *key_cols,
            "lines",
            F.size(header).alias("n_columns"),
            F.array_join(F.array_except(expected_names, header), ",").alias(
                "missing_columns"
            ),
            *[
                (F.array_position(header, name) - 1).alias(name)
                for name in MANIFEST_COLUMNS
            ],
        )
        .select(
            "*",
            F.posexplode_outer(F.slice(lines, 2, F.size(lines))).alias(
                "index", "record"
            ),
        )
        .drop("lines")
    )


def _parse_record_fields(lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    records = lines.withColumn("fields", csv_text.split_raw_fields(F.col("record")))
    fields = F.col("fields")
    return records.select(
        *key_cols,
        "missing_columns",
        (F.col("index") + 1).cast("long").alias("record_no"),
        (F.array_size(fields) == F.col("n_columns")).alias("fits_header"),
        *[
            csv_text.unquote(F.get(fields, F.col(name).cast("int"))).alias(name)
            for name in MANIFEST_COLUMNS
        ],
        "record",
    )


def split_records(files: DataFrame) -> DataFrame:
    """Split each ``content`` into one row per record, with the seven manifest columns as strings.

    Columns are resolved by name. Those absent from the header are null and are listed in
    ``missing_columns``. ``fits_header`` is true if the record has as many fields as the header. A
    file without records still produces one row, with a null ``record_no``.
    """
    lines = _split_record_lines(files, ["csv_path"])
    batch_no = F.floor(F.col("index") / _LINES_PER_BATCH)
    repartitioned = lines.repartition(
        get_parallelism(files.sparkSession), "csv_path", batch_no
    )
    return _parse_record_fields(repartitioned, ["csv_path"])


def cast_records(records: DataFrame) -> DataFrame:
    """Cast split records to the manifest schema and set ``fault`` to each record's first error.

    Empty fields become null, except for ``reciter``, where the empty string is a valid name.
    """
    parsers = dict.fromkeys(("sample_rate", "surah", "ayah"), csv_text.parse_integer)
    parsers["duration_s"] = csv_text.parse_decimal
    parsed = records.withColumns(
        {f"_{name}": parse(F.col(name)) for name, parse in parsers.items()}
    )
    numeric_cols = {name: F.col(f"_{name}") for name in parsers}
    fault = F.when(~F.col("fits_header"), "field_count")
    for name, parsed_col in numeric_cols.items():
        must_parse = (
            F.col(name).isNotNull() if name == "sample_rate" else F.col(name) != ""
        )
        fault = fault.when(must_parse & parsed_col.isNull(), f"bad_{name}")
    string_cols = {
        name: F.nullif(F.col(name), F.lit("")) for name in ("clip_id", "path")
    }
    typed = parsed.withColumns({"fault": fault, **numeric_cols, **string_cols})
    return typed.select(*records.columns, "fault")


def plan_manifests(roots: DataFrame, mount: Mount) -> DataFrame:
    """Split each distinct ``root``'s manifest file into ranges for counting and reading."""
    return plan_ranges(roots, mount, MANIFEST_FILE)


def count_records(ranges: DataFrame) -> DataFrame:
    """Return ``n_records`` for each ``root`` whose manifest has records."""
    return ranges.groupBy("root").agg(F.sum("n_records").alias("n_records"))


def read_records(ranges: DataFrame, mount: Mount) -> DataFrame:
    """Read ``root``, ``record_no`` and the manifest columns from the planned ranges.

    Missing or unparseable values are null. If a record has the wrong number of fields, all of its
    manifest columns are null.
    """
    keys = ["root", "n_before"]
    records = cast_records(
        _parse_record_fields(
            _split_record_lines(read_ranges(ranges, mount), keys), keys
        )
    )
    return records.select(
        "root",
        (F.col("n_before") + F.col("record_no")).alias("record_no"),
        *[
            F.when(F.col("fits_header"), F.col(name)).alias(name)
            for name in MANIFEST_COLUMNS
        ],
    )


def read_manifests(
    roots: DataFrame, mount: Mount, name: str = MANIFEST_FILE
) -> DataFrame:
    """Read the records of ``name`` in each ``root``, either a file or a directory of ordered parts."""
    return read_records(plan_ranges(roots, mount, name), mount)
