"""Publish one CSV manifest per corpus root.

Every version is kept in the output folder as ordered part files, written in parallel. A corpus
backed by a real folder also gets the current version as a single file, ``<root>/manifest.csv``.
"""

import hashlib
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard import folders
from clipyard.functions import paths
from clipyard.operators.expand import flat_map_rows
from clipyard.operators.joins import salted_join
from clipyard.operators.ranking import number_presorted_rows, number_rows_per_group
from clipyard.runtime import checkpoint, get_parallelism
from clipyard.schemas import MANIFEST_SCHEMA, MANIFEST_COLUMNS, MANIFEST_TYPES
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.output import Output
from clipyard.sources.csv_ranges import list_part_files
from clipyard.sources.files import FolderStore
from clipyard.sources.folder_tree import RELOCATIONS_FILE
from clipyard.sources.mounts import BAD_PATH_ERRORS, Mount

# By default, Spark trims whitespace, escapes with a backslash and quotes empty strings. These
# options make values round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ManifestError(ValueError):
    """Raised when rows cannot be published as a manifest."""


def cast_to_manifest_schema(df: DataFrame) -> DataFrame:
    """Cast the seven manifest columns. All are required, and ``sample_rate`` must not be null."""
    missing_cols = [name for name in MANIFEST_COLUMNS if name not in df.columns]
    if missing_cols:
        raise ManifestError(
            f"the rows are missing columns of a manifest: {', '.join(missing_cols)}"
        )
    typed_cols = {
        name: F.col(name).cast(dtype) for name, dtype in MANIFEST_TYPES.items()
    }
    null_rate_error = F.raise_error("a manifest row has no sample_rate")
    return df.withColumns(
        typed_cols
        | {"sample_rate": F.coalesce(typed_cols["sample_rate"], null_rate_error)}
    )


def corpus_folder_name(root: Column) -> Column:
    """Build a short, unique ASCII folder name for a root from a readable prefix and its hash."""
    prefix = F.regexp_extract(paths.file_name(root), "[A-Za-z0-9_]{1,40}", 0)
    return F.concat_ws("-", prefix, F.md5(root))


def create_single_root_df(spark: SparkSession, root: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.lit(root).alias("root"))


def _part_file_sort_key(file_name: Column) -> Column:
    """Build a sort key that orders Spark part files by partition ID, then by file counter."""
    partition_id = F.regexp_extract(file_name, r"^part-([0-9]+)", 1).try_cast("long")
    file_counter = F.regexp_extract(file_name, r"c([0-9]+)\.csv$", 1).try_cast("long")
    return F.format_string("%020d/%020d/%s", partition_id, file_counter, file_name)


class CsvStore:
    """Versioned CSVs, one per root, stored in ``<name>/commit=<n>/corpus=<root>``.

    The highest ``n`` is a root's current version. Each part file has a header, and reading the
    files in name order preserves row order. Every file except the last has exactly
    ``rows_per_file`` rows, regardless of the session configuration.
    """

    def __init__(self, output: Output, name: str, columns: str, rows_per_file: int):
        options = {**_CSV_OPTIONS, "maxRecordsPerFile": str(rows_per_file)}
        self._table = output.table(
            name, f"{columns}, corpus string", format="csv", options=options
        )
        self._part_rows = rows_per_file

    def write(self, df: DataFrame, order_by: Column) -> bool:
        """Replace the CSV of each ``root`` in ``df``, and return whether any rows were written."""
        n_rows = df.count()
        n_partitions = get_parallelism(df.sparkSession)
        if not n_rows:
            return False
        keyed_df = df.withColumns(
            {"corpus": corpus_folder_name(F.col("root")), "_order": order_by}
        )
        if n_rows <= self._part_rows:
            partitioned_df = keyed_df.repartition(n_partitions, "corpus")
        else:
            numbered_df = number_rows_per_group(
                keyed_df, ["corpus"], ["_order"], "_number"
            )
            part_index = F.floor((F.col("_number") - 1) / self._part_rows)
            partitioned_df = numbered_df.repartitionByRange(
                n_partitions, "corpus", part_index
            )
        self._table.append(
            partitioned_df.sortWithinPartitions("corpus", "_order"), ["corpus"]
        )
        return True

    def install(self, roots_df: DataFrame, mount: Mount, file_name: str) -> DataFrame:
        """Concatenate the last written part files of each distinct ``root`` into one file there.

        Bytes are copied without parsing. Returns the roots that now have the file, excluding any
        where it could not be written.
        """
        commit_mount = Mount(next(self._table.newest_first()))
        header_bytes = len(",".join(self._table.schema.names[:-1])) + 1

        def iter_chunks(corpus: str) -> Iterator[bytes]:
            for index, part_file in enumerate(
                list_part_files(commit_mount, f"/corpus={corpus}")
            ):
                yield from commit_mount.pieces(part_file, header_bytes if index else 0)

        def concat_parts(root: str, corpus: str) -> Iterator[tuple]:
            with suppress(*BAD_PATH_ERRORS):
                mount.write_version(f"{root}/{file_name}", iter_chunks(corpus))
                yield (root,)

        root = F.col("root")
        return checkpoint(
            flat_map_rows(
                roots_df,
                [],
                [root, corpus_folder_name(root)],
                concat_parts,
                "root string",
            )
        )


class ManifestStore(CsvStore):
    """Reads and writes the manifests of an output folder. Reads never open superseded versions."""

    def __init__(self, output: Output, settings: Settings = DEFAULTS):
        super().__init__(
            output, "manifests", MANIFEST_SCHEMA, settings.manifest_part_rows
        )

    def publish(self, df: DataFrame, order_by: Column) -> None:
        """Replace the manifest of each ``root`` in ``df``, leaving other roots unchanged."""
        if not self.write(cast_to_manifest_schema(df), order_by):
            raise ManifestError("an empty manifest is never published")

    def read_back(self, roots_df: DataFrame) -> DataFrame:
        """Read the last ``publish`` output for the given roots, with ``root`` and ``record_no``."""
        sort_key = _part_file_sort_key(F.col("file_name"))
        records_df = number_presorted_rows(
            self._table.history(1), ["corpus"], sort_key, "record_no"
        )
        lookup_df = roots_df.select(
            "root", corpus_folder_name(F.col("root")).alias("corpus")
        ).distinct()
        joined_df = salted_join(
            records_df, lookup_df, ["corpus"], "record_no", how="inner"
        )
        return joined_df.select("root", "record_no", *MANIFEST_COLUMNS).fillna(
            {"reciter": ""}
        )

    def location(self, root: str) -> str | None:
        """Return the folder of a root's current manifest, usable by any CSV reader, or None."""
        pattern = f"corpus=*-{hashlib.md5(root.encode()).hexdigest()}"
        for commit in self._table.newest_first():
            for name in folders.glob_relative_paths(self._table.spark, commit, pattern):
                return f"{commit}/{name}"
        return None

    def read(self, root: str) -> DataFrame:
        """Read a root's current manifest with ``record_no``, or an empty DataFrame if it has none."""
        spark = self._table.spark
        location = self.location(root)
        if not location:
            return spark.createDataFrame(
                [], f"root string, record_no bigint, {MANIFEST_SCHEMA}"
            ).limit(0)
        df = (
            spark.read.schema(MANIFEST_SCHEMA)
            .options(**_CSV_OPTIONS)
            .csv(folders.escape_glob(location))
        )
        with_source_df = df.select(
            "*", "_metadata.file_name", F.lit(root).alias("root")
        )
        records_df = number_presorted_rows(
            with_source_df,
            ["root"],
            _part_file_sort_key(F.col("file_name")),
            "record_no",
        )
        return records_df.select("root", "record_no", *MANIFEST_COLUMNS).fillna(
            {"reciter": ""}
        )


def publish_relocations(
    files_df: DataFrame, output: Output, store: FolderStore
) -> None:
    """Write a CSV next to each root's manifest listing files whose ``stored_at`` is not ``path``."""
    relocated_df = files_df.filter(F.col("stored_at") != F.col("path"))
    if relocated_df.isEmpty():
        return
    path_cols = {
        name: paths.to_portable_path(F.col(name), store.base_dir)
        for name in ("path", "stored_at")
    }
    columns = "path string, stored_at string"
    csv_store = CsvStore(
        output, "relocated_files", columns, DEFAULTS.manifest_part_rows
    )
    csv_store.write(
        relocated_df.select("root", *path_cols).distinct().withColumns(path_cols),
        F.col("path"),
    )
    csv_store.install(
        relocated_df.select("root").distinct(), store.mount, RELOCATIONS_FILE
    )
