"""Store a collection's loose and zipped files, of any size, in a single chunked table."""

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.formats.headers import HEADER_SCHEMA, NULL_HEADER, read_header
from clipyard.functions import paths
from clipyard.operators import archives, audit, chunk_audit
from clipyard.operators.joins import anti_join, fits_broadcast, salted_join, semi_join
from clipyard.runtime import checkpoint, stage_to_parquet, run_concurrently
from clipyard.schemas import FILE_CHUNKS_SCHEMA, MANIFEST_ROWS_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.loose_files import restore_files
from clipyard.sinks.manifests import publish_relocations
from clipyard.sinks.output import Output, Table
from clipyard.sources import chunks
from clipyard.sources.files import FolderStore
from clipyard.sources.mounts import Mount


def corpus_store(output: Output) -> Table:
    """Return the output table of ``pack_corpus_store``. Any commit can serve as ``stored_files``."""
    return output.table(
        "corpus_store", FILE_CHUNKS_SCHEMA, options=chunks.CHUNK_TABLE_OPTIONS
    )


def merge_into_chunks(
    stored: DataFrame, unpacked: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Merge stored and extracted files into chunk rows, deduplicating by path.

    Extracted files take precedence over stored files, and among them the innermost root takes
    precedence. Conflicts are resolved on paths alone, so the content of superseded files is
    dropped at the scan.
    """
    candidates = unpacked.filter(chunks.is_last_chunk()).select("path", "root")
    max_root_length = F.max(F.length("root")).over(Window.partitionBy("path"))
    superseded = candidates.withColumn("innermost", max_root_length).filter(
        F.length("root") < F.col("innermost")
    )
    extracted_chunks = anti_join(
        unpacked.filter(archives.is_file()), superseded, ["path", "root"]
    )

    extracted_paths = candidates.select("path")
    if fits_broadcast(extracted_paths):
        loose_files = stored.join(F.broadcast(extracted_paths), "path", "left_anti")
    else:
        loose_files = chunks.locate(stored).join(extracted_paths, "path", "left_anti")
    loose_chunks = chunks.files_to_chunks(loose_files, chunk_bytes)
    return loose_chunks.unionByName(extracted_chunks.select(loose_chunks.columns))


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's ``path``, ``n_chunks``, size, SHA-1 and audio header fields."""

    def extract_metadata(data: bytes) -> list[tuple]:
        header = read_header(data, len(data)) or NULL_HEADER
        ((*_, size, sha1),) = deque(
            chunks.build_chunk_rows(chunks.split_bytes(data), ["sha1"]), maxlen=1
        )
        return [(size, sha1, *header)]

    metadata_schema = f"size_bytes bigint, sha1 string, {HEADER_SCHEMA}"
    return chunks.flat_map_files(
        files, ["path", "n_chunks"], extract_metadata, metadata_schema
    )


def pack_corpus_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pack the stored files and each root's latest zip into one chunked table, and audit it.

    The result is read back from that table, ``corpus_store``: each file's size, SHA-1, sample rate
    and frame count, the number of manifest rows that reference it, and how many of those pass the
    audit. ``settings.chunk_bytes`` affects only ``n_chunks``. Corrupt zips and manifest rows that
    fail the audit are quarantined.
    """
    stored_files = chunks.read_files(spark, f"{data_dir}/stored_files.parquet")
    landed_archives = chunks.read_files(spark, f"{data_dir}/landed_archives.parquet")
    manifest = spark.read.schema(MANIFEST_ROWS_SCHEMA).parquet(
        f"{data_dir}/manifest_rows.parquet"
    )
    output = Output.at(spark, output_dir)

    latest_zip_paths = archives.get_latest_zips(landed_archives).select(
        F.col("archive_path").alias("path")
    )
    latest_zips = semi_join(landed_archives, latest_zip_paths, "path")
    unpacked = stage_to_parquet(
        archives.unpack_archives(latest_zips, settings.chunk_bytes, facts=())
    )
    store = corpus_store(output)
    run_concurrently(
        spark,
        lambda: store.append(
            merge_into_chunks(stored_files, unpacked, settings.chunk_bytes)
        ),
        lambda: output.quarantine("archives", archives.build_damage_report(unpacked)),
    )

    files = checkpoint(describe_files(chunks.chunks_to_files(store.latest())))
    file_metadata = files.select("path", F.lit(True), "sample_rate", "frames")
    file_metadata = file_metadata.toDF("file_path", "found", "file_rate", "frames")
    manifest_rows = manifest.withColumn(
        "file_path", paths.resolve_path(F.col("path"), settings.base_dir)
    )
    joined = salted_join(
        manifest_rows, file_metadata, ["file_path"], spread_by="row_id"
    )
    audit_results = checkpoint(
        joined.select(*manifest_rows.columns, audit.verdict().alias("verdict"))
    )
    output.quarantine(
        "manifest_rows", audit_results.filter(audit.is_failure()).drop("file_path")
    )

    audit_counts = audit_results.groupBy(F.col("file_path").alias("path")).agg(
        F.count("*").alias("n_listed"),
        F.count_if(~audit.is_failure()).alias("n_passed"),
    )
    files_with_counts = files.drop("format", "channels").join(
        audit_counts, "path", "left"
    )
    return files_with_counts.fillna(0, ["n_listed", "n_passed"])


def audit_file_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each stored file can be reassembled from its chunks, and quarantine any failures.

    Returns each file's declared and stored size, and its verdict from ``chunk_audit.audit_chunks``.
    """
    chunk_rows = spark.read.schema(FILE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/stored_files.parquet"
    )
    audit_results = stage_to_parquet(chunk_audit.audit_chunks(chunk_rows))
    is_valid = F.col("verdict") == chunk_audit.OK
    Output.at(spark, output_dir).quarantine(
        "stored_files", audit_results.filter(~is_valid)
    )
    return audit_results


def restore_corpus_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the stored files to directory trees, for tools that cannot read a table.

    The ``trees`` folder acts as the working directory, so relative manifest paths resolve against
    it. Existing audio is never overwritten. Returns each file's ``state`` from ``restore_files``.
    """
    stored_files = chunks.read_files(spark, f"{data_dir}/stored_files.parquet")
    output = Output.at(spark, output_dir)
    store = FolderStore(
        Mount(f"{output.folder}/trees", settings.base_dir), settings.base_dir
    )
    restored = restore_files(stored_files, store.mount)
    publish_relocations(restored, output, store)
    return restored.drop("stored_at")
