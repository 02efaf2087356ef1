"""Reports on landed archives: extraction status, contents and differences between versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.operators import archives, trees
from clipyard.operators.joins import salted_join, semi_join
from clipyard.operators.ranking import top_n_per_group
from clipyard.runtime import checkpoint, stage_to_parquet
from clipyard.schemas import CORPORA_SCHEMA
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.output import Output
from clipyard.sources.chunks import (
    CHUNK_TABLE_OPTIONS,
    is_last_chunk,
    read_files,
    read_listing,
)


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chapter corpus's latest zip and whether it is pending extraction.

    Only paths and timestamps are read, so this is cheap regardless of archive size.
    """
    landed_archives = read_listing(spark, f"{data_dir}/landed_archives.parquet")
    stored_files = read_listing(spark, f"{data_dir}/stored_files.parquet")
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    latest_zips = archives.get_latest_zips(landed_archives)
    roots_with_audio = trees.get_roots_with_audio(stored_files)
    return (
        trees.get_chapter_roots(corpora)
        .join(latest_zips.drop("modified_at"), "root", "left")
        .join(roots_with_audio.withColumn("has_audio", F.lit(True)), "root", "left")
        .fillna({"n_zips": 0, "has_audio": False})
        .withColumn("pending", (F.col("n_zips") > 0) & ~F.col("has_audio"))
    )


def explode_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Unpack every landed archive into the ``archive_members`` table, storing files as chunks.

    Returns each file's name, size and SHA-1. A corrupt archive yields one row with an error status.
    """
    landed_archives = read_files(spark, f"{data_dir}/landed_archives.parquet")
    metadata_cols = ["archive_path", "member", "size_bytes", "sha1", "status"]
    chunks = (
        archives.unpack_archives(landed_archives, settings.chunk_bytes, facts=["sha1"])
        .filter(archives.is_file() | archives.is_damaged())
        .select(*metadata_cols, "chunk_no", "content")
    )
    output = Output.at(spark, output_dir)
    table = output.save("archive_members", chunks, options=CHUNK_TABLE_OPTIONS)
    return (
        table.latest()
        .filter(is_last_chunk() | archives.is_damaged())
        .select(metadata_cols)
    )


def archive_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that differ between each root's two latest valid zips.

    An unpacked tree is not refreshed when a new zip lands, so it may be missing these changes.
    Older zips are read only for roots where one of the latest two is corrupt.
    """
    landed_archives = read_files(spark, f"{data_dir}/landed_archives.parquet")
    zips = archives.filter_zip_files(landed_archives)
    versions = zips.select("root", "modified_at", F.col("path").alias("archive_path"))

    def get_latest_two_versions(df: DataFrame) -> DataFrame:
        order_cols = ["modified_at", "archive_path"]
        ranked = top_n_per_group(df, ["root"], order_cols, 2, "age", descending=True)
        with_counts = ranked.withColumn(
            "n", F.count("*").over(Window.partitionBy("root"))
        )
        return with_counts.filter(F.col("n") == 2).select("archive_path", "age")

    def compute_member_checksums(selected_zips: DataFrame) -> DataFrame:
        zips_to_unpack = semi_join(
            zips, selected_zips.select(F.col("archive_path").alias("path")), "path"
        )
        members = archives.unpack_archives(zips_to_unpack, facts=["sha256"])
        return stage_to_parquet(
            members.select(
                *versions.columns, "member", "status", "size_bytes", "sha256"
            )
        )

    latest_versions = checkpoint(get_latest_two_versions(versions))
    members = compute_member_checksums(latest_versions)
    damaged_zips = members.filter(archives.is_damaged())
    if not damaged_zips.isEmpty():
        older_versions = semi_join(versions, damaged_zips, "root").join(
            latest_versions, "archive_path", "left_anti"
        )
        members = members.union(compute_member_checksums(older_versions))

    version_pairs = get_latest_two_versions(
        members.filter(~archives.is_damaged()).select(versions.columns).distinct()
    )
    files = salted_join(
        members.filter(archives.is_file()),
        version_pairs,
        ["archive_path"],
        "member",
        "inner",
    )

    fingerprint = F.struct("size_bytes", "sha256")
    new, old = F.col("new"), F.col("old")
    return (
        files.groupBy("root", "member")
        .agg(
            F.max(F.when(F.col("age") == 1, fingerprint)).alias("new"),
            F.max(F.when(F.col("age") == 2, fingerprint)).alias("old"),
        )
        .filter(~new.eqNullSafe(old))
        .select(
            "root",
            "member",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            old.size_bytes.alias("old_bytes"),
            new.size_bytes.alias("new_bytes"),
        )
    )
