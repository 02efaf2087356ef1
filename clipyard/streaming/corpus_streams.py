"""Incrementally update chapter manifests and audits as archives, files and manifest rows arrive.

All chunks of a file must arrive in the same Parquet file, which is how this library writes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.operators import archives, audio, audit, guards, trees
from clipyard.operators.joins import salted_join, prefilter, semi_join
from clipyard.runtime import checkpoint, stage_to_parquet, run_concurrently
from clipyard.schemas import (
    CORPORA_SCHEMA,
    FILE_CHUNKS_SCHEMA,
    MANIFEST_SCHEMA,
    MANIFEST_COLUMNS,
    MANIFEST_ROWS_SCHEMA,
)
from clipyard.settings import DEFAULTS, Settings
from clipyard.sinks.key_index import KeyIndex
from clipyard.sinks.output import Output, Table
from clipyard.sources.chunks import chunks_to_files
from clipyard.streaming.job import StreamJob

# Prune the scan by file name for up to this many Parquet files. Above that, use a full scan.
_MAX_HOLDERS = 10_000
_HOLDERS_SCHEMA = "path string, holders array<string>"
_PROBED_SCHEMA = "file_path string, file_rate bigint, frames bigint"


class ArchiveManifestStream(StreamJob):
    """Rebuilds a root's manifest when a newer zip arrives. Older zips are skipped without being opened."""

    name, schema = "archive_manifests", FILE_CHUNKS_SCHEMA

    def _status(self, output: Output) -> Table:
        archive_ddl = "root string, archive_path string, modified_at timestamp"
        schema = f"{archive_ddl}, n_clips bigint, n_reciters bigint, outcome string"
        return output.table("archive_status", schema)

    def _rows(self, output: Output) -> Table:
        return output.table(
            "archive_clips", f"archive_path string, root string, {MANIFEST_SCHEMA}"
        )

    def process(self, batch: DataFrame, output: Output) -> None:
        batch_files = chunks_to_files(batch)
        version = F.struct("modified_at", "archive_path")
        latest_zips = checkpoint(archives.get_latest_zips(batch_files))
        current_status = self._status(output).upserted("root", among=latest_zips)
        newer_zips = checkpoint(
            latest_zips.join(
                current_status.select("root", version.alias("current")), "root", "left"
            ).filter(F.col("current").isNull() | (version > F.col("current")))
        )
        to_unpack = semi_join(
            batch_files, newer_zips.select(F.col("archive_path").alias("path")), "path"
        )
        members = archives.unpack_archives(to_unpack, facts=["header"])
        flagged = members.withColumn("damaged", archives.is_damaged())
        classified = stage_to_parquet(
            trees.classify_probed(flagged.drop("modified_at", "sha1", "sha256"))
        )

        counts = classified.groupBy("root").agg(
            F.bool_or("damaged").alias("damaged"),
            F.count_if(trees.is_clip()).alias("n_clips"),
            F.count_distinct(F.when(trees.is_clip(), F.col("reciter"))).alias(
                "n_reciters"
            ),
        )
        guard_outcome = guards.chapter_outcome(self.settings)
        outcome = F.when(F.col("damaged"), guards.BAD_ARCHIVE).otherwise(guard_outcome)
        status = newer_zips.join(counts, "root").withColumn("outcome", outcome)
        manifest_rows = trees.build_chapter_manifest(
            classified, self.settings, "archive_path"
        )
        # Write the rows first: they become visible only once the status references their archive.
        self._rows(output).append(manifest_rows)
        self._status(output).upsert(status, "root")

    def result(self) -> DataFrame:
        return self._status(self.output).upserted("root").drop("modified_at")

    def manifest(self) -> DataFrame:
        """Return the manifest rows of each root's latest zip. A corrupt zip contributes no rows."""
        latest_zips = self.result().select("archive_path")
        rows = salted_join(
            self._rows(self.output).read(),
            latest_zips,
            ["archive_path"],
            "path",
            "left_semi",
        )
        return rows.select("root", *MANIFEST_COLUMNS)


class TreeManifestStream(StreamJob):
    """Probes and labels new files in chapter trees. Guards are not applied to the stream."""

    name, schema = "tree_manifest", FILE_CHUNKS_SCHEMA

    def __init__(
        self, corpora: DataFrame, output: Output, settings: Settings = DEFAULTS
    ):
        super().__init__(output, settings)
        self._roots = trees.get_chapter_roots(corpora)

    def _manifest(self, output: Output) -> Table:
        return output.table(self.name, f"root string, {MANIFEST_SCHEMA}")

    def process(self, batch: DataFrame, output: Output) -> None:
        audio_files = trees.filter_audio_files(chunks_to_files(batch))
        classified = checkpoint(trees.classify_trees(audio_files, self._roots))
        manifest_rows = trees.build_chapter_manifest(classified, self.settings)
        run_concurrently(
            output.spark,
            lambda: self._manifest(output).append(manifest_rows),
            lambda: output.quarantine("files", trees.get_skipped_files(classified)),
        )

    def result(self) -> DataFrame:
        return self._manifest(self.output).read()


class AuditStream(StreamJob):
    """Audits manifest rows as they are published and maintains running verdict counts per root.

    A file's header is read when a row first references it, then cached in the ``probed_files``
    index. Unreferenced files are never probed, and no audio is re-read after a restart. ``files``
    must be read directly from Parquet so that scans can be pruned to the files containing new paths.
    """

    name, schema = "verdict_counts", MANIFEST_ROWS_SCHEMA

    def __init__(self, files: DataFrame, output: Output, settings: Settings = DEFAULTS):
        super().__init__(output, settings)
        self._chunks = files.withColumn("holder", F.col("_metadata.file_path"))
        self._holders = KeyIndex(
            Output.at(output.spark, None), "holders", _HOLDERS_SCHEMA
        )
        self._is_first_batch = True

    def _counts(self, output: Output) -> Table:
        schema = "root string, verdict string, n_rows bigint, first_row_id bigint"
        return output.table(self.name, schema)

    def _locate(self, new_paths: DataFrame) -> DataFrame:
        """Return the Parquet files containing each path. Batches after the first use an index built once."""

        def collect_source_files(chunks: DataFrame) -> DataFrame:
            return chunks.groupBy("path").agg(F.collect_set("holder").alias("holders"))

        if self._is_first_batch:
            self._is_first_batch = False
            return collect_source_files(
                self._chunks.join(new_paths, "path", "left_semi")
            )
        if not self._holders.runs():
            self._holders.add(collect_source_files(self._chunks))
        return self._holders.get(new_paths)

    def _probe(self, new_paths: DataFrame) -> DataFrame:
        locations = checkpoint(self._locate(new_paths))
        chunks = self._chunks
        source_files = (
            locations.select(F.explode("holders")).distinct().take(_MAX_HOLDERS + 1)
        )
        if len(source_files) <= _MAX_HOLDERS:
            chunks = chunks.filter(
                F.col("holder").isin([source_file for (source_file,) in source_files])
            )
        probed = audio.probe(
            prefilter(
                chunks_to_files(chunks).select("path", "content"), locations, "path"
            )
        )
        return probed.join(locations, "path", "left_semi").select(
            F.col("path").alias("file_path"),
            F.col("sample_rate").alias("file_rate"),
            "frames",
        )

    def process(self, batch: DataFrame, output: Output) -> None:
        file_path = paths.resolve_path(F.col("path"), self.settings.base_dir)
        manifest_rows = checkpoint(batch.withColumn("file_path", file_path))
        header_index = KeyIndex(output, "probed_files", _PROBED_SCHEMA)
        cached_headers = header_index.get(manifest_rows)
        new_paths = (
            manifest_rows.select("file_path")
            .distinct()
            .join(cached_headers, "file_path", "left_anti")
        )
        new_headers = checkpoint(self._probe(new_paths.toDF("path")))

        headers = cached_headers.unionByName(new_headers).withColumn(
            "found", F.lit(True)
        )
        joined = salted_join(manifest_rows, headers, ["file_path"], spread_by="row_id")
        verdicts = checkpoint(
            joined.select(*batch.columns, audit.verdict().alias("verdict"))
        )
        table = self._counts(output)
        keys = ["root", "verdict"]
        increments = verdicts.select(*keys, F.lit(1), "row_id")
        counts = (
            table.upserted(*keys, among=verdicts)
            .union(increments)
            .groupBy(keys)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("first_row_id").alias("first_row_id"),
            )
        )
        run_concurrently(
            output.spark,
            lambda: table.upsert(counts, *keys),
            lambda: header_index.add(new_headers),
            lambda: output.quarantine(
                "manifest_rows", verdicts.filter(audit.is_failure())
            ),
        )

    def result(self) -> DataFrame:
        return self._counts(self.output).upserted("root", "verdict")


def stream_archive_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each root's manifest from its latest zip, even if zips arrive out of order."""
    job = ArchiveManifestStream(Output.at(spark, output_dir), settings)
    return job.catch_up(f"{data_dir}/landed_archives.parquet")


def stream_tree_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append a manifest row for each new clip in a chapter tree and quarantine invalid audio."""
    corpora = spark.read.schema(CORPORA_SCHEMA).parquet(f"{data_dir}/corpora.parquet")
    job = TreeManifestStream(corpora, Output.at(spark, output_dir), settings)
    return job.catch_up(f"{data_dir}/stored_files.parquet")


def stream_verify_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit manifest rows as they arrive, quarantine the failures and count verdicts per root."""
    files = spark.read.schema(FILE_CHUNKS_SCHEMA).parquet(
        f"{data_dir}/stored_files.parquet"
    )
    job = AuditStream(files, Output.at(spark, output_dir), settings)
    return job.catch_up(f"{data_dir}/manifest_rows.parquet")
