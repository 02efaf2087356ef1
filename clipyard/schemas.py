"""Explicit schemas. Nothing is inferred, so schema drift fails instead of changing column types."""

# The seven manifest columns, in output order.
MANIFEST_TYPES = {
    "clip_id": "string",
    "path": "string",
    "reciter": "string",
    "surah": "bigint",
    "ayah": "bigint",
    "duration_s": "double",
    "sample_rate": "bigint",
}
MANIFEST_COLUMNS = tuple(MANIFEST_TYPES)
MANIFEST_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MANIFEST_TYPES.items())

EXAMPLE = (
    "audio struct<path: string, array: array<float>, sampling_rate: int>, "
    "reciter string, duration double"
)
FILES_SCHEMA = (
    "path string, root string, size_bytes bigint, modified_at timestamp, content binary"
)
FILE_CHUNKS_SCHEMA = f"{FILES_SCHEMA}, chunk_no bigint"
FLAC_FILES_SCHEMA = "file_id bigint, modified_at timestamp, content binary"
CLIP_EXAMPLES_SCHEMA = (
    f"seq bigint, split string, shard string, landed_at timestamp, {EXAMPLE}"
)
CORPORA_SCHEMA = "root string, kind string, created_at timestamp"
MANIFEST_ROWS_SCHEMA = f"row_id bigint, root string, {MANIFEST_SCHEMA}"
MANIFEST_FILES_SCHEMA = "csv_path string, modified_at timestamp, content string"
INGEST_RUNS_SCHEMA = (
    "run_id bigint, kind string, requested_at timestamp, output_dir string, "
    "dataset_slug string, archive_path string, target_clips bigint, "
    "per_reciter_cap bigint, shuffle_key bigint, verify_n bigint"
)

INPUT_TABLE_SCHEMAS = {
    "clip_examples": CLIP_EXAMPLES_SCHEMA,
    "corpora": CORPORA_SCHEMA,
    "stored_files": FILES_SCHEMA,
    "landed_archives": FILES_SCHEMA,
    "manifest_rows": MANIFEST_ROWS_SCHEMA,
    "manifest_files": MANIFEST_FILES_SCHEMA,
    "ingest_runs": INGEST_RUNS_SCHEMA,
    "flac_files": FLAC_FILES_SCHEMA,
}
