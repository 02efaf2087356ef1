"""DuckDB reference queries for the expected results of the manifest and file listing jobs."""

from clipyard.plans.sql_parts import (
    IS_AUDIO_FILE,
    HAS_AUDIO_EXTENSION,
    resolve_path_sql,
    build_slugs_cte,
)

_LISTED_CTE = (
    f"listed AS (SELECT *, {resolve_path_sql('path')} AS file_path FROM manifest_rows)"
)

PENDING_ZIPS = f"""
WITH zips AS (
    SELECT root, last(path ORDER BY modified_at, path) AS archive_path, count(*) AS n
    FROM landed_archives WHERE ends_with(path, '.zip') GROUP BY root
)
SELECT *, n_zips > 0 AND NOT has_audio AS pending
FROM (
    SELECT root, archive_path, coalesce(n, 0) AS n_zips,
           root IN (SELECT root FROM stored_files WHERE {HAS_AUDIO_EXTENSION}) AS has_audio
    FROM corpora LEFT JOIN zips USING (root) WHERE kind = 'chapter'
)
"""

AUDIO_LISTING = f"""
SELECT path, root, substr(path, length(root) + 2) AS rel_path,
       lower(string_split(path, '.')[-1]) AS extension, size_bytes,
       row_number() OVER (PARTITION BY root ORDER BY string_split(path, '/')) AS position
FROM stored_files WHERE {IS_AUDIO_FILE}
"""

GUARD_RESULTS = f"""
WITH {build_slugs_cte("manifest_rows")},
named AS (SELECT * FROM manifest_rows JOIN slugs ON name = coalesce(reciter, ''))
SELECT root, kind, count(row_id) AS n_rows,
       count(DISTINCT if(kind = 'verse', slug, name)) AS n_reciters,
       n_rows >= if(kind = 'verse', 3000, 1000) AS complete,
       n_reciters >= if(kind = 'verse', 8, 25) AS diverse
FROM corpora LEFT JOIN named USING (root) GROUP BY root, kind
"""

NORMALIZED_PATHS = f"""
WITH {_LISTED_CTE}
SELECT row_id, file_path AS absolute_path,
       if(file_path = '/srv/lab', '.', regexp_replace(file_path, '^/srv/lab/', '')) AS portable_path
FROM listed
"""

REPEATED_CLIP_IDS = f"""
WITH {_LISTED_CTE}
SELECT root, clip_id, count(*) AS n_rows, min(row_id) AS first_row_id,
       count(DISTINCT file_path) AS n_files,
       count(DISTINCT (path, reciter, surah, ayah, duration_s, sample_rate)) = 1 AS identical
FROM listed WHERE clip_id IS NOT NULL GROUP BY root, clip_id HAVING count(*) > 1
"""

UNLISTED_FILES = f"""
WITH {_LISTED_CTE}
SELECT path, root, size_bytes, root IN (SELECT root FROM listed) AS root_has_manifest
FROM stored_files AS files
WHERE {IS_AUDIO_FILE}
  AND NOT EXISTS (FROM listed WHERE listed.root = files.root AND file_path = files.path)
"""

ATTACHED_FILES = f"""
WITH {_LISTED_CTE}
SELECT row_id, listed.root, clip_id, file_path, content IS NOT NULL AS found, size_bytes,
       sha1(content) AS sha1
FROM listed LEFT JOIN stored_files ON stored_files.path = file_path
"""

PUBLISHED_RECORDS = """
SELECT root, row_number() OVER (PARTITION BY root ORDER BY row_id) AS record_no,
       nullif(clip_id, '') AS clip_id, nullif(path, '') AS path, coalesce(reciter, '') AS reciter,
       surah, ayah, duration_s, sample_rate
FROM manifest_rows WHERE sample_rate IS NOT NULL
"""

# Requires a ``file_chunks`` relation with ``path``, ``chunk_no``, ``length`` and ``size_bytes``.
CHUNK_VERDICTS = """
SELECT path, max(size_bytes) AS size_bytes, coalesce(sum(length), 0)::BIGINT AS stored_bytes,
       CASE WHEN count(length) < count(*) OR min(chunk_no) < 0 THEN 'malformed'
            WHEN count(DISTINCT chunk_no) < count(*) THEN 'repeated_chunk'
            WHEN count(size_bytes) = 0 THEN 'cut_off'
            WHEN min(chunk_no) FILTER (size_bytes IS NOT NULL) < max(chunk_no) THEN 'early_end'
            WHEN count(*) <= max(chunk_no) THEN 'missing_chunk'
            WHEN min(length) FILTER (size_bytes IS NULL) < max(length) THEN 'uneven_chunks'
            WHEN sum(length) <> max(size_bytes) THEN 'size_mismatch'
            ELSE 'ok' END AS verdict
FROM file_chunks GROUP BY path
"""

WHOLE_FILE_VERDICTS = f"""
WITH file_chunks AS (
  SELECT path, 0 AS chunk_no, octet_length(content) AS length, size_bytes FROM stored_files)
{CHUNK_VERDICTS}"""
