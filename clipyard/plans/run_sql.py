"""DuckDB SQL reference queries for the run log jobs."""

from clipyard.plans.sql_parts import CLIPS_CTE, HAS_AUDIO_EXTENSION, resolve_path_sql

_RUNS_CTE = f"""
runs AS (
    SELECT DISTINCT run_id, requested_at, kind = 'verse' AS is_verse_run,
           coalesce({resolve_path_sql("nullif(output_dir, '')")}, '/srv/lab/data/raw/' || kind || 's')
               AS root,
           nullif(dataset_slug, '') AS dataset, {resolve_path_sql("nullif(archive_path, '')")} AS archive,
           coalesce(target_clips, 3000) AS wanted, coalesce(per_reciter_cap, 350) AS quota,
           coalesce(shuffle_key, 42) AS seed, coalesce(verify_n, 10) AS draws
    FROM ingest_runs
)"""

_SLUG_SIZES_CTE = (
    f"{CLIPS_CTE}, sizes AS (SELECT count(*) AS size FROM valid GROUP BY slug)"
)

REMAINING_WORK = f"""
WITH {_RUNS_CTE}, listed AS (SELECT root, count(*) AS n FROM manifest_rows GROUP BY root)
SELECT run_id, root, coalesce(n, 0) AS existing_rows, if(is_verse_run, wanted, 1000) AS needed_rows,
       CASE WHEN NOT is_verse_run AND dataset IS NULL AND archive IS NULL THEN 'bad_arguments'
            WHEN n >= needed_rows THEN 'audit_only'
            WHEN is_verse_run THEN 'select_clips'
            WHEN if(archive IS NULL,
                    root NOT IN (SELECT root FROM landed_archives WHERE ends_with(path, '.zip')),
                    archive NOT IN (SELECT path FROM landed_archives)) THEN 'no_archive'
            WHEN root IN (SELECT root FROM stored_files WHERE {HAS_AUDIO_EXTENSION}) THEN 'reuse_tree'
            ELSE 'extract' END AS action
FROM runs LEFT JOIN listed USING (root)
"""

FIRST_PROVENANCE = f"""
WITH {_RUNS_CTE}
SELECT root, run_id,
       if(is_verse_run, 'clip_examples', coalesce(dataset, '(provided via --archive)')) AS source,
       if(is_verse_run OR dataset IS NOT NULL,
          'https://data.example/datasets/' || source, '(N/A — local archive)') AS url,
       if(is_verse_run, 'CC BY 4.0', 'Research / non-commercial') AS license,
       if(is_verse_run, '16 kHz mono WAV (PCM_16)', 'original') AS audio_format,
       if(is_verse_run, wanted, NULL) AS target_clips, if(is_verse_run, seed, NULL) AS shuffle_key,
       strftime(make_timestamp(epoch_us(requested_at)), '%Y-%m-%dT%H:%M:%SZ') AS recorded_at
FROM runs
WHERE (is_verse_run OR dataset IS NOT NULL OR archive IS NOT NULL)
  AND root || '/ATTRIBUTION.md' NOT IN (SELECT path FROM stored_files)
QUALIFY row_number() OVER (PARTITION BY root ORDER BY requested_at, run_id) = 1
"""

AUDIT_DRAWS = f"""
WITH {_RUNS_CTE}
SELECT run_id, row_id, root,
       row_number() OVER (PARTITION BY run_id ORDER BY md5(seed || ':' || row_id)) AS draw
FROM runs JOIN manifest_rows USING (root) QUALIFY draw <= draws
"""

RUN_YIELDS = f"""
WITH {_RUNS_CTE}, {_SLUG_SIZES_CTE},
asked AS (
    SELECT run_id, greatest(wanted, 0) AS target, greatest(quota, 0) AS cap
    FROM runs WHERE is_verse_run
)
SELECT *, greatest(target - available, 0) AS shortfall
FROM (
    SELECT *, (SELECT coalesce(sum(least(size, cap)), 0)::BIGINT FROM sizes) AS available,
           (SELECT count(*) FROM sizes WHERE size > cap) AS capped_slugs
    FROM asked
)
"""

MIN_CAPS = f"""
WITH {_RUNS_CTE}, {_SLUG_SIZES_CTE},
yields AS (
    SELECT cap, (SELECT coalesce(sum(least(size, cap)), 0)::BIGINT FROM sizes) AS clips
    FROM (SELECT unnest(generate_series(1, coalesce(max(size), 1))) AS cap FROM sizes)
)
SELECT wanted AS target, min(cap) AS cap,
       coalesce(min(clips), (SELECT count(*) FROM valid)) AS available
FROM runs LEFT JOIN yields ON clips >= wanted WHERE is_verse_run GROUP BY wanted
"""
