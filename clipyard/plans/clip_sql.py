"""DuckDB reference queries for the expected results of the clip table jobs."""

from clipyard.plans.sql_parts import (
    CLIPS_CTE,
    MANIFEST_SELECT_LIST,
    build_capped_cte,
    little_endian_sql,
    guard_outcome_sql,
)

BALANCED_MANIFEST = f"""
WITH {CLIPS_CTE}, {build_capped_cte("random_key")}, kept AS (SELECT * FROM capped WHERE position <= 3000)
SELECT seq, {MANIFEST_SELECT_LIST}, {guard_outcome_sql("kept")} AS outcome FROM kept
"""

GROWN_SUBSET = f"""
WITH {CLIPS_CTE}, {build_capped_cte("random_key")}
SELECT seq, position, path, if(min(position) OVER (PARTITION BY path) <= 1500, 1, 2) AS written_in
FROM capped WHERE position <= 3000
"""

FULL_MANIFEST = f"""
WITH {CLIPS_CTE}
SELECT seq, {MANIFEST_SELECT_LIST}, seq = min(seq) OVER (PARTITION BY path) AS stored FROM valid
"""

ENCODED_CLIPS = rf"""
WITH {CLIPS_CTE}
SELECT seq, slug, 44 + 2 * n_samples AS size_bytes,
       sha1(unhex(
           hex('RIFF') || {little_endian_sql("printf('%08x', 36 + 2 * n_samples)")}
           || hex('WAVEfmt ') || '1000000001000100803e0000007d000002001000'
           || hex('data') || {little_endian_sql("printf('%08x', 2 * n_samples)")}
           || regexp_replace(array_to_string([
                  printf('%04x', 65535 & least(
                      greatest(round_even(x::DOUBLE * 32768, 0), -32768), 32767
                  )::INT)
                  FOR x IN samples
              ], ''), '(..)(..)', '\2\1', 'g')
       )) AS sha1
FROM valid
"""

SHUFFLED_SPLIT = """
SELECT seq, row_number() OVER (ORDER BY md5('42:' || seq), seq) AS position, shard, reciter
FROM clip_examples WHERE split = 'train'
"""

CAPPED_CLIPS = f"""
WITH {CLIPS_CTE}, {build_capped_cte("seq")}
SELECT seq, slug, slug_rank, reciter, n_samples FROM capped
"""

HALF_SUBSET = f"""
WITH {CLIPS_CTE}, {build_capped_cte("random_key")}
SELECT seq, slug, position, slug_rank FROM capped
WHERE position <= (SELECT count(*) // 2 FROM valid)
"""

ROW_OUTCOMES = f"""
WITH {CLIPS_CTE},
quota AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER (
        PARTITION BY slug ORDER BY random_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) >= 350 AS over_cap
    FROM train
),
fates AS (
    SELECT slug, CASE WHEN count(*) FILTER (status = 'ok' AND NOT over_cap) OVER (
                               ORDER BY random_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                           ) >= 3000 THEN 'not_reached'
                      WHEN over_cap THEN 'over_cap' ELSE status END AS fate
    FROM quota
)
SELECT slug, count(*) FILTER (fate = 'ok') AS n_accepted,
       count(*) FILTER (fate = 'over_cap') AS n_over_cap,
       count(*) FILTER (fate = 'wrong_rate') AS n_wrong_rate,
       count(*) FILTER (fate = 'empty') AS n_empty,
       count(*) FILTER (fate = 'not_reached') AS n_not_reached
FROM fates GROUP BY slug
"""

PROGRESS_MILESTONES = f"""
WITH {CLIPS_CTE}, {build_capped_cte("seq")}
SELECT position AS n_accepted, seq, n_read,
       count(*) FILTER (slug_rank = 1) OVER (ORDER BY seq) AS n_slugs
FROM capped JOIN (SELECT seq, row_number() OVER (ORDER BY seq) AS n_read FROM train) USING (seq)
QUALIFY position % 200 = 0 OR position = count(*) OVER ()
"""

VALIDATED_CLIPS = f"""
WITH {CLIPS_CTE}
SELECT seq, split, reciter, source_path, sample_rate, n_samples, duration_s, surah, ayah, status
FROM clips
"""

SHARD_PROFILE = f"""
WITH {CLIPS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY shard, reciter) AS name_rows FROM train)
SELECT shard, count(*) AS n_rows, min(seq) AS first_seq, count(*) FILTER (status = 'ok') AS n_valid,
       sum(if(status = 'ok', n_samples, 0))::BIGINT AS n_samples,
       count(DISTINCT reciter) AS n_reciters,
       first(reciter ORDER BY name_rows DESC, reciter) AS top_reciter, max(name_rows) AS top_rows
FROM counted GROUP BY shard
"""

NAME_SLUGS = f"""
WITH {CLIPS_CTE}
SELECT reciter, slug, count(*) AS n_rows, count(*) OVER (PARTITION BY slug) AS n_spellings,
       (sum(count(*)) OVER (PARTITION BY slug))::BIGINT AS slug_rows
FROM clips GROUP BY reciter, slug
"""

SHADOWED_CLIPS = f"""
WITH {CLIPS_CTE}
SELECT seq, path, first(seq) OVER takes AS stored_seq,
       samples = first(samples) OVER takes AS same_audio
FROM valid WINDOW takes AS (PARTITION BY path ORDER BY seq) QUALIFY seq <> stored_seq
"""

SHARED_FINGERPRINTS = f"""
WITH {CLIPS_CTE}
SELECT fingerprint, count(*) AS n_clips, min(seq) AS first_seq,
       count(DISTINCT samples) AS n_waveforms
FROM clips WHERE n_samples > 0 GROUP BY fingerprint HAVING count(*) > 1
"""

CLAIMED_DURATIONS = f"""
WITH {CLIPS_CTE},
timed AS (
    SELECT *, isfinite(duration_s) AND duration_s > 0 AS usable, n_samples / 16000 AS true_s
    FROM valid
)
SELECT slug, count(*) AS n_clips, count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND abs(duration_s - true_s) > 0.01 * true_s) AS n_wrong,
       sum(if(usable, duration_s, 0)) AS claimed_s, sum(n_samples) / 16000 AS measured_s
FROM timed GROUP BY slug
"""

PCM_LOSS = f"""
WITH {CLIPS_CTE},
steps AS (
    SELECT seq, slug, x, round_even(x * 32768, 0) AS step,
           least(greatest(step, -32768), 32767) AS pcm
    FROM (SELECT seq, slug, unnest(samples)::DOUBLE AS x FROM valid)
)
SELECT slug, count(DISTINCT seq) AS n_clips, count(*) AS n_samples,
       count(*) FILTER (pcm <> step) AS clipped_samples,
       count(DISTINCT seq) FILTER (pcm <> step) AS clipped_clips,
       max(abs(x - pcm / 32768)) AS max_error
FROM steps GROUP BY slug
"""

VERSE_GAPS = f"""
WITH {CLIPS_CTE},
known AS (SELECT surah, list(DISTINCT ayah) AS verses FROM valid GROUP BY surah),
own AS (
    SELECT slug, surah, count(*) AS n_clips, list(DISTINCT ayah) AS recorded FROM valid GROUP BY ALL
)
SELECT slug, surah, n_clips, len(recorded) AS n_verses, len(verses) - len(recorded) AS n_missing,
       list_min([v FOR v IN verses IF NOT list_contains(recorded, v)]) AS first_missing
FROM own JOIN known USING (surah)
"""
