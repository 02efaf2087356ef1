"""DuckDB SQL equivalents of the clip streams' final results."""

from clipyard.plans.sql_parts import (
    CLIPS_CTE,
    MANIFEST_SELECT_LIST,
    build_capped_cte,
    guard_outcome_sql,
)

ARRIVAL_MANIFEST = f"""
WITH {CLIPS_CTE}
SELECT seq, {MANIFEST_SELECT_LIST},
       row_number() OVER (PARTITION BY path ORDER BY landed_at, seq) = 1 AS stored
FROM valid
"""

ARRIVALS_WITHIN_QUOTA = f"""
WITH {CLIPS_CTE}, {build_capped_cte("landed_at, seq")}
SELECT seq, slug, slug_rank, shard FROM capped
"""

ARRIVALS_UP_TO_TARGET = f"""
WITH {CLIPS_CTE}, {build_capped_cte("landed_at, seq")}, kept AS (SELECT * FROM capped WHERE position <= 3000)
SELECT seq, slug, position, {guard_outcome_sql("kept")} AS outcome FROM kept
"""

BALANCED_SUBSET = f"""
WITH {CLIPS_CTE}, {build_capped_cte("random_key")}
SELECT seq, slug, position, reciter FROM capped WHERE position <= 3000
"""

DAILY_COUNTS = f"""
WITH {CLIPS_CTE}
SELECT strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d') AS landed_day,
       count(*) FILTER (status = 'ok') AS n_valid,
       count(*) FILTER (status = 'wrong_rate') AS n_wrong_rate,
       count(*) FILTER (status = 'empty') AS n_empty,
       sum(if(status = 'ok', n_samples, 0))::BIGINT AS n_samples,
       count(DISTINCT slug) FILTER (status = 'ok') AS n_slugs
FROM train GROUP BY landed_day
"""
