"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations: they assume the default settings and favor simplicity
over scalability. They read the input tables as views of the same names, and tests compare the job
outputs against their results.
"""

from clipyard.functions.text import build_ascii_fold_map

_ASCII_FOLDING_VALUES = ", ".join(
    f"({ord(character)}, '{text.encode().hex()}')"
    for character, text in build_ascii_fold_map().items()
)


def build_slugs_cte(table: str) -> str:
    """Build the CTEs that map a table's reciter names to slugs, ending in ``slugs(name, slug)``."""
    return f"""
folds(code, remains) AS (VALUES {_ASCII_FOLDING_VALUES}),
letters AS (
    SELECT name, unnest(string_split(name, '')) AS letter,
           generate_subscripts(string_split(name, ''), 1) AS place
    FROM (SELECT DISTINCT coalesce(reciter, '') AS name FROM {table})
),
folded AS (
    SELECT name,
           string_agg(if(unicode(letter) < 128, letter, decode(unhex(remains))), '' ORDER BY place)
               AS ascii_name
    FROM letters LEFT JOIN folds ON code = unicode(letter)
    GROUP BY name
),
slugs AS (
    SELECT name, coalesce(
        nullif(lower(trim(regexp_replace(ascii_name, '[^A-Za-z0-9]+', '_', 'g'), '_')), ''),
        'unknown'
    ) AS slug
    FROM folded
)"""


def resolve_path_sql(path: str) -> str:
    return f"""regexp_replace(list_reduce(
        string_split(if(starts_with({path}, '/'), {path}, '/srv/lab/' || {path}), '/'),
        lambda folder, part: CASE WHEN part IN ('', '.') THEN folder
                                  WHEN part = '..' THEN regexp_replace(folder, '/[^/]*$', '')
                                  ELSE folder || '/' || part END
    ), '^$', '/')"""


def little_endian_sql(eight_hex_digits: str) -> str:
    return rf"regexp_replace({eight_hex_digits}, '(..)(..)(..)(..)', '\4\3\2\1')"


def guard_outcome_sql(subset: str) -> str:
    return f"""(
    SELECT CASE WHEN count(*) < 3000 THEN 'stream_exhausted'
                WHEN count(DISTINCT slug) < 8 THEN 'too_few_reciters' ELSE 'ok' END
    FROM {subset}
)"""


def build_capped_cte(order_by: str) -> str:
    """Build ``capped``: the first 350 valid clips per slug, with ``slug_rank`` and ``position``."""
    return f"""
capped AS (
    SELECT *, row_number() OVER (ORDER BY {order_by}) AS position
    FROM (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY {order_by}) AS slug_rank FROM valid)
    WHERE slug_rank <= 350
)"""


HAS_AUDIO_EXTENSION = r"regexp_matches(lower(path), '[^/]\.(mp3|wav|m4a|flac|ogg)$')"
IS_AUDIO_FILE = r"regexp_matches(lower(path), '/[^./][^/]*\.(mp3|wav|m4a|flac|ogg)$')"
MANIFEST_SELECT_LIST = "clip_id, path, reciter, surah, ayah, duration_s, sample_rate"

# Code point of the digit zero in each Unicode script; digits 1-9 follow it consecutively.
_ZERO_CODE_POINTS = [
    code for code in range(0x20000) if chr(code).isdecimal() and int(chr(code)) == 0
]
_UNICODE_DIGITS = "".join(
    chr(zero + digit) for zero in _ZERO_CODE_POINTS for digit in range(10)
)

# Defines ``clips`` (all examples, flattened), ``train`` and ``valid`` (adds ``path``, ``clip_id``).
CLIPS_CTE = f"""{build_slugs_cte("clip_examples")},
flat AS (
    SELECT seq, split, shard, landed_at, name AS reciter, slug, audio.array AS samples,
           coalesce(audio.path, '') AS source_path,
           coalesce(audio.sampling_rate, 0)::BIGINT AS sample_rate,
           coalesce(len(audio.array), 0) AS n_samples,
           coalesce(duration, 0) AS duration_s,
           md5('42:' || seq) AS random_key,
           TRY_CAST(regexp_extract(
               translate(string_split(audio.path, '/')[-1], '{_UNICODE_DIGITS}',
                         repeat('0123456789', {len(_ZERO_CODE_POINTS)})),
               '^[0-9]{{6}}'
           ) AS BIGINT) AS code,
           code // 1000 BETWEEN 1 AND 114 AND code % 1000 BETWEEN 1 AND 286 AS is_verse
    FROM clip_examples JOIN slugs ON name = coalesce(reciter, '')
),
clips AS (
    SELECT *, if(is_verse, code // 1000, NULL) AS surah, if(is_verse, code % 1000, NULL) AS ayah,
           CASE WHEN sample_rate <> 16000 THEN 'wrong_rate'
                WHEN n_samples = 0 THEN 'empty' ELSE 'ok' END AS status,
           left(sha1(unhex(array_to_string(
               [{little_endian_sql("hex(x::BIT::BLOB)")} FOR x IN samples[1:1024]], ''
           ))), 12) AS fingerprint
    FROM flat
),
train AS (SELECT * FROM clips WHERE split = 'train'),
valid AS (
    SELECT *,
           'data/raw/verses/' || slug || '/'
               || coalesce(printf('%03d%03d', surah, ayah), 'unparsed_' || fingerprint)
               || '.wav' AS path,
           'verse_' || slug || '_'
               || coalesce(printf('%03d_%03d', surah, ayah), 'unparsed_' || fingerprint) AS clip_id
    FROM train WHERE status = 'ok'
)"""
