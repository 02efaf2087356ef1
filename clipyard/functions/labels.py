"""Parse chapter and verse numbers from file names, and build clip ids from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipyard.functions import paths
from clipyard.functions.text import normalize_digits

# The number of chapters, and the number of verses in the longest one.
MAX_SURAH = 114
MAX_AYAH = 286


def extract_verse_code(path: Column) -> Column:
    """Extract the six-digit ``SSSAAA`` prefix of a verse file name as a long; null if absent."""
    prefix = normalize_digits(F.substring(paths.file_name(path), 1, 6))
    return F.regexp_extract(prefix, "[0-9]{6}", 0).try_cast("long")


def parse_verse_code(code: Column) -> dict[str, Column]:
    """Split a verse code into ``surah`` and ``ayah``. Both are null if either is out of range."""
    surah, ayah = F.floor(code / 1000), code % 1000
    in_range = surah.between(1, MAX_SURAH) & ayah.between(1, MAX_AYAH)
    return {"surah": F.when(in_range, surah), "ayah": F.when(in_range, ayah)}


def extract_chapter_number(path: Column) -> Column:
    """Extract the first number in a chapter file's stem; null unless it is a valid surah number."""
    number = F.regexp_extract(normalize_digits(paths.stem(path)), "[0-9]+", 0).try_cast(
        "long"
    )
    return F.when(number.between(1, MAX_SURAH), number)


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), 3, "0")


def build_verse_name(
    surah: Column, ayah: Column, fingerprint: Column, separator: str = ""
) -> Column:
    """Name a clip by surah and ayah, falling back to its deterministic audio fingerprint."""
    verse_name = F.concat(_zero_pad(surah), F.lit(separator), _zero_pad(ayah))
    return F.coalesce(verse_name, F.concat(F.lit("unparsed_"), fingerprint))


def build_chapter_name(surah: Column, path: Column) -> Column:
    """Name a recording by its chapter number, falling back to the unmodified file stem."""
    return F.coalesce(_zero_pad(surah), paths.stem(path))


def clip_id(prefix: str, slug: Column, name: Column) -> Column:
    return F.concat(F.lit(prefix + "_"), slug, F.lit("_"), name)
