"""Unicode folding with built-in expressions, so that names are processed in generated JVM code.

Spark has no Unicode normalization function. The lookup tables are built lazily from Python's
Unicode database, and pure ASCII text bypasses them.
"""

import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_SLUG = "unknown"

# Unicode has no decimal digits or ASCII decompositions beyond its first two planes.
_NON_ASCII_CODE_POINTS = range(0x80, 0x20000)

# A Unicode noncharacter that separates the text from the lookup table appended to it.
_LOOKUP_DELIMITER = "\uffff"


@cache
def build_ascii_fold_map() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD decomposition, if it has one."""
    decomposed = (
        (chr(code), unicodedata.normalize("NFKD", chr(code)))
        for code in _NON_ASCII_CODE_POINTS
    )
    fold_map = {
        character: "".join(filter(str.isascii, parts))
        for character, parts in decomposed
        if parts != character
    }
    return {character: text for character, text in fold_map.items() if text}


@cache
def _build_digit_map() -> dict[str, str]:
    digits = filter(str.isdecimal, map(chr, _NON_ASCII_CODE_POINTS))
    return {digit: str(unicodedata.decimal(digit)) for digit in digits}


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _build_character_class(characters: Iterable[str]) -> str:
    """Build a regex character class from sorted ``characters``, merging runs into ranges."""
    runs = groupby(enumerate(characters), lambda pair: ord(pair[1]) - pair[0])
    ranges = ([character for _, character in run] for _, run in runs)
    return "[" + "".join(f"{run[0]}-{run[-1]}" for run in ranges) + "]"


def _expand_characters(text: Column, replacements: dict[str, str]) -> Column:
    """Replace single characters with multi-character ASCII strings, which ``translate`` cannot do.

    The replacements are appended to the text as a lookup table that a lookahead searches; the
    table itself is then matched and removed. A higher-order function over the characters would be
    more readable, but would disable whole-stage code generation in the stage that scans waveforms.
    """
    char_class = _build_character_class(replacements)
    lookup_table = _LOOKUP_DELIMITER + "".join(map("".join, replacements.items()))
    lookup_pattern = rf"({char_class})(?=[^{_LOOKUP_DELIMITER}]*+.*?\1(\p{{ASCII}}++))"
    text_with_lookup = F.concat(
        F.replace(text, F.lit(_LOOKUP_DELIMITER)), F.lit(lookup_table)
    )
    expanded = F.regexp_replace(
        text_with_lookup, f"{_LOOKUP_DELIMITER}.*|{lookup_pattern}", "$2"
    )
    return F.when(text.rlike(char_class), expanded).otherwise(text)


def fold_to_ascii(text: Column) -> Column:
    """Apply NFKD decomposition to ``text`` and keep only the ASCII characters.

    For example, U+00E9 (e with acute) becomes ``e`` and the ligature U+FB01 becomes ``fi``.
    """
    fold_map = build_ascii_fold_map()
    single_char_map = {
        character: replacement
        for character, replacement in fold_map.items()
        if len(replacement) == 1
    }
    multi_char_map = {
        character: replacement
        for character, replacement in fold_map.items()
        if len(replacement) > 1
    }
    folded = F.translate(
        _expand_characters(text, multi_char_map),
        "".join(single_char_map),
        "".join(single_char_map.values()),
    )
    return F.when(_is_ascii(text), text).otherwise(
        F.regexp_replace(folded, r"\P{ASCII}+", "")
    )


def normalize_digits(text: Column) -> Column:
    """Convert the decimal digits of any script to ASCII 0-9."""
    digit_map = _build_digit_map()
    normalized = F.translate(text, "".join(digit_map), "".join(digit_map.values()))
    return F.when(_is_ascii(text), text).otherwise(normalized)


def slugify(name: Column) -> Column:
    """Convert a reciter name to a filename-safe slug: lowercase ASCII words joined by underscores.

    Names that differ only in accents, case or punctuation get the same slug. A null name, or
    one without any Latin letter or digit, becomes ``unknown``.
    """
    folded = fold_to_ascii(F.coalesce(name, F.lit("")))
    # The JVM matches this named class several times faster than the same class written as ranges.
    slug = F.btrim(F.regexp_replace(folded, r"\P{Alnum}++", "_"), F.lit("_"))
    return F.regexp_replace(F.lower(slug), "^$", UNKNOWN_SLUG)
