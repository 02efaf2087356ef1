"""Parse CSV documents stored in a string column, each with its own header.

Spark's CSV source needs files that share a schema, and ``from_csv`` parses a single record, so
these expressions do the splitting. Quantifiers are possessive to keep matching linear in the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoting starts only at the beginning of a field; an unclosed quote extends to the end of the text.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"?+'
_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"
LINE_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_BYTE_ORDER_MARK = "\ufeff"

_INTEGER_PATTERN = r"\A(-?[0-9]{1,18})(?:\.0)?\z"
_UNSIGNED_INTEGER_PATTERN = r"\A([0-9]++)(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_lines(text: Column) -> Column:
    """Split CSV text into its header and records, dropping blank lines and any byte-order mark."""
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(without_bom, F.lit(LINE_PATTERN), 0)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    value = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), value).otherwise(field)


def parse_integer(text: Column) -> Column:
    """Parse an integer such as ``36``, or spreadsheet-style ``36.0``, as a long; else null."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")


def parse_unsigned_integer(text: Column) -> Column:
    """Like ``parse_integer``, but reject a sign and allow any amount of zero padding."""
    return F.regexp_extract(text, _UNSIGNED_INTEGER_PATTERN, 1).try_cast("long")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double; else null."""
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)
