"""Format timestamps in UTC regardless of the session time zone, and validate durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_TOLERANCE = 0.01


def _to_utc_timestamp(instant: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def format_utc_date(instant: Column) -> Column:
    return _to_utc_timestamp(instant).cast("date").cast("string")


def format_utc_timestamp(instant: Column) -> Column:
    return F.date_format(_to_utc_timestamp(instant), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def is_valid_duration(seconds: Column) -> Column:
    """Check that a duration is finite and positive. NaN fails, as Spark sorts it above infinity."""
    return seconds.isNotNull() & (seconds > 0) & (seconds < float("inf"))


def duration_matches(declared: Column, measured: Column) -> Column:
    """Check that the declared duration is non-null and within 1% of the measured one."""
    return declared.isNotNull() & (
        F.abs(declared - measured) <= DURATION_TOLERANCE * measured
    )
