"""Check that each file in a chunk table can be reassembled.

Readers skip files with missing or duplicate chunks and do not validate chunk lengths.
A table that was copied, merged or written by another tool should therefore be audited first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.sources.chunks import is_last_chunk

OK = "ok"


def _chunk_aggregations() -> dict[str, tuple]:
    """Map each file metric to its per-chunk expression and an aggregate that can merge partials."""
    chunk_no = F.col("chunk_no")
    length = F.col("length")
    is_last = is_last_chunk()
    return {
        "n_rows": (F.lit(1), F.sum),
        "stored_bytes": (F.zeroifnull(length), F.sum),
        "size_bytes": (F.col("size_bytes"), F.max),
        "is_malformed": (length.isNull() | (chunk_no < 0), F.bool_or),
        "highest": (chunk_no, F.max),
        "first_end": (F.when(is_last, chunk_no), F.min),
        "longest": (length, F.max),
        "shortest_inner": (F.when(~is_last, length), F.min),
    }


def _chunk_verdict() -> Column:
    return (
        F.when(F.col("is_malformed"), "malformed")
        .when(F.col("n_rows") > F.col("n_numbers"), "repeated_chunk")
        .when(F.col("first_end").isNull(), "cut_off")
        .when(F.col("first_end") < F.col("highest"), "early_end")
        .when(F.col("n_numbers") <= F.col("highest"), "missing_chunk")
        .when(F.col("shortest_inner") < F.col("longest"), "uneven_chunks")
        .when(F.col("stored_bytes") != F.col("size_bytes"), "size_mismatch")
        .otherwise(OK)
    )


def audit_chunks(chunks_df: DataFrame) -> DataFrame:
    """Return each ``path`` with its declared ``size_bytes``, ``stored_bytes`` and ``verdict``.

    The verdict is the first of these that applies, or ``ok`` if none does:

    - ``malformed``: a chunk has null content or a negative ``chunk_no``. A null number counts as 0.
    - ``repeated_chunk``: a chunk number is duplicated.
    - ``cut_off``: no chunk declares the file size, which is required on the last chunk.
    - ``early_end``: a chunk other than the last declares the file size.
    - ``missing_chunk``: there is a gap in the chunk numbers.
    - ``uneven_chunks``: a chunk other than the last is shorter than the longest chunk.
    - ``size_mismatch``: the chunk lengths do not sum to the declared size.

    Distinct chunk numbers are counted with bitmaps, so the shuffle has one narrow row for up to 64
    chunks, and the aggregation of a very large file is distributed across many tasks.
    """
    chunk_no = F.col("chunk_no")
    aggregations = _chunk_aggregations()
    lengths_df = chunks_df.withColumns(
        {"chunk_no": F.zeroifnull(chunk_no), "length": F.length("content")}
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), chunk_no.bitwiseAND(63).cast("int")
    )
    partial_stats_df = lengths_df.groupBy("path", F.shiftright(chunk_no, 6)).agg(
        F.bit_count(F.bit_or(bit_mask)).alias("n_numbers"),
        *[agg_fn(expr).alias(name) for name, (expr, agg_fn) in aggregations.items()],
    )
    file_stats_df = partial_stats_df.groupBy("path").agg(
        F.sum("n_numbers").alias("n_numbers"),
        *[agg_fn(name).alias(name) for name, (_, agg_fn) in aggregations.items()],
    )
    return file_stats_df.select(
        "path", "size_bytes", "stored_bytes", _chunk_verdict().alias("verdict")
    )
