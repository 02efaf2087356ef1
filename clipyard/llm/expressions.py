"""Column expressions that run in near-linear time in the length of a string or array."""

import json
from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a literal of any size or nesting depth with the planning cost of a single string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending copies the array, so sums are computed in small blocks, and each block is then offset
    by the total of the preceding blocks.
    """

    def scan_from_zero(values: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + value)

        return F.aggregate(values, F.array(F.lit(0)), append_sum)

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE))
        return F.transform(
            starts,
            lambda start: scan_from_zero(
                F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        def add_offset(block: Column, offset: Column) -> Column:
            return F.transform(
                F.slice(block, 2, _PREFIX_SUM_BLOCK_SIZE), lambda total: total + offset
            )

        offsets = scan_from_zero(
            F.transform(blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), add_offset)
        )

    return let(let(numbers, scan_blocks), merge_blocks)


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring for each span, given zero-based code point offsets ``start`` and ``end``.

    ``substring`` rescans a UTF-8 string from the start on every call, so the text is encoded as
    fixed-width UTF-32 for random access.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )
