"""Detect corruption in MP3, Ogg and M4A files by validating their framing, without decoding audio.

1. Python parses each file into *units*, one row each: an MP3 block, an Ogg page, an M4A media box
   or indexed chunk, and the trailing bytes after the last complete unit.
2. Column expressions validate each unit independently. Valid MP3 blocks, by far the most common
   units, are dropped at this stage.
3. After one shuffle of narrow rows, window functions check the page sequence numbers of each Ogg
   stream, and check that M4A chunks lie within the media boxes and do not overlap.

MP3 and M4A sample data has no checksum, so bit errors in it are not detected.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.formats import headers
from clipyard.functions.binary import read_uint_be, slice_bytes, read_uint_le
from clipyard.operators import mp3
from clipyard.operators.flac import DAMAGED, EMPTY, OK
from clipyard.runtime import FILE_RANGE_BYTES, get_tuning_value
from clipyard.sources.chunks import has_inline_content, read_parts

BAD_CHECKSUM = "bad_checksum"
BAD_INDEX = "bad_index"
BAD_SIDE_INFO = "bad_side_info"
CUT_OFF = "cut_off"
FORMAT_CHANGE = "format_change"
LOST_SYNC = "lost_sync"
OUT_OF_ORDER = "out_of_order"

_BLOCK, _PAGE, _MEDIA, _CHUNK, _BROKEN_INDEX, _REST = range(6)
_HEADER_COLUMNS = ["format", "size_bytes", "sample_rate", "frames"]
_RANGE_SCHEMA = "format string, size_bytes bigint, sample_rate bigint, frames bigint, start bigint, stop bigint"
_UNIT_SCHEMA = "kind int, offset bigint, length bigint, opening binary, following binary, crc_ok boolean"

# Signatures of the metadata tags that may follow the audio: ID3v1, ID3v2, APE and Lyrics3.
_TAG_SIGNATURES = (b"TAG", b"ID3", b"APETAGEX", b"LYRICSBEGIN")
# Sync pattern and maximum unit size in bytes, by format.
_FRAMING = {"mp3": (b"\xff", 1_441), "ogg": (b"OggS", 65_307)}
_OPENS_STREAM, _ENDS_STREAM = 2, 4
_BIT_REVERSAL_TABLE = bytes(int(f"{byte:08b}"[::-1], 2) for byte in range(256))
# A corrupt index can contain arbitrary offsets. Clamp them so that their sums cannot overflow.
_MAX_OFFSET = 1 << 61


class _FramingUnit(NamedTuple):
    kind: int
    offset: int
    length: int = 0
    opening: bytes | None = None
    following: bytes | None = None
    crc_ok: bool | None = None


def _make_trailing_unit(data: bytes, offset: int) -> _FramingUnit:
    return _FramingUnit(_REST, offset, len(data) - offset, data[offset : offset + 16])


def _iter_mp3_units(data: bytes, start: int) -> Iterator[_FramingUnit]:
    prefix_len = mp3.BLOCK_PREFIX_BYTES
    blocks = (
        (offset, length, data[offset : offset + prefix_len].ljust(prefix_len, b"\0"))
        for offset, (length, _, _) in headers.iter_mp3_frames(data, start)
    )
    for (offset, length, prefix), next_block in pairwise(chain(blocks, [None])):
        yield _FramingUnit(_BLOCK, offset, length, prefix, next_block and next_block[2])
    yield _make_trailing_unit(data, offset + length)


def _has_valid_ogg_crc(page: bytes) -> bool:
    """Verify a page's CRC-32. Ogg uses zlib's CRC with reversed bits and no inversion (RFC 3533)."""
    reflected = page.translate(_BIT_REVERSAL_TABLE)
    crc = (
        zlib.crc32(reflected[:22] + bytes(4) + reflected[26:], 0xFFFFFFFF) ^ 0xFFFFFFFF
    )
    return crc == int.from_bytes(reflected[22:26])


def _iter_ogg_units(data: bytes, start: int) -> Iterator[_FramingUnit]:
    for _, _, end in headers.iter_ogg_pages(data, start):
        page = data[start:end]
        yield _FramingUnit(
            _PAGE, start, len(page), page[:22], crc_ok=_has_valid_ogg_crc(page)
        )
        start = end
    yield _make_trailing_unit(data, start)


def _read_m4a_chunk_index(data: bytes, track: tuple[int, int]) -> list[list[int]]:
    """Return each chunk's offset and length. Raise if the index is truncated or inconsistent."""

    def read_box(box_type: bytes) -> bytes:
        return data[
            slice(
                *next(
                    headers.iter_mp4_boxes(data, *track, b"minf", b"stbl", box_type),
                    (0, 0),
                )
            )
        ]

    def read_entries(table: bytes, dtype: str, count_offset: int = 4) -> np.ndarray:
        (count,) = struct.unpack_from(">I", table, count_offset)
        return np.frombuffer(table, dtype, count, count_offset + 4).astype(np.uint64)

    co64, stsz = read_box(b"co64"), read_box(b"stsz")
    offsets = (
        read_entries(co64, ">u8") if co64 else read_entries(read_box(b"stco"), ">u4")
    )
    first_chunks, packet_counts, _ = read_entries(read_box(b"stsc"), ">3u4").T
    n_packets = np.repeat(
        packet_counts, np.diff([*first_chunks.tolist(), len(offsets) + 1])
    )
    fixed_size, stsz_count = struct.unpack_from(">4xII", stsz)
    stts_count = read_entries(read_box(b"stts"), ">2u4")[:, 0].sum()
    if (
        len(n_packets) != len(offsets)
        or not n_packets.sum() == stsz_count == stts_count
    ):
        raise ValueError("the tables of the index disagree")
    lengths = n_packets * fixed_size
    if not fixed_size:
        cumulative_sizes = np.insert(read_entries(stsz, ">u4", 8).cumsum(), 0, 0)
        lengths = np.diff(cumulative_sizes[np.insert(n_packets.cumsum(), 0, 0)])
    return np.minimum([offsets, lengths], _MAX_OFFSET).T.tolist()


def _iter_m4a_units(data: bytes) -> Iterator[_FramingUnit]:
    track = headers.find_audio_track(data)
    try:
        yield from (
            _FramingUnit(_CHUNK, *chunk) for chunk in _read_m4a_chunk_index(data, track)
        )
    except (struct.error, ValueError):
        yield _FramingUnit(_BROKEN_INDEX, track[0])
    for start, end in headers.iter_mp4_boxes(data, 0, len(data), b"mdat"):
        yield _FramingUnit(_MEDIA, start, end - start)
    yield _make_trailing_unit(
        data, max(end for _, end in headers.iter_mp4_boxes(data, 0, len(data), None))
    )


def _plan_ranges(data: bytes, range_bytes: int) -> Iterator[tuple]:
    """Split a file into unit-aligned byte ranges. M4A gets one range, as only its index is read."""
    size = len(data)
    header = headers.read_header(data, len(data))
    boundaries = {
        "mp3": (offset + block[0] for offset, block in headers.iter_mp3_frames(data)),
        "ogg": (end for _, _, end in headers.iter_ogg_pages(data)),
        "m4a": (),
    }
    if header and header.format in boundaries:
        starts = [0]
        for offset, _ in pairwise(
            boundaries[header.format] if size > range_bytes else ()
        ):
            if offset - starts[-1] >= range_bytes:
                starts.append(offset)
        for start, stop in pairwise([*starts, size + 1]):
            yield header.format, size, header.sample_rate, header.frames, start, stop


def _iter_units(data: bytes, file_format: str, *planned: int) -> Iterator[_FramingUnit]:
    *_, start, stop = planned
    if file_format == "m4a":
        yield from _iter_m4a_units(data)
        return
    for unit in (_iter_mp3_units if file_format == "mp3" else _iter_ogg_units)(
        data, start
    ):
        if unit.offset >= stop:
            break
        yield unit


def _make_finding(offset: Column, fault: str) -> Column:
    return F.struct(offset.alias("offset"), F.lit(fault).alias("fault"))


def _check_block() -> Column:
    offset = F.col("offset")
    end = F.col("offset") + F.col("length")
    return (
        F.when(F.col("fails_crc"), _make_finding(offset, BAD_CHECKSUM))
        .when(F.col("is_overfull"), _make_finding(offset, BAD_SIDE_INFO))
        .when(F.col("changes_format"), _make_finding(end, FORMAT_CHANGE))
        .when(F.col("borrows_too_much"), _make_finding(end, BAD_SIDE_INFO))
        .when(
            F.col("stated_frames") > F.col("frames"),
            _make_finding(F.col("size_bytes"), CUT_OFF),
        )
    )


def _check_trailing_bytes() -> Column:
    """Flag trailing bytes as a truncated unit or lost sync, unless they are empty or a tag."""
    offset = F.col("offset")
    length = F.col("length")
    prefix = F.col("opening")
    is_valid = length == 0
    is_truncated = F.col("format") == "m4a"
    for tag in _TAG_SIGNATURES:
        is_valid |= slice_bytes(prefix, 0, len(tag)) == F.lit(tag)
    for file_format, (sync, max_length) in _FRAMING.items():
        compare_len = F.least(F.length(prefix), F.lit(len(sync)))
        matches_sync = slice_bytes(prefix, 0, compare_len) == slice_bytes(
            F.lit(sync), 0, compare_len
        )
        is_truncated |= (
            (F.col("format") == file_format) & matches_sync & (length < max_length)
        )
    finding = F.when(is_truncated, _make_finding(offset, CUT_OFF)).otherwise(
        _make_finding(offset, LOST_SYNC)
    )
    return F.when(~is_valid, finding)


def _check_individual_units(units: DataFrame, key: str) -> DataFrame:
    """Return a narrow row with each unit's ``finding``, dropping MP3 blocks that have none."""
    kind = F.col("kind")
    offset = F.col("offset")
    size = F.col("size_bytes")
    end = offset + F.col("length")
    prefix = F.col("opening")
    finding = (
        F.when(kind == _BLOCK, _check_block())
        .when(kind == _REST, _check_trailing_bytes())
        .when(kind == _BROKEN_INDEX, _make_finding(offset, BAD_INDEX))
        .when(~F.col("crc_ok"), _make_finding(offset, BAD_CHECKSUM))
        .when(end > size, _make_finding(F.least(offset, size), CUT_OFF))
    )
    flags = read_uint_be(prefix, 5, 1)
    page = F.struct(
        read_uint_le(prefix, 14, 4).alias("stream"),
        read_uint_le(prefix, 18, 4).alias("number"),
        (flags.bitwiseAND(_OPENS_STREAM) != 0).alias("opens"),
        (flags.bitwiseAND(_ENDS_STREAM) != 0).alias("ends"),
    )
    checked_df = mp3.check_blocks(units).withColumns(
        {"end": end, "page": F.when(kind == _PAGE, page), "finding": finding}
    )
    # Drop rows with explode: a filter would be pushed below the projections and would re-evaluate
    # them for every field reference.
    should_keep = (kind != _BLOCK) | F.col("finding").isNotNull()
    exploded_finding = F.explode(F.when(should_keep, F.array("finding"))).alias(
        "finding"
    )
    return checked_df.select(
        key, *_HEADER_COLUMNS, "kind", "offset", "end", "page", exploded_finding
    )


def _check_unit_sequence(key: str) -> Column:
    kind = F.col("kind")
    offset = F.col("offset")
    end = F.col("end")
    page = F.col("page")
    stream_window = Window.partitionBy(key, page["stream"]).orderBy(
        "offset", "kind", "end"
    )
    preceding_window = stream_window.rowsBetween(Window.unboundedPreceding, -1)

    prev_page = F.lag(page).over(stream_window)
    is_consecutive = ~page["opens"] & (page["number"] == prev_page["number"] + 1)
    is_in_order = F.when(~prev_page["ends"], is_consecutive).otherwise(page["opens"])
    is_unterminated = ~page["ends"] & F.lead(page).over(stream_window).isNull()

    def max_preceding_end(unit_kind: int) -> Column:
        return F.zeroifnull(
            F.max(F.when(kind == unit_kind, end)).over(preceding_window)
        )

    is_misplaced = (end > max_preceding_end(_MEDIA)) | (
        offset < max_preceding_end(_CHUNK)
    )
    return (
        F.when(~is_in_order, _make_finding(offset, OUT_OF_ORDER))
        .when(is_unterminated, _make_finding(F.col("size_bytes"), CUT_OFF))
        .when((kind == _CHUNK) & is_misplaced, _make_finding(offset, BAD_INDEX))
    )


def filter_lossy_candidates(files: DataFrame) -> DataFrame:
    """Drop files that the JVM can identify as WAV or FLAC, to avoid sending them to Python."""
    is_lossless = slice_bytes(F.col("content"), 0, 4).isin(b"RIFF", b"fLaC")
    return files.filter(~is_lossless) if has_inline_content(files) else files


def audit_lossy(
    files: DataFrame, key: str = "path", read: Callable = read_parts
) -> DataFrame:
    """Return a ``verdict`` for each readable MP3, Ogg or M4A file, identified by a unique ``key``.

    ``format``, ``sample_rate`` and ``frames`` match the header probe. The verdict is ``ok``,
    ``empty`` (no frames) or ``damaged``. Damaged files report their first ``fault`` and its
    ``fault_offset`` in bytes. Ties at the same offset are broken alphabetically:

    - ``bad_checksum``: an Ogg page or a CRC-protected MP3 block fails its checksum.
    - ``bad_index``: M4A index tables are inconsistent, or chunks overlap or lie outside the media.
    - ``bad_side_info``: an MP3 block declares more data than it and the bit reservoir can hold.
    - ``cut_off``: the file is truncated mid-unit, or is shorter than its index, VBR header or
      stream requires.
    - ``format_change``: the sample rate or channel count changes within an MP3 file.
    - ``lost_sync``: neither a unit nor a tag is found where the next unit should start.
    - ``out_of_order``: an Ogg page is missing, duplicated or reordered.

    Other files are omitted. For standalone files, pass their store's ``read`` function.
    """
    plan_ranges = partial(
        _plan_ranges, range_bytes=get_tuning_value(files.sparkSession, FILE_RANGE_BYTES)
    )
    units = _check_individual_units(
        read(files, [key], plan_ranges, _RANGE_SCHEMA, _iter_units, _UNIT_SCHEMA), key
    )
    first_finding = F.col("first")
    verdict = (
        F.when(first_finding.isNotNull(), DAMAGED)
        .when(F.col("frames") == 0, EMPTY)
        .otherwise(OK)
    )
    return (
        units.repartition(key)
        .withColumn("finding", F.coalesce("finding", _check_unit_sequence(key)))
        .groupBy(key, *_HEADER_COLUMNS)
        .agg(F.min("finding").alias("first"))
        .select(
            key,
            verdict.alias("verdict"),
            "format",
            "sample_rate",
            "frames",
            first_finding["fault"].alias("fault"),
            first_finding["offset"].alias("fault_offset"),
        )
    )
