"""Detect corruption in FLAC files (RFC 9639) from their checksums, without decoding any samples.

A block (a "frame" in the RFC) has no length field, but it starts with a sync code and ends with a
CRC-16. The CRC is linear, so each byte contributes a term that depends only on its value and
offset, and the terms of consecutive valid blocks XOR to zero. Any byte range of a file can
therefore be scanned independently:

1. Python emits a *marker* per sync code in a range, with the XOR of the terms since the last marker.
2. A running XOR over a file's markers finds those at which all preceding blocks pass the CRC-16.
3. Column expressions parse the block header at those markers and validate its format and CRC-8.
4. Window functions chain the headers by block number; the chain is the valid part of the file.
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.formats.headers import read_header
from clipyard.runtime import FILE_RANGE_BYTES, get_tuning_value
from clipyard.sources.chunks import read_parts

OK = "ok"
EMPTY = "empty"
DAMAGED = "damaged"
UNDECODABLE = "undecodable"

# Generator polynomials for the block header CRC and the whole-block CRC.
_CRC8, _CRC16 = 0x107, 0x18005
# Period of the powers of x modulo the CRC-16 polynomial.
_CRC16_PERIOD = 32_767
_CRC16_BYTES = 2
_MAX_HEADER_BYTES = 16
_PIECE_BYTES = 8 * _CRC16_PERIOD

_RANGE_SCHEMA = (
    "start bigint, stop bigint, audio_start bigint, size_bytes bigint, sample_rate bigint, "
    "frames bigint"
)
_MARKER_SCHEMA = "offset bigint, terms int, opening array<int>"


def _multiply_by_x(remainder: int, polynomial: int) -> int:
    return min(remainder << 1, remainder << 1 ^ polynomial)


def _build_crc16_terms() -> np.ndarray:
    """Build a lookup table of ``b * x ** (-8 * offset)``, indexed by nibble, offset and value ``b``."""
    power_iter = accumulate(
        range(_CRC16_PERIOD - 1),
        lambda power, _: _multiply_by_x(power, _CRC16),
        initial=1,
    )
    powers = np.fromiter(power_iter, np.uint16)
    terms = np.zeros((2, _CRC16_PERIOD, 16), np.uint16)
    for bit in range(8):
        is_set = np.arange(16, dtype=np.uint16) >> bit % 4 & 1
        terms[bit // 4] ^= np.outer(
            powers[(bit - 8 * np.arange(_CRC16_PERIOD)) % _CRC16_PERIOD], is_set
        )
    return terms


def _crc8_table() -> Column:
    remainders = list(range(256))
    for _ in range(8):
        remainders = [_multiply_by_x(remainder, _CRC8) for remainder in remainders]
    return F.split(F.lit(",".join(map(str, remainders))), ",").cast("array<int>")


def _find_audio_start(data: bytes) -> int | None:
    """Return the offset just past the last metadata block, or ``None`` if metadata is truncated."""
    position, is_last = len(b"fLaC"), False
    while not is_last and position + 4 <= len(data):
        (metadata_header,) = struct.unpack(">I", data[position : position + 4])
        position = position + 4 + (metadata_header & 0xFFFFFF)
        is_last = metadata_header >> 31
    return position if is_last and position <= len(data) else None


def _plan_ranges(data: bytes, range_bytes: int) -> Iterator[tuple]:
    """Yield the byte ranges to scan. A file with no blocks yields one empty range at its end."""
    size = len(data)
    header = data[:4] == b"fLaC" and read_header(data, len(data))
    audio_start = _find_audio_start(data) if header else None
    header_fields = (header.sample_rate, header.frames) if header else (None, None)
    for start in range(audio_start or size, size, range_bytes) or [size]:
        yield start, min(start + range_bytes, size), audio_start, size, *header_fields


class _BlockScanner:
    """Scan byte ranges for sync codes. The CRC-16 lookup table is built lazily inside the task."""

    _by_half: np.ndarray | None = None

    def _terms(self, segment: np.ndarray, offset: int) -> np.ndarray:
        if self._by_half is None:
            self._by_half = _build_crc16_terms()
        row_offsets = np.arange(offset, offset + len(segment)) % _CRC16_PERIOD * 16
        low_table, high_table = self._by_half
        return low_table.take(row_offsets + (segment & 15)) ^ high_table.take(
            row_offsets + (segment >> 4)
        )

    def marks(self, data: bytes, start: int, stop: int, *_) -> Iterator[tuple]:
        """Yield a ``_MARKER_SCHEMA`` row per sync code, then one with null ``opening`` at ``stop``."""
        carry_xor = 0
        for offset in range(start, stop, _PIECE_BYTES):
            length = min(_PIECE_BYTES, stop - offset)
            buffer = np.frombuffer(
                data[offset : offset + length + _MAX_HEADER_BYTES], np.uint8
            )
            is_sync = (buffer[:-1] == 0xFF) & (buffer[1:] & 0xFE == 0xF8)
            prefix_xor = np.zeros(length + 1, np.uint16)
            np.bitwise_xor.accumulate(
                self._terms(buffer[:length], offset), out=prefix_xor[1:]
            )
            for sync_index in np.flatnonzero(is_sync[:length]).tolist():
                header_bytes = buffer[
                    sync_index : sync_index + _MAX_HEADER_BYTES
                ].tolist()
                yield offset + sync_index, carry_xor ^ int(
                    prefix_xor[sync_index]
                ), header_bytes
                carry_xor = int(prefix_xor[sync_index])
            carry_xor ^= int(prefix_xor[-1])
        yield stop, carry_xor, None


def _shift_left(value: int, n_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), n_bits)


def _with_block_header(markers_df: DataFrame) -> DataFrame:
    """Parse the header at each marker into ``block``, which is null if it is truncated or invalid."""

    def byte_at(index: Column | int) -> Column:
        return F.get("opening", index)

    def append_continuation_byte(acc: Column, byte: Column) -> Column:
        return F.when(byte.between(0x80, 0xBF), acc * 64 + byte % 64)

    size_code = F.shiftright(byte_at(2), 4)
    rate_code = byte_at(2) % 16
    channel_code = F.shiftright(byte_at(3), 4)
    depth_code = F.shiftright(byte_at(3), 1) % 8
    is_reserved = (
        (rate_code == 15)
        | (channel_code > 10)
        | (depth_code == 3)
        | (byte_at(3) % 2 == 1)
    )

    # The block number uses UTF-8-style encoding: the first byte's leading ones give its byte count.
    n_ones = F.col("n_ones")
    n_number_bytes = F.greatest("n_ones", F.lit(1))
    leading_bits = byte_at(4) % _shift_left(1, 7 - n_ones)
    number = F.aggregate(
        F.slice("opening", 6, n_number_bytes - 1),
        leading_bits,
        append_continuation_byte,
    )
    min_number = F.when(n_ones == 0, 0).when(n_ones == 2, 0x80)
    min_number = min_number.when(
        (n_ones > 2) & (byte_at(4) < 0xFF), _shift_left(1, 5 * n_ones - 4)
    )

    # An uncommon block size or sample rate is stored in one or two bytes after the block number.
    n_size_bytes = F.when(size_code.isin(6, 7), size_code - 5).otherwise(0)
    n_rate_bytes = F.when(rate_code == 12, 1).when(rate_code > 12, 2).otherwise(0)
    n_frames = (
        F.when(size_code == 1, 192)
        .when(size_code.between(2, 5), _shift_left(144, size_code))
        .when(size_code == 6, byte_at(4 + n_number_bytes) + 1)
        .when(
            size_code == 7,
            byte_at(4 + n_number_bytes) * 256 + byte_at(5 + n_number_bytes) + 1,
        )
        .when(size_code > 7, _shift_left(1, size_code))
    )
    parsed_df = markers_df.withColumn(
        "n_ones", 8 - F.length(F.bin(0xFF - byte_at(4)))
    ).withColumns(
        dict(
            number=number,
            n_frames=n_frames,
            length=5 + n_number_bytes + n_size_bytes + n_rate_bytes,
        )
    )

    length = F.col("length")
    number = F.col("number")
    n_frames = F.col("n_frames")
    crc_table = _crc8_table()
    header = F.slice("opening", 1, length)
    crc8 = F.aggregate(
        header, F.lit(0), lambda crc, byte: crc_table[crc.bitwiseXOR(byte)]
    )
    is_well_formed = ~is_reserved & (number >= min_number) & (n_frames < 65_536)
    # Fixed-size blocks are numbered sequentially, variable-size blocks by their first frame index.
    is_variable_size = byte_at(1) % 2 == 1
    block = F.struct(
        "offset",
        "number",
        "n_frames",
        is_variable_size.alias("counts_frames"),
        (number + F.when(is_variable_size, n_frames).otherwise(1)).alias("next_number"),
        (F.col("offset") + length + _CRC16_BYTES).alias("least_end"),
    )
    is_valid = (F.size(header) == length) & is_well_formed & (crc8 == 0)
    return parsed_df.select(*markers_df.columns, F.when(is_valid, block).alias("block"))


def _is_next_block(block: Column, prev_block: Column) -> Column:
    has_same_numbering = block["counts_frames"] == prev_block["counts_frames"]
    is_next = (block["number"] == prev_block["next_number"]) & (
        block["offset"] >= prev_block["least_end"]
    )
    return has_same_numbering & is_next


def find_block_boundaries(
    files: DataFrame, key: str, read: Callable = read_parts
) -> DataFrame:
    """Return a row per ``block`` whose preceding blocks pass the CRC-16, plus one per end of file.

    The end-of-file row has a null ``block``, and ``closes`` is true if the CRC-16 also passes
    there. ``in_step`` is true if the block and all preceding blocks are numbered in sequence.
    """
    plan_ranges = partial(
        _plan_ranges, range_bytes=get_tuning_value(files.sparkSession, FILE_RANGE_BYTES)
    )
    markers_df = read(
        files, [key], plan_ranges, _RANGE_SCHEMA, _BlockScanner().marks, _MARKER_SCHEMA
    )
    file_window = Window.partitionBy(key).orderBy("offset")
    block = F.col("block")
    is_eof = F.col("offset") == F.col("size_bytes")

    crc_checked_df = markers_df.withColumn(
        "closes", F.bit_xor("terms").over(file_window) == 0
    )
    candidates_df = _with_block_header(crc_checked_df.filter(F.col("closes") | is_eof))
    boundaries_df = candidates_df.filter(block.isNotNull() | is_eof)
    is_first = (block["offset"] == F.col("audio_start")) & (block["number"] == 0)
    is_expected = F.coalesce(
        is_first | _is_next_block(block, F.col("before")), F.lit(False)
    )
    return (
        boundaries_df.withColumn("before", F.lag(block).over(file_window))
        .withColumn("in_step", F.bool_and(is_expected).over(file_window))
        .drop("start", "stop", "terms", "opening", "before")
    )


def audit_flac(
    files: DataFrame, key: str = "path", read: Callable = read_parts
) -> DataFrame:
    """Return the ``verdict`` and valid block and frame counts for each file, by its unique ``key``.

    A block is valid if its header is in sequence and its CRC-16 passes at the end of the file or
    at the next in-sequence header. ``sound_blocks`` and ``sound_frames`` count up to the first
    invalid block. ``sample_rate`` and ``frames`` are the values declared in the file header.

    A file is ``undecodable`` if it is not FLAC; ``damaged`` if its metadata is truncated, bytes
    follow the valid blocks or its declared length differs; and ``empty`` if it has no blocks.
    For files stored outside a table, pass their store's ``read``.
    """
    block = F.col("block")
    in_sequence = F.col("in_step")
    is_eof = F.col("block").isNull()
    metadata_cols = ["audio_start", "size_bytes", "sample_rate", "frames"]
    initial_chain = F.struct(
        F.max(F.when(in_sequence, block)).alias("last"),
        F.count_if(in_sequence).alias("n_blocks"),
        F.sum(F.when(in_sequence, block["n_frames"]).otherwise(0)).alias("n_frames"),
    )

    def extend_chain(chain: Column, candidate: Column) -> Column:
        extended_chain = F.struct(
            candidate.alias("last"),
            (chain["n_blocks"] + 1).alias("n_blocks"),
            (chain["n_frames"] + candidate["n_frames"]).alias("n_frames"),
        )
        return F.when(
            _is_next_block(candidate, chain["last"]), extended_chain
        ).otherwise(chain)

    # An out-of-sequence header is treated as part of the preceding block. This only happens when
    # blocks were duplicated, dropped or reordered, and the expected header may still appear later.
    out_of_sequence_blocks = F.sort_array(F.collect_list(F.when(~in_sequence, block)))
    chains_df = (
        find_block_boundaries(files, key, read)
        .groupBy(key, *metadata_cols)
        .agg(
            F.aggregate(out_of_sequence_blocks, initial_chain, extend_chain).alias(
                "chain"
            ),
            F.bool_or(is_eof & F.col("closes")).alias("closes"),
        )
    )

    chain = F.col("chain")
    size = F.col("size_bytes")
    frames = F.col("frames")
    is_complete = F.coalesce(
        F.when(
            chain["n_blocks"] > 0,
            F.col("closes") & (size >= chain["last"]["least_end"]),
        ),
        size.eqNullSafe(F.col("audio_start")),
    )
    invalid_last_block = F.when(~is_complete, chain["last"])
    n_valid_blocks = chain["n_blocks"] - invalid_last_block.isNotNull().cast("int")
    n_valid_frames = chain["n_frames"] - F.coalesce(
        invalid_last_block["n_frames"], F.lit(0)
    )
    verdict = (
        F.when(frames.isNull(), UNDECODABLE)
        .when(~is_complete | ((frames != 0) & (frames != n_valid_frames)), DAMAGED)
        .when(n_valid_blocks == 0, EMPTY)
        .otherwise(OK)
    )
    return chains_df.select(
        key,
        verdict.alias("verdict"),
        "sample_rate",
        "frames",
        n_valid_blocks.alias("sound_blocks"),
        n_valid_frames.alias("sound_frames"),
    )
