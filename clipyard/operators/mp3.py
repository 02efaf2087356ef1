"""Column expressions that parse and validate the header and side information of MP3 blocks.

Few MP3 files have checksums, but every block declares the bit length of its sample data and how
much it uses of the *bit reservoir*, the space left unused by earlier blocks. Overwritten, dropped
or spliced blocks rarely keep these values consistent. Bit positions follow Layer III in
ISO/IEC 11172-3 and 13818-3.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.binary import read_uint_be, read_bit_field, slice_bytes

# Covers the header, the longest side information and the block count in a VBR header.
BLOCK_PREFIX_BYTES = 48

_HEADER_BYTES, _CRC_BYTES = 4, 2
_MOST_GRANULES, _MOST_VALUE_PAIRS = 4, 288
_VERSION_AND_RATE_BITS = 0x180C00
# Tags that identify the VBR header, a whole-file summary that encoders write to the first block.
_VBR_HEADER_TAGS = (b"Xing", b"Info")


def _is_mpeg1(header: Column) -> Column:
    return header.bitwiseAND(1 << 19) != 0


def _has_crc(header: Column) -> Column:
    return header.bitwiseAND(1 << 16) == 0


def _channel_count(header: Column) -> Column:
    return F.when(header.bitwiseAND(0xC0) == 0xC0, 1).otherwise(2)


def _side_info_offset(header: Column) -> Column:
    return _HEADER_BYTES + _CRC_BYTES * _has_crc(header).cast("int")


def _bit_reservoir_bytes(prefix: Column, header: Column) -> Column:
    first_two_bytes = read_uint_be(prefix, _side_info_offset(header), 2)
    return F.call_function(
        "shiftright", first_two_bytes, F.when(_is_mpeg1(header), 7).otherwise(8)
    )


def _crc16(data: Column) -> Column:
    """Compute the CRC-16 with polynomial ``x**16 + x**15 + x**2 + 1`` and initial value 0xFFFF."""
    remainders = [
        (byte << 1 ^ byte << 2 ^ byte.bit_count() % 2 * 0x8003) for byte in range(256)
    ]
    table = F.split(F.lit(",".join(map(str, remainders))), ",").cast("array<int>")

    def update_crc(crc: Column, offset: Column) -> Column:
        table_index = F.shiftright(crc, 8).bitwiseXOR(read_uint_be(data, offset, 1))
        return (crc % 256 * 256).bitwiseXOR(table[table_index])

    return F.aggregate(
        F.sequence(F.lit(0), F.length(data) - 1), F.lit(0xFFFF), update_crc
    )


def check_blocks(blocks: DataFrame) -> DataFrame:
    """Validate blocks given their ``length``, prefix (``opening``) and next prefix (``following``).

    Adds ``fails_crc`` and ``is_overfull`` for the current block, ``changes_format`` and
    ``borrows_too_much`` for the next block, and ``stated_frames`` from the VBR header. Each column
    is null where it does not apply.
    """
    prefix = F.col("opening")
    next_prefix = F.col("following")
    header = F.col("header")
    next_header = F.col("next_header")
    headers_df = blocks.withColumns(
        {
            "header": read_uint_be(prefix, 0, 4),
            "next_header": read_uint_be(next_prefix, 0, 4),
        }
    )

    is_mpeg1 = _is_mpeg1(header)
    channels = _channel_count(header)
    layout_df = headers_df.withColumns(
        {
            "side_start": _side_info_offset(header),
            "leading_bits": F.when(is_mpeg1, 16 + 2 * channels).otherwise(8 + channels),
            "n_granules": F.when(is_mpeg1, 2 * channels).otherwise(channels),
            "granule_bits": F.when(is_mpeg1, 59).otherwise(63),
        }
    )

    def granule_bit_offset(granule: Column | int) -> Column:
        return F.col("leading_bits") + F.col("granule_bits") * granule

    # Each channel's granule starts with a 12-bit data length and a 9-bit count of value pairs.
    side_start = F.col("side_start")
    n_granules = F.col("n_granules")
    granule_fields = [
        F.when(
            n_granules > n,
            read_bit_field(prefix, 8 * side_start + granule_bit_offset(n), 21),
        ).otherwise(0)
        for n in range(_MOST_GRANULES)
    ]
    side_info_df = layout_df.withColumns(
        {
            "granules": F.array(*granule_fields),
            "side_bytes": F.shiftright(granule_bit_offset(n_granules), 3),
        }
    )

    granules = [F.col("granules")[n] for n in range(_MOST_GRANULES)]
    side_bytes = F.col("side_bytes")
    spare_bits = F.col("spare_bits")
    available_bytes = (
        _bit_reservoir_bytes(prefix, header) + F.col("length") - side_start - side_bytes
    )
    used_bits = sum(F.shiftright(granule, 9) for granule in granules)
    max_pairs = F.greatest(*[granule % 512 for granule in granules])
    crc_input = F.concat(
        slice_bytes(prefix, 2, 2), slice_bytes(prefix, side_start, side_bytes)
    )
    parsed_df = side_info_df.withColumns(
        {
            "spare_bits": 8 * available_bytes - used_bits,
            "protected": F.when(_has_crc(header), crc_input),
        }
    )

    vbr_header = slice_bytes(prefix, _HEADER_BYTES + side_bytes, 12)
    has_block_count = slice_bytes(vbr_header, 0, 4).isin(*_VBR_HEADER_TAGS)
    has_block_count &= read_uint_be(vbr_header, 7, 1) % 2 == 1
    stated_frames = read_uint_be(vbr_header, 8, 4) * F.when(is_mpeg1, 1152).otherwise(
        576
    )
    changed_bits = header.bitwiseXOR(next_header).bitwiseAND(_VERSION_AND_RATE_BITS)
    changes_format = (changed_bits != 0) | (_channel_count(next_header) != channels)
    expected_crc = read_uint_be(prefix, _HEADER_BYTES, _CRC_BYTES)
    return parsed_df.select(
        *blocks.columns,
        (_crc16(F.col("protected")) != expected_crc).alias("fails_crc"),
        ((spare_bits < 0) | (max_pairs > _MOST_VALUE_PAIRS)).alias("is_overfull"),
        F.when(next_prefix.isNotNull(), changes_format).alias("changes_format"),
        (8 * _bit_reservoir_bytes(next_prefix, next_header) > spare_bits).alias(
            "borrows_too_much"
        ),
        F.when(has_block_count, stated_frames).alias("stated_frames"),
    )
