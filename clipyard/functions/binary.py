"""Read unsigned integers from binary columns. Offsets are zero-based and bits are MSB first."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def slice_bytes(data: Column, offset: Column | int, length: Column | int) -> Column:
    return F.substring(data, offset + 1, length)


def read_uint_be(data: Column, offset: Column | int, length: int) -> Column:
    """Read a big-endian unsigned integer of up to seven bytes."""
    return F.conv(F.hex(slice_bytes(data, offset, length)), 16, 10).cast("long")


def read_uint_le(data: Column, offset: int, length: int) -> Column:
    big_endian_bytes = [
        slice_bytes(data, offset + i, 1) for i in reversed(range(length))
    ]
    return read_uint_be(F.concat(*big_endian_bytes), 0, length)


def read_bit_field(data: Column, bit_offset: Column, n_bits: int) -> Column:
    """Read an unsigned field of up to 25 bits, which need not be byte-aligned."""
    word = read_uint_be(data, F.shiftright(bit_offset, 3), 4)
    return F.call_function("shiftright", word, 32 - n_bits - bit_offset % 8) % (
        1 << n_bits
    )
