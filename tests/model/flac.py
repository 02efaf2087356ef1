"""Reference model for the FLAC audit that scans each file byte by byte."""

from tests.builders import crc
from tests.model.basics import parse_audio

COMMON_BLOCK_SIZES = {1: 192, 2: 576, 3: 1152, 4: 2304, 5: 4608} | {
    n: 2**n for n in range(8, 16)
}


def _encode_block_number(number: int) -> bytes:
    if number < 128:
        return bytes([number])
    n_bytes = next(n for n in range(2, 8) if number < 2 ** (5 * n + 1))
    digits = [number >> 6 * position & 63 for position in reversed(range(n_bytes))]
    return bytes(
        [256 - 2 ** (8 - n_bytes) + digits[0], *[128 + digit for digit in digits[1:]]]
    )


def _parse_expected_header(
    data: bytes, sync_code: bytes, number: int
) -> tuple[int, int] | None:
    """Parse the header at the start of ``data`` and return (header length, block size).

    Return None unless the header is valid and has the expected sync code and number.
    """
    if data[:2] != sync_code or not data[4:].startswith(_encode_block_number(number)):
        return None
    (size_code, rate_code), (channel_code, depth_code) = divmod(data[2], 16), divmod(
        data[3], 16
    )
    if (
        size_code == 0
        or rate_code == 15
        or channel_code > 10
        or depth_code == 6
        or depth_code % 2
    ):
        return None
    start = 4 + len(_encode_block_number(number))
    end = start + {6: 1, 7: 2}.get(size_code, 0)
    block_size = COMMON_BLOCK_SIZES.get(size_code, int.from_bytes(data[start:end]) + 1)
    end += {12: 1, 13: 2, 14: 2}.get(rate_code, 0)
    is_valid = (
        data[end : end + 1] == bytes([crc(data[:end], 0x107)]) and block_size < 65536
    )
    return (end + 1, block_size) if is_valid else None


def sound_blocks(data: bytes) -> tuple[list[int], bool]:
    """Return the sizes of the leading valid blocks and whether they reach the end of the file."""
    start, is_last_metadata = 4, False
    while not is_last_metadata:
        if start + 4 > len(data):
            return [], False
        is_last_metadata = data[start] > 127
        start = start + 4 + int.from_bytes(data[start + 1 : start + 4])
    block_sizes = []
    sync_code = data[start : start + 2]
    header = sync_code in (b"\xff\xf8", b"\xff\xf9") and _parse_expected_header(
        data[start:], sync_code, 0
    )
    while header:
        (header_length, block_size), remainder = header, 0
        next_number = (
            len(block_sizes) + 1
            if sync_code == b"\xff\xf8"
            else sum(block_sizes) + block_size
        )
        for end in range(start + 1, len(data) + 1):
            remainder = crc(data[end - 1 : end], 0x18005, remainder)
            if remainder == 0 and end >= start + header_length + 2:
                header = _parse_expected_header(
                    data[end : end + 16], sync_code, next_number
                )
                if header or end == len(data):
                    break
        else:
            break
        block_sizes.append(block_size)
        start = end
    return block_sizes, start == len(data)


def audit_content(content: bytes) -> tuple:
    audio = parse_audio(content)
    if not audio or audio.format != "flac":
        return "undecodable", None, None, 0, 0
    block_sizes, reached_eof = sound_blocks(content)
    is_valid = reached_eof and audio.frames in (0, sum(block_sizes))
    status = "damaged" if not is_valid else "ok" if block_sizes else "empty"
    return status, audio.rate, audio.frames, len(block_sizes), sum(block_sizes)


def audit_flac_files(tables, settings):
    return [
        (file["file_id"], *audit_content(file["content"]))
        for file in tables["flac_files"]
    ]
