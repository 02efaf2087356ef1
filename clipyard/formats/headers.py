"""Read sample rate, channel count and length from an audio container without decoding it."""

import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from clipyard.formats import wav

HEADER_SCHEMA = "format string, sample_rate bigint, channels int, frames bigint"
NULL_HEADER = (None, None, None, None)
FLAC_HEADER_BYTES = 42

_PAGE_BYTES = 64 << 10

# MPEG-1 and MPEG-2 Layer III parameters, keyed by the version bits of a frame header: samples per
# frame, sample rates in Hz and bit rates in kbit/s (ISO/IEC 11172-3 and 13818-3).
_MPEG1_BIT_RATES = (32, 40, 48, 56, 64, 80, 96, 112, 128, 160, 192, 224, 256, 320)
_MPEG2_BIT_RATES = (8, 16, 24, 32, 40, 48, 56, 64, 80, 96, 112, 128, 144, 160)
_MPEG_VERSIONS = {
    3: (1152, (44100, 48000, 32000), _MPEG1_BIT_RATES),
    2: (576, (22050, 24000, 16000), _MPEG2_BIT_RATES),
}


class AudioHeader(NamedTuple):
    format: str
    sample_rate: int
    channels: int
    frames: int


class LazyFileBytes:
    """Wraps an open file so that it can be sliced like bytes, reading pages on demand."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._start, self._page = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if start < self._start or stop > self._start + len(self._page):
            # Seeking backwards in a compressed stream restarts decompression, so reuse the overlap.
            overlap = self._page[start - self._start :] if start >= self._start else b""
            self._file.seek(start + len(overlap))
            self._start, self._page = start, overlap + self._file.read(
                max(stop - start, _PAGE_BYTES)
            )
        return self._page[start - self._start : stop - self._start]


def read_header(data: bytes | LazyFileBytes, size: int) -> AudioHeader | None:
    """Parse the header of a file of ``size`` bytes, or return None if it is not readable audio.

    The format is detected from the content, never the file name. ``data`` must be the whole file,
    except for WAV and FLAC, where the header alone is enough.
    """
    try:
        if data[:4] == b"RIFF":
            wav_layout = wav.layout(data, size)
            header = wav_layout and AudioHeader(
                "wav", wav_layout.sample_rate, wav_layout.channels, wav_layout.frames
            )
        elif data[:4] == b"fLaC":
            header = _parse_flac_header(data)
        elif data[:4] == b"OggS":
            header = _parse_ogg_header(data)
        elif data[4:8] == b"ftyp":
            header = _parse_m4a_header(data)
        else:
            header = _parse_mp3_header(data)
    except struct.error:
        return None
    if header and header.sample_rate and header.channels and header.frames < 2**63:
        return header
    return None


def _parse_flac_header(data: bytes) -> AudioHeader | None:
    block_header, packed = struct.unpack(">I10xQ16x", data[4:FLAC_HEADER_BYTES])
    if block_header & 0x7FFFFFFF != FLAC_HEADER_BYTES - 8:
        return None
    return AudioHeader(
        "flac", packed >> 44, (packed >> 41 & 7) + 1, packed & (2**36 - 1)
    )


def iter_ogg_pages(data: bytes, position: int = 0) -> Iterator[tuple[int, int, int]]:
    """Yield ``(granule position, body start, body end)`` for each complete Ogg page."""
    while data[position : position + 4] == b"OggS" and position + 27 <= len(data):
        granule, n_segments = struct.unpack(
            "<q12xB", data[position + 6 : position + 27]
        )
        body_start = position + 27 + n_segments
        position = body_start + sum(data[body_start - n_segments : body_start])
        if position <= len(data):
            yield granule, body_start, position


def _parse_ogg_header(data: bytes) -> AudioHeader | None:
    pages = iter_ogg_pages(data)
    frames, start, end = next(pages, (0, 0, 0))
    signature, channels, rate = struct.unpack_from("<7s4xBI", data[start:end])
    if signature != b"\x01vorbis":
        return None
    for granule, _, _ in pages:
        # The granule position is -1 if no packet ends on the page.
        if granule >= 0:
            frames = granule
    return AudioHeader("ogg", rate, channels, max(frames, 0))


def iter_mp4_boxes(
    data: bytes, position: int, end: int, *box_path: bytes | None
) -> Iterator[tuple[int, int]]:
    """Yield the body range of each complete MP4 box at ``box_path``; None matches any box type."""
    while position + 8 <= end:
        length, box_type = struct.unpack(">I4s", data[position : position + 8])
        body_start = position + 8
        if length == 1:
            (length,) = struct.unpack(">Q", data[body_start : body_start + 8])
            body_start += 8
        position = position + length if length else end
        if not body_start <= position <= end:
            return
        if box_path[0] in (box_type, None):
            yield from (
                iter_mp4_boxes(data, body_start, position, *box_path[1:])
                if box_path[1:]
                else [(body_start, position)]
            )


def _read_box_prefix(
    data: bytes, mdia_range: tuple[int, int], *box_path: bytes
) -> bytes:
    start, end = next(iter_mp4_boxes(data, *mdia_range, *box_path), (0, 0))
    return data[start : min(start + 64, end)]


def find_audio_track(data: bytes) -> tuple[int, int] | None:
    """Return the body range of the ``mdia`` box of an MP4 file's first audio track, if any."""
    tracks = iter_mp4_boxes(data, 0, len(data), b"moov", b"trak", b"mdia")
    return next(
        (
            track
            for track in tracks
            if _read_box_prefix(data, track, b"hdlr")[8:12] == b"soun"
        ),
        None,
    )


def _parse_m4a_header(data: bytes) -> AudioHeader | None:
    if not (mdia_range := find_audio_track(data)):
        return None
    mdhd = _read_box_prefix(data, mdia_range, b"mdhd")
    rate, frames = struct.unpack_from(">20xIQ" if mdhd[:1] == b"\1" else ">12xII", mdhd)
    (channels,) = struct.unpack_from(
        ">32xH", _read_box_prefix(data, mdia_range, b"minf", b"stbl", b"stsd")
    )
    return AudioHeader("m4a", rate, channels, frames)


def _parse_mp3_frame_header(prefix: bytes) -> tuple[int, int, int] | None:
    """Parse an MP3 frame's first three bytes into ``(byte length, sample count, sample rate)``."""
    sync, format_byte, rate_byte = prefix
    version = format_byte >> 3 & 3
    bit_rate_index = rate_byte >> 4
    sample_rate_index = rate_byte >> 2 & 3
    is_layer_three = (
        sync == 0xFF and format_byte & 0xE6 == 0xE2 and version in _MPEG_VERSIONS
    )
    if not is_layer_three or bit_rate_index in (0, 15) or sample_rate_index == 3:
        return None
    n_samples, sample_rates, bit_rates = _MPEG_VERSIONS[version]
    rate = sample_rates[sample_rate_index]
    return (
        n_samples * 125 * bit_rates[bit_rate_index - 1] // rate + (rate_byte >> 1 & 1),
        n_samples,
        rate,
    )


def _id3_tag_size(data: bytes) -> int:
    if data[:3] != b"ID3":
        return 0
    flags, *size_bytes = struct.unpack("5B", data[5:10])
    length = sum(
        (byte & 0x7F) << shift for byte, shift in zip(size_bytes, (21, 14, 7, 0))
    )
    return 10 + length + (10 if flags & 0x10 else 0)


def iter_mp3_frames(
    data: bytes, position: int = 0
) -> Iterator[tuple[int, tuple[int, int, int]]]:
    """Yield the offset and parsed header of each consecutive complete MP3 frame.

    The parsed header is ``(byte length, sample count, sample rate)``.
    """
    position = position or _id3_tag_size(data)
    header_cache = {}
    while position + 4 <= len(data):
        prefix = data[position : position + 3]
        header = header_cache.get(prefix) or header_cache.setdefault(
            prefix, _parse_mp3_frame_header(prefix)
        )
        if not header or position + header[0] > len(data):
            break
        yield position, header
        position += header[0]


def _parse_mp3_header(data: bytes) -> AudioHeader | None:
    """Parse MP3 metadata, scanning every frame for an exact length since the bit rate may vary."""
    start = _id3_tag_size(data)
    first_header = data[start : start + 4]
    n_samples = sum(header[1] for _, header in iter_mp3_frames(data, start))
    if not n_samples:
        return None
    return AudioHeader(
        "mp3",
        _parse_mp3_frame_header(first_header[:3])[2],
        1 if first_header[3] >> 6 == 3 else 2,
        n_samples,
    )
