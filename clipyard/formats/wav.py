"""Read and write uncompressed RIFF/WAVE audio."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CANONICAL_HEADER_BYTES = 44
PCM16_SCALE = 32768

_PCM, _FLOAT, _EXTENSIBLE = 1, 3, 0xFFFE
_SUPPORTED_ENCODINGS = {(_PCM, 8), (_PCM, 16), (_PCM, 24), (_PCM, 32), (_FLOAT, 32)}
_SAMPLES_AT_ONCE = 1 << 20


class WavLayout(NamedTuple):
    encoding: int
    bits: int
    sample_rate: int
    channels: int
    start: int
    frames: int


def layout(data: bytes, size: int) -> WavLayout | None:
    """Parse the sample format and data offset of a ``size``-byte file that starts with ``data``.

    The frame count is capped at the bytes actually present, even if the header declares more.
    """
    if data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        return None
    position, frame_bytes = 12, 0
    while position + 8 <= len(data):
        chunk_id, length = struct.unpack("<4sI", data[position : position + 8])
        body_start = position + 8
        if chunk_id == b"fmt " and not frame_bytes:
            if length < 16 or body_start + length > len(data):
                return None
            encoding, channels, rate, bits = struct.unpack(
                "<HHI6xH", data[body_start : body_start + 16]
            )
            if encoding == _EXTENSIBLE and length >= 26:
                (encoding,) = struct.unpack(
                    "<H", data[body_start + 24 : body_start + 26]
                )
            if (encoding, bits) not in _SUPPORTED_ENCODINGS or not rate or not channels:
                return None
            frame_bytes = channels * bits // 8
        elif chunk_id == b"data" and frame_bytes:
            frames = min(length, size - body_start) // frame_bytes
            return WavLayout(encoding, bits, rate, channels, body_start, frames)
        position = body_start + length + length % 2
    return None


def _decode_samples(stored: np.ndarray, wav_layout: WavLayout) -> np.ndarray:
    if wav_layout.encoding == _FLOAT:
        return stored.view("<f4")
    if wav_layout.bits == 8:
        return stored / 128 - 1
    if wav_layout.bits == 24:
        padded = np.zeros((len(stored) // 3, 4), np.uint8)
        padded[:, 1:] = stored.reshape(-1, 3)
        return padded.view("<i4") / 2**31
    return stored.view(f"<i{wav_layout.bits // 8}") / 2 ** (wav_layout.bits - 1)


def decode(data: bytes, wav_layout: WavLayout | None = None) -> Iterator[np.ndarray]:
    """Decode a valid WAV into float32 chunks, downmixed to mono, with full scale at 1.

    Pass ``wav_layout`` to decode a specific range of frames.
    """
    wav_layout = wav_layout or layout(data, len(data))
    frame_bytes = wav_layout.channels * wav_layout.bits // 8
    end = wav_layout.start + wav_layout.frames * frame_bytes
    chunk_bytes = _SAMPLES_AT_ONCE // wav_layout.channels * frame_bytes
    for start in range(wav_layout.start, end, chunk_bytes):
        raw_bytes = np.frombuffer(data[start : min(start + chunk_bytes, end)], np.uint8)
        frames = _decode_samples(raw_bytes, wav_layout).reshape(-1, wav_layout.channels)
        if wav_layout.channels > 1:
            frames = (
                frames.sum(axis=1, dtype=np.float64, keepdims=True)
                / wav_layout.channels
            )
        yield frames[:, 0].astype(np.float32)


def scale_to_pcm16(samples: np.ndarray) -> np.ndarray:
    """Scale samples to the 16-bit range and round half to even, without clipping.

    The scale is a power of two, so scaling is exact in float32. Overflow is ignored because those
    values are clipped later.
    """
    with np.errstate(over="ignore"):
        scaled = samples * np.float32(PCM16_SCALE)
    return np.rint(scaled, out=scaled)


def to_pcm16(scaled: np.ndarray) -> np.ndarray:
    pcm = np.empty(len(scaled), "<i2")
    return np.clip(scaled, -PCM16_SCALE, PCM16_SCALE - 1, out=pcm, casting="unsafe")


def encode(pcm: np.ndarray, sample_rate: int) -> bytes:
    """Encode samples as a mono 16-bit WAV with the canonical 44-byte header."""
    riff = struct.pack(
        "<4sI4s", b"RIFF", CANONICAL_HEADER_BYTES - 8 + pcm.nbytes, b"WAVE"
    )
    fmt = struct.pack(
        "<4sIHHIIHH", b"fmt ", 16, _PCM, 1, sample_rate, 2 * sample_rate, 2, 16
    )
    return riff + fmt + struct.pack("<4sI", b"data", pcm.nbytes) + pcm.tobytes()
