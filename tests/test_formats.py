"""Tests for audio header parsing and WAV encoding and decoding, using synthetic files with known properties."""

import io
import struct
import wave

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipyard.formats import headers, wav
from clipyard.formats.headers import LazyFileBytes, read_header
from tests import builders as make
from tests.builders import make_riff_chunk, make_mp4_track

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

FLAC = make.make_flac_stub(3)
VALID_HEADER_CASES = {
    make.make_wav(): ("wav", 16000, 1, 8),
    make.make_wav(b""): ("wav", 16000, 1, 0),
    make.make_wav(bytes(40), channels=2)[:-5]: ("wav", 16000, 2, 8),
    make.make_wav(
        bytes(9), bits=24, extensible=True, after=make_riff_chunk(b"LIST", b"x")
    ): ("wav", 16000, 1, 3),
    make.make_wav(before=make_riff_chunk(b"data", b"too early")): ("wav", 16000, 1, 8),
    make.MPEG2_BLOCK * 3 + b"TAG": ("mp3", 16000, 1, 1728),
    make.ID3_TAG + make.MPEG1_PADDED_BLOCK + make.MPEG1_BLOCK: ("mp3", 44100, 2, 2304),
    (make.MPEG1_BLOCK * 2)[:-1]: ("mp3", 44100, 2, 1152),
    FLAC: ("flac", 8000, 1, 3),
    FLAC[:42]: ("flac", 8000, 1, 3),
    make.make_ogg(): ("ogg", 22050, 2, 900),
    make.make_ogg()[:-1]: ("ogg", 22050, 2, 500),
    make.make_ogg(positions=(70, -1)): ("ogg", 22050, 2, 70),
    make.make_m4a(): ("m4a", 48000, 2, 2048),
    make.make_m4a(
        make_mp4_track(b"vide", 90000), make_mp4_track(frames=2**40, wide=True)
    ): ("m4a", 48000, 2, 2**40),
}
INVALID_HEADER_CASES = [
    b"",
    bytes(100),
    b"<html>made-up error page</html>",
    make.make_wav()[:40],
    make.make_wav(rate=0),
    make.make_wav(channels=0),
    make.make_wav(bits=12),
    make.make_wav(tag=3),
    make.make_wav(tag=6, bits=8),
    make.ID3_TAG,
    make.MPEG1_BLOCK[:-1],
    b"\xff\xfd" + make.MPEG1_BLOCK[2:],
    FLAC[:41],
    make.make_ogg()[:57],
    make.make_ogg().replace(b"vorbis", b"theora"),
    make.make_m4a()[:-1],
    make.make_m4a(make_mp4_track(b"vide")),
    make.make_m4a(make_mp4_track(frames=2**64 - 1, wide=True)),
]


def parse_header(content: bytes):
    return read_header(content, len(content))


def decode_samples(content: bytes) -> list[float]:
    return [sample for batch in wav.decode(content) for sample in batch.tolist()]


def test_parses_valid_headers():
    assert [parse_header(content) for content in VALID_HEADER_CASES] == list(
        VALID_HEADER_CASES.values()
    )


def test_returns_none_for_invalid_headers():
    assert [parse_header(content) for content in INVALID_HEADER_CASES] == [None] * len(
        INVALID_HEADER_CASES
    )


@settings(deterministic_settings, max_examples=1500)
@given(st.sampled_from(list(VALID_HEADER_CASES)), st.data())
def test_probing_and_decoding_never_raise_on_corrupt_input(content, data):
    corrupted = bytearray(content)
    for _ in range(data.draw(st.integers(0, 4))):
        corrupted[data.draw(st.integers(0, len(content) - 1))] = data.draw(
            st.integers(0, 255)
        )
    corrupted = bytes(corrupted[: data.draw(st.none() | st.integers(0, len(content)))])
    header = parse_header(corrupted)
    assert parse_header(LazyFileBytes(io.BytesIO(corrupted), len(corrupted))) == header
    if header and header.format == "wav":
        assert len(decode_samples(corrupted)) == header.frames


@pytest.mark.parametrize("page_bytes", [1, 7, 50])
def test_lazy_file_probes_and_decodes_like_in_memory_bytes(monkeypatch, page_bytes):
    monkeypatch.setattr(headers, "_PAGE_BYTES", page_bytes)
    monkeypatch.setattr(wav, "_SAMPLES_AT_ONCE", 4)
    for content, header in VALID_HEADER_CASES.items():
        assert parse_header(LazyFileBytes(io.BytesIO(content), len(content))) == header
    long_wav = make.make_wav(np.arange(1_000, dtype="<i2").tobytes())
    file = io.BytesIO(long_wav)
    assert (
        parse_header(LazyFileBytes(file, len(long_wav))).frames == 1_000
        and file.tell() < 100
    )
    assert decode_samples(LazyFileBytes(file, len(long_wav))) == [
        n / 32768 for n in range(1_000)
    ]


def test_decodes_every_wav_encoding_to_unit_scale():
    assert decode_samples(make.make_wav(bytes([0, 128, 192]), bits=8)) == [-1, 0, 0.5]
    assert decode_samples(
        make.make_wav(struct.pack("<2h", -32768, 16384), channels=2)
    ) == [-0.25]
    assert decode_samples(make.make_wav(bytes.fromhex("000080 ffffff"), bits=24)) == [
        -1,
        -(2**-23),
    ]
    assert decode_samples(make.make_wav(struct.pack("<i", 2**30), bits=32)) == [0.5]
    assert decode_samples(
        make.make_wav(struct.pack("<f", -3), bits=32, tag=3, extensible=True)
    ) == [-3]


@deterministic_settings
@given(st.lists(st.floats(-1, 32767 / 32768, width=32)))
def test_pcm16_round_trip_error_is_at_most_half_a_quantization_step(samples):
    content = wav.encode(
        wav.to_pcm16(wav.scale_to_pcm16(np.array(samples, np.float32))), 16000
    )
    assert wave.open(io.BytesIO(content)).getparams()[:4] == (1, 2, 16000, len(samples))
    assert decode_samples(content) == pytest.approx(samples, rel=0, abs=1 / 65536)
