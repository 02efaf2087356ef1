"""Pure Python reference helpers for naming, path handling and file parsing."""

import csv
import hashlib
import io
import posixpath
import struct
import unicodedata
import zipfile
from collections import defaultdict, namedtuple
from functools import cache
from itertools import groupby

import numpy as np

Audio = namedtuple(
    "Audio", "format rate channels frames bits is_float data", defaults=[None] * 3
)
AUDIO_EXTENSIONS = (".mp3", ".wav", ".m4a", ".flac", ".ogg")
MANIFEST_COLUMNS = [
    "clip_id",
    "path",
    "reciter",
    "surah",
    "ayah",
    "duration_s",
    "sample_rate",
]


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def find_matching_runs(text: str, predicate) -> list[str]:
    return ["".join(run) for is_match, run in groupby(text, predicate) if is_match]


@cache
def slug(name: str | None) -> str:
    ascii_chars = [
        char.lower()
        for char in unicodedata.normalize("NFKD", name or "")
        if char.isascii()
    ]
    return "_".join(find_matching_runs(ascii_chars, str.isalnum)) or "unknown"


def shuffle_key(seed: int, row_id: int) -> str:
    return hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()


def sha1(data: bytes) -> str:
    return hashlib.sha1(data).hexdigest()


def resolve(path: str | None, base_dir: str = "/srv/lab") -> str | None:
    if path is None:
        return None
    return posixpath.normpath("/" + posixpath.join(base_dir, path).lstrip("/"))


def to_portable_path(path: str | None, base_dir: str = "/srv/lab") -> str | None:
    return path and ("." if path == base_dir else path.removeprefix(base_dir + "/"))


def has_audio_extension(path: str) -> bool:
    return posixpath.basename(path)[1:].lower().endswith(AUDIO_EXTENSIONS)


def is_audio_name(path: str) -> bool:
    name = posixpath.basename(path)
    return name.lower().endswith(AUDIO_EXTENSIONS) and not name.startswith(".")


def is_within_tolerance(declared: float | None, measured: float) -> bool:
    return declared is not None and abs(declared - measured) <= 0.01 * measured


@cache
def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [(info.filename, archive.read(info)) for info in archive.infolist()]
    except Exception:
        return None
    files = {}
    for name, data in entries:
        safe_path = "/".join(
            part for part in name.split("/") if part.strip(".") or len(part) > 2
        )
        if safe_path and name[-1] != "/":
            files[safe_path] = data
    return files


def parse_csv_lines(text: str) -> list[list[str]]:
    """Parse CSV text, masking bare CRs because the ``csv`` module treats them as line endings."""
    masked_text = (
        text.removeprefix("\ufeff").replace("\r", "\x01").replace("\x01\n", "\r\n")
    )
    csv.field_size_limit(2**30)
    lines = csv.reader(io.StringIO(masked_text, newline=""))
    return [[field.replace("\x01", "\r") for field in line] for line in lines if line]


def _read_uint_le(data: bytes) -> int:
    return int.from_bytes(data, "little")


def _read_uint_be(data: bytes) -> int:
    return int.from_bytes(data, "big")


def _parse_wav(data: bytes) -> Audio | None:
    stream, fmt = io.BytesIO(data[12:]), None
    while len(header := stream.read(8)) == 8:
        size = _read_uint_le(header[4:])
        body = stream.read(size)
        stream.read(size % 2)
        if header[:4] == b"fmt " and fmt is None and len(body) == size >= 16:
            fmt = body
        elif header[:4] == b"data" and fmt:
            format_tag = (
                _read_uint_le(fmt[24:26])
                if fmt[:2] == b"\xfe\xff"
                else _read_uint_le(fmt[:2])
            )
            channels = _read_uint_le(fmt[2:4])
            bits = _read_uint_le(fmt[14:16])
            if not channels or bits not in {1: (8, 16, 24, 32), 3: (32,)}.get(
                format_tag, ()
            ):
                return None
            frames = len(body) * 8 // bits // channels
            return Audio(
                "wav",
                _read_uint_le(fmt[4:8]),
                channels,
                frames,
                bits,
                format_tag == 3,
                body,
            )
    return None


def _parse_mp3(data: bytes) -> Audio | None:
    if data[:3] == b"ID3" and len(data) >= 10:
        size = int("".join(f"{byte & 127:07b}" for byte in data[6:10]), 2)
        data = data[size + (20 if data[5] & 16 else 10) :]
    blocks = []
    while len(data) >= 4:
        bits = f"{_read_uint_be(data[:4]):032b}"
        bitrate_index = int(bits[16:20], 2)
        rate_index = int(bits[20:22], 2)
        if (
            bits[:12] != "1" * 12
            or bits[13:15] != "01"
            or bitrate_index in (0, 15)
            or rate_index == 3
        ):
            break
        if bits[12] == "1":
            bitrate_kbps = (32 + 8 * ((bitrate_index - 1) % 4)) * 2 ** (
                (bitrate_index - 1) // 4
            )
            rate = [44100, 48000, 32000][rate_index]
            frames = 1152
        else:
            bitrate_kbps = (
                8 * bitrate_index if bitrate_index <= 8 else 16 * (bitrate_index - 4)
            )
            rate = [22050, 24000, 16000][rate_index]
            frames = 576
        size = frames // 8 * bitrate_kbps * 1000 // rate + int(bits[22])
        if size > len(data):
            break
        blocks.append(Audio("mp3", rate, 1 if bits[24:26] == "11" else 2, frames))
        data = data[size:]
    return (
        blocks[0]._replace(frames=sum(block.frames for block in blocks))
        if blocks
        else None
    )


def _parse_flac(data: bytes) -> Audio | None:
    if len(data) < 42 or data[4] & 127:
        return None
    bits = f"{_read_uint_be(data[18:26]):064b}"
    return Audio("flac", int(bits[:20], 2), int(bits[20:23], 2) + 1, int(bits[28:], 2))


def _parse_ogg(data: bytes) -> Audio | None:
    pages = []
    while data[:4] == b"OggS" and len(data) > 26:
        start = 27 + data[26]
        end = start + sum(data[27:start])
        if end > len(data):
            break
        pages.append((_read_uint_le(data[6:14]), data[start:end]))
        data = data[end:]
    if not pages or not pages[0][1].startswith(b"\x01vorbis"):
        return None
    granule_positions = [position for position, _ in pages if position < 2**63]
    return Audio(
        "ogg",
        _read_uint_le(pages[0][1][12:16]),
        _read_uint_le(pages[0][1][11:12]),
        granule_positions[-1],
    )


def _parse_boxes(data: bytes) -> list[tuple[bytes, bytes]]:
    size = _read_uint_be(data[:4]) or len(data)
    start = 8
    if size == 1:
        size, start = _read_uint_be(data[8:16]), 16
    if not start <= size <= len(data):
        return []
    return [(data[4:8], data[start:size]), *_parse_boxes(data[size:])]


def _parse_m4a(data: bytes) -> Audio | None:
    for box_type, track in _parse_boxes(dict(_parse_boxes(data)).get(b"moov", b"")):
        media = (
            dict(_parse_boxes(dict(_parse_boxes(track)).get(b"mdia", b"")))
            if box_type == b"trak"
            else {}
        )
        if b"soun" in media.get(b"hdlr", b""):
            media_header = media[b"mdhd"]
            rate = media_header[12:16]
            frames = media_header[16:20]
            if media_header[0]:
                rate = media_header[20:24]
                frames = media_header[24:32]
            entries = dict(_parse_boxes(dict(_parse_boxes(media[b"minf"]))[b"stbl"]))[
                b"stsd"
            ]
            return Audio(
                "m4a",
                _read_uint_be(rate),
                _read_uint_be(_parse_boxes(entries[8:])[0][1][16:18]),
                _read_uint_be(frames),
            )
    return None


@cache
def parse_audio(data: bytes) -> Audio | None:
    if data[:4] + data[8:12] == b"RIFFWAVE":
        audio = _parse_wav(data)
    elif data[4:8] == b"ftyp":
        audio = _parse_m4a(data)
    else:
        audio = {b"fLaC": _parse_flac, b"OggS": _parse_ogg}.get(data[:4], _parse_mp3)(
            data
        )
    return audio if audio and audio.rate and audio.channels else None


def decode_mono_samples(audio: Audio) -> list[float]:
    sample_width = audio.bits // 8

    def decode_sample(index: int) -> float:
        raw = audio.data[index * sample_width : (index + 1) * sample_width]
        if audio.is_float:
            return struct.unpack("<f", raw)[0]
        pcm_value = (
            raw[0] - 128
            if sample_width == 1
            else int.from_bytes(raw, "little", signed=True)
        )
        return pcm_value / 2 ** (audio.bits - 1)

    n = audio.channels
    means = [
        sum(decode_sample(frame * n + c) for c in range(n)) / n
        for frame in range(audio.frames)
    ]
    return [float(np.float32(mean)) for mean in means]
