"""Builders for synthetic audio files, archives and table rows used in tests."""

import io
import struct
import warnings
import zipfile
from datetime import UTC, datetime, timedelta

START = datetime(2025, 4, 5, 11, 30, tzinfo=UTC)


def make_riff_chunk(chunk_id: bytes, body: bytes) -> bytes:
    return chunk_id + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)


def make_wav(
    data: bytes = b"\1\0" * 8,
    rate: int = 16000,
    channels: int = 1,
    bits: int = 16,
    tag: int = 1,
    extensible: bool = False,
    before: bytes = b"",
    after: bytes = b"",
) -> bytes:
    block_align = channels * bits // 8
    format_tag = 0xFFFE if extensible else tag
    fmt = struct.pack(
        "<HHIIHH", format_tag, channels, rate, rate * block_align, block_align, bits
    )
    if extensible:
        fmt += struct.pack("<HHIH14x", 22, bits, 0, tag)
    return make_riff_chunk(
        b"RIFF",
        b"WAVE"
        + before
        + make_riff_chunk(b"fmt ", fmt)
        + make_riff_chunk(b"data", data)
        + after,
    )


# Silent Layer III blocks: 128 kbit/s stereo at 44.1 kHz without and with padding, and 8 kbit/s
# mono at 16 kHz.
MPEG1_BLOCK = bytes.fromhex("fffb9000").ljust(417, b"\0")
MPEG1_PADDED_BLOCK = bytes.fromhex("fffb9200").ljust(418, b"\0")
MPEG2_BLOCK = bytes.fromhex("fff318c0").ljust(36, b"\0")
ID3_TAG = b"ID3\3\0\0\0\0\1\2" + bytes(130)


def make_ogg_page(granule_position: int, body: bytes) -> bytes:
    return b"OggS\0\0" + struct.pack("<q12xBB", granule_position, 1, len(body)) + body


def make_ogg(rate: int = 22050, channels: int = 2, positions=(0, 500, 900)) -> bytes:
    id_header = b"\x01vorbis" + struct.pack("<4xBI14x", channels, rate)
    return make_ogg_page(0, id_header) + b"".join(
        make_ogg_page(pos, b"made up") for pos in positions
    )


def make_mp4_box(box_type: bytes, *payloads: bytes) -> bytes:
    return (
        struct.pack(">I", 8 + sum(map(len, payloads))) + box_type + b"".join(payloads)
    )


def make_mp4_track(
    handler=b"soun", rate=48000, frames=2048, channels=2, wide=False, index=b""
) -> bytes:
    media_header = struct.pack(">B19xIQ4x" if wide else ">B11xII4x", wide, rate, frames)
    sample_entry = make_mp4_box(b"mp4a", struct.pack(">16xH10x", channels))
    minf_box = make_mp4_box(
        b"minf",
        make_mp4_box(
            b"stbl", make_mp4_box(b"stsd", struct.pack(">4xI", 1), sample_entry), index
        ),
    )
    hdlr_box = make_mp4_box(b"hdlr", bytes(8), handler, bytes(13))
    return make_mp4_box(
        b"trak",
        make_mp4_box(b"mdia", make_mp4_box(b"mdhd", media_header), hdlr_box, minf_box),
    )


def make_m4a(*tracks: bytes) -> bytes:
    return (
        make_mp4_box(b"ftyp", b"M4A ")
        + make_mp4_box(b"mdat", b"made up")
        + make_mp4_box(b"moov", *(tracks or [make_mp4_track()]))
    )


def to_bit_string(value: int, width: int) -> str:
    return format(value & (1 << width) - 1, f"0{width}b") if width else ""


def make_flac_stub(frames: int) -> bytes:
    """Build the header of a mono 16-bit FLAC at 8 kHz, followed by dummy bytes."""
    stream_info = (
        to_bit_string(8000, 20)
        + to_bit_string(0, 3)
        + to_bit_string(15, 5)
        + to_bit_string(frames, 36)
    )
    return (
        b"fLaC\x80\0\0\x22"
        + bytes(10)
        + int(stream_info, 2).to_bytes(8)
        + bytes(16)
        + b"made up"
    )


def crc(data: bytes, polynomial: int, remainder: int = 0) -> int:
    """Compute a CRC bit by bit. Its width is the degree of ``polynomial``."""
    width = polynomial.bit_length() - 1
    for byte in data:
        remainder ^= byte << width - 8
        for _ in range(8):
            remainder = remainder << 1 ^ (polynomial if remainder >> width - 1 else 0)
    return remainder


def make_flac_header(
    number: int | bytes, codes: str = "f8 10 08", extra_fields: bytes = b""
) -> bytes:
    """Build a block header. ``codes`` is bytes 2-4 in hex (default: 192 mono 16-bit frames)."""
    coded_number = (
        number
        if isinstance(number, bytes)
        else chr(number).encode(errors="surrogatepass")
    )
    header = bytes.fromhex(f"ff {codes}") + coded_number + extra_fields
    return header + bytes([crc(header, 0x107)])


def make_flac_block(*header, body: bytes = b"made up") -> bytes:
    block = make_flac_header(*header) + body
    return block + crc(block, 0x18005).to_bytes(2)


def make_flac(frames: int, *blocks: bytes) -> bytes:
    return make_flac_stub(frames)[:42] + b"".join(blocks)


def make_zip(entries, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a zip from a dict, or from a list of (name, data) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in entries.items() if isinstance(entries, dict) else entries:
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def make_zip_with_bad_checksum(entries: dict) -> bytes:
    valid_zip = make_zip(
        {**entries, "last.txt": b"made-up original"}, zipfile.ZIP_STORED
    )
    return valid_zip.replace(b"made-up original", b"made-up tampered")


def make_audio_tree(n_reciters: int, chapters=(1, 2)) -> dict[str, bytes]:
    pairs = [
        (reciter, chapter) for reciter in range(n_reciters) for chapter in chapters
    ]
    return {f"Reader {r}/{c:03}.wav": make_wav(bytes([r, c]) * c) for r, c in pairs}


def make_example_row(
    seq: int, reciter="Reader", name="001001.mp3", samples=(0.25, -0.5), **overrides
) -> dict:
    rate = overrides.pop("rate", 16000)
    audio = {"path": name, "array": samples and list(samples), "sampling_rate": rate}
    row = {
        "seq": seq,
        "split": "train",
        "shard": "shard-0",
        "landed_at": START,
        "duration": 0.05,
    }
    return row | {"audio": audio, "reciter": reciter} | overrides


def make_interleaved_examples(n_reciters: int, n_verses: int) -> list[dict]:
    """Build example rows ordered by verse and then by reciter, each with a distinct waveform."""
    return [
        make_example_row(
            n,
            f"Reader {n % n_reciters}",
            f"001{n // n_reciters + 1:03}.mp3",
            [n / 1024] * 40,
        )
        for n in range(n_reciters * n_verses)
    ]


def make_file_row(root: str, name: str, content: bytes, hour: int = 0) -> dict:
    metadata = {
        "size_bytes": len(content),
        "modified_at": START + timedelta(hours=hour),
    }
    return {"path": f"{root}/{name}", "root": root, "content": content} | metadata


def files(root: str, contents: dict[str, bytes]) -> list[dict]:
    return [make_file_row(root, name, content) for name, content in contents.items()]


def make_corpus_row(root: str, kind: str = "chapter") -> dict:
    return {"root": root, "kind": kind, "created_at": START}


def make_manifest_row(row_id: int, root: str, path: str | None, **overrides) -> dict:
    labels = {
        "clip_id": f"clip_{row_id}",
        "reciter": "Reader",
        "surah": 1,
        "ayah": None,
    }
    audio_metadata = {"duration_s": 0.0005, "sample_rate": 16000}
    return (
        {"row_id": row_id, "root": root, "path": path}
        | labels
        | audio_metadata
        | overrides
    )
