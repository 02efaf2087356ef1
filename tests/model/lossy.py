"""Reference model of the MP3, Ogg and M4A audit, which scans each file sequentially."""

from collections.abc import Iterator

from tests.builders import crc
from tests.model.basics import parse_audio

# Layer III bit rates (kbit/s) and sample rates (Hz), keyed by the header's version bits.
BIT_RATES = {
    "11": [0, 32, 40, 48, 56, 64, 80, 96, 112, 128, 160, 192, 224, 256, 320, 0],
    "10": [0, 8, 16, 24, 32, 40, 48, 56, 64, 80, 96, 112, 128, 144, 160, 0],
}
SAMPLE_RATES = {"11": [44100, 48000, 32000, 0], "10": [22050, 24000, 16000, 0]}


def _check_trailing_bytes(
    data: bytes, offset: int, sync: bytes = b"", longest: float = 2**63
) -> Iterator[tuple]:
    trailing = data[offset:]
    if trailing and not trailing.startswith(
        (b"TAG", b"ID3", b"APETAGEX", b"LYRICSBEGIN")
    ):
        is_truncated = (
            sync.startswith(trailing[: len(sync)]) and len(trailing) < longest
        )
        yield offset, "cut_off" if is_truncated else "lost_sync"


def _scan_mp3(data: bytes) -> Iterator[tuple]:
    """Yield MP3 faults, modeling the bit reservoir as one bitstream with a range per frame."""
    offset, reservoir_bits, main_data_end, formats, declared_frames = 0, 0, None, [], 0
    if data[:3] == b"ID3":
        tag_bytes = int("".join(f"{byte % 128:07b}" for byte in data[6:10]), 2)
        offset = tag_bytes + (20 if data[5] & 16 else 10)
    while True:
        bits = "".join(
            f"{byte:08b}" for byte in data[offset : offset + 40].ljust(40, b"\0")
        )
        version = bits[11:13]
        if bits[:11] != "1" * 11 or bits[13:15] != "01" or version not in BIT_RATES:
            break
        kbps = BIT_RATES[version][int(bits[16:20], 2)]
        rate = SAMPLE_RATES[version][int(bits[20:22], 2)]
        is_mpeg1 = version == "11"
        length = rate and (144_000 if is_mpeg1 else 72_000) * kbps // rate
        if not length or offset + (length := length + int(bits[22])) > len(data):
            break
        frame = data[offset : offset + length]
        is_mono = bits[24:26] == "11"
        has_crc = bits[15] == "0"
        side_info_bytes, granule_offsets = {
            (True, True): (17, [18, 77]),
            (True, False): (32, [20, 79, 138, 197]),
            (False, True): (9, [9]),
            (False, False): (17, [10, 73]),
        }[is_mpeg1, is_mono]
        side_info = bits[48 if has_crc else 32 :]
        main_data_start = reservoir_bits - 8 * int(side_info[: 9 if is_mpeg1 else 8], 2)
        if formats and formats[-1] != (rate, is_mono):
            yield offset, "format_change"
        elif formats and main_data_start < main_data_end:
            yield offset, "bad_side_info"
        reservoir_bits += 8 * (length - 4 - 2 * has_crc - side_info_bytes)
        main_data_end = main_data_start + sum(
            int(side_info[bit : bit + 12], 2) for bit in granule_offsets
        )
        if main_data_end > reservoir_bits or any(
            int(side_info[bit + 12 : bit + 21], 2) > 288 for bit in granule_offsets
        ):
            yield offset, "bad_side_info"
        if has_crc and crc(
            frame[2:4] + frame[6 : 6 + side_info_bytes] + frame[4:6], 0x18005, 0xFFFF
        ):
            yield offset, "bad_checksum"
        xing_header = data[offset + 4 + side_info_bytes :][:12]
        if xing_header[:4] in (b"Xing", b"Info") and xing_header[7] % 2:
            declared_frames = max(declared_frames, int.from_bytes(xing_header[8:]))
        formats.append((rate, is_mono))
        offset += length
    if declared_frames > len(formats):
        yield len(data), "cut_off"
    yield from _check_trailing_bytes(data, offset, b"\xff", 1441)


def _scan_ogg(data: bytes) -> Iterator[tuple]:
    offset, next_page_by_stream = 0, {}
    while data[offset : offset + 4] == b"OggS" and offset + 27 <= len(data):
        n_segments = data[offset + 26]
        length = 27 + n_segments + sum(data[offset + 27 :][:n_segments])
        page = data[offset : offset + length]
        if len(page) < length:
            break
        stream_id = page[14:18]
        page_no = int.from_bytes(page[18:22], "little")
        if (
            crc(page[:22] + bytes(4) + page[26:], 0x104C11DB7).to_bytes(4, "little")
            != page[22:26]
        ):
            yield offset, "bad_checksum"
        elif next_page_by_stream.get(stream_id) != (None if page[5] & 2 else page_no):
            yield offset, "out_of_order"
        next_page_by_stream[stream_id] = None if page[5] & 4 else page_no + 1
        offset += length
    if any(next_page_by_stream.values()):
        yield len(data), "cut_off"
    yield from _check_trailing_bytes(data, offset, b"OggS", 65307)


def _parse_boxes(data: bytes, offset: int, end: int) -> list[tuple]:
    boxes = []
    while offset + 8 <= end:
        length = int.from_bytes(data[offset : offset + 4]) or end - offset
        body_start = offset + 8
        if length == 1:
            length = int.from_bytes(data[offset + 8 : offset + 16])
            body_start = offset + 16
        if not body_start <= offset + length <= end:
            break
        boxes.append((data[offset + 4 : offset + 8], body_start, offset + length))
        offset += length
    return boxes


def _find_nested_boxes(data: bytes, start: int, end: int, path: str) -> list[tuple]:
    spans = [(start, end)]
    for box_type in path.encode().split():
        spans = [
            box[1:]
            for span in spans
            for box in _parse_boxes(data, *span)
            if box[0] == box_type
        ]
    return spans


def _chunks(sample_tables: dict[bytes, bytes]) -> list[tuple] | None:
    """Assign packets to chunks and return each ``(offset, length)``, or None for an invalid index."""

    def read_entries(
        box_type: bytes, n_fields: int, width: int = 4, start: int = 8
    ) -> list[list] | None:
        body = sample_tables.get(box_type, b"")
        end = start + int.from_bytes(body[start - 4 : start]) * n_fields * width
        if end > len(body):
            return None
        values = [
            int.from_bytes(body[pos : pos + width]) for pos in range(start, end, width)
        ]
        return [values[i : i + n_fields] for i in range(0, len(values), n_fields)]

    stsz_body = sample_tables.get(b"stsz", b"")
    fixed_size = int.from_bytes(stsz_body[4:8])
    n_packets = int.from_bytes(stsz_body[8:12])
    offsets = (
        read_entries(b"co64", 1, 8)
        if sample_tables.get(b"co64")
        else read_entries(b"stco", 1)
    )
    chunk_runs = read_entries(b"stsc", 3)
    timings = read_entries(b"stts", 2)
    sizes = [] if fixed_size else read_entries(b"stsz", 1, start=12)
    if (
        None in (offsets, chunk_runs, timings, sizes)
        or sum(entry[0] for entry in timings) != n_packets
    ):
        return None
    run_starts = [first_chunk for first_chunk, _, _ in chunk_runs] + [len(offsets) + 1]
    if run_starts != sorted(run_starts) or run_starts[0] != 1 or len(stsz_body) < 12:
        return None
    chunks, n_assigned = [], 0
    for chunk_no, (offset,) in enumerate(offsets, 1):
        count = [
            count for first_chunk, count, _ in chunk_runs if first_chunk <= chunk_no
        ][-1]
        chunks.append(
            (
                offset,
                fixed_size * count
                + sum(entry[0] for entry in sizes[n_assigned:][:count]),
            )
        )
        n_assigned += count
    return chunks if n_assigned == n_packets else None


def _scan_m4a(data: bytes) -> Iterator[tuple]:
    audio_track = next(
        track
        for track in _find_nested_boxes(data, 0, len(data), "moov trak mdia")
        if any(
            data[start + 8 : start + 12] == b"soun"
            for start, _ in _find_nested_boxes(data, *track, "hdlr")
        )
    )
    stbl_boxes = [
        box
        for span in _find_nested_boxes(data, *audio_track, "minf stbl")
        for box in _parse_boxes(data, *span)
    ]
    chunks = _chunks(
        {box_type: data[start:end] for box_type, start, end in reversed(stbl_boxes)}
    )
    if chunks is None:
        yield audio_track[0], "bad_index"
    mdat_spans = _find_nested_boxes(data, 0, len(data), "mdat")
    max_end = 0
    for offset, length in sorted(chunks or []):
        end = offset + length
        if end > len(data):
            yield min(offset, len(data)), "cut_off"
        elif offset < max_end or not any(
            mdat_start <= offset and end <= mdat_end
            for mdat_start, mdat_end in mdat_spans
        ):
            yield offset, "bad_index"
        max_end = max(max_end, end)
    yield from _check_trailing_bytes(data, _parse_boxes(data, 0, len(data))[-1][2])


SCANNERS_BY_FORMAT = {"mp3": _scan_mp3, "ogg": _scan_ogg, "m4a": _scan_m4a}


def audit_as_format(
    content: bytes, file_format: str, rate: int, frames: int
) -> tuple | None:
    if file_format not in SCANNERS_BY_FORMAT:
        return None
    offset, fault = min(SCANNERS_BY_FORMAT[file_format](content), default=(None, None))
    verdict = "damaged" if fault else "ok" if frames else "empty"
    return verdict, file_format, rate, frames, fault, offset


def audit_content(content: bytes) -> tuple | None:
    audio = parse_audio(content)
    return audio and audit_as_format(content, audio.format, audio.rate, audio.frames)


def audit_lossy_files(tables, settings):
    audits = (
        (file["path"], audit_content(file["content"]))
        for file in tables["stored_files"]
    )
    return [(path, *audit) for path, audit in audits if audit]
