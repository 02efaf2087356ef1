"""Decode WAV recordings of any length into rows of bounded size.

A recording is split into *ranges* of frames that are decoded independently. Their peaks and frame
counts are aggregated into file-level statistics. Every segment includes these statistics, so each
range is decoded twice, which is far cheaper than shuffling the samples to join them to the totals.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.formats import wav
from clipyard.operators.audio import filter_wav_candidates
from clipyard.runtime import FILE_RANGE_BYTES, get_tuning_value
from clipyard.sources.chunks import has_inline_content, flat_map_files, read_parts

# A range's frame offset, followed by the fields of its ``wav.WavLayout``.
_RANGE_SCHEMA = (
    "frames_before bigint, encoding int, bits int, sample_rate bigint, channels int, "
    "start bigint, frames bigint"
)
_FILE_STATS_SCHEMA = "sample_rate bigint, file_frames bigint, file_peak double"
_SEGMENT_SCHEMA = "first_frame bigint, samples array<float>"


def _plan_ranges(data: bytes, segment_frames: int, range_bytes: int) -> Iterator[tuple]:
    """Yield segment-aligned ranges. An empty WAV yields one range and a non-WAV file yields none."""
    if wav_layout := wav.layout(data, len(data)):
        frame_bytes = wav_layout.channels * wav_layout.bits // 8
        step = max(range_bytes // (frame_bytes * segment_frames), 1) * segment_frames
        for frame_offset in range(0, max(wav_layout.frames, 1), step):
            start = wav_layout.start + frame_offset * frame_bytes
            frames = min(step, wav_layout.frames - frame_offset)
            yield frame_offset, *wav_layout._replace(start=start, frames=frames)


def _max_peak(peaks: list) -> float | None:
    """Return the largest peak, or None if any is missing. NumPy's max propagates NaN like Spark's."""
    return None if not peaks or None in peaks else float(np.max(peaks))


def _compute_peak(data: bytes, _: int, *layout: int) -> list[tuple]:
    return [
        (
            _max_peak(
                [
                    np.abs(samples).max()
                    for samples in wav.decode(data, wav.WavLayout(*layout))
                ]
            ),
        )
    ]


def _iter_segments(
    data: bytes, first: int, *layout: int, segment_frames: int
) -> Iterator[tuple]:
    wav_layout = wav.WavLayout(*layout)
    buffer = np.empty(0, np.float32)
    for samples in wav.decode(data, wav_layout):
        buffer = np.concatenate([buffer, samples])
        while len(buffer) >= segment_frames:
            yield first, buffer[:segment_frames].copy()
            first = first + segment_frames
            buffer = buffer[segment_frames:]
    if len(buffer) or not wav_layout.frames:
        yield first, buffer.copy()


def decode_segments(files: DataFrame, segment_frames: int) -> DataFrame:
    """Decode each ``path`` that is a readable WAV into mono segments of ``segment_frames`` frames.

    Each row has the segment's ``first_frame`` and ``samples``, plus the file's ``sample_rate``,
    ``file_frames`` and ``file_peak``. A WAV with no frames yields one empty row with a null peak.
    The full waveform is never held in memory, and the ranges of a chunked file are decoded in
    parallel across tasks.
    """
    range_bytes = get_tuning_value(files.sparkSession, FILE_RANGE_BYTES)
    plan_ranges = partial(
        _plan_ranges, segment_frames=segment_frames, range_bytes=range_bytes
    )
    iter_segments = partial(_iter_segments, segment_frames=segment_frames)

    def decode_file(data: bytes) -> Iterator[tuple]:
        ranges = list(plan_ranges(data))
        file_layout = wav.layout(data, len(data))
        peak = _max_peak(
            [
                peak
                for frame_range in ranges
                for (peak,) in _compute_peak(data, *frame_range)
            ]
        )
        for frame_range in ranges:
            for segment in iter_segments(data, *frame_range):
                yield file_layout.sample_rate, file_layout.frames, peak, *segment

    if has_inline_content(files):
        return flat_map_files(
            filter_wav_candidates(files),
            ["path"],
            decode_file,
            f"{_FILE_STATS_SCHEMA}, {_SEGMENT_SCHEMA}",
        )
    peaks = read_parts(
        files,
        ["path", "content"],
        plan_ranges,
        _RANGE_SCHEMA,
        _compute_peak,
        "peak double",
    )
    file_window = Window.partitionBy("path")
    aggregates = {"file_frames": F.sum("frames"), "file_peak": F.max("peak")}
    file_stats = {
        name: aggregate.over(file_window) for name, aggregate in aggregates.items()
    }
    input_cols = [F.col(name) for name in ("frames_before", *wav.WavLayout._fields)]
    passthrough_cols = ["path", "sample_rate", *file_stats]
    return flat_map_files(
        peaks.withColumns(file_stats),
        passthrough_cols,
        iter_segments,
        _SEGMENT_SCHEMA,
        input_cols,
        lane=input_cols[0],
    )
