"""Probe, decode and encode audio without a shuffle. A corrupt file never fails a task."""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipyard.formats import wav
from clipyard.formats.headers import (
    FLAC_HEADER_BYTES,
    HEADER_SCHEMA,
    NULL_HEADER,
    read_header,
)
from clipyard.sources.chunks import has_inline_content, flat_map_files

# A fingerprint identifies a clip that has no verse numbers. It is a truncated SHA-1 hex digest of
# the leading samples as little-endian float32, so recordings with identical leading samples collide.
FINGERPRINT_DIGITS = 12
FINGERPRINT_SAMPLES = 1024


def measured_seconds() -> Column:
    """Return the duration of a probed file in seconds."""
    return F.col("frames") / F.col("sample_rate")


def is_riff(content: Column) -> Column:
    return _has_bytes_at(content, 0, b"RIFF")


def filter_wav_candidates(files_df: DataFrame) -> DataFrame:
    """Filter out non-RIFF files in the JVM, if content is inline, to avoid sending them to Python."""
    return (
        files_df.filter(is_riff(F.col("content")))
        if has_inline_content(files_df)
        else files_df
    )


def _has_bytes_at(content: Column, offset: int, expected: bytes) -> Column:
    return F.substring(content, offset + 1, len(expected)) == F.lit(expected)


def _trim_to_header(content: Column) -> Column:
    """Truncate canonical WAV and FLAC content to the header, which is all that probing needs."""
    is_canonical_wav = _has_bytes_at(content, 8, b"WAVEfmt \x10\0\0\0") & _has_bytes_at(
        content, 36, b"data"
    )
    return (
        F.when(
            is_riff(content) & is_canonical_wav,
            F.substring(content, 1, wav.CANONICAL_HEADER_BYTES),
        )
        .when(
            _has_bytes_at(content, 0, b"fLaC"),
            F.substring(content, 1, FLAC_HEADER_BYTES),
        )
        .otherwise(content)
    )


def _non_payload_columns(df: DataFrame, payload_col: str) -> list[str]:
    return [name for name in df.columns if name != payload_col]


def probe(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``format``, ``sample_rate``, ``channels`` and ``frames``.

    All four are null where the content is null or is not readable audio.
    """

    def parse_header(data: bytes | None, size: int | None = None) -> list[tuple]:
        return [(data and read_header(data, size or len(data))) or NULL_HEADER]

    keep_cols = _non_payload_columns(files_df, "content")
    content = F.col("content")
    if not has_inline_content(files_df):
        return flat_map_files(files_df, keep_cols, parse_header, HEADER_SCHEMA)
    header_cols = {
        "content": _trim_to_header(content),
        "_size": F.octet_length(content),
    }
    return flat_map_files(
        files_df.withColumns(header_cols),
        keep_cols,
        parse_header,
        HEADER_SCHEMA,
        [F.col("_size")],
    )


def decode_wav(files_df: DataFrame) -> DataFrame:
    """Decode readable WAVs into the ``probe`` columns plus ``n_samples``, ``peak`` and ``samples``.

    All other files are dropped.
    """

    def decode(content: bytes) -> Iterator[tuple]:
        header = read_header(content, len(content))
        if header and header.format == "wav":
            samples = np.concatenate([np.empty(0, np.float32), *wav.decode(content)])
            peak = float(np.abs(samples).max()) if len(samples) else None
            yield *header, len(samples), peak, samples

    schema = f"{HEADER_SCHEMA}, n_samples bigint, peak double, samples array<float>"
    return flat_map_files(
        filter_wav_candidates(files_df),
        _non_payload_columns(files_df, "content"),
        decode,
        schema,
    )


def waveform_digest(samples: Column) -> Column:
    """Return the sample count and a 128-bit hash of all sample values, computed in the JVM."""
    hashes = [F.hex(F.xxhash64(F.lit(seed), samples)) for seed in (1, 2)]
    return F.concat_ws(":", F.size(samples).cast("string"), *hashes)


def fingerprint_batch(waveforms: pa.Array) -> pa.Array:
    """Return the fingerprint of each waveform in an Arrow list array, or null if it is empty."""
    samples = waveforms.values.to_numpy(zero_copy_only=False).astype("<f4", copy=False)
    offsets = waveforms.offsets.to_pylist()

    def compute_fingerprint(start: int, end: int) -> str | None:
        prefix = samples[start : min(end, start + FINGERPRINT_SAMPLES)]
        return (
            hashlib.sha1(prefix).hexdigest()[:FINGERPRINT_DIGITS]
            if end > start
            else None
        )

    return pa.array(map(compute_fingerprint, offsets, offsets[1:]), pa.string())


def _map_waveforms(
    clips_df: DataFrame, batch_fn: Callable[[pa.Array], list], output_schema: str
) -> DataFrame:
    """Replace ``samples`` with the columns that ``batch_fn`` computes for each Arrow batch."""
    projected_df = clips_df.select(
        *_non_payload_columns(clips_df, "samples"), "samples"
    )
    schema = StructType(
        projected_df.schema.fields[:-1] + StructType.fromDDL(output_schema).fields
    )
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_arrays, waveforms = batch.columns
            yield pa.RecordBatch.from_arrays(
                [*passthrough_arrays, *batch_fn(waveforms)], column_names
            )

    return projected_df.mapInArrow(process_batches, schema)


def fingerprint_clips(clips_df: DataFrame) -> DataFrame:
    """Replace ``samples`` with ``fingerprint``, which is null for clips without samples.

    Avoids a scalar UDF, which would make Spark buffer each full waveform until its result returns.
    """
    truncated_df = clips_df.withColumn(
        "samples", F.slice("samples", 1, FINGERPRINT_SAMPLES)
    )
    return _map_waveforms(
        truncated_df, lambda batch: [fingerprint_batch(batch)], "fingerprint string"
    )


def encode_wav(clips_df: DataFrame, sample_rate: int) -> DataFrame:
    """Replace ``samples`` with ``content`` (a mono 16-bit WAV) and the waveform's ``fingerprint``."""

    def encode_batch(waveforms: pa.Array) -> list:
        pcm = wav.to_pcm16(
            wav.scale_to_pcm16(waveforms.values.to_numpy(zero_copy_only=False))
        )
        offsets = waveforms.offsets.to_pylist()
        wav_files = [
            wav.encode(pcm[start:end], sample_rate)
            for start, end in zip(offsets, offsets[1:])
        ]
        return [pa.array(wav_files, pa.binary()), fingerprint_batch(waveforms)]

    return _map_waveforms(clips_df, encode_batch, "content binary, fingerprint string")


def measure_pcm16_loss(clips_df: DataFrame) -> DataFrame:
    """Replace non-empty ``samples`` with the ``clipped_samples`` and ``max_error`` of PCM16 encoding."""

    def measure_batch(waveforms: pa.Array) -> list:
        samples = waveforms.flatten().to_numpy(zero_copy_only=False)
        offsets = waveforms.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        scaled = wav.scale_to_pcm16(samples)
        pcm = wav.to_pcm16(scaled)
        clipped_counts = np.add.reduceat(pcm != scaled, starts, dtype=np.int64)
        max_errors = np.maximum.reduceat(
            np.abs(samples - pcm / wav.PCM16_SCALE), starts
        )
        return [pa.array(clipped_counts), pa.array(max_errors)]

    return _map_waveforms(
        clips_df, measure_batch, "clipped_samples bigint, max_error double"
    )
