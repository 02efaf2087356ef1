"""Utilities for processing text in Python workers as flat byte buffers, in bounded chunks.

Texts and their words, lines and shingles are ragged arrays: variable-length rows stored
contiguously in one NumPy array. No Python object is created per text or word. Nulls are treated as
empty texts.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.runtime import estimate_size_bytes

Built = TypeVar("Built")

# SplitMix64 constants (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ROW_OVERHEAD_BYTES = 64
# Spark does not divide a scan into splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def derive_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive an independent hash from each pair of a hash and a small integer salt."""
    return mix64(hashes + (np.atleast_1d(salts).astype(np.uint64) + 1) * _GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each row."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for step in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[step : step + n_windows]
    return combined


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build the lookup table that ``TextBatch.marks`` expects from a set of byte values."""
    value_set = set(byte_values)
    return bytes(value in value_set for value in range(256))


WHITE_SPACE = b" \t\n\v\f\r"
NON_SPACE_BYTE_CLASS = byte_class(
    value for value in range(256) if value not in WHITE_SPACE
)


class TextBatch:
    """A batch of texts in one byte buffer. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, strings: pa.Array):
        filled = pc.fill_null(strings.cast(pa.large_binary()), b"")
        _, offsets_buffer, data_buffer = filled.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[filled.offset :][
            : len(filled) + 1
        ]
        self.raw = data_buffer[bounds[0] : bounds[-1]].to_pybytes()
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.offsets = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes of each text that are in the given ``byte_class``."""
        return row_sums(self.marks(class_table), self.offsets)

    def runs(self, class_table: bytes) -> "Runs":
        """Return maximal runs of bytes in the given ``byte_class``. No run crosses a text boundary."""
        in_class = self.marks(class_table)
        continues_run = np.zeros(len(in_class) + 1, bool)
        continues_run[1:-1] = in_class[:-1] & in_class[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(in_class & ~continues_run[:-1])
        ends = np.flatnonzero(in_class & ~continues_run[1:]) + 1
        return Runs(self, starts, ends, np.searchsorted(starts, self.offsets))

    def between(self, split_offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices of the bytes between consecutive split offsets."""
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(split_offsets) - 1, buffers)


@dataclass(frozen=True)
class Runs:
    """Byte ranges of words or lines. Text ``i`` has runs ``offsets[i]`` to ``offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each run's full content, read in 8-byte blocks."""
        padded = self.texts.raw + bytes(8)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_runs = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_runs] - 1) // 8
        run_idx = long_runs[counts_to_row_indices(n_extra_blocks)]
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = uint64_view[self.starts[run_idx] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[run_idx] - block_offsets, 8)]
        hashes[long_runs] += np.add.reduceat(
            derive_hashes(mix64(blocks), block_offsets),
            counts_to_offsets(n_extra_blocks)[:-1],
        )
        return derive_hashes(hashes, lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` consecutive runs within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def same_as(
        self, indices: np.ndarray, other: "Runs", other_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether run ``indices[i]`` equals run ``other_indices[i]`` of ``other``, bytewise."""
        lengths = self.ends[indices] - self.starts[indices]
        same_length = lengths == other.ends[other_indices] - other.starts[other_indices]
        lengths = lengths * same_length
        self_bytes = self.texts.bytes[concat_ranges(self.starts[indices], lengths)]
        other_bytes = other.texts.bytes[
            concat_ranges(other.starts[other_indices], lengths)
        ]
        return same_length & (
            row_sums(self_bytes != other_bytes, counts_to_offsets(lengths)) == 0
        )


def iter_chunk_slices(strings: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a batch into row slices of about ``chunk_bytes``, exceeding it by at most one text."""
    sizes = pc.fill_null(pc.binary_length(strings), 0).to_numpy() + _ROW_OVERHEAD_BYTES
    boundaries = (
        np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(strings)])
    )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses a worker across all stages of a job, so their peak usage would otherwise add up.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks to a text column and any extra columns.

    Working memory scales with the longest text rather than with Spark's batch size.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[column[chunk] for column in columns])
            for chunk in iter_chunk_slices(columns[0])
        ]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, return_type)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that tasks call to obtain ``factory(*args)``.

    Each Python worker builds the object once and reuses it across tasks. The caller is responsible
    for bounding its size.
    """
    broadcast = spark.sparkContext.broadcast({"sources": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["sources"])
        return cache["built"]

    return get_or_create


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose scan is too small to use every core. Larger ones are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * _MIN_SPLIT_BYTES
        else df
    )
