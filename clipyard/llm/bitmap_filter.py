"""Bitmap filter that prunes candidate pairs in a set similarity join, with no false negatives.

Each element toggles one bit of its set's bitmap. Shared elements cancel under XOR, so the Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
(Sandes, Teodoro and Melo, 2020). With a few bits per element the bound is nearly tight. Bitmap
lengths are powers of two, and XOR-folding the two halves gives the same set's half-length bitmap.
"""

import numpy as np
import pyarrow as pa

from clipyard.llm.texts import counts_to_offsets, counts_to_row_indices

_MIN_BITS_PER_ELEMENT = 4


def _bitmap_word_counts(sizes: np.ndarray) -> np.ndarray:
    min_words = np.maximum(sizes * _MIN_BITS_PER_ELEMENT / 64, 1)
    return 1 << np.ceil(np.log2(min_words)).astype(np.int64)


def build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each set as 64-bit words: its size, followed by its bitmap.

    ``hashes`` is the concatenation of each set's distinct element hashes.
    """
    n_words = _bitmap_word_counts(sizes)
    set_indices = counts_to_row_indices(sizes)
    offsets = counts_to_offsets(1 + n_words)
    words = np.zeros(offsets[-1], np.uint64)
    words[offsets[:-1]] = sizes
    word_indices = (
        offsets[set_indices] + 1 + (hashes >> 6).view(np.int64) % n_words[set_indices]
    )
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (hashes & 63))
    return pa.array(
        [bitmap.tobytes() for bitmap in np.split(words, offsets[1:])[:-1]], pa.binary()
    )


class BitmapFilter:
    """Prunes pairs of sets whose Jaccard similarity cannot reach ``threshold``."""

    def __init__(self, bitmaps: list[bytes], threshold: float):
        self._words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        self._sizes = np.array([words[0] for words in self._words], np.int64)
        self._least_partner = np.ceil(threshold * self._sizes).astype(np.int64)
        self._common_width = _bitmap_word_counts(self._least_partner)
        self._differing_share = (1 - threshold) / (1 + threshold)
        self._by_width = {}

    def _folded(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all long enough bitmaps XOR-folded to ``width`` words, and each set's row index."""
        if width not in self._by_width:
            is_long_enough = _bitmap_word_counts(self._sizes) >= width
            reshaped = (
                self._words[i][1:].reshape(-1, width)
                for i in np.flatnonzero(is_long_enough)
            )
            folded = np.array([np.bitwise_xor.reduce(bitmap) for bitmap in reshaped])
            self._by_width[width] = folded, np.cumsum(is_long_enough) - 1
        return self._by_width[width]

    def candidates(self, probe: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the ``candidate_ids`` that pass the size and bitmap filters against ``probe``."""
        sizes = self._sizes
        min_sizes = self._least_partner
        candidate_ids = candidate_ids[
            (sizes[candidate_ids] >= min_sizes[probe])
            & (min_sizes[candidate_ids] <= sizes[probe])
        ]
        folded, row_indices = self._folded(self._common_width[probe])
        xor_words = (
            folded.take(row_indices[candidate_ids], axis=0) ^ folded[row_indices[probe]]
        )
        hamming_distances = np.bitwise_count(xor_words).sum(axis=1)
        return candidate_ids[
            hamming_distances
            <= self._differing_share * (sizes[probe] + sizes[candidate_ids])
        ]
