"""Test the bitmap filter against the exact Jaccard similarity of random sets."""

from random import Random

import numpy as np
import pytest

from clipyard.llm.bitmap_filter import BitmapFilter, build_bitmaps


def make_set_variants(size: int, rng: Random) -> list[set]:
    """Generate variants of one set, each with up to 25% of elements removed and up to 25% added."""
    original = [rng.getrandbits(64) for _ in range(size)]
    return [
        {*rng.sample(original, size - rng.randint(0, size // 4))}
        | {rng.getrandbits(64) for _ in range(rng.randint(0, size // 4))}
        for _ in range(25)
    ]


def evaluate_pairs(sets: list[set], threshold: float) -> list[tuple[float, bool]]:
    """Return each pair's Jaccard similarity and whether the filter keeps it as a candidate."""
    hashes = np.array([element for elements in sets for element in elements], np.uint64)
    bitmaps = build_bitmaps(hashes, np.array([len(elements) for elements in sets]))
    bitmap_filter = BitmapFilter(bitmaps.to_pylist(), threshold - 1e-9)
    pairs = []
    for i, left in enumerate(sets):
        candidates = set(bitmap_filter.candidates(i, np.arange(len(sets))).tolist())
        pairs += [
            (len(left & right) / len(left | right), j in candidates)
            for j, right in enumerate(sets)
        ]
    return pairs


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_no_false_negatives_across_bitmap_lengths(threshold):
    sets = [
        variant
        for size in (1, 5, 16, 33, 64, 250)
        for variant in make_set_variants(size, Random(size))
    ]
    pairs = evaluate_pairs(sets, threshold)
    assert all(
        is_candidate for similarity, is_candidate in pairs if similarity >= threshold
    )


def test_prunes_pairs_slightly_below_threshold():
    pairs = evaluate_pairs(make_set_variants(600, Random(1)), 0.8)
    below_threshold = [
        is_candidate for similarity, is_candidate in pairs if 0.6 < similarity < 0.76
    ]
    assert len(below_threshold) > 100 and not any(below_threshold)


def test_empty_input_returns_no_bitmaps():
    assert len(build_bitmaps(np.empty(0, np.uint64), np.empty(0, np.int64))) == 0
