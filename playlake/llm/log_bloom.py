"""The log-frequency Bloom filter of Talbot and Osborne, "Smoothed Bloom Filter Language Models".

Each count is quantized to a level on a geometric scale, and its key is inserted once per level up to
that one. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and the probability of an overestimate falls with each additional level.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np

from playlake.llm.words import extend_hash

# Gives a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
LEVELS = 100

# Minimum count for each level, starting at level 1: 1, 2, 3, 4, 6, 9, 13, ..., growing by about 1.5x.
_LEVEL_LOWER_BOUNDS = np.array(
    list(
        accumulate(
            range(LEVELS), lambda bound, _: max(bound + 1, bound * 3 // 2), initial=1
        )
    ),
    float,
)
_LEVEL_MIDPOINTS = np.concatenate(
    ([0.0], np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1)))
)
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_PAIR_MASKS = (_BIT_MASKS[:, None] | _BIT_MASKS).ravel()


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_LOWER_BOUNDS[:-1], counts, side="right")


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the geometric midpoint of each level's count range, which is within 25% of any count in it."""
    return _LEVEL_MIDPOINTS[levels]


def build_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter of 64-bit words, sized for its number of entries. Keys at level 0 are not inserted."""
    bitset = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(bitset, *_locate_entry(keys, level, np.uint64(len(bitset))))
    return bitset


def read_levels(
    bitset: np.ndarray, starts: np.ndarray, stops: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up the level of each ``keys[i]`` in its own filter, ``bitset[starts[i]:stops[i]]``."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(stops > starts)
    for level in range(1, LEVELS + 1):
        if not len(active):
            break
        offsets = starts[active]
        word_indices, masks = _locate_entry(
            keys[active], level, (stops[active] - offsets).view(np.uint64)
        )
        active = active[bitset[offsets + word_indices] & masks == masks]
        levels[active] = level
    return levels


def _locate_entry(
    keys: np.ndarray, level: int, filter_lengths: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's word index and bit mask. All four bits share a word, so a probe costs one memory access."""
    hashes = extend_hash(keys, np.uint64(level))
    word_indices = ((hashes >> np.uint64(32)) * filter_lengths) >> np.uint64(32)
    low_bits = hashes.astype(np.uint32)
    return (
        word_indices.view(np.int64),
        _BIT_PAIR_MASKS[low_bits & 0xFFF] | _BIT_PAIR_MASKS[low_bits >> 20],
    )
