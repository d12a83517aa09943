"""Splitting and hashing the words of an Arrow batch of texts, for the tasks of other operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on about this much text at a time, which bounds its arrays. A longer text stays whole.
CHUNK_BYTES = 2 * 1024 * 1024
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """One list of values per text, laid end to end."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets().astype(np.int32), self.values)

    def offsets(self) -> np.ndarray:
        """Where each list begins, and where the last one ends."""
        return np.concatenate(([0], np.cumsum(self.sizes)))

    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def places(self) -> np.ndarray:
        """For each value, its place in its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets()[:-1], self.sizes)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Per list, the sum of one amount for each value."""
        return np.bincount(self.owners(), amounts, len(self.sizes)).astype(np.float64)

    def where(self, kept: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[kept],
            np.bincount(self.owners()[kept], minlength=len(self.sizes)),
        )

    def distinct(self) -> RaggedArray:
        """Each list sorted and without repeats."""
        values = self.values.copy()
        offsets = self.offsets()
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            values[start:stop].sort()
        fresh = mark_run_starts(values)
        fresh[offsets[:-1][self.sizes > 0]] = True
        return RaggedArray(values, self.sizes).where(fresh)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices of ``texts`` that hold about ``CHUNK_BYTES`` each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        mark_run_starts(np.cumsum(lengths, dtype=np.int64) // CHUNK_BYTES)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` cut by the size of their column ``text``."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in iter_chunk_slices(batch["text"])
    )


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """The words between ASCII white space as numbers, and the vocabulary that these index. Null has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = pieces.flatten().dictionary_encode()
    words = RaggedArray(
        coded.indices.to_numpy(),
        pc.list_value_length(pieces).to_numpy().astype(np.int64),
    )
    is_word = pc.binary_length(coded.dictionary).to_numpy() > 0
    return (
        words if is_word.all() else words.where(is_word[words.values])
    ), coded.dictionary


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in raw), np.uint64, len(raw)
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """A 64-bit hash of each word, with A to Z in lower case."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    return RaggedArray(hash_strings(vocabulary)[words.values], words.sizes)


def extend_hash(sequence: np.ndarray, last: np.ndarray | np.uint64) -> np.ndarray:
    """The hash of a hashed sequence with one more value at its end."""
    mixed = sequence * _GOLDEN_GAMMA + last
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> np.uint64(31))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts
