"""Vectorized 64-bit hashing of words and word shingles, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemart.llm.batches import flat_bytes, sizes_to_offsets, segment_positions

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values + np.uint64((seed + 1) * int(_GOLDEN_RATIO) % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class HashedWords:
    """Flattened words of a text batch: word ``hashes``, 8-byte prefixes (``heads``) and per-text ``offsets``."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Lowercase the texts, split on non-alphanumeric ASCII characters, and hash each word."""
        data, text_offsets = flat_bytes(
            pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
        )
        data = np.concatenate([data, np.zeros(8, np.uint8)])
        in_word = _IS_WORD_BYTE[data]
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]

        uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        chunk_counts = (ends - starts + 7) // 8
        chunk_indices = segment_positions(chunk_counts)
        word_offsets = sizes_to_offsets(chunk_counts)[:-1]
        chunk_starts = np.repeat(starts, chunk_counts) + 8 * chunk_indices
        chunk_sizes = np.minimum(np.repeat(ends, chunk_counts) - chunk_starts, 8)
        chunks = uint64_windows[chunk_starts] & _PREFIX_MASKS[chunk_sizes]
        hashes = np.add.reduceat(
            splitmix64(chunks + chunk_indices.astype(np.uint64) * _GOLDEN_RATIO),
            word_offsets,
        )
        return cls(hashes, chunks[word_offsets], np.searchsorted(starts, text_offsets))

    def prefixes(self, num_bytes: int) -> np.ndarray:
        """Return the first ``num_bytes`` bytes (at most 8) of each word as an integer."""
        return self.heads & _PREFIX_MASKS[num_bytes]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted distinct hashes of each text's ``width``-word shingles.

        A shorter text produces a single shingle, or none if it has no words.
        """
        word_counts = np.diff(self.offsets)
        remaining_words = np.repeat(word_counts, word_counts) - segment_positions(
            word_counts
        )
        shingles = np.zeros_like(self.hashes)
        for shift in range(width):
            shingles = shingles * _GOLDEN_RATIO + np.roll(self.hashes, -shift) * (
                remaining_words > shift
            )
        shingles = splitmix64(shingles)
        ends = self.offsets[:-1] + np.maximum(
            word_counts - width + 1, np.minimum(word_counts, 1)
        )
        return [
            _distinct(shingles[start:end])
            for start, end in zip(self.offsets[:-1].tolist(), ends.tolist())
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
