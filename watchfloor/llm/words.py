"""Vectorized tokenization, word k-gram hashing and winnowing for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchfloor.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    splitmix64,
    concat_ranges,
)

_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts stored as flat arrays. The words of text ``t`` start at index ``bounds[t]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    folded: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts. ``edges`` holds each word's start and exclusive end byte offsets in ``folded``."""
        data, text_starts = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        folded = np.frombuffer(
            data.tobytes().translate(_CASE_FOLD_TABLE) + bytes(8), np.uint8
        )
        edges = np.flatnonzero(np.diff(folded != 0, prepend=False))
        hashes = _hash_byte_ranges(folded, edges[::2], edges[1::2])
        return cls(
            hashes, np.searchsorted(edges, text_starts) // 2, folded, edges, text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def begins_window(self, length: int) -> np.ndarray:
        """Return a mask of the positions that start a full window of ``length`` words within one text."""
        return np.arange(length, len(self.hashes) + length) <= np.repeat(
            self.bounds[1:], self.counts
        )

    def grams(self, length: int) -> np.ndarray:
        """Hash the ``length`` words starting at each position. Only valid where ``begins_window(length)`` is true."""
        gram_hashes = self.hashes.copy()
        for shift in range(1, length):
            gram_hashes *= _GOLDEN_RATIO
            gram_hashes[:-shift] += self.hashes[shift:]
        return splitmix64(gram_hashes)

    def winnow(self, gram_size: int, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the minimum-hash k-grams in each window of ``window_size`` words.

        Selection depends only on the window's words, so texts that share a window share a fingerprint inside it.
        """
        gram_hashes = self.grams(gram_size)
        is_window_start = self.begins_window(window_size)
        min_hashes = sliding_minimum(gram_hashes, window_size - gram_size + 1)
        is_selected = is_window_start & (gram_hashes == min_hashes)
        for shift in range(1, window_size - gram_size + 1):
            is_selected[shift:] |= is_window_start[:-shift] & (
                gram_hashes[shift:] == min_hashes[:-shift]
            )
        positions = np.flatnonzero(is_selected)
        return positions, gram_hashes[positions]

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the lowercased words in each span."""
        gaps_and_words = unflatten_bytes(
            self.folded, np.concatenate([[0], self.edges]), pa.string()
        )
        return unflatten_lists(
            gaps_and_words.take(2 * concat_ranges(starts, lengths) + 1),
            lengths_to_offsets(lengths),
        )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the ``window_size`` values starting at each position."""
    minima = values.copy()
    for shift in range(1, window_size):
        np.minimum(minima[:-shift], values[shift:], out=minima[:-shift])
    return minima


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in eight-byte blocks. ``data`` must end with eight bytes of padding.

    Each block is mixed with its offset and the results are summed, so a text without spaces costs no more than prose.
    """
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = splitmix64(uint64_view[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)])
    long_ranges = np.flatnonzero(sizes > 8)
    num_extra_blocks = (sizes[long_ranges] - 1) >> 3
    range_indices = np.repeat(long_ranges, num_extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(num_extra_blocks), num_extra_blocks)
    blocks = (
        uint64_view[starts[range_indices] + offsets]
        & _PREFIX_MASKS[np.minimum(sizes[range_indices] - offsets, 8)]
    )
    block_hashes = splitmix64(blocks + offsets.view(np.uint64) * _GOLDEN_RATIO)
    hashes[long_ranges] = splitmix64(
        hashes[long_ranges]
        + np.add.reduceat(block_hashes, lengths_to_offsets(num_extra_blocks)[:-1])
    )
    return hashes
