"""Vectorized word tokenization, word hashing and shingle hashing for text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stowline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix_hash,
    combine_hashes,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Whitespace-tokenized texts, stored as ``starts`` and ``ends`` offsets into UTF-8 ``data``.

    ``counts`` holds the word count of each text, which is zero for a null text.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self._blank = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self._blank, prepend=True))
        self.starts, self.ends = word_boundaries.reshape(-1, 2).T.copy()
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))

    def per_line(self) -> np.ndarray:
        """Return the word count of each non-blank line."""
        line_ends = np.searchsorted(self.starts, np.flatnonzero(self.data == 0x0A))
        counts = np.diff(line_ends, prepend=0)
        return counts[counts > 0]

    def spellings(self, longest: int) -> tuple[pa.Array, np.ndarray]:
        """Split words into chunks of at most ``longest`` bytes; return chunks and per-text counts."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + longest - 1) // longest
        offsets = sizes_to_offsets(lengths)
        starts = np.repeat(offsets[:-1], chunk_counts) + longest * concat_ranges(
            0, chunk_counts
        )
        chunks = to_binary_array(
            self.data[~self._blank], np.append(starts, offsets[-1])
        )
        return chunks, row_sums(chunk_counts, self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[remaining.clip(max=8)]
        )
        return row_sums(
            combine_hashes(mix_hash(chunks), remaining.view(np.uint64)), chunk_counts
        )


def windows(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word sliding window in a row, and window counts per row."""
    window_counts = (counts - width + 1).clip(min=0)
    return (
        _hash_sliding_windows(word_hashes, width)[
            concat_ranges(sizes_to_offsets(counts)[:-1], window_counts)
        ],
        window_counts,
    )


def shingles(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`windows`, but pad non-empty rows shorter than ``width`` to form one shingle."""
    pad_counts = np.where(counts > 0, (width - counts).clip(min=0), 0)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(counts), pad_counts), 0)
    return windows(padded, counts + pad_counts, width)


def _hash_sliding_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window by combining the hashes of its two halves, which overlap for odd widths."""
    if width == 1:
        return word_hashes
    half_hashes = _hash_sliding_windows(word_hashes, (width + 1) // 2)
    shift = width // 2
    return combine_hashes(half_hashes[:-shift], half_hashes[shift:])
