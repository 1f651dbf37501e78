"""Vectorized byte-level BPE tokenization of a text column."""

from __future__ import annotations

import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from stowline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)

# The pre-tokenization regex that byte-level tokenizers use to split text before applying merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest are remapped from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The tiktoken fast path only takes short words in scripts up to Cyrillic, plus common punctuation.
# The two libraries use different Unicode versions and may classify later characters differently.
_SPECIAL_CHAR_PATTERN = r"[^\x{0000}-\x{052F}\x{2000}-\x{2064}]"
_SHORT_BYTES = 256

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class BytePairEncoder:
    """Batch encoder that produces the same ids as ``tokenizers``, without adding special tokens.

    It is many times faster because each distinct word in a batch is encoded once, and ordinary
    words are encoded by ``tiktoken`` with the same vocabulary. This requires a plain byte-level
    tokenizer whose ids are in merge order.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        non_printable = sorted({*range(256)} - {*_PRINTABLE})
        codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._ranks = {
            token.translate(codepoint_to_byte).encode("latin-1", "replace"): token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token not in special_tokens
        }
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer is not None
            or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(f"{tokenizer_path} isn't a plain byte-level BPE tokenizer")
        self.size = tokenizer.get_vocab_size()
        self._needs_care = "|".join(
            [_SPECIAL_CHAR_PATTERN, *map(re.escape, special_tokens)]
        )
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null counts as empty."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(_find_word_boundaries(data, offsets), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, starts, sizes = self._encode_words(words.dictionary.cast(pa.string()))
        codes = words.indices.to_numpy()
        word_counts = np.diff(np.searchsorted(word_offsets, offsets))
        return ids[concat_ranges(starts[codes], sizes[codes])], row_sums(
            sizes[codes], word_counts
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return a flat array of token ids, and each word's start offset and token count in it."""
        data, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        needs_fallback = pc.match_substring_regex(words, self._needs_care)
        fast_mask = (lengths <= _SHORT_BYTES) & ~needs_fallback.to_numpy(
            zero_copy_only=False
        )
        bulk_mask = fast_mask & _find_word_boundaries(data, offsets)[offsets[:-1]]
        bulk_text = data[np.repeat(bulk_mask, lengths)].tobytes().decode()
        bulk_ids = self._fast.encode_to_numpy(bulk_text, disallowed_special=())
        per_word_ids = [
            (
                self._fast.encode_ordinary(word)
                if use_fast_path
                else self._exact.encode(word, add_special_tokens=False).ids
            )
            for word, use_fast_path in zip(
                words.filter(~bulk_mask).to_pylist(), fast_mask[~bulk_mask]
            )
        ]
        token_byte_offsets = sizes_to_offsets(self._token_bytes[bulk_ids])
        bulk_offsets = np.searchsorted(
            token_byte_offsets, sizes_to_offsets(lengths[bulk_mask])
        )
        starts, sizes = np.empty((2, len(words)), np.int64)
        starts[bulk_mask], sizes[bulk_mask] = bulk_offsets[:-1], np.diff(bulk_offsets)
        sizes[~bulk_mask] = [len(ids) for ids in per_word_ids]
        starts[~bulk_mask] = len(bulk_ids) + sizes_to_offsets(sizes[~bulk_mask])[:-1]
        remaining_ids = np.array(
            [token_id for ids in per_word_ids for token_id in ids], np.uint32
        )
        return np.concatenate([bulk_ids, remaining_ids]), starts, sizes

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _exact(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces known to precede a non-whitespace character in the same row.

    The tokenizer always splits at these positions.
    """
    is_boundary = data == 0x20
    is_boundary[:-1] &= ~_MAYBE_WHITESPACE[data[1:]]
    is_boundary[offsets[offsets > 0] - 1] = False
    return is_boundary
