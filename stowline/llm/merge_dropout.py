"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

A BPE model starts from single characters and keeps a priority queue of the adjacent pairs that
would merge into a known piece. It pops the best candidate, merges it, and pushes the new
candidates on either side. With dropout, a popped candidate may be skipped instead, based on a hash
of the seed, the document id, the position and the piece. Each seed therefore gives a different
segmentation that is deterministic across repartitioning and task retries.

Without dropout the ids match the SentencePiece library, except that a literal U+2581 is encoded
as bytes. The library would turn it into a space; here every text decodes losslessly.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix_hash,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from stowline.llm.batches import Columns, map_chunks

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_PORTION_BYTES = 1 << 19
_CODE_POINTS = 0x110000
# Segments are bucketed by these maximum lengths, and each bucket is merged as one matrix.
_WIDTHS = (2, 4, 6, 8, 12, 16, 32, 64)
# Sentinel ids for an out-of-vocabulary character and a symbol merged into its left neighbour.
_UNKNOWN, _MERGED = -1, -2
_NO_MERGE = np.iinfo(np.int32).max


def get_piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Return the bytes of each token id, with spaces restored. Control ids map to empty bytes."""

    def id_to_bytes(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        is_text = not (processor.is_control(piece_id) or processor.is_unknown(piece_id))
        return piece.replace(SPACE_MARK, " ").encode() if is_text else b""

    return [id_to_bytes(piece_id) for piece_id in range(processor.get_piece_size())]


def encode(
    docs: DataFrame,
    model_file: str,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Encode each row as ``(doc_id, ids)``. ``verify`` adds ``lossless``, a round-trip check.

    Null text yields null, and empty text yields no ids. Texts and words are never truncated.
    Duplicate rows get the same ids, and rows with a null ``doc_id`` share one dropout key. Ties
    between merges go to the leftmost. Other columns are ignored, and empty input yields an empty
    result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model = docs.sparkSession.sparkContext.broadcast(MergeModel(model_file))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = model.value.encode(
            batch["text"], batch["key"].to_numpy().view(np.uint64), dropout
        )
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        if verify:
            columns["lossless"] = pc.equal(
                model.value.decode(ids), batch["text"]
            ).fill_null(True)
        return columns

    doc_id = F.col("doc_id").cast("long")
    keyed_docs = docs.select(
        doc_id, "text", F.xxhash64(F.lit(seed), doc_id).alias("key")
    )
    schema = "doc_id long, ids array<int>" + (", lossless boolean" if verify else "")
    return map_chunks(keyed_docs, "text", encode_batch, schema, _PORTION_BYTES)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, text)``. Null ids yield null text.

    Invalid UTF-8, for example from a truncated sequence, is replaced with U+FFFD. An
    out-of-vocabulary id raises an error.
    """
    model = encoded.sparkSession.sparkContext.broadcast(MergeModel(model_file))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "text": model.value.decode(batch["ids"])}

    token_ids = encoded.selectExpr("bigint(doc_id)", "ids")
    return map_chunks(
        token_ids, "ids", decode_batch, "doc_id long, text string", _PORTION_BYTES
    )


class MergeModel:
    """An array-backed SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        piece_bytes = get_piece_bytes(processor)
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{n:02X}>" for n in range(256)])
        )
        probe = "\N{LATIN SMALL LIGATURE FI}  A"
        normalised = processor.normalize(probe).replace(SPACE_MARK, " ")
        if not processor.is_byte(int(self._byte_ids[0])) or normalised != f" {probe}":
            raise ValueError(f"{model_file} lacks byte fallback, or normalises text")
        self._spellings = pa.array(piece_bytes)
        self._size = len(piece_bytes)
        vocab = {
            raw_piece.decode(): piece_id
            for piece_id, raw_piece in enumerate(piece_bytes)
            if raw_piece and not processor.is_byte(piece_id)
        }
        characters = [piece for piece in vocab if len(piece) == 1]
        self._character_ids = np.full(_CODE_POINTS, _UNKNOWN, np.int32)
        self._character_ids[list(map(ord, characters))] = [
            vocab[piece] for piece in characters
        ]
        # Index every character pair that is adjacent in some piece, even if it isn't a piece itself.
        merges = {
            (vocab[a], vocab[b]): _UNKNOWN
            for piece in vocab
            for a, b in pairwise(piece)
        }
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]], vocab[piece[split:]]] = piece_id
        self._pairs = pd.Index(self._pair_keys(*np.array(list(merges)).T))
        self._pieces = np.array([*merges.values(), _UNKNOWN], np.int32)
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(self._size)]
        )
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text to token ids, seeding its dropout with its unsigned 64-bit key."""
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in prefixed_texts], np.int64)
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        symbols = self._character_ids[code_points]
        salts = np.repeat(keys, lengths) + (
            concat_ranges(0, lengths) * self._size
        ).view(np.uint64)

        # No merge can span two characters that are never adjacent in any piece, so the segments
        # between such boundaries can be merged independently.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._find(symbols[:-1], symbols[1:]) < 0
        is_boundary[sizes_to_offsets(lengths)] = True
        bounds = np.flatnonzero(is_boundary)
        starts, sizes = bounds[:-1], np.diff(bounds)
        for prev_width, width in pairwise((1, *_WIDTHS)):
            selected = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            self._merge_side_by_side(
                symbols, salts, starts[selected], sizes[selected], dropout
            )
        for i in np.flatnonzero(sizes > _WIDTHS[-1]):
            segment = slice(bounds[i], bounds[i + 1])
            self._merge_by_heap(symbols[segment], salts[segment], dropout)

        is_unknown = symbols == _UNKNOWN
        token_counts = (symbols >= 0).astype(np.int64)
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        ids = np.repeat(symbols, token_counts)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == _UNKNOWN] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        offsets = pa.array(
            sizes_to_offsets(row_sums(token_counts, lengths)), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        data, offsets = get_bytes_and_offsets(self._spellings.take(ids.flatten()))
        raw_texts = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        texts = [
            text.decode(errors="replace").removeprefix(" ")
            for text in raw_texts.to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._size + 1) + right

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up symbol pairs in the merge table. A miss is -1, which indexes ``_UNKNOWN``."""
        return self._pairs.get_indexer(self._pair_keys(left, right))

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        salts: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge many short segments in place, popping one candidate per segment per iteration."""
        # Pad each row with an extra cell so that neighbour lookups need no bounds checks.
        width = sizes.max(initial=0) + 1
        rows = np.arange(len(starts))
        positions = concat_ranges(starts, sizes)
        cells = concat_ranges(rows * width, sizes)
        tokens = np.full(len(rows) * width, _UNKNOWN, np.int32)
        tokens[cells] = symbols[positions]
        prev_idx, next_idx = (
            np.roll(np.arange(len(tokens)), shift) for shift in (1, -1)
        )
        candidates = self._pieces[self._find(tokens, np.roll(tokens, -1))]
        ranks = self._ranks[candidates]
        while len(rows):
            best = ranks.reshape(-1, width).take(rows, axis=0).argmin(axis=1)
            is_active = ranks[rows * width + best] != _NO_MERGE
            rows, best = rows[is_active], best[is_active]
            popped = rows * width + best
            ranks[popped] = _NO_MERGE
            left = popped[
                ~_compute_dropout_mask(
                    salts[starts[rows] + best], candidates[popped], dropout
                )
            ]
            right = next_idx[left]
            tokens[left], tokens[right], ranks[right] = (
                candidates[left],
                _MERGED,
                _NO_MERGE,
            )
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            affected = np.concatenate([prev_idx[left], left])
            pieces = self._pieces[
                self._find(tokens[affected], tokens[next_idx[affected]])
            ]
            candidates[affected], ranks[affected] = pieces, self._ranks[pieces]
        symbols[positions] = tokens[cells]

    def _merge_by_heap(
        self, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ) -> None:
        """Merge one long segment in place using a heap, as repeated scans would be quadratic."""
        tokens = [*symbols.tolist(), _UNKNOWN]
        prev_idx = list(range(-1, len(tokens)))
        next_idx = list(range(1, len(tokens) + 1))
        heap: list[tuple[int, ...]] = []

        def push_candidate(left: int) -> None:
            pair = tokens[left], tokens[next_idx[left]]
            if (key := pair[0] * (self._size + 1) + pair[1]) in self._pairs:
                piece = int(self._pieces[self._pairs.get_loc(key)])
                heapq.heappush(heap, (int(self._ranks[piece]), left, piece, *pair))

        for position in range(len(symbols)):
            push_candidate(position)
        while heap and heap[0][0] != _NO_MERGE:
            _, left, piece, *pair = heapq.heappop(heap)
            right = next_idx[left]
            if [tokens[left], tokens[right]] != pair:
                continue
            if _compute_dropout_mask(
                salts[left : left + 1], np.array([piece]), dropout
            )[0]:
                continue
            tokens[left], tokens[right] = piece, _MERGED
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(left)
            if left:
                push_candidate(prev_idx[left])
        symbols[:] = tokens[:-1]


def _compute_dropout_mask(
    salts: np.ndarray, pieces: np.ndarray, dropout: float
) -> np.ndarray:
    return mix_hash(salts + pieces.astype(np.uint64)) >> 32 < round(dropout * 2**32)
