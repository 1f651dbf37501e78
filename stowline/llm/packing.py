"""Pack documents into training sequences by splitting their concatenated tokens into fixed windows.

The first pass tokenizes each partition, records each document's offset within it, and materializes
the result. A prefix sum over the partition totals then gives every document its offset in the
global token stream, and the second pass splits it at the window boundaries. No tokens are
shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    get_row_indices,
    iter_chunk_slices,
    concat_ranges,
)
from stowline.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    CHUNK_BYTES,
    Columns,
    map_chunks,
    configure_workers,
)
from stowline.llm.byte_pairs import BytePairEncoder
from stowline.sources.scratch import materialize

CONTEXT_LENGTH = 2048

_TOKEN_SCHEMA = "doc_id long, part long, position long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Split documents at sequence boundaries and return one record per piece.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    piece holds ``length`` of those tokens, beginning at ``start``, and is placed at ``offset`` in
    sequence ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers.

    Documents are packed in input order; sort or shuffle them first to control it. Null text is
    treated as empty and yields only ``end_id``, and long text spans as many sequences as needed.
    Duplicate rows are packed separately, and a null ``doc_id`` passes through. Other columns are
    ignored, and empty input yields no pieces.
    """
    if window < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "window must be positive, and end_id an unsigned 32-bit integer"
        )
    encoder = BytePairEncoder(tokenizer_path)
    storage_dtype = np.dtype("<u2" if max(encoder.size - 1, end_id) < 2**16 else "<u4")
    tokens = materialize(
        _tokenize(docs, encoder, end_id, storage_dtype),
        options=LARGE_ROW_PARQUET_OPTIONS,
    )
    partition_totals = dict(sorted(tokens.groupBy("part").sum("doc_tokens").collect()))
    partition_offsets = docs.sparkSession.sparkContext.broadcast(
        dict(zip(partition_totals, accumulate(partition_totals.values(), initial=0)))
    )

    def split_batch(batch: pa.RecordBatch) -> Columns:
        base_offsets = np.array(
            [partition_offsets.value[part] for part in batch["part"].to_pylist()]
        )
        ids = get_bytes_and_offsets(batch["ids"])[0].view(storage_dtype).astype("<u4")
        return _split_into_pieces(
            batch, base_offsets + batch["position"].to_numpy(), ids, window
        )

    return map_chunks(tokens, "ids", split_batch, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assemble pieces into ``(sequence_id, n_tokens, ids, boundaries)``, ready for training.

    A short sequence is padded to ``window`` with ``pad_id``, unless its length is a power of
    two. ``boundaries`` holds each piece's ``offset``, ``length``, ``doc_id`` and ``start``.
    """
    boundary = F.struct("offset", "length", "doc_id", "start").alias("boundary")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias("pieces"),
    )
    pad_length = F.expr(f"int(if(bit_count(n_tokens) = 1, 0, {window} - n_tokens))")
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("pieces.boundary").alias("boundaries"),
    )


def _tokenize(
    docs: DataFrame, encoder: BytePairEncoder, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    configure_workers(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                ids, counts = broadcast_encoder.value.encode(batch["text"][chunk])
                terminated_ids = np.insert(
                    ids.astype(storage_dtype), np.cumsum(counts), end_id
                )
                offsets = sizes_to_offsets(counts + 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "part": np.full(len(counts), TaskContext.get().partitionId()),
                        "position": position + offsets[:-1],
                        "doc_tokens": counts + 1,
                        "ids": to_binary_array(terminated_ids, offsets),
                    }
                )
                position += len(terminated_ids)

    return docs.selectExpr("bigint(doc_id)", "text").mapInArrow(
        tokenize_partition, _TOKEN_SCHEMA
    )


def _split_into_pieces(
    docs: pa.RecordBatch, doc_starts: np.ndarray, ids: np.ndarray, window: int
) -> Columns:
    """Split documents at window boundaries, given their offsets in the global token stream."""
    doc_ends = doc_starts + docs["doc_tokens"].to_numpy()
    piece_counts = (doc_ends - 1) // window - doc_starts // window + 1
    doc_idx = get_row_indices(piece_counts)
    sequence_ids = concat_ranges(doc_starts // window, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * window)
    lengths = np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * window) - piece_starts
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "start": piece_starts - doc_starts[doc_idx],
        "length": lengths,
        "doc_tokens": docs["doc_tokens"].take(doc_idx),
        "sequence_id": sequence_ids,
        "offset": piece_starts - sequence_ids * window,
        "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
    }
