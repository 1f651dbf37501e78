"""Compute a corpus-wide aggregate for every n-gram and attach it to each occurrence.

A row-based version needs a ``groupBy`` on the n-gram and a join back, with several rows per word
of the corpus. This module runs the same two shuffles on arrays instead:

1. Documents are materialized once as *blocks* of word hashes, a few megabytes each.
2. Each block pre-aggregates its n-grams and sends them to *shards*, which are hash ranges.
3. Each shard merges the partial aggregates and responds in request order, so keys aren't sent back.

A block emits each distinct n-gram only once, so frequent n-grams cause no skew.
N-grams are identified by 64-bit hashes, computed after ASCII lowercasing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    HashGroups,
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
)
from stowline.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    Columns,
    arrow_schema,
    map_chunks,
)
from stowline.llm.words import Words
from stowline.operators.columns import union_by_name
from stowline.sources.scratch import materialize_measured

_WORDS_PER_SHARD = 600_000

_BLOCK_ARRAYS_SCHEMA = "size long, per_line binary, vocabulary binary, codes binary"
_REQUEST_SCHEMA = "block long, shard int, keys binary, own binary"
_RESPONSE_SCHEMA = "block long, shard int, changes binary, found long"


class Block(NamedTuple):
    """A batch of documents: non-text columns, word hashes, and word counts per text and line."""

    docs: pa.RecordBatch
    words: np.ndarray
    counts: np.ndarray
    per_line: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.docs[name].to_numpy(zero_copy_only=False)


# Returns a block's keys (unsigned hashes) and a 64-bit integer for each. Must be deterministic.
KeyExtractor = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class BlockAggregates(NamedTuple):
    """A block's keys in their original order, each with its aggregate over the whole corpus."""

    keys: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class CorpusAggregates:
    """Materialized shard responses. ``distinct`` counts the keys with a nonzero aggregate."""

    occurrences: KeyExtractor
    combine: np.ufunc
    answers: DataFrame
    distinct: int


class WordBlocks:
    """A table with a ``text`` column, stored as blocks. Its other columns should be narrow."""

    def __init__(self, docs: DataFrame):
        metadata_schema = (
            docs.drop("text").withColumn("n_words", F.expr("0L")).schema.simpleString()
        )
        blocks_df = map_chunks(
            docs,
            "text",
            _serialize_block,
            f"docs array<{metadata_schema}>, {_BLOCK_ARRAYS_SCHEMA}",
        )
        self._table, total_words = materialize_measured(
            blocks_df.withColumn("block", F.monotonically_increasing_id()),
            F.sum("size"),
            options={**LARGE_ROW_PARQUET_OPTIONS, "compression": "none"},
        )
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._shards = max((total_words or 0) // _WORDS_PER_SHARD, shuffle_partitions)

    def documents(self) -> DataFrame:
        """Return each document's non-text columns and its ``n_words``."""
        return self._table.select(F.inline("docs"))

    def tally(
        self, key_extractor: KeyExtractor, combine: np.ufunc = np.add, waves: int = 1
    ) -> CorpusAggregates:
        """Aggregate values by key across all blocks.

        With ``waves`` > 1, the keys are shuffled in that many passes to reduce peak disk usage.
        """

        def aggregate_shard(requests: pa.Table) -> pa.Table:
            return _aggregate_shard_requests(requests, combine)

        wave_results = []
        for wave in range(waves):
            build_requests = partial(
                _build_shard_requests, key_extractor, combine, self._shards, wave, waves
            )
            requests_df = map_chunks(
                self._table, "codes", build_requests, _REQUEST_SCHEMA, size=1
            )
            responses_df = requests_df.groupBy("shard").applyInArrow(
                aggregate_shard, _RESPONSE_SCHEMA
            )
            options = {**LARGE_ROW_PARQUET_OPTIONS, "compression": "zstd"}
            wave_results.append(
                materialize_measured(responses_df, F.sum("found"), options=options)
            )
        response_dfs, distinct_counts = zip(*wave_results)
        return CorpusAggregates(
            key_extractor,
            combine,
            union_by_name(response_dfs),
            sum(filter(None, distinct_counts)),
        )

    def map(
        self,
        aggregates: Sequence[CorpusAggregates],
        func: Callable[..., Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each :class:`Block` and one :class:`BlockAggregates` per aggregate."""
        output_schema = arrow_schema(schema)
        agg_specs = [(agg.occurrences, agg.combine) for agg in aggregates]

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = _deserialize_block(row)
            block_aggregates = (
                _merge_shard_responses(
                    block, *spec, responses.filter(pc.equal(responses["tally"], i))
                )
                for i, spec in enumerate(agg_specs)
            )
            return pa.Table.from_pydict(func(block, *block_aggregates), output_schema)

        responses_df = union_by_name(
            agg.answers.withColumn("tally", F.lit(i))
            for i, agg in enumerate(aggregates)
        )
        cogrouped = self._table.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def _serialize_block(batch: pa.RecordBatch) -> Columns:
    words = Words(pc.ascii_lower(batch["text"]))
    encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
    metadata = batch.drop_columns("text").append_column(
        "n_words", pa.array(words.counts)
    )
    return {
        "docs": pa.ListArray.from_arrays(
            [0, len(metadata)], metadata.to_struct_array()
        ),
        "size": [len(encoded)],
        "per_line": [_compress(words.per_line())],
        "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
        "codes": [_compress(encoded.indices.to_numpy())],
    }


def _deserialize_block(row: pa.Table | pa.RecordBatch) -> Block:
    per_line, codes = (
        _decompress(row[name][0].as_py()) for name in ("per_line", "codes")
    )
    vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
    docs = pa.RecordBatch.from_struct_array(row["docs"][0].values)
    return Block(docs, vocabulary[codes], docs["n_words"].to_numpy(), per_line)


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers. Small values compress far better as byte planes."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.ravel()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _decompress(compressed: bytes) -> np.ndarray:
    planes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd", asbytes=True
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
        .astype(np.int64)
    )


def _build_shard_requests(
    key_extractor: KeyExtractor,
    combine: np.ufunc,
    shards: int,
    wave: int,
    waves: int,
    row: pa.RecordBatch,
) -> Columns:
    keys, values = key_extractor(_deserialize_block(row))
    if waves > 1:
        wave_indices = np.flatnonzero(_assign_shards(keys, waves) == wave)
        keys = keys[wave_indices]
        values = values[wave_indices]
    groups = HashGroups(keys)
    shard_ids, sizes = np.unique(
        _assign_shards(groups.keys, shards * waves), return_counts=True
    )
    return {
        "block": pa.repeat(row["block"][0], len(shard_ids)),
        "shard": shard_ids,
        "keys": to_binary_array(groups.keys, sizes_to_offsets(sizes)),
        "own": to_binary_array(groups.reduce(values, combine), sizes_to_offsets(sizes)),
    }


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * shards >> 32).astype(np.int32)


def _aggregate_shard_requests(requests: pa.Table, combine: np.ufunc) -> pa.Table:
    """Return the deltas between the corpus totals and each block's partial aggregates.

    Most deltas are 0, so they compress well.
    """
    keys, offsets = get_bytes_and_offsets(requests["keys"].combine_chunks())
    partials = get_bytes_and_offsets(requests["own"].combine_chunks())[0].view(np.int64)
    groups = HashGroups(keys.view(np.uint64))
    totals = groups.reduce(partials, combine)
    distinct_counts = np.zeros(len(requests), np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    return (
        requests.select(["block", "shard"])
        .append_column(
            "changes", to_binary_array(groups.spread(totals) - partials, offsets // 8)
        )
        .append_column("found", pa.array(distinct_counts))
    )


def _merge_shard_responses(
    block: Block, key_extractor: KeyExtractor, combine: np.ufunc, responses: pa.Table
) -> BlockAggregates:
    keys, values = key_extractor(block)
    groups = HashGroups(keys)
    deltas = get_bytes_and_offsets(
        responses.sort_by("shard")["changes"].combine_chunks()
    )[0].view(np.int64)
    return BlockAggregates(keys, groups.spread(groups.reduce(values, combine) + deltas))
