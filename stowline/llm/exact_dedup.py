"""Exact deduplication against a text index that supports inserts and deletes.

Texts are duplicates if they are identical after ASCII lowercasing; null counts as empty. The index
is partitioned into *shards* by SHA-256 digest. Each shard stores a cuckoo filter and its keys, and
splits its texts into *buckets* small enough to fit in memory.

A filter miss means the text is new, so no stored text is fetched for it. A hit is verified against
the content in its bucket, so false positives never cause a document to be dropped.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.arrays import iter_chunk_slices
from stowline.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    CHUNK_BYTES,
    Columns,
    arrow_schema,
    map_chunks,
    configure_workers,
)
from stowline.llm.cuckoo import CuckooFilter
from stowline.operators.joins import lookup_join
from stowline.sources.scratch import materialize, materialize_final_result
from stowline.sources.store import TableStore
from stowline.sources.tables import create_inline_table

_DOCUMENTS_PER_SHARD = 200_000
_BUCKETS_PER_SHARD = 256
_DIGEST_BYTES = 32
_ROWS_PER_BATCH = 512
_MAX_BUFFERED_TEXTS = 16

_FILTER_SCHEMA = "shard long, slots binary, keys binary"
_CANDIDATE_SCHEMA = "digest binary, content binary, keep_id long, group_size long"
_ENTRY_SCHEMA = f"shard long, bucket long, {_CANDIDATE_SCHEMA}"
# Tasks read and write both row types. A shard's filter row has a null bucket, so it sorts first.
_ENTRY_OR_FILTER_SCHEMA = f"{_ENTRY_SCHEMA}, slots binary, keys binary"

Row = dict[str, Any]


@dataclass(frozen=True)
class TextIndex:
    """An immutable index of distinct texts. Inserts and deletes return a new index.

    ``filters`` has one row per shard. ``entries`` has one row per text, with its ``digest``,
    ``content``, ``group_size`` (the number of rows inserted with that text) and ``keep_id`` (their
    highest id).
    """

    shards: int
    filters: DataFrame
    entries: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> TextIndex:
        """Create an empty index sharded for ``expected_documents``. Filters resize as needed."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(
            math.ceil(expected_documents / _DOCUMENTS_PER_SHARD), 8 * shuffle_partitions
        )
        return cls(
            num_shards,
            create_inline_table(spark, [], _FILTER_SCHEMA),
            create_inline_table(spark, [], _ENTRY_SCHEMA),
        )

    @classmethod
    def load(cls, store: TableStore) -> TextIndex:
        return cls(store.counter("shards"), **store.read_all(["filters", "entries"]))

    def save(self, store: TableStore, based_on: int) -> None:
        """Overwrite the index in ``store``. ``based_on`` is the store's version at load time."""
        tables = {"filters": self.filters, "entries": self.entries}
        store.commit(
            replace=tables, counters={"shards": self.shards}, based_on=based_on
        )

    def insert(self, docs: DataFrame) -> TextIndex:
        """Insert the rows of ``docs``, pre-aggregating duplicates before the shuffle."""
        input_df = docs.selectExpr("bigint(doc_id)", "text")
        output_schema = arrow_schema(_CANDIDATE_SCHEMA)
        candidates_df = self._addressed(
            input_df.mapInArrow(
                lambda batches: _deduplicate_batches(batches, output_schema),
                _CANDIDATE_SCHEMA,
            )
        )
        hits_df = self.hits(compute_digests(docs))
        matched_df = self.entries.join(hits_df, "digest", "left_semi")
        updated_df = self._by_shard(
            _insert, matched_df.withColumn("stored", F.lit(True)), candidates_df
        )
        unchanged_df = self.entries.join(hits_df, "digest", "left_anti")
        upserted_df = updated_df.filter("digest IS NOT NULL").select(
            self.entries.columns
        )
        return replace(
            self,
            filters=_select_filters(updated_df),
            entries=upserted_df.unionByName(unchanged_df),
        )

    def delete(self, docs: DataFrame) -> TextIndex:
        """Delete the texts of ``docs`` and all their duplicates. Unindexed texts are ignored."""
        hits_df = self.hits(compute_digests(docs))
        updated_df = self._by_shard(_delete, self._addressed(hits_df))
        remaining_df = self.entries.join(hits_df, "digest", "left_anti")
        return replace(self, filters=_select_filters(updated_df), entries=remaining_df)

    def hits(self, digests_df: DataFrame) -> DataFrame:
        """Return each distinct ``digest`` that matches the filters, with rare false positives."""
        distinct_df = digests_df.select("digest").distinct()
        if self.filters.isEmpty():
            return distinct_df.limit(0)
        return self._by_shard(_probe, self._addressed(distinct_df)).select("digest")

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return the :func:`deduplicate` output for the ``docs`` whose text is in the index."""
        groups_df = self.entries.select("digest", "keep_id", "group_size")
        return lookup_join(
            compute_digests(docs).distinct(), groups_df, "digest", "inner"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def _addressed(self, rows: DataFrame) -> DataFrame:
        digest_prefix = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
        bucket = (
            F.call_function("div", digest_prefix, F.lit(self.shards))
            % _BUCKETS_PER_SHARD
        )
        return rows.withColumns(
            {"shard": digest_prefix % self.shards, "bucket": bucket}
        )

    def _by_shard(self, operation: _ShardOperation, *dfs: DataFrame) -> DataFrame:
        """Apply ``operation`` to each shard's rows, sorted by bucket with stored rows first."""
        configure_workers(self.filters.sparkSession)
        combined_df = self.filters.withColumn("stored", F.lit(True))
        output_schema = arrow_schema(_ENTRY_OR_FILTER_SCHEMA)
        for df in (self.entries.limit(0), *dfs):
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = _apply_per_shard(operation, batches)
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, output_schema)

        combined_df = combined_df.repartition("shard").sortWithinPartitions(
            "shard", "bucket", F.desc("stored")
        )
        return materialize(
            combined_df.mapInArrow(process_partition, _ENTRY_OR_FILTER_SCHEMA),
            options=LARGE_ROW_PARQUET_OPTIONS,
        )


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest)`` for each row, using the SHA-256 of its normalized text."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        digests = [
            hashlib.sha256(content).digest()
            for content in _normalize_texts(batch["text"])
        ]
        return {"doc_id": batch["doc_id"], "digest": digests}

    input_df = docs.selectExpr("bigint(doc_id)", "text")
    return map_chunks(input_df, "text", hash_batch, "doc_id long, digest binary")


def deduplicate(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` by building a new index.

    Of the ``group_size`` rows with equal texts, the one with the highest ``doc_id`` is kept. Null
    and empty texts are equal, and texts of any length are compared in full. Duplicate rows all
    count toward ``group_size`` but are reported once. A null ``doc_id`` ranks below all others.
    Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    return materialize_final_result(
        spark, lambda: TextIndex.empty(spark, docs.count()).insert(docs).verdicts(docs)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each ``doc_id`` that :func:`deduplicate` keeps.

    Rows with a null ``doc_id`` are dropped. If several rows share an id, the smallest is kept,
    comparing columns in order.
    """
    kept_ids_df = deduplicate(docs).filter("kept").select("doc_id")
    kept_df = docs.selectExpr("bigint(doc_id)", "struct(*) AS row").join(
        kept_ids_df, "doc_id", "left_semi"
    )
    return kept_df.groupBy("doc_id").agg(F.min("row").alias("row")).select("row.*")


class _Shard:
    """A shard's cuckoo filter and the keys needed to rebuild it on overflow."""

    def __init__(self, number: int, slots: bytes | None = None, keys: bytes = b""):
        self.number = number
        self.filter = CuckooFilter(slots)
        self.keys = {
            keys[offset : offset + _DIGEST_BYTES]
            for offset in range(0, len(keys), _DIGEST_BYTES)
        }

    def as_row(self) -> Row:
        keys = b"".join(sorted(self.keys))
        return {"shard": self.number, "slots": self.filter.to_bytes(), "keys": keys}


_ShardOperation = Callable[[_Shard, Iterable[Row]], Iterator[Row]]


def _apply_per_shard(
    operation: _ShardOperation, batches: Iterator[pa.RecordBatch]
) -> Iterator[Row]:
    rows = (
        row
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["content"], CHUNK_BYTES)
        for row in batch[chunk_slice].to_pylist()
    )
    for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
        first_row = next(shard_rows)
        if first_row["digest"] is None:
            yield from operation(
                _Shard(shard_id, first_row["slots"], first_row["keys"]), shard_rows
            )
        else:
            yield from operation(_Shard(shard_id), chain([first_row], shard_rows))


def _insert(shard: _Shard, rows: Iterable[Row]) -> Iterator[Row]:
    for _, bucket_rows in groupby(rows, itemgetter("bucket")):
        entries: dict[bytes, Row] = {}
        for row in bucket_rows:
            digest = row["digest"]
            if row["stored"]:
                entries[digest] = row
            elif digest in shard.filter and (entry := entries.get(digest)):
                if entry["content"] != row["content"]:
                    raise ValueError(
                        f"The index holds another text under {digest.hex()}"
                    )
                _merge_into_group(entry, row["keep_id"], row["group_size"])
            else:
                shard.filter.add(digest, shard.keys)
                shard.keys.add(digest)
                entries[digest] = row
        yield from entries.values()
    yield shard.as_row()


def _delete(shard: _Shard, rows: Iterable[Row]) -> Iterator[Row]:
    for digest in shard.keys.intersection(row["digest"] for row in rows):
        shard.filter.remove(digest)
        shard.keys.remove(digest)
    yield shard.as_row()


def _probe(shard: _Shard, rows: Iterable[Row]) -> Iterator[Row]:
    return (row for row in rows if row["digest"] in shard.filter)


def _select_filters(rows: DataFrame) -> DataFrame:
    return rows.filter("digest IS NULL").select("shard", "slots", "keys")


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return pc.ascii_lower(texts).fill_null("").cast(pa.binary()).to_pylist()


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per distinct text.

    The most frequent texts are buffered across batches, so a task emits them only once.
    """
    groups: dict[bytes, Row] = {}
    for batch in batches:
        for doc_id, content in zip(
            batch["doc_id"].to_pylist(), _normalize_texts(batch["text"])
        ):
            if content not in groups:
                digest = hashlib.sha256(content).digest()
                groups[content] = dict(
                    digest=digest, content=content, keep_id=None, group_size=0
                )
            _merge_into_group(groups[content], doc_id, 1)
        largest_groups = heapq.nlargest(
            _MAX_BUFFERED_TEXTS, groups.values(), itemgetter("group_size")
        )
        buffered = {
            group["content"]: groups.pop(group["content"]) for group in largest_groups
        }
        yield pa.RecordBatch.from_pylist(list(groups.values()), schema)
        groups = buffered
    yield pa.RecordBatch.from_pylist(list(groups.values()), schema)


def _merge_into_group(group: Row, max_id: int | None, rows: int) -> None:
    group["group_size"] += rows
    if max_id is not None and (group["keep_id"] is None or max_id > group["keep_id"]):
        group["keep_id"] = max_id
