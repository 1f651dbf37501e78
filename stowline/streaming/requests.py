"""Exactly-once stream processing of storage requests.

Each micro-batch runs through the batch job. Names in use and processed requests are tracked in the
store rather than in streaming state, so nothing expires and nothing is held in memory.

The inventory is read once, at stream startup. The lookup tables that every batch reads are
compacted periodically, so the number of directories a batch opens stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stowline.operators.labels import Labels
from stowline.plans.storage import ingest, merge_split, warehouse
from stowline.plans.storage.payloads import DEFAULT_LABELS
from stowline.sources.store import TableStore
from stowline.streaming import runner

MAX_SEGMENTS = 32


def start_ingest(
    requests: DataFrame,
    inventory: DataFrame,
    store: TableStore,
    *,
    labels: Labels = DEFAULT_LABELS,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of storage requests into ``store``."""
    inventory_snapshot = warehouse.build_inventory_snapshot(inventory)

    def commit_batch(batch_df: DataFrame, batch_name: str) -> None:
        ingest.ingest(
            batch_df, inventory_snapshot, store, labels=labels, batch=batch_name
        )
        store.compact(["entity", ingest.OUTCOMES], MAX_SEGMENTS)

    return runner.start(requests, store, "ingest", commit_batch, every)


def start_merge_split(
    requests: DataFrame,
    inventory: DataFrame,
    store: TableStore,
    *,
    labels: Labels = DEFAULT_LABELS,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a stream of merge and split requests to ``store``."""
    inventory_snapshot = warehouse.build_inventory_snapshot(inventory)

    def commit_batch(batch_df: DataFrame, batch_name: str) -> None:
        merge_split.apply(
            batch_df, inventory_snapshot, store, labels=labels, batch=batch_name
        )
        store.compact(["entity", merge_split.OUTCOMES], MAX_SEGMENTS)

    return runner.start(requests, store, "merge_split", commit_batch, every)
