"""Merge-on-read tables for streaming upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stowline.sources.store import TableStore


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose rows are combined per key by a commutative, associative ``merge`` function.

    A batch only appends its own rows, so write cost doesn't grow with the table; rows are merged
    at read time. The table is compacted every ``max_pieces`` batches.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_pieces: int = 32

    def read(self, store: TableStore) -> DataFrame:
        """Return the current merged row for each key."""
        return self.merge(store.read(self.name))

    def upsert(
        self, rows: DataFrame, store: TableStore, batch: str, **extra_appends: DataFrame
    ) -> None:
        """Upsert a batch of rows, appending ``extra_appends`` to other tables in the same commit."""
        if store.piece_count(self.name) < self.max_pieces:
            store.commit(batch, append={self.name: self.merge(rows), **extra_appends})
        else:
            version = store.version()
            merged_df = self.merge(rows.unionByName(store.read(self.name)))
            store.commit(
                batch,
                replace={self.name: merged_df},
                append=extra_appends,
                based_on=version,
            )
