"""A directory of Parquet tables with atomic multi-table commits.

A batch writes a new segment (a directory of data files) per table, then publishes one numbered
manifest that lists them. Readers follow the manifests, so they never see a partially written batch.
Files are never overwritten or deleted. Concurrency control is optimistic: if two jobs modify the
same table concurrently, the later commit fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowline.session import run_concurrently
from stowline.sources.files import HadoopPath
from stowline.sources.scratch import new_scratch_path
from stowline.sources.tables import conform_to_schema


class ConcurrentModificationError(RuntimeError):
    """Another job modified a table after this job's base version. Retrying is safe."""


class TableStore:
    """A versioned table store that holds a job's output and the state it resumes from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._known: list[dict[str, Any]] = []

    @classmethod
    def temporary(
        cls, spark: SparkSession, tables: Mapping[str, DataFrame] | None = None
    ) -> TableStore:
        """Create an application-scoped store, seeded with copies of ``tables``."""
        store = cls(spark, new_scratch_path(spark, "store"))
        if tables:
            store.commit(replace=tables)
        return store

    def version(self) -> int:
        """Return the current version, which is the number of committed batches."""
        return len(self._manifests())

    def version_of(self, *inputs: DataFrame) -> int:
        """Return the latest version at which ``inputs`` were up to date, for use as ``based_on``.

        This is the current version, unless they read a table in this store that has since changed.
        """
        manifests = self._manifests()
        scanned = {
            tuple(file.split("/")[-3:-1]) for df in inputs for file in df.inputFiles()
        }
        stale_from: dict[str, int] = {}
        for version, manifest in enumerate(manifests):
            for table, segment in manifest["tables"].items():
                if (table, segment["folder"]) in scanned:
                    stale_from[table] = len(manifests)
                elif table in stale_from:
                    stale_from[table] = min(stale_from[table], version)
        return min(stale_from.values(), default=len(manifests))

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(manifest["batch"] == batch for manifest in self._manifests())

    def has_table(self, table: str) -> bool:
        return bool(self._pieces(table))

    def piece_count(self, table: str) -> int:
        """Return the table's current number of segments, one per contributing batch."""
        return len(self._pieces(table))

    def counter(self, name: str) -> int:
        """Return a counter's last committed value, such as the highest assigned id; 0 if unset."""
        values = [
            m["counters"][name] for m in self._manifests() if name in m["counters"]
        ]
        return values[-1] if values else 0

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the table. Later commits don't affect the returned DataFrame."""
        return self.read_all([table])[table]

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read a consistent snapshot of several tables, all at the same version."""
        manifests = self._manifests()
        return {
            table: self._scan(table, _get_current_segments(manifests, table))
            for table in tables
        }

    def read_batch(self, batch: str, table: str) -> DataFrame:
        """Read the rows that a named batch wrote to a table."""
        manifests = [
            manifest for manifest in self._manifests() if manifest["batch"] == batch
        ]
        return self._scan(table, _get_current_segments(manifests, table))

    def commit(
        self,
        batch: str | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        counters: Mapping[str, int] | None = None,
        based_on: int | None = None,
    ) -> None:
        """Append to some tables and replace others in one atomic commit.

        Named batches are idempotent: committing the same name again is a no-op. A job that reads
        from the store should pass the :meth:`version` from before its reads as ``based_on``.
        """
        if batch is not None and self.has_batch(batch):
            return
        manifests = self._manifests()
        tables = dict(replace or {})
        for table, df in (append or {}).items():
            segments = _get_current_segments(manifests, table)
            tables[table] = (
                conform_to_schema(df, _get_segment_schema(segments)) if segments else df
            )
        attempt_id = f"{len(manifests):08d}-{uuid.uuid4().hex}"
        run_concurrently(
            self.spark,
            [
                partial(self.write_files, table, df, attempt_id)
                for table, df in tables.items()
            ],
        )
        manifest = {
            "batch": batch,
            "counters": dict(counters or {}),
            "tables": {
                table: {
                    "folder": attempt_id,
                    "replaces": table in (replace or {}),
                    "schema": df.schema.jsonValue(),
                }
                for table, df in tables.items()
            },
        }
        self._publish(manifest, len(manifests) if based_on is None else based_on)

    def compact(self, tables: Iterable[str], max_segments: int) -> None:
        """Compact each table that has at least ``max_segments`` segments into a single one."""
        version = self.version()
        if fragmented := [
            table for table in tables if self.piece_count(table) >= max_segments
        ]:
            self.commit(replace=self.read_all(fragmented), based_on=version)

    def write_files(self, table: str, df: DataFrame, attempt_id: str) -> None:
        """Write one table's segment. It is not visible to readers until the batch is committed."""
        df.write.parquet(f"{self.root}/{table}/{attempt_id}")

    def _publish(self, manifest: dict[str, Any], based_on: int) -> None:
        manifests = self._manifests()
        for other in manifests[based_on:]:
            if conflicts := manifest["tables"].keys() & other["tables"].keys():
                raise ConcurrentModificationError(
                    f"{sorted(conflicts)} changed in {self.root}"
                )
        self._manifest_file(len(manifests)).publish_text(json.dumps(manifest))

    def _manifest_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_batches/{version:08d}.json")

    def _manifests(self) -> list[dict[str, Any]]:
        manifests = list(self._known)
        while (next_file := self._manifest_file(len(manifests))).exists():
            manifests.append(json.loads(next_file.read_text()))
        self._known = manifests
        return manifests

    def _pieces(self, table: str) -> list[dict[str, Any]]:
        return _get_current_segments(self._manifests(), table)

    def _scan(self, table: str, segments: list[dict[str, Any]]) -> DataFrame:
        if not segments:
            raise KeyError(f"No table {table} in {self.root}")
        paths = [f"{self.root}/{table}/{segment['folder']}" for segment in segments]
        return self.spark.read.schema(_get_segment_schema(segments)).parquet(*paths)


def _get_current_segments(
    manifests: list[dict[str, Any]], table: str
) -> list[dict[str, Any]]:
    """Return a table's segments, starting from its most recent replacement."""
    segments = [
        manifest["tables"][table]
        for manifest in manifests
        if table in manifest["tables"]
    ]
    start = max(
        (i for i, segment in enumerate(segments) if segment["replaces"]), default=0
    )
    return segments[start:]


def _get_segment_schema(segments: list[dict[str, Any]]) -> StructType:
    return StructType.fromJson(segments[0]["schema"])
