"""Tests that streams match batch results despite batching, late data, duplicates and restarts."""

import json
import uuid
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stowline.plans.storage import merge_split
from stowline.sources.store import TableStore
from stowline.streaming import monitoring, requests, runner, settings
from tests.support import (
    SimulatedInterruption,
    create_arrow_table,
    create_df,
    collect_tuples,
)

NOON = datetime(2024, 1, 1, 12)


class FailAfterCommit(TableStore):
    """Store that fails after committing a batch, before the stream checkpoints it, forcing a replay."""

    def commit(self, *args, **kwargs):
        super().commit(*args, **kwargs)
        raise SimulatedInterruption


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the landing directory and returns a stream over it."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch(table, *rows):
        pq.write_table(
            create_arrow_table(table, rows)[0],
            landing_dir / f"{uuid.uuid4().hex}.parquet",
        )
        return runner.read_stream(spark, str(landing_dir), table)

    return write_batch


@pytest.fixture
def inventory(spark):
    return create_df(spark, "storage_inventory", [(10, "A", "live", False)])


def record(identifier, organization="A"):
    return {"organization_id": organization, "identifier": identifier, "capacity_gb": 1}


def request(request_id, identifier, minutes=0, exempt=None, organization="A"):
    event_time = None if minutes is None else NOON + timedelta(minutes=minutes)
    return request_id, event_time, json.dumps(record(identifier, organization)), exempt


def test_chained_merges_span_micro_batches(deliver, inventory, store):
    def make_merge_request(request_id, identifiers):
        return (
            request_id,
            None,
            "merge",
            [1, 2],
            json.dumps([record(identifier) for identifier in identifiers]),
        )

    for batch in (
        [make_merge_request(1, "a"), make_merge_request(2, "ab")],
        [
            make_merge_request(1, "a"),
            make_merge_request(3, "bc"),
            make_merge_request(4, "a"),
        ],
    ):
        stream_df = deliver("merge_split_requests", *batch)
        requests.start_merge_split(stream_df, inventory, store).awaitTermination()
    outcomes = collect_tuples(
        merge_split.add_stored_counts(store), "request_id", "rule", "edges_added"
    )
    assert outcomes == [(1, None, 2), (2, "V7", 0), (3, None, 4), (4, "V7", 0)]


def test_hourly_counts_use_event_time_and_deduplicate_requests(
    spark, deliver, inventory, store
):
    stream_df = deliver(
        "storage_requests", request(5, "a", 59), request(6, "live", 60 * 24 * 9)
    )
    with pytest.raises(StreamingQueryException):
        failing_store = FailAfterCommit(spark, store.root)
        monitoring.start_hourly_validation(
            stream_df, inventory, failing_store
        ).awaitTermination()
    deliver(
        "storage_requests", request(5, "a", 59), request(1, "a"), request(2, "a", None)
    )
    monitoring.start_hourly_validation(stream_df, inventory, store).awaitTermination()
    assert collect_tuples(monitoring.HOURLY_OUTCOMES.read(store)) == [
        (NOON, "Success", 2, 1, 5),
        (NOON + timedelta(days=9), "A3", 1, 6, 6),
    ]


def test_late_request_merges_two_sessions(deliver, store):
    def ingest_and_get_sessions(*rows):
        stream_df = deliver("storage_requests", *rows)
        monitoring.start_upload_activity(stream_df, store).awaitTermination()
        sessions = collect_tuples(monitoring.upload_sessions(store))
        return [
            (organization, (end - start).total_seconds(), count)
            for organization, start, end, count in sessions
        ]

    initial_requests = [
        request(1, "a", 10),
        request(2, "a", 70),
        request(3, "a", 100.001),
    ]
    assert ingest_and_get_sessions(*initial_requests) == [("A", 0, 1)] * 3
    late_requests = [
        request(4, "a", 40),
        initial_requests[0],
        request(5, "a", 85, organization=7),
    ]
    assert ingest_and_get_sessions(*late_requests) == [("A", 3600, 3), ("A", 0, 1)]


def test_settings_upsert_keeps_latest_record_across_compaction(
    deliver, store, monkeypatch
):
    table = replace(settings.CURRENT_SETTINGS, max_pieces=2)
    monkeypatch.setattr(settings, "CURRENT_SETTINGS", table)
    for batch in (
        [(5, "USER", 1, None, None), (6, None, 1, "g", "1")],
        [(2, "ORG", 1, "null", "{")],
        [(3, "USER", 1, "null", "old")],
        [(4, "USER", 1, None, "old"), (1, "ORG", 1, None, "old")],
    ):
        settings.start_settings_upsert(
            deliver("resource_settings", *batch), store
        ).awaitTermination()
    assert store.piece_count(table.name) == 2
    assert collect_tuples(table.read(store), "seq", "setting_group", "settings") == [
        (2, "null", "{"),
        (5, "null", None),
    ]
    assert collect_tuples(store.read(settings.SET_ASIDE), "seq") == [(6,)]
