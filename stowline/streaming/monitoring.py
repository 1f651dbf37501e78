"""Streaming metrics for storage requests.

Each request is counted once, by event time, no matter how late it or its duplicates arrive. There
is therefore no watermark and every request is kept in state; use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.times import start_of_hour, to_epoch_millis
from stowline.operators.labels import Labels
from stowline.plans.storage import ingest, names, payloads
from stowline.sources.scratch import materialize
from stowline.sources.store import TableStore
from stowline.streaming import runner
from stowline.streaming.upserts import MergeOnReadTable

SESSION_GAP = timedelta(minutes=30)


def _aggregate_request_counts(
    df: DataFrame, keys: list[str], min_col: str, max_col: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        F.min(min_col).alias(min_col),
        F.max(max_col).alias(max_col),
    )


HOURLY_OUTCOMES = MergeOnReadTable(
    "hourly_outcomes",
    lambda df: _aggregate_request_counts(
        df, ["hour_start", "outcome"], "first_request_id", "last_request_id"
    ),
)
UPLOAD_ACTIVITY = MergeOnReadTable(
    "upload_activity",
    lambda df: _aggregate_request_counts(
        df, ["organization_id", "slot"], "first_at", "last_at"
    ),
)


def start_hourly_validation(
    requests: DataFrame,
    inventory: DataFrame,
    store: TableStore,
    *,
    labels: Labels = payloads.DEFAULT_LABELS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`HOURLY_OUTCOMES`, the request counts by submission hour and outcome.

    Each request is validated independently. Names are looked up per micro-batch because a
    stream-static join could neither split a skewed name key nor avoid shuffling the inventory on
    every trigger.
    """
    checked_df = (
        payloads.check(
            payloads.decode(requests.filter("submitted_at IS NOT NULL"), labels)
        )
        .withColumn("hour_start", start_of_hour(F.col("submitted_at")))
        .select("request_id", "hour_start", *names.NAME, "own_rule", "exempt")
    )

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        live_names = names.prefilter_by_batch_keys(
            names.get_live_names(inventory), batch_df, batch_df.count()
        )
        return ingest.judge_alone(
            batch_df, names.count_storages_per_name(live_names)
        ).selectExpr(
            "hour_start",
            "coalesce(rule, status) AS outcome",
            "1L AS requests",
            "request_id AS first_request_id",
            "request_id AS last_request_id",
        )

    return _start_deduplicated_aggregation(
        checked_df, validate_batch, HOURLY_OUTCOMES, store, every
    )


def start_upload_activity(
    requests: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`UPLOAD_ACTIVITY`, from which :func:`upload_sessions` derives sessions.

    Requests are bucketed into tumbling windows (slots) the length of the session gap. An
    organization's requests in one slot always belong to the same session, so a slot only needs its
    first timestamp, last timestamp and count, regardless of request volume.
    """
    named_df = names.with_requested_name(requests)
    events_df = named_df.select(
        "request_id", "organization_id", "submitted_at"
    ).dropna()
    slot_millis = SESSION_GAP // timedelta(milliseconds=1)

    def assign_slots(batch_df: DataFrame) -> DataFrame:
        slot = F.floor(to_epoch_millis(F.col("submitted_at")) / slot_millis)
        return batch_df.withColumn("slot", slot).selectExpr(
            "organization_id",
            "slot",
            "1L AS requests",
            "submitted_at AS first_at",
            "submitted_at AS last_at",
        )

    return _start_deduplicated_aggregation(
        events_df, assign_slots, UPLOAD_ACTIVITY, store, every
    )


def upload_sessions(store: TableStore) -> DataFrame:
    """Sessionize each organization's requests, splitting on gaps over :data:`SESSION_GAP`."""
    org_window = Window.partitionBy("organization_id").orderBy("slot")
    is_new_session = F.col("first_at") - F.lag("last_at").over(org_window) > F.lit(
        SESSION_GAP
    )
    slots_df = (
        UPLOAD_ACTIVITY.read(store)
        .withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(org_window))
    )
    sessions_df = _aggregate_request_counts(
        slots_df, ["organization_id", "session"], "first_at", "last_at"
    )
    return sessions_df.select("organization_id", "first_at", "last_at", "requests")


def _start_deduplicated_aggregation(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: MergeOnReadTable,
    store: TableStore,
    every: str | None,
) -> StreamingQuery:
    def commit_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Materializing updates the streaming state once, even for a batch that the store skips.
        # The rows are read back outside the stream's session, where adaptive execution is disabled.
        table.upsert(transform(materialize(batch_df, store.spark)), store, batch_name)

    return runner.start(
        runner.deduplicate_stream(stream_df), store, table.name, commit_batch, every
    )
