"""Maintain the latest settings for each resource from updates that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.operators.groups import keep_last
from stowline.sources.store import TableStore
from stowline.streaming import runner
from stowline.streaming.upserts import MergeOnReadTable

SETTING = ["resource_type", "resource_id", "setting_group"]
CURRENT_SETTINGS = MergeOnReadTable(
    "current_settings", lambda df: keep_last(df, SETTING, "seq")
)
SET_ASIDE = "settings_set_aside"


def start_settings_upsert(
    updates_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of settings updates into :data:`CURRENT_SETTINGS`.

    Updates with a null resource type or ID are quarantined in :data:`SET_ASIDE`.
    """

    def commit_batch(batch_df: DataFrame, batch_name: str) -> None:
        has_resource_key = F.expr(
            "resource_type IS NOT NULL AND resource_id IS NOT NULL"
        )
        valid_df = batch_df.filter(has_resource_key).fillna("null", "setting_group")
        CURRENT_SETTINGS.upsert(
            valid_df,
            store,
            batch_name,
            **{SET_ASIDE: batch_df.filter(~has_resource_key)},
        )

    return runner.start(updates_df, store, CURRENT_SETTINGS.name, commit_batch, every)
