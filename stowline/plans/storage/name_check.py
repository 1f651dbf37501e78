"""Name availability checks: an exact SQL lookup and a fast, approximate Bloom filter check."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stowline.operators import bloom
from stowline.plans.storage.names import (
    NAME,
    is_live,
    get_live_names,
    with_requested_name,
)
from stowline.sources.store import TableStore

BLOOM_FILTER_TABLE = "live_name_summary"


def register_name_holders(inventory: DataFrame) -> None:
    """Register the SQL table function ``name_holders(organization, name[, exempt_name])``.

    It always returns one row, ``(holders, lowest_entity_id)``, aggregating the live storages with
    that name. A ``LATERAL`` call is decorrelated into a join against per-name aggregates rather
    than run once per row, as long as its arguments appear only in equality predicates.
    """
    inventory.filter(is_live()).createOrReplaceTempView("live_storages")
    inventory.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION name_holders(
            organization STRING, name STRING, exempt_name STRING DEFAULT '')
        RETURNS TABLE (holders BIGINT, lowest_entity_id BIGINT)
        RETURN
            SELECT count(*), min(entity_id)
            FROM live_storages
            WHERE organization_id = organization
              AND identifier = if(name = coalesce(exempt_name, ''), NULL, name)
    """)


def save_bloom_filter(inventory: DataFrame, store: TableStore) -> None:
    """Save a Bloom filter of the live names, using about two bytes per storage."""
    live_names = get_live_names(inventory)
    num_words = bloom.optimal_word_count(live_names.count())
    store.commit(
        replace={BLOOM_FILTER_TABLE: bloom.build(live_names, NAME, num_words)},
        counters={BLOOM_FILTER_TABLE: num_words},
    )


def screen_requested_names(requests: DataFrame, store: TableStore) -> DataFrame:
    """Add a ``maybe_taken`` flag to each requested name. Only flagged names need the exact check."""
    requested_names = (
        with_requested_name(requests).select("request_id", *NAME).dropna().distinct()
    )
    return bloom.probe(
        requested_names,
        NAME,
        store.read(BLOOM_FILTER_TABLE),
        store.counter(BLOOM_FILTER_TABLE),
        "maybe_taken",
    )
