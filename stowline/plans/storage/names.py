"""Helpers for storage names: the ``(organization_id, identifier)`` keys used by live storages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions import json_records
from stowline.operators import bloom
from stowline.operators.columns import with_columns_evaluated_once

NAME = ["organization_id", "identifier"]
BROADCAST_ROWS = 1_000_000
# At this load, the Bloom filter's false positive rate is about 25%.
_MOST_KEYS_PER_WORD = 16


def is_live() -> Column:
    """Whether an inventory row is neither deleted nor a duplicate. Null ``deleted`` is not live."""
    return F.expr("deleted <=> false AND is_duplicate_of IS NULL")


def get_live_names(inventory: DataFrame) -> DataFrame:
    """Return the non-null name of every live storage, without deduplicating."""
    return inventory.filter(is_live()).select(*NAME).dropna()


def count_storages_per_name(names: DataFrame) -> DataFrame:
    """Count the storages per distinct name, as ``holders``."""
    return names.groupBy(*NAME).agg(F.count("*").alias("holders"))


def prefilter_by_batch_keys(
    rows: DataFrame, batch: DataFrame, batch_size: int, keys: Sequence[str] = NAME
) -> DataFrame:
    """Prefilter ``rows`` to those whose keys may appear in ``batch``, without shuffling ``rows``.

    A daily batch is small relative to the inventory, so its key hashes (eight bytes each) are
    broadcast and the inventory is filtered map-side. A larger batch is broadcast as a Bloom filter
    of bounded size; if it is too large even for that, ``rows`` is returned unfiltered. There are no
    false negatives, but false positives are possible, so an exact comparison must follow.
    """
    if batch_size > _MOST_KEYS_PER_WORD * BROADCAST_ROWS:
        return rows
    if batch_size > BROADCAST_ROWS:
        num_words = min(bloom.optimal_word_count(batch_size), BROADCAST_ROWS)
        return bloom.prefilter(
            rows, keys, bloom.build(batch, keys, num_words), num_words
        )
    key_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_asked")))
    return rows.join(key_hashes, F.xxhash64(*keys) == F.col("_asked"), "left_semi")


def with_requested_name(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the unvalidated name columns from a JSON payload. Non-string JSON values are ignored."""
    name_struct = json_records.record(payload, dict.fromkeys(NAME, "string"))
    return with_columns_evaluated_once(records, _name=name_struct).select(
        *records.columns, "_name.*"
    )
