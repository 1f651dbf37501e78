"""Tests for jobs that depend on state written by other jobs or earlier runs, using synthetic data."""

import json
import os

import pytest
from pyspark.sql import functions as F

from stowline.operators import changes
from stowline.plans.accounts import retain
from stowline.plans.inventory import upkeep
from stowline.plans.storage import merge_split, warehouse
from stowline.sources.store import ConcurrentModificationError, TableStore
from tests.support import (
    create_df,
    collect_tuples,
)

INVENTORY = [(5, "A", "old", False, None, 8), (4, "A", "parent", False)]


def record(identifier, **fields):
    return {
        "organization_id": "A",
        "identifier": identifier,
        "capacity_gb": 2,
        **fields,
    }


def make_upload_request(request_id, identifier, **fields):
    return request_id, None, json.dumps(record(identifier, **fields))


def change(request_id, action, *identifiers):
    return (
        request_id,
        None,
        action,
        [4, 5],
        json.dumps([record(identifier) for identifier in identifiers]),
    )


def test_revert_removes_only_specified_requests_and_entities(spark, store):
    inventory_df = create_df(spark, "storage_inventory", INVENTORY)
    merge_split.initialize_lineage(
        create_df(spark, warehouse.LINEAGE_TABLE, [(5, 4)]), store
    )
    merge_requests = [change(1, "merge", "kept"), change(2, "merge", "undone")]
    merge_split.apply(
        create_df(spark, "merge_split_requests", merge_requests), inventory_df, store
    )
    revert_requests_df = create_df(
        spark, "revert_requests", [(1, 2), (2, 2), (3, None, 5), (4, 99, 4), (5,)]
    )
    assert collect_tuples(
        merge_split.revert(revert_requests_df, store, inventory_df)
    ) == [
        (None, None, 5, 1, 0),
        (2, 0, 7, 2, 0),
    ]
    assert collect_tuples(store.read(warehouse.LINEAGE_TABLE)) == [(6, 4)]
    for query_fn in (warehouse.current_inventory, warehouse.taken_names):
        assert collect_tuples(query_fn(inventory_df, store), "identifier") == [
            ("kept",),
            ("parent",),
        ]


@pytest.mark.parametrize("job", ["mark", "edit", "delete", "purge"])
def test_replacing_table_from_stale_snapshot_fails(spark, store, job):
    table_names = [upkeep.INVENTORY_TABLE, *retain.OWNER_COLUMNS]
    store.commit(append={name: create_df(spark, name, [(1,)]) for name in table_names})
    stale_dfs = store.read_all(table_names)
    inventory_df = stale_dfs[upkeep.INVENTORY_TABLE]
    modified_tables = table_names[:2]
    concurrent_store = TableStore(spark, store.root)
    concurrent_store.commit(
        append={name: create_df(spark, name, [(3,)]) for name in modified_tables}
    )
    jobs = {
        "mark": lambda: upkeep.mark_duplicates(inventory_df, store),
        "edit": lambda: upkeep.upsert_edits(
            create_df(spark, "storage_requests"), inventory_df, store
        ),
        "delete": lambda: changes.apply_and_publish(
            inventory_df, [changes.Delete(F.lit(False))], store, upkeep.INVENTORY_TABLE
        ),
        "purge": lambda: retain.purge_unretained(
            create_df(spark, "retain_list"), stale_dfs, store
        ),
    }
    with pytest.raises(ConcurrentModificationError):
        jobs[job]()
    assert [store.read(name).count() for name in modified_tables] == [2, 2]
