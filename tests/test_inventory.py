"""Tests for inventory update jobs and usage document parsing."""

import json
import math

from stowline.plans.inventory import queries, reports, upkeep
from tests import serial
from tests.support import assert_df_equal, create_df, records, collect_tuples


def test_upsert_updates_all_active_matches_and_is_idempotent(spark, store):
    def make_request(request_id, identifier, capacity_gb, **fields):
        payload = {
            "organization_id": "A",
            "identifier": identifier,
            "capacity_gb": capacity_gb,
            **fields,
        }
        return request_id, None, json.dumps(payload)

    base_row = {"organization_id": "A", "identifier": "a", "disk_size_used_bytes": 5.0}
    rows = [{**base_row, "entity_id": n, "deleted": n == 3} for n in (1, 2, 3)]
    request_rows = [
        make_request(1, "a", 1),
        make_request(2, "a", 2),
        make_request(3, "a", "x"),
        make_request(4, "b", 1, pool="p"),
    ]
    requests_df = create_df(spark, "storage_requests", request_rows * 2)
    store.commit(
        replace={upkeep.INVENTORY_TABLE: create_df(spark, "storage_inventory", rows)}
    )
    for _ in range(2):
        upkeep.upsert_edits(requests_df, store.read(upkeep.INVENTORY_TABLE), store)
        columns = (
            "entity_id",
            "deleted",
            "pool",
            "disk_size_capacity_bytes",
            "disk_size_used_bytes",
        )
        assert collect_tuples(store.read(upkeep.INVENTORY_TABLE), *columns) == [
            (1, False, None, 2.0**31, None),
            (2, False, None, 2.0**31, None),
            (3, True, None, None, 5.0),
            (4, False, "p", 2.0**30, None),
        ]
        assert collect_tuples(
            store.read(upkeep.REJECTED_EDITS_TABLE), "request_id", "rule"
        ) == [(3, "A4")]


def test_upsert_matches_serial_reference(spark, data_dir, sample):
    inventory = sample("storage_inventory")
    latest_edits = {}
    for request_id, request in serial.deduplicate_and_sort_requests(
        sample("storage_requests")
    ):
        rule, _, fields = serial.validate_storage_record(
            request["payload"], None, serial.count_active_records_by_key([])
        )
        if rule is None:
            sizes = serial.to_bytes(fields["capacity_gb"]), serial.to_bytes(
                fields["used_gb"]
            )
            latest_edits[fields["organization_id"], fields["identifier"]] = (
                request_id,
                *sizes,
            )
    active_counts = serial.count_active_records_by_key(inventory)
    expected = [
        (None, "inserted", *key, *edit)
        for key, edit in latest_edits.items()
        if not active_counts[key]
    ]
    for row in inventory:
        key = row["organization_id"], row["identifier"]
        existing_values = (
            None,
            row["disk_size_capacity_bytes"],
            row["disk_size_used_bytes"],
        )
        is_updated = key in latest_edits and serial.count_active_records_by_key([row])
        change = (
            ("updated", *key, *latest_edits[key])
            if is_updated
            else ("kept", *key, *existing_values)
        )
        expected.append((row["entity_id"], *change))
    result_df = queries.inventory_edit_upsert(spark, data_dir)
    columns = [
        "old_entity_id",
        "change",
        *result_df.columns[4:6],
        "request_id",
        *result_df.columns[6:],
    ]
    assert_df_equal(
        result_df.drop("entity_id"), [dict(zip(columns, row)) for row in expected]
    )
    assert len({row["entity_id"] for row in records(result_df)}) == len(expected)


def test_mark_duplicates_is_idempotent(spark, store):
    rows = [
        (1, "A", "a", True),
        (2, "A", "a", False),
        (3, "A", "a", False),
        (4, "A", "a", False, 1),
    ]
    null_key_rows = [(5, "A", None, False), (6, "A", None, False)]
    marked_df = upkeep.mark_duplicates(
        create_df(spark, "storage_inventory", rows + null_key_rows), store
    )
    assert collect_tuples(marked_df) == [(3, "A", "a", 2, 2)]
    assert upkeep.mark_duplicates(store.read(upkeep.INVENTORY_TABLE), store).isEmpty()
    duplicate_links = collect_tuples(
        store.read(upkeep.INVENTORY_TABLE), "entity_id", "is_duplicate_of"
    )
    assert [original_id for _, original_id in duplicate_links] == [
        None,
        None,
        2,
        1,
        None,
        None,
    ]


def test_invalid_metric_does_not_affect_other_fields(spark):
    # Synthetic documents; the last two are intentionally invalid.
    documents = [
        '{"iops": {"mean_value": "1e2", "peak_value": " 1"},'
        ' "access_frequency": {"acceptability": "\\u00e9"}}',
        '{"iops": 3, "iops": {"mean_value": 1e999, "peak_value": 2},'
        ' "access_frequency": {"acceptability": null}}',
        '{"iops": [1], "access_frequency": {"acceptability": 5}}',
        '{"iops": {"mean_value": 1}}}',
        "[]",
    ]
    rows = [{"entity_id": n, "usage_values": text} for n, text in enumerate(documents)]
    flattened_df = reports.flatten_usage(create_df(spark, "storage_inventory", rows))
    assert collect_tuples(
        flattened_df,
        "entity_id",
        "readable",
        "mean_iops",
        "peak_iops",
        "access_frequency_json",
    ) == [
        (0, True, 100.0, None, '"é"'),
        (1, True, None, 2.0, "null"),
        (2, True, None, None, None),
        (3, False, None, None, None),
        (4, False, None, None, None),
    ]


def test_capacity_totals_exclude_null_and_invalid_sizes(spark):
    sizes = [(10.0, 20.0), (30.0, math.nan), (-1.0, 5.0), (math.inf, None)]
    rows = [
        {
            "entity_id": n,
            "deleted": False,
            "disk_size_capacity_bytes": capacity,
            "disk_size_used_bytes": used,
        }
        for n, (capacity, used) in enumerate(sizes)
    ]
    inventory_df = create_df(spark, "storage_inventory", rows)
    assert collect_tuples(reports.compute_capacity_totals(inventory_df)) == [
        (level, None, None, 4, 40.0, 25.0, 2.0, 1)
        for level in ("all", "organization", "type")
    ]
    assert collect_tuples(reports.compute_capacity_totals(inventory_df.limit(0))) == [
        ("all", None, None, 0, None, None, None, 0)
    ]
