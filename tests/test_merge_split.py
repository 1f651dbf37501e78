"""Tests that merge and split requests are atomic and match sequential processing."""

import json
import random

import pytest

from stowline.plans.storage import merge_split, merge_split_rules, queries, warehouse
from tests import serial
from tests.support import (
    SimulatedInterruption,
    collect_by_key,
    create_df,
    make_failing_store,
    records,
    collect_tuples,
)


def child(identifier, organization="A", capacity=1):
    return {
        "organization_id": organization,
        "identifier": identifier,
        "capacity_gb": capacity,
    }


def merge(request_id, *children, parents=(1, 2), exempt=None, action="merge"):
    return (request_id, None, action, parents, json.dumps(children), exempt)


@pytest.fixture
def inventory(spark):
    rows = [
        (1, "A", "n0", False),
        (2, "A", "n0", False),
        (3, "B", "n1", False),
        (4, "A", "n2", True),
    ]
    return create_df(spark, "storage_inventory", rows)


def test_rejected_request_does_not_claim_identifiers(spark, inventory):
    rows = [
        merge(1, child("a")),
        merge(2, child("a"), child("b")),
        merge(3, child("b")),
    ]
    result = merge_split_rules.validate_batch(
        create_df(spark, "merge_split_requests", rows), inventory
    )
    assert collect_tuples(result.outcomes, "request_id", "rule") == [
        (1, None),
        (2, "V7"),
        (3, None),
    ]


def test_random_conflicting_requests_match_serial_reference(spark, inventory):
    rng = random.Random(5)

    def random_identifier(request_id):
        return f"n{request_id // 3 + rng.randrange(6)}"

    def random_child(request_id):
        invalid_children = [
            None,
            7,
            child(None),
            child(random_identifier(request_id), None),
            child(random_identifier(request_id), capacity="x"),
        ]
        valid_child = child(random_identifier(request_id), rng.choice("AAB"))
        return (
            rng.choice([*invalid_children, {**valid_child, "raid_level": "2"}])
            if rng.random() < 0.1
            else valid_child
        )

    rows = [
        merge(
            request_id,
            *(
                random_child(request_id)
                for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 2, 3]))
            ),
            parents=rng.choice([None, [], [1], [None, None]] + [[1, 2, 2]] * 20),
            exempt=rng.choice(
                [None, "", random_identifier(request_id), random_identifier(request_id)]
            ),
            action=rng.choice([None, "Merge"] + ["merge", "merge", "split"] * 10),
        )
        for request_id in range(900)
    ]
    requests_df = create_df(
        spark, "merge_split_requests", rng.sample(rows + rows[:50], 950)
    )
    expected = serial.merge_split(records(requests_df), records(inventory))
    assert {outcome["rule"] for outcome in expected.values()} == {
        None,
        *(f"V{n}" for n in range(1, 9)),
    }
    result = merge_split_rules.validate_batch(requests_df, inventory)
    outcomes_df = result.outcomes.withColumn(
        "identifiers", merge_split_rules.format_conflicting_names()
    )
    assert collect_tuples(outcomes_df, "request_id", "rule", "identifiers") == [
        (request_id, outcome["rule"], outcome["identifiers"])
        for request_id, outcome in expected.items()
    ]
    child_columns = (
        "request_id",
        "child_pos",
        "child_rule",
        "inventory_holders",
        "earlier_holders",
    )
    assert collect_tuples(result.children, *child_columns) == [
        (request_id, child_pos, child_result["rule"], *child_result["holders"])
        for request_id, outcome in expected.items()
        for child_pos, child_result in enumerate(outcome["children"])
    ]


def test_restart_and_revert(spark, inventory, store):
    existing_edges = [(2, 1), (2, 1), (50, None)]
    merge_split.initialize_lineage(
        create_df(spark, "storage_relationship", existing_edges), store
    )
    rows = [
        merge(1, child("a"), child("b"), parents=[1, None, 1]),
        merge(2, child("n0"), exempt="n0", parents=[3, 51]),
        merge(3, child("c"), child("d", capacity="x")),
    ]
    requests_df = create_df(spark, "merge_split_requests", rows)
    with pytest.raises(SimulatedInterruption):
        merge_split.apply(
            requests_df, inventory, make_failing_store(store, warehouse.LINEAGE_TABLE)
        )
    assert not store.has_table("entity")
    for _ in range(2):
        merge_split.apply(requests_df, inventory, store)
    assert collect_tuples(store.read(warehouse.LINEAGE_TABLE)) == [
        *existing_edges,
        (51, 1),
        (52, 1),
        (53, 3),
        (53, 51),
    ]
    assert collect_tuples(
        store.read(merge_split.REJECTED_TABLE), "child_array", "rule"
    ) == [(rows[2][4], "V8")]

    merge_split.revert(requests_df.filter("request_id <> 2"), store)
    assert collect_tuples(store.read(warehouse.LINEAGE_TABLE)) == [
        *existing_edges,
        (53, 3),
    ]
    assert collect_tuples(warehouse.reconcile_row_counts(store)) == [
        ("A", 1, 1, 1, 1, 1, 1, 2.0**30)
    ]
    next_batch_df = create_df(
        spark, "merge_split_requests", [rows[0], merge(4, child("a"))]
    )
    merge_split.apply(next_batch_df, inventory, store)
    assert collect_tuples(store.read("entity"), "entity_id", "entity_name") == [
        (53, "n0"),
        (54, "a"),
    ]


@pytest.fixture(scope="module")
def one_at_a_time(sample):
    return serial.merge_split(
        sample("merge_split_requests"), sample("storage_inventory")
    )


def iter_accepted_children(sample, action):
    requests = [
        row for row in sample("merge_split_requests") if row["storage_action"] == action
    ]
    for request_id, outcome in serial.merge_split(
        requests, sample("storage_inventory")
    ).items():
        for child_pos, child_result in enumerate(
            [] if outcome["rule"] else outcome["children"]
        ):
            byte_sizes = serial.to_bytes(child_result["capacity_gb"]), serial.to_bytes(
                child_result["used_gb"]
            )
            yield (request_id, child_pos, *child_result["name"], *byte_sizes), outcome


def test_apply_matches_serial_reference(spark, data_dir, sample, one_at_a_time):
    rows = collect_tuples(queries.merge_split_apply(spark, data_dir))
    added_counts = {
        request_id: 0 if outcome["rule"] else len(outcome["children"])
        for request_id, outcome in one_at_a_time.items()
    }
    assert [row[:5] for row in rows] == [
        (
            request_id,
            "Failed" if outcome["rule"] else "Success",
            outcome["rule"],
            added_counts[request_id],
            added_counts[request_id] * len(outcome["parents"]),
        )
        for request_id, outcome in one_at_a_time.items()
    ]
    assert all(
        ids is None if rule else len(ids) == count for _, _, rule, count, _, ids in rows
    )
    new_ids = [entity_id for row in rows for entity_id in row[5] or []]
    assert new_ids == sorted(set(new_ids))
    assert new_ids[0] > max(row["entity_id"] for row in sample("storage_inventory"))


def test_merges_match_serial_reference(spark, data_dir, sample):
    expected = [
        (*row, outcome["parents"])
        for row, outcome in iter_accepted_children(sample, "merge")
    ]
    assert (
        collect_tuples(queries.storage_merge(spark, data_dir).drop("entity_id"))
        == expected
    )


def test_splits_match_serial_reference(spark, data_dir, sample):
    assert collect_tuples(queries.storage_split(spark, data_dir).drop("entity_id")) == [
        (*row, parent_id, len(outcome["children"]))
        for row, outcome in iter_accepted_children(sample, "split")
        for parent_id in outcome["parents"]
    ]


def test_replies_match_serial_reference(spark, data_dir, one_at_a_time):
    message_templates = {
        None: "{} completed successfully",
        "V1": "{} not allowed",
        "V2": "No parent(s) provided for {}",
        "V3": "No child(ren) information provided for {}",
        "V4": "More than 1 parents required for merge",
        "V5": "More than 1 children required for split",
        "V6": "Duplicate identifier(s) in input",
        "V7": "Identifier(s) already present in warehouse",
        "V8": "Failure while {}. Action reverted",
    }
    replies = collect_by_key(queries.merge_split_replies(spark, data_dir), "request_id")
    assert replies.keys() == one_at_a_time.keys()
    for request_id, outcome in one_at_a_time.items():
        row, reply = replies[request_id], json.loads(replies[request_id]["reply"])
        assert row["description"] == message_templates[outcome["rule"]].format(
            outcome["action"] or ""
        )
        assert row["identifier"] == outcome["identifiers"]
        if not outcome["rule"]:
            assert len(reply.pop("entity_ids")) == len(outcome["children"])
        reply_fields = ("status", "description", "identifier")
        assert reply == {
            field: row[field] for field in reply_fields if row[field] is not None
        }


def test_reused_names_match_serial_reference(spark, data_dir, one_at_a_time):
    assert collect_tuples(queries.merge_split_reuse_name(spark, data_dir)) == [
        (
            request_id,
            child_pos,
            *child_result["name"],
            "Failed" if outcome["rule"] else "Success",
            outcome["rule"],
            *child_result["holders"],
        )
        for request_id, outcome in one_at_a_time.items()
        for child_pos, child_result in enumerate(outcome["children"])
        if outcome["exempt"] and child_result["name"][1] == outcome["exempt"]
    ]


def test_invalid_child_rejects_entire_request(spark, data_dir, one_at_a_time):
    expected = []
    for request_id, outcome in one_at_a_time.items():
        if outcome["rule"] in (None, "V8"):
            child_rules = [child_result["rule"] for child_result in outcome["children"]]
            first_invalid_pos = next(
                (child_pos for child_pos, rule in enumerate(child_rules) if rule), None
            )
            expected += [
                (
                    request_id,
                    child_pos,
                    rule,
                    child_pos == first_invalid_pos,
                    first_invalid_pos is None,
                )
                for child_pos, rule in enumerate(child_rules)
            ]
    assert collect_tuples(queries.merge_split_atomic(spark, data_dir)) == expected


def test_lineage_edges_pair_every_child_with_every_parent(
    spark, data_dir, one_at_a_time
):
    assert collect_tuples(queries.lineage_edges(spark, data_dir).drop("entity_id")) == [
        (request_id, child_pos, parent_id)
        for request_id, outcome in one_at_a_time.items()
        if not outcome["rule"]
        for child_pos in range(len(outcome["children"]))
        for parent_id in outcome["parents"]
    ]


def test_lineage_upsert_inserts_each_edge_once(spark, data_dir, sample, one_at_a_time):
    edges = records(queries.lineage_edges_upsert(spark, data_dir))
    existing_edges = [row for row in edges if row["request_id"] is None]
    new_edges = [row for row in edges if row["request_id"] is not None]
    assert collect_tuples(
        existing_edges, "old_entity_id", "parent_id"
    ) == collect_tuples(sample("storage_relationship"))
    assert collect_tuples(
        new_edges, "request_id", "child_pos", "parent_id", "old_entity_id"
    ) == [
        (request_id, child_pos, parent_id, None)
        for request_id, outcome in one_at_a_time.items()
        if not outcome["rule"]
        for child_pos in range(len(outcome["children"]))
        for parent_id in outcome["parents"]
    ]
