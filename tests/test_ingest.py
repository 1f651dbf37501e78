"""Tests for storage ingestion: validation rules, the five output tables and restart recovery."""

import json

import pytest

from stowline.plans.storage import names, payloads, queries
from tests import serial
from tests.support import (
    collect_by_key,
    create_df,
    count_shuffled_values,
    collect_tuples,
)


def record(identifier, **fields):
    return json.dumps(
        {"organization_id": "A", "identifier": identifier, "capacity_gb": 1, **fields}
    )


def create_requests_df(spark, rows):
    """Create a requests DataFrame from ``(request_id, payload[, excluded_name])`` tuples."""
    return create_df(
        spark, "storage_requests", [(row[0], None, *row[1:]) for row in rows]
    )


@pytest.fixture
def inventory(spark):
    rows = [
        (10, "A", "live", False, None, 70),
        (11, "A", "deleted", True, None, 71),
        (12, "A", "copy", False, 10, None),
        (13, "A", "unknown", None, None, None),
        (14, "A", "", False, None, None),
    ]
    return create_df(spark, "storage_inventory", rows)


# (payload, excluded name, rule violated in isolation, rule violated when processed in this order)
# The malformed payloads are synthetic.
CASES = [
    (None, None, "A0", "A0"),
    (record("x") + "}", None, "A0", "A0"),
    (f"[{record('x')}]", None, "A0", "A0"),
    (record(None, storage_type="san"), None, "A0", "A0"),
    (record("live", mean_iops="1e999"), None, "A0", "A0"),
    (record(None, organization_id=None), None, "A1", "A1"),
    (record("live", capacity_gb=None), None, "A1", "A1"),
    (record("x", organization_id=None), None, "A2", "A2"),
    (record("live", capacity_gb="junk"), "other", "A3", "A3"),
    (record("live"), "live", None, None),
    (record("live", organization_id="B"), None, None, None),
    (record(""), None, None, None),
    (record(""), "other", "A3", "A3"),
    *(
        (record(name), None, None, None)
        for name in ("deleted", "copy", "unknown", "Live", "live ")
    ),
    (record("new", capacity_gb="-5"), None, "A4", "A4"),
    (record("new", capacity_gb="5\n"), None, "A4", "A4"),
    (record("new", capacity_gb="1,5", used_gb=""), None, "A5", "A5"),
    (record("new", capacity_gb="1\n5"), None, "A6", "A6"),
    (record("new", used_gb="1e300"), None, "A6", "A6"),
    (record("new", capacity_gb=12345678.5, used_gb="2e3"), None, None, None),
    (record("new", capacity_gb="junk"), None, "A4", "A3"),
    (record("new"), None, None, "A3"),
    (record("new"), "new", None, None),
    (record("edited"), "edited", None, None),
    (record("edited"), None, None, "A3"),
    (record("live")[:-1] + ', "identifier": "last wins"}', None, None, None),
]


@pytest.mark.parametrize(
    ("broadcast_rows", "most_kept"), [(400, 400), (100, 500), (25, 3500)]
)
def test_prefilter_prunes_rows_without_shuffle_for_large_batches(
    spark, monkeypatch, broadcast_rows, most_kept
):
    monkeypatch.setattr(names, "BROADCAST_ROWS", broadcast_rows)
    existing_df = spark.range(10_000).selectExpr(
        "id", "'A' organization_id", "string(id) identifier"
    )
    batch_df = existing_df.filter("id % 25 = 0")
    filtered_df = names.prefilter_by_batch_keys(existing_df, batch_df, 400)
    assert count_shuffled_values(filtered_df, "identifier") == 0
    assert set(collect_tuples(batch_df)) <= set(collect_tuples(filtered_df))
    assert filtered_df.count() <= most_kept


def test_decode_preserves_raw_text_and_reports_first_invalid_field(spark):
    rows = [
        (
            1,
            '{"capacity_gb": 1.50, "LUN": 7, "lun": 8, "pool": [1, {"a": 2}], "mean_iops": " 3 "}',
        ),
        (2, record("x", capacity_type="raw", peak_iops=True, raid_level=5.0)),
    ]
    decoded_df = payloads.decode(
        create_requests_df(spark, rows), payloads.DEFAULT_LABELS
    )
    assert collect_tuples(
        decoded_df, "bad_field", "capacity_gb", "lun", "pool", "mean_iops"
    ) == [
        (None, "1.50", "7", '[1, {"a": 2}]', 3.0),
        ("raid_level", None, None, None, None),
    ]


@pytest.fixture(scope="module")
def one_at_a_time(sample):
    return serial.ingest(sample("storage_requests"), sample("storage_inventory"))


def build_expected_usage(fields):
    usage = {
        metric: {
            "mean_value": fields[f"mean_{metric}"],
            "acceptability": None,
            "peak_value": fields[f"peak_{metric}"],
            "unit": unit,
        }
        for metric, unit in (
            ("iops", "ps"),
            ("throughput", "ms"),
            ("disk_latency", "bps"),
        )
    }
    return {**usage, "access_frequency": {"acceptability": fields["access_frequency"]}}


def test_usage_documents_match_serial_reference(spark, data_dir, one_at_a_time):
    documents = collect_by_key(
        queries.storage_usage_document(spark, data_dir), "request_id"
    )
    assert set(documents) == {
        key for key, outcome in one_at_a_time.items() if outcome["rule"] != "A0"
    }
    input_keys = [*payloads.METRIC_KEYS, "access_frequency"]
    for request_id, row in documents.items():
        fields = one_at_a_time[request_id]
        assert json.loads(row["usage_values"]) == build_expected_usage(fields)
        assert [row[key] for key in input_keys] == [fields[key] for key in input_keys]
        assert row["null_leaves"] == 3 + sum(fields[key] is None for key in input_keys)
        assert (row["iops_unit"], row["throughput_unit"], row["disk_latency_unit"]) == (
            "ps",
            "ms",
            "bps",
        )
