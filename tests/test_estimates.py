"""Check that sketch-based approximate queries stay within their error bounds."""

from collections import Counter, defaultdict

from stowline.plans.inventory import queries as inventory_queries
from stowline.plans.storage import name_check
from stowline.plans.storage import queries as storage_queries
from tests import serial
from tests.support import collect_by_key, records


def iter_requested_names(sample):
    for row in sample("storage_requests"):
        payload = serial.load(row["payload"])
        if isinstance(payload, dict):
            name_parts = (
                serial.get_typed_field(payload, key, "string")
                for key in ("organization_id", "identifier")
            )
            yield row["request_id"], tuple(name_parts)


def test_approx_distinct_identifiers_within_error_bounds(spark, data_dir, sample):
    identifiers_by_org = defaultdict(list)
    for row in sample("storage_inventory"):
        if None not in (row["organization_id"], row["identifier"]):
            identifiers_by_org[row["organization_id"]].append(row["identifier"])
    estimates = collect_by_key(
        inventory_queries.approx_distinct_identifiers(spark, data_dir),
        "organization_id",
    )
    assert estimates.keys() == identifiers_by_org.keys()
    for org_id, row in estimates.items():
        exact_count = len(set(identifiers_by_org[org_id]))
        assert row["storages"] == len(identifiers_by_org[org_id])
        assert abs(row["distinct_estimate"] - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_capacity_quantiles_within_error_bounds(spark, data_dir, sample):
    sizes_by_group = defaultdict(list)
    for row in sample("storage_inventory"):
        size = row["disk_size_capacity_bytes"]
        is_active = row["deleted"] is False and row["is_duplicate_of"] is None
        if is_active and size is not None and 0 <= size < float("inf"):
            sizes_by_group[row["storage_type"], row["media_type"]].append(size)
    rows = records(inventory_queries.approx_capacity_quantiles(spark, data_dir))
    assert len(rows) == len(sizes_by_group)
    for row in rows:
        sizes = sizes_by_group[row["storage_type"], row["media_type"]]
        assert (row["storages"], row["min_bytes"], row["max_bytes"]) == (
            len(sizes),
            min(sizes),
            max(sizes),
        )
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in sizes
            assert (
                sum(size < row[column] for size in sizes)
                <= (quantile + 0.005) * len(sizes) + 1
            )
            assert (
                sum(size <= row[column] for size in sizes)
                >= (quantile - 0.005) * len(sizes) - 1
            )


def test_approx_frequent_submitters_within_error_bounds(spark, data_dir, sample):
    exact_counts = Counter(
        name[0] for _, name in iter_requested_names(sample) if name[0] is not None
    )
    total = exact_counts.total()
    estimates = collect_by_key(
        storage_queries.approx_frequent_submitters(spark, data_dir), "organization_id"
    )
    assert {
        org_id for org_id, count in exact_counts.items() if count > 0.002 * total
    } <= estimates.keys()
    for org_id, row in estimates.items():
        assert exact_counts[org_id] >= 0.001 * total and row["total_rows"] == total
        assert abs(row["estimated_rows"] - exact_counts[org_id]) <= 0.001 * total


def test_name_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, sample
):
    active_names = serial.count_active_records_by_key(
        sample("storage_inventory")
    ).keys()
    requested_names = {
        request_id: name
        for request_id, name in iter_requested_names(sample)
        if None not in name
    }
    actual = collect_by_key(
        storage_queries.approx_live_name_screen(spark, data_dir),
        "request_id",
        "maybe_taken",
    )
    assert actual.keys() == requested_names.keys()
    flagged_names = {
        requested_names[request_id]
        for request_id, maybe_taken in actual.items()
        if maybe_taken
    }
    assert active_names & set(requested_names.values()) <= flagged_names
    assert (
        len(flagged_names - active_names)
        <= 0.02 * len(set(requested_names.values()) - active_names) + 5
    )


def test_bloom_filter_uses_under_four_bytes_per_row(spark, store, tmp_path):
    num_rows = 300_000
    inventory_df = spark.range(num_rows).selectExpr(
        "'A' AS organization_id",
        "string(id) AS identifier",
        "false AS deleted",
        "NULL AS is_duplicate_of",
    )
    name_check.save_bloom_filter(inventory_df, store)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 4 * num_rows
    )
