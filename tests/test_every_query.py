"""Check that queries handle empty tables and produce scalable physical plans."""

import pytest

from stowline.cli import get_named_queries
from stowline.plans.accounts.queries import user_search
from stowline.plans.inventory.queries import org_capacity_report
from stowline.plans.shop.queries import spend_per_customer
from stowline.plans.storage.queries import name_check_table_function
from tests.support import (
    get_physical_plan,
    submit_selected_tests,
    settings,
    write_data_folder,
)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_data_dir = write_data_folder(tmp_path_factory.mktemp("empty"))
    queries = get_named_queries()

    def run_query(name):
        result_df = queries[name](spark, empty_data_dir)
        return get_physical_plan(result_df), result_df.count()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return submit_selected_tests(request, run_query)


def test_capacity_report_computes_subtotals_from_one_scan(spark, data_dir):
    report_df = org_capacity_report(spark, data_dir)
    report_df.collect()
    assert get_physical_plan(report_df).split("Initial Plan")[0].count("FileScan") == 1


def test_table_function_joins_on_full_composite_key(spark, data_dir):
    plan = get_physical_plan(name_check_table_function(spark, data_dir))
    joins = [
        line for line in plan.splitlines() if "Join" in line and "identifier" in line
    ]
    assert len(joins) == 2 and all("organization_id" in line for line in joins)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    assert "struct<l_orderkey:bigint,l_partkey:bigint>" in get_physical_plan(
        spend_per_customer(spark, data_dir)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "StringContains(name,t)" in get_physical_plan(
            user_search(spark, data_dir)
        )
