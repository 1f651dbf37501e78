"""End-to-end tests that run jobs through the CLI."""

import json

import pytest

from stowline.cli import main
from stowline.sources import catalog
from stowline.sources.store import TableStore
from tests.support import collect_tuples, write_data_folder

RECORD = {"organization_id": "K1", "identifier": "a", "capacity_gb": 1}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``{}`` with ``tmp_path``."""
    (tmp_path / "data").mkdir()
    write_data_folder(
        tmp_path / "data",
        storage_requests=[(1, None, json.dumps(RECORD))],
        merge_split_requests=[
            (
                request_id,
                None,
                "merge",
                [7, 8],
                json.dumps([{**RECORD, "identifier": name}]),
            )
            for request_id, name in enumerate("abc")
        ],
        storage_inventory=[(0, "K1", "old", False)],
        customer=[(1, "Ann", 0, 0, "Tate"), (2, "Bo")],
        orders=[(1, 1), (2, 2)],
        lineitem=[(1, 1), (1, 1), (2, 1)],
        organizations=[(1, "K1")],
        app_users=[(1, 1, "kept@x.example"), (2, 1, "other@x.example")],
    )
    return lambda command, *args: main(
        [*command.replace("{}", str(tmp_path)).split(), *args]
    )


def test_ingest_merge_split_and_revert_share_one_store(run, store, tmp_path):
    (tmp_path / "undo.txt").write_text("2\n\n")
    run("ingest --data {}/data --store {}/store --load-time 2024-02-01")
    run("merge-split --data {}/data --store {}/store")
    run("revert --store {}/store --request-ids {}/undo.txt")
    assert collect_tuples(store.read("entity"), "entity_id", "entity_name") == [
        (1, "a"),
        (2, "b"),
    ]


def test_backup_restores_into_new_environment(spark, run, tmp_path):
    (tmp_path / "retain.txt").write_text("kept@x.example\n")
    (tmp_path / "new").mkdir()
    write_data_folder(tmp_path / "new", organizations=[(9, "K1")])
    run("backup --data {}/data --retain-list {}/retain.txt --output {}/backup")
    run("restore --backup {}/backup --data {}/new --store {}/store")
    restored_df = TableStore(spark, str(tmp_path / "store")).read("app_users")
    assert collect_tuples(restored_df, "organization_id", "email") == [
        (9, "kept@x.example")
    ]


def test_query_command_writes_result(spark, run, tmp_path):
    run("query users_keep_first --data {}/data --output {}/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_sql_command_can_use_registered_views_and_functions(spark, run, tmp_path):
    statement = """
        SELECT customer_full_name(customer_id) AS name, add_integers(int(bought), :bonus) AS score,
               holders
        FROM (SELECT customer_id, count(*) AS bought
              FROM customers JOIN purchases USING (customer_id)
              WHERE customer_name LIKE :pattern GROUP BY customer_id),
             LATERAL name_holders('K1', 'old')
    """
    params = json.dumps({"pattern": "%n%", "bonus": 5})
    run("sql --data {}/data --output {}/result --values", params, statement)
    assert collect_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        ("Ann Tate", 7, 1)
    ]


def test_clone_command_copies_database(spark, run):
    with catalog.temporary_database(spark, "source") as source:
        spark.range(3).write.saveAsTable(f"{source}.numbers")
        run(f"clone --source {source} --target {source}_copy --output {{}}/copy")
    assert collect_tuples(spark.table(f"{source}_copy.numbers")) == [(0,), (1,), (2,)]
