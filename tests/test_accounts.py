"""Tests for account backup and restore. All passwords, tokens and keys in this file are fake."""

import json
import uuid
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from stowline.plans.accounts import backup, retain, users
from stowline.sources.database import SETTINGS_PREFIX, Database
from stowline.sources.tables import ACCOUNT_SCHEMAS
from tests import serial
from tests.support import (
    collect_by_key,
    create_df,
    settings,
    collect_tuples,
)

LOAD_TIME = datetime(2024, 2, 1)
EMAIL = "o'neil@é.example"

SOURCE_ROWS = {
    "organizations": [(1, "K1"), (2, "K2"), (3, None), (4, "K1")],
    "app_users": [
        {
            "id": 2**40,
            "organization_id": 4,
            "email": EMAIL,
            "name": "Ö 😀 ",
            "status": "",
        }
        | {
            "created_at": datetime(1969, 12, 31, 23, 59, 59, 999_900),
            "invited_by_id": 2**62 + 1,
        }
        | {
            "locked_at": datetime(2023, 3, 12, 2, 30),
            "encrypted_password": "fake\nhash",
        },
        (2, 1, "plain@x.example"),
        (3, 99, "homeless@x.example"),
        (4, 1, "plain@x.example "),
        (5, 1, None),
    ],
    "org_roles": [
        (1, "admin", "first", 1),
        (2, "admin", "second", 4),
        (3, None, "x" * 40_000, 2),
    ],
    "roles_users": [
        (3, 2**40),
        (1, 2**40),
        (2, 2**40),
        (1, 2**40),
        (2, 2),
        (9, 2),
        (None, None),
    ],
    "users_keys": [
        (2, "fake-a", 1),
        (2, "fake-a", 1),
        (2,),
        (3, "fake-b"),
        (None, "fake-c"),
    ],
    "resource_settings": [
        (2, "USER", 2, "view", '{\n"zoom": 1.50}'),
        (1, "USER", 2, "view", "{}"),
        (3, "USER", 2, None, '{"cut'),
        (4, "ORG", 2, "other", "1"),
        (5, None, 4, "other", "1"),
    ],
}
RETAINED_EMAILS = [
    f"\N{NO-BREAK SPACE}{EMAIL}\r",
    "plain@x.example",
    " plain@x.example",
    "homeless@x.example",
    "",
]


def create_account_tables(spark, rows_by_table):
    return {
        table: create_df(spark, table, rows_by_table.get(table, ()))
        for table in ACCOUNT_SCHEMAS
    }


@pytest.fixture
def retain_file(tmp_path):
    path = tmp_path / "retain.txt"
    path.write_bytes("\n".join(RETAINED_EMAILS).encode())
    return str(path)


@pytest.fixture
def database(spark, tmp_path):
    """Return an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    options = {"url": url, "table.app_users": "users", "table.org_roles": "roles"}
    with settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in options.items()}
    ):
        return Database.from_settings(spark)


def test_backup_groups_all_keys_of_a_user_into_one_entry(spark, retain_file, tmp_path):
    keys = [(2, f"fake-{i}") for i in range(10_001)]
    backup.create_backup(
        retain_file,
        create_account_tables(spark, {**SOURCE_ROWS, "users_keys": keys}),
        str(tmp_path),
    )
    part_files = (tmp_path / "keys").glob("part-*")
    (line,) = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert len(json.loads(line)["body"]) == 10_001


def test_read_backup_accepts_empty_and_rejects_incomplete_backups(spark, tmp_path):
    backup_dir = tmp_path / "backup"
    backup.create_backup(
        create_df(spark, "retain_list"),
        create_account_tables(spark, SOURCE_ROWS),
        str(backup_dir),
    )
    assert all((backup_dir / dataset).is_dir() for dataset in backup.DATASETS)
    assert backup.read_backup(spark, str(backup_dir)).isEmpty()

    incomplete_tables = {
        table: df
        for table, df in create_account_tables(spark, SOURCE_ROWS).items()
        if table != "users_keys"
    }
    with pytest.raises(KeyError):
        backup.create_backup(
            create_df(spark, "retain_list"),
            incomplete_tables,
            str(tmp_path / "unfinished"),
        )
    with pytest.raises(FileNotFoundError):
        backup.read_backup(spark, str(tmp_path / "unfinished"))


def test_reads_single_object_backups_and_reports_corrupt_files(spark, tmp_path):
    legacy_dir = tmp_path / "old"
    legacy_dir.mkdir()
    files = {
        dataset: legacy_dir / name
        for dataset, name in backup.SINGLE_OBJECT_FILES.items()
    }
    files["users"].write_text('{\n"9007199254740993": {"name":\nnull},\n"2": {}\n}\n')
    files["settings"].write_text("{}")
    assert backup.convert_to_json_lines(
        spark, str(legacy_dir), str(tmp_path / "new")
    ).isEmpty()
    for layout in ("old", "new"):
        bodies = collect_by_key(
            backup.read_backup(spark, str(tmp_path / layout)), "old_id", "body"
        )
        assert {key: json.loads(body) for key, body in bodies.items()} == {
            2: {},
            2**53 + 1: {"name": None},
        }

    # Simulate corruption with a truncated file and a key that is not a valid ID.
    files["keys"].write_text('{"2": {"api_key": "fa')
    files["roles"].write_text('{"two": {}}')
    errors_df = backup.convert_to_json_lines(
        spark, str(legacy_dir), str(tmp_path / "damaged")
    )
    assert collect_tuples(errors_df, "dataset", "problem") == [
        ("keys", "malformed_file"),
        ("roles", "bad_key"),
    ]
    with pytest.raises(FileNotFoundError):
        backup.read_backup(spark, str(tmp_path / "damaged"))


def make_backup_entry(old_id, dataset, **body):
    return old_id, dataset, json.dumps(body)


BACKUP_ENTRIES = [
    make_backup_entry(1, "users", email="plain@x.example", orgid="K1"),
    make_backup_entry(3, "users", email="new@x.example", orgid="K1"),
    make_backup_entry(
        2,
        "users",
        email="new@x.example",
        orgid="K1",
        sign_in_count=5.0,
        created_at="NaT",
    ),
    make_backup_entry(4, "users", email="new@x.example", orgid="unknown"),
    make_backup_entry(5, "users", email=None, orgid="K1", sign_in_count=2**31),
    make_backup_entry(6, "users", email=7, orgid="K1"),
    (7, "users", '{"email": "cut'),
    make_backup_entry(1, "keys", api_key="fake-skipped"),
    make_backup_entry(2, "keys", api_key="fake-d"),
    make_backup_entry(5, "roles", name="new", description="later", orgid="K2"),
    make_backup_entry(2, "roles", name="new", orgid="K2"),
    make_backup_entry(6, "roles", name="admin", description="ignored", orgid="K1"),
    make_backup_entry(2, "settings", view={"resource_type": "USER"}, skipped=3),
    (5, "settings", None),
]


def test_database_read_pushes_down_filters_and_matches_strings_exactly(
    spark, database, monkeypatch
):
    kinds = ["USER", "USER", "USER ", "user", None, "ORG", "x' OR '%", "USER", "USER"]
    database.create(
        {"things": create_df(spark, "id bigint, kind string", list(enumerate(kinds)))}
    )
    original_load, loaded_dfs = database._load, []
    monkeypatch.setattr(
        database,
        "_load",
        lambda *args, **kwargs: loaded_dfs.append(original_load(*args, **kwargs))
        or loaded_dfs[-1],
    )
    filtered_df = database.read(
        "things", "id", between={"id": (1, 7)}, equal={"kind": "USER"}
    )
    assert (
        collect_tuples(filtered_df)
        == collect_tuples(loaded_dfs[0])
        == [(1, "USER"), (7, "USER")]
    )
    assert collect_tuples(
        database.read("things", "id", equal={"kind": kinds[6]}), "id"
    ) == [(6,)]
    assert database.read("things", "id", between={"id": (1, 0)}).isEmpty()


def test_database_append_rolls_back_on_constraint_violation(spark, database):
    df = create_df(spark, "id bigint", [(1,)])
    database.create({"free": df, "keyed": df})
    with database.transaction() as statement:
        statement.executeUpdate('CREATE UNIQUE INDEX keyed_id ON keyed ("id")')
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append({"free": df, "keyed": df})
    assert database.count("free") == 1


def test_task_retry_does_not_duplicate_database_rows(spark, database, monkeypatch):
    df = create_df(spark, "id bigint", [(1,), (2,)])
    database.create({"numbers": df.limit(0)})
    original_write = database._write
    write_counts = iter([2, 1])
    monkeypatch.setattr(
        database,
        "_write",
        lambda *args: [original_write(*args) for _ in range(next(write_counts))],
    )
    database.append({"numbers": df})
    assert collect_tuples(database.read("numbers", "id")) == [(1,), (2,)]


def test_purge_keeps_rows_unrelated_to_purged_users(spark, store):
    retain_list_df = create_df(spark, "retain_list", [("homeless@x.example",)])
    retain.purge_unretained(
        retain_list_df, create_account_tables(spark, SOURCE_ROWS), store
    )
    assert collect_tuples(store.read("app_users"), "id") == [(3,)]
    assert collect_tuples(store.read("roles_users")) == [(None, None)]
    assert collect_tuples(store.read("users_keys"), "api_key") == [
        ("fake-b",),
        ("fake-c",),
    ]
    assert collect_tuples(store.read("resource_settings"), "seq") == [(4,), (5,)]


def test_search_prevents_sql_injection(spark):
    matching_fields = {
        "email": "a",
        "status": "x",
        "is_mirrored_user": False,
        "sign_in_count": 2,
        "failed_attempts": 0,
    }
    names = ["' OR 1=1 --", "{users}", "back\\slash"]
    users_df = create_df(
        spark,
        "app_users",
        [{**matching_fields, "id": n, "name": name} for n, name in enumerate(names)],
    )
    filters = {"min_sign_ins": 1, "max_failures": 2, "mirrored": False}
    for name in names:
        assert collect_tuples(
            users.search(users_df, pattern=name, statuses=["x"], **filters), "name"
        ) == [(name,)]
    assert users.search(users_df, pattern="%", statuses=[], **filters).isEmpty()


@pytest.fixture(scope="module")
def one_at_a_time(sample):
    return serial.restore(
        *map(sample, ["backup_entries", "organizations", "app_users", "org_roles"])
    )
