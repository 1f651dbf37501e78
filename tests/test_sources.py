"""Tests for the table store, scratch directory and catalog helpers."""

import json
import random

import pytest
from pyspark.errors import AnalysisException

from stowline.plans.quality import queries
from stowline.session import run_concurrently
from stowline.sources import catalog, keyed_json, tables
from stowline.sources.files import HadoopPath
from stowline.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_count,
    materialize_final_result,
    short_lived_scratch,
)
from stowline.sources.store import ConcurrentModificationError, TableStore
from tests.support import (
    SimulatedInterruption,
    create_df,
    make_failing_store,
    settings,
    collect_tuples,
)


def numbers(spark, *values):
    return create_df(spark, "n int", [(value,) for value in values])


def test_batch_commit_is_atomic_and_idempotent(spark, store):
    store.commit(
        append={"a": numbers(spark, 1), "b": numbers(spark, 1)}, counters={"id": 1}
    )
    second_batch = {
        "append": {"a": numbers(spark, 2), "b": numbers(spark, 2)},
        "counters": {"id": 2},
    }
    with pytest.raises(SimulatedInterruption):
        make_failing_store(store, "b").commit("second", **second_batch)
    reopened_store = TableStore(spark, store.root)
    assert (collect_tuples(reopened_store.read("a")), reopened_store.counter("id")) == (
        [(1,)],
        1,
    )
    for _ in range(2):
        reopened_store.commit("second", **second_batch)
    assert (collect_tuples(store.read("a")), store.counter("id")) == ([(1,), (2,)], 2)
    assert collect_tuples(store.read_batch("second", "b")) == [(2,)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store.commit(append={"a": numbers(spark, 1, 2)})
    snapshot_df = store.read("a")
    store.commit(replace={"a": snapshot_df.filter("n = 2")})
    assert (collect_tuples(snapshot_df), collect_tuples(store.read("a"))) == (
        [(1,), (2,)],
        [(2,)],
    )


def test_commit_fails_when_concurrent_writer_commits_first(spark, store):
    class ConflictingStore(TableStore):
        def write_files(self, table, df, attempt):
            store.commit(append={"a": numbers(spark, 1)})
            super().write_files(table, df, attempt)

    with pytest.raises(ConcurrentModificationError):
        ConflictingStore(spark, store.root).commit(append={"a": numbers(spark, 2)})
    assert collect_tuples(store.read("a")) == [(1,)]


def test_commit_conflicts_only_with_changes_to_same_table(spark, store):
    base_version = store.version()
    store.commit(append={"a": numbers(spark, 1)})
    store.commit(append={"b": numbers(spark, 2)}, based_on=base_version)
    with pytest.raises(ConcurrentModificationError):
        store.commit(append={"a": numbers(spark, 3)}, based_on=base_version)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(numbers(spark, 1)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
    assert materialize_with_count(numbers(spark))[1] == 0


def test_read_entries_preserves_malformed_lines(spark, tmp_path):
    # Synthetic malformed input: the second line is truncated and the third is not an entry.
    lines = [
        '{"id": -1, "offset": 5, "body": ["é"]}\r',
        '{"id":2,"body":{"a":1}',
        "junk",
    ]
    (tmp_path / "part.txt").write_bytes("\n".join(lines).encode())
    entries = collect_tuples(keyed_json.read_entries(spark, str(tmp_path)))
    assert entries == [(None, 0, "junk"), (-1, 5, '["é"]'), (2, 0, '{"a":1')]


def test_materialize_final_result_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(numbers(spark, 1, 1)))
        return intermediate_dfs[0].distinct()

    assert collect_tuples(materialize_final_result(spark, build_result)) == [(1,)]
    assert not any(
        HadoopPath(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_short_lived_scratch_is_deleted_on_exit(spark):
    outer_df = materialize(numbers(spark, 1))
    with short_lived_scratch(spark):
        (files,) = run_concurrently(spark, [lambda: materialize(outer_df).inputFiles()])
    assert not any(HadoopPath(spark, file).exists() for file in files)
    assert collect_tuples(outer_df) == [(1,)]


def test_checkpoints_keep_only_latest_iterations_and_retained_data(spark):
    checkpoints = IterationCheckpoints(spark, kept=2)
    iteration_dfs = [numbers(spark, 0)]
    for iteration in range(4):
        with checkpoints.next():
            iteration_dfs.append(
                materialize(iteration_dfs[-1].selectExpr("n + 1 AS n"))
            )
            if iteration == 0:
                retained_df = checkpoints.retain(iteration_dfs[-1])
    files_exist = [
        HadoopPath(spark, df.inputFiles()[0]).exists() for df in iteration_dfs[1:]
    ]
    assert files_exist == [False, False, True, True]
    assert collect_tuples(retained_df.union(iteration_dfs[-1])) == [(1,), (4,)]


def test_temporary_view_is_dropped_without_affecting_source(spark):
    df = numbers(spark, 1, 2)
    with catalog.temporary_view("evens", df.filter("n % 2 = 0")):
        assert collect_tuples(spark.sql("SELECT * FROM evens")) == [(2,)]
    assert not spark.catalog.tableExists("evens")
    assert df.count() == 2


def test_clone_database_rejects_existing_target(spark, tmp_path):
    with catalog.temporary_database(spark, "taken") as database, pytest.raises(
        AnalysisException
    ):
        catalog.clone_database(spark, database, database, str(tmp_path))


def test_clone_database_copies_all_tables_columns_and_rows(spark, data_dir, sample):
    expected = [
        (
            table,
            column,
            position,
            len(rows),
            sum(row[column] is None for row in rows),
            0,
        )
        for table in tables.STORAGE_SCHEMAS
        | tables.ACCOUNT_SCHEMAS
        | tables.BACKUP_SCHEMAS
        for rows in [sample(table)]
        for position, column in enumerate(rows[0])
    ]
    assert collect_tuples(queries.clone_database(spark, data_dir)) == sorted(expected)
