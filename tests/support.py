"""Test helpers for building small tables and comparing results regardless of row order."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.sources.store import TableStore
from stowline.sources.tables import SCHEMAS, get_table_path

# Disable automatic broadcast joins so small tables use the same join strategies as large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class SimulatedInterruption(Exception):
    """Raised to simulate a job being killed."""


def make_failing_store(store, failing_table):
    """Return a store at the same root that raises when writing ``failing_table``."""

    class FailingTableStore(TableStore):
        def write_files(self, table, rows, attempt):
            if table == failing_table:
                raise SimulatedInterruption
            super().write_files(table, rows, attempt)

    return FailingTableStore(store.spark, store.root)


def create_arrow_table(schema, rows):
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema


def create_df(spark, schema, rows=()):
    """Create a DataFrame from tuples or dicts, filling omitted values with null.

    ``schema`` is a DDL string or a table name.
    """
    return spark.createDataFrame(*create_arrow_table(schema, rows))


def write_data_folder(folder, **tables):
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ()))[0],
            get_table_path(str(folder), name),
        )
    return str(folder)


def records(result):
    """Convert a Spark DataFrame or Arrow table to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def collect_tuples(result, *columns):
    """Collect rows as sorted tuples of the given columns, or of all columns by default."""
    rows = [tuple(row[column] for column in columns or row) for row in records(result)]
    return sorted(rows, key=_order)


def collect_by_key(result, key, value=None):
    """Map each ``key`` to its row, or to its ``value`` column if given. Keys must be unique."""
    rows = records(result)
    by_key = {row[key]: row[value] if value else row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_df_equal(actual, expected):
    """Assert that column names and rows match, including duplicates, in any order.

    Doubles are compared with a relative tolerance of 1e-9.
    """
    actual = records(actual)
    expected = records(expected)
    assert len(actual) == len(expected)
    if expected:
        columns = list(expected[0])
        assert sorted(actual[0]) == sorted(columns)
        for actual_row, expected_row in zip(
            collect_tuples(actual, *columns), collect_tuples(expected, *columns)
        ):
            if actual_row != expected_row:
                assert dict(zip(columns, actual_row)) == dict(
                    zip(columns, map(_approx_if_float, expected_row))
                )


def get_queries_with_sql(package, subpackages):
    """Return ``{name: (query, sql)}`` for queries in ``subpackages`` that have a SQL equivalent."""
    pairs = {}
    for subpackage in subpackages:
        queries, sql = (
            import_module(f"{package}.{subpackage}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if not name.startswith("_") and hasattr(sql, name.upper()):
                pairs[name] = query, getattr(sql, name.upper())
    return pairs


def submit_selected_tests(request, run):
    """Call ``run(name)`` concurrently for the module's selected tests and return futures by name.

    The tests must be parametrized by ``name``. Small Spark jobs spend most of their time waiting,
    so running them concurrently saves minutes.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    names = [
        case.callspec.params["name"] for case in cases if hasattr(case, "callspec")
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in names}


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_values(df, column):
    """Execute ``df`` and count the records written by shuffles that include ``column``."""

    def count_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        child_total = sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node_type == "ShuffleExchangeExec" and column in node.schema().fieldNames():
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _order(value):
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    if isinstance(value, (list, tuple)):
        return (1, [_order(item) for item in value])
    return (1, value)
