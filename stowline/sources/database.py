"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline.operators.columns import quoted
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize_with_count

SETTINGS_PREFIX = "spark.stowline.database."

_READ_OPTIONS = {
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
    # Databases compare strings using their own collation, often ignoring case or trailing spaces.
    "pushDownPredicate": "false",
}
_MAX_LOAD_ATTEMPTS = 3
_TABLE_OPTION_PREFIX = "table."

# Per JDBC scheme: SQL to get an identity column's next value, and SQL to restart its sequence.
_IDENTITY_SQL_BY_DIALECT = {
    "derby": (
        "VALUES SYSCS_UTIL.SYSCS_PEEK_AT_IDENTITY('{schema}', '{name}')",
        'ALTER TABLE {table} ALTER COLUMN "{column}" RESTART WITH {next}',
    ),
    "postgresql": (
        "SELECT nextval(pg_get_serial_sequence('{table}', '{column}'))",
        "SELECT setval(pg_get_serial_sequence('{table}', '{column}'), {next}, false)",
    ),
}


class Database:
    """A database client configured with Spark JDBC options: ``url``, ``user``, ``password``, etc.

    ``numPartitions`` limits the connections per table. An option such as ``table.app_users``
    maps a logical table name to its physical name. The options are never printed.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self._names = {
            k: v for k, v in options.items() if k.startswith(_TABLE_OPTION_PREFIX)
        }
        jdbc_options = {k: v for k, v in options.items() if k not in self._names}
        self._options = {"numPartitions": "8", "batchsize": "10000", **jdbc_options}

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = SETTINGS_PREFIX
    ) -> Database:
        """Create a client from session settings such as ``spark.stowline.database.url``."""
        options = {
            name.removeprefix(prefix): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(prefix)
        }
        if "url" not in options:
            raise KeyError(f"{prefix}url is not set")
        return cls(spark, options)

    def name(self, table: str) -> str:
        """Resolve a logical table name to its physical name in this database."""
        return self._names.get(_TABLE_OPTION_PREFIX + table, table)

    def columns(self, table: str) -> list[str]:
        return self._load(table).columns

    def extremes(
        self, table: str, column: str, below: int | None = None
    ) -> tuple[int, int]:
        """Query the database for an integer column's min and max; ``(0, 0)`` if it has none."""
        query = f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {self.name(table)}'
        where_clause = "" if below is None else f' WHERE "{column}" < {below}'
        with self.transaction() as statement:
            result_set = statement.executeQuery(query + where_clause)
            result_set.next()
            return result_set.getLong(1), result_set.getLong(2)

    def read(
        self,
        table: str,
        partition_column: str,
        between: Mapping[str, tuple[int, int]] | None = None,
        equal: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column. Includes null keys.

        The inclusive integer ranges in ``between`` are pushed down to the database. String filters
        in ``equal`` are pushed down only if the value is ASCII alphanumeric and thus safe to inline
        in SQL. The database's collation may match extra rows, so Spark also applies those filters.
        """
        between, equal = between or {}, equal or {}
        conditions = [
            f'"{c}" BETWEEN {low:d} AND {high:d}' for c, (low, high) in between.items()
        ]
        conditions += [
            f"\"{c}\" LIKE '{value}'"
            for c, value in equal.items()
            if _is_ascii_alphanumeric(value)
        ]
        if conditions:
            table = f"(SELECT * FROM {self.name(table)} WHERE {' AND '.join(conditions)}) narrowed"
        low, high = self.extremes(table, partition_column)
        df = self._load(
            table, partitionColumn=partition_column, lowerBound=low, upperBound=high
        )
        for column, value in equal.items():
            df = df.filter(df[quoted(column)] == value)
        return df

    def reserve(self, table: str, column: str, count: int, above: int) -> int:
        """Reserve ``count`` consecutive ids greater than ``above``; return the first id minus one.

        For an identity column, the ids come from its sequence, which is advanced past them. The
        table is locked meanwhile, so the application's own inserts never receive a reserved id.
        """
        name = self.name(table)
        with self.transaction() as statement:
            empty_result = statement.executeQuery(
                f'SELECT "{column}" FROM {name} WHERE 1 = 0'
            )
            metadata = empty_result.getMetaData()
            if not metadata.isAutoIncrement(1):
                return above
            scheme = self._options["url"].split(":")[1]
            if scheme not in _IDENTITY_SQL_BY_DIALECT:
                raise NotImplementedError(
                    f"Can't reserve ids from a counter of {scheme}"
                )
            next_id_sql, restart_sql = _IDENTITY_SQL_BY_DIALECT[scheme]
            column_params = {"table": name, "column": column}
            catalog_params = {
                "schema": metadata.getSchemaName(1),
                "name": metadata.getTableName(1),
            }
            statement.execute(f"LOCK TABLE {name} IN EXCLUSIVE MODE")
            result_set = statement.executeQuery(
                next_id_sql.format(**column_params, **catalog_params)
            )
            result_set.next()
            last_id = max(result_set.getLong(1) - 1, above)
            statement.execute(
                restart_sql.format(**column_params, next=last_id + count + 1)
            )
            return last_id

    def create(self, tables: Mapping[str, DataFrame]) -> None:
        """Create and populate new tables. Raises if one already exists."""
        for table, df in tables.items():
            self._write(df.limit(0), table, "errorifexists")
        run_concurrently(
            self.spark, [partial(self._fill, *item) for item in tables.items()]
        )

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to several tables atomically and exactly once, in the given order.

        Executors load staging tables in parallel, then a single transaction inserts the rows into
        the target tables. Raises if the database rejects a row.
        """
        staging = {table: f"stage_{uuid.uuid4().hex}" for table in tables}
        column_lists = {table: _format_column_list(df) for table, df in tables.items()}
        self._execute(
            f"CREATE TABLE {staging[table]} AS SELECT {cols} FROM {self.name(table)} WITH NO DATA"
            for table, cols in column_lists.items()
        )
        try:
            loads = [
                partial(self._fill, staging[table], df) for table, df in tables.items()
            ]
            run_concurrently(self.spark, loads)
            self._execute(
                f"INSERT INTO {self.name(table)} ({cols}) SELECT {cols} FROM {staging[table]}"
                for table, cols in column_lists.items()
            )
        finally:
            self._execute(
                f"DROP TABLE {staging_table}" for staging_table in staging.values()
            )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        with self.transaction() as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*) FROM {self.name(table)}"
            )
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction; commit on success and roll back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _execute(self, commands: Iterable[str]) -> None:
        with self.transaction() as statement:
            for command in commands:
                statement.executeUpdate(command)

    def _fill(self, new_table: str, df: DataFrame) -> None:
        """Load ``df`` exactly once into a newly created table.

        Spark commits each task separately and retries tasks after executor loss, which can
        duplicate rows. The row count is therefore verified, and the table reloaded on a mismatch.
        """
        materialized_df, expected_count = materialize_with_count(df)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._write(materialized_df, new_table, "append")
            if self.count(new_table) == expected_count:
                return
            self._execute([f"DELETE FROM {self.name(new_table)}"])
        raise RuntimeError(
            f"Could not write exactly {expected_count} rows to {new_table}"
        )

    def _load(self, table: str, **partition_options: object) -> DataFrame:
        options = _READ_OPTIONS | self._options | partition_options
        return (
            self.spark.read.format("jdbc")
            .options(**options, dbtable=self.name(table))
            .load()
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").mode(mode)
        writer.options(**self._options, dbtable=self.name(table)).save()


def _is_ascii_alphanumeric(text: str) -> bool:
    return text.isascii() and text.isalnum()


def _format_column_list(df: DataFrame) -> str:
    return ", ".join(f'"{column}"' for column in df.columns)
