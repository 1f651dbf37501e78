"""Manage tables, views and databases in the Spark catalog.

All tables created here are external, so dropping one never deletes its data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowline.session import run_concurrently
from stowline.sources.files import HadoopPath
from stowline.sources.scratch import new_scratch_path


@contextmanager
def temporary_view(name: str, df: DataFrame) -> Iterator[DataFrame]:
    """Register ``df`` as a temporary view and drop it on exit. No data is materialized."""
    spark = df.sparkSession
    df.createTempView(name)
    try:
        yield spark.table(name)
    finally:
        spark.catalog.dropTempView(name)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create an empty database. Raises if it already exists."""
    spark.sql(
        f"CREATE DATABASE IDENTIFIER(:name) LOCATION {_quote_literal(location)}",
        {"name": name},
    )


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


@contextmanager
def temporary_database(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create an empty database, yield its name and drop it on exit."""
    name = generate_unique_name(prefix)
    create_database(spark, name, new_scratch_path(spark, "database"))
    try:
        yield name
    finally:
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": name})


def recreate_table(spark: SparkSession, name: str, schema: str, base_dir: str) -> None:
    """Drop table ``name`` if it exists and create it empty in a new directory in ``base_dir``."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"Dropping {name} could remove its files; drop it yourself first."
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    location = _quote_literal(f"{base_dir}/{generate_unique_name(name)}")
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema}) USING parquet LOCATION {location}",
        {"name": name},
    )


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register existing Parquet files as an external table without moving them."""
    spark.catalog.createTable(
        name, HadoopPath(spark, path).absolute(), "parquet", schema
    )


def read_database_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return all tables in a database, keyed by name."""
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database}).collect()
    names = [table.tableName for table in tables if not table.isTemporary]
    return {name: spark.table(f"{database}.{name}") for name in names}


def clone_database(
    spark: SparkSession, source: str, target: str, location: str
) -> None:
    """Deep-copy every table in ``source`` into a new database ``target`` at ``location``.

    Raises before copying anything if ``target`` already exists.
    """
    tables = read_database_tables(spark, source)
    location = HadoopPath(spark, location).absolute()
    create_database(spark, target, location)

    def copy_table(name: str, df: DataFrame) -> None:
        df.write.saveAsTable(
            f"{target}.{name}", format="parquet", path=f"{location}/{name}"
        )

    run_concurrently(
        spark, [partial(copy_table, name, df) for name, df in tables.items()]
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
