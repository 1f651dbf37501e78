"""Entry points that run each lineage job on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.plans.lineage import tracing
from stowline.sources.tables import read_table


def lineage_ancestors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all transitive ancestors of each storage."""
    return tracing.find_ancestors(_read_edges(spark, sf_dir))


def lineage_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group storages into families, the connected components of the lineage graph."""
    return tracing.find_families(
        _read_edges(spark, sf_dir), _read_inventory(spark, sf_dir)
    )


def lineage_current_successors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live successors of each retired storage."""
    return tracing.find_current_successors(
        _read_edges(spark, sf_dir), _read_inventory(spark, sf_dir)
    )


def lineage_generations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each storage's generation, or flag it as on or downstream of a cycle."""
    return tracing.compute_generations(_read_edges(spark, sf_dir))


def lineage_capacity_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile capacities across each historical merge and split."""
    return tracing.check_capacity_balance(
        _read_edges(spark, sf_dir), _read_inventory(spark, sf_dir)
    )


def _read_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "storage_relationship")


def _read_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "storage_inventory")
