"""Enum domains: ordered sets of allowed labels for string columns.

Domains are job parameters with only a few labels each. They are stored as
``(domain, label, ordinal)`` rows, and each domain is named after the column it constrains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.sources.tables import create_inline_table

Labels = Mapping[str, Sequence[str]]


def add_label(labels: Labels, domain: str, label: str) -> Labels:
    """Return ``labels`` with ``label`` appended to ``domain``. Existing labels keep their position."""
    return {**labels, domain: tuple(dict.fromkeys([*labels.get(domain, ()), label]))}


def remove_label(labels: Labels, domain: str, label: str) -> Labels:
    """Return ``labels`` with ``label`` removed from ``domain``, preserving the order of the rest."""
    return {
        **labels,
        domain: tuple(existing for existing in labels[domain] if existing != label),
    }


def remove_domain(labels: Labels, domain: str) -> Labels:
    """Return ``labels`` with ``domain`` removed."""
    return {
        name: declared_labels
        for name, declared_labels in labels.items()
        if name != domain
    }


def to_table(spark: SparkSession, labels: Labels) -> DataFrame:
    """Convert ``labels`` to a DataFrame, with ordinals starting at 1 within each domain."""
    rows = [
        (domain, label, ordinal)
        for domain, declared_labels in labels.items()
        for ordinal, label in enumerate(dict.fromkeys(declared_labels), start=1)
    ]
    return create_inline_table(spark, rows, "domain string, label string, ordinal int")


def collect_by_domain(labels_df: DataFrame) -> DataFrame:
    """Return one row per ``domain``, with its ``labels`` in declared order."""
    ordered_labels = F.sort_array(F.collect_list(F.struct("ordinal", "label")))["label"]
    return labels_df.groupBy("domain").agg(ordered_labels.alias("labels"))


def from_table(labels_df: DataFrame) -> Labels:
    """Collect a stored label table into a ``Labels`` mapping for use as job parameters."""
    return {
        domain: tuple(declared_labels)
        for domain, declared_labels in collect_by_domain(labels_df).collect()
    }


def is_undeclared(value: Column, declared_labels: Sequence[str]) -> Column:
    """Return whether ``value`` is not one of the declared labels. Null is always allowed."""
    return F.isnotnull(value) & ~value.isin(list(declared_labels))


def find_violations(df: DataFrame, id_col: str, labels: Labels) -> DataFrame:
    """Return ``(id_col, column_name, value)`` for every undeclared value, in a single scan."""
    violation_cols = [
        F.when(is_undeclared(F.col(d), labels[d]), F.col(d)).alias(d) for d in labels
    ]
    return (
        df.select(id_col, *violation_cols)
        .unpivot(id_col, list(labels), "column_name", "value")
        .filter("value IS NOT NULL")
    )


def find_orphaned_values(
    df: DataFrame, id_cols: Sequence[str], old_labels: Labels, new_labels: Labels
) -> DataFrame:
    """Return ``(*id_cols, domain, label)`` for each value in ``old_labels`` but not ``new_labels``."""
    orphaned_cols = [
        F.when(
            F.col(domain).isin(set(declared_labels) - set(new_labels.get(domain, ()))),
            F.col(domain),
        )
        for domain, declared_labels in old_labels.items()
    ]
    return (
        df.select(*id_cols, *orphaned_cols)
        .toDF(*id_cols, *old_labels)
        .unpivot(list(id_cols), list(old_labels), "domain", "label")
        .filter("label IS NOT NULL")
    )


def collect_used_labels(
    df: DataFrame, keys: Sequence[str], labels: Labels
) -> DataFrame:
    """Group by ``keys`` and list the labels used, in declared order, in one column per domain."""

    def aggregate_used_labels(domain: str) -> Column:
        label_exprs = (
            F.when(F.bool_or(F.col(domain) == label), label) for label in labels[domain]
        )
        return F.array_compact(F.array(*label_exprs)).alias(domain)

    return df.groupBy(*keys).agg(*map(aggregate_used_labels, labels))


def usage(df: DataFrame, labels: Labels) -> DataFrame:
    """Return each domain's ordered labels, row counts per label, and null and undeclared counts."""

    def summarize_domain(domain: str, declared_labels: Sequence[str]) -> Column:
        value = F.col(domain)
        counts = F.array(*(F.count_if(value == label) for label in declared_labels))
        return F.struct(
            F.lit(domain).alias("domain"),
            F.lit(list(declared_labels)).cast("array<string>").alias("labels"),
            counts.cast("array<bigint>").alias("use_counts"),
            F.count_if(F.isnull(value)).alias("null_count"),
            F.count_if(is_undeclared(value, declared_labels)).alias("undeclared_count"),
        )

    summaries = F.array(
        *(
            summarize_domain(domain, declared_labels)
            for domain, declared_labels in labels.items()
        )
    )
    return df.agg(summaries.alias("domains")).select(F.inline("domains"))
