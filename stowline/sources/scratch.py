"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, gives later steps column pruning and accurate size
statistics, and truncates the lineage of iterative jobs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stowline.sources.files import HadoopPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str | None], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below ``spark.checkpoint.dir``. Its content lasts as long as the application."""
    return f"{_step_folder.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's intermediate tables on exit. Intended for long-running jobs."""
    with HadoopPath(spark, get_application_folder(spark)).temporary_child(
        "step"
    ) as step_dir:
        with _use_step_folder(step_dir):
            yield


class IterationCheckpoints:
    """Scratch space for an iterative job that retains the last ``kept`` iterations' tables."""

    def __init__(self, spark: SparkSession, kept: int):
        self._spark = spark
        self._kept = kept
        self._folder = new_scratch_path(spark, "passes")
        self._removals: deque[Callable[[], object]] = deque()

    @contextmanager
    def next(self) -> Iterator[None]:
        """Scope one iteration. On success, delete the oldest checkpoint if over the limit."""
        iteration_dir, cleanup = HadoopPath(
            self._spark, self._folder
        ).make_removable_child("pass")
        with _use_step_folder(iteration_dir):
            yield
        self._removals.append(cleanup)
        if len(self._removals) > self._kept:
            self._removals.popleft()()

    def retain(self, rows: DataFrame) -> DataFrame:
        """Materialize rows that must survive the cleanup of the current iteration."""
        with _use_step_folder(self._folder):
            return materialize(rows)


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, in the ``spark`` session if given.

    ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_final_result(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data.

    Shuffle files are deleted after each step, and intermediate tables once the result is written.
    Disks then only need capacity for the largest step rather than for all steps combined.
    """
    path = new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_scratch(spark):
            result_df = compute()
            result_df.write.options(**(options or {})).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, *metrics: Column, options: Mapping[str, str] | None = None
) -> tuple[Any, ...]:
    """Return the materialized DataFrame, then each aggregate metric observed during the write."""
    observation = Observation()
    by_name = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in by_name.items())
    )
    materialized_df = materialize(observed_df, options=options)
    values = observation.get
    return materialized_df, *(values[name] for name in by_name)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    return materialize_measured(rows, F.count("*"))


def get_application_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    cache_key = (context.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        if not checkpoint_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        parent = HadoopPath(spark, checkpoint_dir or tempfile.gettempdir())
        _application_folders[cache_key] = parent.make_temporary_child("stowline")
    return _application_folders[cache_key]


@contextmanager
def _use_step_folder(step_dir: str) -> Iterator[None]:
    token = _step_folder.set(step_dir)
    try:
        yield
    finally:
        _step_folder.reset(token)
