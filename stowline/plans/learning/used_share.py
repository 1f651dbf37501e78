"""Predict a storage's used share of capacity from its purpose, age and configuration."""

from __future__ import annotations

from typing import Any

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.numbers import finite_or_null
from stowline.operators.joins import lookup_join
from stowline.plans.learning import evidence

_CATEGORIES = ["used_for", "storage_type", "media_type"]
_WITHOUT_MODEL = 0.5


def examples(inventory: DataFrame) -> DataFrame:
    """Return features for storages with positive capacity, and ``actual`` share if in [0, 1]."""
    used_share = F.expr("try_divide(disk_size_used_bytes, disk_size_capacity_bytes)")
    return inventory.filter(
        finite_or_null(F.col("disk_size_capacity_bytes")) > 0
    ).select(
        "entity_id",
        evidence.is_held_out().alias("held_out"),
        F.when(used_share.between(0, 1), used_share).alias("actual"),
        F.expr("unix_date(CAST(capture_time AS date)) AS capture_day"),
        *_CATEGORIES,
    )


def train(rows: DataFrame, folder: str) -> None:
    """Fit a ridge regression, in a single pass, on the training split of :func:`examples`."""
    training_df = _filter_training_rows(rows)
    if training_df.isEmpty():
        return
    estimator = LinearRegression(labelCol="actual", regParam=1e-5, solver="normal")
    estimator.fit(_add_features(training_df)).save(evidence.get_model_path(folder))


def predict(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted`` to :func:`examples` using the saved model, clipped to [0, 1]."""
    if not evidence.has_model(rows.sparkSession, folder):
        return rows.withColumn("predicted", F.lit(_WITHOUT_MODEL))
    scored = LinearRegressionModel.load(evidence.get_model_path(folder)).transform(
        _add_features(rows)
    )
    return scored.selectExpr(
        *rows.columns, "greatest(0D, least(1D, prediction)) AS predicted"
    )


def scores(predictions: DataFrame) -> dict[str, Any]:
    """Compute held-out mean absolute error for the model and a per-purpose mean baseline."""
    keyed_predictions = predictions.withColumn("purpose", F.struct("used_for"))
    training_df = _filter_training_rows(keyed_predictions)
    purpose_means = training_df.groupBy("purpose").agg(F.avg("actual").alias("mean"))
    global_mean = training_df.agg(F.avg("actual")).scalar()
    return (
        lookup_join(keyed_predictions.filter("held_out"), purpose_means, "purpose")
        .withColumn("baseline", F.coalesce("mean", global_mean))
        .selectExpr(
            "count(actual) AS rows",
            "avg(abs(predicted - actual)) AS error",
            "avg(abs(baseline - actual)) AS baseline_error",
        )
        .first()
        .asDict()
    )


def _filter_training_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("actual IS NOT NULL AND NOT held_out")


def _add_features(rows: DataFrame) -> DataFrame:
    return evidence.with_features(rows, [F.col("capture_day")], _CATEGORIES)
