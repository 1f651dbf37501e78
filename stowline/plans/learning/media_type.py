"""Classify a storage's media type from its performance metrics and configuration."""

from __future__ import annotations

from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import lookup_join
from stowline.plans.inventory.reports import MEASURES
from stowline.plans.learning import evidence
from stowline.plans.storage.payloads import DEFAULT_LABELS
from stowline.sources.scratch import materialize

MEDIA = list(DEFAULT_LABELS["media_type"])

_LOGS = [f"log_{measure}" for measure in MEASURES]
_CATEGORIES = [
    "storage_type",
    "raid_level",
    "used_for",
    "access_frequency",
    "iops_magnitude",
]


def examples(inventory: DataFrame) -> DataFrame:
    """Return each storage's features and ``actual`` media type (null unless a declared label)."""
    iops_magnitude = F.floor(F.log10("usage.iops.mean_value"))
    features_df = evidence.with_log_metrics(inventory).withColumns(
        {
            "held_out": evidence.is_held_out(),
            "actual": F.when(F.col("media_type").isin(MEDIA), F.col("media_type")),
            "access_frequency": F.col("usage.access_frequency.acceptability"),
            "iops_magnitude": F.coalesce(
                iops_magnitude.cast("string"), F.lit("unknown")
            ),
        }
    )
    return materialize(
        features_df.select("entity_id", "held_out", "actual", *_LOGS, *_CATEGORIES)
    )


def train(rows: DataFrame, folder: str) -> None:
    """Fit a multinomial logistic regression on the training split of :func:`examples`."""
    training_df = _filter_training_rows(rows)
    if training_df.isEmpty():
        return
    label_index = (F.array_position(F.lit(MEDIA), F.col("actual")) - 1).cast("double")
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, maxIter=30, tol=1e-4
    )
    estimator.fit(_add_features(training_df).withColumn("label", label_index)).save(
        evidence.get_model_path(folder)
    )


def predict(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted`` to :func:`examples`, defaulting to the first label if no model exists."""
    if not evidence.has_model(rows.sparkSession, folder):
        return rows.withColumn("predicted", F.lit(MEDIA[0]))
    scored = LogisticRegressionModel.load(evidence.get_model_path(folder)).transform(
        _add_features(rows)
    )
    predicted_label = F.get(F.lit(MEDIA), F.col("prediction").cast("int"))
    return scored.select(*rows.columns, predicted_label.alias("predicted"))


def scores(predictions: DataFrame) -> dict[str, Any]:
    """Compute held-out accuracy for the model and a majority-class baseline per IOPS magnitude."""
    majority_classes = (
        _filter_training_rows(predictions)
        .groupBy("iops_magnitude")
        .agg(F.mode("actual", deterministic=True).alias("baseline"))
    )
    held_out_df = lookup_join(
        predictions.filter("held_out"), majority_classes, "iops_magnitude"
    )
    return (
        held_out_df.fillna(MEDIA[0], "baseline")
        .selectExpr(
            "count(actual) AS rows",
            "avg(int(predicted = actual)) AS accuracy",
            "avg(int(baseline = actual)) AS baseline_accuracy",
        )
        .first()
        .asDict()
    )


def _filter_training_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("actual IS NOT NULL AND NOT held_out")


def _add_features(rows: DataFrame) -> DataFrame:
    return evidence.with_features(rows, [F.col(name) for name in _LOGS], _CATEGORIES)
