"""Shared model utilities: the train/test split, feature engineering and result persistence."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import json_records
from stowline.operators.columns import with_columns_evaluated_once
from stowline.plans.inventory.reports import MEASURES
from stowline.sources.files import HadoopPath

logger = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 512


def is_held_out() -> Column:
    """Return a predicate for the 20% of storages held out of training for evaluation."""
    return F.expr("entity_id % 5 = 0")


def with_log_metrics(inventory: DataFrame) -> DataFrame:
    """Add the parsed ``usage``, and ``log_<measure>`` for each mean that is a positive number."""
    usage_schema = {
        **dict.fromkeys(MEASURES, {"mean_value": "double"}),
        "access_frequency": {"acceptability": "string"},
    }
    parsed = with_columns_evaluated_once(
        inventory, usage=json_records.record("usage_values", usage_schema)
    )
    return parsed.withColumns(
        {f"log_{m}": F.ln(f"usage.{m}.mean_value") for m in MEASURES}
    )


def with_features(
    df: DataFrame, numeric_cols: Sequence[Column], categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``features`` vector. Numeric nulls are imputed as 0, with a missing indicator each.

    Categorical columns use feature hashing, which needs no fitting pass and handles unseen values.
    """
    numeric_features = {}
    for i, column in enumerate(numeric_cols):
        numeric_features[f"_value_{i}"] = F.coalesce(column.cast("double"), F.lit(0.0))
        numeric_features[f"_missing_{i}"] = F.isnull(column)
    df = df.withColumns(numeric_features)
    input_cols = list(numeric_features)
    if categorical_cols:
        hasher = FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=list(categorical_cols),
            outputCol="_hashed",
        )
        df = hasher.transform(df)
        input_cols = [*input_cols, "_hashed"]
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .drop(*input_cols)
    )


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether a saved model exists. None is saved when training data is insufficient."""
    return HadoopPath(spark, get_model_path(folder)).exists()


def get_model_path(folder: str) -> str:
    return f"{folder}/model"


def save_scores(spark: SparkSession, folder: str, scores: Mapping[str, Any]) -> None:
    """Log a model's held-out scores and write them to ``scores.json`` in its folder."""
    logger.info("Held-out scores of %s: %s", folder, scores)
    HadoopPath(spark, f"{folder}/scores.json").publish_text(json.dumps(scores))
