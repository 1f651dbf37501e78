"""Entry points that train and apply each model on the inventory in a dataset directory."""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from stowline.plans.learning import duplicates, evidence, media_type, tiers, used_share
from stowline.sources.scratch import new_scratch_path
from stowline.sources.store import TableStore
from stowline.sources.tables import read_table

_PREDICTION_COLUMNS = ["entity_id", "held_out", "actual", "predicted"]


def learn_media_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each storage's predicted and declared media type."""
    return _train_and_evaluate(
        media_type, media_type.examples(_read_inventory(spark, sf_dir))
    ).select(*_PREDICTION_COLUMNS)


def learn_used_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each storage's predicted and reported used share."""
    inventory = read_table(spark, sf_dir, "storage_inventory")
    return _train_and_evaluate(used_share, used_share.examples(inventory)).select(
        *_PREDICTION_COLUMNS
    )


def learn_usage_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each live storage's performance tier and its distance to that tier's centroid."""
    store = TableStore.temporary(spark)
    points = tiers.build_feature_points(_read_inventory(spark, sf_dir))
    tiers.train(points, store)
    return tiers.assign_clusters(points, store)


def learn_duplicate_storages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unmarked storages that likely duplicate an older one, with the match probability."""
    inventory = read_table(spark, sf_dir, "storage_inventory")
    pairs = duplicates.build_candidate_pairs(inventory)
    return duplicates.propose_duplicates(
        _train_and_evaluate(duplicates, pairs, inventory)
    )


def _read_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "storage_inventory", spread=True)


def _train_and_evaluate(
    model: ModuleType, examples: DataFrame, *evaluation_dfs: DataFrame
) -> DataFrame:
    """Train and save a model, predict with the saved copy, and record its held-out scores."""
    spark = examples.sparkSession
    model_dir = new_scratch_path(spark, "model")
    model.train(examples, model_dir)
    predictions = model.predict(examples, model_dir)
    evidence.save_scores(spark, model_dir, model.scores(predictions, *evaluation_dfs))
    return predictions
