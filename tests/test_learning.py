"""Check that models beat simple baselines on the holdout set, without data leakage."""

import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowline.plans.learning import duplicates, media_type, queries, tiers, used_share
from stowline.sources.tables import read_table
from tests import serial
from tests.support import collect_by_key, create_df, records, collect_tuples


def split(predictions):
    labelled = [row for row in predictions if row["actual"] is not None]
    return [r for r in labelled if not r["held_out"]], [
        r for r in labelled if r["held_out"]
    ]


def mean_metric(storage, metric):
    usage = serial.load(storage["usage_values"])
    section = usage.get(metric) if isinstance(usage, dict) else None
    value = section.get("mean_value") if isinstance(section, dict) else None
    return value if type(value) in (int, float) and value > 0 else None


def test_media_type_model_beats_iops_baseline(spark, data_dir, sample):
    iops_buckets = {
        row["entity_id"]: iops and np.floor(np.log10(iops))
        for row in sample("storage_inventory")
        for iops in [mean_metric(row, "iops")]
    }
    predictions = records(queries.learn_media_type(spark, data_dir))
    assert collect_by_key(predictions, "entity_id").keys() == iops_buckets.keys()
    assert {row["predicted"] for row in predictions} <= set(media_type.MEDIA)
    train_rows, holdout_rows = split(predictions)
    label_counts = defaultdict(Counter)
    for row in train_rows:
        label_counts[iops_buckets[row["entity_id"]]][row["actual"]] += 1
    majority_labels = {
        bucket: counts.most_common(1)[0][0] for bucket, counts in label_counts.items()
    }
    baseline_accuracy = mean(
        majority_labels.get(iops_buckets[r["entity_id"]], "HDD") == r["actual"]
        for r in holdout_rows
    )
    assert (
        mean(row["predicted"] == row["actual"] for row in holdout_rows)
        > baseline_accuracy
    )


def test_used_share_model_beats_mean_per_purpose_baseline(spark, data_dir, sample):
    purpose_by_id = collect_by_key(sample("storage_inventory"), "entity_id", "used_for")
    predictions = records(queries.learn_used_share(spark, data_dir))
    assert all(0 <= row["predicted"] <= 1 for row in predictions)
    train_rows, holdout_rows = split(predictions)
    labels_by_purpose = defaultdict(list)
    for row in train_rows:
        labels_by_purpose[purpose_by_id[row["entity_id"]]].append(row["actual"])
    mean_by_purpose = {
        purpose: mean(labels) for purpose, labels in labels_by_purpose.items()
    }
    baseline_mae = mean(
        abs(mean_by_purpose[purpose_by_id[row["entity_id"]]] - row["actual"])
        for row in holdout_rows
    )
    assert (
        mean(abs(row["predicted"] - row["actual"]) for row in holdout_rows)
        < baseline_mae
    )


@pytest.mark.parametrize(
    "model, column, wrong",
    [(media_type, "media_type", "SSD"), (used_share, "disk_size_used_bytes", 0.0)],
)
def test_holdout_labels_do_not_leak(spark, data_dir, tmp_path, model, column, wrong):
    inventory_df = read_table(spark, data_dir, "storage_inventory")
    altered_col = F.when(F.col("entity_id") % 5 == 0, wrong).otherwise(F.col(column))
    results = []
    for name, df in {
        "true": inventory_df,
        "altered": inventory_df.withColumn(column, altered_col),
    }.items():
        examples_df = model.examples(df)
        model.train(examples_df, str(tmp_path / name))
        results.append(
            collect_by_key(
                model.predict(examples_df, str(tmp_path / name)),
                "entity_id",
                "predicted",
            )
        )
    assert results[0] == pytest.approx(results[1])


def test_clustering_cost_is_comparable_to_kmeans_with_restarts(spark, data_dir, sample):
    rows = records(queries.learn_usage_clusters(spark, data_dir))
    assert collect_by_key(rows, "entity_id").keys() == {
        row["entity_id"]
        for row in sample("storage_inventory")
        if row["deleted"] is False and row["is_duplicate_of"] is None
        if all(
            mean_metric(row, metric)
            for metric in ("iops", "throughput", "disk_latency")
        )
    }
    points = np.array(
        [[r["log_iops"], r["log_throughput"], r["log_latency"]] for r in rows]
    )
    costs = []
    for seed in range(10):
        centroids = points[random.Random(seed).sample(range(len(points)), 3)]
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == k].mean(axis=0)
                    for k in range(3)
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    assert sum(row["distance"] ** 2 for row in rows) <= 1.01 * min(costs)
    mean_log_iops = [
        mean(row["log_iops"] for row in rows if row["cluster"] == k) for k in range(3)
    ]
    assert mean_log_iops == sorted(mean_log_iops)


def test_outlier_does_not_merge_nearby_clusters(spark, store):
    rng = random.Random(7)
    inliers = [(n, n % 2 / 10 + rng.gauss(0, 0.001), 0.0, 0.0) for n in range(200)]
    schema = (
        "entity_id bigint, log_iops double, log_throughput double, log_latency double"
    )
    points_df = create_df(spark, schema, [*inliers, (200, 700.0, 0.0, 0.0)])
    tiers.train(points_df, store)
    expected = {n: n % 2 for n in range(200)} | {200: 2}
    assert (
        collect_by_key(tiers.assign_clusters(points_df, store), "entity_id", "cluster")
        == expected
    )


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_few_distinct_points_across_partitions_get_separate_clusters(
    spark, store, distinct
):
    feature_col = F.log(F.col("id") % distinct * 7 + 3.3)
    points_df = spark.range(0, 744, 1, 7).select(
        "id", *(feature_col.alias(name) for name in tiers.FEATURE_COLUMNS)
    )
    tiers.train(points_df, store)
    assert collect_by_key(tiers.assign_clusters(points_df, store), "id", "cluster") == {
        n: n % distinct for n in range(744)
    }


def test_candidate_pairs_include_later_name_matches_and_recall_counts_misses(spark):
    def make_storage_row(entity_id, identifier, capacity, original_id=None):
        key_fields = {
            "entity_id": entity_id,
            "organization_id": "A",
            "identifier": identifier,
        }
        return {
            **key_fields,
            "disk_size_capacity_bytes": capacity,
            "is_duplicate_of": original_id,
        }

    rows = [
        make_storage_row(1, "data 01", 1),
        make_storage_row(2, "Data-01", 9),
        make_storage_row(5, "DATA_01", 9, 2),
    ]
    rows += [
        make_storage_row(6, "--", 2),
        make_storage_row(7, "-- ", 3),
        make_storage_row(10, "unlike", 4, 1),
    ]
    inventory_df = create_df(spark, "storage_inventory", rows)
    pairs_df = duplicates.build_candidate_pairs(inventory_df)
    assert collect_tuples(pairs_df, "entity_id", "original_id") == [
        (2, 1),
        (5, 1),
        (5, 2),
        (7, 6),
    ]
    metrics = duplicates.scores(pairs_df.withColumn("score", F.lit(1.0)), inventory_df)
    assert metrics == {"marks": 2, "recall": 0.5, "precision": 0.5}


def test_duplicate_model_recovers_masked_labels(spark, data_dir, sample, tmp_path):
    inventory_df = read_table(spark, data_dir, "storage_inventory")
    masked_label_col = F.when(F.col("entity_id") % 5 != 0, F.col("is_duplicate_of"))
    pairs_df = duplicates.build_candidate_pairs(
        inventory_df.withColumn("is_duplicate_of", masked_label_col)
    )
    duplicates.train(pairs_df, str(tmp_path))
    proposals = records(
        duplicates.propose_duplicates(duplicates.predict(pairs_df, str(tmp_path)))
    )

    duplicate_of = collect_by_key(
        sample("storage_inventory"), "entity_id", "is_duplicate_of"
    )

    def get_duplicate_chain(entity_id):
        visited = set()
        while entity_id is not None and entity_id not in visited:
            visited.add(entity_id)
            entity_id = duplicate_of.get(entity_id)
        return visited

    masked_ids = {
        key
        for key, parent in duplicate_of.items()
        if key % 5 == 0 and parent in duplicate_of and parent < key
    }
    masked_proposals = [row for row in proposals if row["entity_id"] in masked_ids]
    true_positives = [
        row
        for row in masked_proposals
        if get_duplicate_chain(row["entity_id"])
        & get_duplicate_chain(row["original_id"])
    ]
    assert len({row["entity_id"] for row in true_positives}) >= 0.85 * len(masked_ids)
    assert len(true_positives) >= 0.95 * len(masked_proposals)
