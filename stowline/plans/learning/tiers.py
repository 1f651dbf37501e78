"""Cluster live storages into performance tiers using k-means on log-transformed metrics."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.plans.learning import evidence
from stowline.plans.storage.names import is_live
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize, materialize_measured
from stowline.sources.store import TableStore
from stowline.sources.tables import create_inline_table

CENTROIDS_TABLE = "tier_centres"
FEATURE_COLUMNS = ["log_iops", "log_throughput", "log_latency"]

_GRID_REFINEMENT_FACTOR = 16
_RELATIVE_TOLERANCE = 0.01
_NUM_RESTARTS = 4


def build_feature_points(inventory: DataFrame) -> DataFrame:
    """Return the log-transformed mean metrics of the live storages that have all three."""
    log_metrics = evidence.with_log_metrics(inventory.filter(is_live()))
    features_df = log_metrics.withColumnRenamed("log_disk_latency", "log_latency")
    return materialize(features_df.select("entity_id", *FEATURE_COLUMNS).dropna())


def train(points: DataFrame, store: TableStore, num_clusters: int = 3) -> None:
    """Fit and store the centroids, numbered by ascending ``log_iops``.

    Points are first aggregated into grid cells. The number of cells doesn't grow with the
    inventory, so it is cheap to run several k-means restarts and keep the best. The grid is refined
    until the quantization error is negligible relative to the within-cluster sum of squares.
    """
    (total_variance,) = points.agg(
        sum(F.var_pop(feature) for feature in FEATURE_COLUMNS)
    ).first()
    cell_width = (total_variance or 1.0) ** 0.5
    centroids = []
    while total_variance is not None:
        cell_width /= _GRID_REFINEMENT_FACTOR
        cells, quantization_error = materialize_measured(
            _aggregate_grid_cells(points, cell_width), F.sum("spread")
        )
        centroids, cost = _fit_best_centroids(
            cells, num_clusters, tolerance=cell_width / 10
        )
        if quantization_error <= _RELATIVE_TOLERANCE * cost:
            break
    centroid_rows = [
        (cluster_id, *centroid) for cluster_id, centroid in enumerate(sorted(centroids))
    ]
    schema = ", ".join(
        ["cluster int", *(f"{feature} double" for feature in FEATURE_COLUMNS)]
    )
    store.commit(
        replace={
            CENTROIDS_TABLE: create_inline_table(store.spark, centroid_rows, schema)
        }
    )


def assign_clusters(points: DataFrame, store: TableStore) -> DataFrame:
    """Add each point's nearest stored centroid as ``cluster``, and its Euclidean ``distance``."""
    centroids = (
        store.read(CENTROIDS_TABLE)
        .agg(F.collect_list(F.struct("cluster", *FEATURE_COLUMNS)))
        .scalar()
    )

    def distance_to_centroid(centroid: Column) -> Column:
        squared_distance = sum(
            (F.col(feature) - centroid[feature]) ** 2 for feature in FEATURE_COLUMNS
        )
        return F.struct(
            F.sqrt(squared_distance).alias("distance"),
            centroid["cluster"].alias("cluster"),
        )

    return (
        points.withColumn("centres", centroids)
        .withColumn(
            "nearest", F.array_min(F.transform("centres", distance_to_centroid))
        )
        .select(*points.columns, "nearest.cluster", "nearest.distance")
    )


def _aggregate_grid_cells(points: DataFrame, cell_width: float) -> DataFrame:
    cell_key = F.array(
        *(F.rint(F.col(feature) / cell_width) for feature in FEATURE_COLUMNS)
    )
    # Floating-point error gives equal values a tiny variance that no finer grid would remove.
    variances = (
        F.when(F.min(c) < F.max(c), F.var_pop(c)).otherwise(0.0)
        for c in FEATURE_COLUMNS
    )
    return (
        points.groupBy(cell_key.alias("cell"))
        .agg(
            *(F.avg(feature).alias(feature) for feature in FEATURE_COLUMNS),
            F.count("*").alias("weight"),
            (F.count("*") * sum(variances)).alias("spread"),
        )
        .orderBy("cell")
    )


def _fit_best_centroids(
    cells: DataFrame, num_clusters: int, tolerance: float
) -> tuple[list, float]:
    """Return the best centroids across restarts and their weighted sum of squared distances."""
    first_cells = cells.select(*FEATURE_COLUMNS).take(num_clusters + 1)
    if len(first_cells) <= num_clusters:
        return first_cells, 0.0
    features_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(cells)
    fit_tasks = [
        partial(
            KMeans(k=num_clusters, weightCol="weight", seed=seed, tol=tolerance).fit,
            features_df,
        )
        for seed in range(_NUM_RESTARTS)
    ]
    best_model = min(
        run_concurrently(cells.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [
        centroid.tolist() for centroid in best_model.clusterCenters()
    ], best_model.summary.trainingCost
