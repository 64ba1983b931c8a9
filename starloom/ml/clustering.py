"""K-means on standardised features with multiple restarts. Every restart is fitted and evaluated on all points."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.bands import map_values
from starloom.functions.numbers import total
from starloom.ml import SEED
from starloom.ml.layout import repartition_for_training
from starloom.operators.columns import create_literal_df
from starloom.operators.statistics import zero_if_constant
from starloom.runtime import checkpoint, map_concurrently

NUM_RESTARTS = 10
# Restarts alternate init modes: k-means|| finds distant clusters but, unlike random init, is sensitive to outliers.
INIT_MODES = ("k-means||", "random")
MAX_ITERATIONS = 300
# A run has converged once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Clustering:
    """Cluster centroids in standardised units. `z_scores` maps each feature to the expression that standardises it."""

    z_scores: Mapping[str, Column]
    centres: Sequence[Sequence[float]]
    inertia: float
    row_count: int

    @property
    def size(self) -> int:
        """The number of clusters, which is less than the requested k if there are too few distinct points."""
        return len(self.centres)

    def _squared_distances(self) -> Column:
        scores = self.z_scores.values()
        return F.array(
            [
                sum((z - coord) * (z - coord) for z, coord in zip(scores, centroid))
                for centroid in self.centres
            ]
        )

    def _nearest(self) -> Column:
        distances = self._squared_distances()
        return F.array_position(distances, F.array_min(distances)) - 1

    def label(
        self, names: Sequence[str], by: str, *, descending: bool = False
    ) -> Column:
        """Return the name of each row's nearest centroid, or null if any feature is null.

        `names` are assigned to the centroids sorted on the feature `by`.
        """
        if not self.centres:
            return F.lit(None).cast("string")
        axis = list(self.z_scores).index(by)
        sorted_ids = sorted(
            range(self.size),
            key=lambda cluster_id: self.centres[cluster_id][axis],
            reverse=descending,
        )
        return map_values(self._nearest(), dict(zip(sorted_ids, names)))


def compute_z_scores(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, Column]:
    """Return a z-score expression per feature, using the population standard deviation. Constant features map to 0."""
    values = [F.col(name).cast("double") for name in feature_cols]
    stats = df.agg(
        *(
            F.struct(F.avg(value), zero_if_constant(F.stddev_pop, value))
            for value in values
        )
    ).first()
    return {
        name: (value - mean) / stddev if stddev else value * 0.0
        for name, value, (mean, stddev) in zip(feature_cols, values, stats)
    }


def _build_weighted_vectors(
    points_df: DataFrame, point_count: int, row_count: int
) -> DataFrame:
    """Build weighted feature vectors, splitting points of above-average weight into equally weighted replicas.

    Spark's k-means initialisation ignores weights. Replication preserves costs and means, and at most doubles the points.
    """
    num_replicas = F.ceil(F.col("count") * (point_count / max(row_count, 1))).cast(
        "int"
    )
    weights = F.array_repeat(F.col("count") / num_replicas, num_replicas)
    exploded_df = points_df.select(
        "point", F.posexplode(weights).alias("part", "weight")
    )
    partitioned_df = repartition_for_training(
        exploded_df.withColumn("place", F.xxhash64("point", "part")),
        "place",
        point_count,
    )
    return checkpoint(
        partitioned_df.select(array_to_vector("point").alias("features"), "weight")
    )


def _select_lowest_cost(
    clusterings: Sequence[Clustering], k_values: Iterable[int]
) -> dict[int, Clustering]:
    """For each k, select the lowest-inertia clustering with at most k clusters, so inertia never increases with k."""
    return {
        k: min(
            (result for result in clusterings if result.size <= k),
            key=lambda result: result.inertia,
        )
        for k in k_values
    }


def fit_clusterings(
    df: DataFrame,
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    num_restarts: int = NUM_RESTARTS,
) -> dict[int, Clustering]:
    """Return the lowest-inertia k-means result across restarts for each k. Rows with missing features are ignored."""
    complete_df = df.dropna(subset=list(feature_cols))
    z_scores = compute_z_scores(complete_df, feature_cols)
    points_df = checkpoint(
        complete_df.groupBy(F.array(*z_scores.values()).alias("point")).count()
    )
    point_count, row_count = points_df.agg(F.count("*"), total("count")).first()
    vectors_df = _build_weighted_vectors(points_df, point_count, row_count).persist()

    def fit_kmeans(k_and_restart: tuple[int, int]) -> Clustering:
        k, restart = k_and_restart
        if point_count <= k:
            return Clustering(
                z_scores, [row.point for row in points_df.take(k)], 0.0, row_count
            )
        init_params = {
            "initMode": INIT_MODES[restart % len(INIT_MODES)],
            "seed": SEED + restart,
        }
        model = KMeans(
            k=k,
            weightCol="weight",
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            **init_params,
        ).fit(vectors_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        return Clustering(z_scores, centroids, model.summary.trainingCost, row_count)

    runs = [
        (k, restart)
        for k in k_values
        for restart in range(num_restarts if point_count > k else 1)
    ]
    try:
        return _select_lowest_cost(
            map_concurrently(df.sparkSession, fit_kmeans, runs), k_values
        )
    finally:
        vectors_df.unpersist()


def build_elbow_table(
    spark: SparkSession, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return the row count and inertia for each k."""
    rows = [
        (k, clustering.row_count, clustering.inertia)
        for k, clustering in clusterings.items()
    ]
    return create_literal_df(spark, rows, "k int, row_count bigint, inertia double")
