"""Cluster stops by their hourly service profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    when,
    zip_with,
)

from headsign.model.tables import DEPARTURE
from headsign.session import run_in_parallel, materialize, materialize_measured

HOURS = range(24)
# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4
INITIAL_ITERATIONS = 400


def cluster_stops(silver_calls: DataFrame, k: int = 4) -> DataFrame:
    """Cluster stops by hourly share of calls with k-means, adding the distance to the centroid."""
    hourly_counts = silver_calls.groupBy(
        "stop_code", F.hour(DEPARTURE).alias("hour")
    ).count()
    hourly_shares = [
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / F.sum("count")
        for hour in HOURS
    ]
    profiles, metrics = materialize_measured(
        hourly_counts.groupBy("stop_code").agg(
            F.sum("count").alias("call_count"), array(hourly_shares).alias("profile")
        ),
        stops=count("*"),
    )
    if metrics["stops"]:
        clustered = materialize(_assign_clusters(profiles, k))
    else:
        clustered = profiles.withColumn("cluster_id", lit(0))

    centroid = array([avg(col("profile")[hour]) for hour in HOURS])
    # There is one centroid per cluster, so this broadcast has a fixed size.
    centroids = broadcast(clustered.groupBy("cluster_id").agg(centroid.alias("mean")))
    squared_diffs = zip_with("profile", "mean", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster_id").select(
        "stop_code", "call_count", "cluster_id", distance.alias("distance")
    )


def fit_until_settled(
    features: DataFrame, k: int, seed: int, iterations: int = INITIAL_ITERATIONS
) -> KMeansModel:
    """Fit k-means, refitting with a higher iteration limit until it converges below the limit."""
    kmeans = KMeans(k=k, seed=seed, predictionCol="cluster_id")
    while (
        model := kmeans.setMaxIter(iterations).fit(features)
    ).summary.numIter >= iterations:
        iterations *= 4
    return model


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    features = profiles.withColumn("features", array_to_vector("profile"))
    tasks = [
        partial(fit_until_settled, features, k, seed)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_in_parallel(profiles.sparkSession, *tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
