"""Daily traffic profiles per site, with clustering and nearest-neighbour search."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts
from roadbeat.operators.peers import (
    LEAF_SIZE,
    OVERLAP_FACTORS,
    PIVOTS,
    find_nearest_peers,
)
from roadbeat.operators.site_hours import filter_dated_readings
from roadbeat.sources.scratch import materialize
from roadbeat.sources.tables import read_table

_PROFILES_PER_TASK = 5_000
_EXTRA_CENTROIDS = 6


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute hourly shares of daily volume (`profile`) for sites with traffic in all 24 hours."""
    return (
        filter_dated_readings(readings)
        .filter("number_of_vehicles > 0")
        .groupBy("geohash", *extract_time_parts("hour"))
        .agg(F.avg("number_of_vehicles").alias("vehicles"))
        .repartition("geohash")
        .groupBy("geohash")
        .agg(
            F.expr("sort_array(collect_list(struct(hour, vehicles))).vehicles AS means")
        )
        .filter("size(means) = 24")
        # Sum in hour order so that identical hourly means give bitwise-identical profiles.
        .withColumn("total", F.expr(" + ".join(f"means[{hour}]" for hour in range(24))))
        .selectExpr("geohash", "transform(means, mean -> mean / total) AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0, tolerance: float = 1e-4
) -> DataFrame:
    """Return each geohash's `cluster_id` and its `distance` from the cluster's mean profile.

    With a poor initialization, k-means can split one road type and combine two others. To avoid
    this, it fits many more clusters than needed and then merges their centroids. It runs until no
    centroid moves by more than `tolerance`, with effectively no iteration limit.
    """
    profiles = materialize(profiles)
    num_profiles, profiles_differ = profiles.agg(
        F.count("*"), F.min("profile") < F.max("profile")
    ).first()
    if not profiles_differ:
        return profiles.selectExpr("geohash", "0 AS cluster_id", "0D AS distance")
    # Initialization samples by row position, so partitioning and order must be deterministic.
    features = (
        profiles.repartition(math.ceil(num_profiles / _PROFILES_PER_TASK), "geohash")
        .sortWithinPartitions("geohash")
        .select(array_to_vector("profile").alias("features"))
    )
    # The block solver fails when there are fewer distinct profiles than centroids.
    model = KMeans(
        k=_EXTRA_CENTROIDS * num_clusters,
        tol=tolerance,
        maxIter=2**31 - 1,
        seed=seed,
        solver="row",
    ).fit(features)
    centroids = _merge_centroids(
        model.clusterCenters(), model.summary.clusterSizes, num_clusters
    )

    distances = F.array(
        *(_euclidean_distance("profile", F.lit(centroid)) for centroid in centroids)
    )
    assignments = profiles.withColumn("distances", distances).withColumn(
        "cluster_id", F.expr("INT(array_position(distances, array_min(distances))) - 1")
    )
    mean_profile = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in range(24)))
    # Small enough to broadcast: one row per cluster.
    cluster_means = F.broadcast(
        assignments.groupBy("cluster_id").agg(mean_profile.alias("mean"))
    )
    return assignments.join(cluster_means, "cluster_id").select(
        "geohash",
        "cluster_id",
        _euclidean_distance("profile", "mean").alias("distance"),
    )


def _euclidean_distance(a: Column | str, b: Column | str) -> Column:
    differences = F.zip_with(a, b, lambda u, v: u - v)
    return F.sqrt(
        F.aggregate(differences, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )


def _merge_centroids(
    centroids: list[np.ndarray], sizes: list[int], num_clusters: int
) -> list[np.ndarray]:
    """Repeatedly merge the pair of clusters that adds the least squared error (Ward's method)."""
    clusters = {i: (centroids[i], size) for i, size in enumerate(sizes) if size}

    def merge_cost(pair: tuple[int, int]) -> float:
        (a, size_a), (b, size_b) = map(clusters.get, pair)
        return size_a * size_b / (size_a + size_b) * np.sum((a - b) ** 2)

    while len(clusters) > num_clusters:
        pair = min(combinations(clusters, 2), key=merge_cost)
        (a, size_a), (b, size_b) = map(clusters.pop, pair)
        clusters[pair[0]] = (a * size_a + b * size_b) / (
            size_a + size_b
        ), size_a + size_b
    return [centroid for centroid, _ in clusters.values()]


def similar_sites(
    spark: SparkSession,
    data_dir: str,
    leaf_size: int = LEAF_SIZE,
    pivots: int = PIVOTS,
    overlap: Sequence[int] = OVERLAP_FACTORS,
) -> DataFrame:
    """Find each site's five nearest peers by daily traffic profile.

    The search is exact for up to `leaf_size` sites. Larger inputs are recursively partitioned around
    `pivots` sites, and `overlap` sets how many partitions a site is assigned to at each of the first
    levels. Larger values of `leaf_size` and `overlap` improve recall but take longer.
    """
    profiles = compute_daily_profiles(read_table(spark, data_dir, "readings")).toDF(
        "id", "vector"
    )
    return find_nearest_peers(
        profiles, 5, leaf_size, pivots, overlap
    ).withColumnRenamed("id", "geohash")


def cluster_site_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four road types by daily traffic profile."""
    return cluster_profiles(
        compute_daily_profiles(read_table(spark, data_dir, "readings"))
    )
