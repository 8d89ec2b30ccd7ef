"""Cluster locations by their daily congestion profile."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadloom.functions.times import utc_hour
from roadloom.models.history import clipped_ratio
from roadloom.operators.numbering import with_global_row_number

HOURS_PER_DAY = 24

# k-means has converged once at most this fraction of locations would be reassigned.
_CONVERGENCE_FRACTION = 0.02
_MAX_ITERATIONS = 100

# Maps each cluster number to its mean profile.
Centroids = dict[int, list[float]]


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build a `profile` of 24 hourly mean ratios for each location with readings in every hour of the day."""
    profile = F.col("profile")
    return (
        readings.filter(F.isnotnull("congestion_ratio"))
        .groupBy("location_name", utc_hour().alias("hour"))
        .agg(F.avg(clipped_ratio()).alias("ratio"))
        .groupBy("location_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "ratio")))["ratio"].alias(
                "profile"
            )
        )
        .filter(F.size(profile) == HOURS_PER_DAY)
        .withColumn("mean_ratio", _array_sum(profile) / HOURS_PER_DAY)
        .withColumn(
            "worst_hour",
            (F.array_position(profile, F.array_min(profile)) - 1).cast("int"),
        )
    )


def cluster_profiles(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on the daily profiles and return each location's cluster and distance to its centroid.

    Clusters are initialized from equal-sized buckets of overall congestion, which MLlib's k-means does
    not support. Each iteration improves on this initialization, so the result is deterministic and never
    worse than bucketing alone. Only per-cluster summaries are collected to the driver.
    """
    profiles = with_global_row_number(
        build_daily_profiles(readings), "rank", ["mean_ratio", "location_name"]
    )
    assignment, centroids = _fit_k_means(profiles, num_clusters)
    assigned = F.filter(
        _centroid_distances(centroids),
        lambda centroid: centroid["cluster_no"] == F.col("cluster_no"),
    )[0]
    return profiles.withColumn("cluster_no", assignment).select(
        "location_name",
        "mean_ratio",
        "worst_hour",
        "cluster_no",
        F.sqrt(assigned["squared"]).alias("distance"),
    )


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> tuple[Column, Centroids]:
    """Return a cluster assignment expression for the ranked profiles, and the centroids of that exact assignment."""
    num_locations = profiles.count()
    assignment = _band(F.col("rank") - 1, num_locations, num_clusters)
    centroids = _get_centroids(
        _summarize_clusters(profiles, assignment, assignment, F.lit(0.0))
    )
    # A cluster that would become empty is reseeded with the profile farthest from its centroid.
    reseeded: Centroids = {}
    for _ in range(_MAX_ITERATIONS):
        nearest = F.array_min(_centroid_distances(centroids | reseeded))
        clusters = _summarize_clusters(
            profiles, nearest["cluster_no"], assignment, nearest["squared"]
        )
        if (
            not reseeded
            and sum(cluster.moved for cluster in clusters)
            <= _CONVERGENCE_FRACTION * num_locations
        ):
            return assignment, centroids
        empty_clusters = set(centroids) - {cluster.cluster_no for cluster in clusters}
        outlier = max(cluster.outlier for cluster in clusters)
        if empty_clusters and outlier.squared > 0:
            reseeded[empty_clusters.pop()] = outlier.profile
        else:
            assignment = nearest["cluster_no"]
            centroids = _get_centroids(clusters)
            reseeded = {}
    raise ArithmeticError(
        f"the groups of profiles did not settle in {_MAX_ITERATIONS} iterations"
    )


def _band(index: Column, num_rows: int, num_buckets: int) -> Column:
    """Return a zero-based `ntile` bucket. If rows do not divide evenly, the first buckets get one extra row."""
    size, remainder = divmod(num_rows, num_buckets)
    return F.greatest(
        F.floor(index / (size + 1)), F.floor((index - remainder) / max(size, 1))
    ).cast("int")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _centroid_distances(centroids: Centroids) -> Column:
    """Return an array of the row's `squared` distance to each centroid, paired with its `cluster_no`."""
    centroids_json = json.dumps(
        [
            {"cluster_no": cluster_no, "mean": mean}
            for cluster_no, mean in centroids.items()
        ]
    )

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile",
            centroid["mean"],
            lambda ratio, mean: (ratio - mean) * (ratio - mean),
        )
        return F.struct(
            _array_sum(squared_diffs).alias("squared"),
            centroid["cluster_no"].alias("cluster_no"),
        )

    return F.transform(
        F.from_json(
            F.lit(centroids_json), "array<struct<cluster_no: int, mean: array<double>>>"
        ),
        distance_to,
    )


def _summarize_clusters(
    profiles: DataFrame,
    assignment: Column,
    prev_assignment: Column,
    squared_dist: Column,
) -> list[Row]:
    """Collect each cluster's centroid, number of newly assigned members, and farthest member."""
    return (
        profiles.withColumns(
            {
                "cluster_no": assignment,
                "previous": prev_assignment,
                "squared": squared_dist,
            }
        )
        .groupBy("cluster_no")
        .agg(
            F.expr(
                f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
            ).alias("mean"),
            F.count_if(F.col("cluster_no") != F.col("previous")).alias("moved"),
            F.max(F.struct("squared", "profile")).alias("outlier"),
        )
        .collect()
    )


def _get_centroids(clusters: list[Row]) -> Centroids:
    return {cluster.cluster_no: cluster.mean for cluster in clusters}
