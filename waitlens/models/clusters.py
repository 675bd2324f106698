"""Clustering of rides by daily wait profile, such as a morning, midday or evening peak."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, expr, lit

from waitlens.models.cells import filter_valid_waits
from waitlens.operators.filters import drop_incomplete
from waitlens.reports import Report, report
from waitlens.scratch import materialize

# Inclusive ranges of local hours.
DAY_PARTS = {"morning": (8, 12), "afternoon": (13, 16), "evening": (17, 22)}


@dataclass(frozen=True)
class ClusteringResult:
    """Ride profiles with their assigned `cluster`, and a report of each cluster's centroid and size."""

    rides: DataFrame
    report: Report


def build_ride_profiles(readings: DataFrame) -> DataFrame:
    """Compute each ride's mean wait per day part, normalized by the average of those means to control for popularity.

    Rides with no valid wait in one of the day parts are dropped.
    """
    mean_exprs = [
        expr(
            f"avg(wait_time) FILTER (WHERE local_hour BETWEEN {first_hour} AND {last_hour}) AS {part}"
        )
        for part, (first_hour, last_hour) in DAY_PARTS.items()
    ]
    ride_means = drop_incomplete(
        filter_valid_waits(readings).groupBy("park_id", "ride_id").agg(*mean_exprs),
        *DAY_PARTS,
    )
    average_sql = f"(({' + '.join(DAY_PARTS)}) / {len(DAY_PARTS)})"
    return ride_means.selectExpr(
        "park_id",
        "ride_id",
        *[f"{part} / {average_sql} AS {part}" for part in DAY_PARTS],
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> ClusteringResult:
    """Cluster the output of `build_ride_profiles` with k-means. Clusters are numbered from 0, busiest mornings first."""
    features_df = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector(array(*DAY_PARTS))
    )
    # K-means needs at least two distinct points.
    if features_df.select(*DAY_PARTS).distinct().count() < 2:
        labelled_df = features_df.withColumn("cluster", lit(0))
    else:
        model = KMeans(k=num_clusters, seed=seed).fit(features_df)
        sort_keys = [-centroid[0] for centroid in model.clusterCenters()]
        cluster_order = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
        cluster_id = (array_position(lit(cluster_order), col("prediction")) - 1).cast(
            "int"
        )
        labelled_df = model.transform(features_df).withColumn("cluster", cluster_id)
    rides = labelled_df.select(*profiles.columns, "cluster")
    centroids = rides.groupBy("cluster").agg(
        count("*").alias("size"), *[avg(part).alias(part) for part in DAY_PARTS]
    )
    cluster_summaries = [centroid.asDict() for centroid in sorted(centroids.collect())]
    return ClusteringResult(
        rides, report("ride_profile_clusters", {"clusters": cluster_summaries})
    )
