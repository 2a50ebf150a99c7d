"""Cluster quality metrics, profiles and outlier detection for a set of centres."""

import math
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.functions.centers import Centers
from tripflow.functions.columns import most_frequent, pushdown_barrier, lookup
from tripflow.functions.geo import has_valid_coordinates
from tripflow.functions.numbers import finite_or_null, least_non_null
from tripflow.functions.times import hour_of_day
from tripflow.operators.clusters import (
    get_clustered_trips,
    with_cluster,
    with_sq_distances,
)
from tripflow.operators.ordering import (
    order_statistics_near_quantile,
    order_statistics_from_counts,
)
from tripflow.schemas import COORDINATES, DOUBLE, LONG, struct
from tripflow.workspace import materialize, create_small_dataframe

_QUALITY_SCHEMA = struct(
    cluster_id=LONG, trips=LONG, spread=DOUBLE, davies_bouldin=DOUBLE, silhouette=DOUBLE
)


def _mean_silhouettes(clustered: DataFrame, clusters: list[Row]) -> dict[int, float]:
    """Compute each cluster's mean silhouette score without pairwise trip distances.

    The mean squared distance from a point to a cluster's points is its squared distance to their
    mean plus their variance.
    """
    with_distances, distance_cols = with_sq_distances(
        clustered, {row.cluster_id: row.mean for row in clusters}
    )
    intra_cluster, inter_cluster = [], []
    for cluster in clusters:
        distance = F.col(distance_cols[cluster.cluster_id]) + sum(cluster.variances)
        is_member = F.col("cluster_id") == cluster.cluster_id
        inter_cluster.append(F.when(~is_member, distance))
        if cluster.trips > 1:
            intra_cluster.append(
                F.when(is_member, distance * (cluster.trips / (cluster.trips - 1)))
            )
    distances = with_distances.withColumns(
        {"own": least_non_null(intra_cluster), "other": least_non_null(inter_cluster)}
    )
    score = F.try_divide(F.col("other") - F.col("own"), F.greatest("own", "other"))
    return dict(
        distances.groupBy("cluster_id")
        .agg(F.avg(F.coalesce(score, F.lit(0.0))))
        .collect()
    )


def measure_quality(trips: DataFrame, centers: Centers) -> DataFrame:
    """Compute each cluster's spread, Davies-Bouldin score and exact silhouette in two passes."""
    clustered = with_cluster(
        trips.filter(has_valid_coordinates("client", "driver")), centers
    )
    summaries = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("trips"),
        F.avg("center_distance").alias("spread"),
        F.array(*map(F.avg, COORDINATES)).alias("mean"),
        F.array(*map(F.var_pop, COORDINATES)).alias("variances"),
    )
    clusters = summaries.collect() if centers else []
    silhouettes = _mean_silhouettes(clustered, clusters) if len(clusters) > 1 else {}

    def davies_bouldin(cluster) -> float | None:
        similarities = (
            (cluster.spread + other.spread)
            / math.dist(centers[cluster.cluster_id], centers[other.cluster_id])
            for other in clusters
            if other.cluster_id != cluster.cluster_id
        )
        return max(similarities, default=None)

    rows = (
        (
            c.cluster_id,
            c.trips,
            c.spread,
            davies_bouldin(c),
            silhouettes.get(c.cluster_id),
        )
        for c in clusters
    )
    return create_small_dataframe(trips.sparkSession, rows, _QUALITY_SCHEMA)


def _count_value_frequencies(clustered: DataFrame) -> DataFrame:
    """Count the occurrences of each hour, comfort class and cost per cluster in one scan.

    The cluster's distinct client count is on the row where all three columns are null.
    """
    dimensions = ["hour", "confort", "cost"]
    grouping_sets = [
        ["cluster_id", dimension] for dimension in (*dimensions, "client_nom")
    ]
    km = finite_or_null("distance_km")
    return (
        clustered.withColumns(
            {
                "hour": hour_of_day("agent_timestamp"),
                "cost": finite_or_null("travel_cost"),
            }
        )
        .groupingSets(grouping_sets, "cluster_id", *dimensions, "client_nom")
        .agg(
            F.count("*").alias("count"),
            F.sum(km).alias("km"),
            F.count(km).alias("measured"),
        )
        .groupBy("cluster_id", *dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in ("count", "km", "measured")),
            F.count("client_nom").alias("clients"),
        )
    )


def profile_clusters(trips: DataFrame, centers: Centers) -> DataFrame:
    """Compute summary statistics per cluster, treating unassigned trips as their own group."""
    frequencies = materialize(_count_value_frequencies(with_cluster(trips, centers)))
    middle_costs = order_statistics_from_counts(
        frequencies.filter(F.col("cost").isNotNull()),
        "cluster_id",
        "cost",
        places=lambda size: [(size + 1) // 2, size // 2 + 1],
    )
    medians = create_small_dataframe(
        trips.sparkSession,
        ((cluster_id, fmean(costs)) for cluster_id, costs in middle_costs.items()),
        struct(cluster_id=LONG, median_cost=DOUBLE),
    )

    def cluster_total(name: str) -> Column:
        return F.sum(F.when(F.col("hour").isNotNull(), F.col(name)))

    return (
        frequencies.unionByName(medians, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            cluster_total("count").alias("trips"),
            F.sum("clients").alias("clients"),
            F.try_divide(cluster_total("km"), cluster_total("measured")).alias(
                "mean_km"
            ),
            F.max("median_cost").alias("median_cost"),
            most_frequent("hour", "count").alias("peak_hour"),
            most_frequent("confort", "count").alias("top_confort"),
        )
    )


def find_outliers(
    trips: DataFrame, centers: Centers, percentile: int = 99
) -> DataFrame:
    """Return trips whose distance to their centre exceeds their cluster's exact ``percentile``."""
    clustered = get_clustered_trips(trips, centers)
    cutoffs = order_statistics_near_quantile(
        clustered,
        "cluster_id",
        "center_distance",
        quantile=percentile / 100,
        places=lambda size: [(size * percentile + 99) // 100],
    )
    cutoff = lookup(
        {key: cutoffs[key][0] for key in centers if key in cutoffs}, "cluster_id"
    )
    outlier_fields = F.struct(
        "cluster_id", "center_distance", cutoff.cast(DOUBLE).alias("cutoff")
    )
    return (
        clustered.select(
            "ride_id", pushdown_barrier(outlier_fields).alias("judged"), "travel_cost"
        )
        .select("ride_id", "judged.*", "travel_cost")
        .filter(F.col("center_distance") > F.col("cutoff"))
    )
