"""Full-batch k-means, run for a fixed number of iterations or until convergence.

Each iteration is one aggregation. A column expression finds the nearest centre, tasks compute
partial aggregates, and one row per centre is collected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.centers import Centers, Point
from tripflow.operators.clusters import with_cluster
from tripflow.schemas import COORDINATES

# Training stops once another iteration would reduce the squared error by less than this fraction.
CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class ClusterMembers:
    """Summary statistics for the points assigned to one centre."""

    count: int
    mean: Point
    sq_error: float


@dataclass(frozen=True)
class KMeansFit:
    """Trained centres, numbered from 1, each with at least one member."""

    centers: Centers
    members: dict[int, ClusterMembers]


def assign_points(
    points: DataFrame, centers: Centers, features: Sequence[str] = COORDINATES
) -> dict[int, ClusterMembers]:
    """Assign points to their nearest centre and return statistics for each non-empty cluster."""
    clusters = (
        with_cluster(points, centers, features)
        .groupBy("cluster_id")
        .agg(F.count("*"), F.sum("sq_distance"), *map(F.avg, features))
    )
    return {
        cluster_id: ClusterMembers(count, tuple(mean), sq_error)
        for cluster_id, count, sq_error, *mean in clusters.collect()
        if cluster_id is not None
    }


def refine_centers(points: DataFrame, centers: Centers, max_iterations: int) -> Centers:
    """Run k-means iterations on the four coordinates. Centres of empty clusters are unchanged."""
    for _ in range(max_iterations):
        members = assign_points(points, centers)
        updated_centers = {
            **centers,
            **{key: cluster.mean for key, cluster in members.items()},
        }
        if updated_centers == centers:
            break
        centers = updated_centers
    return centers


def _find_farthest_points(
    points: DataFrame, centers: Centers, features: Sequence[str]
) -> list[Point]:
    """Return the farthest point of each cluster with multiple distinct points, farthest first."""
    point = F.array(*features)
    clusters = (
        with_cluster(points, centers, features)
        .groupBy("cluster_id")
        .agg(
            F.max(F.struct("sq_distance", point.alias("point"))).alias("farthest"),
            (F.min(point) != F.max(point)).alias("mixed"),
        )
    )
    farthest = (
        clusters.filter("mixed")
        .select("farthest.*")
        .filter("sq_distance > 0")
        .collect()
    )
    return [tuple(row.point) for row in sorted(farthest, reverse=True)]


def fit_until_converged(
    points: DataFrame, features: Sequence[str], seed_centers: Sequence[Point], k: int
) -> KMeansFit:
    """Run at least one k-means iteration, continuing until convergence with ``k`` clusters.

    Empty clusters are reseeded with the points farthest from their centres, so there are fewer
    than ``k`` only if there are too few distinct points. Every iteration reduces the error, which
    guarantees termination.
    """
    if not seed_centers:
        return KMeansFit({}, {})
    previous_error = math.inf
    while True:
        centers = dict(enumerate(sorted(seed_centers), start=1))
        members = assign_points(points, centers, features)
        error = sum(cluster.sq_error for cluster in members.values())
        error_reduction = sum(
            m.count * math.dist(m.mean, centers[key]) ** 2 for key, m in members.items()
        )
        should_continue = (
            previous_error == math.inf
            or error_reduction > CONVERGENCE_TOLERANCE * error
        )
        reseed_points = (
            _find_farthest_points(points, centers, features) if len(members) < k else []
        )
        if reseed_points:
            seed_centers = [*(centers[key] for key in members), *reseed_points][:k]
        elif should_continue and 0 < error < previous_error:
            seed_centers = [cluster.mean for cluster in members.values()]
        else:
            id_mapping = dict(enumerate(sorted(members), start=1))
            return KMeansFit(
                {new_id: centers[old_id] for new_id, old_id in id_mapping.items()},
                {new_id: members[old_id] for new_id, old_id in id_mapping.items()},
            )
        previous_error = error
