"""K-means initialization using k-means|| (Bahmani et al., "Scalable K-Means++", 2012).

Candidates are sampled over a few rounds, each favouring points far from the existing candidates.
Every point is then assigned to its nearest candidate, and the best of several k-means++ restarts on
this weighted summary gives the initial centers. Spark ML initializes similarly, but runs only once
and its samples depend on the partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.centers import Point

NUM_RESTARTS = 20
STEPS_PER_RESTART = 12


def _nearest_candidate(candidates: np.ndarray, features: Sequence[str]) -> Column:
    """Return a struct of the nearest candidate's index (``number``) and ``sq_distance``.

    There are too many candidates for a column expression, so each batch uses one matrix product.
    """

    @F.arrow_udf("number long, sq_distance double")
    def find_nearest(*feature_arrays: pa.Array) -> pa.Array:
        points = np.column_stack(feature_arrays)
        indices = (points @ candidates.T - (candidates**2).sum(axis=1) / 2).argmax(
            axis=1
        )
        sq_distances = ((points - candidates[indices]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [indices, sq_distances], ["number", "sq_distance"]
        )

    return find_nearest(*features)


@dataclass(frozen=True)
class Candidates:
    """A weighted summary of all points: the centroid and size of each candidate's cluster."""

    points: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls,
        points: DataFrame,
        k: int,
        seed: int,
        oversampling: int = 8,
        num_rounds: int = 3,
    ) -> "Candidates":
        """Summarize finite ``points`` for up to ``k`` clusters, independently of partitioning.

        Samples ``oversampling * k`` candidates in each of ``num_rounds`` rounds.
        """
        features = points.columns
        sampled = []
        weight = F.lit(1.0)
        # Round before hashing: a standardized value's last digits depend on the summation order.
        rounded = [F.col(name).cast("float") for name in features]
        for round_index in range(num_rounds):
            # Weighted sampling: take the smallest exponential keys, using the weights as rates.
            uniform = (
                F.xxhash64(F.lit(seed), F.lit(round_index), *rounded) / 2.0**64 + 0.5
            )
            keyed = points.withColumn("arrival", F.try_divide(-F.log(uniform), weight))
            rows = keyed.orderBy(F.asc_nulls_last("arrival")).take(oversampling * k)
            sampled += [row[:-1] for row in rows]
            if not sampled:
                return cls(np.empty((0, len(features))), np.empty(0))
            nearest = _nearest_candidate(np.unique(sampled, axis=0), features)
            weight = nearest["sq_distance"]
        groups = points.withColumn("number", nearest["number"]).groupBy("number")
        stats = np.array(
            sorted(groups.agg(F.count("*"), *map(F.avg, features)).collect())
        )
        return cls(stats[:, 2:], stats[:, 1])

    def best_start(self, k: int, seed: int) -> list[Point]:
        """Return up to ``k`` initial centers from the restart with the lowest weighted cost."""
        if not len(self.points):
            return []
        rng = np.random.default_rng(seed)
        runs = (self._improved(self._far_apart(k, rng)) for _ in range(NUM_RESTARTS))
        best = min(
            runs,
            key=lambda centers: self._sq_distances(centers).min(axis=0) @ self.weights,
        )
        return list(map(tuple, best.tolist()))

    def _sq_distances(self, centers: Sequence[np.ndarray]) -> np.ndarray:
        axes = zip(np.transpose(centers), self.points.T)
        return sum(
            np.subtract.outer(center_dim, point_dim) ** 2
            for center_dim, point_dim in axes
        )

    def _far_apart(self, k: int, rng: np.random.Generator) -> np.ndarray:
        centers = []
        sample_weights = self.weights
        min_sq_distances = np.inf
        while len(centers) < k and sample_weights.any():
            centers.append(
                rng.choice(self.points, p=sample_weights / sample_weights.sum())
            )
            min_sq_distances = np.minimum(
                min_sq_distances, self._sq_distances(centers[-1:])[0]
            )
            sample_weights = self.weights * min_sq_distances
        return np.array(centers)

    def _improved(self, centers: np.ndarray) -> np.ndarray:
        for _ in range(STEPS_PER_RESTART):
            _, labels = np.unique(
                self._sq_distances(centers).argmin(axis=0), return_inverse=True
            )
            sums = [np.bincount(labels, axis * self.weights) for axis in self.points.T]
            centers = np.transpose(sums / np.bincount(labels, self.weights))
        return centers
