"""K-means trip segmentation on standardized location, cost and hour, plus geographic zones."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import mul

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.functions.centers import Centers, Point
from tripflow.functions.geo import has_valid_coordinates
from tripflow.functions.numbers import is_finite
from tripflow.functions.times import hour_of_day
from tripflow.operators import kmeans
from tripflow.operators.clusters import with_cluster
from tripflow.operators.seeding import Candidates
from tripflow.schemas import COORDINATES, DOUBLE, INT, LONG, struct
from tripflow.workspace import cached, run_concurrently, create_small_dataframe

FEATURES = (*COORDINATES, "cost", "hour")
NUM_SEGMENTS = 8
# Sums of squares could overflow above this magnitude, or underflow below its reciprocal.
_MAX_SAFE_MAGNITUDE = 1e100

_FIT_SCHEMA = struct(
    cluster_id=LONG,
    trained_trips=LONG,
    trained_share=DOUBLE,
    trained_sq_distance=DOUBLE,
    later_trips=LONG,
    later_share=DOUBLE,
    later_sq_distance=DOUBLE,
)
_ZONE_SCHEMA = struct(
    k=INT,
    cluster_id=LONG,
    center_lat=DOUBLE,
    center_lon=DOUBLE,
    trips=LONG,
    sq_error=DOUBLE,
    total_sq_error=DOUBLE,
)


def with_features(trips: DataFrame) -> DataFrame:
    """Keep trips with a finite cost and valid coordinates, and add the derived ``FEATURES``."""
    valid_trips = trips.filter(
        is_finite("travel_cost") & has_valid_coordinates("client", "driver")
    )
    derived = {"cost": F.col("travel_cost"), "hour": hour_of_day("agent_timestamp")}
    return valid_trips.withColumns(derived)


def _moments(trips: DataFrame, features: Sequence[str], scales: Sequence[float]) -> Row:
    """Return the scaled features' means, standard deviations, max magnitudes and the row count."""

    def stddev_or_null(value: Column) -> Column:
        # Merging partial aggregates can leave a rounding error even for a constant column.
        return F.when(F.min(value) < F.max(value), F.stddev_samp(value))

    values = [F.col(name) / scale for name, scale in zip(features, scales)]
    statistics = (
        F.array(*(F.coalesce(agg_func(value), F.lit(0.0)) for value in values))
        for agg_func in (F.avg, stddev_or_null, lambda value: F.max(F.abs(value)))
    )
    return trips.select(*statistics, F.count("*")).first()


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and sample standard deviations, with the number of trips measured."""

    features: tuple[str, ...]
    means: Point
    deviations: Point
    trips: int

    @classmethod
    def measure(cls, trips: DataFrame, features: Sequence[str] = FEATURES) -> "Scaling":
        """Compute scaling statistics for the given feature columns over all ``trips``."""
        scales = [1.0] * len(features)
        means, deviations, magnitudes, count = _moments(trips, features, scales)
        if not all(
            mag == 0 or 1 / _MAX_SAFE_MAGNITUDE < mag < _MAX_SAFE_MAGNITUDE
            for mag in magnitudes
        ):
            scales = [mag or 1.0 for mag in magnitudes]
            means, deviations, *_ = _moments(trips, features, scales)
        means, deviations = (
            tuple(map(mul, values, scales)) for values in (means, deviations)
        )
        if not all(map(math.isfinite, means + deviations)):
            raise ValueError(
                f"cannot standardize {features}: their deviations are {deviations}"
            )
        return cls(tuple(features), means, deviations, count)

    @property
    def columns(self) -> list[str]:
        """The names of the standardized columns."""
        return [f"z_{name}" for name in self.features]

    def standardize(self, trips: DataFrame) -> DataFrame:
        """Add a z-score column for each feature, using 0 for constant features."""
        z_scores = (
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return trips.withColumns(dict(zip(self.columns, z_scores)))

    def restore(self, point: Point) -> Point:
        """Convert a standardized point back to the original feature units."""
        return tuple(
            mean + z_score * stddev
            for z_score, mean, stddev in zip(point, self.means, self.deviations)
        )


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centers in standardized feature space, with the scaling used to fit them."""

    scaling: Scaling
    centers: Centers

    @classmethod
    def train(
        cls,
        trips: DataFrame,
        k: int = NUM_SEGMENTS,
        features: Sequence[str] = FEATURES,
        seed: int = 0,
    ) -> "SegmentModel":
        """Fit ``k`` trip segments. The ``features`` columns must contain only finite values."""
        scaling = Scaling.measure(trips, features)
        points = scaling.standardize(trips).select(scaling.columns)
        init_centers = Candidates.draw(points, k, seed).best_start(k, seed)
        return cls(
            scaling,
            kmeans.fit_until_converged(
                points, scaling.columns, init_centers, k
            ).centers,
        )

    def label(self, trips: DataFrame) -> DataFrame:
        """Add each trip's ``cluster_id`` and its ``sq_distance`` to that cluster's center."""
        return with_cluster(
            self.scaling.standardize(trips), self.centers, self.scaling.columns
        )


def compare_fit(
    model: SegmentModel, train_df: DataFrame, later_df: DataFrame
) -> DataFrame:
    """Compare each segment's trip count, share and mean squared distance across two datasets."""

    def evaluate(trips: DataFrame) -> dict[int, tuple]:
        points = model.scaling.standardize(trips)
        segment_stats = kmeans.assign_points(
            points, model.centers, model.scaling.columns
        )
        total = sum(segment.count for segment in segment_stats.values())
        return {
            key: (
                segment.count,
                segment.count / total,
                segment.sq_error / segment.count,
            )
            for key, segment in segment_stats.items()
        }

    spark = train_df.sparkSession
    defaults = (0, 0.0, None)
    train, later = run_concurrently(
        spark, partial(evaluate, train_df), partial(evaluate, later_df)
    )
    rows = (
        (key, *train.get(key, defaults), *later.get(key, defaults))
        for key in model.centers
    )
    return create_small_dataframe(spark, rows, _FIT_SCHEMA)


def compare_zone_counts(
    trips: DataFrame, k_values: Sequence[int], seed: int = 0
) -> DataFrame:
    """Cluster client locations into zones for each k and report each model's squared error.

    The models are trained concurrently on one cached copy of the points.
    """
    spark = trips.sparkSession
    features = ["client_lat", "client_lon"]
    with cached(
        trips.filter(has_valid_coordinates("client")).select(features)
    ) as points:
        candidates = Candidates.draw(points, max(k_values), seed)

        def fit_zones(k: int) -> kmeans.KMeansFit:
            return kmeans.fit_until_converged(
                points, features, candidates.best_start(k, seed), k
            )

        fits = run_concurrently(spark, *(partial(fit_zones, k) for k in k_values))

    rows = []
    for k, fit in zip(k_values, fits):
        total_sq_error = sum(zone.sq_error for zone in fit.members.values())
        rows += [
            (
                k,
                cluster_id,
                *fit.centers[cluster_id],
                zone.count,
                zone.sq_error,
                total_sq_error,
            )
            for cluster_id, zone in fit.members.items()
        ]
    return create_small_dataframe(spark, rows, _ZONE_SCHEMA)
