"""Assign trips to their nearest cluster centre."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.centers import Centers, center_id_at_distance, sq_distance_to
from tripflow.functions.numbers import is_finite, least_non_null
from tripflow.schemas import CENTER, COORDINATES
from tripflow.workspace import collect_bounded, create_small_dataframe

MAX_CENTERS = 1_000


def collect_centers(centers_df: DataFrame) -> Centers:
    """Collect centres into a mapping by cluster id, enforcing the ``MAX_CENTERS`` model limit."""
    rows = collect_bounded(
        centers_df.select(CENTER.names), "cluster centres", MAX_CENTERS
    )
    return {row[0]: tuple(row[1:]) for row in sorted(rows)}


def centers_to_dataframe(spark: SparkSession, centers: Centers) -> DataFrame:
    """Convert a mapping of centres to a DataFrame."""
    return create_small_dataframe(
        spark, ((key, *point) for key, point in centers.items()), CENTER
    )


def with_sq_distances(
    trips: DataFrame, centers: Centers, features: Sequence[str] = COORDINATES
) -> tuple[DataFrame, dict[int, str]]:
    """Return the trips with a squared distance column per centre, and the column names by id.

    Also adds ``measurable``, which is true if all features are finite. Nulls become NaN first:
    without null checks the generated code is half the size, and small enough for the JIT compiler.
    """
    axes = {
        f"axis_{n}": F.coalesce(name, F.lit(math.nan))
        for n, name in enumerate(features)
    }
    distance_cols = {key: f"sq_distance_{n}" for n, key in enumerate(centers)}
    distances = {
        name: sq_distance_to(centers[key], list(axes))
        for key, name in distance_cols.items()
    }
    # NaN is ordered above infinity, so one comparison covers both.
    all_finite = F.greatest(F.lit(0.0), *map(F.abs, axes)) < math.inf
    with_distances = trips.withColumns(axes).withColumns(
        {"measurable": all_finite, **distances}
    )
    return with_distances.drop(*axes), distance_cols


def with_cluster(
    trips: DataFrame, centers: Centers, features: Sequence[str] = COORDINATES
) -> DataFrame:
    """Add ``cluster_id``, ``sq_distance`` and ``center_distance`` for the nearest centre.

    All three are null unless every feature is finite. Ties are broken by the lowest cluster id.
    """
    with_distances, distance_cols = with_sq_distances(trips, centers, features)
    min_sq_distance = F.when(
        F.col("measurable"), least_non_null(distance_cols.values())
    )
    assignment_cols = {
        "cluster_id": center_id_at_distance("sq_distance", distance_cols),
        "center_distance": F.sqrt("sq_distance"),
    }
    clustered = with_distances.withColumn("sq_distance", min_sq_distance).withColumns(
        assignment_cols
    )
    return clustered.drop("measurable", *distance_cols.values())


def get_clustered_trips(trips: DataFrame, centers: Centers) -> DataFrame:
    """Apply ``with_cluster`` to assignable trips only, filtering before computing distances."""
    return with_cluster(
        trips.filter(is_finite(*COORDINATES) & F.lit(bool(centers))), centers
    )
