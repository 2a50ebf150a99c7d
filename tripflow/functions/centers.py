"""Expressions for distances to cluster centers that need no join or shuffle.

They are built as SQL strings because k-means rebuilds them on every iteration, and a string
reaches the JVM in a single call.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Point = tuple[float, ...]
Centers = Mapping[int, Point]


def sq_distance_to(point: Point, features: Sequence[str]) -> Column:
    """Return the squared Euclidean distance from the feature columns to a fixed point."""
    diffs = (
        f"(`{name}` - {float(coord)!r}D)"
        for name, coord in zip(features, point, strict=True)
    )
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def center_id_at_distance(target_col: str, distance_cols: Mapping[int, str]) -> Column:
    """Return the lowest center ID whose column in ``distance_cols`` equals ``target_col``."""
    branches = " ".join(
        f"WHEN `{distance_cols[key]}` THEN {key:d}L" for key in sorted(distance_cols)
    )
    return F.expr(
        f"CASE `{target_col}` {branches} END" if branches else "CAST(NULL AS BIGINT)"
    )
