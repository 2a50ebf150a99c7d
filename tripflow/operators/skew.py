"""Add group aggregates to every row, salting skewed keys that are too large for one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 4096

AggregateSpec = tuple[Callable[[Column], Column], Column]


def with_group_totals(
    df: DataFrame,
    key: str,
    totals: Mapping[str, AggregateSpec],
    spread_by: str,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Add the equivalent of ``agg_func(value).over(Window.partitionBy(key))`` for non-null keys.

    ``totals`` maps each output column to an aggregate function and its input. The function must be
    able to merge its own partial results (sum, min, max). Groups are salted by ``spread_by``, a
    high-cardinality column. Only salts present in the data are joined back, so small groups are
    not replicated.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
    partials = salted.groupBy(key, "salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    window = Window.partitionBy(key)
    group_totals = partials.withColumns(
        {
            name: agg_func(F.col(name)).over(window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(group_totals, [key, "salt"]).drop("salt")
