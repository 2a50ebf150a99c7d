"""Running totals, ranks and exact quantiles that never sort a whole table or group in one task."""

from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import ColumnOrName
from tripflow.schemas import DOUBLE, struct
from tripflow.workspace import collect_bounded, materialize, create_small_dataframe

SKETCH_ACCURACY = 1_000

# Maps a group's size to the ranks to select (1-based, by ascending value).
RankSelector = Callable[[int], Sequence[int]]


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so only the top rows of a large
    group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def _with_range_offsets(
    partitioned: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Add the struct ``before``: the sum of each amount over all rows of a lower ``range``."""
    partition_sums = partitioned.groupBy("range").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    sorted_sums = sorted(collect_bounded(partition_sums, "ranges"))
    prefix_sums = (
        [0, *accumulate(row[name] for row in sorted_sums)] for name in amount_cols
    )
    rows = zip((row.range for row in sorted_sums), *prefix_sums)
    offsets = create_small_dataframe(
        partitioned.sparkSession, rows, partition_sums.schema
    )
    offset_lookup = offsets.select("range", F.struct(*amount_cols).alias("before"))
    return partitioned.join(F.broadcast(offset_lookup), "range")


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total for each named amount. ``order_by`` must have no ties.

    Rows are range-partitioned, summed with a window per partition and then offset by the totals
    of the preceding partitions. Partition boundaries come from sampling, so the partitions are
    checkpointed: recomputation after an executor loss could otherwise change the boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {"range": F.spark_partition_id(), **amounts}
        )
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col("before")[name] + F.sum(name).over(window) for name in amounts
    }
    return (
        _with_range_offsets(partitioned, list(amounts))
        .withColumns(totals)
        .drop("range", "before")
    )


def with_sequential_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add consecutive ids starting at 1, in no particular order and without a shuffle."""
    # The low 33 bits of this id are the row index within the partition.
    partition_row_number = F.monotonically_increasing_id() % 2**33 + 1
    partitioned = materialize(
        df.withColumns({"range": F.spark_partition_id(), id_col: partition_row_number})
    )
    with_offsets = _with_range_offsets(
        partitioned.withColumn("rows", F.lit(1)), ["rows"]
    )
    return with_offsets.select(
        *df.columns, (F.col("before.rows") + F.col(id_col)).alias(id_col)
    )


def order_statistics_from_counts(
    frequencies: DataFrame, group: str, value_col: str, places: RankSelector
) -> dict[Hashable, list[float]]:
    """Compute exact order statistics for a small number of groups from each value's ``count``."""
    cumulative = with_running_totals(
        frequencies, [group, value_col], {"last": F.col("count")}
    )
    preceding_count = F.col("last") - F.col("count")
    groups = collect_bounded(
        cumulative.groupBy(group).agg(F.min(preceding_count), F.sum("count")), "groups"
    )
    target_ranks = {
        key: [offset + rank for rank in places(size)] for key, offset, size in groups
    }

    rank = F.explode(F.lit(list(chain(*target_ranks.values()))).cast("array<bigint>"))
    contains_rank = F.col("place").between(preceding_count + 1, F.col("last"))
    matches = cumulative.withColumn("place", rank).filter(contains_rank)
    value_by_rank = dict(collect_bounded(matches.select("place", value_col), "places"))
    return {
        key: [value_by_rank[rank] for rank in ranks]
        for key, ranks in target_ranks.items()
    }


def order_statistics_near_quantile(
    df: DataFrame, group: str, value_col: str, quantile: float, places: RankSelector
) -> dict[Hashable, list[float]]:
    """Compute exact order statistics of high-cardinality doubles for a small number of groups.

    The ranks selected by ``places`` must be within one of ``quantile * n``. A quantile sketch
    gives lower and upper bounds around them, and values are clamped to those bounds. This
    preserves the ranks between the bounds and leaves few distinct values to sort.
    """
    margin = 4 / SKETCH_ACCURACY
    quantile_bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    sketches = df.groupBy(group).agg(
        F.count("*").alias("size"),
        F.percentile_approx(value_col, quantile_bounds, SKETCH_ACCURACY).alias("ends"),
    )
    # Small groups are not clamped, because a single rank can span more than the margin.
    large_groups = collect_bounded(
        sketches.filter(F.col("size") >= SKETCH_ACCURACY), "groups"
    )
    bounds = create_small_dataframe(
        df.sparkSession,
        ((row[group], *row.ends) for row in large_groups),
        struct(bracketed=df.schema[group].dataType, low=DOUBLE, high=DOUBLE),
    )
    frequencies = (
        df.join(
            F.broadcast(bounds), F.col(group).eqNullSafe(F.col("bracketed")), "left"
        )
        .groupBy(group, F.greatest(F.least(value_col, "high"), "low").alias(value_col))
        .count()
    )
    return order_statistics_from_counts(frequencies, group, value_col, places)
