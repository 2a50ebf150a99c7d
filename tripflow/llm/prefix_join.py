"""Join keys to all of their prefixes in another table using a sweep-line algorithm.

In byte order, the keys that share a prefix form one interval, and any two such intervals are
either disjoint or nested. A single sweep therefore needs only a stack: an interval is pushed at its
start and popped at its end, and a key matches exactly the intervals on the stack.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.workspace import materialize

# Change in stack depth for each event type.
_OPEN, _POINT, _CLOSE = 1, 0, -1
_UPPER_BOUND_BYTE = b"\xff"


def _to_sweep_events(
    df: DataFrame, position: Column, step: int, payload_name: str
) -> DataFrame:
    payload = F.struct(*df.drop("key").columns)
    return df.select(
        "key",
        position.alias("at"),
        F.lit(step).alias("step"),
        payload.alias(payload_name),
    )


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy("at", F.desc("step"))
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _range_partition_events(events: DataFrame) -> DataFrame:
    """Range-partition the events so that each partition can be swept independently.

    Points with a skewed key can span multiple partitions. Partition bounds are sampled, so the
    partitioned events are checkpointed. An interval is reopened in each later partition it spans.
    """
    partitioned = events.repartitionByRange("at", F.desc("step"), F.xxhash64("point"))
    checkpointed = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    reopen_events = (
        checkpointed.filter(F.col("step") != _POINT)
        .groupBy("key", "interval")
        .agg(F.min("range").alias("first"), F.max("range").alias("last"))
        .filter(F.col("first") < F.col("last"))
        .select(
            F.col("key").alias("at"),
            F.lit(_OPEN).alias("step"),
            "interval",
            F.explode(F.sequence(F.col("first") + 1, "last")).alias("range"),
        )
    )
    return checkpointed.drop("key").unionByName(reopen_events, allowMissingColumns=True)


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each point to every distinct row of ``prefixes`` whose ``key`` is a prefix of its key.

    Join keys must be binary, non-null and must not contain the byte 0xFF. The result contains the
    non-key columns of both sides.
    """
    key, prefixes = F.col("key"), prefixes.distinct()
    open_events = _to_sweep_events(prefixes, key, _OPEN, "interval")
    close_events = _to_sweep_events(
        prefixes, F.concat(key, F.lit(_UPPER_BOUND_BYTE)), _CLOSE, "interval"
    )
    events = _to_sweep_events(points, key, _POINT, "point").unionByName(
        open_events.union(close_events), allowMissingColumns=True
    )
    step, height = F.col("step"), F.col("height")
    # An open event writes the top stack level. A point event reads every level up to the top.
    levels = F.when(step == _OPEN, F.array(height)).otherwise(
        F.sequence(F.lit(1), height)
    )
    return (
        _range_partition_events(events)
        .withColumn("height", F.sum(step).over(_cumulative_window("range")))
        .filter((step != _CLOSE) & (height > 0))
        .withColumn("level", F.explode(levels))
        .withColumn(
            "interval",
            F.last("interval", True).over(_cumulative_window("range", "level")),
        )
        .filter(step == _POINT)
        .select("point.*", "interval.*")
    )
