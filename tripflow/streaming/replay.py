"""Replay stored rows through a streaming job, for backfills and for testing with real data.

Rows are delivered unchanged, in batches, in arrival order. After each batch is added, the job
processes all available data and stops, as it would under a scheduler.
"""

import math
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.columns import lookup
from tripflow.sources.files import FileSystemDirectory
from tripflow.sources.inputs import has_table, read_table_repartitioned, read_table
from tripflow.sources.layouts import parquet_options
from tripflow.sources.topics import StreamSource, FileSource
from tripflow.workspace import collect_bounded, get_shared_dir

MAX_ROWS_PER_BATCH = 50_000_000
_MAX_FILES_PER_TASK = 8
_ROW_GROUP_BYTES = 2 * 2**20

# Starts a streaming query given a source and a checkpoint directory.
StartJob = Callable[[StreamSource, str], StreamingQuery]


def _collect_partition_stats(
    rows: DataFrame, position: Column, lane: Column
) -> list[Row]:
    """Collect each partition's ``key``, position range (``low``, ``high``) and ``size`` in rows."""
    stats_df = rows.groupBy(lane).agg(F.min(position), F.max(position), F.count("*"))
    return collect_bounded(
        stats_df.toDF("key", "low", "high", "size"), "topic partitions"
    )


def _batch_index_column(
    partition_stats: Sequence[Row], num_batches: int, position: Column, lane: Column
) -> Column:
    """Return each row's batch index by splitting its partition's ``position`` range evenly."""
    range_start = lookup({stats.key: stats.low for stats in partition_stats}, lane)
    range_size = lookup(
        {stats.key: stats.high - stats.low + 1 for stats in partition_stats}, lane
    )
    return F.least(
        F.floor((position - range_start) / range_size * num_batches),
        F.lit(num_batches - 1),
    )


def replay(
    rows: DataFrame,
    start: StartJob,
    position: Column,
    lane: Column | None = None,
    runs: int = 2,
    max_intake: int = MAX_ROWS_PER_BATCH,
) -> None:
    """Replay ``rows`` in ascending ``position``, over at least ``runs`` runs on one checkpoint.

    ``lane`` is an optional partition key. Large tables use extra runs to keep the mean batch size
    within ``max_intake`` rows. Within a partition, rows with the same position arrive together.
    """
    position = position.cast("double")
    lane = F.lit("all") if lane is None else lane
    partition_stats = _collect_partition_stats(rows, position, lane)
    runs = max(
        runs, math.ceil(sum(stats.size for stats in partition_stats) / max_intake)
    )
    _replay_in_batches(
        rows, start, _batch_index_column(partition_stats, runs, position, lane), runs
    )


def _replay_in_batches(
    rows: DataFrame, start: StartJob, batch_index: Column, runs: int
) -> None:
    """Run a job ``runs`` times, first adding the rows of that ``batch_index`` to its source."""
    spark = rows.sparkSession
    staged_df = rows.withColumn("run", batch_index)
    if runs > _MAX_FILES_PER_TASK:
        staged_df = staged_df.hint("rebalance", "run")
    # Small row groups allow parallel reads even when a batch has only a few files.
    options = parquet_options(rows.schema) | {"parquet.block.size": _ROW_GROUP_BYTES}
    writer = staged_df.write.options(**options).partitionBy("run")

    with FileSystemDirectory(spark, get_shared_dir(spark)).scratch() as path:
        writer.parquet(f"{path}/waiting")
        temp_dir = FileSystemDirectory(spark, path)
        source = FileSource(spark, f"{path}/feed", rows.schema)
        FileSystemDirectory(spark, source.path).create()
        for run in range(runs):
            if temp_dir.exists(f"waiting/run={run}"):
                temp_dir.move(f"waiting/run={run}", f"feed/{run}")
            start(source, f"{path}/checkpoint").awaitTermination()


def replay_topic(
    spark: SparkSession, data_dir: str, table: str, start: StartJob, runs: int = 2
) -> None:
    """Replay a stored topic in offset order, advancing all partitions together."""
    records_df = read_table_repartitioned(spark, data_dir, table)
    replay(
        records_df, start, F.col("msg_offset"), lane=F.col("msg_partition"), runs=runs
    )


def replay_result_batches(spark: SparkSession, data_dir: str, start: StartJob) -> None:
    """Replay the result topic using its original batch boundaries, with no batch size limit.

    Each record goes to the first batch in ``result_batches`` whose end offset exceeds its offset.
    Remaining records form a final batch. If that table is missing, each partition's offset range
    is split into three batches.
    """
    records_df = read_table_repartitioned(spark, data_dir, "ride_results")
    if not has_table(spark, data_dir, "result_batches"):
        offset = F.col("msg_offset")
        partition = F.col("msg_partition")
        replay(records_df, start, offset, partition, runs=3, max_intake=sys.maxsize)
        return
    end_offsets = {}
    for row in collect_bounded(
        read_table(spark, data_dir, "result_batches"), "batch ends"
    ):
        end_offsets.setdefault(row.batch_no, {})[row.msg_partition] = row.end_offset
    candidate_runs = (
        F.when(
            F.col("msg_offset") < lookup(end_offsets[batch_no], "msg_partition"), run
        )
        for run, batch_no in enumerate(sorted(end_offsets))
    )
    _replay_in_batches(
        records_df,
        start,
        F.coalesce(*candidate_runs, F.lit(len(end_offsets))),
        len(end_offsets) + 1,
    )
