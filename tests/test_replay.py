"""Tests for splitting stored rows into micro-batches during replay."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from tests.samples import make_record, topic
from tripflow.streaming.replay import replay, replay_result_batches
from tripflow.streaming.runner import AVAILABLE_NOW, start_foreach_batch


def collect_batches(df, **options) -> tuple[list[list[int]], int]:
    """Replay ``df`` and return each micro-batch's sorted IDs and the total input file count."""
    batches, files = [], []

    def record_batch(batch_df) -> None:
        batches.append(sorted(row_id for (row_id,) in collect_tuples(batch_df)))

    def start_query(source, checkpoint):
        files[:] = source.read().inputFiles()
        return start_foreach_batch(source, record_batch, checkpoint, AVAILABLE_NOW)

    replay(df, start_query, F.col("id"), **options)
    return batches, len(files)


@pytest.mark.parametrize("max_intake, size, files", [(1_000, 45, 8), (10, 10, 9)])
def test_replay_orders_rows_and_limits_batch_size_and_file_count(
    spark, max_intake, size, files
):
    expected = [list(range(start, start + size)) for start in range(0, 90, size)]
    assert collect_batches(spark.range(90).repartition(4), max_intake=max_intake) == (
        expected,
        files,
    )


def test_empty_table_produces_no_batches(spark):
    assert collect_batches(spark.range(0)) == ([], 0)


def test_results_without_batch_metadata_replay_in_three_equal_batches(spark, tmp_path):
    records_df = topic(spark, [make_record(n, None) for n in range(9)])
    batch_sizes = []
    records_df.write.parquet(f"{tmp_path}/ride_results.parquet")

    def start_query(source, checkpoint):
        return start_foreach_batch(
            source, lambda df: batch_sizes.append(df.count()), checkpoint, AVAILABLE_NOW
        )

    replay_result_batches(spark, str(tmp_path), start_query)
    assert batch_sizes == [3, 3, 3]
