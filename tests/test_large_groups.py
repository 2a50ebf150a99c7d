"""Tests that operators splitting large groups across tasks match single-pass results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_tuples
from tests.samples import at, make_record, topic
from tripflow.operators.ordering import (
    order_statistics_near_quantile,
    with_running_totals,
    with_sequential_id,
)
from tripflow.operators.skew import with_group_totals
from tripflow.operators.topic_health import with_high_watermark


@pytest.fixture
def many_tasks(spark):
    """Yield the Spark session with AQE shuffle partition coalescing disabled."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield spark
    spark.conf.unset(config_key)


def test_running_totals_accumulate_across_range_partitions(many_tasks):
    df = many_tasks.range(2_000).withColumn("amount", F.col("id") % 7)
    amounts = {"rank": F.lit(1), "so_far": F.col("amount")}
    totals_df = with_running_totals(df, [F.desc("id")], amounts).select(
        "id", "rank", "so_far"
    )
    ids = range(1_999, -1, -1)
    assert_rows(
        totals_df, list(zip(ids, range(1, 2_001), accumulate(n % 7 for n in ids)))
    )


def test_sequential_ids_have_no_gaps_or_duplicates(spark):
    df = spark.range(1_000, numPartitions=7).filter("id % 3 = 0 AND id > 300")
    numbered_df = with_sequential_id(df, "number")
    assert_rows(numbered_df.select("id"), collect_tuples(df))
    assert_rows(numbered_df.select("number"), [(n + 1,) for n in range(df.count())])


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_order_statistics_are_exact_in_groups_of_any_size_and_with_ties(
    many_tasks, percent
):
    row_id = F.col("id")
    group = F.when(row_id < 3, 1).when(row_id < 1_200, 2).when(row_id % 3 == 0, 3)
    value = F.when(group == 3, row_id % 2).otherwise(F.hash("id")).cast("double")
    df = many_tasks.range(60_000).select(group.alias("group"), value.alias("value"))

    def get_ranks(group_size: int) -> list[int]:
        return [(group_size * percent + 99) // 100]

    sorted_by_group = {}
    for key, amount in sorted(collect_tuples(df), key=lambda row: row[1]):
        sorted_by_group.setdefault(key, []).append(amount)
    assert order_statistics_near_quantile(
        df, "group", "value", percent / 100, get_ranks
    ) == {
        key: [values[rank - 1] for rank in get_ranks(len(values))]
        for key, values in sorted_by_group.items()
    }


def test_salted_totals_are_correct_for_every_row_of_skewed_group(spark):
    df = spark.range(900).withColumn("key", F.greatest(F.col("id") - 599, F.lit(0)))
    totals_df = with_group_totals(
        df, "key", {"size": (F.sum, F.lit(1))}, spread_by="id", salts=16
    )
    assert_rows(
        totals_df.select("id", "size"), [(n, 600 if n < 600 else 1) for n in range(900)]
    )


def test_high_watermark_propagates_across_offset_blocks(spark):
    rng = random.Random(5)
    offsets = sorted(rng.sample(range(-50, 400), 120))
    timestamps = [
        at(minutes=offset + rng.choice([0, 0, -90, 200])) for offset in offsets
    ]
    records_df = topic(
        spark,
        [make_record(offset, None, ts) for offset, ts in zip(offsets, timestamps)] * 2,
    )
    watermarks_df = with_high_watermark(records_df, block_offsets=8).select(
        "msg_offset", "high_time"
    )
    assert_rows(watermarks_df, list(zip(offsets, [None, *accumulate(timestamps, max)])))
