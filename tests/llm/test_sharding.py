"""Test the shuffle against a reference Fisher-Yates loop and verify shard file contents."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, list_data_files, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_physical_plan,
    table,
    with_extra_columns,
)
from tripflow.llm.sharding import fisher_yates, with_shard, write_shards


def assert_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(n_shards)
    ]
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


@pytest.mark.parametrize("size", [1, 128, 700])
def test_fisher_yates_matches_reference(spark, size):
    hashes_df = spark.range(size).select(F.xxhash64(F.lit(7), F.col("id").cast("int")))
    expected = list(range(size))
    for i, (hash_value,) in reversed(list(enumerate(collect_tuples(hashes_df)))):
        j = hash_value % (i + 1)
        expected[i], expected[j] = expected[j], expected[i]
    assert collect_tuples(
        spark.range(1).select(fisher_yates(F.lit(size), F.lit(7)))
    ) == [(expected,)]


def test_permutations_are_approximately_uniform(spark):
    permutations_df = spark.range(6_000).select(
        fisher_yates(F.lit(3), F.col("id")).cast("string")
    )
    counts = Counter(collect_tuples(permutations_df))
    assert len(counts) == 6 and all(880 < count < 1_120 for count in counts.values())


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark):
    docs = documents(spark, ["copy" if n < 400 else str(n) for n in range(1_003)])
    sharded_df = with_shard(docs, 7, bucket_bytes=2_000)
    assert "Python" not in get_physical_plan(sharded_df)
    rows = collect_sorted(sharded_df)
    assert_balanced_and_contiguous(rows, 7)
    assert len({row["shard"] for row in rows[:400]}) == 7
    ids = [
        row["doc_id"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert 0.45 < np.mean(np.diff(ids) > 0) < 0.55
    assert rows == collect_sorted(
        with_shard(docs.repartition(3), 7, bucket_bytes=2_000)
    )
    assert rows != collect_sorted(with_shard(docs, 7, seed=1, bucket_bytes=2_000))


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    rows = [*[(0, "again")] * 300, *((n, str(n)) for n in range(1, 601))]
    sharded_rows = collect_dicts(
        with_shard(table(spark, "doc_id long, text string", rows), 9, bucket_bytes=500)
    )
    assert_balanced_and_contiguous(sharded_rows, 9)
    duplicates_per_shard = Counter(
        row["shard"] for row in sharded_rows if row["doc_id"] == 0
    )
    assert (
        duplicates_per_shard.total() == 300 and max(duplicates_per_shard.values()) < 55
    )


def test_writes_each_edge_case_row_once_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "one"),
        (None, None),
        (99, "long " * 600_000),
    ]
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "shard", "bucket", "doc"
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), 4, bucket_bytes=10**6)
    assert_balanced_and_contiguous(collect_dicts(written_df), 4)
    assert_rows(
        written_df.select("doc_id", "text", "bucket"), [(*row, "stray") for row in rows]
    )
    for file in list_data_files(tmp_path):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_documents_than_shards(spark, tmp_path, count):
    rows = collect_dicts(
        write_shards(documents(spark, ["a"] * count), str(tmp_path / "shards"), 40)
    )
    assert len(rows) == count
    assert_balanced_and_contiguous(rows, 40)
