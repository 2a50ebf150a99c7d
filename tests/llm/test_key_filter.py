"""Tests for the Bloom filter used to prefilter rows before a join."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.llm.corpus import get_physical_plan, table, with_extra_columns
from tripflow.llm.key_filter import KeyFilter


def test_matches_all_keys_with_few_false_positives_without_shuffle_or_python_udf(spark):
    df = spark.range(200_000)
    bloom_filter = KeyFilter.of(spark.range(20_000), "id")
    candidates_df = bloom_filter.possible(df)
    assert "hashpartitioning" not in get_physical_plan(
        candidates_df
    ) and "Python" not in get_physical_plan(candidates_df)
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.filter("id >= 20000").count() < 0.01 * 180_000
    assert candidates_df.count() + bloom_filter.ruled_out(df).count() == 200_000


@pytest.mark.parametrize("max_bytes, size", [(0, 512), (2_100, 2_048)])
def test_saturated_filter_has_bounded_size_and_no_false_negatives(
    spark, max_bytes, size
):
    keys = spark.range(20_000)
    bloom_filter = KeyFilter.of(keys, "id", max_bytes)
    assert 8 * bloom_filter.table.agg(F.sum(F.size("words"))).first()[0] == size
    assert bloom_filter.ruled_out(keys).isEmpty()


def test_nulls_duplicates_mixed_integer_types_and_column_collisions(spark):
    bloom_filter = KeyFilter.of(
        table(spark, "id int", [(1,), (1,), (-7,), (None,)]), "id"
    )
    ids = [(1,), (1,), (-7,), (None,)]
    df = with_extra_columns(
        table(spark, "id long", [*ids, (2,)]), "hash", "row", "block", "words"
    )
    assert bloom_filter.possible(df).columns == df.columns
    assert_rows(bloom_filter.possible(df).select("id"), ids)
    assert_rows(bloom_filter.ruled_out(df).select("id"), [(2,)])


def test_empty_tables(spark):
    df, empty_df = spark.range(3), spark.range(0)
    assert_rows(KeyFilter.of(empty_df, "id").ruled_out(df), [(0,), (1,), (2,)])
    assert_rows(KeyFilter.of(empty_df, "id").possible(df), [])
    assert_rows(KeyFilter.of(df, "id").possible(empty_df), [])
