"""Tests for the batching, sampling and id filtering helpers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_tuples
from tests.llm.corpus import documents, get_physical_plan, table, with_extra_columns
from tripflow.llm.batches import BATCH_BYTES, map_text_batches, with_text_columns
from tripflow.llm.sampling import balanced_sample, collect_examples
from tripflow.llm.selection import exclude_by_ids, filter_by_ids, deduplicate_by_id


def test_text_batch_size_is_bounded(spark):
    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = map_text_batches(texts, lambda batch: {"size": [batch.nbytes]}, "size long")
    assert max(collect_tuples(sizes))[0] < 1.2 * BATCH_BYTES


def test_invalid_utf8_is_replaced_and_filter_does_not_reevaluate_udf(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    decoded_df = with_text_columns(
        invalid_df, lambda texts: {"seen": texts.to_pylist()}, "seen string"
    )
    decoded_df = decoded_df.filter(F.length("seen") > 0).select("seen")
    assert get_physical_plan(decoded_df).count("ArrowEvalPython") == 1
    assert collect_tuples(decoded_df) == [("a\ufffdb",)]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = documents(spark, map(str, range(1_000)))
    labels = docs.withColumn("rare", F.col("doc_id") < 10)
    sample, repartitioned_sample = (
        collect_examples(balanced_sample(df, labels, "rare", 60), "text")
        for df in (docs, docs.repartition(3))
    )
    assert sample.equals(repartitioned_sample)
    assert Counter(sample["label"].to_pylist()) == {True: 10, False: 50}
    assert sum(sample.filter(sample["label"])["weight"].to_pylist()) == pytest.approx(
        0.6
    )


def test_duplicate_labels_do_not_affect_sample_or_weights(spark):
    docs = documents(spark, map(str, range(100)))
    labels = docs.withColumn("rare", F.col("doc_id") < 10)
    duplicates_df = labels.filter("rare").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(50)))
    )
    sample, sample_with_duplicates = (
        collect_examples(balanced_sample(docs, df, "rare", 40), "text")
        for df in (labels, labels.union(duplicates_df.drop("copy")))
    )
    assert len(sample_with_duplicates) == 40
    assert sample_with_duplicates.equals(sample)


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_id_filters_match_with_and_without_broadcast(spark, max_broadcast):
    docs = with_extra_columns(
        table(spark, "doc_id long", [(1,), (2,), (2,), (3,), (None,)]), "listed"
    )
    ids = table(spark, "doc_id long", [(2,), (2,), (9,)])
    matched_df = filter_by_ids(docs, ids, max_broadcast)
    unmatched_df = exclude_by_ids(docs, ids, max_broadcast)
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert_rows(matched_df.select("doc_id"), [(2,), (2,)])
    assert_rows(unmatched_df.select("doc_id"), [(1,), (3,), (None,)])
    ids_with_null = table(spark, "doc_id int", [(None,), (3,)])
    assert_rows(
        exclude_by_ids(docs, ids_with_null, max_broadcast).select("doc_id"),
        [(1,), (2,), (2,)],
    )


def test_deduplicate_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, None),
        (2, None),
        (3, "c"),
        (None, "d"),
        (None, "e"),
    ]
    deduplicated_df = deduplicate_by_id(table(spark, "doc_id long, text string", rows))
    assert_rows(deduplicated_df, list(set(rows)))
