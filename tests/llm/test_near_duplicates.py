"""Tests for SuperMinHash properties and near-duplicate grouping against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    prose,
    table,
    with_extra_columns,
)
from tripflow.llm import crowded_buckets
from tripflow.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tripflow.llm.superminhash import exact_overlaps, shingle_sets, compute_signatures
from tripflow.llm.union_find import union_find

SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_edges(sets: list[set]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (m, n) for (m, a), (n, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]


def reference_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    return roots


def assert_groups(spark, texts: list[str | None], width: int) -> None:
    sets = [reference_shingles(text, width) for text in texts]
    roots = reference_components(len(texts), reference_edges(sets))
    docs = with_extra_columns(documents(spark, texts), "digest", "kept", "pivot")
    expected = [(n, len(sets[n]), root, root == n) for n, root in enumerate(roots)]
    assert_rows(near_duplicate_groups(docs, SimilarityConfig(width)), expected)


def test_shingle_sets_and_overlaps_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "one two three",
        "a a a a",
        "a a a",
        "one two",
    ]
    sets = [reference_shingles(text, 4) for text in texts]
    pairs = list(combinations(range(len(texts)), 2))
    assert list(map(len, shingle_sets(pa.array(texts), 4))) == list(map(len, sets))
    left, right = (pa.array([texts[pair[side]] for pair in pairs]) for side in (0, 1))
    expected = [(len(sets[m] & sets[n]), len(sets[m] | sets[n])) for m, n in pairs]
    assert list(zip(*exact_overlaps(left, right, 4))) == expected


def test_ranks_form_permutation_and_early_stopping_preserves_signatures():
    elements = np.random.default_rng(0).integers(2**63, size=900).astype(np.uint64)
    singleton_signatures = compute_signatures(np.split(elements, len(elements)), 32)
    assert (np.sort(singleton_signatures >> 40, axis=1) == np.arange(32)).all()
    sizes = (1, 2, 20, 100, 900)
    set_signatures = compute_signatures([elements[:size] for size in sizes], 32)
    assert (
        set_signatures == [singleton_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = (
        np.random.default_rng(0).integers(2**63, size=(2_000, 40)).astype(np.uint64)
    )
    estimates = (
        compute_signatures(elements[:, :30], 64)
        == compute_signatures(elements[:, 10:], 64)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


@pytest.mark.parametrize("links_per_task", [40, 1_000])
def test_union_find_merges_chain_and_star_graphs_across_tasks(spark, links_per_task):
    nodes = random.Random(0).sample(range(100), 100)
    edges = [*zip(nodes[:30], nodes[1:31]), *((nodes[40], n) for n in nodes[40:90])]
    expected = [
        (n, root)
        for n, root in enumerate(reference_components(100, edges))
        if root != n
    ]
    assert_rows(
        union_find(table(spark, "a long, b long", edges), links_per_task), expected
    )


def test_oversized_bucket_pruning_has_no_false_negatives(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(120)]
    prefixes = crowded_buckets.build_prefix_index(
        table(spark, SHINGLE_SET_SCHEMA, enumerate(map(list, sets))), 80
    )
    singletons_df = prefixes.withColumn("component_id", F.col("doc_id"))
    pairs = crowded_buckets.remaining_candidate_pairs(singletons_df, 80)
    assert (
        {tuple(sorted(pair)) for pair in collect_tuples(pairs)}
        >= set(reference_edges(sets))
        > set()
    )


def test_shared_passage_alone_produces_no_candidate_pairs(spark):
    sets = [(n, [*range(40), *range(100 * n + 50, 100 * n + 57)]) for n in range(300)]
    prefixes = crowded_buckets.build_prefix_index(
        table(spark, SHINGLE_SET_SCHEMA, sets), 80
    )
    assert crowded_buckets.top_candidate_pairs(prefixes, 80).isEmpty()
    singletons_df = prefixes.withColumn("component_id", F.col("doc_id"))
    assert crowded_buckets.remaining_candidate_pairs(singletons_df, 80).isEmpty()


def test_duplicate_clusters_transitive_matches_and_shared_passages(spark):
    rng = random.Random(0)
    passage = prose(0, 60)
    chain_words = prose(1, 200).split()
    texts = [f"{passage} {prose(10 + n, rng.randrange(25))}" for n in range(150)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [prose(2)] * 90 + [prose(2).upper(), *map(prose, range(300, 320))]
    rng.shuffle(texts)
    assert_groups(spark, texts, 4)


def test_edge_case_texts_and_pair_at_similarity_threshold(spark):
    long_text = prose(3, 200_000)
    at_threshold = ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9"]
    below_threshold = ["p q r s t u v", "p q r s t u v w"]
    assert_groups(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *at_threshold,
            *below_threshold,
            long_text,
            f"{long_text} more",
        ],
        5,
    )


def test_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (2, "A"), (None, "a")]
    groups = near_duplicate_groups(table(spark, "doc_id long, text string", rows))
    assert_rows(
        groups, [(1, 1, 1, True)] * 2 + [(2, 1, 1, False)] * 2 + [(None, 1, None, True)]
    )


def test_empty_table(spark):
    assert_groups(spark, [], 5)
