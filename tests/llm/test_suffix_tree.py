"""Test suffix tree probabilities and root unigram counts against a Python reference."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    tokenize_lowercase,
    prose,
    table,
    with_extra_columns,
)
from tests.stages import stages_run
from tripflow.llm.packs import iter_blocks, pack, unpack
from tripflow.llm.runs import KeyIndex, hash_keys
from tripflow.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_documents

TREE_CONFIG = SuffixTreeConfig(max_depth=2, min_count=2, context_factor=2, prior=5.0)


def tokens(text: str | None) -> tuple:
    return (*tokenize_lowercase(text), None)


class ReferenceSuffixTree:
    """Reference implementation that evaluates the model definition one context at a time."""

    def __init__(self, texts: list[str | None], config: SuffixTreeConfig = TREE_CONFIG):
        self.growth, self.runs = config, Counter()
        for doc_tokens, length in product(
            map(tokens, texts), range(1, config.max_depth + 2)
        ):
            self.runs.update(
                doc_tokens[i : i + length] for i in range(len(doc_tokens) - length + 1)
            )
        self.known = [ngram[0] for ngram in self.runs if len(ngram) == 1]
        self.total = sum(self.runs[token,] for token in self.known)

    def base(self, token: str | None) -> float:
        return (self.runs[token,] + 1) / (self.total + len(self.known) + 1)

    def distribution(self, context: tuple) -> dict:
        if not context:
            return {token: self.base(token) for token in [*self.known, "unknown"]}
        config = self.growth
        parent_probs = self.distribution(context[1:])
        context_count = self.runs[context]
        explicit_probs = {
            token: (count - config.discount + config.prior * prob)
            / (context_count + config.prior)
            for token, prob in parent_probs.items()
            if (count := self.runs[*context, token]) >= config.min_count
        }
        backoff_weight = (1 - sum(explicit_probs.values())) / (
            1 - sum(map(parent_probs.get, explicit_probs))
        )
        probs = {
            token: explicit_probs.get(token, backoff_weight * prob)
            for token, prob in parent_probs.items()
        }
        gain = context_count * sum(
            prob * math.log(prob / parent_probs[token]) for token, prob in probs.items()
        )
        is_frequent = context_count >= config.context_factor * config.min_count
        return (
            probs
            if is_frequent and gain > config.min_gain * len(explicit_probs)
            else parent_probs
        )

    def score(self, text: str) -> float:
        doc_tokens = tokens(text)
        depth = self.growth.max_depth
        probs = (
            self.distribution(doc_tokens[max(i - depth, 0) : i])[t]
            for i, t in enumerate(doc_tokens)
        )
        return sum(map(math.log10, probs))

    def base_row(self, text: str | None) -> tuple[int, int, float]:
        doc_tokens = tokens(text)
        n_known = sum(self.runs[token,] > 0 for token in doc_tokens)
        return (
            len(doc_tokens),
            n_known,
            math.fsum(math.log10(self.base(token)) for token in doc_tokens),
        )


def patterned(seed: int) -> str:
    """Generate random phrases where the word before "x" determines whether "b" or "d" follows."""
    return " ".join(
        random.Random(seed).choices(["a x b", "c x d", f"rare{seed}"], [9, 9, 1], k=8)
    )


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(documents(spark, map(patterned, range(80))), TREE_CONFIG)


def test_scores_match_reference_and_reference_probabilities_sum_to_one(spark, tree):
    reference = ReferenceSuffixTree([patterned(seed) for seed in range(80)])
    for context in product("axbd", repeat=2):
        assert sum(reference.distribution(context).values()) == pytest.approx(1)
    texts = [*map(patterned, range(10)), "a x d", "x x x", "a unknown b", ""]
    rows = collect_sorted(score_documents(documents(spark, texts).coalesce(1), tree))
    assert [row["score"] for row in rows] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_prunes_contexts_without_information_gain_over_suffix(tree):
    contexts = {
        tuple(key.split()) for (key,) in collect_tuples(tree.contexts.select("key"))
    }
    assert {("a", "x"), ("c", "x")} <= contexts and not {
        ("x", "b"),
        ("x", "d"),
    } & contexts


@pytest.mark.parametrize(
    "first, filler",
    [("a", ["f " * 100_000] * 30), ("a" * 100, ["f " * 1_000])],
    ids=["large", "long word"],
)
def test_context_count_threshold_is_independent_of_corpus_size_and_word_length(
    spark, first, filler
):
    texts = [f"{first} x b", "c x d", f"{first} x d"]
    corpus = texts[:2] * 4 + filler
    fitted = fit_suffix_tree(documents(spark, corpus), TREE_CONFIG)
    reference = ReferenceSuffixTree(corpus)
    rows = collect_sorted(score_documents(documents(spark, texts), fitted))
    assert [row["score"] for row in rows] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_scores_are_unchanged_by_small_shortcut_budget_and_saturated_prefilters(
    spark, monkeypatch
):
    monkeypatch.setattr("tripflow.llm.runs.MAX_SCREEN_SLOTS", 1)
    monkeypatch.setattr("tripflow.llm.suffix_tree._BUCKET_BYTES", 2_000)
    config = SuffixTreeConfig(min_count=2, context_factor=2, prior=5.0)
    corpus = [f"{patterned(seed)} {prose(seed % 15, 12)}" for seed in range(80)]
    fitted = fit_suffix_tree(documents(spark, corpus), config)
    reference = ReferenceSuffixTree(corpus, config)
    texts = [*corpus[:8], "a x d", "a unknown b", ""]
    expected = [
        (n, *reference.base_row(text), reference.score(text))
        for n, text in enumerate(texts)
    ]
    for shortcut_bytes in (0, 1_000):
        assert_rows(
            score_documents(documents(spark, texts), fitted, shortcut_bytes), expected
        )


@pytest.fixture
def no_broadcast_joins(spark):
    """Disable automatic broadcast joins so a small tree uses the join strategy of a large one."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


def test_rare_ngrams_are_not_shuffled_as_individual_rows(
    spark, tree, no_broadcast_joins
):
    texts = [prose(seed, 2_000) for seed in range(200)]
    docs = documents(spark, texts)
    with stages_run(spark) as stages:
        assert len(collect_sorted(score_documents(docs, tree))) == len(texts)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100 * len(texts)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < sum(map(len, texts))


def test_batched_scoring_returns_each_row_once(spark, tree, monkeypatch):
    monkeypatch.setattr("tripflow.llm.suffix_tree._MIN_SHARE_BYTES", 1)
    reference = ReferenceSuffixTree([patterned(seed) for seed in range(80)])
    rows = [
        *((f"id{n}", patterned(n)) for n in range(12)),
        (None, "a x d"),
        ("id0", None),
    ] * 2
    expected = [
        (doc_id, *reference.base_row(text), reference.score(text))
        for doc_id, text in rows
    ]
    docs = table(spark, "doc_id string, text string", rows)
    assert_rows(score_documents(docs, tree, shortcut_bytes=0), expected)


def test_pack_round_trip_preserves_rows_across_blocks(monkeypatch):
    monkeypatch.setattr("tripflow.llm.packs.BLOCK_BYTES", 200)
    rows = [{"bucket": n % 7 * 2, "key": prose(n, 2), "row": n} for n in range(100)]
    blocks = list(iter_blocks(pa.Table.from_pylist(rows).to_batches(3)))
    packs = pa.Table.from_batches(
        pack(pa.Table.from_batches(block)) for block in blocks
    )
    unpacked = [
        (bucket.as_py(), *row)
        for bucket, value in zip(packs["bucket"], packs["pack"])
        for row in collect_tuples(unpack(value))
    ]
    assert len(blocks) > 1
    assert_rows(unpacked, [tuple(row.values()) for row in rows])


def test_key_index_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        "tripflow.llm.runs.word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    index = KeyIndex(pa.array(["a", "a b", "c"]))
    lookup_keys = pa.array(["c", "d", "a", "a b"])
    assert index.find(lookup_keys, hash_keys(lookup_keys)).tolist() == [2, -1, 0, 1]


def test_unseen_text_scores_higher_in_original_order_than_reversed(spark, tree):
    words = patterned(500).split()
    original_row, reversed_row = collect_sorted(
        score_documents(
            documents(spark, [" ".join(words), " ".join(words[::-1])]), tree
        )
    )
    assert original_row["score"] > original_row["base_score"] > reversed_row["score"]


def test_unigram_counts_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS * 3, "END end", prose(0, 200_000)]
    tree = fit_suffix_tree(with_extra_columns(documents(spark, texts), "key"))
    reference = ReferenceSuffixTree(texts)
    rows = [*enumerate([*texts, prose(1), "never seen"]), (3, "one"), (None, "one two")]
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "row", "score", "rare"
    )
    expected = [(doc_id, *reference.base_row(text)) for doc_id, text in rows]
    assert_rows(score_documents(docs, tree).drop("score"), expected)


def test_handles_empty_input(spark, tree):
    assert_rows(score_documents(documents(spark, []), tree), [])
    empty_tree = fit_suffix_tree(documents(spark, []))
    assert_rows(
        score_documents(documents(spark, ["a b"]), empty_tree), [(0, 3, 0, 0.0, 0.0)]
    )
