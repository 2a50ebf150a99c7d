"""Test text statistics against a Python reference, and rule learning against known ground truth."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_labelled_docs,
    prose,
    spoiled,
    table,
    with_extra_columns,
)
from tripflow.llm.decision_lists import Condition, first_matching_rule, learn_rules
from tripflow.llm.quality_rules import learn_quality_rules, with_rule_verdict
from tripflow.llm.text_statistics import with_text_statistics

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "É", "#", " ", " ", "\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a b", "c a b", "c", "a b c", prose(1, 300_000)]
    stats_df = with_text_statistics(documents(spark, texts)).select(
        "doc_id", *BASE_COUNTS
    )
    assert_rows(
        stats_df, [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    )


def make_examples(noise: float) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((3_000, 3)), columns=["x", "y", "z"]).assign(
        weight=1.0
    )
    examples["truth"] = (examples["x"] > 0.8) | (
        (examples["y"] <= 0.3) & (examples["z"] > 0.5)
    )
    return examples.assign(
        target=examples["truth"] ^ (rng.random(len(examples)) < noise)
    )


def test_learns_compact_accurate_rules_from_noisy_labels(spark):
    examples = make_examples(noise=0.05)
    rules = learn_rules(examples, ["x", "y", "z"])
    matches_rule = first_matching_rule(
        rules, {name: F.col(name) for name in "xyz"}
    ).isNotNull()
    n_errors = (
        spark.createDataFrame(examples).where(matches_rule != F.col("truth")).count()
    )
    assert n_errors < 0.02 * len(examples) and sum(map(len, rules)) <= 16


def test_learns_no_rules_from_pure_noise():
    examples = make_examples(noise=0.1)
    assert (
        learn_rules(
            examples.assign(target=examples["target"] ^ examples["truth"]),
            ["x", "y", "z"],
        )
        == []
    )


def test_rules_are_evaluated_in_order_with_strict_greater_than(spark):
    rules = [
        (Condition("x", True, 2),),
        (Condition("x", True, 1), Condition("x", False, 9)),
    ]
    values_df = table(spark, "x double", [(3.0,), (2.0,), (1.0,), (None,)])
    matches_df = values_df.select(first_matching_rule(rules, {"x": F.col("x")}))
    assert collect_tuples(matches_df) == [
        ("x > 2",),
        ("x > 1 AND x <= 9",),
        (None,),
        (None,),
    ]


def test_learned_rules_reject_only_low_quality_held_out_texts(spark):
    rules = learn_quality_rules(*make_labelled_docs(spark))
    texts = [*map(prose, range(500, 520)), *map(spoiled, range(520, 540))]
    rows = collect_sorted(with_rule_verdict(documents(spark, texts), rules))
    assert [row["kept"] for row in rows] == [True] * 20 + [False] * 20
    assert not any(row["base_failed"] for row in rows)


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_unique)), *["again"] * n_repeated])

    docs = documents(
        spark,
        [
            make_text(50, 0),
            make_text(49, 0),
            make_text(30, 30),
            make_text(30, 31),
            None,
            "",
        ],
    )
    verdicts_df = with_rule_verdict(
        with_extra_columns(docs.union(docs), "kept", "n_words", "rule"), []
    )
    rows = collect_sorted(verdicts_df)
    assert rows[::2] == rows[1::2] and len(set(verdicts_df.columns)) == len(
        verdicts_df.columns
    )
    assert [row["kept"] for row in rows[::2]] == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]


def test_handles_empty_input(spark):
    docs, labels = make_labelled_docs(spark)
    assert learn_quality_rules(docs, labels.limit(0)) == []
    assert learn_quality_rules(docs.limit(0), labels) == []
    assert with_rule_verdict(docs.limit(0), []).count() == 0
