"""Tests for benchmark decontamination against a brute-force reference implementation."""

import math
import random

import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    get_physical_plan,
    prose,
    table,
    with_extra_columns,
)
from tripflow.llm.decontamination import find_benchmark_spans, contamination_report

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def reference_report(
    texts, items, window_size: int = 10, width: int = 3, percent: int = 100
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return {
            (start, *words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }

    windows = [
        (
            str(item_id),
            len(words[:window_size]),
            build_shingles(words[start : start + window_size]),
        )
        for item_id, words in (
            (item_id, tokenize_lowercase(text, WORD_PATTERN)) for item_id, text in items
        )
        for start in range(max(len(words) - window_size + 1, bool(words)))
    ]
    rows = []
    for doc_id, text in enumerate(texts):
        words, matched_positions, matched_ids = (
            tokenize_lowercase(text, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, length, window_shingles in windows:
            for start in range(len(words) - length + 1):
                overlap = window_shingles & build_shingles(
                    words[start : start + length]
                )
                if len(overlap) >= math.ceil(len(window_shingles) * percent / 100):
                    matched_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
        rows.append((doc_id, len(words), len(matched_positions), sorted(matched_ids)))
    return rows


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_matches_windows_regardless_of_position_case_and_punctuation(
    spark, max_broadcast_bytes
):
    long_item = "a b c d e f g h i j k l"
    items = [
        (9, long_item),
        (10, long_item),
        (10, long_item),
        (2, "Two, three"),
        (1, "ONE"),
        (3, "école"),
    ]
    items += [(4, None), (5, "?!"), (6, "a a a"), (7, "nul inside")]
    texts = [*EDGE_CASE_TEXTS, long_item, "x A-B_C d\ne f g h i J"]
    texts += ["b c d e f g h i j", "c d e f g h i j k l z"]
    docs = with_extra_columns(
        documents(spark, texts), "words", "start", "length", "n_words"
    )
    benchmark = with_extra_columns(table(spark, ITEM_SCHEMA, items), "window", "doc_id")
    spans = find_benchmark_spans(
        docs, benchmark, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_rows(contamination_report(docs, spans), reference_report(texts, items))


@pytest.mark.parametrize("max_bytes", [0, 2**20])
@pytest.mark.parametrize("width, percent", [(3, 100), (1, 80), (2, 60)])
def test_prefix_filter_has_no_false_negatives(spark, width, percent, max_bytes):
    rng = random.Random(percent)
    texts = [" ".join(rng.choices("aaabbcd", k=rng.randrange(40))) for _ in range(60)]
    items = [
        (n, " ".join(rng.choices("aaabbcd", k=rng.randint(4, 9)))) for n in range(12)
    ]
    docs = documents(spark, texts)
    spans = find_benchmark_spans(
        docs, table(spark, ITEM_SCHEMA, items), 6, width, percent, max_bytes
    )
    assert_rows(
        contamination_report(docs, spans),
        reference_report(texts, items, 6, width, percent),
    )


def test_finds_span_at_end_of_long_text_without_python_udf(spark):
    item = "zero one two three four five six seven eight nine"
    docs = documents(spark, [f"{prose(0, 400_000)} {item}"])
    spans = find_benchmark_spans(docs, table(spark, ITEM_SCHEMA, [(1, item)]))
    assert "Python" not in get_physical_plan(spans)
    assert_rows(spans, [(0, 400_000, 10, ["1"])])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_duplicate_rows_and_null_ids(spark, max_broadcast_bytes):
    docs = table(
        spark, "doc_id long, text string", [(1, "a b c"), (1, "a b c"), (None, "x y")]
    )
    benchmark = table(spark, ITEM_SCHEMA, [(7, "a b"), (None, "y")])
    spans = find_benchmark_spans(
        docs, benchmark, max_broadcast_bytes=max_broadcast_bytes
    )
    expected = [(1, 3, 2, ["7"]), (1, 3, 2, ["7"]), (None, 2, 1, [])]
    assert_rows(contamination_report(docs, spans), expected)


def test_empty_tables(spark):
    docs = documents(spark, ["a b"])
    benchmark = table(spark, ITEM_SCHEMA, [(1, "a b")])
    report = contamination_report(docs, find_benchmark_spans(docs, benchmark.limit(0)))
    assert_rows(report, [(0, 2, 0, [])])
    assert_rows(find_benchmark_spans(docs.limit(0), benchmark), [])
    assert_rows(
        find_benchmark_spans(docs.limit(0), benchmark, max_broadcast_bytes=0), []
    )
