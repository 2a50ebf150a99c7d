"""Flag low-quality documents with two fixed rules and an interpretable, learned decision list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tripflow.llm.sampling import balanced_sample, collect_examples
from tripflow.llm.text_statistics import with_text_statistics

MIN_WORDS = 50
# Ratio features available to rules, as (numerator, denominator) pairs of text statistics.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return {"n_words": F.col("n_words"), **ratios}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_words: int = MIN_WORDS,
) -> list[Rule]:
    """Learn rules that reject the documents whose ``labels.quality`` is 0.

    Collects statistics for at most ``max_examples`` labelled documents. Null labels are skipped,
    as are texts shorter than ``min_words``, which have noisy ratios and already fail a fixed rule.
    Rows are deduplicated. Returns no rules unless both classes are present.
    """
    features = _feature_columns()
    sample = with_text_statistics(
        balanced_sample(docs, labels, "quality", max_examples)
    )
    training_df = sample.where(F.col("n_words") >= min_words).withColumns(features)
    examples = collect_examples(training_df, *features).to_pandas()
    return learn_rules(examples.assign(target=examples["label"] == 0), list(features))


def with_rule_verdict(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add statistics for the full ``text``, plus ``base_failed``, ``rule`` and ``kept`` columns.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many
    repeated words; a text exactly at a threshold passes. ``rule`` describes the first of ``rules``
    that rejects the text. ``kept`` is true if both checks pass. All rows are preserved, including
    duplicates.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    rule = first_matching_rule(rules, _feature_columns())
    return with_text_statistics(docs).withColumns(
        {"base_failed": base_failed, "rule": rule, "kept": ~base_failed & rule.isNull()}
    )
