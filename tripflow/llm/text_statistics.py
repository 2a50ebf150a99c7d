"""Exact per-text statistics: word, character, line and repetition counts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripflow.llm.batches import utf8_bytes, with_text_columns
from tripflow.llm.words import Words, first_occurrence_mask, pair_ids

REPEAT_WINDOW = 3
_CONTINUATION_BYTES = range(0x80, 0xC0)

# The byte values included in each character count.
_CHARACTER_CLASSES = {
    "word_chars": set(range(256)).difference(
        string.whitespace.encode(), _CONTINUATION_BYTES
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}

COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return {
        name: byte_counts[:, list(codes)].sum(axis=1)
        for name, codes in _CHARACTER_CLASSES.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(line_lists.flatten()), "")
    text_indices = pc.list_parent_indices(line_lists).filter(non_blank).to_numpy()
    line_ids = (
        line_lists.flatten().filter(non_blank).dictionary_encode().indices.to_numpy()
    )
    is_duplicate = ~first_occurrence_mask(pair_ids(text_indices, line_ids))
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    # Ids are never shared between texts, so an n-gram spanning two texts cannot repeat.
    word_ids = ngram_ids = pair_ids(words.owners, words.encoded()[0])
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids = pair_ids(ngram_ids[:-1], word_ids[offset:])
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return {
        "n_words": words.counts,
        "n_distinct_words": words.count_where(first_occurrence_mask(word_ids)),
        "n_repeat_words": words.count_where(is_repeated),
    }


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    return _word_counts(texts) | _line_counts(texts) | _character_counts(texts)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, computed over the full ``text``; all are 0 if it is null or empty.

    Words are case-sensitive and split on ASCII whitespace. ``word_chars`` counts their code points,
    and ``n_repeat_words`` counts the words in any trigram that occurs more than once in the text.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    """
    return with_text_columns(
        docs, _compute_text_counts, ", ".join(f"{name} long" for name in COUNTS)
    )
