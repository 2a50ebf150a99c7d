"""Tokenization of text batches into flat word arrays, split on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair of ids a dense id, starting from 0 in order of appearance."""
    return pd.factorize(
        first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    )[0]


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each id. Ids must be numbered in order of appearance."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


@dataclass(frozen=True)
class Words:
    """A tokenized batch: all words in order, each word's text index, and each text's word count."""

    strings: pa.Array
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenize non-null texts, lowercasing ASCII letters if ``lower`` is set."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        strings = word_lists.flatten()
        non_empty = pc.not_equal(pc.binary_length(strings), 0)
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        return cls(
            strings.filter(non_empty),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))
