"""Word shingling, SuperMinHash signatures and exact shingle overlap counts.

Signatures follow Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard
Similarity Estimation" (2017). Each element assigns candidate values to the slots in its own random
permutation, with the k-th value between k and k + 1. One element therefore rarely supplies the
minimum for many slots, which lowers the variance, and a set can stop early once all slots are filled.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash

from tripflow.llm.batches import sizes_to_offsets
from tripflow.llm.words import Words, pair_ids

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def _shingle_words(
    words: Words, codes: np.ndarray, width: int
) -> tuple[list, np.ndarray]:
    """Return one array of word ``codes`` per shingle position, and each text's shingle count.

    Codes must be non-zero: a non-empty text shorter than ``width`` gets one zero-padded shingle.
    """
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    padded = np.zeros(len(codes) + width * len(counts), codes.dtype)
    padded[np.arange(len(codes)) + width * words.owners] = codes
    offsets = sizes_to_offsets(words.counts + width - counts)[:-1]
    starts = np.arange(counts.sum()) + np.repeat(offsets, counts)
    return [padded[position:][starts] for position in range(width)], counts


def _distinct_by_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    sorted_groups = map(np.sort, np.split(values, np.cumsum(counts)[:-1]))
    return [
        np.concatenate([group[:1], group[1:][group[1:] != group[:-1]]])
        for group in sorted_groups
    ]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of the distinct shingles of each ASCII-lowercased text."""
    words = Words.of(texts, lower=True)
    ids, vocabulary = words.encoded()
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    codes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    code_columns, counts = _shingle_words(words, codes[ids], width)
    hashes = code_columns[0]
    for column in code_columns[1:]:
        hashes = hashes * np.uint64(_GOLDEN) + column
    return _distinct_by_text(_mix_hash(hashes), counts)


def exact_overlaps(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets of each pair of texts.

    Shingles get unique ids instead of hashes, so collisions cannot affect the counts.
    """
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    words = Words.of(texts.dictionary, lower=True)
    code_columns, counts = _shingle_words(words, words.encoded()[0] + 1, width)
    sets = _distinct_by_text(reduce(pair_ids, code_columns), counts)
    pairs = [(sets[a], sets[b]) for a, b in texts.indices.to_numpy().reshape(2, -1).T]
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return (
        intersection_sizes,
        np.array([len(a) + len(b) for a, b in pairs]) - intersection_sizes,
    )


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return a SuperMinHash signature of ``num_slots`` values for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity. Each step
    of the per-element Fisher-Yates shuffles is vectorized across all unfinished sets.
    """
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])

    def draw_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        bits = _mix_hash(elements + np.uint64((rank + 1) * _GOLDEN % 2**64))
        swap_offsets = (bits >> _FRACTION_BITS) * (num_slots - rank) >> (
            64 - _FRACTION_BITS
        )
        return rank + swap_offsets.astype(np.intp), bits % 2**_FRACTION_BITS + (
            rank << _FRACTION_BITS
        )

    def update_slots(slot_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(
            signatures.ravel(), set_indices * num_slots + slot_indices, values
        )
        return (signatures.max(axis=1) == _EMPTY_SLOT)[set_indices]

    # Large sets finish in the first step, so only elements of small sets need a permutation.
    swap_indices, values = draw_candidates(0)
    active = update_slots(swap_indices, values)
    elements, set_indices, row_offsets = (
        elements[active],
        set_indices[active],
        np.arange(active.sum()) * num_slots,
    )
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(row_offsets)
    )
    permutations[row_offsets + swap_indices[active]] = 0
    for rank in range(1, num_slots):
        if not len(row_offsets):
            break
        swap_indices, values = draw_candidates(rank)
        active = update_slots(permutations[row_offsets + swap_indices], values)
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        elements, set_indices, row_offsets = (
            elements[active],
            set_indices[active],
            row_offsets[active],
        )
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return a 64-bit key per band."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = _mix_hash(keys * np.uint64(_GOLDEN) + values)
    return keys.view(np.int64)
