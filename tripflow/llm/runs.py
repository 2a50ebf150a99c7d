"""Hash-based prefiltering and exact counting of word n-grams.

An n-gram's key is its words joined by spaces. Hashes are only used to prefilter and bucket n-grams,
so a collision adds work but never changes a result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tripflow.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    sizes_to_offsets,
    sanitize_text,
    utf8_bytes,
)
from tripflow.llm.packs import iter_blocks, pack, unpack
from tripflow.llm.words import Words, first_occurrence_mask

MAX_SCREEN_SLOTS = 2**22
_KEYS_PER_SLOT = 4
_SLOTS_PER_PART = 2**16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS = 1 << np.arange(64, dtype=np.int64)
_TWO_BITS = np.bitwise_or.outer(_BITS, _BITS).ravel()

# Distinct keys, their hashes and their occurrence counts.
NgramCounts = tuple[pa.Array, np.ndarray, np.ndarray]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _MULTIPLIER
    return values ^ values >> 29


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word to 64 bits, in 8-byte chunks. Words must be non-empty."""
    data, offsets = utf8_bytes(words)
    chunk_counts = (np.diff(offsets) + 7) >> 3
    chunk_offsets = sizes_to_offsets(chunk_counts)
    starts = np.repeat(offsets[:-1] - 8 * chunk_offsets[:-1], chunk_counts) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    bytes_left = (np.repeat(offsets[1:], chunk_counts) - starts).view(np.uint64)
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    chunks = windows[starts] << (64 - 8 * np.minimum(bytes_left, 8))
    return _mix_hash(
        np.add.reduceat(
            _mix_hash(chunks + bytes_left * _MULTIPLIER), chunk_offsets[:-1]
        )
    )


class NgramBatch:
    """The n-grams in a batch of texts, each identified by its start word index and length."""

    def __init__(self, words: Words):
        self.words = words
        self._hashes = word_hashes(words.strings)

    def starts(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams that do not cross a text boundary."""
        end_row_indices = self.words.owners[length - 1 :]
        return np.flatnonzero(
            self.words.owners[: len(end_row_indices)] == end_row_indices
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram that depends only on its words."""
        hashes = self._hashes[starts]
        for offset in range(1, length):
            hashes = hashes * _MULTIPLIER + self._hashes[offset:][starts]
        return hashes

    def keys(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return each n-gram as a space-separated string."""
        strings = self.words.strings
        columns = (strings.take(starts + offset) for offset in range(length))
        return pc.binary_join_element_wise(*columns, pa.scalar(" ", strings.type))

    def tally(self, starts: np.ndarray, length: int) -> NgramCounts:
        """Return the distinct n-gram keys with their hashes and counts."""
        encoded = self.keys(starts, length).dictionary_encode()
        ids = encoded.indices.to_numpy()
        hashes = self.hashes(starts[first_occurrence_mask(ids)], length)
        return encoded.dictionary, hashes, np.bincount(ids)


def hash_keys(keys: pa.Array) -> np.ndarray:
    """Compute n-gram hashes from their string keys."""
    ngrams = NgramBatch(Words.of(keys))
    lengths = ngrams.words.counts
    starts = sizes_to_offsets(lengths)[:-1]
    hashes = np.empty(len(keys), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = ngrams.hashes(starts[lengths == length], length)
    return hashes


def _places(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes >> 32).view(np.int64) * size >> 32


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    signed = hashes.view(np.int64)
    return _TWO_BITS[signed >> 8 & 4095] | _TWO_BITS[signed >> 20 & 4095]


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket id, using the narrowest integer dtype to speed up sorting."""
    return _places(hashes, buckets).astype(np.min_scalar_type(buckets))


class KeyIndex:
    """Hash index over distinct n-gram keys that verifies matches by string comparison."""

    def __init__(self, keys: pa.Array):
        hashes, indices = np.unique(hash_keys(keys), return_index=True)
        self._keys, self._hashes = keys, pd.Index(hashes)
        self._places = np.append(indices, -1)

    def find(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = self._places[self._hashes.get_indexer(hashes)]
        candidates = self._keys.take(pa.array(indices, mask=indices < 0))
        collisions = pc.indices_nonzero(pc.not_equal(keys, candidates)).to_numpy()
        if len(collisions):
            indices[collisions] = pc.index_in(
                keys.take(collisions), self._keys
            ).fill_null(-1)
        return indices


@dataclass(frozen=True)
class Screen:
    """A Bloom filter of n-grams. It has no false negatives; false positives rise as it fills."""

    slots: Broadcast

    @classmethod
    def of(cls, df: DataFrame) -> "Screen":
        """Build and broadcast a Bloom filter over the ``key`` column."""
        num_slots = min(df.count() // _KEYS_PER_SLOT + 1, MAX_SCREEN_SLOTS)

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bitset = np.zeros(num_slots, np.int64)
            for batch in batches:
                hashes = hash_keys(batch["key"])
                np.bitwise_or.at(bitset, _places(hashes, num_slots), _bit_masks(hashes))
            occupied = np.flatnonzero(bitset).astype(np.int32)
            parts, sizes = np.unique(occupied // _SLOTS_PER_PART, return_counts=True)
            list_cols = {
                "slots": to_list_array(occupied, sizes),
                "masks": to_list_array(bitset[occupied], sizes),
            }
            yield pa.record_batch({"part": parts, **list_cols})

        def merge_filters(partials: pa.Table) -> pa.Table:
            offset = partials["part"][0].as_py() * _SLOTS_PER_PART
            bitset = np.zeros(min(num_slots - offset, _SLOTS_PER_PART), np.int64)
            for indices, masks in zip(partials["slots"], partials["masks"]):
                bitset[indices.values.to_numpy() - offset] |= masks.values.to_numpy()
            return pa.table({"first": [offset], "masks": [bitset]})

        limit_arrow_batch_size(df.sparkSession)
        schema = "part int, slots array<int>, masks array<long>"
        partials = df.select("key").mapInArrow(build_partial_filter, schema)
        merged = partials.groupBy("part").applyInArrow(
            merge_filters, "first long, masks array<long>"
        )
        slots = np.zeros(num_slots, np.int64)
        for offset, masks in zip(*merged.toArrow().columns):
            slots[offset.as_py() :][: len(masks)] = masks.values.to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(slots))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the n-gram hashes that may be in the filter."""
        slots = self.slots.value
        masks = _bit_masks(hashes)
        return slots[_places(hashes, len(slots))] & masks == masks


def count_ngrams(
    docs: DataFrame,
    count_batch: Callable[[pa.Array], NgramCounts],
    min_count: int,
    buckets: int,
) -> DataFrame:
    """Return ``key`` and ``count`` for n-grams that occur at least ``min_count`` times in total.

    ``count_batch`` supplies the counts for each batch of texts. Most n-grams occur once, so per-row
    overhead would outweigh the data itself. Partial counts are therefore shuffled as packed rows,
    one per block of batches and bucket, and aggregated one bucket at a time.
    """

    def count_and_bucket(batch: pa.RecordBatch) -> pa.Table:
        keys, hashes, counts = count_batch(batch["text"])
        bucket_ids = assign_buckets(hashes, buckets)
        return pa.table(
            {"bucket": bucket_ids, "key": keys, "count": counts.astype(np.int32)}
        )

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(filter(len, map(count_and_bucket, batches))):
            yield pack(pa.concat_tables(block))

    def sum_counts(packs: pa.Table) -> pa.Table:
        rows = pa.concat_tables(map(unpack, packs["pack"]))
        encoded = rows["key"].combine_chunks().dictionary_encode()
        sums = np.bincount(encoded.indices.to_numpy(), rows["count"].to_numpy()).astype(
            np.int64
        )
        totals = pa.table({"key": encoded.dictionary.cast(pa.string()), "count": sums})
        return totals.filter(sums >= min_count)

    limit_arrow_batch_size(docs.sparkSession)
    packed = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        pack_counts, "bucket long, pack binary"
    )
    return packed.groupBy("bucket").applyInArrow(sum_counts, "key string, count long")
