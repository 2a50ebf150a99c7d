"""Prefilter rows to reduce the shuffle in a join whose other side is too large to broadcast.

A Bloom filter of that side's join keys is broadcast instead. It has no false negatives, so the
subsequent join stays exact. All bits for a key are stored in one 64-bit word, as in Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters" (2007), so SQL functions can build and probe it.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripflow.functions.columns import pushdown_barrier
from tripflow.workspace import materialize

MAX_FILTER_BYTES = 128 * 2**20
# Gives a false positive rate of about 1 in 200. The rate rises once the filter hits its size limit.
_BYTES_PER_KEY = 2
_BITS_PER_KEY = 4
# Indexing a bit within a word, or a word within a block, takes six bits of the key's hash.
_BIT_INDEX_WIDTH = 6
_BITS_PER_WORD = 2**_BIT_INDEX_WIDTH
_BLOCK_BYTES = 8 * _BITS_PER_WORD


def _hash_slice(index: int) -> Column:
    return (
        F.shiftright("hash", index * _BIT_INDEX_WIDTH)
        .bitwiseAND(_BITS_PER_WORD - 1)
        .cast("int")
    )


def _bit_mask() -> Column:
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, _hash_slice(index))
        for index in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _word_index() -> Column:
    return _hash_slice(_BITS_PER_KEY)


def _block_index(num_blocks: int) -> Column:
    return (
        F.shiftrightunsigned("hash", (_BITS_PER_KEY + 1) * _BIT_INDEX_WIDTH)
        % num_blocks
    )


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on a key column. ``table`` holds the ``words`` of each non-empty ``block``."""

    table: DataFrame
    blocks: int
    key: str
    key_type: DataType

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "KeyFilter":
        """Build a filter capped at ``max_bytes``, with a minimum size of one block.

        ``keys_df`` is scanned twice. Null is treated as a regular key, and duplicates are allowed.
        """
        target_blocks = math.ceil(keys_df.count() * _BYTES_PER_KEY / _BLOCK_BYTES)
        num_blocks = max(min(target_blocks, max_bytes // _BLOCK_BYTES), 1)
        word_indices = F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1))
        words = F.transform(
            word_indices, lambda i: F.zeroifnull(F.try_element_at("filled", i))
        )
        table = (
            keys_df.select(F.xxhash64(key_col).alias("hash"))
            .groupBy(
                _block_index(num_blocks).alias("block"), _word_index().alias("word")
            )
            .agg(F.bit_or(_bit_mask()).alias("bits"))
            .groupBy("block")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "filled"
                )
            )
            .select("block", words.alias("words"))
        )
        return cls(
            materialize(table), num_blocks, key_col, keys_df.schema[key_col].dataType
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives, without a shuffle."""
        return self._joined(df, "semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent (the complement of ``possible``)."""
        return self._joined(df, "anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        # Cast to the filter's key type, since equal numbers of different types hash differently.
        key_hash = pushdown_barrier(F.xxhash64(F.col(self.key).try_cast(self.key_type)))
        all_bits_set = (
            F.get("words", _word_index()).bitwiseAND(_bit_mask()) == _bit_mask()
        )
        return (
            df.select(F.struct("*").alias("row"), key_hash.alias("hash"))
            .join(
                F.broadcast(self.table),
                (_block_index(self.blocks) == F.col("block")) & all_bits_set,
                how,
            )
            .select("row.*")
        )
