"""Shuffling a corpus into training shards in two passes.

The first pass scatters the documents by a seeded hash into buckets that fit in memory. The second
puts each bucket in the order of a Fisher-Yates shuffle. Laid end to end, the buckets are a uniform
shuffle of the corpus, which is cut into shards. No Python runs on the executors.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import bind
from tripflow.llm.columns import null_to_empty
from tripflow.operators.ordering import with_running_totals
from tripflow.workspace import materialize

RECORD_OVERHEAD = 16
BUCKET_BYTES = 16 * 2**20
BUCKET_ROWS = 2**15
MAX_DUPLICATES = 16
# SQL arrays cannot be changed in place. Holding the deck in piles lets a swap copy only two.
_CHUNK_SIZE = 128


def record_size() -> Column:
    """The bytes that a document takes: those of its ``text`` in UTF-8, and a fixed overhead."""
    return F.octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD


def _replace_at(values: Column, place: Column, value: Column) -> Column:
    after = F.slice(values, place + 2, F.size(values))
    return F.concat(F.slice(values, 1, place), F.array(value), after)


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _chunk_index(place: Column) -> Column:
    return _int_div(place, _CHUNK_SIZE).cast("int")


def _get_element(deck: Column, place: Column) -> Column:
    return deck[_chunk_index(place)][place % _CHUNK_SIZE]


def _set_element(deck: Column, place: Column, card: Column) -> Column:
    return _replace_at(
        deck,
        _chunk_index(place),
        _replace_at(deck[_chunk_index(place)], place % _CHUNK_SIZE, card),
    )


def fisher_yates(size: Column, seed: Column) -> Column:
    """The numbers below a positive ``size``, shuffled with random draws that ``seed`` decides."""
    last = size.cast("int") - 1
    in_order = F.transform(
        F.sequence(F.lit(0), last, F.lit(_CHUNK_SIZE)),
        lambda first: F.sequence(first, F.least(first + _CHUNK_SIZE - 1, last)),
    )

    def swap(deck: Column, place: Column) -> Column:
        drawn = F.pmod(F.xxhash64(seed, place), place + 1).cast("int")
        half_done = _set_element(deck, place, _get_element(deck, drawn))
        return bind(
            half_done,
            lambda changed: _set_element(changed, drawn, _get_element(deck, place)),
        )

    return F.aggregate(F.sequence(last, F.lit(0), F.lit(-1)), in_order, swap, F.flatten)


def _with_random_keys(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each ``doc`` with its random ``draw``, and a stored table of just the draws and sizes.

    Repeats of one row would all draw the same bucket. If there are many they are salted, and stored
    so that a recomputation cannot salt them differently.
    """
    drawn = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        record_size().alias("size"),
        F.struct("*").alias("doc"),
    )
    draws = materialize(drawn.drop("doc"))
    crowded = materialize(
        draws.groupBy("draw").count().filter(F.col("count") > MAX_DUPLICATES)
    )
    if crowded.isEmpty():
        return drawn, draws
    salted = F.xxhash64("draw", F.monotonically_increasing_id())
    repeats = materialize(
        drawn.join(crowded, "draw", "semi").withColumn("draw", salted)
    )
    drawn, draws = (rows.join(crowded, "draw", "anti") for rows in (drawn, draws))
    return drawn.union(repeats), draws.union(repeats.drop("doc"))


def with_shard(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``: the document's place in it, from 0 without gaps.

    The shards' row counts are at most one apart. Copies of a text scatter like any other documents.
    Null ids and texts are placed too, and each repeat of a whole row gets its own slot. The result
    depends on the parameters and on the documents' ids and texts, but not on partitioning, unless a
    row is repeated more than ``MAX_REPEATS`` times.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    drawn, draws = _with_random_keys(docs.drop("shard", "slot"), seed)
    rows, size = draws.agg(F.count("*"), F.sum("size")).first()
    buckets = max(
        math.ceil((size or 0) / bucket_bytes), math.ceil(rows / BUCKET_ROWS), 1
    )

    bucket = F.pmod("draw", F.lit(buckets)).alias("bucket")
    counts = draws.groupBy(bucket).count()
    # Dealing the counts out first makes each bucket's own task work out its order.
    orders = (
        with_running_totals(counts, ["bucket"], {"end": F.col("count")})
        .repartition("bucket")
        .select(
            "bucket",
            (F.col("end") - F.col("count")).alias("start"),
            fisher_yates(F.col("count"), F.xxhash64(F.lit(seed), "bucket")).alias(
                "order"
            ),
        )
    )
    arrival = F.row_number().over(
        Window.partitionBy("bucket").orderBy("doc.doc_id", "doc.text")
    )
    place = F.col("start") + F.element_at("order", F.col("arrival"))
    shard = _int_div(place * shards, max(rows, 1))
    first_place = _int_div(shard * rows + shards - 1, shards)
    return (
        drawn.select("doc", bucket)
        .withColumn("arrival", arrival)
        .join(orders.hint("shuffle_hash"), "bucket")
        .select(
            "doc.*",
            shard.cast("int").alias("shard"),
            (place - first_place).alias("slot"),
        )
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``with_shard`` to a new folder of Parquet files, and return what they hold.

    Each shard with documents gets a folder ``shard=N``, and each file is in order of ``slot``.
    """
    placed = with_shard(docs, shards, seed, bucket_bytes)
    ordered = placed.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
