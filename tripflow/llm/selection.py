"""Filter documents by id using semi and anti joins.

A small id table is broadcast. For a large one, only a ``KeyFilter`` is broadcast, and the candidate
documents that pass it go through a shuffle hash join, which avoids a sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.key_filter import KeyFilter
from tripflow.workspace import materialize

MAX_BROADCAST_IDS = 2_000_000


def _distinct_ids(ids: DataFrame) -> DataFrame:
    return materialize(ids.select("doc_id").distinct())


def _anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id"))
    return docs.alias("docs").join(ids.alias("listed"), join_condition, "anti")


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    ids = _distinct_ids(ids)
    if ids.count() <= max_broadcast_ids:
        return docs.join(F.broadcast(ids), "doc_id", "semi")
    candidates = KeyFilter.of(ids, "doc_id").possible(docs)
    return candidates.join(ids.hint("shuffle_hash"), "doc_id", "semi")


def exclude_by_ids(
    docs: DataFrame, ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, using null-safe equality.

    For a large id table, ``docs`` is scanned twice to avoid a full shuffle.
    """
    ids = _distinct_ids(ids)
    if ids.count() <= max_broadcast_ids:
        return _anti_join_ids(docs, F.broadcast(ids))
    id_filter = KeyFilter.of(ids, "doc_id")
    return id_filter.ruled_out(docs).union(
        _anti_join_ids(id_filter.possible(docs), ids.hint("shuffle_hash"))
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by non-null ``doc_id``, shuffling only the rows with duplicate ids."""
    counts = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter(F.col("count") > 1))
    if duplicate_ids.isEmpty():
        return docs
    max_text_row = F.max_by(F.struct(docs["*"]), F.struct("text")).alias("doc")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("doc.*")
    )
    return exclude_by_ids(docs, duplicate_ids).unionByName(deduplicated)
