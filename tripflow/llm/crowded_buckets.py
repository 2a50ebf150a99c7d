"""Candidate pair generation for skewed buckets that contain dissimilar documents.

A common passage puts many different documents in one bucket, making all-pairs comparison quadratic.
With shingles sorted by ascending frequency, the overlap of two sets is bounded by the shorter of
their suffixes starting at the first shared shingle. This bound prunes most pairs with no false
negatives (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.workspace import materialize


def build_prefix_index(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each set's prefix: the shingles that could be its first match with a similar set.

    ``sets_df`` has ``doc_id`` and ``shingles``. Each output row has ``doc_id``, the set's ``size``,
    a ``shingle``, and ``remaining``, the length of the suffix starting at that shingle.
    """
    size = F.size("shingles").cast("long")
    shingles_df = sets_df.select(
        "doc_id", size.alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_counts_df = materialize(
        shingles_df.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    return (
        shingles_df.join(shared_counts_df, "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("remaining") >= threshold_pct * F.col("size"))
        .drop("count")
    )


def _prefix_slack(threshold_pct: int) -> Column:
    """Return the slack, non-negative if the shingle can be the first match with an equal or larger set."""
    return (100 + threshold_pct) * F.col("remaining") - 2 * threshold_pct * F.col(
        "size"
    )


def _passes_positional_filter(threshold_pct: int) -> Column:
    max_overlap = F.least("remaining", "other.remaining")
    return (100 + threshold_pct) * max_overlap >= threshold_pct * (
        F.col("size") + F.col("other.size")
    )


def _distinct_pairs(joined_df: DataFrame) -> DataFrame:
    return joined_df.select("doc_id", F.col("other.doc_id").alias("pivot")).distinct()


def top_candidate_pairs(prefixes_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each ``doc_id`` with the highest-slack ``pivot`` for each of its shingles.

    This small set of pairs connects nearly all documents in a near-duplicate cluster.
    """
    best_pivot = F.max(
        F.struct(_prefix_slack(threshold_pct), "doc_id", "size", "remaining")
    )
    pivots_df = (
        prefixes_df.filter(_prefix_slack(threshold_pct) >= 0)
        .groupBy("shingle")
        .agg(best_pivot.alias("other"))
    )
    is_candidate = (
        F.col("doc_id") != F.col("other.doc_id")
    ) & _passes_positional_filter(threshold_pct)
    return _distinct_pairs(
        prefixes_df.join(materialize(pivots_df), "shingle").filter(is_candidate)
    )


def remaining_candidate_pairs(prefixes_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return all candidate (``doc_id``, ``pivot``) pairs with different ``component_id`` values.

    Prefixes are first joined to one summary row per shingle and component, so pairs within a
    component are never generated.
    """
    index_df = prefixes_df.filter(_prefix_slack(threshold_pct) >= 0).withColumnRenamed(
        "component_id", "target"
    )
    bounds = F.struct(
        F.min("size").alias("size"), F.max("remaining").alias("remaining")
    )
    summaries_df = index_df.groupBy("shingle", "target").agg(bounds.alias("other"))
    member = F.struct("doc_id", "size", "remaining")
    members_df = index_df.select("shingle", "target", member.alias("other"))
    is_candidate = (F.col("other.size") <= F.col("size")) & _passes_positional_filter(
        threshold_pct
    )
    return _distinct_pairs(
        prefixes_df.join(materialize(summaries_df), "shingle")
        .filter((F.col("component_id") != F.col("target")) & is_candidate)
        .drop("other")
        .join(members_df, ["shingle", "target"])
        .filter(is_candidate)
    )
