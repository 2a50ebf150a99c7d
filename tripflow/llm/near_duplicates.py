"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SuperMinHash signature per text and deduplicate documents with identical shingle sets.
2. Assign documents that match in a signature band to the same LSH bucket.
3. Compare each bucket's members with its pivot only, using their full shingle sets.
4. For buckets that remain unresolved, find all remaining candidate pairs with ``crowded_buckets``.
5. Merge the verified pairs into connected components with union-find.

Buckets and groups are never collected in one place. They are partially aggregated within tasks, and
the aggregates are materialized before being joined back, because Spark's adaptive query execution
only splits skewed join partitions if there is no aggregation in the same stage.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import crowded_buckets
from tripflow.llm.batches import matrix_to_list_array, sanitize_text, with_text_columns
from tripflow.llm.selection import filter_by_ids
from tripflow.llm.superminhash import (
    band_keys,
    exact_overlaps,
    shingle_sets,
    compute_signatures,
)
from tripflow.llm.union_find import union_find
from tripflow.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle and LSH settings. Texts match if their Jaccard similarity is at least ``percent``.

    With the default bands, the false negative rate is about 3 in a million at exactly 80 percent
    similarity, and 7 in a billion at 85 percent. A lower threshold needs more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_slots: int = 5

    def sketches(self, texts: pa.Array) -> dict[str, object]:
        """Compute the size, 128-bit digest and LSH bucket keys of each text's shingle set."""
        hash_sets = shingle_sets(texts, self.shingle_words)
        bucket_keys = band_keys(
            compute_signatures(hash_sets, self.bands * self.band_slots), self.bands
        )
        return {
            "n_shingles": [len(hashes) for hashes in hash_sets],
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
            "buckets": matrix_to_list_array(bucket_keys),
        }

    def sets(self, texts: pa.Array) -> dict[str, list]:
        """Return the distinct shingle hashes of each text."""
        return {
            "shingles": [
                hashes.view("int64")
                for hashes in shingle_sets(texts, self.shingle_words)
            ]
        }

    def links(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the Jaccard similarity threshold."""
        intersection_sizes, union_sizes = exact_overlaps(
            left, right, self.shingle_words
        )
        return pa.array(100 * intersection_sizes >= self.percent * union_sizes)


def _pivot_pairs(unique_sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` (minimum id) of each of its buckets.

    ``crowded`` is true if any bucket that produced the pair has more than two members.
    """
    members = unique_sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return (
        members.join(materialize(pivots.filter(F.col("size") > 1)), "bucket")
        .filter(F.col("doc_id") != F.col("pivot"))
        .groupBy("doc_id", "pivot")
        .agg(F.bool_or(F.col("size") > 2).alias("crowded"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add ``linked``, which is true for pairs that meet the similarity threshold.

    The pivot text is joined last so that Spark sees the true partition size of a skewed pivot.
    """

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return config.links(left, right)

    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return materialize(
        text_pairs.select(
            *pairs.columns, is_similar("text", "pivot_text").alias("linked")
        )
    )


def _select_edges(compared_pairs: DataFrame) -> DataFrame:
    return compared_pairs.filter("linked").select("doc_id", "pivot")


def _find_unresolved_docs(compared_pairs: DataFrame) -> DataFrame:
    """Return the documents in crowded buckets whose pivot does not match every member."""
    crowded_pairs = compared_pairs.filter("crowded")
    unresolved_pivots = crowded_pairs.filter(~F.col("linked")).select("pivot")
    endpoints = F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    return crowded_pairs.join(
        materialize(unresolved_pivots.distinct()), "pivot"
    ).select(endpoints)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    component_id = F.coalesce("root", "doc_id")
    return (
        df.join(roots, "doc_id", "left")
        .withColumn("component_id", component_id)
        .drop("root")
    )


def _find_component_roots(
    docs: DataFrame, unique_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = materialize(_pivot_pairs(unique_sketches))
    candidate_docs = filter_by_ids(
        docs, pairs.select(F.explode(F.array("doc_id", "pivot")).alias("doc_id"))
    )
    texts = materialize(
        candidate_docs.groupBy("doc_id").agg(F.max(sanitize_text("text")).alias("text"))
    )
    compared_pairs = _verify_pairs(pairs, texts, config)

    unresolved_docs = filter_by_ids(texts, _find_unresolved_docs(compared_pairs))
    doc_shingles = with_text_columns(
        unresolved_docs, config.sets, "shingles array<long>"
    ).drop("text")
    prefixes = materialize(
        crowded_buckets.build_prefix_index(materialize(doc_shingles), config.percent)
    )
    top_pairs = crowded_buckets.top_candidate_pairs(prefixes, config.percent)
    roots = union_find(
        _select_edges(compared_pairs).union(
            _select_edges(_verify_pairs(top_pairs, texts, config))
        )
    )

    component_prefixes = _with_component(prefixes, roots)
    remaining_pairs = crowded_buckets.remaining_candidate_pairs(
        component_prefixes, config.percent
    )
    return union_find(
        roots.union(_select_edges(_verify_pairs(remaining_pairs, texts, config)))
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and only that document is marked
    ``kept``. Texts are split on ASCII whitespace, with ASCII letters lowercased. A text shorter
    than a shingle counts as one shingle. Rows with a null id or a null or blank text are never
    matched and always kept. Duplicate rows get identical results. Different texts should not share
    an id, or their groups will be conflated.
    """
    docs = docs.select("doc_id", "text")
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(
        with_text_columns(docs, config.sketches, sketch_schema).drop("text")
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    unique_sketches = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets"))
    )
    groups = _with_component(
        unique_sketches, _find_component_roots(docs, unique_sketches, config)
    )
    component_id = F.when(is_matchable, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return sketches.join(
        groups.select("digest", "component_id"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
