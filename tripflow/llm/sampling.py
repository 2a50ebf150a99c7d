"""Draw size-limited samples of labelled documents for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import lookup
from tripflow.workspace import collect_bounded

MAX_CLASSES = 1_000


def balanced_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled texts, evenly from each class until it is exhausted.

    ``labels`` must contain ``doc_id`` and the ``label_col`` column. Rows with a null in either, or
    with no matching document, are dropped, and the rest are deduplicated. The result has ``text``,
    ``label``, ``class_rows`` (the class size before sampling) and ``draw``, a random sort key that
    is independent of partitioning. When sorted by ``draw``, every prefix is also balanced.
    """
    labels = (
        labels.select("doc_id", F.col(label_col).alias("label")).dropna().distinct()
    )
    class_sizes = dict(
        collect_bounded(labels.groupBy("label").count(), "classes", MAX_CLASSES)
    )
    class_rows = lookup(class_sizes, "label").cast("long")
    # Approximate rank of the row in a random permutation of its class.
    random_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * class_rows
    sampled_labels = (
        labels.withColumns({"class_rows": class_rows, "draw": random_rank})
        .filter(F.col("draw") <= 2 * max_rows + 100)
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label", "class_rows")
        .agg(F.max("text").alias("text"))
    )


def collect_examples(sample: DataFrame, *columns: str) -> pa.Table:
    """Collect ``label`` and ``columns`` to the driver, sorted by ``draw``, and add ``weight``.

    The weights have mean 1 and restore the class distribution from before balancing.
    """
    examples = sample.select("draw", "label", "class_rows", *columns).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    _, class_ids, counts = np.unique(
        examples["label"], return_inverse=True, return_counts=True
    )
    weights = examples["class_rows"].to_numpy() / counts[class_ids]
    return examples.append_column(
        "weight", [weights * len(weights) / max(weights.sum(), 1)]
    )
