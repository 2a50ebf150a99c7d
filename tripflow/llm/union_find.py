"""Connected components of linked documents: run union-find per task, then merge the forests."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.components import component_roots
from tripflow.workspace import materialize

LINKS_PER_TASK = 500_000


def _build_spanning_forest(links: pa.Table) -> pa.Table:
    parents = {}

    def find(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for edge in zip(links["doc_id"].to_pylist(), links["root"].to_pylist()):
        low, high = sorted(map(find, edge))
        if low != high:
            parents[high] = low
    nodes = list(parents)
    schema = links.select(["doc_id", "root"]).schema
    return pa.table([nodes, [find(node) for node in nodes]], schema=schema)


def union_find(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return the ``root`` (lowest id in the connected component) of each non-root ``doc_id``.

    ``links`` has two columns of non-null ids, and is read twice. It is hash-partitioned evenly
    regardless of graph structure, and each task reduces its partition to one link per document.
    """
    links = links.toDF("doc_id", "root")
    num_tasks = max(math.ceil(links.count() / links_per_task), 1)
    partitioned = links.withColumn(
        "task", F.pmod(F.xxhash64("doc_id", "root"), F.lit(num_tasks))
    )
    forests = materialize(
        partitioned.groupBy("task").applyInArrow(_build_spanning_forest, links.schema)
    )
    return (
        forests if num_tasks == 1 else component_roots(forests).toDF("doc_id", "root")
    )
