"""Read the corpus tables, each stored as a Parquet file or directory in one data directory.

- ``documents``: ``doc_id``, ``text``, ``lang`` and any additional columns
- ``labels``: ``doc_id`` and ``quality`` (0 or 1) for a subset of the documents
- ``benchmark``: ``item_id`` and ``text`` of test items that must be excluded from training data
- ``pages``: ``page_id``, ``url`` and ``html``
"""

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.inputs import repartition_if_single_file


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table without repartitioning it."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single, poorly splittable file across all cores."""
    return repartition_if_single_file(
        read_table(spark, data_dir, "documents"), data_dir, "documents"
    )
