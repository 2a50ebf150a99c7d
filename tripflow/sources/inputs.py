"""Standard input tables, each stored as a Parquet file or directory under one data directory.

The ingestion output directory can also serve as a data directory for the document tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.centers import Centers
from tripflow.operators.clusters import collect_centers
from tripflow.operators.documents import flatten_points
from tripflow.sources.files import FileSystemDirectory
from tripflow.sources.json_files import ObjectFolder
from tripflow.sources.stores import TripStores
from tripflow.sources.topics import FileSource

TABLES = {
    # Raw records consumed from the two topics, including redeliveries and malformed values.
    "ride_requests": schemas.RECORD,
    "ride_results": schemas.RECORD,
    # Lines of the request files used to seed the system.
    "request_lines": schemas.REQUEST_LINE,
    # Ingested documents: the warehouse table, the search index and the JSON archive uploads.
    "rides": schemas.struct(schemas.RIDE_ID, schemas.DOCUMENT),
    "ride_index": schemas.struct(schemas.RECORD_ID, schemas.DOCUMENT),
    "ride_archive": schemas.UPLOAD,
    # Amounts posted by an external job, with multiple rows per hour, cluster and comfort class.
    "revenue_postings": schemas.POSTING,
    # Current cluster centers, and each consumer group's committed offsets on the request topic.
    "cluster_centers": schemas.CENTER,
    "consumer_offsets": schemas.COMMITTED_OFFSET,
    # Exclusive end offset per partition for each batch consumed from the result topic.
    "result_batches": schemas.BATCH_END,
    # Responses from an external search index for each attempt to index a record's document.
    "index_responses": schemas.INDEX_RESPONSE,
}
# An ingested ride's ID packs its topic partition and offset, with this many bits for the offset.
_OFFSET_BITS = 42


def _read_store_if_exists(
    spark: SparkSession, root: str, table_name: str
) -> DataFrame | None:
    """Read a table from its backing store under ``root``, or return None if there is none."""
    stores = TripStores.under(spark, root)
    if table_name == "ride_index" and stores.index.exists():
        return stores.index.read()
    if table_name == "ride_archive" and stores.archive.exists():
        return ObjectFolder(spark, stores.archive.path, lines=True).read()
    if table_name == "rides" and stores.warehouse.exists():
        base_id = F.shiftleft(F.col("msg_partition").cast("long"), _OFFSET_BITS)
        return stores.warehouse.read().withColumn(
            "ride_id", base_id + F.col("msg_offset")
        )
    return None


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether ``data_dir`` contains the given table from ``TABLES``."""
    has_parquet = FileSystemDirectory(spark, data_dir).exists(f"{table_name}.parquet")
    return has_parquet or _read_store_if_exists(spark, data_dir, table_name) is not None


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    if not FileSystemDirectory(spark, data_dir).exists(f"{table_name}.parquet"):
        if (store_df := _read_store_if_exists(spark, data_dir, table_name)) is not None:
            return store_df.select(TABLES[table_name].names)
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def repartition_if_single_file(
    df: DataFrame, data_dir: str, table_name: str
) -> DataFrame:
    """Repartition across all cores if the table is a single file with too few input splits."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_splits = FileSystemDirectory(spark, data_dir).parquet_splits(
        f"{table_name}.parquet"
    )
    return (
        df.repartition(parallelism)
        if num_splits and 2 * num_splits <= parallelism
        else df
    )


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning if needed, for CPU-heavy work before the first shuffle.

    This only improves parallelism; it does not affect results or the output file layout.
    """
    return repartition_if_single_file(
        read_table(spark, data_dir, table_name), data_dir, table_name
    )


@dataclass(frozen=True)
class TableSource:
    """A batch and streaming source that reads one of ``TABLES`` in place."""

    spark: SparkSession
    data_dir: str
    name: str

    def read(self) -> DataFrame:
        return read_table_repartitioned(self.spark, self.data_dir, self.name)

    def stream(self, max_per_trigger: int | None = None) -> DataFrame:
        source = FileSource(
            self.spark, f"{self.data_dir}/{self.name}.parquet", TABLES[self.name]
        )
        return repartition_if_single_file(
            source.stream(max_per_trigger), self.data_dir, self.name
        )


def read_trips(
    spark: SparkSession, data_dir: str, table_name: str = "rides"
) -> DataFrame:
    """Read a document table (the warehouse by default), flattening locations into four columns."""
    return flatten_points(read_table(spark, data_dir, table_name))


def read_centers(spark: SparkSession, data_dir: str) -> Centers:
    """Read the current cluster centers."""
    return collect_centers(read_table(spark, data_dir, "cluster_centers"))
