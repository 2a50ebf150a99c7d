"""Output table definitions: the schema, key and partitioning of each table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripflow import schemas
from tripflow.schemas import DOCUMENT, DOUBLE, LONG, RECORD_ID, TEXT, TIME, struct
from tripflow.sources.layouts import (
    JsonLinesLayout,
    ParquetLayout,
    by_day,
    sort_by_time,
    record_layout,
)
from tripflow.sources.tables import AppendTable, VersionedTable

PARTITION_BY_TRIP_DATE = by_day("agent_timestamp")
PARTITION_BY_WINDOW_DATE = by_day("window_start", "window_date")
HOURLY_LAYOUT = ParquetLayout(
    schemas.HOURLY_REVENUE, schemas.REVENUE_KEY, PARTITION_BY_WINDOW_DATE
)


def record_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected topic records, with the reason and raw payload."""
    return AppendTable(spark, path, record_layout(schemas.RECORD, reason=TEXT))


def recovered_records_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of keys for quarantined records that were repaired and published."""
    return AppendTable(spark, path, record_layout())


def line_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of request file lines that could not be priced, with the reason."""
    schema = struct(
        record_id=TEXT, file_name=TEXT, copies=LONG, reason=TEXT, line_text=TEXT
    )
    return AppendTable(spark, path, ParquetLayout(schema, ["record_id"]))


def upload_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of unparseable archive objects, with their names and bodies."""
    layout = ParquetLayout(
        schemas.UPLOAD, ["upload_id"], by_day("uploaded_at", "upload_date")
    )
    return AppendTable(spark, path, layout)


def loaded_requests(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of priced requests loaded from files, keyed by source line hash."""
    schema = struct(
        record_id=TEXT,
        copies=LONG,
        confort=TEXT,
        distance_km=DOUBLE,
        travel_cost=DOUBLE,
        message=TEXT,
    )
    return AppendTable(spark, path, ParquetLayout(schema, ["record_id"]))


def committed_offsets_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of committed offsets per consumer group and partition."""
    layout = ParquetLayout(schemas.COMMITTED_OFFSET, ["group_name", "msg_partition"])
    return VersionedTable(spark, path, layout)


def index_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the index table, with one document per topic record, upserted by record key."""
    return VersionedTable(spark, path, record_layout(DOCUMENT))


def json_archive(
    spark: SparkSession, path: str, ids: StructType = schemas.RIDE_ID
) -> AppendTable:
    """Return the JSON Lines document archive, partitioned by day and keyed by ``ids``."""
    return AppendTable(
        spark,
        path,
        JsonLinesLayout(struct(ids, DOCUMENT), ids.names, PARTITION_BY_TRIP_DATE),
    )


def compacted_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Return the archive compacted into daily JSON Lines partitions, keyed by upload ID."""
    schema = struct(schemas.UPLOAD_ID, DOCUMENT, object_name=TEXT, uploaded_at=TIME)
    return VersionedTable(
        spark, path, JsonLinesLayout(schema, ["upload_id"], PARTITION_BY_TRIP_DATE)
    )


def warehouse_table(
    spark: SparkSession, path: str, ids: StructType = schemas.RIDE_ID
) -> VersionedTable:
    """Return the Parquet document table, partitioned by day and keyed by ``ids``."""
    layout = ParquetLayout(
        struct(ids, DOCUMENT),
        ids.names,
        PARTITION_BY_TRIP_DATE,
        sort_by_time("agent_timestamp"),
    )
    return VersionedTable(spark, path, layout)


def revenue_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the date-partitioned table of trips and revenue by hour, cluster and comfort class."""
    return VersionedTable(spark, path, HOURLY_LAYOUT)


def centers_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of cluster centers."""
    return VersionedTable(spark, path, ParquetLayout(schemas.CENTER, ["cluster_id"]))


# Versioned tables exposed to downstream consumers, keyed by CLI name.
VERSIONED_TABLE_FACTORIES = {
    "index": index_table,
    "warehouse": partial(warehouse_table, ids=RECORD_ID),
    "uploads": partial(warehouse_table, ids=schemas.UPLOAD_ID),
    "rides": warehouse_table,
    "revenue": revenue_table,
}


@dataclass(frozen=True)
class TripStores:
    """The three sinks that receive every valid trip, and the quarantine for rejected records."""

    index: VersionedTable
    archive: AppendTable
    warehouse: VersionedTable
    quarantine: AppendTable

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, archive_path: str | None = None
    ) -> "TripStores":
        """Open the four tables under ``root``, optionally overriding the archive location."""
        return cls(
            index=index_table(spark, f"{root}/index"),
            archive=json_archive(spark, archive_path or f"{root}/archive", RECORD_ID),
            warehouse=warehouse_table(spark, f"{root}/warehouse", RECORD_ID),
            quarantine=record_quarantine_table(spark, f"{root}/rejected_results"),
        )
