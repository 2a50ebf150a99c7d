"""Warehouse table maintenance: merging, deduplication, reconciliation and fare audits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import fares
from tripflow.functions.geo import haversine_km
from tripflow.functions.numbers import money_sum
from tripflow.operators import pricing, reconciliation
from tripflow.operators.decoding import (
    archived_trips,
    decode_uploads,
    is_valid,
    malformed_body,
)
from tripflow.operators.documents import document_columns, flatten_points
from tripflow.operators.recency import recent_trips
from tripflow.plans.archive import copy_rides, unreadable_uploads
from tripflow.schemas import COORDINATES, TRIP_COLUMNS
from tripflow.sources.inputs import read_table_repartitioned, read_table, read_trips
from tripflow.sources.stores import warehouse_table
from tripflow.sources.tables import AppendTable, VersionedTable
from tripflow.workspace import fan_out, materialize, resolve_output_dir

# The proposed tariff matches the current one, but treats "high" as an alias of "hight".
PROPOSED_MULTIPLIERS = {"medium": 1.5, "hight": 2.0, "high": 2.0}


def _rides_table(spark: SparkSession, root: str) -> VersionedTable:
    return warehouse_table(spark, f"{root}/rides")


def merge_archive(
    uploads: DataFrame, warehouse: VersionedTable, unreadable: AppendTable
) -> None:
    """Insert each distinct archived document missing from the warehouse with a new ``ride_id``.

    Only the date partitions covered by the uploads are compared. No existing file is rewritten.
    """

    def insert_missing(decoded_df: DataFrame) -> None:
        archived_df = flatten_points(decoded_df.filter(is_valid()))
        existing_df = flatten_points(warehouse.read(warehouse.parts_of(archived_df)))
        max_ride_id = warehouse.read().select(F.max("ride_id")).first()[0] or 0
        missing_df = reconciliation.find_missing_documents(
            archived_df, existing_df, max_ride_id
        )
        warehouse.append(
            missing_df.select("ride_id", *document_columns(F.col("agent_timestamp")))
        )

    fan_out(
        decode_uploads(uploads).withColumn("body", malformed_body()),
        insert_missing,
        lambda decoded_df: unreadable.append_new(decoded_df.filter(~is_valid())),
    )


def deduplicate_rides(rides: DataFrame, target_table: VersionedTable) -> DataFrame:
    """Write deduplicated ``rides`` and return the number of copies of each retained ride.

    Pass ``target_table.read()`` as ``rides`` to deduplicate a table in place.
    """
    report_columns = [
        "ride_id",
        "agent_timestamp",
        "copies",
        "last_stamp",
        "excess_eur",
    ]
    report_df, _ = fan_out(
        reconciliation.deduplicate_trips(flatten_points(rides)),
        lambda trips_df: materialize(trips_df.select(report_columns)),
        target_table.replace_all,
    )
    return report_df


def backfill_fares(rides: DataFrame, target_table: VersionedTable) -> DataFrame:
    """Backfill missing distances and fares, overwrite whole days, and return the filled rows.

    Pass ``target_table.read(days)`` as ``rides`` to backfill those date partitions in place.
    """
    trips_df = pricing.fill_fares(flatten_points(rides))
    target_table.replace_parts(trips_df)
    filled_df = trips_df.filter(F.col("distance_filled") | F.col("cost_filled"))
    return filled_df.select(
        "ride_id", "distance_km", "travel_cost", "distance_filled", "cost_filled"
    )


def warehouse_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rides into a warehouse table partitioned by day and return its contents."""
    warehouse = _rides_table(spark, resolve_output_dir(spark, output_dir))
    copy_rides(read_table(spark, data_dir, "rides"), warehouse)
    return flatten_points(warehouse.read()).select(
        "ride_id", "trip_date", *TRIP_COLUMNS
    )


def warehouse_merge_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the archive into the warehouse table and report daily row counts before and after.

    This restores trips that reached the archive but not the warehouse. The stores share no key,
    so documents are matched to existing rides on all fields.
    """
    root = resolve_output_dir(spark, output_dir)
    warehouse = _rides_table(spark, root)
    if not warehouse.exists():
        copy_rides(read_table(spark, data_dir, "rides"), warehouse)
    before_df = warehouse.read()
    version_before = warehouse.snapshot().version
    uploads = read_table_repartitioned(spark, data_dir, "ride_archive")
    merge_archive(uploads, warehouse, unreadable_uploads(spark, root))
    inserted_df = warehouse.read(after_version=version_before).withColumn(
        "inserted", F.lit(True)
    )
    return (
        before_df.unionByName(inserted_df, allowMissingColumns=True)
        .groupBy("trip_date")
        .agg(
            (F.count("*") - F.count("inserted")).alias("rows_before"),
            F.count("inserted").alias("inserted"),
            F.count("*").alias("rows_after"),
            money_sum("travel_cost").alias("revenue_eur"),
        )
    )


def warehouse_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicate trips caused by retries and report the overstated revenue.

    A retry gets a new ID and timestamp, so rides that match on all other fields are treated as
    duplicates, and the earliest is kept.
    """
    target_table = _rides_table(spark, resolve_output_dir(spark, output_dir))
    return deduplicate_rides(read_table(spark, data_dir, "rides"), target_table)


def fare_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing distances and fares in the warehouse table and return the updated rides.

    Existing amounts were already charged, so they are kept even if wrong; see ``fare_audit``.
    """
    target_table = _rides_table(spark, resolve_output_dir(spark, output_dir))
    return backfill_fares(read_table(spark, data_dir, "rides"), target_table)


def archive_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that are missing, duplicated or modified between archive and warehouse.

    Only the time range covered by both stores is compared. A modified document appears twice:
    once for the archive version and once for the warehouse version.
    """
    archived_df = archived_trips(
        read_table_repartitioned(spark, data_dir, "ride_archive")
    )
    materialized_df = materialize(archived_df.select("upload_id", *TRIP_COLUMNS))
    mismatches_df = reconciliation.mismatched_documents(
        materialized_df, read_trips(spark, data_dir)
    )
    count_columns = ["archive_copies", "warehouse_copies"]
    return mismatches_df.select(
        "upload_id", "ride_id", "agent_timestamp", "travel_cost", *count_columns
    )


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in each store and its lag behind the archive.

    Use this to diagnose an empty daily report: that report takes its date from the archive, so
    it returns no rows when the revenue table is stale.
    """
    archived_df = recent_trips(read_table(spark, data_dir, "ride_archive"))
    timestamps_by_store = {
        "ride_archive": archived_df.select("agent_timestamp"),
        "ride_index": read_table(spark, data_dir, "ride_index").select(
            "agent_timestamp"
        ),
        "rides": read_table(spark, data_dir, "rides").select("agent_timestamp"),
        "revenue_postings": read_table(spark, data_dir, "revenue_postings").select(
            "window_start"
        ),
    }
    return reconciliation.compare_freshness(timestamps_by_store, leader="ride_archive")


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rides whose distance or fare does not match the tariff.

    Differences of up to 0.01 are tolerated as rounding. Rides with a missing price or missing
    coordinates cannot be checked.
    """
    return pricing.audit_fares(read_trips(spark, data_dir)).select(
        "ride_id",
        "distance_km",
        "travel_cost",
        "expected_km",
        "expected_cost",
        "distance_wrong",
        "cost_wrong",
    )


def reprice_history(
    spark: SparkSession,
    data_dir: str,
    multipliers: Mapping[str, float] = PROPOSED_MULTIPLIERS,
) -> DataFrame:
    """Compare actual daily revenue with revenue under alternative comfort multipliers.

    Use this to estimate the impact of a tariff change. Label matching here ignores case and
    surrounding spaces, and ``changed`` counts fares that differ by more than half a cent.
    """
    return pricing.compare_tariff(read_trips(spark, data_dir), multipliers)


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded great-circle distance between client and driver for each stored ride."""
    distance = haversine_km(*COORDINATES).alias("distance_km")
    return read_trips(spark, data_dir).select("ride_id", distance)


def comfort_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tariff multiplier for each stored ride's comfort label."""
    multiplier = fares.comfort_multiplier("confort").alias("multiplier")
    return read_table(spark, data_dir, "rides").select("ride_id", "confort", multiplier)
