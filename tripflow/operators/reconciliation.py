"""Reconcile data stores to detect missing trips, duplicates and stale data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import finite_or_null
from tripflow.functions.times import utc_day
from tripflow.operators.decoding import decode_uploads, is_valid
from tripflow.operators.ordering import with_sequential_id
from tripflow.operators.skew import with_group_totals
from tripflow.schemas import LONG, TRIP_COLUMNS
from tripflow.workspace import materialize

_CONTENT_COLUMNS = tuple(name for name in TRIP_COLUMNS if name != "agent_timestamp")


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips that differ only in ``ride_id`` and timestamp, keeping the earliest.

    Adds ``copies``, ``last_stamp`` and ``excess_eur`` (revenue overcounted due to duplicates).
    """
    record = F.struct(
        "agent_timestamp", "ride_id", "client_location", "driver_location"
    )
    # This is a sort-based aggregate. With a coordinate first, one column resolves most comparisons.
    groups = trips.groupBy(*reversed(_CONTENT_COLUMNS)).agg(
        F.min(record).alias("first"),
        F.count("*").alias("copies"),
        F.max("agent_timestamp").alias("last_stamp"),
    )
    excess = finite_or_null("travel_cost") * (F.col("copies") - 1)
    return groups.select(
        "first.*", *_CONTENT_COLUMNS, "copies", "last_stamp", excess.alias("excess_eur")
    )


def _within_period_of(trips: DataFrame) -> Column:
    """Build a pushdown-friendly predicate for timestamps within the time range of ``trips``."""
    timestamp = F.col("agent_timestamp")
    bounds = trips.select(
        F.unix_micros(F.min(timestamp)), F.unix_micros(F.max(timestamp))
    ).first()
    return timestamp.between(
        *(F.timestamp_micros(F.lit(bound).cast(LONG)) for bound in bounds)
    )


def count_copies(archive_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return each distinct document's row count and minimum ID in the archive and the warehouse.

    Aggregating a union replaces a full outer join on all columns. It is also null-safe and
    combines duplicates before the shuffle.
    """
    combined = archive_df.select("upload_id", *TRIP_COLUMNS).unionByName(
        warehouse_df.select("ride_id", *TRIP_COLUMNS), allowMissingColumns=True
    )
    return combined.groupBy(*TRIP_COLUMNS).agg(
        F.min("upload_id").alias("upload_id"),
        F.min("ride_id").alias("ride_id"),
        F.count("upload_id").alias("archive_copies"),
        F.count("ride_id").alias("warehouse_copies"),
    )


def mismatched_documents(archive_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return documents whose row counts differ within the time range both stores cover."""
    in_overlap = _within_period_of(archive_df) & _within_period_of(warehouse_df)
    counts = count_copies(
        archive_df.filter(in_overlap), warehouse_df.filter(in_overlap)
    )
    return counts.filter(F.col("archive_copies") != F.col("warehouse_copies"))


def find_missing_documents(
    archive_df: DataFrame, warehouse_df: DataFrame, last_id: int
) -> DataFrame:
    """Return distinct archived trips missing from the warehouse, with IDs after ``last_id``."""
    missing = count_copies(archive_df, warehouse_df).filter(
        F.col("warehouse_copies") == 0
    )
    numbered = with_sequential_id(missing.select(*TRIP_COLUMNS), "number")
    return numbered.select((F.col("number") + last_id).alias("ride_id"), *TRIP_COLUMNS)


def overwritten_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads overwritten under the same name, flagging whether their body still exists."""
    digests = materialize(
        decode_uploads(uploads).select(
            "upload_id",
            "object_name",
            "uploaded_at",
            F.unhex(F.sha2("body", 256)).alias("digest"),
            F.when(is_valid(), finite_or_null("travel_cost")).alias("travel_cost"),
        )
    )
    latest_agg = {"survivor": (F.max, F.struct("uploaded_at", "upload_id"))}
    versions = materialize(
        with_group_totals(digests, "object_name", latest_agg, spread_by="upload_id")
    )
    is_latest = F.col("upload_id") == F.col("survivor.upload_id")
    retained_agg = {"copy_survives": (F.max, is_latest)}
    flagged = with_group_totals(versions, "digest", retained_agg, spread_by="upload_id")
    return flagged.filter(~is_latest).select(
        "upload_id",
        "object_name",
        F.col("survivor.upload_id").alias("survivor_id"),
        "copy_survives",
        "travel_cost",
    )


def compare_freshness(
    timestamps_by_store: Mapping[str, DataFrame], leader: str
) -> DataFrame:
    """Compare each store's latest day with ``leader``'s, given single-column timestamp tables."""

    def summarize_latest_day(store_name: str) -> DataFrame:
        daily_stats = (
            timestamps_by_store[store_name]
            .toDF("time")
            .filter(F.col("time").isNotNull())
            .groupBy(utc_day("time").alias("day"))
            .agg(F.max("time").alias("time"), F.count("*").alias("rows"))
        )
        return daily_stats.agg(
            F.lit(store_name).alias("store_name"),
            F.max("time").alias("latest_time"),
            F.max("day").alias("latest_day"),
            F.coalesce(F.max_by("rows", "day"), F.lit(0)).alias("latest_day_rows"),
        )

    stores = materialize(
        reduce(DataFrame.union, map(summarize_latest_day, timestamps_by_store))
    )
    leader_day = (
        stores.filter(F.col("store_name") == leader).select("latest_day").scalar()
    )
    return stores.withColumn("days_behind", F.date_diff(leader_day, "latest_day"))
