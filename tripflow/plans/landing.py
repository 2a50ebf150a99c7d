"""Landing jobs that write priced messages as documents to the index, archive and warehouse."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.decoding import (
    decode_results,
    deduplicate_records,
    is_valid,
    rejected_bytes,
    rejected_records,
    result_trips,
)
from tripflow.operators.documents import document_columns, flatten_points
from tripflow.schemas import RECORD_KEY, TRIP_COLUMNS
from tripflow.sources.inputs import read_table
from tripflow.sources.stores import TripStores
from tripflow.sources.tables import FOLLOWED_UP_TO, AppendTable, VersionedTable
from tripflow.workspace import fan_out, materialize, resolve_output_dir

TimestampProvider = Callable[[], Column]
# Forwards the rows added to the index since the previous call to an external sink.
DownstreamCallback = Callable[[VersionedTable], None]


def clock_stamp() -> Column:
    """Return the processing time as a literal, so that retried tasks use the same timestamp."""
    return F.lit(datetime.now(UTC))


def message_stamp() -> Column:
    """Return the record's own timestamp, as required for backfills and replays."""
    return F.col("msg_time")


def landing_outcomes(decoded: DataFrame, stamp: TimestampProvider) -> DataFrame:
    """Build a document for each decoded record, keeping the raw bytes only for rejected records."""
    document = document_columns(stamp())
    return decoded.select(
        *RECORD_KEY, "msg_time", "status", rejected_bytes(), *document
    )


def result_outcomes(results: DataFrame, stamp: TimestampProvider) -> DataFrame:
    """Deduplicate and decode the result topic, and return its ``landing_outcomes``."""
    return landing_outcomes(decode_results(deduplicate_records(results)), stamp)


def _sync_stores_from_index(stores: TripStores, is_recovery: bool) -> None:
    synced_version = stores.warehouse.position_in(stores.index)
    index_version = stores.index.snapshot().version
    if index_version == synced_version:
        return

    def get_rows_to_write(store: AppendTable, df: DataFrame) -> DataFrame:
        return store.missing(df) if is_recovery else df

    new_documents = stores.index.read(after_version=synced_version)
    staged = stores.warehouse.stage(get_rows_to_write(stores.warehouse, new_documents))
    partitioned_documents = stores.warehouse.read_draft(staged)
    stores.archive.append(
        get_rows_to_write(stores.archive, partitioned_documents), regroup=is_recovery
    )
    stores.warehouse.publish(staged, notes={FOLLOWED_UP_TO: index_version})
    stores.index.compact()
    stores.warehouse.compact(settled_only=True)


def store_documents(
    documents: DataFrame, stores: TripStores, follower: DownstreamCallback | None = None
) -> None:
    """Append new documents to all three stores, and recover any interrupted landing.

    The index is written first and determines which documents are new. The ``follower`` callback and
    the other stores then read incrementally from the index, so timestamps stay consistent even if a
    retry has a new processing time. The warehouse is published last, in a commit that also records
    the index version to which it and the archive are synced. An exception from ``follower``
    propagates only after that commit, so it cannot block writes to either store.
    """
    is_recovery = stores.index.snapshot().version > stores.warehouse.position_in(
        stores.index
    )
    stores.index.append_new(documents)
    try:
        if follower:
            follower(stores.index)
    finally:
        _sync_stores_from_index(stores, is_recovery)


def run_landing(
    results: DataFrame,
    stores: TripStores,
    stamp: TimestampProvider = clock_stamp,
    follower: DownstreamCallback | None = None,
) -> None:
    """Land every well-formed priced message once, and quarantine the malformed ones."""
    fan_out(
        result_outcomes(results, stamp),
        lambda outcomes: store_documents(outcomes.filter(is_valid()), stores, follower),
        lambda outcomes: stores.quarantine.append_new(rejected_records(outcomes)),
    )


def upsert_index(
    results: DataFrame,
    index: VersionedTable,
    quarantine: AppendTable,
    stamp: TimestampProvider = clock_stamp,
) -> DataFrame:
    """Upsert valid documents into the index and return their keys; quarantine rejected records."""
    keys, *_ = fan_out(
        result_outcomes(results, stamp),
        lambda outcomes: materialize(outcomes.filter(is_valid()).select(RECORD_KEY)),
        lambda outcomes: index.upsert(outcomes.filter(is_valid())),
        lambda outcomes: quarantine.append_new(rejected_records(outcomes)),
    )
    return keys


def flatten_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flattened trip for each well-formed priced message, without writing to any store."""
    trips = result_trips(
        deduplicate_records(read_table(spark, data_dir, "ride_results"))
    )
    return trips.withColumn("agent_timestamp", message_stamp()).select(
        *RECORD_KEY, *TRIP_COLUMNS
    )


def land_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the result topic in all three stores, and return the warehouse contents.

    The index serves the dashboard, the archive is long-term storage, and the warehouse is for
    analytics. Fares are copied, never recomputed. Documents use their record's timestamp.
    """
    stores = TripStores.under(spark, resolve_output_dir(spark, output_dir))
    run_landing(read_table(spark, data_dir, "ride_results"), stores, message_stamp)
    return flatten_points(stores.warehouse.read()).select(
        *RECORD_KEY, *TRIP_COLUMNS, "trip_date"
    )


def index_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the result topic into the existing index, and return it with each key's change type.

    A document is ``inserted``, fully ``replaced`` or ``kept``. Its key is the record's partition
    and offset, so redelivery cannot create a duplicate trip. Malformed records replace nothing.
    """
    stores = TripStores.under(spark, resolve_output_dir(spark, output_dir))
    if not stores.index.exists():
        stores.index.append(read_table(spark, data_dir, "ride_index"))
    results = read_table(spark, data_dir, "ride_results")
    existing_keys = stores.index.read().select(
        *RECORD_KEY, F.lit(True).alias("was_indexed")
    )
    upserted_keys = upsert_index(
        results, stores.index, stores.quarantine, message_stamp
    )
    change_kind = (
        F.when(F.isnull("was_sent"), "kept")
        .when(F.isnull("was_indexed"), "inserted")
        .otherwise("replaced")
    )
    return (
        flatten_points(stores.index.read())
        .join(upserted_keys.withColumn("was_sent", F.lit(True)), RECORD_KEY, "left")
        .join(existing_keys, RECORD_KEY, "left")
        .select(*RECORD_KEY, change_kind.alias("change_kind"), *TRIP_COLUMNS)
    )
