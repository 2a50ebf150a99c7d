"""Streaming ingestion pipeline from ride requests to the trip stores.

Each micro-batch runs the same code as the corresponding batch job. Writes are idempotent, so
redelivered records and retried batches add no duplicates, and the jobs need no streaming state.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.numbers import money_sum
from tripflow.functions.times import parse_timestamp, utc_day
from tripflow.operators.decoding import is_valid, published_trips
from tripflow.operators.documents import flatten_points
from tripflow.operators.maps import dashboard_panels
from tripflow.operators.topic_health import content_id
from tripflow.plans.archive import load_uploads, unreadable_uploads
from tripflow.plans.landing import (
    DownstreamCallback,
    TimestampProvider,
    clock_stamp,
    message_stamp,
    result_outcomes,
    run_landing,
)
from tripflow.plans.pricing import (
    bootstrap_offsets,
    price_and_commit,
    pricing_outputs,
    read_committed_offsets,
    run_pricing,
)
from tripflow.plans.search_delivery import IndexDelivery, delivery_receipts
from tripflow.schemas import (
    LONG,
    RECORD,
    RECORD_KEY,
    TEXT,
    TRIP_COLUMNS,
    UPLOAD_ID,
    struct,
)
from tripflow.sources.files import FileSystemDirectory
from tripflow.sources.inputs import TableSource, read_table_repartitioned, read_table
from tripflow.sources.layouts import ParquetLayout, by_day, sort_by_time
from tripflow.sources.recorded_index import RecordedIndex
from tripflow.sources.stores import TripStores, warehouse_table
from tripflow.sources.tables import AppendTable, VersionedTable
from tripflow.sources.topics import ConsumerBacklog, StreamSource, Topic
from tripflow.streaming.replay import replay, replay_topic
from tripflow.streaming.runner import AVAILABLE_NOW, Schedule, start_foreach_batch
from tripflow.workspace import cached, resolve_output_dir, get_shared_dir

logger = logging.getLogger(__name__)

_UNIQUE_MESSAGES = ParquetLayout(
    struct(RECORD, content_id=TEXT),
    key=["msg_time", "content_id"],
    split=by_day("msg_time", "msg_date"),
    order=sort_by_time("msg_time"),
)


def start_pricing(
    requests: StreamSource,
    checkpoint: str,
    results: Topic,
    quarantine: AppendTable,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Price requests as they arrive and publish each one once."""
    return start_foreach_batch(
        requests,
        lambda batch_df: run_pricing(batch_df, results, quarantine),
        checkpoint,
        schedule,
    )


def start_group_pricing(
    requests: StreamSource,
    checkpoint: str,
    results: Topic,
    quarantine: AppendTable,
    schedule: Schedule = AVAILABLE_NOW,
    *,
    group: str,
    offsets: VersionedTable,
) -> StreamingQuery:
    """Start pricing from a consumer group's committed offsets, committing after each batch."""
    backlog = ConsumerBacklog(requests, read_committed_offsets(offsets, group))

    def price_batch(batch_df: DataFrame) -> None:
        price_and_commit(batch_df, group, offsets, results, quarantine)

    return start_foreach_batch(backlog, price_batch, checkpoint, schedule)


def _suppress_failures(follower: DownstreamCallback) -> DownstreamCallback:
    def wrapper(index: VersionedTable) -> None:
        try:
            follower(index)
        except Exception:
            logger.exception(
                "documents were landed but not passed on; the next batch tries again"
            )

    return wrapper


def start_landing(
    results: StreamSource,
    checkpoint: str,
    stores: TripStores,
    stamp: TimestampProvider = clock_stamp,
    schedule: Schedule = AVAILABLE_NOW,
    follower: DownstreamCallback | None = None,
) -> StreamingQuery:
    """Write priced messages to the stores as they arrive.

    A failed write stops the query and is recovered on restart. A failure in the ``follower``
    callback does not stop the query; the callback catches up on the next batch or restart.
    """
    if follower:
        follower = _suppress_failures(follower)
        follower(stores.index)
    write_batch = partial(run_landing, stores=stores, stamp=stamp, follower=follower)
    return start_foreach_batch(results, write_batch, checkpoint, schedule)


def start_streaming_pipeline(
    requests: StreamSource,
    checkpoint: str,
    results: Topic,
    quarantine: AppendTable,
    stores: TripStores,
    stamp: TimestampProvider = clock_stamp,
    schedule: Schedule = AVAILABLE_NOW,
    follower: DownstreamCallback | None = None,
    start: Callable[..., StreamingQuery] = start_pricing,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start pricing and landing queries with separate checkpoints, linked only by ``results``.

    With an available-now trigger, landing starts after pricing terminates so that it reads all
    results. ``start`` is the function that starts the pricing query.
    """
    pricing_query = start(
        requests, f"{checkpoint}/pricing", results, quarantine, schedule
    )
    if not schedule.every:
        pricing_query.awaitTermination()
    results.prepare()
    landing_query = start_landing(
        results, f"{checkpoint}/landing", stores, stamp, schedule, follower
    )
    return pricing_query, landing_query


def deduplicated_messages_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of deduplicated messages, keyed by message timestamp and content hash.

    The directory can be read as a topic, so it can serve as the request source for pricing.
    """
    return AppendTable(spark, path, _UNIQUE_MESSAGES)


def start_deduplication(
    records: StreamSource,
    checkpoint: str,
    log: AppendTable,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append messages to ``log``, dropping producer retries (same payload and timestamp)."""

    def deduplicate_batch(batch_df: DataFrame) -> None:
        unique_df = batch_df.filter(F.col("msg_value").isNotNull()).dropDuplicates(
            ["msg_time", "msg_value"]
        )
        with cached(unique_df.withColumn("content_id", content_id())) as messages_df:
            log.append_new(messages_df)

    return start_foreach_batch(records, deduplicate_batch, checkpoint, schedule)


def start_archive_loading(
    uploads: StreamSource,
    checkpoint: str,
    warehouse: VersionedTable,
    unreadable: AppendTable,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load archive uploads into the warehouse as they arrive, partitioned by document date."""
    load_batch = partial(load_uploads, warehouse=warehouse, unreadable=unreadable)
    return start_foreach_batch(uploads, load_batch, checkpoint, schedule)


def stream_price_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the source topic through the pricing query and return the published results."""
    results, quarantine = pricing_outputs(spark, resolve_output_dir(spark, output_dir))
    start = partial(start_pricing, results=results, quarantine=quarantine)
    replay_topic(spark, data_dir, "ride_requests", start)
    contact_cols = ["client_nom", "client_phone", "driver_nom", "driver_phone"]
    published_df = published_trips(results.published())
    return published_df.select(
        *RECORD_KEY, "confort", *contact_cols, "distance_km", "travel_cost"
    )


def stream_land_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the result topic through the landing query and summarize each store's contents.

    All three stores produce the same summary rows, regardless of batch boundaries or where the
    query was interrupted.
    """
    stores = TripStores.under(spark, resolve_output_dir(spark, output_dir))
    start = partial(start_landing, stores=stores, stamp=message_stamp)
    replay_topic(spark, data_dir, "ride_results", start)
    index_df, archive_df, warehouse_df = (
        getattr(stores, name)
        .read()
        .select(
            F.lit(name).alias("store_name"), "confort", "travel_cost", "agent_timestamp"
        )
        for name in ("index", "archive", "warehouse")
    )
    return (
        index_df.union(archive_df)
        .union(warehouse_df)
        .groupBy("store_name", utc_day("agent_timestamp").alias("trip_date"), "confort")
        .agg(
            F.count("*").alias("documents"),
            money_sum("travel_cost").alias("revenue_eur"),
            F.max("agent_timestamp").alias("last_stamp"),
        )
    )


def stream_requests_to_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the source topic through the full streaming pipeline and return the index."""
    root = resolve_output_dir(spark, output_dir)
    results, quarantine = pricing_outputs(spark, root)
    stores = TripStores.under(spark, root)

    def start(requests: StreamSource, checkpoint: str) -> StreamingQuery:
        return start_streaming_pipeline(
            requests, checkpoint, results, quarantine, stores, message_stamp
        )[1]

    replay_topic(spark, data_dir, "ride_requests", start)
    return flatten_points(stores.index.read()).select(*RECORD_KEY, *TRIP_COLUMNS)


def stream_takeover_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "pricing",
) -> DataFrame:
    """Ingest a consumer group's backlog and build the dashboard from the ingested trips.

    The result contains rows for both panels: revenue by comfort class and the map. Progress is
    tracked by the group's committed offsets, so later runs add only new trips.
    """
    root = resolve_output_dir(spark, output_dir)
    offsets = bootstrap_offsets(
        read_table(spark, data_dir, "consumer_offsets"), f"{root}/offsets"
    )
    stores = TripStores.under(spark, root)
    with FileSystemDirectory(spark, get_shared_dir(spark)).scratch() as checkpoint:
        _, landing_query = start_streaming_pipeline(
            TableSource(spark, data_dir, "ride_requests"),
            checkpoint,
            *pricing_outputs(spark, root),
            stores,
            start=partial(start_group_pricing, group=group, offsets=offsets),
        )
        landing_query.awaitTermination()
    return dashboard_panels(flatten_points(stores.index.read()))


def stream_deliver_and_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the result topic into the archive and a search index, and reconcile the two.

    Index responses are read from ``index_responses``. Each document is assigned a processing
    timestamp once and archived regardless of the response. The first run simulates a crash between
    the two writes, so matching timestamps show that a retried batch reuses the original ones.
    """
    root = resolve_output_dir(spark, output_dir)
    stores = TripStores.under(spark, root)
    index = RecordedIndex(
        read_table(spark, data_dir, "index_responses"), f"{root}/outside_index"
    )
    receipts = delivery_receipts(spark, f"{root}/delivery_receipts")
    delivery = IndexDelivery(index, receipts, screened=False)

    def write_index_only(batch_df: DataFrame) -> None:
        stores.index.append_new(
            result_outcomes(batch_df, clock_stamp).filter(is_valid())
        )
        delivery.follow(stores.index)

    def start(results: StreamSource, checkpoint: str) -> StreamingQuery:
        if not stores.index.exists():
            crash_checkpoint = f"{checkpoint}-lost"
            start_foreach_batch(
                results, write_index_only, crash_checkpoint, AVAILABLE_NOW
            ).awaitTermination()
        return start_landing(results, checkpoint, stores, follower=delivery.follow)

    replay_topic(spark, data_dir, "ride_results", start)
    timestamp = parse_timestamp(
        F.from_json("document", struct(agent_timestamp=TEXT))["agent_timestamp"]
    )
    indexed_df = index.content.read().select(
        *RECORD_KEY, timestamp.alias("index_stamp")
    )
    joined_df = stores.archive.read().join(indexed_df, RECORD_KEY, "left")
    return joined_df.select(
        *RECORD_KEY,
        "confort",
        "client_nom",
        "driver_nom",
        "travel_cost",
        F.col("index_stamp").isNotNull().alias("indexed"),
        F.col("agent_timestamp").alias("archive_stamp"),
        "index_stamp",
    )


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the source topic through the deduplication query and return the unique messages.

    A producer retry gets a new offset and would otherwise be priced as a second trip. The same
    payload with a different timestamp is treated as a new request.
    """
    log = deduplicated_messages_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/unique_messages"
    )
    replay_topic(
        spark, data_dir, "ride_requests", partial(start_deduplication, log=log), runs=3
    )
    payload_size = F.octet_length("msg_value").cast(LONG).alias("value_bytes")
    return log.read().select("content_id", "msg_time", payload_size)


def stream_archive_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay archive uploads through the streaming loader and return the warehouse table."""
    root = resolve_output_dir(spark, output_dir)
    warehouse = warehouse_table(spark, f"{root}/loaded_archive", UPLOAD_ID)
    unreadable = unreadable_uploads(spark, root)
    replay(
        read_table_repartitioned(spark, data_dir, "ride_archive"),
        partial(start_archive_loading, warehouse=warehouse, unreadable=unreadable),
        position=F.unix_seconds("uploaded_at"),
    )
    return flatten_points(warehouse.read()).select(
        "upload_id", "trip_date", *TRIP_COLUMNS
    )
