"""Production job entry points, each parameterized by its input and output locations.

A topic is ``kafka://host:port/name`` or a directory; see ``open_topic``. Jobs with an optional
``checkpoint`` run as a stream when it is set and as a single batch otherwise. All jobs are
idempotent, so rerunning after a failure does not create duplicates.
"""

import json
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.centers import Centers
from tripflow.operators.clusters import collect_centers
from tripflow.operators.decoding import archived_trips
from tripflow.operators.maps import dashboard_panels
from tripflow.operators.segments import NUM_SEGMENTS
from tripflow.plans import archive as archiving
from tripflow.plans import clustering, landing, pricing, revenue, search_delivery
from tripflow.schemas import TEXT, UPLOAD_ID, struct
from tripflow.sources import stores
from tripflow.sources.inputs import TABLES, has_table, read_table, read_trips
from tripflow.sources.json_files import ObjectFolder
from tripflow.sources.models import load_model
from tripflow.sources.search_index import DEFAULT_INDEX, BulkFileIndex, HttpIndex
from tripflow.sources.tables import VersionedTable
from tripflow.sources.topics import StreamSource, open_topic
from tripflow.streaming import ingestion, live_clusters, live_totals
from tripflow.streaming.runner import AVAILABLE_NOW, Schedule, start_foreach_batch
from tripflow.workspace import create_small_dataframe

GRACE_MINUTES = live_totals.GRACE / timedelta(minutes=1)


def _run_batch_or_stream(
    source: StreamSource,
    batch_fn: Callable[[DataFrame], None],
    checkpoint: str | None,
    schedule: Schedule,
) -> StreamingQuery | None:
    if checkpoint:
        return start_foreach_batch(source, batch_fn, checkpoint, schedule)
    if schedule != AVAILABLE_NOW:
        raise ValueError(
            "a job needs a checkpoint to run at intervals or to limit its intake"
        )
    return batch_fn(source.read())


def _read_table_or_parquet(table: VersionedTable, part: str | None = None) -> DataFrame:
    """Read a versioned table, falling back to plain Parquet files at its path.

    ``part`` limits the read to one partition and applies only to versioned tables.
    """
    if table.exists():
        return table.read(part and [part])
    return table.spark.read.schema(table.layout.schema).parquet(table.path)


def _load_centers(spark: SparkSession, path: str) -> Centers:
    return collect_centers(_read_table_or_parquet(stores.centers_table(spark, path)))


def _get_timestamp_fn(message_time: bool) -> landing.TimestampProvider:
    return landing.message_stamp if message_time else landing.clock_stamp


def _build_delivery(
    spark: SparkSession,
    destination: str,
    receipts: str,
    index_name: str,
    headers_file: str | None,
) -> search_delivery.IndexDelivery:
    if destination.startswith(("http://", "https://")):
        headers = json.loads(Path(headers_file).read_text()) if headers_file else {}
        index = HttpIndex(destination, index_name, headers)
    else:
        index = BulkFileIndex(destination, index_name)
    return search_delivery.IndexDelivery(
        index, search_delivery.delivery_receipts(spark, receipts)
    )


def _build_delivery_callback(
    spark: SparkSession,
    destination: str | None,
    output_dir: str,
    *index_options: str | None,
) -> landing.DownstreamCallback | None:
    receipts = f"{output_dir}/delivery_receipts"
    return (
        _build_delivery(spark, destination, receipts, *index_options).follow
        if destination
        else None
    )


def _open_versioned_table(spark: SparkSession, path: str, kind: str) -> VersionedTable:
    if kind not in stores.VERSIONED_TABLE_FACTORIES:
        raise ValueError(
            f"the kind of table must be one of {', '.join(stores.VERSIONED_TABLE_FACTORIES)}"
        )
    table = stores.VERSIONED_TABLE_FACTORIES[kind](spark, path)
    if not table.exists():
        raise FileNotFoundError(f"{path} holds no versioned table")
    return table


def price(
    spark: SparkSession,
    requests: str,
    results: str,
    quarantine: str,
    checkpoint: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery | None:
    """Price requests from one topic and publish the results to another."""
    batch_fn = partial(
        pricing.run_pricing,
        results=open_topic(spark, results),
        quarantine=stores.record_quarantine_table(spark, quarantine),
    )
    return _run_batch_or_stream(
        open_topic(spark, requests), batch_fn, checkpoint, schedule
    )


def price_group(
    spark: SparkSession,
    requests: str,
    results: str,
    quarantine: str,
    offsets: str,
    group: str,
) -> DataFrame:
    """Price a consumer group's backlog and commit its new offsets to the ``offsets`` table."""
    return pricing.price_backlog(
        open_topic(spark, requests),
        group,
        stores.committed_offsets_table(spark, offsets),
        open_topic(spark, results),
        stores.record_quarantine_table(spark, quarantine),
    )


def price_files(spark: SparkSession, files: str, loaded: str, quarantine: str) -> None:
    """Price requests from a JSON Lines file or directory, skipping duplicate lines."""
    tables = stores.loaded_requests(spark, loaded), stores.line_quarantine_table(
        spark, quarantine
    )
    pricing.load_request_files(spark, files, *tables)


def recover(spark: SparkSession, quarantine: str, results: str, recovered: str) -> None:
    """Repair, price and publish recoverable requests from the quarantine table."""
    pricing.replay_quarantine(
        stores.record_quarantine_table(spark, quarantine),
        open_topic(spark, results),
        stores.recovered_records_table(spark, recovered),
    )


def land(
    spark: SparkSession,
    results: str,
    output_dir: str,
    archive: str | None = None,
    destination: str | None = None,
    index_name: str = DEFAULT_INDEX,
    headers_file: str | None = None,
    message_time: bool = False,
    checkpoint: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery | None:
    """Write priced messages to the index, JSON archive and warehouse under one directory.

    Documents use processing time, or the record timestamp if ``message_time`` is set.
    ``archive`` overrides the archive location. ``destination`` is an external search index (see
    ``deliver``) that receives exactly the same documents.
    """
    landing_kwargs = {
        "stores": stores.TripStores.under(spark, output_dir, archive),
        "stamp": _get_timestamp_fn(message_time),
        "follower": _build_delivery_callback(
            spark, destination, output_dir, index_name, headers_file
        ),
    }
    source = open_topic(spark, results)
    if checkpoint:
        return ingestion.start_landing(
            source, checkpoint, schedule=schedule, **landing_kwargs
        )
    return _run_batch_or_stream(
        source, partial(landing.run_landing, **landing_kwargs), None, schedule
    )


def chain(
    spark: SparkSession,
    requests: str,
    results: str,
    quarantine: str,
    output_dir: str,
    checkpoint: str,
    group: str | None = None,
    commits: str | None = None,
    destination: str | None = None,
    index_name: str = DEFAULT_INDEX,
    headers_file: str | None = None,
    message_time: bool = False,
    schedule: Schedule = AVAILABLE_NOW,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run pricing and landing as two streams, connected only by the ``results`` topic.

    To resume from another consumer's offsets, pass its ``group`` and a Parquet table of its
    ``commits``. Offsets are then tracked under ``output_dir``. See ``land`` for ``destination``.
    """
    if bool(group) != bool(commits):
        raise ValueError("taking over needs both a group and its commits")
    start_pricing = ingestion.start_pricing
    if group:
        initial_offsets_df = _read_table_or_parquet(
            stores.committed_offsets_table(spark, commits)
        )
        offsets = pricing.bootstrap_offsets(initial_offsets_df, f"{output_dir}/offsets")
        start_pricing = partial(
            ingestion.start_group_pricing, group=group, offsets=offsets
        )
    return ingestion.start_streaming_pipeline(
        open_topic(spark, requests),
        checkpoint,
        open_topic(spark, results),
        stores.record_quarantine_table(spark, quarantine),
        stores.TripStores.under(spark, output_dir),
        _get_timestamp_fn(message_time),
        schedule,
        _build_delivery_callback(
            spark, destination, output_dir, index_name, headers_file
        ),
        start_pricing,
    )


def take_over(
    spark: SparkSession,
    requests: str,
    group: str,
    commits: str,
    output_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Price and land a consumer group's backlog, then return the dashboard's chart and map data."""
    output_paths = (
        f"{output_dir}/results",
        f"{output_dir}/rejected_requests",
        output_dir,
    )
    chain(spark, requests, *output_paths, checkpoint, group, commits)[
        -1
    ].awaitTermination()
    return dashboard_panels(read_trips(spark, output_dir, "ride_index"))


def deliver(
    spark: SparkSession,
    results: str,
    destination: str,
    receipts: str,
    quarantine: str,
    index_name: str = DEFAULT_INDEX,
    headers_file: str | None = None,
    message_time: bool = False,
    checkpoint: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery | None:
    """Send documents to an external search index URL, or write bulk files to a directory.

    ``headers_file`` holds HTTP headers as a JSON object, keeping credentials off the command line.
    For matching timestamps in the index and archive, pass the destination to ``land`` instead.
    """
    batch_fn = partial(
        search_delivery.deliver_results,
        delivery=_build_delivery(
            spark, destination, receipts, index_name, headers_file
        ),
        quarantine=stores.record_quarantine_table(spark, quarantine),
        stamp=_get_timestamp_fn(message_time),
    )
    return _run_batch_or_stream(
        open_topic(spark, results), batch_fn, checkpoint, schedule
    )


def drop_retries(
    spark: SparkSession,
    topic: str,
    log: str,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Copy a topic's messages to a log table, dropping duplicates caused by producer retries."""
    log_table = ingestion.deduplicated_messages_table(spark, log)
    return ingestion.start_deduplication(
        open_topic(spark, topic), checkpoint, log_table, schedule
    )


def load_archive(
    spark: SparkSession,
    archive: str,
    warehouse: str,
    quarantine: str,
    checkpoint: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery | None:
    """Load each single-document JSON file in a directory into a warehouse table exactly once."""
    batch_fn = partial(
        archiving.load_uploads,
        warehouse=stores.warehouse_table(spark, warehouse, UPLOAD_ID),
        unreadable=stores.upload_quarantine_table(spark, quarantine),
    )
    return _run_batch_or_stream(
        ObjectFolder(spark, archive), batch_fn, checkpoint, schedule
    )


def compact(
    spark: SparkSession, archive: str, compacted: str, quarantine: str
) -> DataFrame:
    """Compact single-document JSON files into large daily files and return their manifest."""
    table = stores.compacted_archive(spark, compacted)
    uploads_df = ObjectFolder(spark, archive).read()
    archiving.compact_archive(
        uploads_df, table, stores.upload_quarantine_table(spark, quarantine)
    )
    return archiving.manifest(table)


def rebuild(
    spark: SparkSession, requests: str, centers: str, output_dir: str
) -> DataFrame:
    """Rebuild the warehouse and hourly revenue from raw requests, and report the latest day."""
    records_df = open_topic(spark, requests).read()
    return revenue.rebuild_from_requests(
        records_df, _load_centers(spark, centers), output_dir
    )


def segment(
    spark: SparkSession,
    archive: str,
    output_dir: str,
    k: int = NUM_SEGMENTS,
    model: str | None = None,
    lines: bool = False,
) -> DataFrame:
    """Cluster trips from a JSON archive and report revenue by segment and comfort class.

    ``model`` is the path of a saved model to apply instead of training a new one. Set ``lines``
    for a JSON Lines archive, such as the one written by ``land``.
    """
    trips_df = archived_trips(ObjectFolder(spark, archive, lines).read())
    saved_model = load_model(spark, model) if model else None
    return clustering.segment_revenue(
        *clustering.store_segments(trips_df, output_dir, k, saved_model)
    )


def segment_requests(
    spark: SparkSession, requests: str, output_dir: str, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Price and land raw requests, cluster the warehouse trips, and report revenue by segment."""
    trips_df = clustering.price_and_land(open_topic(spark, requests).read(), output_dir)
    return clustering.segment_revenue(
        *clustering.store_segments(trips_df, output_dir, k)
    )


def report(
    spark: SparkSession, archive: str, hourly: str, lines: bool = False
) -> DataFrame:
    """Report revenue from an hourly table for the latest day in a JSON archive.

    Set ``lines`` for a JSON Lines archive, such as the one written by ``land``. For tables written
    by these jobs, only that day's partitions are read.
    """
    day = revenue.last_archived_day(ObjectFolder(spark, archive, lines))
    return revenue.daily_report(
        day, _read_table_or_parquet(stores.revenue_table(spark, hourly), str(day))
    )


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over a directory of the standard tables or the output of ``land``.

    Each table is registered as a temporary view of the same name. The ``archived_rides`` view
    exposes the fields of archived documents as columns.
    """
    available_tables = [name for name in TABLES if has_table(spark, data_dir, name)]
    for name in available_tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    if "ride_archive" in available_tables:
        archiving.archive_view(spark.table("ride_archive"))
    return spark.sql(statement)


def publish_view(spark: SparkSession, table: str, kind: str, view: str) -> None:
    """Publish a versioned table's current rows as a catalog view, refreshed on every write.

    ``kind`` is index, warehouse, uploads (written by load-archive), rides or revenue.
    """
    _open_versioned_table(spark, table, kind).add_view(view)


def unused_files(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """List a versioned table's unused directories and snapshots without deleting them."""
    paths = _open_versioned_table(spark, table, kind).unused_paths()
    return create_small_dataframe(spark, ((path,) for path in paths), struct(path=TEXT))


def tag(
    spark: SparkSession,
    results: str,
    centers: str,
    tagged: str,
    quarantine: str,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Assign each incoming priced trip to a cluster and append it to a table."""
    return live_clusters.start_tagging(
        open_topic(spark, results),
        checkpoint,
        _load_centers(spark, centers),
        live_clusters.tagged_trips_table(spark, tagged),
        stores.record_quarantine_table(spark, quarantine),
        schedule,
    )


def track_centers(
    spark: SparkSession,
    archive: str,
    centers: str,
    history: str,
    checkpoint: str,
    lines: bool = False,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update cluster centers from a JSON archive and store daily snapshots.

    Set ``lines`` for a JSON Lines archive, such as the one written by ``land``.
    """
    return live_clusters.start_center_tracking(
        ObjectFolder(spark, archive, lines),
        checkpoint,
        _load_centers(spark, centers),
        live_clusters.center_history(spark, history),
        schedule,
    )


def close_hours(
    spark: SparkSession,
    results: str,
    centers: str,
    hourly: str,
    checkpoint: str,
    corrections: str | None = None,
    grace_minutes: float = GRACE_MINUTES,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Finalize each hour's revenue once event time is ``grace_minutes`` past the window end.

    Trips arriving after the grace period are dropped, or recorded in ``corrections`` if it is set.
    """
    stream_args = open_topic(spark, results), checkpoint, _load_centers(spark, centers)
    timing_args = timedelta(minutes=grace_minutes), schedule
    if corrections is None:
        return live_totals.start_closed_hours(
            *stream_args, stores.revenue_table(spark, hourly), *timing_args
        )
    totals = live_totals.on_time_totals(spark, hourly)
    corrections_table = live_totals.corrections_table(spark, corrections)
    return live_totals.start_late_routing(
        *stream_args, totals, corrections_table, *timing_args
    )


def dashboard(
    spark: SparkSession,
    requests: str,
    results: str,
    centers: str,
    output_dir: str,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> tuple[StreamingQuery, ...]:
    """Start the streams that update hourly revenue, revenue by comfort class and the demand map."""
    results_topic = open_topic(spark, results)
    hourly_totals = live_totals.hourly_totals(spark, f"{output_dir}/hourly_revenue")
    comfort_totals = live_totals.comfort_totals(spark, f"{output_dir}/comfort_revenue")
    demand_totals = live_totals.demand_totals(spark, f"{output_dir}/demand")
    return (
        live_totals.start_hourly_revenue(
            results_topic,
            f"{checkpoint}/hourly_revenue",
            _load_centers(spark, centers),
            hourly_totals,
            schedule,
        ),
        live_totals.start_comfort_revenue(
            results_topic, f"{checkpoint}/comfort_revenue", comfort_totals, schedule
        ),
        live_totals.start_demand_map(
            open_topic(spark, requests),
            f"{checkpoint}/demand",
            demand_totals,
            schedule=schedule,
        ),
    )
