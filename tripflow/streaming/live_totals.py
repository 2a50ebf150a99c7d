"""Streaming revenue and demand aggregations.

Late trips are handled in three ways. ``start_closed_hours`` drops them after a fixed grace period.
``start_late_routing`` uses the same grace period and then records them as corrections.
The other jobs update their totals regardless of how late a trip arrives.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.centers import Centers
from tripflow.functions.geo import grid_cell, has_valid_coordinates
from tripflow.functions.numbers import finite_or_null, money_sum
from tripflow.functions.times import HOUR_SECONDS
from tripflow.operators.decoding import (
    decode_requests,
    is_valid,
    deduplicate_by_record_key,
    result_trips,
)
from tripflow.operators.maps import CELL, COARSE_CELLS_PER_DEGREE
from tripflow.operators.revenue import as_hourly_rows, hourly_revenue
from tripflow.plans.revenue import (
    CLUSTERED_RESULT,
    HOURLY_TALLY,
    clustered_results,
    latest_day_report,
    merge_results,
)
from tripflow.schemas import BOOLEAN, DOUBLE, HOURLY_REVENUE, LONG, TEXT, TIME, struct
from tripflow.sources.inputs import TableSource, read_centers
from tripflow.sources.layouts import ParquetLayout, partition_by_hour, record_layout
from tripflow.sources.stores import revenue_table
from tripflow.sources.tables import AppendTable, VersionedTable
from tripflow.sources.topics import StreamSource
from tripflow.sources.totals import RunningTotals, AggregationSpec
from tripflow.streaming.replay import replay_result_batches, replay_topic
from tripflow.streaming.runner import AVAILABLE_NOW, Schedule, start_foreach_batch
from tripflow.workspace import cached, resolve_output_dir

GRACE = timedelta(minutes=10)
DEMAND_WINDOW = "60 minutes"
DEMAND_STEP = "15 minutes"
_CLOSED_BEFORE = "closed_before"


def _to_comfort_rows(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "trips": F.lit(1),
            "revenue_eur": F.col("travel_cost"),
            "total_km": finite_or_null("distance_km"),
            "last_time": F.col("msg_time"),
        }
    )


def _to_demand_rows(requests: DataFrame) -> DataFrame:
    return requests.select(
        F.window("msg_time", DEMAND_WINDOW, DEMAND_STEP), *CELL
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *CELL,
        F.lit(1).alias("requests"),
    )


_COMFORT_TALLY = AggregationSpec(
    entry=struct(msg_time=TIME, confort=TEXT, travel_cost=DOUBLE, distance_km=DOUBLE),
    layout=ParquetLayout(
        struct(
            confort=TEXT,
            trips=LONG,
            revenue_eur=DOUBLE,
            total_km=DOUBLE,
            last_time=TIME,
        ),
        key=["confort"],
    ),
    partials=_to_comfort_rows,
    merge={
        "trips": F.sum,
        "revenue_eur": money_sum,
        "total_km": F.sum,
        "last_time": F.max,
    },
)
_DEMAND_TALLY = AggregationSpec(
    entry=struct(msg_time=TIME, cell_lat=LONG, cell_lon=LONG),
    layout=ParquetLayout(
        struct(
            window_start=TIME,
            window_end=TIME,
            cell_lat=LONG,
            cell_lon=LONG,
            requests=LONG,
        ),
        key=["window_start", "window_end", *CELL],
        split=partition_by_hour("window_start", "window_hour", small=True),
    ),
    partials=_to_demand_rows,
    merge={"requests": F.sum},
)
_ON_TIME_TALLY = replace(
    HOURLY_TALLY,
    entry=struct(CLUSTERED_RESULT, late=BOOLEAN),
    partials=lambda trips: as_hourly_rows(trips.filter(~F.col("late"))),
)


def hourly_totals(spark: SparkSession, path: str) -> RunningTotals:
    """Return running revenue totals by hour, cluster and comfort class.

    ``latest_day_report`` reads the underlying ``table``.
    """
    return RunningTotals(spark, path, HOURLY_TALLY)


def on_time_totals(spark: SparkSession, path: str) -> RunningTotals:
    """Return totals like ``hourly_totals`` for trips that arrived before their window closed."""
    return RunningTotals(spark, path, _ON_TIME_TALLY)


def comfort_totals(spark: SparkSession, path: str) -> RunningTotals:
    """Return the running trip count, revenue, distance and latest event time by comfort class."""
    return RunningTotals(spark, path, _COMFORT_TALLY)


def demand_totals(spark: SparkSession, path: str) -> RunningTotals:
    """Return running request counts by sliding window and grid cell.

    Each batch rewrites only the affected hourly partitions.
    """
    return RunningTotals(spark, path, _DEMAND_TALLY)


def corrections_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of late trips that arrived after their hourly window closed."""
    return AppendTable(spark, path, record_layout(CLUSTERED_RESULT))


def open_trips_table(hourly: VersionedTable) -> VersionedTable:
    """Return the table where ``start_closed_hours`` buffers trips until their window closes."""
    layout = replace(
        record_layout(CLUSTERED_RESULT), split=partition_by_hour("msg_time", "msg_hour")
    )
    return VersionedTable(hourly.spark, f"{hourly.path}/_open_trips", layout)


def start_hourly_revenue(
    results: StreamSource,
    checkpoint: str,
    centers: Centers,
    totals: RunningTotals,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``hourly_totals``, revising past hours with no limit on lateness."""
    update_totals = partial(merge_results, centers=centers, totals=totals)
    return start_foreach_batch(results, update_totals, checkpoint, schedule)


def start_comfort_revenue(
    results: StreamSource,
    checkpoint: str,
    totals: RunningTotals,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``comfort_totals``, publishing them after every batch."""

    def update_totals(batch_df: DataFrame) -> None:
        totals.add(
            deduplicate_by_record_key(
                result_trips(batch_df), *_COMFORT_TALLY.entry.names
            )
        )

    return start_foreach_batch(results, update_totals, checkpoint, schedule)


def start_demand_map(
    requests: StreamSource,
    checkpoint: str,
    totals: RunningTotals,
    cells_per_degree: float = COARSE_CELLS_PER_DEGREE,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``demand_totals`` with valid request counts per grid cell.

    Windows are one hour long and slide every 15 minutes.
    """

    def update_totals(batch_df: DataFrame) -> None:
        valid_df = decode_requests(batch_df).filter(
            is_valid() & has_valid_coordinates("client")
        )
        totals.add(
            deduplicate_by_record_key(
                valid_df, "msg_time", *grid_cell("client", cells_per_degree)
            )
        )

    return start_foreach_batch(requests, update_totals, checkpoint, schedule)


def is_window_closed(table: VersionedTable, time: str) -> Column:
    """Return whether ``time`` falls in an hourly window closed by the table's watermark."""
    watermark = table.snapshot().notes.get(_CLOSED_BEFORE)
    return F.lit(False) if watermark is None else F.unix_seconds(time) < watermark


def _build_watermark_metadata(
    trips: DataFrame, table: VersionedTable, grace: timedelta
) -> dict:
    """Return commit metadata with the new watermark, or an empty dict if it does not advance.

    The watermark is the latest event time in ``trips`` minus ``grace``, rounded down to the hour.
    """
    max_event_time = trips.select(F.max(F.unix_seconds("msg_time"))).first()[0]
    if max_event_time is None:
        return {}
    new_watermark = (
        (max_event_time - grace // timedelta(seconds=1)) // HOUR_SECONDS * HOUR_SECONDS
    )
    watermark = table.snapshot().notes.get(_CLOSED_BEFORE)
    return (
        {_CLOSED_BEFORE: new_watermark}
        if watermark is None or new_watermark > watermark
        else {}
    )


def start_closed_hours(
    results: StreamSource,
    checkpoint: str,
    centers: Centers,
    hourly: VersionedTable,
    grace: timedelta = GRACE,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each hourly window's revenue once, when event time is ``grace`` past its end.

    Only trips in open windows are buffered, so a backlog is aggregated without being stored.
    The watermark is committed atomically with the revenue. Trips older than the watermark are
    dropped, which also makes batch retries idempotent.
    """
    buffer = open_trips_table(hourly)

    def finalize_windows(batch_df: DataFrame) -> None:
        is_on_time = ~is_window_closed(hourly, "msg_time")
        with cached(clustered_results(batch_df, centers).filter(is_on_time)) as trips:
            watermark_update = _build_watermark_metadata(trips, hourly, grace)
            watermark = (watermark_update or hourly.snapshot().notes).get(
                _CLOSED_BEFORE
            )
            if watermark is None:
                return
            closed_hours = [
                hour
                for hour in buffer.snapshot().parts
                if int(hour) * HOUR_SECONDS < watermark
            ]
            is_closed = F.unix_seconds("msg_time") < watermark
            if watermark_update:
                closed_df = trips.filter(is_closed)
                if closed_hours:
                    buffered_df = (
                        buffer.read(closed_hours)
                        .filter(is_on_time)
                        .select(closed_df.columns)
                    )
                    closed_df = closed_df.union(buffered_df).distinct()
                hourly.append(
                    hourly_revenue(closed_df, "msg_time"), notes=watermark_update
                )
            buffer.publish(
                buffer.stage(buffer.missing(trips.filter(~is_closed))),
                replacing=closed_hours,
            )

    return start_foreach_batch(results, finalize_windows, checkpoint, schedule)


def start_late_routing(
    results: StreamSource,
    checkpoint: str,
    centers: Centers,
    totals: RunningTotals,
    corrections: AppendTable,
    grace: timedelta = GRACE,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Route trips in open windows to ``on_time_totals`` and late trips to ``corrections``.

    Spark's built-in watermark would silently drop late trips. Instead, each trip is classified
    once, when it is appended to the ledger, and the ledger's watermark advances in the same commit,
    so the trip ends up in exactly one table.
    """

    def route_batch(batch_df: DataFrame) -> None:
        ledger = totals.ledger
        trips = clustered_results(batch_df, centers).withColumn(
            "late", is_window_closed(ledger, "msg_time")
        )
        with cached(trips):
            ledger.append(
                ledger.missing(trips),
                notes=_build_watermark_metadata(trips, ledger, grace),
            )
        corrections.append_new(totals.pending().filter("late"))
        totals.catch_up()

    return start_foreach_batch(results, route_batch, checkpoint, schedule)


def stream_revenue_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the result topic's backlog and return revenue for the closed hourly windows.

    A window is finalized once a trip at least ten minutes past its end has been seen.
    Rerunning with the same ``output_dir`` resumes with the windows that were still open.
    """
    root = resolve_output_dir(spark, output_dir)
    hourly = revenue_table(spark, f"{root}/closed_hours")
    results = TableSource(spark, data_dir, "ride_results")
    centers = read_centers(spark, data_dir)
    start_closed_hours(
        results, f"{root}/closed_hours_progress", centers, hourly
    ).awaitTermination()
    return hourly.read().select(HOURLY_REVENUE.names)


def stream_revenue_last_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the result topic into running hourly totals and return the latest day's report.

    The report includes the current partial hour, and late trips update their event-time window.
    """
    totals = hourly_totals(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_hourly_revenue"
    )
    start = partial(
        start_hourly_revenue, centers=read_centers(spark, data_dir), totals=totals
    )
    replay_topic(spark, data_dir, "ride_results", start, runs=3)
    return latest_day_report(totals.table).select(HOURLY_REVENUE.names)


def stream_revenue_by_comfort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the result topic and return the running totals by comfort class."""
    totals = comfort_totals(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_comfort_revenue"
    )
    start = partial(start_comfort_revenue, totals=totals)
    replay_topic(spark, data_dir, "ride_results", start, runs=3)
    return totals.table.read()


def stream_trip_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the source topic into the demand map and return all of its windows.

    One-hour windows slide every 15 minutes, so each valid request is counted in four windows.
    """
    totals = demand_totals(
        spark, f"{resolve_output_dir(spark, output_dir)}/live_demand"
    )
    replay_topic(
        spark,
        data_dir,
        "ride_requests",
        partial(start_demand_map, totals=totals),
        runs=3,
    )
    return totals.table.read().select(_DEMAND_TALLY.layout.schema.names)


def stream_late_record_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the result topic with late-data routing and return hourly revenue by ``route``.

    The route is ``reported`` for closed windows, ``open`` for open windows, and ``correction`` for
    trips that arrived after their window closed. Together they cover every trip. Windows close at
    the batch boundaries in ``result_batches``, so routing does not depend on table size.
    """
    root = resolve_output_dir(spark, output_dir)
    totals = on_time_totals(spark, f"{root}/reported_revenue")
    corrections = corrections_table(spark, f"{root}/corrections")
    centers = read_centers(spark, data_dir)
    start = partial(
        start_late_routing, centers=centers, totals=totals, corrections=corrections
    )
    replay_result_batches(spark, data_dir, start)
    route = F.when(
        is_window_closed(totals.table, "window_start"), "reported"
    ).otherwise("open")
    on_time_df = totals.table.read().select(*HOURLY_REVENUE.names, route.alias("route"))
    late_df = hourly_revenue(corrections.read(), "msg_time").withColumn(
        "route", F.lit("correction")
    )
    return on_time_df.unionByName(late_df)
