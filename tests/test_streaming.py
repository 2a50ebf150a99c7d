"""Tests for how streaming jobs handle restarts, failures, redeliveries and late records."""

from datetime import date
from statistics import fmean

import pytest

from tests.comparing import (
    assert_rows,
    list_data_files,
    collect_dicts,
    sorted_offsets,
    read_input_rows,
    collect_tuples,
)
from tests.failures import outage
from tests.samples import (
    CENTERS,
    at,
    document,
    make_dataframe,
    make_record,
    make_request,
    result,
    topic,
    make_upload,
    write_tables,
)
from tripflow.plans.archive import archive_external_table
from tripflow.plans.pricing import pricing_outputs
from tripflow.plans.revenue import latest_day_report
from tripflow.schemas import COORDINATES, RECORD, UPLOAD
from tripflow.sources.stores import TripStores, committed_offsets_table, revenue_table
from tripflow.sources.topics import FileSource
from tripflow.streaming import ingestion, live_clusters, live_totals
from tripflow.streaming.runner import Schedule


class FakeStreamSource:
    """A file source populated by the test, with a checkpoint location for the consuming query."""

    def __init__(self, spark, base_dir, schema=RECORD):
        self.feed = FileSource(spark, str(base_dir / "feed"), schema)
        self.checkpoint = str(base_dir / "checkpoint")

    def deliver(self, df) -> None:
        df.coalesce(1).write.mode("append").parquet(self.feed.path)

    def send(self, *records: dict) -> None:
        self.deliver(topic(self.feed.spark, list(records)))

    def drain(self, start_query, *args):
        query = start_query(self.feed, self.checkpoint, *args)
        query.awaitTermination()
        return query


@pytest.fixture
def source(spark, tmp_path):
    return FakeStreamSource(spark, tmp_path)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def select_hourly_totals(df):
    return df.select("window_start", "trips", "revenue_eur")


def test_pricing_limits_batch_size_and_deduplicates_redeliveries(spark, source, out):
    outputs = pricing_outputs(spark, str(out))
    source.send(make_record(1, make_request()), make_record(2, "made up, not JSON"))
    source.send(
        make_record(1, make_request()),
        make_record(2, "made up, not JSON"),
        make_record(3, make_request()),
    )
    query = source.drain(ingestion.start_pricing, *outputs, Schedule(max_intake=1))
    assert [progress.batchId for progress in query.recentProgress] == [0, 1]
    assert [sorted_offsets(output.read()) for output in outputs] == [[1, 3], [2]]

    paths_before = set(out.rglob("*"))
    source.drain(ingestion.start_pricing, *outputs)
    assert set(out.rglob("*")) == paths_before


def test_landing_stops_on_sink_failure_and_recovers_on_restart(spark, source, out):
    stores = TripStores.under(spark, str(out))
    source.send(make_record(1, result()))
    with outage(stores.warehouse, "publish"):
        source.drain(ingestion.start_landing, stores)
    assert (
        list_data_files(out / "archive")
        and sorted_offsets(stores.warehouse.read()) == []
    )

    source.send(make_record(1, result()), make_record(2, result()))
    source.drain(ingestion.start_landing, TripStores.under(spark, str(out)))
    for store in (stores.index, stores.archive, stores.warehouse):
        assert sorted_offsets(store.read()) == [1, 2]


def test_pipeline_keeps_phone_numbers_in_results_topic_but_not_archive(
    spark, source, out
):
    results, quarantine = pricing_outputs(spark, str(out))
    stores = TripStores.under(spark, str(out))
    trigger = Schedule(every="200 milliseconds")
    source.send(make_record(1, make_request()))
    queries = ingestion.start_streaming_pipeline(
        source.feed, source.checkpoint, results, quarantine, stores, schedule=trigger
    )
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert b"telephoneClient" in results.read().first().msg_value
    [archive_file] = list_data_files(out / "archive")
    assert (
        "27.07" in archive_file.read_text()
        and "telephone" not in archive_file.read_text()
    )


def test_open_windows_survive_restart_and_closed_windows_are_emitted_once(
    spark, source, out
):
    def run_closed_hours():
        hourly_table = revenue_table(spark, str(out))
        source.drain(live_totals.start_closed_hours, CENTERS, hourly_table)
        return select_hourly_totals(hourly_table.read())

    first_record = make_record(1, result(1.0), at(minutes=5))
    source.send(first_record, make_record(2, result(2.0), at(minutes=69, seconds=59)))
    assert_rows(run_closed_hours(), [])
    source.send(
        first_record,
        make_record(3, result(4.0), at(minutes=1)),
        make_record(4, result(), at(minutes=70)),
    )
    assert_rows(run_closed_hours(), [(at(), 2, 5.0)])
    assert_rows(run_closed_hours(), [(at(), 2, 5.0)])


def test_state_keeps_only_open_windows_and_crash_after_commit_adds_no_duplicates(
    spark, source, out
):
    hourly_table = revenue_table(spark, str(out))
    source.send(*(make_record(n, result(1.0), at(minutes=20 * n)) for n in range(30)))
    with outage(hourly_table, "publish", afterwards=True):
        source.drain(live_totals.start_closed_hours, CENTERS, hourly_table)
    source.drain(live_totals.start_closed_hours, CENTERS, hourly_table)
    assert sorted_offsets(live_totals.open_trips_table(hourly_table).read()) == [
        27,
        28,
        29,
    ]

    source.send(
        make_record(30, result(), at(hours=11)), make_record(31, result(), at(hours=2))
    )
    source.drain(live_totals.start_closed_hours, CENTERS, hourly_table)
    assert_rows(
        select_hourly_totals(hourly_table.read()),
        [(at(hours=n), 3, 3.0) for n in range(10)],
    )
    assert sorted_offsets(live_totals.open_trips_table(hourly_table).read()) == [30]


def test_batch_rewrites_only_affected_hours_of_demand_map(spark, source, out):
    totals = live_totals.demand_totals(spark, str(out))
    source.send(
        *(make_record(n, make_request(), at(minutes=15 * n)) for n in range(90))
    )
    source.drain(live_totals.start_demand_map, totals)
    source.send(make_record(99, make_request(), at(hours=5, minutes=50)))
    source.drain(live_totals.start_demand_map, totals)
    rewritten_df = totals.table.read(after_version=1).select("window_start", "requests")
    assert_rows(rewritten_df, [(at(hours=5, minutes=15 * n), 5) for n in range(4)])


def test_takeover_counts_each_unconsumed_trip_once_as_topic_grows(spark, tmp_path, out):
    commits = [{"group_name": "pricing", "msg_partition": 0, "next_offset": 2}]
    for count, unconsumed in ((4, 2), (7, 5)):
        records = [make_record(n, make_request(), at(days=-n)) for n in range(count)]
        data_dir = write_tables(
            tmp_path, ride_requests=records * 2, consumer_offsets=commits
        )
        panels_df = ingestion.stream_takeover_dashboard(spark, data_dir, str(out))
        assert_rows(
            panels_df.select("panel", "trips"),
            [("comfort", unconsumed), ("map", unconsumed)],
        )
        assert_rows(
            committed_offsets_table(spark, f"{out}/offsets").read(),
            [("pricing", 0, count)],
        )


def test_totals_recover_after_crash_and_include_arbitrarily_late_records(
    spark, source, out
):
    totals = live_totals.hourly_totals(spark, str(out))
    first_record = make_record(1, result(1.0))
    source.send(first_record, make_record(2, result(2.0), at(days=400)))
    with outage(totals.table, "publish"):
        source.drain(live_totals.start_hourly_revenue, CENTERS, totals)

    source.send(first_record, make_record(3, result(4.0)))
    source.drain(live_totals.start_hourly_revenue, CENTERS, totals)
    assert_rows(
        select_hourly_totals(totals.table.read()),
        [(at(), 2, 5.0), (at(days=400), 1, 2.0)],
    )
    assert_rows(
        select_hourly_totals(latest_day_report(totals.table)), [(at(days=400), 1, 2.0)]
    )


def test_ledger_compaction_does_not_double_count(spark, source, out, monkeypatch):
    monkeypatch.setattr("tripflow.sources.tables.MAX_WRITES_PER_PART", 1)
    totals = live_totals.comfort_totals(spark, str(out))
    for offset in range(3):
        source.send(make_record(0, result(1.0)), make_record(offset, result(1.0)))
    source.drain(live_totals.start_comfort_revenue, totals, Schedule(max_intake=1))
    assert_rows(totals.table.read().select("trips", "revenue_eur"), [(3, 3.0)])
    assert len(totals.ledger.read().inputFiles()) == 1


def test_late_trip_in_reported_window_produces_one_correction(spark, source, out):
    totals = live_totals.on_time_totals(spark, str(out / "totals"))
    corrections = live_totals.corrections_table(spark, str(out / "corrections"))
    job = live_totals.start_late_routing, CENTERS, totals, corrections
    on_time = make_record(1, result(1.0))
    late = make_record(3, result(4.0), at(minutes=59))

    source.send(on_time, make_record(2, result(2.0), at(minutes=70)))
    with outage(totals.table, "publish"):
        source.drain(*job)
    source.send(on_time, late, late, make_record(4, result(8.0), at(minutes=60)))
    source.drain(*job)
    assert_rows(
        select_hourly_totals(totals.table.read()),
        [(at(), 1, 1.0), (at(hours=1), 2, 10.0)],
    )
    assert sorted_offsets(corrections.read()) == [3]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_late_routing_accounts_for_every_trip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    routed_df = live_totals.stream_late_record_routing(spark, data_dir)
    expected_df = live_totals.stream_revenue_by_comfort(spark, data_dir).select(
        "confort", "trips"
    )
    assert_rows(routed_df.groupBy("confort").sum("trips"), collect_tuples(expected_df))


def test_late_routing_uses_recorded_batch_boundaries(spark, tmp_path):
    hour_by_offset = {0: 0, 1: 2, 2: 0, 900: 2}
    records = [
        make_record(n, result(travel_cost=n + 1.0), at(hours=hour))
        for n, hour in hour_by_offset.items()
    ]
    batch_boundaries = [
        {"batch_no": batch_no, "msg_partition": 0, "end_offset": end_offset}
        for batch_no, end_offset in ((7, 3), (4, 2), (5, 2))
    ]
    data_dir = write_tables(
        tmp_path, ride_results=records, result_batches=batch_boundaries
    )
    routed_df = live_totals.stream_late_record_routing(spark, data_dir)
    expected = [("reported", 1.0), ("correction", 3.0), ("open", 903.0)]
    assert_rows(routed_df.select("route", "revenue_eur"), expected)


def test_day_split_across_batches_is_assigned_to_start_of_day_centers(spark, tmp_path):
    initial_centers = {1: (0.0, 0.0, 0.0, 0.0), 2: (10.0, 0.0, 0.0, 0.0)}
    source = FakeStreamSource(spark, tmp_path, UPLOAD)
    history = live_clusters.center_history(spark, str(tmp_path / "history"))
    for day, lat in ((0, 4.0), (0, 6.0), (1, 4.5)):
        trip = document(time=at(days=day), client=(lat, 0.0), driver=(0.0, 0.0))
        source.deliver(
            make_dataframe(spark, "ride_archive", [make_upload(int(10 * lat), trip)])
        )
        source.drain(live_clusters.start_center_tracking, initial_centers, history)
    day1, day2 = date(2025, 3, 8), date(2025, 3, 9)
    assert_rows(
        history.read().select("trip_date", "cluster_id", "client_lat", "trips"),
        [(day1, 1, 4.0, 1), (day1, 2, 6.0, 1), (day2, 1, 4.25, 2), (day2, 2, 6.0, 1)],
    )


def test_retried_batch_updates_centers_once(spark, tmp_path):
    source = FakeStreamSource(spark, tmp_path, UPLOAD)
    history = live_clusters.center_history(spark, str(tmp_path / "history"))
    source.deliver(make_dataframe(spark, "ride_archive", [make_upload(0, document())]))
    with outage(history, "publish", afterwards=True):
        source.drain(live_clusters.start_center_tracking, CENTERS, history)
    source.drain(live_clusters.start_center_tracking, CENTERS, history)
    assert_rows(history.read().select("cluster_id", "trips"), [(1, 1), (2, 0), (9, 0)])


def test_resumed_run_counts_same_day_and_late_uploads_once(spark, tmp_path, out):
    uploads = [
        make_upload(n, document(time=at(days=day)))
        for n, day in enumerate([1, 1, 0, 2])
    ]
    for count in (1, 4, 4):
        data_dir = write_tables(tmp_path, ride_archive=uploads[:count])
        centers = live_clusters.stream_kmeans_update(spark, data_dir, str(out))
        assert_rows(centers.select("cluster_id", "trips"), [(1, count), (2, 0), (9, 0)])


def reference_daily_centers(
    documents: list[dict], centers: dict[int, list[float]]
) -> list[tuple]:
    points_by_day: dict[date, list] = {}
    for trip in documents:
        point = [trip[name] for name in COORDINATES]
        if None not in point and all(
            abs(x) <= limit for x, limit in zip(point, (90, 180) * 2)
        ):
            points_by_day.setdefault(trip["agent_timestamp"].date(), []).append(point)

    points_by_cluster = {key: [] for key in centers}
    for day in sorted(points_by_day):
        for point in points_by_day[day]:
            sq_distances = {
                key: sum((x - c) ** 2 for x, c in zip(point, centers[key]))
                for key in centers
            }
            points_by_cluster[min(sorted(sq_distances), key=sq_distances.get)].append(
                point
            )
        centers |= {
            key: [*map(fmean, zip(*points))]
            for key, points in points_by_cluster.items()
            if points
        }
    return [(key, *centers[key], len(points_by_cluster[key])) for key in centers]


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_streaming_kmeans_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    center_rows = read_input_rows(data_dir, "cluster_centers")
    centers = {
        row["cluster_id"]: [row[name] for name in COORDINATES] for row in center_rows
    }
    expected = reference_daily_centers(
        collect_dicts(archive_external_table(spark, data_dir)), centers
    )
    assert_rows(live_clusters.stream_kmeans_update(spark, data_dir), expected)
