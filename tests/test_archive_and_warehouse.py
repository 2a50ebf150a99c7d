"""Tests for the output and idempotency of archive and warehouse maintenance jobs."""

import json
from datetime import date
from unittest import mock

import pytest

from tests.comparing import assert_rows, list_data_files
from tests.samples import NAN, at, document, make_dataframe, make_ride, make_upload
from tripflow.operators import recency
from tripflow.operators.revenue import last_trip_day
from tripflow.plans import archive, revenue, warehouse
from tripflow.sources import stores

# Synthetic test data; the last body is intentionally truncated.
UPLOADS = [
    make_upload(1, document()),
    make_upload(2, document(time=at(days=1), lot=7)),
    make_upload(3, document(time=at(days=1))),
    make_upload(4, '{"confort": ', name="rides/broken.json"),
]


@pytest.fixture
def uploads(spark):
    return make_dataframe(spark, "ride_archive", UPLOADS)


@pytest.fixture
def unreadable(spark, tmp_path):
    return archive.unreadable_uploads(spark, str(tmp_path))


@pytest.fixture
def table(spark, tmp_path):
    return stores.warehouse_table(spark, str(tmp_path / "rides"))


def test_archive_view_is_queryable_and_malformed_uploads_are_quarantined(
    spark, uploads, unreadable
):
    archive.archive_view(uploads, "some_rides")
    archive.quarantine_malformed_uploads(uploads, unreadable)
    assert_rows(spark.sql("SELECT upload_id FROM some_rides"), [(1,), (2,), (3,)])
    assert_rows(unreadable.read().select("object_name"), [("rides/broken.json",)])


def test_compaction_overwrites_partitions_and_preserves_unknown_keys(
    spark, uploads, unreadable, tmp_path
):
    compacted = stores.compacted_archive(spark, str(tmp_path / "packed"))
    archive.compact_archive(uploads, compacted, unreadable)
    [second_day_file] = [
        path for path in list_data_files(tmp_path / "packed") if "03-09" in str(path)
    ]
    lines = second_day_file.read_text().splitlines()
    assert {json.loads(line).get("lot") for line in lines} == {7, None}

    archive.compact_archive(uploads, compacted, unreadable)
    manifest_df = archive.manifest(compacted).select("trip_date", "documents")
    assert_rows(manifest_df, [(date(2025, 3, 8), 1), (date(2025, 3, 9), 2)])
    assert unreadable.read().count() == 1


def test_compaction_merges_late_uploads_into_existing_partitions(
    spark, uploads, unreadable, tmp_path
):
    compacted = stores.compacted_archive(spark, str(tmp_path / "packed"))
    archive.compact_archive(uploads, compacted, unreadable)
    for upload_id, day in ((5, 1), (6, 2)):
        late_df = make_dataframe(
            spark, "ride_archive", [make_upload(upload_id, document(time=at(days=day)))]
        )
        archive.compact_archive(late_df, compacted, unreadable)
    assert_rows(compacted.read().select("upload_id"), [(1,), (2,), (3,), (5,), (6,)])
    lines_df = spark.read.text(compacted.read().inputFiles())
    assert lines_df.filter(lines_df.value.contains('"lot": 7')).count() == 1


def test_compaction_is_not_published_on_count_mismatch(
    spark, uploads, unreadable, tmp_path
):
    compacted = stores.compacted_archive(spark, str(tmp_path / "packed"))
    with mock.patch.object(unreadable, "append"), pytest.raises(
        archive.CountMismatchError
    ):
        archive.compact_archive(uploads, compacted, unreadable)
    assert not compacted.exists()


def test_export_rerun_appends_only_new_rides(spark, tmp_path):
    exported = stores.json_archive(spark, str(tmp_path / "exported"))
    for count in (2, 2, 3):
        archive.copy_rides(
            make_dataframe(spark, "rides", [make_ride(n) for n in range(count)]),
            exported,
        )
    assert_rows(exported.read().select("ride_id"), [(0,), (1,), (2,)])


@pytest.mark.parametrize(
    "query",
    [
        archive.archive_roundtrip,
        warehouse.warehouse_rows,
        warehouse.warehouse_merge_archive,
        warehouse.fare_backfill,
    ],
)
def test_unsorted_input_is_written_as_one_file_per_date_partition(
    spark, tmp_path, query
):
    rides_df = make_dataframe(
        spark, "rides", [make_ride(n, time=at(days=n % 5)) for n in range(200)]
    )
    rides_df.repartition(8, "ride_id").write.parquet(str(tmp_path / "rides.parquet"))
    make_dataframe(spark, "ride_archive", []).write.parquet(
        str(tmp_path / "ride_archive.parquet")
    )
    query(spark, str(tmp_path), str(tmp_path / "out"))
    assert len(list_data_files(tmp_path / "out")) == 5


def test_merge_inserts_missing_documents_once_with_new_ids(
    spark, uploads, unreadable, table
):
    table.append(make_dataframe(spark, "rides", [make_ride(40), make_ride(41)]))
    for _ in range(2):
        warehouse.merge_archive(uploads, table, unreadable)
    merged_df = table.read().select("ride_id", "agent_timestamp")
    assert_rows(merged_df, [(40, at()), (41, at()), (42, at(days=1))])
    assert unreadable.read().count() == 1


def test_deduplication_is_idempotent(spark, table):
    rides = [
        make_ride(2, driver=None),
        make_ride(1, driver=(None, None), time=at(days=1)),
        make_ride(3),
    ]
    table.append(make_dataframe(spark, "rides", rides))
    for expected_copies in (2, 1):
        report_df = warehouse.deduplicate_rides(table.read(), table)
        assert_rows(
            report_df.select("ride_id", "copies"), [(2, expected_copies), (3, 1)]
        )
    deduplicated_df = table.read().select("ride_id", "driver_location")
    assert_rows(deduplicated_df, [(2, None), (3, {"lat": 46.1, "lon": 0.1})])


def test_fare_backfill_is_idempotent(spark, table):
    ride_without_location = make_ride(3, travel_cost=None, client=None)
    rides = [
        make_ride(1, travel_cost=NAN),
        make_ride(2, travel_cost=1.0),
        ride_without_location,
    ]
    table.append(make_dataframe(spark, "rides", rides))
    assert [
        warehouse.backfill_fares(table.read(), table).count() for _ in range(2)
    ] == [1, 0]
    assert_rows(
        table.read().select("ride_id", "travel_cost"), [(1, 27.07), (2, 1.0), (3, None)]
    )


@pytest.mark.parametrize(
    "query",
    [
        revenue.revenue_cluster_hour,
        revenue.revenue_table_merge,
        revenue.requests_to_revenue_report,
    ],
)
def test_rerun_does_not_double_count_revenue(spark, awkward, tmp_path, query):
    first_run = query(spark, awkward, str(tmp_path)).collect()
    second_run = query(spark, awkward, str(tmp_path)).collect()
    assert first_run
    assert_rows(list(map(tuple, second_run)), list(map(tuple, first_run)))


@pytest.mark.parametrize(
    "query", [revenue.revenue_last_day, revenue.requests_to_revenue_report]
)
def test_daily_reports_are_sorted_by_hour(spark, generated, query):
    hours = query(spark, generated).toArrow()["window_start"].to_pylist()
    assert len(set(hours)) > 1 and hours == sorted(hours)


# Synthetic bodies with timestamps that are unusually formatted or must be ignored.
@pytest.mark.parametrize(
    ("body", "last_day"),
    [
        ('{"agent_timestamp" :\n "2025-03-20T00:00:00"}', 20),
        ('{"agent\\u005ftimestamp": "2025-03-20T00:00:00"}', 20),
        ('{"agent_timestamp": "2025-03-\\u00320T00:00:00"}', 20),
        (
            '{"agent_timestamp": "2025-03-20T00:00:00", "was": {"agent_timestamp": "2024"}}',
            20,
        ),
        (
            '{"agent_timestamp": "2025-03-20", "agent_timestamp": "2025-03-01T00:00:00"}',
            10,
        ),
        ('{"agent_timestamp": "2025-03-20T00:00:00", "travel_cost": "1"}', 10),
    ],
)
def test_finds_latest_trip_date_in_old_upload(spark, body, last_day):
    recent_upload_ids = range(recency.PROBED_UPLOADS)
    rows = [
        make_upload(n, document(time=at(days=2)), time=at(days=2))
        for n in recent_upload_ids
    ]
    trips_df = recency.recent_trips(
        make_dataframe(spark, "ride_archive", [*rows, make_upload(-1, body)])
    )
    assert_rows(last_trip_day(trips_df), [(date(2025, 3, last_day),)])
