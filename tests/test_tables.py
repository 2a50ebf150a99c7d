"""Tests for output tables under retries, crashes and concurrent writes."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import assert_rows, list_data_files
from tests.samples import NAN, at, make_dataframe, make_ride
from tripflow.sources import stores, tables


@pytest.fixture
def rides(spark):
    def make_rides(*ids_and_days: tuple[int, int], **fields):
        rows = [
            make_ride(ride_id, time=at(days=day), **fields)
            for ride_id, day in ids_and_days
        ]
        return make_dataframe(spark, "rides", rows)

    return make_rides


@pytest.fixture
def warehouse(spark, tmp_path):
    return stores.warehouse_table(spark, str(tmp_path / "warehouse"))


def ids(df) -> list[int]:
    return sorted(row.ride_id for row in df.collect())


@pytest.mark.parametrize("make_table", [stores.warehouse_table, stores.json_archive])
def test_append_new_skips_existing_keys(spark, tmp_path, rides, make_table):
    table = make_table(spark, str(tmp_path / "table"))
    assert not table.exists() and ids(table.read()) == []
    table.append_new(rides((1, 0), (2, 1)))
    table.append_new(rides((2, 1), (3, 1), (4, 2)))
    assert ids(table.read()) == [1, 2, 3, 4]
    assert ids(table.read(["2025-03-09", "2031-01-01"])) == [2, 3]


def test_key_lookup_prunes_unrelated_partitions(warehouse, rides, tmp_path):
    warehouse.append(rides((1, 0), (2, 1)))
    [other_partition_file] = [
        path for path in list_data_files(tmp_path) if "2025-03-08" in str(path)
    ]
    other_partition_file.write_text(
        "corrupted on purpose, so that reading it would fail"
    )
    assert ids(warehouse.missing(rides((2, 1), (3, 1)))) == [3]


def test_key_lookup_for_small_batch_does_not_grow_with_partition_size(spark, warehouse):
    def make_rides_at(*minutes: int):
        return make_dataframe(
            spark, "rides", [make_ride(n, time=at(minutes=n)) for n in minutes]
        )

    for start in (0, 700):
        warehouse.append(make_rides_at(*range(start, start + 700)))
        assert ids(warehouse.around(make_rides_at(3, 650, 1_439))) == [3, 650]
    scattered_df = make_rides_at(*range(0, 1_430, 11))
    assert ids(warehouse.missing(scattered_df)) == [1_408, 1_419]


def test_key_lookup_handles_pre_gregorian_timestamps(spark, warehouse):
    pre_gregorian_df = make_dataframe(
        spark, "rides", [make_ride(1, time=at().replace(year=1_000))]
    )
    warehouse.append(pre_gregorian_df)
    assert ids(warehouse.missing(pre_gregorian_df)) == []


def test_key_lookup_works_within_and_above_broadcast_limit(
    warehouse, rides, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 2)
    monkeypatch.setattr(tables, "MAX_STRETCHES", 0)
    warehouse.append(rides((1, 0), (2, 0), (3, 0), (4, 0)))
    assert ids(warehouse.missing(rides((1, 0), (2, 0), (9, 0)))) == [9]
    assert ids(warehouse.missing(rides((1, 0), (2, 0), (3, 0), (4, 0), (9, 0)))) == [9]


def test_uncommitted_files_from_killed_job_are_ignored(spark, tmp_path, rides):
    archive = stores.json_archive(spark, str(tmp_path))
    # Simulate a completed task's output that is still awaiting the job commit.
    uncommitted_dir = (
        tmp_path / "_temporary/0/task_202503080000_0001_m_000000/trip_date=2025-03-08"
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000.txt").write_text('{"ride_id": 1}\n')
    archive.append_new(rides((1, 0)))
    assert ids(archive.read()) == [1]


def test_upsert_replaces_rows_and_rewrites_only_affected_partitions(
    warehouse, rides, tmp_path
):
    warehouse.append(rides((1, 0), (2, 1), (3, 1), travel_cost=1.0))
    files_before = list_data_files(tmp_path)
    warehouse.upsert(rides((3, 1), (4, 1), travel_cost=None))
    actual_df = warehouse.read().select("ride_id", "travel_cost")
    assert_rows(actual_df, [(1, 1.0), (2, 1.0), (3, None), (4, None)])
    assert files_before < list_data_files(tmp_path)
    assert {path.parent.name for path in list_data_files(tmp_path) - files_before} == {
        "trip_date=2025-03-09"
    }


def test_failed_write_leaves_table_unchanged_and_does_not_block_next_write(
    warehouse, rides
):
    warehouse.append(rides((1, 0)))
    failing_expr = F.when(
        F.col("ride_id") == 1, F.raise_error(F.lit("lost"))
    ).otherwise(1.0)
    with pytest.raises(SparkRuntimeException):
        warehouse.replace_all(warehouse.read().withColumn("travel_cost", failing_expr))
    warehouse.stage(rides((9, 0)))
    assert ids(warehouse.read()) == [1]

    warehouse.append(rides((2, 0)))
    assert ids(warehouse.read()) == [1, 2]
    assert ids(warehouse.read(after_version=1)) == [2]


def test_reader_keeps_its_snapshot_and_superseded_paths_are_reported_unused(
    warehouse, rides
):
    warehouse.append(rides((1, 0)))
    old_snapshot_df = warehouse.read()
    warehouse.replace_all(rides((2, 1)))
    assert ids(old_snapshot_df) == [1] and ids(warehouse.read()) == [2]
    unused_dir, snapshot_path = warehouse.unused_paths()
    assert all(unused_dir in file for file in old_snapshot_df.inputFiles())
    assert snapshot_path.endswith("0001.json")


def test_expiring_replaced_partition_preserves_other_partitions_from_same_write(
    warehouse, rides
):
    warehouse.append(rides((1, 0), (2, 1)))
    warehouse.replace_parts(rides((3, 1)))
    unused_dir, _ = warehouse.unused_paths()
    assert unused_dir.endswith("2025-03-09")
    shutil.rmtree(unused_dir)
    assert ids(warehouse.read()) == [1, 3]


def test_view_tracks_commits_and_direct_read_fails_instead_of_double_counting(
    spark, warehouse, rides
):
    warehouse.add_view("current_rides")
    assert ids(spark.table("current_rides")) == []
    warehouse.append(rides((1, 0), (2, 1)))
    stores.warehouse_table(spark, warehouse.path).replace_parts(rides((2, 1), (3, 1)))
    warehouse.stage(rides((9, 0)))
    assert ids(spark.table("current_rides")) == [1, 2, 3]
    assert ids(
        spark.sql("SELECT * FROM current_rides WHERE trip_date = '2025-03-09'")
    ) == [2, 3]
    with pytest.raises(Exception, match="publish-view"):
        spark.read.schema(warehouse.layout.schema).parquet(warehouse.path).collect()


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse, rides):
    staged_write = warehouse.stage(rides((1, 0)))
    stores.warehouse_table(spark, warehouse.path).append(rides((2, 0)))
    with pytest.raises(FileExistsError):
        warehouse.publish(staged_write)
    assert ids(warehouse.read()) == [2]


def test_idle_reader_finds_latest_version_after_snapshot_expiration(
    spark, warehouse, rides
):
    idle_table = stores.warehouse_table(spark, warehouse.path)
    idle_table.append(rides((1, 0)))
    for ride_id in (2, 3):
        warehouse.append(rides((ride_id, 0)))
    for snapshot_path in warehouse.unused_paths():
        Path(snapshot_path).unlink()
    assert ids(idle_table.read()) == [1, 2, 3]


def test_json_lines_preserve_nulls_and_write_nan_unquoted(spark, tmp_path, rides):
    archive = stores.json_archive(spark, str(tmp_path / "archive"))
    archive.append(
        rides((1, 0), confort=None, travel_cost=NAN, client_nom="NaN", driver=None)
    )
    [file] = list_data_files(tmp_path)
    record = json.loads(file.read_text(), parse_constant=lambda name: f"bare {name}")
    assert record["travel_cost"] == "bare NaN" and record["client_nom"] == "NaN"
    assert record["confort"] is None and record["driver_location"] is None
    assert record["client_location"] == {"lat": 46.0, "lon": 0.0}
    assert record["agent_timestamp"] == "2025-03-08T00:00:00"
    assert_rows(
        archive.read().select("travel_cost", "trip_date"), [(NAN, date(2025, 3, 8))]
    )
