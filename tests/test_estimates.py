"""Tests that compare approximate aggregations and samples with exact results."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.comparing import assert_rows, collect_dicts, read_input_rows, collect_tuples
from tripflow.operators import sketches
from tripflow.operators.maps import sample_points
from tripflow.plans import clustering, dashboard, maps
from tripflow.sources.inputs import read_trips


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def names(rides: list[dict], party: str) -> int:
    return len({ride[f"{party}_nom"] for ride in rides} - {None})


def test_approx_active_users_are_within_tolerance(spark, data_dir):
    rides_by_day = defaultdict(list)
    for ride in read_input_rows(data_dir, "rides"):
        rides_by_day[ride["agent_timestamp"].date()].append(ride)
    report = collect_dicts(dashboard.approx_active_users(spark, data_dir))
    assert sorted(row["trip_date"] for row in report) == sorted(rides_by_day)

    for row in report:
        day = row["trip_date"]
        rides_7d = [
            ride
            for d in rides_by_day
            if 0 <= (day - d).days < 7
            for ride in rides_by_day[d]
        ]
        assert row["trips"] == len(rides_by_day[day])
        for party in ("client", "driver"):
            assert row[f"{party}s"] == pytest.approx(
                names(rides_by_day[day], party), rel=0.03
            )
            assert row[f"{party}s_7d"] == pytest.approx(
                names(rides_7d, party), rel=0.03
            )


def test_stored_sketches_support_arbitrary_date_ranges(spark, generated, tmp_path):
    dashboard.approx_active_users(spark, generated, str(tmp_path))
    sketches_df = dashboard.daily_sketch_table(
        spark, str(tmp_path / "daily_people")
    ).read()
    estimate = sketches.estimate_active_users(
        sketches_df.filter(F.col("trip_date") >= date(2025, 3, 1))
    ).first()
    march_rides = [
        ride
        for ride in read_input_rows(generated, "rides")
        if ride["agent_timestamp"].month == 3
    ]
    assert estimate.clients == pytest.approx(names(march_rides, "client"), rel=0.03)


def test_fare_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    cluster_by_ride = {
        row[0]: row[1]
        for row in collect_tuples(clustering.assign_clusters(spark, data_dir))
    }
    fares_by_group = defaultdict(list)
    for ride in read_input_rows(data_dir, "rides"):
        if plain_python.is_finite(ride["travel_cost"]):
            fares_by_group[cluster_by_ride[ride["ride_id"]], ride["confort"]].append(
                ride["travel_cost"]
            )
    report = collect_dicts(dashboard.approx_fare_quantiles(spark, data_dir))
    assert len(report) == len(fares_by_group)

    for row in report:
        sorted_fares = sorted(fares_by_group[row["cluster_id"], row["confort"]])
        assert (
            row["trips"] == len(sorted_fares) and row["p50"] <= row["p90"] <= row["p99"]
        )
        for name, quantile in sketches.FARE_QUANTILES.items():
            ranks = [
                rank
                for rank, fare in enumerate(sorted_fares, start=1)
                if fare == row[name]
            ]
            rank_error = min(abs(rank - quantile * len(sorted_fares)) for rank in ranks)
            assert rank_error <= 0.001 * len(sorted_fares) + 1


def assert_frequency_estimates(report: list[dict], counts: Counter) -> None:
    total = counts.total()
    estimates = {row["client_nom"]: row["trips"] for row in report}
    assert {
        name for name, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    assert all(row["named_trips"] == total for row in report)
    for name, estimate in estimates.items():
        assert (
            counts[name] >= 0.001 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )


def test_finds_all_frequent_clients(spark, data_dir):
    clients = (ride["client_nom"] for ride in read_input_rows(data_dir, "rides"))
    counts = Counter(name for name in clients if name is not None)
    assert_frequency_estimates(
        collect_dicts(dashboard.approx_frequent_clients(spark, data_dir)), counts
    )


def test_finds_frequent_clients_when_cardinality_exceeds_sketch_capacity(spark):
    name = (
        F.when(F.col("id") % 500 < 3, F.col("id") % 500)
        .otherwise(F.col("id"))
        .cast("string")
    )
    rides_df = spark.range(400_000, numPartitions=3).select(name.alias("client_nom"))
    counts = Counter(rides_df.toArrow()["client_nom"].to_pylist())
    assert_frequency_estimates(
        collect_dicts(sketches.frequent_clients(rides_df)), counts
    )


def test_stratified_sample_is_unbiased_and_weights_sum_to_cell_count(spark, data_dir):
    rides_by_cell = defaultdict(dict)
    for ride in read_input_rows(data_dir, "rides"):
        if location := plain_python.position(ride, "client"):
            rides_by_cell[tuple(math.floor(degrees * 16) for degrees in location)][
                ride["ride_id"]
            ] = location
    sample = collect_dicts(maps.map_point_sample(spark, data_dir))
    assert len({row["ride_id"] for row in sample}) == len(sample)
    sample_sizes = Counter((row["cell_lat"], row["cell_lon"]) for row in sample)
    assert sample_sizes == {
        cell: min(len(rides), 20) for cell, rides in rides_by_cell.items()
    }

    below_median = []
    for row in sample:
        rides = rides_by_cell[row["cell_lat"], row["cell_lon"]]
        assert [row["client_lat"], row["client_lon"]] == rides[row["ride_id"]]
        assert row["weight"] == len(rides) / min(len(rides), 20)
        if len(rides) > 20:
            below_median.append(row["ride_id"] < median(rides))
    assert abs(sum(below_median) - len(below_median) / 2) <= 2 * math.sqrt(
        len(below_median)
    )


def test_sample_depends_on_seed_but_not_row_order(spark, generated):
    rides_df = read_trips(spark, generated)
    sample = collect_tuples(sample_points(rides_df, seed=5))
    assert_rows(sample_points(rides_df.repartition(5), seed=5), sample)
    assert set(collect_tuples(sample_points(rides_df, seed=6))) != set(sample)
