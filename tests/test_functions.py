"""Tests that compare column expressions with hand-computed values."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.comparing import assert_rows, collect_tuples
from tests.samples import INF, NAN, make_ride, trips
from tripflow.functions import times
from tripflow.functions.fares import trip_fare
from tripflow.functions.geo import haversine_km, map_tile
from tripflow.functions.numbers import money_sum
from tripflow.functions.text import contains_fragment, normalize_label_column
from tripflow.operators.clusters import get_clustered_trips, with_cluster


def evaluate(spark, *columns):
    [row] = collect_tuples(
        spark.range(1).select(*(c.alias(f"c{n}") for n, c in enumerate(columns)))
    )
    return row if len(row) > 1 else row[0]


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ((46.0, 0.0), (47.5, -1.25)),
        ((46.0, 0.0), (46.0, 0.0)),
        ((12.0, 179.99), (12.0, -179.99)),
        ((33.3, 20.0), (-33.3, -160.0)),
        ((90.0, 0.0), (-90.0, 0.0)),
        ((999.0, 0.0), (46.0, 400.0)),
    ],
)
def test_haversine_is_symmetric_and_matches_great_circle_distance(spark, start, end):
    forward_km, reverse_km = evaluate(
        spark,
        haversine_km(*map(F.lit, start + end)),
        haversine_km(*map(F.lit, end + start)),
    )
    assert (
        forward_km
        == reverse_km
        == pytest.approx(plain_python.distance_km(start, end), abs=1e-3)
    )


@pytest.mark.parametrize("coordinate", [NAN, INF])
def test_haversine_returns_nan_for_non_finite_coordinates(spark, coordinate):
    assert math.isnan(
        evaluate(spark, haversine_km(*map(F.lit, (coordinate, 0.0, 1.0, 1.0))))
    )


def test_fare_multiplier_requires_exact_label_match(spark):
    labels = ["standard", "medium", "hight", "high", "Medium", " medium", "", None]
    fares = (
        trip_fare(F.lit(2.0), F.lit(10.0), F.lit(label).cast("string"))
        for label in labels
    )
    assert evaluate(spark, *fares) == (20, 30, 40, 20, 20, 20, 20, 20)


def test_money_sum_is_exact_and_ignores_non_finite_values(spark):
    amounts_df = spark.range(1).select(
        F.explode(F.lit([0.1, 0.2, -0.3, NAN, INF])).alias("amount")
    )
    assert amounts_df.select(money_sum("amount")).first()[0] == 0
    assert (
        amounts_df.filter(F.isnan("amount")).select(money_sum("amount")).first()[0]
        is None
    )


@pytest.mark.parametrize(
    "text",
    ["2025-03-09T02:30:00", "2025-03-09T05:30:00.000010", "1969-12-31T23:59:59.500000"],
)
def test_timestamp_parse_and_format_round_trip(spark, text):
    timestamp = times.parse_timestamp(F.lit(text))
    expected = datetime.fromisoformat(text).replace(tzinfo=UTC)
    assert evaluate(spark, timestamp, times.stamp_text(timestamp)) == (expected, text)


def test_date_and_time_functions_use_utc(spark):
    timestamp = F.lit(datetime(2025, 3, 10, 0, 59, 59, 999_999, tzinfo=UTC))
    time_functions = (
        times.utc_day,
        times.hour_of_day,
        times.week_start,
        times.object_label,
    )
    monday = date(2025, 3, 10)
    expected = (monday, 0, monday, "rides/20250310T005959.json")
    assert evaluate(spark, *(func(timestamp) for func in time_functions)) == expected


def test_map_boundary_falls_in_last_tile(spark):
    assert evaluate(spark, *map_tile(F.lit(-85.0), F.lit(180.0), zoom=3)) == (7, 7)


def test_text_matching_folds_ascii_case_only(spark):
    cases = [("RaVEL", "vel"), ("VÉL", "vél"), ("a.c", "."), ("abc", ".")]
    matches = (contains_fragment(F.lit(text), fragment) for text, fragment in cases)
    assert evaluate(spark, *matches) == (True, False, True, False)
    assert evaluate(spark, normalize_label_column(F.lit(" ÉCO\t "))) == "Éco\t"


def test_cluster_assignment_breaks_ties_by_id_and_requires_finite_coordinates(spark):
    centers = {7: (0.0, 0.0, 0.0, 0.0), 3: (2.0, 0.0, 0.0, 0.0)}
    client_locations = [
        (0.5, 0.0),
        (1.0, 0.0),
        (1e200, 0.0),
        (NAN, 0.0),
        (INF, 0.0),
        None,
    ]
    rides = [
        make_ride(n, client=location, driver=(0.0, 0.0))
        for n, location in enumerate(client_locations)
    ]
    clustered_df = with_cluster(trips(spark, rides), centers)
    assert_rows(
        clustered_df.select("ride_id", "cluster_id", "center_distance"),
        [
            (0, 7, 0.5),
            (1, 3, 1.0),
            (2, 3, INF),
            (3, None, None),
            (4, None, None),
            (5, None, None),
        ],
    )


def test_cluster_assignment_handles_many_or_no_centers(spark):
    rides_df = trips(spark, [make_ride(1, client=(123.2, 0.0), driver=(0.0, 0.0))])
    centers = {n: (float(n), 0.0, 0.0, 0.0) for n in range(200)}
    assert with_cluster(rides_df, centers).first().cluster_id == 123
    assert with_cluster(rides_df, {}).first().cluster_id is None
    assert get_clustered_trips(rides_df, {}).isEmpty()
