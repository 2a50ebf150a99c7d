"""Tests for model training. Results are not fixed, so the tests check properties of a good fit."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.comparing import (
    assert_rows,
    collect_dicts,
    run_sql,
    read_input_rows,
    collect_tuples,
)
from tests.samples import at, document, make_ride, trips, make_upload, write_tables
from tripflow.operators.documents import PARTIES
from tripflow.operators.seeding import Candidates
from tripflow.operators.segments import FEATURES, Scaling, SegmentModel, with_features
from tripflow.plans import clustering, common_sql
from tripflow.plans.archive import archive_external_table
from tripflow.schemas import RECORD_KEY
from tripflow.sources import models
from tripflow.sources.inputs import read_trips

parametrize_tables = pytest.mark.parametrize("tables", ["generated", "awkward"])


def extract_training_features(documents: list[dict]) -> tuple[list[dict], np.ndarray]:
    """Return the documents that are valid for training and their feature matrix."""
    valid_docs, rows = [], []
    for doc in documents:
        coords = plain_python.position(doc, *PARTIES)
        if coords and plain_python.is_finite(doc["travel_cost"]):
            valid_docs.append(doc)
            rows.append([*coords, doc["travel_cost"], doc["agent_timestamp"].hour])
    return valid_docs, np.array(rows)


def sq_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def total_sum_of_squares(points: np.ndarray) -> float:
    return ((points - points.mean(axis=0)) ** 2).sum()


def assert_converged(
    points: np.ndarray, centers: np.ndarray, explains: float = 0.0
) -> np.ndarray:
    """Assert that k-means has approximately converged with no empty clusters; return the labels."""
    distances = sq_distances(points, centers)
    labels = distances.argmin(axis=1)
    inertia = distances.min(axis=1).sum()
    assert set(labels) == set(range(len(centers)))
    assert (
        sum(total_sum_of_squares(points[labels == label]) for label in set(labels))
        >= 0.98 * inertia
    )
    assert inertia <= (1 - explains) * total_sum_of_squares(points)
    return labels


@parametrize_tables
def test_kmeans_train_saves_converged_model_and_labels_rides(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    labelled_df = clustering.kmeans_train(spark, data_dir, str(tmp_path))
    model = models.load_model(spark, str(tmp_path / "segment_model"))
    assert list(model.centers) == list(range(1, 9))

    rides, raw_features = extract_training_features(read_input_rows(data_dir, "rides"))
    points = (raw_features - raw_features.mean(axis=0)) / raw_features.std(
        axis=0, ddof=1
    )
    centers = np.array(list(model.centers.values()))
    labels = assert_converged(points, centers, explains=0.3)
    min_sq_distances = sq_distances(points, centers).min(axis=1)
    ids = [row["ride_id"] for row in rides]
    assert_rows(
        labelled_df, list(zip(ids, (labels + 1).tolist(), min_sq_distances.tolist()))
    )


@parametrize_tables
def test_segment_revenue_matches_reported_centers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = collect_dicts(clustering.segment_archive_revenue(spark, data_dir))
    archived = collect_dicts(archive_external_table(spark, data_dir))
    for trip in archived:
        for party in PARTIES:
            trip[f"{party}_location"] = {
                axis: trip[f"{party}_{axis}"] for axis in ("lat", "lon")
            }
    documents, raw_features = extract_training_features(archived)

    reported = {
        row["cluster_id"]: [row[f"center_{name}"] for name in FEATURES]
        for row in report
    }
    centers = np.array([reported[cluster_id] for cluster_id in range(1, 9)])
    stddevs = raw_features.std(axis=0, ddof=1)
    labels = assert_converged(raw_features / stddevs, centers / stddevs, explains=0.3)
    costs = {}
    for doc, label in zip(documents, labels.tolist()):
        costs.setdefault((label + 1, doc["confort"]), []).append(doc["travel_cost"])
    assert_rows(
        [
            (row["cluster_id"], row["confort"], row["trips"], row["revenue_eur"])
            for row in report
        ],
        [(*group, len(amounts), sum(amounts)) for group, amounts in costs.items()],
    )


@parametrize_tables
def test_choose_k_converges_and_reports_correct_totals_for_each_k(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    report = collect_dicts(clustering.kmeans_choose_k(spark, data_dir))
    positions = (
        plain_python.position(row, "client")
        for row in read_input_rows(data_dir, "rides")
    )
    points = np.array([position for position in positions if position])
    for k in (2, 4, 8, 16, 32):
        zones = [row for row in report if row["k"] == k]
        assert sorted(zone["cluster_id"] for zone in zones) == list(range(1, k + 1))
        centers = np.array([[zone["center_lat"], zone["center_lon"]] for zone in zones])
        labels = assert_converged(points, centers, explains=0.8 if k == 32 else 0.0)
        sq_errors = np.bincount(labels, sq_distances(points, centers).min(axis=1))
        assert [zone["trips"] for zone in zones] == np.bincount(labels).tolist()
        assert [zone["sq_error"] for zone in zones] == pytest.approx(sq_errors)
        assert [zone["total_sq_error"] for zone in zones] == pytest.approx(
            [sq_errors.sum()] * k
        )


@parametrize_tables
def test_request_segments_converge_with_correct_revenue(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_dicts(
        clustering.requests_to_segment_revenue(spark, data_dir).orderBy(*RECORD_KEY)
    )
    valid_predicate = f"isfinite(travel_cost) AND {common_sql.on_globe(*PARTIES)}"
    priced = run_sql(
        f"""SELECT msg_partition, msg_offset, confort, travel_cost, {common_sql.COORDINATE_COLUMNS},
        hour(msg_time) FROM {common_sql.PRICED_REQUESTS} WHERE {valid_predicate} ORDER BY 1, 2""",
        data_dir,
    )
    assert_rows(
        [tuple(row.values())[:4] for row in rows],
        [row[:4] for row in collect_tuples(priced)],
    )

    raw_features = np.array([row[3:] for row in collect_tuples(priced)])
    points = raw_features / raw_features.std(axis=0)
    labels = np.array([row["cluster_id"] for row in rows])
    centers = np.array([points[labels == label].mean(axis=0) for label in range(1, 9)])
    inertia = ((points - centers[labels - 1]) ** 2).sum()
    assert 0.97 * inertia < sq_distances(points, centers).min(axis=1).sum()
    assert inertia <= 0.7 * total_sum_of_squares(points)
    totals = Counter()
    for row in rows:
        totals[row["cluster_id"], row["confort"]] += row["travel_cost"]
    expected = [totals[row["cluster_id"], row["confort"]] for row in rows]
    assert [row["segment_revenue_eur"] for row in rows] == pytest.approx(expected)


def test_drift_is_measured_on_trips_after_training(spark, tmp_path):
    rides = [
        make_ride(n, travel_cost=cost)
        for n, cost in enumerate([10.0, 10.0, 10.0, 30.0])
    ]
    archived = [(0, 10.0), (1, 40.0), (2, 50.0), (2, None)]
    uploads = [
        make_upload(n, document(time=at(days=day), travel_cost=cost))
        for n, (day, cost) in enumerate(archived)
    ]
    data_dir = write_tables(tmp_path, rides=rides, ride_archive=uploads)
    assert_rows(
        clustering.segment_drift(spark, data_dir),
        [(1, 3, 0.75, 0.0, 0, 0.0, None), (2, 1, 0.25, 0.0, 2, 1.0, 2.5)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "kmeans_train",
        "segment_archive_revenue",
        "segment_drift",
        "kmeans_choose_k",
        "requests_to_segment_revenue",
    ],
)
def test_empty_input_returns_no_clusters(spark, empty, name):
    assert getattr(clustering, name)(spark, empty).collect() == []


def test_cluster_count_equals_distinct_points_when_k_is_larger(spark):
    costs = [5.0, 5.000001, 5.000002, 900.0] * 5
    rides_df = with_features(
        trips(spark, [make_ride(n, travel_cost=cost) for n, cost in enumerate(costs)])
    )
    model = SegmentModel.train(rides_df, k=8)
    assert_rows(
        model.label(rides_df).groupBy("cluster_id").count(),
        [(n, 5) for n in (1, 2, 3, 4)],
    )


def test_training_is_robust_to_outliers_and_noise(spark):
    row_id = F.col("id")
    noise = F.when(row_id % 100 == 1, F.hash("id") / 2**31 * 20).otherwise(0.0)
    features = {"town": row_id % 6 * 10.0 + noise, "cost": (row_id < 2).cast("double")}
    rides_df = spark.range(300_000).withColumns(features)
    labelled_df = SegmentModel.train(rides_df, k=7, features=list(features)).label(
        rides_df
    )
    sizes = sorted(
        row["count"] for row in labelled_df.groupBy("cluster_id").count().collect()
    )
    assert sizes == pytest.approx([2, *[50_000] * 6], rel=0.02)


def test_seed_weights_sum_to_row_count_and_model_is_partition_independent(
    spark, generated
):
    rides_df = with_features(read_trips(spark, generated))
    assert (
        Candidates.draw(rides_df.select(*FEATURES), k=8, seed=0).weights.sum()
        == rides_df.count()
    )
    baseline, repartitioned = (
        SegmentModel.train(df).centers for df in (rides_df, rides_df.repartition(5))
    )
    assert np.array(list(baseline.values())) == pytest.approx(
        np.array(list(repartitioned.values()))
    )


def test_model_with_custom_features_labels_unseen_trips(spark):
    def make_rides_df(*hours: int):
        rides = [
            make_ride(hour, time=at(hours=hour), travel_cost=99.0 * (hour % 2))
            for hour in hours
        ]
        return with_features(trips(spark, rides))

    model = SegmentModel.train(
        make_rides_df(1, 2, 4, 19, 20, 22), k=2, features=["hour"]
    )
    labelled_df = model.label(make_rides_df(0, 3, 18, 21)).select(
        "ride_id", "cluster_id"
    )
    assert_rows(labelled_df, [(0, 1), (3, 1), (18, 2), (21, 2)])


def test_saved_scaling_matches_feature_mean_and_stddev(spark, awkward, tmp_path):
    clustering.trip_features(spark, awkward, str(tmp_path))
    scaling = models.load_scaling(spark, str(tmp_path / "scaling"))
    _, raw_features = extract_training_features(read_input_rows(awkward, "rides"))
    assert scaling.means == pytest.approx(raw_features.mean(axis=0))
    assert scaling.deviations == pytest.approx(raw_features.std(axis=0, ddof=1))


def test_constant_features_have_zero_stddev_across_partitions(spark):
    rides_df = with_features(
        trips(spark, [make_ride(n) for n in range(343)]).repartition(7)
    )
    assert Scaling.measure(rides_df).deviations == (0.0,) * len(FEATURES)


@pytest.mark.parametrize("unit", [1e-200, 1.0, 1e200])
def test_cost_standardization_is_scale_invariant(spark, tmp_path, unit):
    rides = [
        make_ride(n, travel_cost=cost * unit) for n, cost in enumerate([0, 0, 0, 4])
    ]
    features_df = clustering.trip_features(spark, write_tables(tmp_path, rides=rides))
    assert_rows(
        features_df.select("ride_id", "z_cost"),
        [(0, -0.5), (1, -0.5), (2, -0.5), (3, 1.5)],
    )
