"""Clustering jobs and queries: train models, label trips and evaluate the current centres."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.centers import Centers
from tripflow.functions.geo import has_valid_coordinates
from tripflow.functions.numbers import (
    merged_trips_and_revenue,
    money_sum,
    trips_and_revenue,
)
from tripflow.operators import cluster_reports, kmeans, segments
from tripflow.operators.clusters import with_cluster
from tripflow.operators.decoding import archived_trips
from tripflow.operators.documents import flatten_points
from tripflow.operators.revenue import hourly_revenue
from tripflow.operators.segments import FEATURES, NUM_SEGMENTS, Scaling, SegmentModel
from tripflow.plans.landing import message_stamp, run_landing
from tripflow.plans.pricing import pricing_outputs, run_pricing
from tripflow.schemas import (
    CENTER,
    COORDINATES,
    DOUBLE,
    LONG,
    RECORD_KEY,
    RIDE_ID,
    struct,
)
from tripflow.sources import models, stores
from tripflow.sources.inputs import (
    read_centers,
    read_table_repartitioned,
    read_table,
    read_trips,
)
from tripflow.sources.layouts import ParquetLayout
from tripflow.sources.tables import VersionedTable
from tripflow.workspace import (
    cached,
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_small_dataframe,
)

_MODEL_DIGEST = "model"
_RELABELLED = ParquetLayout(
    struct(RIDE_ID, old_cluster_id=LONG, new_cluster_id=LONG, travel_cost=DOUBLE),
    ["ride_id"],
)


def _valid_coordinates(trips: DataFrame) -> DataFrame:
    return trips.filter(has_valid_coordinates("client", "driver")).select(*COORDINATES)


def store_segments(
    trips: DataFrame,
    root: str,
    k: int = NUM_SEGMENTS,
    model: SegmentModel | None = None,
) -> tuple[SegmentModel, VersionedTable]:
    """Train a segment model, and save it and the hourly revenue by segment under ``root``.

    Training is skipped if ``model`` is given. If the model matches the saved one, only the daily
    partitions covered by ``trips`` are overwritten. Any other model assigns different segment IDs,
    so the whole table is overwritten.
    """
    spark = trips.sparkSession
    model_path = f"{root}/segment_model"
    hourly = stores.revenue_table(spark, f"{root}/segment_revenue")
    columns = ["agent_timestamp", "confort", "travel_cost", *FEATURES]
    with cached(segments.with_features(trips).select(columns)) as valid_trips:
        model = model or SegmentModel.train(valid_trips, k)
        _, staged = run_concurrently(
            spark,
            lambda: models.save_model(spark, model_path, model),
            lambda: hourly.stage(hourly_revenue(model.label(valid_trips))),
        )
    snapshot = hourly.snapshot()
    digest = sha256(repr(model).encode()).hexdigest()
    partitions_to_replace = (
        staged.parts if snapshot.notes.get(_MODEL_DIGEST) == digest else snapshot.parts
    )
    hourly.publish(staged, partitions_to_replace, {_MODEL_DIGEST: digest})
    return model, hourly


def segment_revenue(model: SegmentModel, hourly: VersionedTable) -> DataFrame:
    """Return revenue by segment and comfort class, with centres in the original feature units."""
    spark = hourly.spark
    centers = create_small_dataframe(
        spark,
        (
            (cluster_id, *model.scaling.restore(center))
            for cluster_id, center in model.centers.items()
        ),
        struct(
            {"cluster_id": LONG},
            {f"center_{name}": DOUBLE for name in model.scaling.features},
        ),
    )
    totals = (
        hourly.read().groupBy("cluster_id", "confort").agg(*merged_trips_and_revenue())
    )
    return totals.join(centers, "cluster_id")


def price_and_land(requests: DataFrame, root: str) -> DataFrame:
    """Price and land raw requests under ``root``, and return the trips in the warehouse."""
    spark = requests.sparkSession
    results, quarantine = pricing_outputs(spark, root)
    trip_stores = stores.TripStores.under(spark, root)
    run_pricing(requests, results, quarantine)
    run_landing(results.published(), trip_stores, message_stamp)
    return flatten_points(trip_stores.warehouse.read())


def relabel(trips: DataFrame, old_centers: Centers, new_centers: Centers) -> DataFrame:
    """Add each trip's ``old_cluster_id`` and ``new_cluster_id``."""
    for name, centers in (
        ("old_cluster_id", old_centers),
        ("new_cluster_id", new_centers),
    ):
        trips = with_cluster(trips, centers).withColumnRenamed("cluster_id", name)
    return trips


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ride's nearest current centre and the distance to it.

    Distance is Euclidean over the client's and the driver's coordinates, in degrees.
    """
    trips = with_cluster(read_trips(spark, data_dir), read_centers(spark, data_dir))
    return trips.select("ride_id", "cluster_id", "center_distance")


def trip_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the location, cost and hour of each valid ride, and save the scaling parameters.

    Z-scores make degrees, euros and hours comparable. New trips must use the same scaling to be
    scored against a model.
    """
    trips = segments.with_features(read_trips(spark, data_dir))
    scaling = Scaling.measure(trips)
    models.save_scaling(
        spark, f"{resolve_output_dir(spark, output_dir)}/scaling", scaling
    )
    hour = F.col("hour").alias("hour_of_day")
    return scaling.standardize(trips).select("ride_id", hour, *scaling.columns)


def kmeans_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_SEGMENTS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Train and save the segment model on the stored rides, then reload it to label them.

    Rides need a finite cost and valid client and driver coordinates. ``features`` is any subset of
    ``FEATURES``. Cluster IDs start at 1 and are not stable across models.
    """
    trips = segments.with_features(read_trips(spark, data_dir))
    model_path = f"{resolve_output_dir(spark, output_dir)}/segment_model"
    models.save_model(spark, model_path, SegmentModel.train(trips, k, features))
    labelled = models.load_model(spark, model_path).label(trips)
    return labelled.select("ride_id", "cluster_id", "sq_distance")


def segment_archive_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit eight segments on the archive, and report revenue by segment and comfort class.

    Each row includes its segment's centre in degrees, euros and hours, which analysts use to name
    the segment.
    """
    trips = archived_trips(read_table_repartitioned(spark, data_dir, "ride_archive"))
    return segment_revenue(
        *store_segments(trips, resolve_output_dir(spark, output_dir))
    )


def requests_to_segment_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price and land the raw requests, fit segments on the warehouse, and label its trips.

    Each trip includes the total revenue of its segment and comfort class. As in production, each
    stage reads the persisted output of the previous one. Reruns add no rows to any store.
    """
    root = resolve_output_dir(spark, output_dir)
    trips = price_and_land(read_table(spark, data_dir, "ride_requests"), root)
    model, hourly = store_segments(trips, root)
    # A struct join key is null-safe, so rows with a null comfort class still match.
    join_key = F.struct("cluster_id", "confort").alias("group")
    totals = (
        hourly.read()
        .groupBy(join_key)
        .agg(money_sum("revenue_eur").alias("segment_revenue_eur"))
    )
    labelled = model.label(segments.with_features(trips))
    keyed_trips = labelled.select(
        *RECORD_KEY, "confort", "travel_cost", "cluster_id", join_key
    )
    return keyed_trips.join(materialize(totals), "group").drop("group")


def segment_drift(
    spark: SparkSession, data_dir: str, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Train segments on the stored rides, and compare their fit on later archived trips.

    The later trips form a holdout set. A large difference in a segment's share or mean squared
    distance between the two sets suggests that the model needs retraining.
    """
    training = segments.with_features(read_trips(spark, data_dir))
    archived = archived_trips(read_table_repartitioned(spark, data_dir, "ride_archive"))
    training_cutoff = training.select(F.max("agent_timestamp")).scalar()
    holdout = segments.with_features(
        archived.filter(F.col("agent_timestamp") > training_cutoff)
    )
    return segments.compare_fit(SegmentModel.train(training, k), training, holdout)


def kmeans_lloyd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, steps: int = 10
) -> DataFrame:
    """Refine the current centres for a fixed number of k-means iterations, and save the result.

    Refinement is deterministic and preserves cluster IDs, so reports stay comparable over time.
    """
    with cached(_valid_coordinates(read_trips(spark, data_dir))) as points:
        centers = kmeans.refine_centers(points, read_centers(spark, data_dir), steps)
        cluster_stats = kmeans.assign_points(points, centers)
    models.save_centers(
        spark, f"{resolve_output_dir(spark, output_dir)}/refined_centers", centers
    )
    metrics = {
        cluster_id: (stats.count, stats.sq_error)
        for cluster_id, stats in cluster_stats.items()
    }
    rows = (
        (cluster_id, *center, *metrics.get(cluster_id, (0, 0.0)))
        for cluster_id, center in centers.items()
    )
    return create_small_dataframe(
        spark, rows, struct(CENTER, trips=LONG, sq_error=DOUBLE)
    )


def kmeans_choose_k(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = (2, 4, 8, 16, 32)
) -> DataFrame:
    """Fit geographic zones for several cluster counts, to choose ``k`` by the elbow method.

    Zones are fitted on client coordinates only. Compare ``total_sq_error`` across successive values
    of ``k``.
    """
    return segments.compare_zone_counts(read_trips(spark, data_dir), counts)


def cluster_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, steps: int = 5
) -> DataFrame:
    """Retrain the centres on the archive, relabel all rides, and summarize cluster reassignments.

    Both the old and the new centres are saved, so that the change can be reviewed before it is
    adopted.
    """
    root = resolve_output_dir(spark, output_dir)
    old_centers = read_centers(spark, data_dir)
    with cached(
        _valid_coordinates(
            archived_trips(read_table_repartitioned(spark, data_dir, "ride_archive"))
        )
    ) as points:
        new_centers = kmeans.refine_centers(points, old_centers, steps)
    labels = VersionedTable(spark, f"{root}/ride_clusters", _RELABELLED)
    run_concurrently(
        spark,
        lambda: models.save_centers(spark, f"{root}/old_centers", old_centers),
        lambda: models.save_centers(spark, f"{root}/new_centers", new_centers),
        lambda: labels.replace_all(
            relabel(read_trips(spark, data_dir), old_centers, new_centers),
            regroup=False,
        ),
    )
    return (
        labels.read()
        .groupBy("old_cluster_id", "new_cluster_id")
        .agg(*trips_and_revenue())
    )


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cohesion and separation of the current clusters.

    A low ``davies_bouldin`` and a ``silhouette`` near 1 indicate a well-separated cluster. Trips
    with invalid coordinates are excluded.
    """
    trips = read_trips(spark, data_dir)
    centers = read_centers(spark, data_dir)
    return cluster_reports.measure_quality(trips, centers)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the typical trip in each cluster, so that analysts can name the segments."""
    trips = read_trips(spark, data_dir)
    centers = read_centers(spark, data_dir)
    return cluster_reports.profile_clusters(trips, centers)


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% of each cluster's rides that are farthest from its centre.

    These often have bad coordinates. The fare is included because a position of (0, 0) or swapped
    latitude and longitude makes a short trip cost thousands.
    """
    trips = read_trips(spark, data_dir)
    centers = read_centers(spark, data_dir)
    return cluster_reports.find_outliers(trips, centers)
