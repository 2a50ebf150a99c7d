"""Dashboard queries over the stored rides: timeline, search, field statistics and estimates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import exploration, sketches
from tripflow.operators.clusters import with_cluster
from tripflow.operators.timelines import hourly_activity
from tripflow.sources.inputs import read_centers, read_trips
from tripflow.sources.layouts import ParquetLayout
from tripflow.sources.tables import VersionedTable
from tripflow.workspace import cached, resolve_output_dir


def daily_sketch_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the sketch table, which has one small row per day.

    ``sketches.estimate_active_users`` merges these rows to produce estimates for any period.
    """
    return VersionedTable(
        spark, path, ParquetLayout(sketches.DAILY_SKETCH_SCHEMA, ["trip_date"])
    )


def ride_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, active users and revenue per hour, zero-filling gaps such as outages."""
    return hourly_activity(read_trips(spark, data_dir))


def ride_search(
    spark: SparkSession,
    data_dir: str,
    fragment: str = "vel",
    days: float = 14,
    least_cost: float = 10,
    shown: int = 500,
) -> DataFrame:
    """Return the latest rides that match a name substring, a time window and a minimum cost.

    The window looks back ``days`` from the latest ride. ``total_hits`` counts all matches,
    including those beyond the ``shown`` limit.
    """
    trips = read_trips(spark, data_dir)
    return exploration.search_trips(
        trips, fragment, timedelta(days=days), least_cost, shown
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count, distinct count, range and mode of each document field."""
    return exploration.profile_fields(read_trips(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily client and driver sketches, and estimate daily and trailing-week active users.

    Daily distinct counts are not additive, but sketches can be merged, so any period can be
    estimated without rescanning the rides. The relative error is about 1%.
    """
    table = daily_sketch_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_people"
    )
    with cached(
        sketches.daily_user_sketches(read_trips(spark, data_dir))
    ) as daily_sketches:
        table.upsert(daily_sketches)
    return sketches.estimate_daily_and_weekly_users(table.read())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper fare quantiles by cluster and comfort class.

    Each estimate is an observed fare within 0.05% of the exact rank.
    """
    trips = with_cluster(read_trips(spark, data_dir), read_centers(spark, data_dir))
    return sketches.fare_quantiles(trips, ["cluster_id", "confort"])


def approx_frequent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that account for at least 0.2% of trips, without counting every name.

    These tend to be companies or shared accounts. The result may include false positives slightly
    below the threshold.
    """
    return sketches.frequent_clients(read_trips(spark, data_dir))
