"""Revenue jobs: the hourly aggregate table, the daily report built on it, and breakdowns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.centers import Centers
from tripflow.functions.numbers import merged_trips_and_revenue, money_sum
from tripflow.operators import revenue
from tripflow.operators.clusters import with_cluster
from tripflow.operators.decoding import (
    archived_trips,
    deduplicate_records,
    is_valid,
    deduplicate_by_record_key,
    rejected_records,
    result_trips,
)
from tripflow.operators.documents import flatten_points
from tripflow.operators.pricing import price_requests
from tripflow.operators.recency import recent_trips
from tripflow.plans.landing import landing_outcomes, message_stamp
from tripflow.plans.pricing import pricing_outputs
from tripflow.schemas import (
    DATE,
    DOUBLE,
    HOURLY_REVENUE,
    LONG,
    RECORD_ID,
    REVENUE_KEY,
    TEXT,
    TIME,
    struct,
)
from tripflow.sources import stores
from tripflow.sources.inputs import (
    read_centers,
    read_table_repartitioned,
    read_table,
    read_trips,
)
from tripflow.sources.json_files import ObjectFolder
from tripflow.sources.layouts import ParquetLayout
from tripflow.sources.tables import VersionedTable
from tripflow.sources.totals import RunningTotals, AggregationSpec
from tripflow.workspace import fan_out, resolve_output_dir

CLUSTERED_RESULT = struct(
    msg_time=TIME, cluster_id=LONG, confort=TEXT, travel_cost=DOUBLE
)
HOURLY_TALLY = AggregationSpec(
    entry=CLUSTERED_RESULT,
    layout=stores.HOURLY_LAYOUT,
    partials=revenue.as_hourly_rows,
    merge={"trips": F.sum, "revenue_eur": money_sum},
)
_MERGED_TALLY = AggregationSpec(
    entry=CLUSTERED_RESULT,
    layout=ParquetLayout(
        struct(HOURLY_REVENUE, postings=LONG),
        REVENUE_KEY,
        stores.PARTITION_BY_WINDOW_DATE,
    ),
    partials=lambda trips: revenue.as_hourly_rows(trips).withColumn(
        "postings", F.lit(0)
    ),
    merge={**HOURLY_TALLY.merge, "postings": F.sum},
)


def latest_day_report(hourly: VersionedTable) -> DataFrame:
    """Report the latest date partition of an hourly revenue table, found without scanning rows."""
    latest_partition = hourly.last_part()
    report_date = F.lit(latest_partition and date.fromisoformat(latest_partition)).cast(
        DATE
    )
    return revenue.day_report(
        hourly.read([latest_partition]), report_date, merged_trips_and_revenue()
    )


def last_archived_day(archive: ObjectFolder) -> date | None:
    """Return the date of the latest readable document, without scanning older date partitions."""
    for folder in archive.newest_days() or [archive]:
        if (
            latest_date := revenue.last_trip_day(archived_trips(folder.read()))
            .first()
            .latest_day
        ):
            return latest_date
    return None


def daily_report(report_date: date | None, postings: DataFrame) -> DataFrame:
    """Aggregate posted revenue for ``report_date`` by hour, comfort class and cluster."""
    aggregations = [money_sum("revenue_eur").alias("revenue_eur")]
    return revenue.day_report(postings, F.lit(report_date).cast(DATE), aggregations)


def rebuild_from_requests(
    requests: DataFrame, centers: Centers, root: str
) -> DataFrame:
    """Price, land and aggregate raw requests into tables under ``root``, and report the latest day.

    Documents are built directly from the priced columns to avoid a JSON round trip.
    """
    spark = requests.sparkSession
    _, quarantine = pricing_outputs(spark, root)
    warehouse = stores.warehouse_table(spark, f"{root}/rebuilt_warehouse", RECORD_ID)
    hourly = stores.revenue_table(spark, f"{root}/hourly_revenue")
    fan_out(
        landing_outcomes(price_requests(deduplicate_records(requests)), message_stamp),
        lambda outcomes: warehouse.append_new(outcomes.filter(is_valid())),
        lambda outcomes: quarantine.append_new(rejected_records(outcomes)),
    )
    trips = with_cluster(flatten_points(warehouse.read()), centers)
    hourly.replace_parts(revenue.hourly_revenue(trips))
    return latest_day_report(hourly)


def clustered_results(results: DataFrame, centers: Centers) -> DataFrame:
    """Return well-formed priced records, deduplicated, with the columns hourly revenue needs."""
    trips = with_cluster(result_trips(results), centers)
    return deduplicate_by_record_key(trips, *CLUSTERED_RESULT.names)


def merged_revenue(
    spark: SparkSession, path: str, postings: DataFrame
) -> RunningTotals:
    """Open an incremental hourly revenue table, seeding it with ``postings`` if it is new."""
    totals = RunningTotals(spark, path, _MERGED_TALLY)
    if not totals.table.exists():
        initial_totals = postings.groupBy(REVENUE_KEY).agg(
            F.lit(0).cast(LONG).alias("trips"),
            money_sum("revenue_eur").alias("revenue_eur"),
            F.count("*").alias("postings"),
        )
        totals.table.append(initial_totals)
    return totals


def merge_results(results: DataFrame, centers: Centers, totals: RunningTotals) -> None:
    """Merge priced trips into the hourly revenue totals, skipping those already counted."""
    totals.add(clustered_results(results, centers))


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's date: the latest landing date of any archived trip."""
    return revenue.last_trip_day(
        recent_trips(read_table(spark, data_dir, "ride_archive"))
    )


def revenue_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posted revenue by hour, comfort class and cluster for the archive's latest day.

    The date comes from the latest readable document, not the current date or the revenue table,
    so the report is empty until that day's revenue has been posted.
    """
    report_date = latest_day(spark, data_dir).first().latest_day
    return daily_report(report_date, read_table(spark, data_dir, "revenue_postings"))


def requests_to_revenue_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and hourly revenue from raw requests, and report the latest day.

    Runs the full pipeline as one batch, to backfill after data loss or a tariff correction.
    """
    requests = read_table(spark, data_dir, "ride_requests")
    centers = read_centers(spark, data_dir)
    return rebuild_from_requests(
        requests, centers, resolve_output_dir(spark, output_dir)
    )


def revenue_cluster_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hourly revenue table from stored rides, overwriting the affected date partitions.

    Rides with incomplete coordinates or no comfort class are grouped under null keys, so that the
    totals always reconcile with the warehouse.
    """
    hourly = stores.revenue_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/hourly_revenue"
    )
    trips = with_cluster(read_trips(spark, data_dir), read_centers(spark, data_dir))
    hourly.replace_parts(revenue.hourly_revenue(trips))
    return hourly.read().select(HOURLY_REVENUE.names)


def revenue_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the result topic into posted revenue and return each row with its change type.

    Only date partitions with new trips are rewritten, regardless of their age. Previously merged
    records are not counted again.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/merged_revenue"
    totals = merged_revenue(
        spark, path, read_table(spark, data_dir, "revenue_postings")
    )
    results = read_table_repartitioned(spark, data_dir, "ride_results")
    merge_results(results, read_centers(spark, data_dir), totals)
    trip_count = F.col("trips")
    posting_count = F.col("postings")
    change_kind = (
        F.when(trip_count == 0, "kept")
        .when(posting_count == 0, "inserted")
        .otherwise("updated")
    )
    merged_totals = totals.table.read().withColumns(
        {"change_kind": change_kind, "new_trips": trip_count}
    )
    return merged_totals.select(*REVENUE_KEY, "change_kind", "new_trips", "revenue_eur")


def revenue_by_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue in the search index by comfort class for the dashboard."""
    return revenue.comfort_revenue(read_trips(spark, data_dir, "ride_index"))


def revenue_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by trip cluster.

    Empty clusters are included with zero trips. Trips with incomplete coordinates are grouped in
    a separate row, so that the revenue shares sum to one.
    """
    return revenue.cluster_revenue(
        read_trips(spark, data_dir), read_centers(spark, data_dir)
    )


def revenue_by_cluster_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by cluster and comfort class, with each class's share of its cluster."""
    trips = read_trips(spark, data_dir)
    centers = read_centers(spark, data_dir)
    return revenue.cluster_comfort_revenue(trips, centers)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube of revenue and distinct clients by day, cluster and comfort class.

    Distinct counts are not additive, so every filter combination is precomputed. The ``all_*``
    flags distinguish a rolled-up dimension from a null value.
    """
    return revenue.dashboard_cube(
        read_trips(spark, data_dir), read_centers(spark, data_dir)
    )


def revenue_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, its rolling 7-day total and the week-over-week ratio per cluster.

    Days without trips are filled with zero revenue, so a 7-row lag is always the same weekday.
    """
    return revenue.daily_trend(
        read_trips(spark, data_dir), read_centers(spark, data_dir)
    )


def high_value_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top five combinations of comfort class and hour of day by revenue."""
    return revenue.best_trip_types(
        read_trips(spark, data_dir), read_centers(spark, data_dir)
    )


def top_clients_and_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients and top ten drivers by revenue for each week.

    People are identified only by exact name match. Weeks begin on Monday, in UTC.
    """
    return revenue.top_people(read_trips(spark, data_dir))
