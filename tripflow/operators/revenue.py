"""Revenue reports. All use map-side partial aggregation, so skewed keys add no extra cost."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.centers import Centers
from tripflow.functions.numbers import (
    finite_or_null,
    is_finite,
    merged_trips_and_revenue,
    money_sum,
    trips_and_revenue,
)
from tripflow.functions.times import (
    DAY_SECONDS,
    day_start,
    hour_of_day,
    hour_start,
    utc_day,
    week_start,
)
from tripflow.operators.clusters import (
    centers_to_dataframe,
    get_clustered_trips,
    with_cluster,
)
from tripflow.operators.documents import PARTIES
from tripflow.operators.ordering import top_n_per_group
from tripflow.operators.timelines import generate_time_windows
from tripflow.workspace import materialize

CUBE_TRIPS_PER_TASK = 200_000


def hourly_revenue(trips: DataFrame, time_col: str = "agent_timestamp") -> DataFrame:
    """Aggregate trip count and revenue by UTC hour, ``cluster_id`` and comfort class."""
    hour = hour_start(time_col).alias("window_start")
    return trips.groupBy(hour, "cluster_id", "confort").agg(*trips_and_revenue())


def as_hourly_rows(trips: DataFrame) -> DataFrame:
    """Convert each trip from a topic to a row of the hourly table, ready to be merged."""
    trip_totals = {"trips": F.lit(1), "revenue_eur": F.col("travel_cost")}
    return trips.withColumns({"window_start": hour_start("msg_time"), **trip_totals})


def last_trip_day(trips: DataFrame) -> DataFrame:
    """Return one row with the ``latest_day`` a trip was ingested, null if there are no trips."""
    return trips.select(utc_day(F.max("agent_timestamp")).alias("latest_day"))


def day_report(revenue: DataFrame, day: Column, totals: Sequence[Column]) -> DataFrame:
    """Return sorted ``totals`` by hour, comfort class and cluster for one day of an hourly table.

    The day is filtered with a range predicate on the stored column so the scan can skip other days.
    """
    hour = F.col("window_start")
    return (
        revenue.filter(
            (hour >= day_start(day)) & (hour < day_start(F.date_add(day, 1)))
        )
        .groupBy("window_start", "confort", "cluster_id")
        .agg(*totals)
        .orderBy("window_start", "cluster_id", "confort")
    )


def _with_revenue_share(totals: DataFrame) -> DataFrame:
    totals = materialize(totals)
    total_revenue = totals.select(money_sum("revenue_eur")).scalar()
    return totals.withColumn(
        "revenue_share", F.try_divide("revenue_eur", total_revenue)
    )


def _totals_by(trips: DataFrame, key: str) -> DataFrame:
    mean_cost = F.avg(finite_or_null("travel_cost")).alias("mean_cost")
    return trips.groupBy(key).agg(*trips_and_revenue(), mean_cost)


def comfort_revenue(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue, mean cost and revenue share per comfort class."""
    return _with_revenue_share(_totals_by(trips, "confort"))


def cluster_revenue(trips: DataFrame, centers: Centers) -> DataFrame:
    """Return trip count, revenue, mean cost and revenue share per cluster, including empty ones."""
    clusters = centers_to_dataframe(trips.sparkSession, centers).select("cluster_id")
    totals = _totals_by(with_cluster(trips, centers), "cluster_id")
    return _with_revenue_share(
        totals.join(clusters, "cluster_id", "full").fillna({"trips": 0})
    )


def cluster_comfort_revenue(trips: DataFrame, centers: Centers) -> DataFrame:
    """Return trip count, revenue and share of cluster revenue per cluster and comfort class."""
    totals = (
        with_cluster(trips, centers)
        .groupBy("cluster_id", "confort")
        .agg(*trips_and_revenue())
    )
    cluster_total = money_sum("revenue_eur", over=Window.partitionBy("cluster_id"))
    return totals.withColumn(
        "share_of_cluster", F.try_divide("revenue_eur", cluster_total)
    )


def dashboard_cube(trips: DataFrame, centers: Centers) -> DataFrame:
    """Build a cube of trips, exact distinct clients and revenue over day, cluster and comfort.

    ``cube`` with a distinct count would shuffle eight rows per trip. Instead, trips are
    pre-aggregated and repartitioned by client before being expanded into grouping sets, so clients
    are deduplicated within each partition and only the aggregated cube cells are shuffled.

    Each task holds all of its (cell, client) pairs, which take many times the bytes Spark would
    use to size the partition. The partition count is therefore scaled with the trip count.
    """
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(trips.count() // CUBE_TRIPS_PER_TASK + 1, parallelism)
    flags = {
        "trip_date": "all_days",
        "cluster_id": "all_clusters",
        "confort": "all_comforts",
    }
    grouping_sets = (
        F.struct(
            *(
                F.lit(rolled_up).alias(flag)
                for flag, rolled_up in zip(flags.values(), mask)
            )
        )
        for mask in product((False, True), repeat=len(flags))
    )
    group_cols = [*flags.values(), *flags]
    return (
        with_cluster(trips, centers)
        .withColumn("trip_date", utc_day("agent_timestamp"))
        .groupBy(*flags, "client_nom")
        .agg(*trips_and_revenue())
        .repartition(num_partitions, "client_nom")
        .select("*", F.inline(F.array(*grouping_sets)))
        .withColumns(
            {name: F.when(~F.col(flag), F.col(name)) for name, flag in flags.items()}
        )
        .groupBy(*group_cols)
        .agg(
            *merged_trips_and_revenue(), F.count_distinct("client_nom").alias("clients")
        )
        .select(*group_cols, "trips", "clients", "revenue_eur")
    )


def daily_trend(trips: DataFrame, centers: Centers) -> DataFrame:
    """Return each cluster's daily revenue, 7-day rolling total and week-over-week ratio."""
    date_spine = generate_time_windows(trips, DAY_SECONDS).select(
        F.explode(F.lit(list(centers)).cast("array<bigint>")).alias("cluster_id"),
        utc_day("window_start").alias("trip_date"),
        F.lit(0.0).alias("travel_cost"),
        F.lit(True).alias("listed"),
    )
    fares = with_cluster(trips, centers).select(
        "cluster_id", utc_day("agent_timestamp").alias("trip_date"), "travel_cost"
    )
    # The date spine adds a zero-cost row per cluster and day, so one aggregation fills the gaps.
    daily = (
        fares.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("cluster_id", "trip_date")
        .agg(
            money_sum("travel_cost").alias("revenue_eur"),
            F.max("listed").alias("listed"),
        )
        .filter("listed")
        .drop("listed")
    )
    window = Window.partitionBy("cluster_id").orderBy("trip_date")
    return daily.withColumns(
        {
            "revenue_7d": money_sum("revenue_eur", over=window.rowsBetween(-6, 0)),
            "week_ratio": F.try_divide(
                "revenue_eur", F.lag("revenue_eur", 7).over(window)
            ),
        }
    )


def _rounded_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    totals = (
        trips.filter(is_finite("travel_cost")).groupBy(*keys).agg(*trips_and_revenue())
    )
    return totals.withColumn("revenue_eur", F.round("revenue_eur", 2))


def best_trip_types(trips: DataFrame, centers: Centers, n: int = 5) -> DataFrame:
    """Return the top ``n`` (comfort class, hour of day) pairs by revenue in each cluster."""
    clustered = get_clustered_trips(trips, centers)
    hour = hour_of_day("agent_timestamp").alias("hour_of_day")
    totals = _rounded_totals(clustered, "cluster_id", "confort", hour)
    order_by = [F.desc("revenue_eur"), "hour_of_day", F.asc_nulls_last("confort")]
    top = top_n_per_group(totals, ["cluster_id"], order_by, n, "type_rank")
    return top.select(
        "cluster_id", "type_rank", "confort", "hour_of_day", "trips", "revenue_eur"
    )


def top_people(trips: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` clients and top ``n`` drivers by revenue for each week."""
    user_trips = (
        trips.withColumn("week_start", week_start("agent_timestamp"))
        .withColumnsRenamed({f"{party}_nom": party for party in PARTIES})
        .unpivot(["week_start", "travel_cost"], list(PARTIES), "party", "person_name")
        .filter(F.col("person_name").isNotNull())
    )
    keys = ["week_start", "party"]
    totals = _rounded_totals(user_trips, *keys, "person_name")
    top = top_n_per_group(
        totals, keys, [F.desc("revenue_eur"), "person_name"], n, "name_rank"
    )
    return top.select(*keys, "name_rank", "person_name", "trips", "revenue_eur")
