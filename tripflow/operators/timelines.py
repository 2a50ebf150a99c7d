"""Gap-filled hourly and daily time series reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import money_sum
from tripflow.functions.times import HOUR_SECONDS, hour_start, period_number


def generate_time_windows(trips: DataFrame, window_seconds: int) -> DataFrame:
    """Generate a ``window_start`` for every window from the first trip to the last, inclusive."""
    bounds = (
        period_number(agg("agent_timestamp"), window_seconds) for agg in (F.min, F.max)
    )
    first, last = trips.select(*bounds).first()
    spark = trips.sparkSession
    periods = spark.range(0) if first is None else spark.range(first, last + 1)
    return periods.select(
        F.timestamp_seconds(F.col("id") * window_seconds).alias("window_start")
    )


def hourly_activity(trips: DataFrame) -> DataFrame:
    """Return hourly trip count, distinct users and revenue, zero-filling hours with no trips."""
    hourly = trips.groupBy(hour_start("agent_timestamp").alias("window_start")).agg(
        F.count("*").alias("trips"),
        F.count_distinct("client_nom").alias("clients"),
        F.count_distinct("driver_nom").alias("drivers"),
        money_sum("travel_cost").alias("revenue_eur"),
    )
    return (
        generate_time_windows(trips, HOUR_SECONDS)
        .join(hourly, "window_start", "left")
        .fillna(0)
    )
