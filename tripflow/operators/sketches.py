"""Estimate distinct users, fare quantiles and frequent clients with fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import is_finite
from tripflow.functions.times import utc_day
from tripflow.operators.documents import PARTIES
from tripflow.schemas import BINARY, DATE, LONG, struct

DAILY_SKETCH_SCHEMA = struct(
    trip_date=DATE, trips=LONG, client_sketch=BINARY, driver_sketch=BINARY
)
# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# Partial sketches are first merged into this many groups, so no single task merges them all.
MERGE_FAN_IN = 256
FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_user_sketches(trips: DataFrame) -> DataFrame:
    """Return the daily trip count and HyperLogLog sketches of client and driver names."""

    def build_sketch(party: str) -> Column:
        name = F.col(f"{party}_nom")
        # Hash names first: sketches ignore empty strings, which are valid names here.
        hashed = F.when(name.isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(hashed, HLL_PRECISION).alias(f"{party}_sketch")

    day = utc_day("agent_timestamp").alias("trip_date")
    return trips.groupBy(day).agg(
        F.count("*").alias("trips"), *map(build_sketch, PARTIES)
    )


def _estimate_distinct(party: str, condition: Column) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(F.when(condition, F.col(f"{party}_sketch")))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Return one row of estimated distinct ``clients`` and ``drivers`` across all input days."""
    return sketches.select(
        *(
            _estimate_distinct(party, F.lit(True)).alias(f"{party}s")
            for party in PARTIES
        )
    )


def estimate_daily_and_weekly_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users for each day in ``sketches``."""
    same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("trip_date", "days_later").alias("trip_date"))
        .agg(
            F.sum(F.when(same_day, F.col("trips"))).alias("trips"),
            *(
                _estimate_distinct(party, same_day).alias(f"{party}s")
                for party in PARTIES
            ),
            *(
                _estimate_distinct(party, F.lit(True)).alias(f"{party}s_7d")
                for party in PARTIES
            ),
        )
        .filter(F.col("trips").isNotNull())
    )


def fare_quantiles(
    trips: DataFrame, group: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate fare quantiles per group as observed fares within ``rank_error`` of the true rank."""
    estimates = F.percentile_approx(
        "travel_cost", list(FARE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    groups = (
        trips.filter(is_finite("travel_cost"))
        .groupBy(*group)
        .agg(F.count("*").alias("trips"), estimates.alias("estimates"))
    )
    quantiles = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(FARE_QUANTILES)
    )
    return groups.select(*group, "trips", *quantiles)


def frequent_clients(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all clients with at least ``min_share`` of the trips that have a client name.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all trips. It is
    sized for an error of ``min_share / 8`` and the reporting threshold is ``0.75 * min_share``,
    so clients below half of ``min_share`` are never returned.
    """
    num_counters = math.ceil(3.5 * 8 / min_share)
    num_candidates = math.ceil(2 / min_share)
    partials = (
        trips.filter(F.col("client_nom").isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)))
        .agg(
            F.expr(f"approx_top_k_accumulate(client_nom, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("trips"),
        )
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged = partials.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("trips").alias("named_trips"),
    )
    top_clients = F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_candidates})"))
    return merged.select(
        top_clients.alias("client_nom", "trips"), "named_trips"
    ).filter(F.col("trips") >= F.col("named_trips") * (0.75 * min_share))
