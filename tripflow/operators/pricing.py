"""Price requests, and audit, backfill and reprice the fares of stored trips."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import bind, pushdown_barrier
from tripflow.functions.fares import COMFORT_MULTIPLIERS, comfort_multiplier, trip_fare
from tripflow.functions.geo import haversine_km
from tripflow.functions.json_text import (
    append_members,
    has_only_declared_keys,
    lossless_text,
    lossless_tree,
)
from tripflow.functions.numbers import is_finite, money_sum
from tripflow.functions.text import normalize_label, normalize_label_column
from tripflow.functions.times import utc_day
from tripflow.operators.decoding import (
    decode_requests,
    deduplicate_records,
    is_valid,
    message_text,
    deduplicate_by_record_key,
)
from tripflow.schemas import COORDINATES, RECORD_KEY, REQUEST

HALF_CENT = 0.005


def with_tariff(trips: DataFrame) -> DataFrame:
    """Add ``expected_km`` and ``expected_cost``: the unrounded distance and tariff fare."""
    fare = trip_fare("prix_base_per_km", "expected_km", "confort")
    with_distance = trips.withColumn("expected_km", haversine_km(*COORDINATES))
    return with_distance.withColumn("expected_cost", fare)


def price_requests(records: DataFrame) -> DataFrame:
    """Decode requests and add ``distance_km`` and ``travel_cost``, meaningful for valid rows only."""
    return with_tariff(decode_requests(records)).withColumns(
        {
            "distance_km": F.round("expected_km", 2),
            "travel_cost": F.round("expected_cost", 2),
        }
    )


@cache
def result_text() -> Column:
    """Build the JSON payload to publish for valid ``price_requests`` rows; null for other rows.

    The payload contains all request fields plus distance and fare, which are usually just
    appended. Requests that might have duplicate keys or already include a fare are reserialized,
    keeping only the last value of each key.
    """
    pricing_fields = {name: F.col(name) for name in ("distance_km", "travel_cost")}
    appended = append_members(message_text(), pricing_fields)
    can_append = has_only_declared_keys(message_text(), F.col("message"), REQUEST)
    reserialized = lossless_text(bind(appended, lossless_tree))
    return F.when(is_valid(), F.when(can_append, appended).otherwise(reserialized))


def pricing_outcomes(records: DataFrame) -> DataFrame:
    """Deduplicate and price records, replacing ``msg_value`` with the result for valid rows only."""
    priced = price_requests(deduplicate_records(records))
    payload = F.coalesce(result_text().cast("binary"), "msg_value").alias("msg_value")
    return priced.select(*RECORD_KEY, "msg_time", "status", "travel_cost", payload)


def multiplier_usage(records: DataFrame) -> DataFrame:
    """Aggregate requests, distance and revenue by comfort label, with the multiplier applied."""
    has_finite_inputs = is_finite("prix_base_per_km", *COORDINATES)
    requests = deduplicate_by_record_key(
        price_requests(records).filter(is_valid()),
        "confort",
        "prix_base_per_km",
        "travel_cost",
        F.when(has_finite_inputs, F.col("expected_km")).alias("km"),
    )
    totals = requests.groupBy("confort").agg(
        F.count("*").alias("requests"),
        F.sum("km").alias("total_km"),
        F.sum(F.col("prix_base_per_km") * F.col("km")).alias("base_eur"),
        money_sum("travel_cost").alias("revenue_eur"),
    )
    is_known_label = F.coalesce(
        F.col("confort").isin(*COMFORT_MULTIPLIERS), F.lit(False)
    )
    return totals.select(
        "confort",
        comfort_multiplier("confort").alias("multiplier"),
        (~is_known_label).alias("is_default"),
        *totals.columns[1:],
    )


def audit_fares(trips: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return trips whose stored distance or fare differs from the tariff by over ``tolerance``.

    Missing values are not reported as mismatches.
    """

    def exceeds_tolerance(stored_col: str, expected_col: str) -> Column:
        return is_finite(stored_col) & (
            F.abs(F.col(stored_col) - F.col(expected_col)) > tolerance
        )

    findings = F.struct(
        "expected_km",
        "expected_cost",
        exceeds_tolerance("distance_km", "expected_km").alias("distance_wrong"),
        exceeds_tolerance("travel_cost", "expected_cost").alias("cost_wrong"),
    )
    return (
        with_tariff(trips.filter(is_finite("prix_base_per_km", *COORDINATES)))
        .withColumn("findings", pushdown_barrier(findings))
        .select(*trips.columns, "findings.*")
        .filter(F.col("distance_wrong") | F.col("cost_wrong"))
    )


def fill_fares(trips: DataFrame) -> DataFrame:
    """Backfill missing distances and fares where computable, and flag the filled values."""
    flagged = with_tariff(trips).withColumns(
        {
            "distance_filled": ~is_finite("distance_km") & is_finite(*COORDINATES),
            "cost_filled": ~is_finite("travel_cost")
            & is_finite("prix_base_per_km", *COORDINATES),
        }
    )

    def fill_if_flagged(flag_col: str, expected_col: str, stored_col: str) -> Column:
        return F.when(F.col(flag_col), F.round(expected_col, 2)).otherwise(
            F.col(stored_col)
        )

    return flagged.withColumns(
        {
            "distance_km": fill_if_flagged(
                "distance_filled", "expected_km", "distance_km"
            ),
            "travel_cost": fill_if_flagged(
                "cost_filled", "expected_cost", "travel_cost"
            ),
        }
    )


def compare_tariff(trips: DataFrame, multipliers: Mapping[str, float]) -> DataFrame:
    """Compare actual daily revenue with the revenue under alternative ``multipliers``.

    Comfort labels are matched ignoring case and surrounding whitespace.
    """
    normalized_multipliers = {
        normalize_label(label): float(value) for label, value in multipliers.items()
    }
    distance = haversine_km(*COORDINATES)
    fare = trip_fare(
        "prix_base_per_km",
        distance,
        normalize_label_column("confort"),
        normalized_multipliers,
    )
    is_changed = F.abs(F.col("new_cost") - F.col("travel_cost")) > HALF_CENT
    return (
        trips.filter(is_finite("prix_base_per_km", "travel_cost", *COORDINATES))
        .withColumn("new_cost", F.round(fare, 2))
        .groupBy(utc_day("agent_timestamp").alias("trip_date"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_changed).alias("changed"),
            money_sum("travel_cost").alias("old_revenue_eur"),
            money_sum("new_cost").alias("new_revenue_eur"),
        )
    )
