"""Search and field-level data profiling for stored documents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import most_frequent
from tripflow.functions.numbers import finite_or_null, is_finite
from tripflow.functions.text import contains_fragment
from tripflow.schemas import COORDINATES, DOUBLE, LONG, TEXT, struct
from tripflow.workspace import create_small_dataframe

TEXT_FIELDS = ("confort", "client_nom", "driver_nom")
NUMBER_FIELDS = ("prix_base_per_km", "distance_km", "travel_cost", *COORDINATES)


def search_trips(
    trips: DataFrame, fragment: str, lookback: timedelta, min_cost: float, limit: int
) -> DataFrame:
    """Return the latest ``limit`` trips with ``fragment`` in a name, and the total match count.

    Matches must cost at least ``min_cost`` and fall within ``lookback`` of the latest input trip.
    """
    latest_micros = F.unix_micros(F.max("agent_timestamp"))
    start_micros = trips.select(
        latest_micros - lookback // timedelta(microseconds=1)
    ).first()[0]
    matches = trips.filter(
        (F.col("agent_timestamp") >= F.timestamp_micros(F.lit(start_micros).cast(LONG)))
        & is_finite("travel_cost")
        & (F.col("travel_cost") >= min_cost)
        & (
            contains_fragment("client_nom", fragment)
            | contains_fragment("driver_nom", fragment)
        )
    )
    sort_cols = ["agent_timestamp", "ride_id"]
    detail_cols = ["confort", "client_nom", "driver_nom", "travel_cost"]
    page = (
        matches.select(*sort_cols, *detail_cols)
        .orderBy(*map(F.desc, sort_cols))
        .limit(limit)
    )
    hits = page.select(
        F.sort_array(F.collect_list(F.struct("*")), asc=False).alias("hits")
    )
    return hits.select(F.posexplode("hits").alias("position", "hit")).select(
        "hit.ride_id",
        (F.col("position") + 1).alias("hit_no"),
        matches.select(F.count("*")).scalar().alias("total_hits"),
        *(f"hit.{name}" for name in ("agent_timestamp", *detail_cols)),
    )


def profile_fields(trips: DataFrame) -> DataFrame:
    """Compute each field's missing count, exact distinct count, mode and range in one scan."""

    def build_field_struct(name: str) -> Column:
        text = F.col(name) if name in TEXT_FIELDS else F.lit(None).cast(TEXT)
        number = (
            finite_or_null(name) if name in NUMBER_FIELDS else F.lit(None).cast(DOUBLE)
        )
        return F.struct(
            F.lit(name).alias("field_name"), text.alias("text"), number.alias("number")
        )

    fields = (*TEXT_FIELDS, *NUMBER_FIELDS)
    unpivoted = trips.select(F.inline(F.array(*map(build_field_struct, fields))))
    frequencies = unpivoted.groupBy("field_name", "text", "number").count()
    # Zero-count placeholders ensure every field has an output row, even when the input is empty.
    placeholders = create_small_dataframe(
        trips.sparkSession,
        ((name, None, None, 0) for name in fields),
        struct(frequencies.schema),
    )
    count = F.col("count")
    has_value = F.col("text").isNotNull() | F.col("number").isNotNull()
    return (
        frequencies.union(placeholders)
        .groupBy("field_name")
        .agg(
            F.sum(F.when(~has_value, count)).alias("missing"),
            F.count_if(has_value).alias("distinct_values"),
            F.max(F.when(has_value, count).otherwise(0)).alias("top_count"),
            most_frequent("text", "count").alias("top_text"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
