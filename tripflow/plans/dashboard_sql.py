"""DuckDB reference SQL for the exact (non-approximate) dashboard queries."""

from tripflow.plans.common_sql import COORDINATES, RIDES, finite_sum

RIDE_HISTOGRAM = f"""
    WITH trips AS (SELECT *, date_trunc('hour', agent_timestamp) AS window_start FROM {RIDES}),
    hours AS (
        SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR))
            AS window_start
        FROM trips)
    SELECT window_start, count(ride_id) AS trips, count(DISTINCT client_nom) AS clients,
        count(DISTINCT driver_nom) AS drivers,
        coalesce({finite_sum("travel_cost")}, 0) AS revenue_eur
    FROM hours LEFT JOIN trips USING (window_start) GROUP BY window_start"""

RIDE_SEARCH = f"""
    SELECT ride_id,
        (row_number() OVER (ORDER BY agent_timestamp DESC, ride_id DESC))::INT AS hit_no,
        count(*) OVER () AS total_hits,
        agent_timestamp, confort, client_nom, driver_nom, travel_cost
    FROM {RIDES}
    WHERE agent_timestamp >= (SELECT max(agent_timestamp) - INTERVAL 14 DAYS FROM {RIDES})
        AND isfinite(travel_cost) AND travel_cost >= 10
        AND (contains(translate(client_nom, 'VEL', 'vel'), 'vel')
            OR contains(translate(driver_nom, 'VEL', 'vel'), 'vel'))
    QUALIFY hit_no <= 500"""


def _field_profile_query(name: str, is_text: bool) -> str:
    value = name if is_text else f"CASE WHEN isfinite({name}) THEN {name} END"
    most_frequent = (
        "first(value ORDER BY frequency DESC, value) FILTER (WHERE value IS NOT NULL)"
    )
    top_text, min_value, max_value = (
        (most_frequent, "NULL", "NULL")
        if is_text
        else ("NULL", "min(value)", "max(value)")
    )
    return f"""
        SELECT '{name}' AS field_name,
            coalesce(max(frequency) FILTER (WHERE value IS NULL), 0) AS missing,
            count(value) AS distinct_values,
            coalesce(max(frequency) FILTER (WHERE value IS NOT NULL), 0) AS top_count,
            ({top_text})::VARCHAR AS top_text,
            {min_value}::DOUBLE AS min_value, {max_value}::DOUBLE AS max_value
        FROM (SELECT {value} AS value, count(*) AS frequency FROM {RIDES} GROUP BY 1)"""


FIELD_PROFILE = " UNION ALL ".join(
    [
        _field_profile_query(name, is_text=True)
        for name in ("confort", "client_nom", "driver_nom")
    ]
    + [
        _field_profile_query(name, is_text=False)
        for name in ("prix_base_per_km", "distance_km", "travel_cost", *COORDINATES)
    ]
)
