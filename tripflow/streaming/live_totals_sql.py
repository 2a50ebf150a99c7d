"""DuckDB reference queries for the output of the streaming aggregations after a replay."""

from tripflow.plans.common_sql import (
    REQUESTS,
    RESULTS,
    TRIPS_AND_REVENUE,
    clustered,
    finite_sum,
    on_globe,
)

_HOURLY_REVENUE_SQL = f"""
    WITH trips AS {clustered(RESULTS)}
    SELECT date_trunc('hour', msg_time) AS window_start, cluster_id, confort, {TRIPS_AND_REVENUE}
    FROM trips GROUP BY 1, 2, 3"""

STREAM_REVENUE_HOUR = f"""
    {_HOURLY_REVENUE_SQL} HAVING window_start + INTERVAL 70 MINUTES <= (SELECT max(msg_time) FROM trips)"""

STREAM_REVENUE_LAST_DAY = f"""
    {_HOURLY_REVENUE_SQL} HAVING window_start::DATE = (SELECT max(msg_time)::DATE FROM trips)"""

STREAM_REVENUE_BY_COMFORT = f"""
    SELECT confort, {TRIPS_AND_REVENUE}, {finite_sum("distance_km")} AS total_km,
        max(msg_time) AS last_time
    FROM {RESULTS} GROUP BY confort"""

STREAM_TRIP_GRID = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
        floor(client_lat * 16)::BIGINT AS cell_lat, floor(client_lon * 16)::BIGINT AS cell_lon,
        count(*) AS requests
    FROM (
        SELECT client_lat, client_lon,
            time_bucket(INTERVAL 15 MINUTES, msg_time) - to_minutes(15 * unnest(range(4)))
                AS window_start
        FROM {REQUESTS} WHERE status = 'valid' AND {on_globe("client")})
    GROUP BY ALL"""
