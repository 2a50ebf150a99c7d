"""DuckDB reference SQL for the map queries."""

from tripflow.plans.common_sql import (
    RIDES,
    TRIPS_AND_REVENUE,
    finite_sum,
    haversine,
    on_globe,
)

TRIP_GRID = f"""
    SELECT floor(client_lat * 128)::BIGINT AS cell_lat, floor(client_lon * 128)::BIGINT AS cell_lon,
        {TRIPS_AND_REVENUE}
    FROM {RIDES} WHERE {on_globe("client")} GROUP BY ALL"""

MAP_TILE_PYRAMID = f"""
    SELECT zoom::INT AS zoom,
        least(floor(2 ** zoom * (client_lon + 180) / 360), 2 ** zoom - 1)::BIGINT AS tile_x,
        least(floor(2 ** zoom * (1 - asinh(tan(radians(client_lat))) / pi()) / 2), 2 ** zoom - 1)
            ::BIGINT AS tile_y,
        {TRIPS_AND_REVENUE}, avg(client_lat) AS mean_lat, avg(client_lon) AS mean_lon
    FROM (SELECT *, unnest(range(15)) AS zoom FROM {RIDES}
        WHERE {on_globe("client")} AND client_lat BETWEEN -85 AND 85)
    GROUP BY 1, 2, 3"""

HIGH_VALUE_ZONES = f"""
    WITH ranked AS (
        SELECT cell_lat, cell_lon, row_number() OVER best_first AS zone_rank, trips,
            cents / 100 AS revenue_eur,
            sum(cents) OVER best_first / sum(cents) OVER () AS cumulative_share
        FROM (SELECT *, round(revenue_eur * 100) AS cents FROM ({TRIP_GRID})) WHERE cents > 0
        WINDOW best_first AS (ORDER BY cents DESC, cell_lat, cell_lon))
    SELECT * FROM ranked
    WHERE zone_rank <= (SELECT min(zone_rank) FROM ranked WHERE cumulative_share >= 0.8)"""

TRIP_FLOWS = f"""
    WITH flows AS (
        SELECT floor(client_lat * 16)::BIGINT AS client_cell_lat,
            floor(client_lon * 16)::BIGINT AS client_cell_lon,
            floor(driver_lat * 16)::BIGINT AS driver_cell_lat,
            floor(driver_lon * 16)::BIGINT AS driver_cell_lon,
            {TRIPS_AND_REVENUE}, avg(distance_km) FILTER (WHERE isfinite(distance_km)) AS mean_km
        FROM {RIDES} WHERE {on_globe("client", "driver")} GROUP BY ALL)
    SELECT forth.*, coalesce(back.trips, 0) AS reverse_trips
    FROM flows AS forth LEFT JOIN flows AS back
        ON forth.client_cell_lat = back.driver_cell_lat
        AND forth.client_cell_lon = back.driver_cell_lon
        AND forth.driver_cell_lat = back.client_cell_lat
        AND forth.driver_cell_lon = back.client_cell_lon"""

_KM_TO_CENTER = haversine(
    "trip.client_lat", "trip.client_lon", "area.client_lat", "area.client_lon"
)

RIDES_NEAR_CENTERS = f"""
    SELECT cluster_id, radius_km, count(ride_id) AS trips, count(DISTINCT client_nom) AS clients,
        {finite_sum("travel_cost")} AS revenue_eur
    FROM (SELECT *, unnest([10, 50, 100]) AS radius_km FROM cluster_centers) AS area
        LEFT JOIN (SELECT * FROM {RIDES} WHERE {on_globe("client")}) AS trip
        ON {_KM_TO_CENTER} <= radius_km
    GROUP BY cluster_id, radius_km"""
