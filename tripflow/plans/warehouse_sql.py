"""DuckDB SQL reference queries for the warehouse jobs."""

from tripflow.plans.common_sql import (
    ARCHIVED,
    COORDINATES,
    FIELDS,
    MULTIPLIER,
    COORDINATE_COLUMNS,
    RIDES,
    TRIP_COLUMNS,
    TRIP_KM,
    all_finite,
    finite_sum,
    utc,
)

WAREHOUSE_ROWS = (
    f"SELECT ride_id, agent_timestamp::DATE AS trip_date, {TRIP_COLUMNS} FROM {RIDES}"
)

WAREHOUSE_MERGE_ARCHIVE = f"""
    WITH merged AS (
        SELECT {TRIP_COLUMNS}, false AS is_new FROM {RIDES}
        UNION ALL
        SELECT *, true FROM (SELECT {TRIP_COLUMNS} FROM {ARCHIVED} EXCEPT SELECT {TRIP_COLUMNS} FROM {RIDES}))
    SELECT agent_timestamp::DATE AS trip_date, count(*) FILTER (WHERE NOT is_new) AS rows_before,
        count(*) FILTER (WHERE is_new) AS inserted, count(*) AS rows_after,
        {finite_sum("travel_cost")} AS revenue_eur
    FROM merged GROUP BY 1"""

WAREHOUSE_DEDUPE = f"""
    SELECT ride_id, agent_timestamp, count(*) OVER same AS copies,
        max(agent_timestamp) OVER same AS last_stamp,
        CASE WHEN isfinite(travel_cost) THEN travel_cost * (copies - 1) END AS excess_eur
    FROM {RIDES}
    WINDOW same AS (PARTITION BY {FIELDS}, {COORDINATE_COLUMNS})
    QUALIFY row_number() OVER (same ORDER BY agent_timestamp, ride_id) = 1"""

FARE_BACKFILL = f"""
    SELECT ride_id,
        CASE WHEN distance_filled THEN round(km, 2) ELSE distance_km END AS distance_km,
        CASE WHEN cost_filled THEN round(prix_base_per_km * km * {MULTIPLIER}, 2)
            ELSE travel_cost END AS travel_cost,
        distance_filled, cost_filled
    FROM (
        SELECT *, {TRIP_KM} AS km, NOT {all_finite("distance_km")} AS distance_filled,
            NOT {all_finite("travel_cost")} AND {all_finite("prix_base_per_km")} AS cost_filled
        FROM {RIDES} WHERE {all_finite(*COORDINATES)})
    WHERE distance_filled OR cost_filled"""

ARCHIVE_WAREHOUSE_RECONCILE = f"""
    WITH both_stores AS (
        SELECT upload_id, {TRIP_COLUMNS} FROM {ARCHIVED}
        UNION ALL BY NAME SELECT ride_id, {TRIP_COLUMNS} FROM {RIDES}),
    periods AS (
        SELECT min(agent_timestamp) AS opens, max(agent_timestamp) AS closes
        FROM both_stores GROUP BY ride_id IS NULL)
    SELECT min(upload_id) AS upload_id, min(ride_id) AS ride_id, agent_timestamp, travel_cost,
        count(upload_id) AS archive_copies, count(ride_id) AS warehouse_copies
    FROM both_stores
    WHERE (SELECT count(*) FROM periods WHERE agent_timestamp BETWEEN opens AND closes) = 2
    GROUP BY {TRIP_COLUMNS} HAVING archive_copies <> warehouse_copies"""

STORE_FRESHNESS = f"""
    WITH stores AS (
        SELECT unnest(['ride_archive', 'ride_index', 'rides', 'revenue_postings']) AS store_name),
    times AS (
        SELECT 'ride_archive' AS store_name, agent_timestamp AS moment FROM {ARCHIVED}
        UNION ALL SELECT 'ride_index', {utc("agent_timestamp")} FROM ride_index
        UNION ALL SELECT 'rides', {utc("agent_timestamp")} FROM rides
        UNION ALL SELECT 'revenue_postings', {utc("window_start")} FROM revenue_postings),
    latest AS (
        SELECT store_name, max(moment) AS latest_time, max(moment)::DATE AS latest_day
        FROM stores LEFT JOIN times USING (store_name) GROUP BY store_name)
    SELECT *,
        (SELECT count(*) FROM times
            WHERE times.store_name = own.store_name AND moment::DATE = own.latest_day
        ) AS latest_day_rows,
        ((SELECT latest_day FROM latest WHERE store_name = 'ride_archive') - latest_day)::INT
            AS days_behind
    FROM latest AS own"""

FARE_AUDIT = f"""
    SELECT ride_id, distance_km, travel_cost, {TRIP_KM} AS expected_km,
        prix_base_per_km * expected_km * {MULTIPLIER} AS expected_cost,
        {all_finite("distance_km")} AND abs(distance_km - expected_km) > 0.01 AS distance_wrong,
        {all_finite("travel_cost")} AND abs(travel_cost - expected_cost) > 0.01 AS cost_wrong
    FROM {RIDES}
    WHERE {all_finite("prix_base_per_km", *COORDINATES)} AND (distance_wrong OR cost_wrong)"""

REPRICE_HISTORY = f"""
    SELECT agent_timestamp::DATE AS trip_date, count(*) AS trips,
        count(*) FILTER (WHERE abs(new_cost - travel_cost) > 0.005) AS changed,
        fsum(travel_cost) AS old_revenue_eur, fsum(new_cost) AS new_revenue_eur
    FROM (
        SELECT *, round(prix_base_per_km * {TRIP_KM} *
            CASE translate(trim(confort, ' '), 'MEDIUHGT', 'mediuhgt')
                WHEN 'medium' THEN 1.5 WHEN 'hight' THEN 2 WHEN 'high' THEN 2 ELSE 1 END,
            2) AS new_cost
        FROM {RIDES} WHERE {all_finite("prix_base_per_km", "travel_cost", *COORDINATES)})
    GROUP BY 1"""

HAVERSINE_DISTANCE = f"SELECT ride_id, {TRIP_KM} AS distance_km FROM {RIDES}"

COMFORT_MULTIPLIER = f"SELECT ride_id, confort, {MULTIPLIER} AS multiplier FROM rides"
