"""DuckDB reference queries for the output of streaming ingestion after a replay."""

from tripflow.plans.common_sql import (
    ARCHIVED,
    PRICED_REQUESTS,
    RESULTS,
    TRIP_COLUMNS,
    TRIPS_AND_REVENUE,
    finite_sum,
    on_globe,
    records,
)

STREAM_PRICE_TRIPS = f"""
    SELECT msg_partition, msg_offset, confort, client_nom, client_phone, driver_nom, driver_phone,
        distance_km, travel_cost
    FROM {PRICED_REQUESTS}"""

STREAM_LAND_TRIPS = f"""
    SELECT unnest(['index', 'archive', 'warehouse']) AS store_name, *
    FROM (
        SELECT agent_timestamp::DATE AS trip_date, confort, count(*) AS documents,
            {finite_sum("travel_cost")} AS revenue_eur, max(agent_timestamp) AS last_stamp
        FROM {RESULTS} GROUP BY ALL)"""

STREAM_REQUESTS_TO_STORES = f"""
    SELECT msg_partition, msg_offset, {TRIP_COLUMNS}
    FROM (SELECT *, msg_time AS agent_timestamp FROM {PRICED_REQUESTS})"""

STREAM_DEDUPE_MESSAGES = f"""
    SELECT DISTINCT sha256(msg_value) AS content_id, msg_time,
        octet_length(msg_value) AS value_bytes
    FROM {records("ride_requests")} WHERE msg_value IS NOT NULL"""

STREAM_ARCHIVE_TO_WAREHOUSE = f"""
    SELECT upload_id, agent_timestamp::DATE AS trip_date, {TRIP_COLUMNS} FROM {ARCHIVED}"""

STREAM_TAKEOVER_DASHBOARD = f"""
    WITH trips AS (
        SELECT * FROM {PRICED_REQUESTS}
        LEFT JOIN (SELECT * FROM consumer_offsets WHERE group_name = 'pricing')
            USING (msg_partition)
        WHERE next_offset IS NULL OR msg_offset >= next_offset)
    SELECT 'comfort' AS panel, confort, NULL::BIGINT AS cell_lat, NULL::BIGINT AS cell_lon,
        {TRIPS_AND_REVENUE}
    FROM trips GROUP BY confort
    UNION ALL
    SELECT 'map', NULL, floor(client_lat * 128)::BIGINT, floor(client_lon * 128)::BIGINT,
        {TRIPS_AND_REVENUE}
    FROM trips WHERE {on_globe("client")} GROUP BY 3, 4"""

# Delivered and archived documents. Processing timestamps are nondeterministic, so they are omitted.
DELIVERY_OUTCOMES = f"""
    SELECT msg_partition, msg_offset, confort, client_nom, driver_nom, travel_cost,
        coalesce(final_status BETWEEN 200 AND 299, false) AS indexed
    FROM {RESULTS} LEFT JOIN (
        SELECT msg_partition, msg_offset, arg_min(status, attempt) AS final_status
        FROM index_responses WHERE attempt BETWEEN 1 AND 4 AND status <> 429 AND status < 500
        GROUP BY ALL) USING (msg_partition, msg_offset)"""
