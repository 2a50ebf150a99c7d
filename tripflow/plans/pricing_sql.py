"""DuckDB reference SQL for the pricing queries."""

from tripflow.plans.common_sql import (
    COORDINATES,
    MULTIPLIER,
    PRICED_REQUESTS,
    REQUESTS,
    all_finite,
    finite_sum,
    with_request_status,
    json_field,
    number,
    priced,
)

_PRICED_COLUMNS = (
    "msg_partition, msg_offset, confort, prix_base_per_km, distance_km, travel_cost"
)

PRICE_TRIPS = f"SELECT {_PRICED_COLUMNS} FROM {PRICED_REQUESTS}"

PRICE_FROM_COMMITTED_OFFSETS = f"""
    WITH commits AS (
        SELECT msg_partition, next_offset AS start_offset
        FROM consumer_offsets WHERE group_name = 'pricing'),
    partitions AS (SELECT msg_partition FROM ride_requests UNION SELECT msg_partition FROM commits),
    backlog AS (
        SELECT msg_partition, msg_offset, status,
            CASE WHEN status = 'valid' THEN travel_cost END AS fare
        FROM {priced(REQUESTS)} LEFT JOIN commits USING (msg_partition)
        WHERE start_offset IS NULL OR msg_offset >= start_offset)
    SELECT msg_partition, start_offset, count(msg_offset) AS records,
        count(*) FILTER (WHERE status = 'valid') AS priced, {finite_sum("fare")} AS revenue_eur,
        coalesce(max(msg_offset) + 1, start_offset) AS next_offset
    FROM partitions LEFT JOIN commits USING (msg_partition) LEFT JOIN backlog USING (msg_partition)
    GROUP BY msg_partition, start_offset"""

_LINES = "(SELECT line_text, count(*) AS copies FROM request_lines GROUP BY line_text)"

LOAD_INITIAL_REQUESTS = f"""
    SELECT sha256(line_text) AS record_id, copies, confort, distance_km, travel_cost
    FROM {priced(with_request_status(_LINES, "line_text"))} WHERE status = 'valid'"""

DECODE_QUARANTINE = f"""
    SELECT msg_partition, msg_offset, msg_time, status AS reason,
        octet_length(msg_value) AS value_bytes
    FROM {REQUESTS} WHERE status IN ('malformed', 'missing_field')"""


def _repair_number(json_expr: str) -> str:
    return f"""coalesce({number(json_expr)},
        CASE WHEN regexp_full_match(({json_expr}) ->> '$', '-?[0-9]+([.,][0-9]+)?')
            THEN replace(({json_expr}) ->> '$', ',', '.')::DOUBLE END)"""


_REPAIRED = f"""(
    SELECT msg_partition, msg_offset, confort,
        {_repair_number("raw_prix_base_per_km")} AS prix_base_per_km,
        {_repair_number("raw_client_lat")} AS client_lat,
        {_repair_number(f"coalesce(raw_client_lon, {json_field('client', 'longitude')})")} AS client_lon,
        {_repair_number("raw_driver_lat")} AS driver_lat,
        {_repair_number(f"coalesce(raw_driver_lon, {json_field('driver', 'longitude')})")} AS driver_lon
    FROM {REQUESTS} WHERE status <> 'valid' AND raw_confort IS NOT NULL)"""

QUARANTINE_REPLAY = f"""
    SELECT {_PRICED_COLUMNS} FROM {priced(_REPAIRED)} WHERE travel_cost IS NOT NULL"""

COMFORT_MULTIPLIER_USAGE = f"""
    SELECT confort, {MULTIPLIER} AS multiplier,
        coalesce(confort NOT IN ('standard', 'medium', 'hight'), true) AS is_default,
        count(*) AS requests,
        fsum(km) FILTER (WHERE measurable) AS total_km,
        fsum(prix_base_per_km * km) FILTER (WHERE measurable) AS base_eur,
        fsum(travel_cost) FILTER (WHERE measurable) AS revenue_eur
    FROM (SELECT *, {all_finite("prix_base_per_km", *COORDINATES)} AS measurable
        FROM {PRICED_REQUESTS})
    GROUP BY confort"""
