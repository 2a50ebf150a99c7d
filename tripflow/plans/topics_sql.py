"""DuckDB SQL reference queries for the topic reports."""

from tripflow.plans.common_sql import (
    MESSAGE_TEXT,
    COORDINATE_COLUMNS,
    REQUESTS,
    records,
    with_json_object,
)

DECODE_MESSAGES = f"""
    SELECT msg_partition, msg_offset, msg_time, confort, prix_base_per_km, {COORDINATE_COLUMNS},
        client_nom, client_phone, driver_nom, driver_phone
    FROM {REQUESTS} WHERE well_formed"""

DEDUPE_MESSAGES = f"""
    SELECT sha256(msg_value) AS content_id, msg_partition, msg_offset, msg_time,
        count(*) OVER same AS records, (sum(deliveries) OVER same)::BIGINT AS deliveries,
        max(msg_time) OVER same AS last_time
    FROM {records("ride_requests")} WHERE msg_value IS NOT NULL
    WINDOW same AS (PARTITION BY msg_value)
    QUALIFY row_number() OVER (same ORDER BY msg_time, msg_partition, msg_offset) = 1"""

_BOTH_TOPICS = f"""(
    SELECT 'source' AS topic_name, * FROM {records("ride_requests")}
    UNION ALL SELECT 'result', * FROM {records("ride_results")})"""


def _explode_json_fields(relation: str) -> str:
    return f"""
        SELECT topic_name, record, msg_time, prefix || name AS key_path, value
        FROM (
            SELECT topic_name, record, msg_time, prefix, unnest(json_keys(object)) AS name,
                unnest(json_extract(object, '$.*')) AS value,
                generate_subscripts(json_keys(object), 1) AS place
            FROM {relation})
        QUALIFY place = max(place) OVER (PARTITION BY topic_name, record, prefix, name)"""


MESSAGE_SCHEMA_DRIFT = f"""
    WITH objects AS (
        SELECT topic_name, [msg_partition, msg_offset] AS record, msg_time, '' AS prefix, object
        FROM {with_json_object(_BOTH_TOPICS, MESSAGE_TEXT)} WHERE object IS NOT NULL),
    top_level AS ({_explode_json_fields("objects")}),
    inner_objects AS (
        SELECT topic_name, record, msg_time, key_path || '.' AS prefix, value AS object
        FROM top_level WHERE json_type(value) = 'OBJECT'),
    second_level AS ({_explode_json_fields("inner_objects")}),
    sizes AS (SELECT topic_name, count(*) AS size FROM objects GROUP BY topic_name)
    SELECT topic_name, key_path,
        CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
        count(DISTINCT record) AS records, count(DISTINCT record) / any_value(size) AS share,
        min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM (FROM top_level UNION ALL FROM second_level) JOIN sizes USING (topic_name)
    GROUP BY ALL"""

INTAKE_ACCOUNTING = f"""
    SELECT date_trunc('hour', msg_time) AS window_start, sum(deliveries)::BIGINT AS deliveries,
        count(*) AS records,
        count(*) FILTER (WHERE status = 'valid') AS valid,
        count(*) FILTER (WHERE status = 'skipped') AS skipped,
        count(*) FILTER (WHERE status = 'malformed') AS malformed,
        count(*) FILTER (WHERE status = 'missing_field') AS missing_field
    FROM {REQUESTS} GROUP BY 1"""

CONSUMER_LAG = f"""
    WITH seen_by_group AS (
        SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_offsets)) AS group_name
        FROM (
            SELECT *,
                count(*) OVER (PARTITION BY msg_partition, date_trunc('minute', msg_time)) AS load
            FROM {records("ride_requests")})),
    flagged AS (
        SELECT *, coalesce(msg_offset >= next_offset, true) AS unread
        FROM seen_by_group LEFT JOIN consumer_offsets USING (group_name, msg_partition))
    SELECT group_name, msg_partition, count(*) AS records, max(load) AS peak_per_minute,
        count(*) FILTER (WHERE unread) AS lag_records,
        coalesce(sum(octet_length(msg_value)) FILTER (WHERE unread), 0)::BIGINT AS lag_bytes,
        min(msg_time) FILTER (WHERE unread) AS oldest_unread
    FROM flagged GROUP BY group_name, msg_partition"""

LATE_RECORDS = f"""
    SELECT msg_partition, msg_offset, msg_time, high_time,
        (epoch_us(high_time) - epoch_us(msg_time)) // 1000000 AS late_seconds,
        date_trunc('hour', msg_time) + INTERVAL 70 MINUTES <= high_time AS hour_closed
    FROM (
        SELECT *, max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
        FROM {records("ride_results")})
    WHERE msg_time + INTERVAL 10 MINUTES < high_time"""
