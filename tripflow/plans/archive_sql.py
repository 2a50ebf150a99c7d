"""DuckDB reference SQL for the archive queries."""

from tripflow.plans.common_sql import ARCHIVED, RIDES, TRIP_COLUMNS, finite_sum

_LABEL = "strftime(agent_timestamp, 'rides/%Y%m%dT%H%M%S.json') AS object_label"

ARCHIVE_EXTERNAL_TABLE = (
    f"SELECT upload_id, object_name, {TRIP_COLUMNS} FROM {ARCHIVED}"
)

ARCHIVE_ROUNDTRIP = f"""
    SELECT ride_id, {_LABEL},
        replace(strftime(agent_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS stamp_text,
        {TRIP_COLUMNS}
    FROM {RIDES}"""

ARCHIVE_COMPACTION = f"""
    SELECT agent_timestamp::DATE AS trip_date, count(*) AS documents,
        count(*) FILTER (WHERE uploaded_at::DATE > agent_timestamp::DATE) AS late_uploads,
        min(agent_timestamp) AS first_stamp, max(agent_timestamp) AS last_stamp,
        {finite_sum("travel_cost")} AS revenue_eur
    FROM {ARCHIVED} GROUP BY 1"""

ARCHIVE_OVERWRITTEN_OBJECTS = f"""
    WITH uploads AS (
        SELECT *, first_value(upload_id) OVER (
            PARTITION BY object_name ORDER BY uploaded_at DESC, upload_id DESC) AS survivor_id
        FROM ride_archive),
    costs AS (SELECT upload_id, travel_cost FROM {ARCHIVED} WHERE isfinite(travel_cost))
    SELECT upload_id, object_name, survivor_id,
        body IN (SELECT body FROM uploads WHERE upload_id = survivor_id) AS copy_survives,
        travel_cost
    FROM uploads LEFT JOIN costs USING (upload_id) WHERE upload_id <> survivor_id"""

OBJECT_LABEL = f"SELECT {_LABEL}, count(*) AS rides FROM {RIDES} GROUP BY 1"
