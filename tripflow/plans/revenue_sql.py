"""DuckDB reference SQL for the revenue queries."""

from tripflow.plans.common_sql import (
    ARCHIVED,
    CLUSTERED_RIDES,
    PRICED_REQUESTS,
    RESULTS,
    RIDES,
    TRIPS_AND_REVENUE,
    clustered,
    finite_sum,
    utc,
)

_POSTINGS = (
    f"(SELECT * REPLACE ({utc('window_start')} AS window_start) FROM revenue_postings)"
)
_MEAN_COST = "avg(travel_cost) FILTER (WHERE isfinite(travel_cost)) AS mean_cost"
_ROUNDED_TOTALS = "count(*) AS trips, round(fsum(travel_cost), 2) AS revenue_eur"


def _share_of(total_expr: str) -> str:
    return f"revenue_eur / nullif(round({total_expr}, 9), 0)"


LATEST_DAY = f"SELECT max(agent_timestamp)::DATE AS latest_day FROM {ARCHIVED}"

REVENUE_LAST_DAY = f"""
    SELECT window_start, confort, cluster_id, {finite_sum("revenue_eur")} AS revenue_eur
    FROM {_POSTINGS} WHERE window_start::DATE = ({LATEST_DAY})
    GROUP BY ALL ORDER BY ALL"""

REQUESTS_TO_REVENUE_REPORT = f"""
    WITH trips AS {clustered(PRICED_REQUESTS)}
    SELECT date_trunc('hour', msg_time) AS window_start, confort, cluster_id, {TRIPS_AND_REVENUE}
    FROM trips WHERE msg_time::DATE = (SELECT max(msg_time)::DATE FROM trips)
    GROUP BY ALL ORDER BY ALL"""

REVENUE_CLUSTER_HOUR = f"""
    SELECT date_trunc('hour', agent_timestamp) AS window_start, cluster_id, confort,
        {TRIPS_AND_REVENUE}
    FROM {CLUSTERED_RIDES} GROUP BY ALL"""

REVENUE_TABLE_MERGE = f"""
    WITH entries AS (
        SELECT window_start, cluster_id, confort, revenue_eur AS amount, false AS is_trip
        FROM {_POSTINGS}
        UNION ALL
        SELECT date_trunc('hour', msg_time), cluster_id, confort, travel_cost, true
        FROM {clustered(RESULTS)})
    SELECT window_start, cluster_id, confort,
        CASE WHEN bool_and(is_trip) THEN 'inserted' WHEN bool_or(is_trip) THEN 'updated'
            ELSE 'kept' END AS change_kind,
        count(*) FILTER (WHERE is_trip) AS new_trips, {finite_sum("amount")} AS revenue_eur
    FROM entries GROUP BY window_start, cluster_id, confort"""

REVENUE_BY_COMFORT = f"""
    SELECT *, {_share_of("sum(revenue_eur) OVER ()")} AS revenue_share
    FROM (SELECT confort, {TRIPS_AND_REVENUE}, {_MEAN_COST} FROM ride_index GROUP BY confort)"""

REVENUE_BY_CLUSTER = f"""
    SELECT cluster_id, coalesce(trips, 0) AS trips, revenue_eur, mean_cost,
        {_share_of("sum(revenue_eur) OVER ()")} AS revenue_share
    FROM (SELECT cluster_id, {TRIPS_AND_REVENUE}, {_MEAN_COST} FROM {CLUSTERED_RIDES} GROUP BY 1)
        FULL JOIN cluster_centers USING (cluster_id)"""

REVENUE_BY_CLUSTER_COMFORT = f"""
    SELECT *, {_share_of("sum(revenue_eur) OVER (PARTITION BY cluster_id)")} AS share_of_cluster
    FROM (SELECT cluster_id, confort, {TRIPS_AND_REVENUE} FROM {CLUSTERED_RIDES} GROUP BY ALL)"""

REVENUE_CUBE = f"""
    SELECT grouping(trip_date) = 1 AS all_days, grouping(cluster_id) = 1 AS all_clusters,
        grouping(confort) = 1 AS all_comforts, trip_date, cluster_id, confort, count(*) AS trips,
        count(DISTINCT client_nom) AS clients, {finite_sum("travel_cost")} AS revenue_eur
    FROM (SELECT *, agent_timestamp::DATE AS trip_date FROM {CLUSTERED_RIDES})
    GROUP BY CUBE (trip_date, cluster_id, confort) HAVING trips > 0"""

REVENUE_DAILY_TREND = f"""
    WITH calendar AS (
        SELECT cluster_id, unnest((
            SELECT generate_series(
                min(agent_timestamp)::DATE, max(agent_timestamp)::DATE, INTERVAL 1 DAY)
            FROM {RIDES}))::DATE AS trip_date
        FROM cluster_centers),
    daily AS (
        SELECT cluster_id, trip_date, coalesce({finite_sum("travel_cost")}, 0) AS revenue_eur
        FROM calendar
            LEFT JOIN (SELECT *, agent_timestamp::DATE AS trip_date FROM {CLUSTERED_RIDES})
            USING (cluster_id, trip_date)
        GROUP BY cluster_id, trip_date)
    SELECT *, sum(revenue_eur) OVER (by_day ROWS 6 PRECEDING) AS revenue_7d,
        {_share_of("lag(revenue_eur, 7) OVER by_day")} AS week_ratio
    FROM daily WINDOW by_day AS (PARTITION BY cluster_id ORDER BY trip_date)"""

HIGH_VALUE_TRIP_TYPES = f"""
    SELECT cluster_id,
        (row_number() OVER (PARTITION BY cluster_id
            ORDER BY revenue_eur DESC, hour_of_day, confort NULLS LAST))::INT AS type_rank,
        confort, hour_of_day, trips, revenue_eur
    FROM (
        SELECT cluster_id, confort, hour(agent_timestamp)::INT AS hour_of_day, {_ROUNDED_TOTALS}
        FROM {CLUSTERED_RIDES} WHERE isfinite(travel_cost) AND cluster_id IS NOT NULL GROUP BY ALL)
    QUALIFY type_rank <= 5"""

TOP_CLIENTS_AND_DRIVERS = f"""
    WITH people AS (
        SELECT 'client' AS party, client_nom AS person_name, * FROM {RIDES}
        UNION ALL SELECT 'driver', driver_nom, * FROM {RIDES})
    SELECT week_start, party,
        (row_number() OVER (
            PARTITION BY week_start, party ORDER BY revenue_eur DESC, person_name
        ))::INT AS name_rank,
        person_name, trips, revenue_eur
    FROM (
        SELECT date_trunc('week', agent_timestamp)::DATE AS week_start, party, person_name,
            {_ROUNDED_TOTALS}
        FROM people WHERE isfinite(travel_cost) AND person_name IS NOT NULL GROUP BY ALL)
    QUALIFY name_rank <= 10"""
