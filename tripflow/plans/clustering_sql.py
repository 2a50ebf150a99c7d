"""DuckDB reference SQL for the deterministic clustering queries."""

from tripflow.plans.common_sql import (
    ARCHIVED,
    CLUSTERED_RIDES,
    COORDINATES,
    COORDINATE_COLUMNS,
    RIDES,
    TRIPS_AND_REVENUE,
    clustered,
    on_globe,
    sq_distance,
)

_HAS_VALID_COORDINATES = on_globe("client", "driver")


def _kmeans_ctes(trips: str, steps: int) -> str:
    """Build k-means CTEs ending in ``refined``, the centres after ``steps`` iterations."""
    means = ", ".join(
        f"coalesce(avg(point.{c}), any_value(old.{c})) AS {c}" for c in COORDINATES
    )
    ctes = [
        f"points AS MATERIALIZED (SELECT {COORDINATE_COLUMNS} FROM {trips} WHERE {_HAS_VALID_COORDINATES})",
        "step_0 AS (FROM cluster_centers)",
        *(f"""step_{step + 1} AS MATERIALIZED (
                SELECT cluster_id, {means}
                FROM step_{step} AS old
                    LEFT JOIN {clustered("points", f"step_{step}")} AS point USING (cluster_id)
                GROUP BY cluster_id)""" for step in range(steps)),
        f"refined AS (FROM step_{steps})",
    ]
    return ", ".join(ctes)


def _standardized(expr: str, name: str) -> str:
    stddev = f"nullif(stddev_samp({expr}) OVER (), 0)"
    return f"coalesce(({expr} - avg({expr}) OVER ()) / {stddev}, 0) AS z_{name}"


ASSIGN_CLUSTERS = f"SELECT ride_id, cluster_id, center_distance FROM {CLUSTERED_RIDES}"

TRIP_FEATURES = f"""
    SELECT ride_id, hour(agent_timestamp)::INT AS hour_of_day,
        {", ".join(_standardized(name, name) for name in COORDINATES)},
        {_standardized("travel_cost", "cost")}, {_standardized("hour_of_day", "hour")}
    FROM {RIDES} WHERE isfinite(travel_cost) AND {_HAS_VALID_COORDINATES}"""

KMEANS_LLOYD = f"""
    WITH {_kmeans_ctes(RIDES, steps=10)},
    fits AS (
        SELECT cluster_id, count(*) AS trips, fsum(sq_distance) AS sq_error
        FROM {clustered("points", "refined")} GROUP BY cluster_id)
    SELECT cluster_id, {COORDINATE_COLUMNS}, coalesce(trips, 0) AS trips, coalesce(sq_error, 0) AS sq_error
    FROM refined LEFT JOIN fits USING (cluster_id)"""

CLUSTER_REFRESH = f"""
    WITH {_kmeans_ctes(ARCHIVED, steps=5)}
    SELECT cluster_id AS old_cluster_id, new_cluster_id, {TRIPS_AND_REVENUE}
    FROM {CLUSTERED_RIDES}
        JOIN (SELECT ride_id, cluster_id AS new_cluster_id FROM {clustered(RIDES, "refined")})
        USING (ride_id)
    GROUP BY ALL"""

CLUSTER_QUALITY = f"""
    WITH placed AS (SELECT * FROM {CLUSTERED_RIDES} WHERE {_HAS_VALID_COORDINATES}),
    clusters AS (
        SELECT cluster_id, count(*) AS trips, avg(center_distance) AS spread,
            {", ".join(f"avg({name}) AS {name}" for name in COORDINATES)},
            {" + ".join(f"var_pop(placed.{name})" for name in COORDINATES)} AS scatter
        FROM placed GROUP BY cluster_id),
    gaps AS (
        SELECT ride_id, trip.cluster_id,
            max(({sq_distance("trip", "other")} + scatter) * trips / nullif(trips - 1, 0))
                FILTER (WHERE other.cluster_id = trip.cluster_id) AS a,
            min({sq_distance("trip", "other")} + scatter)
                FILTER (WHERE other.cluster_id <> trip.cluster_id) AS b
        FROM placed AS trip, clusters AS other GROUP BY ride_id, trip.cluster_id),
    silhouettes AS (
        SELECT cluster_id,
            avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / greatest(a, b), 0) END)
                AS silhouette
        FROM gaps GROUP BY cluster_id),
    spreads AS (
        SELECT cluster_centers.*, trips, spread
        FROM cluster_centers JOIN clusters USING (cluster_id))
    SELECT cluster_id, trips, spread,
        (SELECT max((own.spread + other.spread) / sqrt({sq_distance("own", "other")}))
            FROM spreads AS other WHERE other.cluster_id <> own.cluster_id) AS davies_bouldin,
        silhouette
    FROM spreads AS own JOIN silhouettes USING (cluster_id)"""


def _most_frequent(expr: str) -> str:
    return f"""(
        SELECT {expr} FROM placed AS same
        WHERE same.cluster_id IS NOT DISTINCT FROM totals.cluster_id AND {expr} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


CLUSTER_PROFILES = f"""
    WITH placed AS {CLUSTERED_RIDES}
    SELECT *, {_most_frequent("hour(agent_timestamp)::INT")} AS peak_hour,
        {_most_frequent("confort")} AS top_confort
    FROM (
        SELECT cluster_id, count(*) AS trips, count(DISTINCT client_nom) AS clients,
            avg(distance_km) FILTER (WHERE isfinite(distance_km)) AS mean_km,
            median(travel_cost) FILTER (WHERE isfinite(travel_cost)) AS median_cost
        FROM placed GROUP BY cluster_id) AS totals"""

CLUSTER_OUTLIERS = f"""
    WITH placed AS (SELECT * FROM {CLUSTERED_RIDES} WHERE cluster_id IS NOT NULL),
    cutoffs AS (
        SELECT cluster_id, list_sort(list(center_distance))[(99 * count(*) + 99) // 100] AS cutoff
        FROM placed GROUP BY cluster_id)
    SELECT ride_id, cluster_id, center_distance, cutoff, travel_cost
    FROM placed JOIN cutoffs USING (cluster_id) WHERE center_distance > cutoff"""
