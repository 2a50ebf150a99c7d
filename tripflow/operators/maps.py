"""Geospatial aggregations for maps: grids, tiles, flows, catchments and point samples."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.centers import Centers
from tripflow.functions.columns import pushdown_barrier
from tripflow.functions.geo import (
    EARTH_RADIUS_KM,
    grid_cell,
    haversine_km,
    map_tile,
    has_valid_coordinates,
)
from tripflow.functions.numbers import (
    finite_or_null,
    merged_trips_and_revenue,
    money_sum,
    trips_and_revenue,
)
from tripflow.operators.clusters import centers_to_dataframe
from tripflow.operators.ordering import top_n_per_group, with_running_totals
from tripflow.schemas import DOUBLE, LONG, POINT, struct
from tripflow.workspace import create_small_dataframe

FINE_CELLS_PER_DEGREE = 128
COARSE_CELLS_PER_DEGREE = 16
CELL = ["cell_lat", "cell_lon"]
MERCATOR_MAX_LAT = 85.0


def grid_totals(
    trips: DataFrame, cells_per_degree: float = FINE_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate trip count and revenue by client grid cell."""
    cell = grid_cell("client", cells_per_degree)
    return (
        trips.filter(has_valid_coordinates("client"))
        .groupBy(*cell)
        .agg(*trips_and_revenue())
    )


def dashboard_panels(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per ``panel``: ``comfort`` by class and ``map`` by grid cell."""
    comfort_panel = (
        trips.groupBy("confort")
        .agg(*trips_and_revenue())
        .withColumn("panel", F.lit("comfort"))
    )
    map_panel = grid_totals(trips).withColumn("panel", F.lit("map"))
    panels = comfort_panel.unionByName(map_panel, allowMissingColumns=True)
    return panels.select("panel", "confort", *CELL, "trips", "revenue_eur")


def tile_pyramid(trips: DataFrame, max_zoom: int = 14) -> DataFrame:
    """Compute trip count, revenue and mean client position per web map tile up to ``max_zoom``.

    Trips are aggregated once at ``max_zoom``; lower zoom levels are rolled up from those tiles.
    """
    max_zoom_tiles = (
        trips.filter(has_valid_coordinates("client", max_lat=MERCATOR_MAX_LAT))
        .groupBy(*map_tile("client_lat", "client_lon", max_zoom))
        .agg(
            *trips_and_revenue(),
            *(F.sum(f"client_{axis}").alias(axis) for axis in POINT.names),
        )
    )
    ancestor_tile = [
        F.expr(f"shiftright({axis}, {max_zoom:d} - zoom)").alias(axis)
        for axis in ("tile_x", "tile_y")
    ]
    means = [
        (F.sum(axis) / F.sum("trips")).alias(f"mean_{axis}") for axis in POINT.names
    ]
    return (
        max_zoom_tiles.withColumn(
            "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
        )
        .groupBy("zoom", *ancestor_tile)
        .agg(*merged_trips_and_revenue(), *means)
    )


def top_revenue_cells(cells: DataFrame, share: float = 0.8) -> DataFrame:
    """Return the fewest ``grid_totals`` cells that account for ``share`` of positive revenue."""
    revenue_cells = cells.withColumn("revenue_eur", F.round("revenue_eur", 2)).filter(
        "revenue_eur > 0"
    )
    cents = F.rint(F.col("revenue_eur") * 100)
    ranked = with_running_totals(
        revenue_cells,
        [F.desc("revenue_eur"), *CELL],
        {"zone_rank": F.lit(1), "cents_so_far": cents},
    )
    total = ranked.select(F.sum(cents)).scalar()
    running_total = F.col("cents_so_far")
    return ranked.filter((running_total - cents) / total < share).select(
        *CELL,
        "zone_rank",
        "trips",
        "revenue_eur",
        (running_total / total).alias("cumulative_share"),
    )


def zone_flows(
    trips: DataFrame, cells_per_degree: float = COARSE_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate trips by client cell and driver cell, adding the reverse-direction trip count."""
    flows = (
        trips.filter(has_valid_coordinates("client", "driver"))
        .groupBy(
            *grid_cell("client", cells_per_degree, "client_cell"),
            *grid_cell("driver", cells_per_degree, "driver_cell"),
        )
        .agg(
            *trips_and_revenue(), F.avg(finite_or_null("distance_km")).alias("mean_km")
        )
    )
    start = F.array("client_cell_lat", "client_cell_lon")
    end = F.array("driver_cell_lat", "driver_cell_lon")
    pair_total = F.sum("trips").over(
        Window.partitionBy(F.least(start, end), F.greatest(start, end))
    )
    reverse_trips = F.when(start == end, F.col("trips")).otherwise(
        pair_total - F.col("trips")
    )
    return flows.withColumn("reverse_trips", reverse_trips)


def _latitude_bands(lat: float, radius_km: float) -> range:
    """Return the one-degree latitude bands within ``radius_km`` of ``lat``."""
    normalized_lat = math.degrees(math.asin(math.sin(math.radians(lat))))
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-6
    return range(
        math.floor(normalized_lat - radius_deg),
        math.floor(normalized_lat + radius_deg) + 1,
    )


def _join_nearby_centers(
    trips: DataFrame, centers: Centers, radius_km: float
) -> DataFrame:
    """Join trips to every centre within ``radius_km``, adding ``cluster_id`` and distance ``km``.

    The latitude band is the join key, so distances are computed only for candidate centres. The
    band table is safe to broadcast: it has a few rows per centre, and the centre count is bounded.
    """
    bands = create_small_dataframe(
        trips.sparkSession,
        (
            (band, cluster_id, lat, lon)
            for cluster_id, (lat, lon, *_) in centers.items()
            for band in _latitude_bands(lat, radius_km)
        ),
        struct(band=LONG, cluster_id=LONG, center_lat=DOUBLE, center_lon=DOUBLE),
    )
    km = haversine_km("client_lat", "client_lon", "center_lat", "center_lon")
    return (
        trips.filter(has_valid_coordinates("client"))
        .withColumn("band", F.floor("client_lat"))
        .join(F.broadcast(bands), "band")
        .withColumn("km", pushdown_barrier(km))
        .filter(F.col("km") <= radius_km)
    )


def catchment_totals(
    trips: DataFrame, centers: Centers, radii_km: Sequence[int] = (10, 50, 100)
) -> DataFrame:
    """Total the trips, distinct clients and revenue per radius around each centre's client point.

    Radii stay in columns until the final unpivot, so the shuffle has one row per centre and client.
    """
    client_aggs, center_aggs = [], []
    for radius in radii_km:
        in_radius = F.col("km") <= radius
        trips_col = f"trips_{radius}"
        revenue_col = f"revenue_{radius}"
        client_aggs += [
            F.count_if(in_radius).alias(trips_col),
            money_sum(F.when(in_radius, F.col("travel_cost"))).alias(revenue_col),
        ]
        center_aggs.append(
            F.struct(
                F.lit(radius).alias("radius_km"),
                F.coalesce(F.sum(trips_col), F.lit(0)).alias("trips"),
                F.count(F.when(F.col(trips_col) > 0, F.col("client_nom"))).alias(
                    "clients"
                ),
                money_sum(revenue_col).alias("revenue_eur"),
            )
        )
    all_cluster_ids = centers_to_dataframe(trips.sparkSession, centers).select(
        "cluster_id"
    )
    return (
        _join_nearby_centers(trips, centers, max(radii_km))
        .groupBy("cluster_id", "client_nom")
        .agg(*client_aggs)
        .unionByName(all_cluster_ids, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(F.array(*center_aggs).alias("radii"))
        .select("cluster_id", F.inline("radii"))
    )


def sample_points(
    trips: DataFrame,
    max_per_cell: int = 20,
    cells_per_degree: float = COARSE_CELLS_PER_DEGREE,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``max_per_cell`` trips uniformly per cell, weighted to sum to its trip count.

    Sampling takes the lowest ``ride_id`` hashes, so it is deterministic for a given input and seed.
    """
    points = trips.filter(has_valid_coordinates("client")).select(
        "ride_id", *grid_cell("client", cells_per_degree), "client_lat", "client_lon"
    )
    hash_order = [F.xxhash64(F.lit(seed), "ride_id"), "ride_id"]
    sampled = top_n_per_group(points, CELL, hash_order, max_per_cell, "draw")
    weight = F.count("*") / F.least(F.count("*"), F.lit(max_per_cell))
    weights = points.groupBy(CELL).agg(weight.alias("weight"))
    return sampled.join(weights, CELL).select(*points.columns, "weight")
