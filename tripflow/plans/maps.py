"""Geospatial queries over stored rides for the dashboard maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import maps
from tripflow.operators.regions import with_regions
from tripflow.sources.inputs import read_centers, read_trips


def trip_grid(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: float = maps.FINE_CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate trips and revenue by client grid cell for the location map.

    Cell indices are the coordinates in degrees times ``cells_per_degree``, rounded down. By
    default, a cell spans just under a kilometre from north to south.
    """
    return maps.grid_totals(read_trips(spark, data_dir), cells_per_degree)


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips into web map tiles for zoom levels 0 to 14.

    Precomputed tiles let the location map pan and zoom by lookup, and place each marker at the
    mean position of its trips.
    """
    return maps.tile_pyramid(read_trips(spark, data_dir))


def high_value_zones(
    spark: SparkSession, data_dir: str, share: float = 0.8
) -> DataFrame:
    """Return the smallest set of grid cells that accounts for ``share`` of total revenue.

    Cells are ranked by revenue and included until their cumulative share reaches the threshold.
    Cells with zero or negative revenue are excluded from both the ranking and the total.
    """
    return maps.top_revenue_cells(trip_grid(spark, data_dir), share)


def hotspot_regions(
    spark: SparkSession, data_dir: str, least_trips: int = 3
) -> DataFrame:
    """Group adjacent hotspot cells into connected regions and compute revenue per region.

    Areas such as town centres or coast roads span many cells. A hotspot cell has at least
    ``least_trips`` trips, and each region is identified by its lowest cell index.
    """
    return with_regions(
        trip_grid(spark, data_dir).filter(F.col("trips") >= least_trips)
    )


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows between client and driver zones, including reverse trip counts.

    Flows with few reverse trips show where empty cars have to be repositioned.
    """
    return maps.zone_flows(read_trips(spark, data_dir))


def rides_near_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, clients and revenue within 10, 50 and 100 km of each cluster centre.

    Uses great-circle distance from the client's position. Unlike clusters, catchment areas may
    overlap.
    """
    return maps.catchment_totals(
        read_trips(spark, data_dir), read_centers(spark, data_dir)
    )


def map_point_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample up to 20 random trips per grid cell, weighted to preserve trip counts.

    Plotting every trip would overcrowd towns, while uniform sampling would leave rural areas empty.
    """
    return maps.sample_points(read_trips(spark, data_dir), seed=seed)
