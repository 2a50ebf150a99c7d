"""Distances, grid cells and map tiles. All coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.columns import ColumnOrName, all_of, as_column

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the great-circle distance between two points. Null and NaN inputs propagate."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin((F.radians(end) - F.radians(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    hav_angle = haversine(from_lat, to_lat) + cos_lat_product * haversine(
        from_lon, to_lon
    )
    # Rounding can push the haversine just outside [0, 1], where a square root would be NaN.
    half_angle = F.atan2(
        F.sqrt(F.abs(hav_angle)), F.sqrt(F.greatest(1 - hav_angle, F.lit(0.0)))
    )
    return half_angle * (2 * EARTH_RADIUS_KM)


def has_valid_coordinates(*parties: str, max_lat: float = 90.0) -> Column:
    """Check that latitude and longitude are in range for each given party ("client", "driver")."""
    return all_of(
        F.col(f"{party}_lat").between(-max_lat, max_lat)
        & F.col(f"{party}_lon").between(-180, 180)
        for party in parties
    )


def grid_cell(
    party: str, cells_per_degree: float, prefix: str = "cell"
) -> list[Column]:
    """Return the grid indices of a party's location as ``<prefix>_lat`` and ``<prefix>_lon``."""
    return [
        F.floor(F.col(f"{party}_{axis}") * cells_per_degree).alias(f"{prefix}_{axis}")
        for axis in ("lat", "lon")
    ]


def map_tile(lat: ColumnOrName, lon: ColumnOrName, zoom: int) -> list[Column]:
    """Return the Web Mercator tile containing a point as ``tile_x`` and ``tile_y``."""
    tiles_per_axis = 2**zoom
    normalized_coords = {
        "tile_x": (as_column(lon) + 180) / 360,
        "tile_y": (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2,
    }
    return [
        F.least(F.floor(coord * tiles_per_axis), F.lit(tiles_per_axis - 1)).alias(name)
        for name, coord in normalized_coords.items()
    ]
