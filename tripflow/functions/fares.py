"""Fare calculation: price per kilometre times distance times a comfort class multiplier."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.columns import ColumnOrName, as_column, lookup

# Fare multiplier by comfort label. Keys match the producers' spelling, including "hight".
COMFORT_MULTIPLIERS = {"standard": 1.0, "medium": 1.5, "hight": 2.0}
DEFAULT_MULTIPLIER = 1.0


def comfort_multiplier(
    label: ColumnOrName, multipliers: Mapping[str, float] = COMFORT_MULTIPLIERS
) -> Column:
    """Return the multiplier for a comfort label, or the default for unknown and null labels."""
    return F.coalesce(lookup(multipliers, label), F.lit(DEFAULT_MULTIPLIER))


def trip_fare(
    price_per_km: ColumnOrName,
    distance_km: ColumnOrName,
    label: ColumnOrName,
    multipliers: Mapping[str, float] = COMFORT_MULTIPLIERS,
) -> Column:
    """Return the unrounded fare. Pass the unrounded distance: only published values are rounded."""
    return (
        as_column(price_per_km)
        * as_column(distance_km)
        * comfort_multiplier(label, multipliers)
    )
