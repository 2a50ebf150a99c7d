"""Pure-Python reference implementations of message validation and pricing for testing the jobs."""

import json
import math

PARTIES = ("properties-client", "properties-driver")
AXES = ("latitude", "logitude")
UNREADABLE = object()


def parse(data: bytes | None):
    """Parse a message as JSON, returning ``UNREADABLE`` if it is missing or invalid."""
    try:
        return UNREADABLE if data is None else json.loads(data.decode())
    except ValueError:
        return UNREADABLE


def json_type(value) -> str:
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def request_status(data: bytes | None) -> str:
    message = parse(data)
    if not message:
        return "skipped"
    if not isinstance(message, dict):
        return "malformed"
    parties = [message.get(party) for party in PARTIES]
    if any(json_type(party) not in ("object", "null") for party in parties):
        return "malformed"
    numbers = [(party or {}).get(axis) for party in parties for axis in AXES]
    numbers.append(message.get("prix_base_per_km"))
    if any(json_type(number) not in ("number", "null") for number in numbers):
        return "malformed"
    return "valid" if "confort" in message and None not in numbers else "missing_field"


def distance_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Compute the great-circle distance from the chord between two points on the unit sphere."""
    if not all(map(math.isfinite, (*start, *end))):
        return math.nan

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        6371
        * 2
        * math.asin(min(math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2, 1))
    )


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def position(document: dict, *parties: str) -> list[float] | None:
    """Return the parties' coordinates from a stored trip, or None if any is missing or invalid."""
    coordinates = []
    for party in parties:
        for axis, limit in (("lat", 90), ("lon", 180)):
            value = (document[f"{party}_location"] or {}).get(axis)
            if not (is_finite(value) and abs(value) <= limit):
                return None
            coordinates.append(value)
    return coordinates
