"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favour readability over performance and share no code with the Spark jobs.
They expect each input table to be registered as a view of the same name.
"""

_IS_NUMBER = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def utc(timestamp: str) -> str:
    """Convert an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def finite_sum(amount: str) -> str:
    """Sum only the finite values."""
    return f"fsum({amount}) FILTER (WHERE isfinite({amount}))"


def all_finite(*values: str) -> str:
    """Build a predicate that checks that no value is null, NaN or infinite."""
    return (
        "coalesce("
        + " AND ".join(f"isfinite({value})" for value in values)
        + ", false)"
    )


def on_globe(*parties: str) -> str:
    """Build a predicate that checks that each party has a valid latitude and longitude.

    ``isfinite`` is required because Parquet statistics exclude NaN, and DuckDB optimizes away
    range checks that the statistics appear to satisfy.
    """
    return " AND ".join(
        f"isfinite({party}_{axis}) AND {party}_{axis} BETWEEN -{limit} AND {limit}"
        for party in parties
        for axis, limit in (("lat", 90), ("lon", 180))
    )


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the great-circle distance in kilometres."""
    hav_angle = f"""(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"""
    return f"""(CASE WHEN {all_finite(lat1, lon1, lat2, lon2)}
        THEN 2 * 6371 * atan2(sqrt(greatest({hav_angle}, 0)), sqrt(greatest(1 - {hav_angle}, 0)))
        WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL THEN 'NaN'::DOUBLE END)"""


def json_field(json: str, key: str) -> str:
    """Extract the last value of a key from a JSON object, or SQL null if the key is absent."""
    key_mask = f"list_transform(json_keys({json}), lambda name: name = '{key}')"
    return f"list_where(json_extract({json}, '$.*'), {key_mask})[-1]"


def number(json: str) -> str:
    """Cast a JSON number to a double; other JSON types yield null."""
    return (
        f"(CASE WHEN json_type({json}) {_IS_NUMBER} THEN ({json})::VARCHAR::DOUBLE END)"
    )


def with_json_object(relation: str, text: str) -> str:
    """Add ``text`` and ``object``, which is null unless the text is exactly one JSON object.

    DuckDB also accepts trailing commas and alternative spellings of NaN and Infinity, so a regex
    rejects those after masking strings and allowed literals.
    """
    return rf"""(
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^[ \t\r\n]*\{{')
            AND NOT regexp_matches(
                regexp_replace(text, '"(?:[^"\\]|\\.)*"|true|false|null|NaN|Infinity', '_', 'g'),
                ',\s*[\]}}]|[a-df-zA-DF-Z]')
            THEN text::JSON END AS object
        FROM (SELECT *, {text} AS text FROM {relation}))"""


def _with_typed_fields(relation: str, objects: dict, numbers: dict, texts: dict) -> str:
    """Add fields specified as ``name: (parent, key)`` and a ``well_formed`` type-check flag."""
    object_columns = ", ".join(
        f"{json_field(*path)} AS {name}" for name, path in objects.items()
    )
    fields = numbers | texts
    raw_columns = ", ".join(
        f"{json_field(*path)} AS raw_{name}" for name, path in fields.items()
    )
    typed_columns = [f"{number(f'raw_{name}')} AS {name}" for name in numbers]
    typed_columns += [f"(raw_{name} ->> '$') AS {name}" for name in texts]
    checks = [
        f"coalesce(json_type({name}), 'NULL') IN ('NULL', 'OBJECT')" for name in objects
    ]
    checks += [
        f"(coalesce(json_type(raw_{name}), 'NULL') = 'NULL' OR json_type(raw_{name}) {_IS_NUMBER})"
        for name in numbers
    ]
    return f"""(
        SELECT *, {", ".join(typed_columns)},
            coalesce(len(json_keys(object)) > 0 AND {" AND ".join(checks)}, false) AS well_formed
        FROM (SELECT *, {raw_columns} FROM (SELECT *, {object_columns} FROM {relation})))"""


def _parse_messages(relation: str, text: str, *extra_numeric_fields: str) -> str:
    return _with_typed_fields(
        with_json_object(relation, text),
        objects={
            "client": ("object", "properties-client"),
            "driver": ("object", "properties-driver"),
        },
        numbers={
            "prix_base_per_km": ("object", "prix_base_per_km"),
            "client_lat": ("client", "latitude"),
            "client_lon": ("client", "logitude"),
            "driver_lat": ("driver", "latitude"),
            "driver_lon": ("driver", "logitude"),
            **{name: ("object", name) for name in extra_numeric_fields},
        },
        texts={
            "confort": ("object", "confort"),
            "client_nom": ("client", "nomclient"),
            "client_phone": ("client", "telephoneClient"),
            "driver_nom": ("driver", "nomDriver"),
            "driver_phone": ("driver", "telephoneDriver"),
        },
    )


def records(table: str) -> str:
    """Deduplicate a topic's records and count the ``deliveries`` of each."""
    return f"""(
        SELECT msg_partition, msg_offset, {utc("msg_time")} AS msg_time, msg_value,
            count(*) AS deliveries
        FROM {table} GROUP BY ALL)"""


COORDINATES = ("client_lat", "client_lon", "driver_lat", "driver_lon")
COORDINATE_COLUMNS = ", ".join(COORDINATES)
FIELDS = "confort, prix_base_per_km, client_nom, driver_nom, distance_km, travel_cost"
TRIP_COLUMNS = f"{FIELDS}, agent_timestamp, {COORDINATE_COLUMNS}"
MESSAGE_TEXT = "try(decode(msg_value))"
TRIP_KM = haversine(*COORDINATES)
MULTIPLIER = (
    "(CASE confort WHEN 'medium' THEN 1.5 WHEN 'hight' THEN 2 ELSE 1 END)::DOUBLE"
)
TRIPS_AND_REVENUE = f"count(*) AS trips, {finite_sum('travel_cost')} AS revenue_eur"


def priced(requests: str) -> str:
    """Add the distance and the fare."""
    return f"""(
        SELECT *, round(km, 2) AS distance_km,
            round(prix_base_per_km * km * {MULTIPLIER}, 2) AS travel_cost
        FROM (SELECT *, {TRIP_KM} AS km FROM {requests}))"""


def with_request_status(relation: str, text: str) -> str:
    """Parse the request in ``text`` and add its fields and validation ``status``."""
    return rf"""(
        SELECT *, CASE
            WHEN regexp_full_match(trim(text, e' \t\r\n'),
                'null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?|\[[ \t\r\n]*\]|\{{[ \t\r\n]*\}}')
                THEN 'skipped'
            WHEN NOT well_formed THEN 'malformed'
            WHEN raw_confort IS NULL OR prix_base_per_km + {" + ".join(COORDINATES)} IS NULL
                THEN 'missing_field'
            ELSE 'valid' END AS status
        FROM {_parse_messages(relation, text)})"""


def flatten_documents(table: str) -> str:
    """Flatten each document's locations into four coordinate columns."""
    return f"""(
        SELECT * REPLACE ({utc("agent_timestamp")} AS agent_timestamp),
            client_location.lat AS client_lat, client_location.lon AS client_lon,
            driver_location.lat AS driver_lat, driver_location.lon AS driver_lon
        FROM {table})"""


def sq_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance between the coordinates of two rows."""
    deltas = (f"({left}.{name} - {right}.{name})" for name in COORDINATES)
    return "(" + " + ".join(f"{delta} * {delta}" for delta in deltas) + ")"


def clustered(trips: str, centers: str = "cluster_centers") -> str:
    """Add the ``cluster_id`` of the nearest centre, and the distance to it."""
    return f"""(
        SELECT * EXCLUDE (nearest), nearest.id AS cluster_id, nearest.sq AS sq_distance,
            sqrt(nearest.sq) AS center_distance
        FROM (
            SELECT *, CASE WHEN {all_finite(*COORDINATES)} THEN list_min(list_transform(
                (SELECT list(each) FROM {centers} AS each),
                lambda center: {{'sq': {sq_distance("trip", "center")}, 'id': center.cluster_id}}
            )) END AS nearest
            FROM {trips} AS trip))"""


REQUESTS = with_request_status(records("ride_requests"), MESSAGE_TEXT)
PRICED_REQUESTS = priced(f"(SELECT * FROM {REQUESTS} WHERE status = 'valid')")
RESULTS = f"""(
    SELECT *, msg_time AS agent_timestamp
    FROM {_parse_messages(records("ride_results"), MESSAGE_TEXT, "distance_km", "travel_cost")}
    WHERE well_formed)"""
RIDES = flatten_documents("rides")
CLUSTERED_RIDES = clustered(RIDES)

_BODIES = _with_typed_fields(
    with_json_object("ride_archive", "body"),
    objects={
        "client": ("object", "client_location"),
        "driver": ("object", "driver_location"),
    },
    numbers={
        **{
            name: ("object", name)
            for name in ("prix_base_per_km", "distance_km", "travel_cost")
        },
        **{name: tuple(name.split("_")) for name in COORDINATES},
    },
    texts={
        **{name: ("object", name) for name in ("confort", "client_nom", "driver_nom")},
        "stamp": ("object", "agent_timestamp"),
    },
)
ARCHIVED = rf"""(
    SELECT upload_id, object_name, {utc("uploaded_at")} AS uploaded_at, {TRIP_COLUMNS}
    FROM (SELECT *, try_cast(stamp AS TIMESTAMP) AS agent_timestamp FROM {_BODIES})
    WHERE well_formed AND year(agent_timestamp) > 0
        AND regexp_full_match(stamp,
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?'))"""
