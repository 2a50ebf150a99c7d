"""Explicit schemas for messages, documents and tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def struct(
    *schemas: StructType | dict[str, DataType], **fields: DataType
) -> StructType:
    """Merge schemas and name-to-type mappings into nullable fields. Later types take precedence."""
    field_types = {}
    for schema in (*schemas, fields):
        field_types |= (
            schema
            if isinstance(schema, dict)
            else {field.name: field.dataType for field in schema}
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def field_paths(schema: StructType) -> dict[tuple[str, ...], DataType]:
    """Map the path of every field, including nested struct fields, to its data type."""
    paths = {}
    for field in schema:
        paths[(field.name,)] = field.dataType
        if isinstance(field.dataType, StructType):
            nested_paths = field_paths(field.dataType)
            paths |= {
                (field.name, *path): data_type
                for path, data_type in nested_paths.items()
            }
    return paths


# Wire format of the two topics. The spellings "logitude" and "confort" match what producers send.
CLIENT = "properties-client"
DRIVER = "properties-driver"
REQUEST = struct(
    {
        "confort": TEXT,
        "prix_base_per_km": DOUBLE,
        CLIENT: struct(
            logitude=DOUBLE, latitude=DOUBLE, nomclient=TEXT, telephoneClient=TEXT
        ),
        DRIVER: struct(
            logitude=DOUBLE, latitude=DOUBLE, nomDriver=TEXT, telephoneDriver=TEXT
        ),
    }
)
RESULT = struct(REQUEST, distance_km=DOUBLE, travel_cost=DOUBLE)

# Storage schema of an ingested trip. Phone numbers are excluded.
POINT = struct(lat=DOUBLE, lon=DOUBLE)
DOCUMENT = struct(
    confort=TEXT,
    prix_base_per_km=DOUBLE,
    client_nom=TEXT,
    driver_nom=TEXT,
    distance_km=DOUBLE,
    travel_cost=DOUBLE,
    agent_timestamp=TIME,
    client_location=POINT,
    driver_location=POINT,
)

# Operators work on *trips*: documents with both location structs flattened into four columns.
COORDINATES = ("client_lat", "client_lon", "driver_lat", "driver_lon")
TRIP_COLUMNS = (
    *(field.name for field in DOCUMENT if field.dataType != POINT),
    *COORDINATES,
)

RECORD_ID = struct(msg_partition=INT, msg_offset=LONG)
RECORD_KEY = RECORD_ID.fieldNames()
RECORD = struct(RECORD_ID, msg_time=TIME, msg_value=BINARY)
RIDE_ID = struct(ride_id=LONG)
UPLOAD_ID = struct(upload_id=LONG)
UPLOAD = struct(UPLOAD_ID, object_name=TEXT, uploaded_at=TIME, body=TEXT)
REQUEST_LINE = struct(line_id=LONG, file_name=TEXT, line_text=TEXT)
REVENUE_GROUP = struct(window_start=TIME, cluster_id=LONG, confort=TEXT)
REVENUE_KEY = REVENUE_GROUP.fieldNames()
POSTING = struct(REVENUE_GROUP, revenue_eur=DOUBLE)
HOURLY_REVENUE = struct(REVENUE_GROUP, trips=LONG, revenue_eur=DOUBLE)
CENTER = struct({"cluster_id": LONG}, dict.fromkeys(COORDINATES, DOUBLE))
BATCH_END = struct(batch_no=LONG, msg_partition=INT, end_offset=LONG)
COMMITTED_OFFSET = struct(group_name=TEXT, msg_partition=INT, next_offset=LONG)
INDEX_RESPONSE = struct(RECORD_ID, attempt=INT, status=INT, error_type=TEXT)
