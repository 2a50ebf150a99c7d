"""Builders for small test inputs. All names and phone numbers are fictional."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.operators.documents import flatten_points
from tripflow.schemas import CENTER
from tripflow.sources.inputs import TABLES

NAN = float("nan")
INF = float("inf")
ABSENT = object()
START = datetime(2025, 3, 8, tzinfo=UTC)
CENTERS = {
    1: (46.0, 0.0, 46.0, 0.0),
    2: (47.0, 1.0, 47.0, 1.0),
    9: (-60.0, -170.0, 80.0, 170.0),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (midnight on the first day)."""
    return START + timedelta(**offset)


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def make_request(
    client=(46.0, 0.0), driver=(46.1, 0.1), name="Ada Invented", **overrides
) -> dict:
    """Build a valid request. ``overrides`` set top-level keys, or remove them if ``ABSENT``."""
    defaults = {
        "confort": "standard",
        "prix_base_per_km": 2,
        "properties-client": _drop_absent_fields(
            {
                "logitude": client[1],
                "latitude": client[0],
                "nomclient": name,
                "telephoneClient": "0000000001",
            }
        ),
        "properties-driver": _drop_absent_fields(
            {
                "logitude": driver[1],
                "latitude": driver[0],
                "nomDriver": "Bo Fictional",
                "telephoneDriver": "0000000002",
            }
        ),
    }
    return _drop_absent_fields(defaults | overrides)


def result(travel_cost=10.0, distance_km=5.0, **overrides) -> dict:
    """Build a priced result message."""
    return make_request(travel_cost=travel_cost, distance_km=distance_km, **overrides)


def make_record(
    offset: int, value: dict | str | bytes | None, time=START, partition=0
) -> dict:
    """Build a topic record."""
    text = json.dumps(value) if isinstance(value, dict) else value
    payload = text.encode() if isinstance(text, str) else text
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": time,
        "msg_value": payload,
    }


def document(time=START, client=(46.0, 0.0), driver=(46.1, 0.1), **overrides) -> dict:
    """Build an ingested trip document."""
    return {
        "confort": "standard",
        "prix_base_per_km": 2.0,
        "client_nom": "Ada Invented",
        "driver_nom": "Bo Fictional",
        "distance_km": 13.54,
        "travel_cost": 27.07,
        "agent_timestamp": time,
        "client_location": client and dict(zip(("lat", "lon"), client)),
        "driver_location": driver and dict(zip(("lat", "lon"), driver)),
    } | overrides


def make_ride(ride_id: int, **overrides) -> dict:
    """Build a row of the warehouse rides table."""
    return document(**overrides) | {"ride_id": ride_id}


def make_upload(
    upload_id: int, body: dict | str, name: str | None = None, time=START
) -> dict:
    """Build an archive upload record."""
    if isinstance(body, dict):
        body = json.dumps(
            body, default=lambda timestamp: timestamp.replace(tzinfo=None).isoformat()
        )
    name = name or f"rides/{upload_id}.json"
    return {
        "upload_id": upload_id,
        "object_name": name,
        "uploaded_at": time,
        "body": body,
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def topic(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the record schema shared by both topics."""
    return make_dataframe(spark, "ride_requests", records)


def trips(spark: SparkSession, rides: list[dict]) -> DataFrame:
    """Create a rides DataFrame with the flattened coordinates that operators expect."""
    return flatten_points(make_dataframe(spark, "rides", rides))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``cluster_centers``."""
    centers = [
        dict(zip(CENTER.names, (key, *point)))
        for key, point in reversed(CENTERS.items())
    ]
    tables.setdefault("cluster_centers", centers)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
