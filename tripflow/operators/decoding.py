"""Decode raw messages and archive objects into typed columns, with a validation status per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.columns import all_of, pushdown_barrier
from tripflow.functions.json_text import is_empty_value, top_level_keys
from tripflow.functions.times import parse_timestamp
from tripflow.operators.documents import flatten_points
from tripflow.operators.parsing import with_parsed_json
from tripflow.schemas import CLIENT, COORDINATES, DRIVER, RECORD_KEY

VALID = "valid"
SKIPPED = "skipped"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
STATUSES = (VALID, SKIPPED, MALFORMED, MISSING_FIELD)

# Maps each flat column name to its field path in the message.
_REQUEST_FIELDS = {
    "confort": "confort",
    "prix_base_per_km": "prix_base_per_km",
    "client_lat": f"{CLIENT}.latitude",
    "client_lon": f"{CLIENT}.logitude",
    "driver_lat": f"{DRIVER}.latitude",
    "driver_lon": f"{DRIVER}.logitude",
    "client_nom": f"{CLIENT}.nomclient",
    "client_phone": f"{CLIENT}.telephoneClient",
    "driver_nom": f"{DRIVER}.nomDriver",
    "driver_phone": f"{DRIVER}.telephoneDriver",
}
_RESULT_FIELDS = _REQUEST_FIELDS | {
    "distance_km": "distance_km",
    "travel_cost": "travel_cost",
}
_ARCHIVED_DOCUMENT = schemas.struct(schemas.DOCUMENT, agent_timestamp=schemas.TEXT)


def is_valid() -> Column:
    """Return whether a decoded row passed validation."""
    return F.col("status") == VALID


def is_rejected() -> Column:
    """Return whether to quarantine a decoded row. Skipped rows are neither valid nor rejected."""
    return F.col("status").isin(MALFORMED, MISSING_FIELD)


def message_text() -> Column:
    """Cast the binary ``msg_value`` payload to a string."""
    return F.col("msg_value").cast("string")


def _flatten_fields(fields: dict[str, str]) -> dict[str, Column]:
    return {name: F.col(f"message.{path}") for name, path in fields.items()}


def _parse_failure_status() -> Column:
    failure_status = F.when(is_empty_value(message_text()), SKIPPED).otherwise(
        MALFORMED
    )
    return F.when(F.col("message").isNull(), failure_status)


def decode_requests(records: DataFrame) -> DataFrame:
    """Add ``status``, the parsed ``message`` and its fields to rows with a ``msg_value``.

    A request is valid if it is well-formed and has a ``confort`` key (which may be null), a price
    and four coordinates. A well-formed request lacking any of these is ``MISSING_FIELD``, an empty
    JSON value is ``SKIPPED``, and anything else is ``MALFORMED``.
    """
    fields = _flatten_fields(_REQUEST_FIELDS)
    has_numeric_fields = all_of(
        fields[name].isNotNull() for name in ("prix_base_per_km", *COORDINATES)
    )
    # A struct cannot distinguish a null from a missing key, so check the raw JSON for those few rows.
    has_comfort_key = F.array_contains(top_level_keys(message_text()), "confort")
    is_complete = has_numeric_fields & (fields["confort"].isNotNull() | has_comfort_key)
    status = _parse_failure_status().when(is_complete, VALID).otherwise(MISSING_FIELD)
    parsed = with_parsed_json(records, "msg_value", schemas.REQUEST, "message")
    return parsed.withColumns({"status": status, **fields})


def decode_results(records: DataFrame) -> DataFrame:
    """Add ``status`` and the message's fields to priced records. All fields are optional."""
    status = _parse_failure_status().otherwise(VALID)
    parsed = with_parsed_json(records, "msg_value", schemas.RESULT, "message")
    return parsed.withColumns({"status": status, **_flatten_fields(_RESULT_FIELDS)})


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``status`` and document columns to archive uploads. Only the timestamp is required."""
    parsed = with_parsed_json(uploads, "body", _ARCHIVED_DOCUMENT, "document")
    return (
        parsed.select(*uploads.columns, "document.*")
        .withColumn(
            "agent_timestamp", pushdown_barrier(parse_timestamp("agent_timestamp"))
        )
        .withColumn(
            "status", F.when(F.isnull("agent_timestamp"), MALFORMED).otherwise(VALID)
        )
    )


def deduplicate_by_record_key(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record key and ``columns``, dropping duplicates caused by redelivery.

    Redeliveries are identical in every column. Projecting first reduces the shuffle size, and
    map-side deduplication keeps a heavily redelivered record from causing skew.
    """
    return df.select(*RECORD_KEY, *columns).distinct()


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop redelivered duplicates from raw records.

    Jobs that need most of a message call this before decoding to avoid parsing duplicates. Jobs
    that need few columns decode first, and shuffle only those with ``deduplicate_by_record_key``.
    """
    return deduplicate_by_record_key(records, "msg_time", "msg_value")


def result_trips(records: DataFrame) -> DataFrame:
    """Return the well-formed rows of the result topic, including redeliveries."""
    return decode_results(records).filter(F.col("message").isNotNull())


def published_trips(records: DataFrame) -> DataFrame:
    """Parse and flatten results written by the pricing job, which need no validation."""
    message = F.from_json(message_text(), schemas.RESULT)
    return records.withColumn("message", message).withColumns(
        _flatten_fields(_RESULT_FIELDS)
    )


def archived_trips(uploads: DataFrame) -> DataFrame:
    """Return one trip for each upload that contains a valid document."""
    return flatten_points(decode_uploads(uploads).filter(is_valid()))


def rejected_bytes() -> Column:
    """Return ``msg_value`` for rejected rows only, to avoid passing other payloads downstream."""
    return F.when(is_rejected(), F.col("msg_value")).alias("msg_value")


def malformed_body() -> Column:
    """Return ``body`` for malformed uploads only, to avoid passing other payloads downstream."""
    return F.when(~is_valid(), F.col("body"))


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the rejected rows for quarantine, with ``status`` renamed to ``reason``."""
    return decoded.filter(is_rejected()).withColumnRenamed("status", "reason")
