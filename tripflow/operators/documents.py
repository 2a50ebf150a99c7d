"""Convert trips between the flat schema used by operators and the nested storage schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import DOCUMENT, POINT

PARTIES = ("client", "driver")


def flatten_points(documents: DataFrame) -> DataFrame:
    """Add the four coordinate columns. A null point gives two null coordinates."""
    return documents.withColumns(
        {
            f"{party}_{axis}": F.col(f"{party}_location.{axis}")
            for party in PARTIES
            for axis in POINT.names
        }
    )


def document_columns(stamp: Column) -> list[Column]:
    """Build a flat trip's document columns with ingestion time ``stamp``, omitting phone numbers."""
    columns = {name: F.col(name) for name in DOCUMENT.names} | {
        "agent_timestamp": stamp
    }
    for party in PARTIES:
        axes = (F.col(f"{party}_{axis}").alias(axis) for axis in POINT.names)
        columns[f"{party}_location"] = F.struct(*axes)
    return [column.alias(name) for name, column in columns.items()]
