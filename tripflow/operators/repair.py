"""Repair the two most common producer errors: quoted numbers and a mismatched longitude key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import pushdown_barrier
from tripflow.functions.json_text import (
    allow_duplicate_json_keys,
    lossless_number,
    lossless_text,
    lossless_tree,
    members,
)
from tripflow.operators.decoding import message_text
from tripflow.schemas import CLIENT, DRIVER, RECORD_KEY

_QUOTED_DECIMAL = r"\A-?[0-9]+([.,][0-9]+)?\z"


def _unquote_decimal(value: Column) -> Column:
    """Convert a plain decimal string to a number, leaving other values unchanged."""
    text = value.try_cast("string")
    number = lossless_number(F.translate(text, ",", ".").try_cast("double"))
    return F.when(text.rlike(_QUOTED_DECIMAL), number).otherwise(value)


def _repair_party(party: Column) -> Column:
    needs_rename = ~F.map_contains_key(members(party), "logitude")
    renamed = F.transform_keys(
        members(party),
        lambda key, _: F.when(
            (key == "longitude") & needs_rename, "logitude"
        ).otherwise(key),
    )
    repaired = F.transform_values(
        renamed,
        lambda key, v: F.when(
            key.isin("latitude", "logitude"), _unquote_decimal(v)
        ).otherwise(v),
    )
    return F.to_variant_object(repaired)


def _repair_field(key: Column, value: Column) -> Column:
    return (
        F.when(key == "prix_base_per_km", _unquote_decimal(value))
        .when(key.isin(CLIENT, DRIVER), _repair_party(value))
        .otherwise(value)
    )


def repair_requests(rejected: DataFrame) -> DataFrame:
    """Return the rejected records that are JSON objects, with known format errors repaired.

    A party's ``longitude`` key is renamed to ``logitude`` unless that key already exists. Plain
    decimal strings (point or comma separator) become numbers. Validation is left to pricing.
    """
    allow_duplicate_json_keys(rejected.sparkSession)
    parsed = rejected.withColumn(
        "tree", pushdown_barrier(lossless_tree(message_text()))
    )
    repaired_json = lossless_text(
        F.transform_values(members(F.col("tree")), _repair_field)
    )
    return parsed.filter(F.col("tree").isNotNull()).select(
        *RECORD_KEY, "msg_time", repaired_json.cast("binary").alias("msg_value")
    )
