"""Strict parsing of JSON objects against a declared schema.

A single-pass fast path handles nearly every row. Rows that are malformed, contain a NaN or have a
duplicate key with a different type fall back to a variant parse that preserves their JSON types.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.columns import all_of, bind, pushdown_barrier
from tripflow.functions.json_text import (
    END_SENTINEL,
    STRICT_QUOTE_OPTIONS,
    append_members,
    is_empty_value,
    allow_duplicate_json_keys,
    get_member,
    object_tree,
)
from tripflow.schemas import BOOLEAN, DOUBLE, TEXT, field_paths, struct

_CORRUPT_RECORD_COLUMN = "corrupt"
_FAST_PARSE_OPTIONS = STRICT_QUOTE_OPTIONS | {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def _parse_fast(text: Column, schema: StructType) -> Column:
    """Parse with ``from_json`` after appending a sentinel field.

    The sentinel is parsed only if the last brace closes the first object and it is non-empty.
    """
    with_sentinel = F.when(
        F.is_valid_utf8(text), append_members(text, {END_SENTINEL: F.lit(True)})
    )
    parse_schema = struct(schema, {END_SENTINEL: BOOLEAN, _CORRUPT_RECORD_COLUMN: TEXT})
    return F.from_json(with_sentinel, parse_schema, _FAST_PARSE_OPTIONS)


def _parse_fallback(text: Column, schema: StructType) -> Column:
    def has_expected_type(
        variant: Column, path: tuple[str, ...], is_number: bool
    ) -> Column:
        type_pattern = (
            "^(VOID|BIGINT|DECIMAL|DOUBLE)" if is_number else "^(VOID|OBJECT)"
        )
        return F.coalesce(
            F.schema_of_variant(get_member(variant, *path)).rlike(type_pattern),
            F.lit(True),
        )

    def validate_and_cast(variant: Column) -> Column:
        checks = (
            has_expected_type(variant, path, data_type == DOUBLE)
            for path, data_type in field_paths(schema).items()
            if data_type != TEXT
        )
        return F.when(all_of(checks), variant.try_cast(schema))

    return F.when(~is_empty_value(text), bind(object_tree(text), validate_and_cast))


@cache
def _build_parse_expressions(source: str, schema: StructType) -> tuple[Column, Column]:
    """Build the fast-path and final parse expressions.

    They are large and never change, so they are cached rather than rebuilt for every batch.
    """
    text = F.col(source).cast("string")
    fast_result = F.col("quick")
    is_parsed = fast_result[_CORRUPT_RECORD_COLUMN].isNull() & fast_result[END_SENTINEL]
    fields = F.struct(*(fast_result[name].alias(name) for name in schema.names))
    return _parse_fast(text, schema), F.when(is_parsed, fields).otherwise(
        _parse_fallback(text, schema)
    )


def with_parsed_json(
    df: DataFrame, source: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse the text or bytes in ``source`` into the struct ``output_col``, null unless well-formed.

    Well-formed text is valid UTF-8 and exactly one non-empty JSON object in which every declared
    number and object is of that type, null or absent. Undeclared keys are ignored.
    """
    allow_duplicate_json_keys(df.sparkSession)
    fast_expr, final_expr = _build_parse_expressions(source, schema)
    parsed = df.withColumn("quick", fast_expr).withColumn(output_col, final_expr)
    return parsed.select(
        *df.columns, pushdown_barrier(F.col(output_col)).alias(output_col)
    )
