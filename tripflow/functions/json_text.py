"""Lossless JSON inspection, editing and serialization in the JVM.

By default, Spark's JSON functions accept trailing content and write NaN in quotes. Messages here
follow different rules: a value is exactly one object, ``NaN`` and ``Infinity`` are numbers only
when unquoted, and duplicate keys resolve to the last value.
"""

import uuid
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.columns import bind, get_nested_field
from tripflow.schemas import DOUBLE, field_paths

# A random sentinel that producers cannot predict. When appended to a value, it is parsed as the
# next element only if the value was complete and had no trailing content.
END_SENTINEL = f"m{uuid.uuid4().hex[:12]}"
STRICT_QUOTE_OPTIONS = {"allowSingleQuotes": "false"}

_WHITE_SPACE = " \t\r\n"
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ZERO = r"-?0(?:\.0+)?(?:[eE][+-]?\d+)?"
_EMPTY_VALUE = (
    rf'\A{_SPACE}(?:null|false|{_ZERO}|""|\[{_SPACE}\]|\{{{_SPACE}\}}){_SPACE}\z'
)
_IN_BRACES = rf"(?s)\A{_SPACE}\{{.*\}}{_SPACE}\z"
# Spark also accepts +Infinity and INF. This matches them outside string literals.
_NONSTANDARD_INFINITY = rf'\A(?:{_STRING}|[^"I]++|(?<!\+)In)*+I'
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_LEGAL_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_LEGAL_NUMBER = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN|-?Infinity)"
# Captures the text before the next unquoted number, then the number, unless it is used as a key.
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\dNI-]++)*+)((?>{_LEGAL_NUMBER}))(?!{_SPACE}:)'
# Matches the text up to the next string or number member, then that member's value.
_NEXT_SCALAR = (
    rf'\G([^":]*+(?:(?:{_STRING}|:(?={_SPACE}[{{\[tfn]))[^":]*+)*+)'
    rf"(?:(:){_SPACE}{_LEGAL_STRING}|:{_SPACE}{_LEGAL_NUMBER})"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to allow duplicate keys in variants. Required by ``object_tree``."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_empty_value(text: Column) -> Column:
    """Check whether the text is a falsy JSON value: null, false, 0, "", [] or {}."""
    return text.rlike(_EMPTY_VALUE)


def object_tree(text: Column) -> Column:
    """Parse the text as a variant; null unless it is valid UTF-8 and exactly one JSON object."""

    def unwrap_single_item(items: Column) -> Column:
        return F.when(
            F.get(items, 1).try_cast("string") == END_SENTINEL, F.get(items, 0)
        )

    array_json = F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]'))
    passes_precheck = (
        text.rlike(_IN_BRACES)
        & F.is_valid_utf8(text)
        & ~text.rlike(_NONSTANDARD_INFINITY)
    )
    return F.when(
        passes_precheck,
        bind(
            F.from_json(array_json, "array<variant>", STRICT_QUOTE_OPTIONS),
            unwrap_single_item,
        ),
    )


def get_member(variant: Column, *path: str) -> Column:
    """Return the variant at ``path``. A missing member yields SQL null; a JSON null does not."""
    return F.try_variant_get(
        variant, "$" + "".join(f'["{key}"]' for key in path), "variant"
    )


def members(variant: Column) -> Column:
    """Cast a variant object to a map of keys to variants, returning null for non-objects."""
    return variant.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""

    def to_json_type(sql_type: Column) -> Column:
        return (
            F.when(sql_type.isin("string", "boolean", "object", "array"), sql_type)
            .when(sql_type == "void", "null")
            .when(sql_type.isNotNull(), "number")
        )

    return bind(
        F.lower(F.substring_index(F.schema_of_variant(value), "<", 1)), to_json_type
    )


def outline(text: Column) -> Column:
    """Mask JSON member values, replacing strings with ``":"`` and numbers with ``""``.

    The result is valid JSON if and only if the input is, and has the same keys. Outlines have
    low cardinality, so it is cheaper to count by outline first and parse only the distinct ones.
    """
    return F.when(
        F.is_valid_utf8(text), F.regexp_replace(text, _NEXT_SCALAR, '$1:"$2"')
    )


def outline_member_type(value: Column) -> Column:
    """Return the original JSON type of a member of an ``outline``."""
    return F.when(value.try_cast("string") == "", "number").otherwise(json_type(value))


def top_level_keys(text: Column) -> Column:
    """Return the keys of a well-formed object. The slower ``from_json`` fallback handles NaN."""
    parsed_map = F.from_json(text, "map<string, string>")
    return F.coalesce(F.json_object_keys(text), F.map_keys(parsed_map))


def has_only_declared_keys(text: Column, parsed: Column, schema: StructType) -> Column:
    """Cheaply check that no key is duplicated or undeclared. A false result is inconclusive.

    Every key is followed by a colon, so no such key can exist if the declared keys account for
    every colon in the text.
    """
    paths = list(field_paths(schema))
    name_counts = Counter(path[-1] for path in paths)

    def is_present(path: tuple[str, ...]) -> Column:
        has_value = get_nested_field(parsed, path).isNotNull()
        return (
            has_value | text.contains(f'"{path[-1]}":')
            if name_counts[path[-1]] == 1
            else has_value
        )

    colon_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(":")))
    return colon_count == sum(is_present(path).cast("int") for path in paths)


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def append_members(text: Column, new_members: Mapping[str, Column]) -> Column:
    """Append members to a non-empty JSON object, overriding earlier members with the same key.

    Each value must be a number, a boolean or JSON text. Returns null if any value is null or if
    the text does not end in a closing brace.
    """
    suffix = F.substring_index(text, "}", -1)
    prefix = F.substring(
        text.cast("binary"), 1, F.octet_length(text) - F.octet_length(suffix) - 1
    )
    parts = [prefix.cast("string")]
    for key, value in new_members.items():
        parts += [F.lit(f',"{key}":'), value.cast("string")]
    return F.when(
        F.btrim(suffix, F.lit(_WHITE_SPACE)) == "", F.concat(*parts, F.lit("}"))
    )


def lossless_tree(text: Column) -> Column:
    """Parse like ``object_tree``, storing numbers as tagged strings to keep precision and NaN."""
    tagged_json = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{END_SENTINEL}$2"')
    return F.when(F.is_valid_utf8(text), bind(tagged_json, object_tree))


def lossless_number(value: Column) -> Column:
    """Encode a number as the tagged string variant used by ``lossless_tree``."""
    return F.concat(F.lit(END_SENTINEL), value.cast("string")).cast("variant")


def lossless_text(tree: Column) -> Column:
    """Serialize a ``lossless_tree``, or a map of its members, to JSON with deduplicated keys."""
    return F.regexp_replace(F.to_json(tree), f'"{END_SENTINEL}([^"]++)"', "$1")


def to_json_text(value: Column, schema: StructType) -> Column:
    """Serialize a struct to single-line JSON, keeping nulls and unquoting NaN and Infinity."""
    text = F.to_json(value, {"ignoreNullFields": "false"})
    double_paths = [
        path for path, data_type in field_paths(schema).items() if data_type == DOUBLE
    ]
    if not double_paths:
        return text
    key_pattern = "|".join(sorted({path[-1] for path in double_paths}))
    unquoted = F.regexp_replace(
        text, f':"(?<="(?:{key_pattern})":")(NaN|-?Infinity)"', ":$1"
    )
    # Spark orders NaN above infinity, so one comparison finds the rows that need unquoting.
    max_abs = F.greatest(
        F.lit(0.0), *(F.abs(get_nested_field(value, path)) for path in double_paths)
    )
    return F.when(max_abs < float("inf"), text).otherwise(unquoted)
