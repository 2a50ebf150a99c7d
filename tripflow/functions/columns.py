"""General helpers for building expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def get_nested_field(value: Column, path: Iterable[str]) -> Column:
    """Return the nested struct field at ``path``."""
    return reduce(getitem, path, value)


def lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up ``key`` in a small Python mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col, as_column(key))


def most_frequent(value: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by lowest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value).alias("value")
    )
    return F.min(F.when(F.col(value).isNotNull(), sort_key))["value"]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``value``.

    Spark pushes a filter below a projection by inlining the projected expression at each
    reference. It cannot push the filter below a generator, even one that yields a single row.
    """
    return F.explode(F.array(value))
