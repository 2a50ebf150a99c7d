"""Arithmetic on numbers that may be null, NaN or infinite."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tripflow.functions.columns import ColumnOrName, all_of, as_column

_MAX_DOUBLE = sys.float_info.max


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is null, NaN or infinite. Never null; supports Parquet pushdown."""
    columns = map(as_column, values)
    return all_of(
        value.isNotNull() & value.between(-_MAX_DOUBLE, _MAX_DOUBLE)
        for value in columns
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    value = as_column(value)
    return F.when(F.abs(value) <= _MAX_DOUBLE, value)


def least_non_null(values: Iterable[ColumnOrName]) -> Column:
    """Return the smallest non-null value of any number of doubles, or null if there is none."""
    null_double = F.lit(None).cast("double")
    return F.least(null_double, null_double, *values)


def money_sum(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum the finite amounts in a group or window, returning null if there are none.

    Amounts are summed as cents. Doubles add integers exactly up to 2**53, so a total of
    two-decimal amounts does not depend on row order or partitioning, and refunds cancel to
    exactly zero. Unlike a decimal cast, this keeps sub-cent precision and accepts huge amounts.
    """
    amount = as_column(amount)
    cents = amount * 100
    rounded_cents = F.rint(cents)
    exact_cents = F.when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents)
    total = F.sum(F.when(F.abs(amount) <= _MAX_DOUBLE, exact_cents))
    return (total.over(over) if over else total) / 100


def trips_and_revenue() -> list[Column]:
    """Return the common report aggregates: ``trips`` (count) and ``revenue_eur`` (total cost)."""
    return [F.count("*").alias("trips"), money_sum("travel_cost").alias("revenue_eur")]


def merged_trips_and_revenue() -> list[Column]:
    """Return aggregates that merge partial ``trips`` and ``revenue_eur`` totals."""
    return [
        F.sum("trips").alias("trips"),
        money_sum("revenue_eur").alias("revenue_eur"),
    ]
